import pytest

from rostrum.catalogue import discover_jobs
from rostrum.cli import main


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_run_passes_parameters_and_saves_result(small_dir, warehouse, capsys):
    dir_args = ["--data", small_dir, "--warehouse", warehouse.root]
    main(["run", "top_teams", *dir_args, "--set", "k=3", "--save-as", "podium"])
    main(["run", "build_host_countries", *dir_args])
    assert "medal_count" in capsys.readouterr().out
    assert warehouse.table_names() == ["host_countries", "podium"]
    assert warehouse.table("podium").read().count() == 3


@pytest.mark.parametrize(
    "mistake", [["--set", "size=3"], ["--set", "k"], ["--save-as", "podium"]]
)
def test_rejects_invalid_arguments_before_running_job(mistake):
    with pytest.raises(SystemExit):
        main(["run", "top_teams", "--data", "nowhere", *mistake])
