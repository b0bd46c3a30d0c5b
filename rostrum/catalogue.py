"""Job discovery and the reference SQL that defines each job's expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

import rostrum.jobs

Job = Callable[..., DataFrame]

_SQL_FOLDER = resources.files(rostrum.jobs) / "sql"


def discover_jobs() -> dict[str, Job]:
    """Every public function of the modules in :mod:`rostrum.jobs`, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(rostrum.jobs.__path__, "rostrum.jobs."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return DuckDB SQL over the input tables that reproduces ``job`` with default parameters.

    Returns None for jobs with approximate, sampled or model-based output.
    """
    query_file = _SQL_FOLDER / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    stages_sql = (_SQL_FOLDER / "stages.sql").read_text(encoding="utf-8")
    return f"{stages_sql}SELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
