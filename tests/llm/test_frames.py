"""Tests for bounded sampling and intermediate table storage."""

from pathlib import Path
from urllib.parse import urlparse

from rostrum.llm.frames import Scratch, bounded_sample, store
from tests.support import assert_same_rows, to_tuples


def test_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    sample = to_tuples(bounded_sample(spark.range(100_000), 500, by=["id"]))
    assert len(sample) == 500 and 200 < sum(n < 50_000 for (n,) in sample) < 300
    assert_same_rows(
        bounded_sample(spark.range(100_000).repartition(3), 500, by=["id"]), sample
    )
    assert bounded_sample(spark.range(20), 500, by=["id"]).count() == 20


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    stored_df = store(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_paths = get_input_paths(scratch.store(spark.range(3)))
        assert scratch_paths and all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in scratch_paths
        )
    assert not any(path.exists() for path in scratch_paths) and stored_df.count() == 3
