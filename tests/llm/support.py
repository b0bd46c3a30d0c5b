"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, read_rows

_SYLLABLES = "ka lo mi ren tu sha vel or in the qué zü".split()

# Force multiple tasks, and multiple Arrow batches per task, even for small tables.
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


def generate_prose(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def sample_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    ]
