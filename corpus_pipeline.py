"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns. Null text is treated as empty, and empty input produces empty
output. See the operators' docstrings for how duplicate rows and null ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from rostrum.llm.exact_dedup import drop_exact_duplicates
from rostrum.llm.frames import Scratch, store
from rostrum.llm.jobs import pack_documents
from rostrum.llm.personal_data import redact_personal_data
from rostrum.llm.quality import filter_by_quality, train_quality_model
from rostrum.llm.simhash import drop_near_duplicates
from rostrum.sources.tables import scan_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained from the ``labels`` table."""
    return filter_by_quality(
        docs, train_quality_model(docs, scan_table(spark, sf_dir, "labels"))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and update ``n_chars`` to match."""
    return redact_personal_data(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ids, into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the cluster's shared directory and read back by
    the next stage. Only the final output is retained.
    """
    docs = scan_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir))
