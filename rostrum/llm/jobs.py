"""Jobs that run the corpus operators on the full tables of a data directory with production settings.

Each job reports metrics and digests per row; the underlying operators return the actual texts, ids
and spans. Where a job can be expressed in SQL, the equivalent query is also defined here.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from rostrum.llm import bpe
from rostrum.llm.exact_dedup import find_exact_duplicates
from rostrum.llm.neighbours import nearest_neighbours
from rostrum.llm.packing import pack
from rostrum.llm.personal_data import BASE_KINDS, find_personal_data
from rostrum.llm.quality import score_quality
from rostrum.llm.simhash import find_near_duplicates
from rostrum.llm.suffix_dedup import remove_duplicate_substrings
from rostrum.llm.token_counts import count_tokens
from rostrum.llm.url_filter import Rule, classify_urls, label_by_rules, train_url_model
from rostrum.llm.vocabulary import Vocabulary, load_vocabulary
from rostrum.sources.tables import scan_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to find {TOKENIZER_FILE}"
        )
    return load_vocabulary(os.path.join(directory, TOKENIZER_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rule labels."""
    pages = scan_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(label_by_rules(pages, URL_RULES))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the largest id in each group as kept."""
    return find_exact_duplicates(
        scan_table(spark, data_dir, "documents"), keep="largest"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's placement."""
    documents = scan_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_dir).drop("ids")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and pack ``documents``, returning each piece with its token ids and their checksum."""
    encoded = bpe.encode(documents, load_production_vocabulary(tokenizer_dir))
    pieces = pack(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_length`` bytes and summarise the result."""
    return remove_duplicate_substrings(
        scan_table(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        scan_table(spark, data_dir, "documents"), vocabulary
    ).withColumns({"n_tokens": bpe.count_ids("ids"), "ids_sha256": sha2("ids", 256)})
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = scan_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score document quality from labelled examples and flag scores that meet ``threshold``."""
    documents, labels = (
        scan_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels).withColumn(
        "kept", col("score") >= threshold
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(scan_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 3."""
    clusters = find_near_duplicates(scan_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more tokens than ``limit``."""
    documents = scan_table(spark, data_dir, "documents")
    counts = count_tokens(documents, load_production_vocabulary(tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
