"""Sort-based exact deduplication, using only DataFrame functions.

Sampled splitters range-partition the normalised bytes. Spark's external sort makes equal texts
adjacent within a range, and each text is compared in full with the previous one; equality is never
decided by a hash.

A text frequent enough to fill several ranges is salted across that many slices, even if its rows
have duplicate or null ids. The first rows of those slices are then sorted and compared again to
merge the slices back into one group.
"""

from collections import Counter
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc_nulls_last,
    get,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from rostrum.llm.frames import bounded_sample, get_shuffle_partitions
from rostrum.sources.checkpoints import checkpoint

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
_RANGES_PER_TASK = 8
# The splitters are serialised with every task; this caps them at about 3 MB.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 8
_SPLITTER_BYTES = 16
_PARTITION_COLUMNS = ["range", "slice"]


def fold_case_and_spacing(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Group documents with identical text and flag the row to keep in each group.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are compared byte for byte, after applying ``normalise`` if given; null is treated as an
    empty string. Exactly one row per group is ``kept``, even if that row is duplicated: the one
    with the smallest or largest id, according to ``keep``. A null id is kept only if the group has
    no other id. Other columns are ignored.
    """
    marked = _mark_duplicates(documents.select("doc_id", "text"), normalise, keep)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return (
        _mark_duplicates(documents, normalise, keep).filter("kept").select("document.*")
    )


def _mark_duplicates(
    documents: DataFrame, normalise: Normaliser | None, keep: KeepStrategy
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    keep_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    text = coalesce("document.text", lit(""))
    content = (normalise(text) if normalise else text).cast("binary")

    def sort_into_runs(df: DataFrame) -> DataFrame:
        # Derive the content after the shuffle so that each text is shuffled only once.
        partitioned = df.repartition(*_PARTITION_COLUMNS).withColumns(
            {"content": content, "group_size": lit(1)}
        )
        hashed = partitioned.withColumn("text_sha256", sha2("content", 256))
        return _mark_adjacent_duplicates(hashed, _PARTITION_COLUMNS, keep_order).drop(
            "content"
        )

    rows = documents.select("doc_id", struct("*").alias("document"))
    splitters = _sample_splitters(rows, content)
    with_ranges = _assign_ranges(rows, content, splitters)
    unsalted_runs = sort_into_runs(with_ranges.filter(col("range") >= 0))
    if max(splitters.values()) == 1:
        return unsalted_runs
    # Checkpoint because the slices are read twice and must contain the same rows both times.
    salted_runs = checkpoint(sort_into_runs(with_ranges.filter(col("range") < 0)))
    return unsalted_runs.unionByName(
        _merge_runs_across_slices(salted_runs, content, keep_order)
    )


def _merge_runs_across_slices(
    runs: DataFrame, content: Column, keep_order: Column
) -> DataFrame:
    """Merge runs of equal content from different slices of a range into one group."""
    run_key = [*_PARTITION_COLUMNS, "run"]
    slice_heads = runs.filter("kept").select(
        struct(*run_key).alias("key"),
        "range",
        content.alias("content"),
        "doc_id",
        "group_size",
    )
    group_info = struct("keep_id", "group_size", "kept").alias("whole")
    # Small enough to broadcast: one row per slice, and no more slices than splitters.
    merged_groups = _mark_adjacent_duplicates(
        slice_heads, ["range"], keep_order
    ).select("key.*", group_info)
    joined = runs.join(broadcast(merged_groups), run_key).withColumns(
        {
            "keep_id": col("whole.keep_id"),
            "group_size": col("whole.group_size"),
            "kept": col("kept") & col("whole.kept"),
        }
    )
    return joined.drop("whole")


def _range_key(content: Column) -> Column:
    # A prefix plus a hash keeps the splitters short while still separating texts that start with
    # the same boilerplate.
    return concat(
        F.hex(substring(content, 1, _SPLITTER_BYTES)), F.hex(xxhash64(content))
    )


def _sample_splitters(df: DataFrame, content: Column) -> Counter[str]:
    """Return the sorted range start keys, each with the number of ranges it spans."""
    n_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    # Sampling by doc_id would select either all or none of the rows that share an id.
    numbered = df.withColumn("place", monotonically_increasing_id())
    keyed = numbered.select("place", _range_key(content).alias("key"))
    sample = bounded_sample(keyed, n_ranges * _SAMPLES_PER_RANGE, by=["place"]).select(
        "key"
    )
    return Counter(
        ["", *sorted(row.key for row in sample.collect())[::_SAMPLES_PER_RANGE]]
    )


def _assign_ranges(
    df: DataFrame, content: Column, splitter_counts: Counter[str]
) -> DataFrame:
    """Add the ``range`` and ``slice`` (salt) columns. Hot keys get negative range ids."""
    keyed = df.withColumn("key", _range_key(content))
    splitters = split(lit(",".join(splitter_counts)), ",")
    slice_counts = split(lit(",".join(map(str, splitter_counts.values()))), ",").cast(
        "array<int>"
    )

    def bisect(low: Column, step: Column) -> Column:
        return when(get(splitters, low + step) <= col("key"), low + step).otherwise(low)

    steps = lit([1 << n for n in reversed(range(len(splitter_counts).bit_length()))])
    range_id = col("range")
    is_hot_key = (get(splitters, range_id) == col("key")) & (
        get(slice_counts, range_id) > 1
    )
    # Salting by source partition spreads even identical rows and is stable across task retries.
    salt = pmod(xxhash64("doc_id", spark_partition_id()), get(slice_counts, range_id))
    return keyed.withColumn("range", aggregate(steps, lit(0), bisect)).select(
        *df.columns,
        when(is_hot_key, -range_id).otherwise(range_id).alias("range"),
        when(is_hot_key, salt).otherwise(0).alias("slice"),
    )


def _mark_adjacent_duplicates(
    df: DataFrame, partition_cols: list[str], keep_order: Column
) -> DataFrame:
    """Sort each partition, number its runs of equal ``content`` and flag each run's first row."""
    sorted_window = Window.partitionBy(*partition_cols).orderBy("content", keep_order)
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = ~lag("content").over(sorted_window).eqNullSafe(col("content"))
    numbered = df.withColumn("kept", is_run_start).withColumn(
        "run", count_if("kept").over(cumulative_window)
    )
    run_window = Window.partitionBy(*partition_cols, "run")
    return numbered.withColumns(
        {
            "keep_id": F.max(when(col("kept"), col("doc_id"))).over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )
