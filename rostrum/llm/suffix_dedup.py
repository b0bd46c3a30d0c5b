"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

A *window* is a substring of ``min_length`` bytes. Ranking the suffix at every byte would shuffle
about 100x the corpus size, so each window is represented by its *anchor* (minimizer): the position
with the smallest n-gram hash among its leading positions. The anchor depends only on the window's
bytes, so identical windows have their anchors at the same offset and no duplicate is missed.

1. Rank the suffix at each anchor by a 128-bit BLAKE2 digest of its leading bytes (the *seed*).
2. Apply prefix doubling (pair, sort, rerank) until each suffix is unique or its ranked prefix
   reaches ``min_length``. Prefixes that are still tied are duplicates, and cover nearly all of the
   bytes to remove.
3. Find the exact boundaries of each duplicate, which lie between anchors. The bytes flanking
   equally ranked prefixes are compared only at these boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rostrum.llm.arrays import flatten
from rostrum.llm.frames import Scratch, evaluate_once, text_bytes
from rostrum.llm.prefix_doubling import (
    DOCUMENT_COLUMNS,
    RANK_PAIR_COLUMNS,
    POSITION_COLUMNS,
    pair_with_successors,
    rerank,
)
from rostrum.operators.skew import Lookup

# Approximate limit on the number of equally ranked anchors compared in memory at once.
ANCHORS_PER_SLICE = 1_000

# Process text in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
_ROWS_PER_BATCH = 10_000
# Fibonacci hashing multiplier (2**64 / golden ratio, odd), which mixes the high bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOCUMENT_FIELDS = [("doc_key", pa.int64()), ("variant", pa.int32())]
_ANCHORS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    + [(name, pa.int32()) for name in ("start", "hop", "before", "after")]
    + [(name, pa.int64()) for name in RANK_PAIR_COLUMNS]
)
_MATCHES_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    + [("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]
)


class _Sampling(NamedTuple):
    """Sizes, in bytes, used for anchor selection and initial ranking."""

    window: int
    reach: int  # number of leading positions in a window that are anchor candidates
    gram: int  # length of the n-gram hashed at each position
    seed: int  # prefix length for the initial rank; still fits in the window after one doubling

    @classmethod
    def for_window(cls, window: int) -> "_Sampling":
        reach = max(1, window // 4)
        gram = min(8, reach // 2)
        return cls(window, reach, gram, (window - reach + 1 + gram) // 2)


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int, anchors_per_slice: int = ANCHORS_PER_SLICE
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``,
    the maximal removed ``spans`` (``start`` and exclusive ``end`` as UTF-8 byte offsets) and the
    ``kept`` bytes. A span boundary may split a character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than ``min_length`` is left unchanged. Duplicate
    rows count as duplicate text. Rows with null or duplicate ids are distinguished by their text.
    Other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = documents.select(
        "doc_id",
        coalesce(col("doc_id").cast("bigint"), xxhash64(text_bytes())).alias("doc_key"),
        F.hash(text_bytes()).alias("variant"),
        text_bytes().alias("text"),
    )
    spans = _find_repeated_spans(
        texts, _Sampling.for_window(min_length), anchors_per_slice
    )
    empty_spans = array().cast(spans.rows.schema["spans"].dataType)
    with_spans = spans.join(texts, "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )

    def extract_retained_segments(text: Column) -> Column:
        return zip_with(
            array_prepend("spans.end", 0),
            array_append("spans.start", octet_length(text)),
            lambda start, end: _slice_bytes(text, start, end).cast("string"),
        )

    return with_spans.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        array_join(evaluate_once("text", extract_retained_segments), "")
        .cast("binary")
        .alias("kept"),
    )


def cap_duplicate_rows(texts: DataFrame) -> DataFrame:
    """Return at most two copies of each document's key and ``text``.

    Two copies already mark the whole text as duplicated; more would only skew the task that
    processes the document. Spark drops the extra copies before the shuffle, and shuffles only the
    keys of all other rows.
    """
    counts = texts.groupBy(*DOCUMENT_COLUMNS).count()
    hot_keys = Lookup(
        counts.where("count > 2").drop("count"), DOCUMENT_COLUMNS, n_rows=count("*")
    )
    texts = texts.select(*DOCUMENT_COLUMNS, "text")
    if not hot_keys.totals["n_rows"]:
        return texts
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_COLUMNS).orderBy(octet_length("text"))
    )
    capped = (
        hot_keys.join(texts, "semi")
        .withColumn("number", row_number)
        .where("number <= 2")
    )
    return hot_keys.join(texts, "anti").union(capped.drop("number"))


def _find_repeated_spans(
    texts: DataFrame, sampling: _Sampling, anchors_per_slice: int
) -> Lookup:
    """Return the sorted duplicate ``spans`` for each document that has any."""
    texts = cap_duplicate_rows(texts.where(octet_length("text") >= sampling.window))
    covers_window = col("length") >= sampling.window
    with Scratch(texts.sparkSession) as scratch:
        with Scratch(texts.sparkSession) as seed_scratch:
            seeds = texts.mapInArrow(
                partial(_extract_anchors, sampling), from_arrow_schema(_ANCHORS_SCHEMA)
            )
            ranked = rerank(seed_scratch.store(seeds), scratch)
        ranked = ranked.withColumn("length", lit(sampling.seed))
        candidates = ranked = rerank(
            pair_with_successors(ranked, sampling.window), scratch
        )
        duplicates = ranked.where(covers_window)
        while not ranked.where(~covers_window).isEmpty():
            ranked = rerank(pair_with_successors(ranked, sampling.window), scratch)
            duplicates = duplicates.unionByName(ranked.where(covers_window))

        end_col = (col("start") + col("length")).alias("end")
        confirmed_spans = scratch.store(
            _merge_spans(duplicates.select(*DOCUMENT_COLUMNS, "start", end_col))
        )
        anchors = _anchors_to_compare(
            candidates, confirmed_spans, sampling, anchors_per_slice, scratch
        )
        spans = _merge_spans(
            confirmed_spans.unionByName(
                _find_repeated_boundary_spans(anchors, texts, sampling, scratch)
            )
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return Lookup(
            spans.groupBy(*DOCUMENT_COLUMNS).agg(sorted_spans.alias("spans")),
            DOCUMENT_COLUMNS,
        )


def _extract_anchors(
    sampling: _Sampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per anchor.

    ``before`` and ``after`` give the number of bytes the anchor's windows cover on either side.
    ``hop`` is the offset to the last anchor determined solely by the seed's bytes.
    """
    window, reach, gram, seed = sampling
    last_minimizer_offset = seed - gram - reach + 1
    for batch in batches:
        data, offsets = flatten(batch["text"])
        for chunk_start in range(0, len(data), _CHUNK_BYTES):
            base = max(0, chunk_start - reach)
            chunk = data[base : chunk_start + _CHUNK_BYTES + seed].tobytes()
            minimizers = _minimizer_positions(chunk, sampling)
            run_bounds = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
            anchors, first_window, last_window = (
                minimizers[run_bounds[:-1]],
                run_bounds[:-1],
                run_bounds[1:] - 1,
            )
            row_idx = offsets[:-1].searchsorted(base + anchors, "right") - 1
            start = base + anchors - offsets[row_idx]
            remaining = offsets[row_idx + 1] - base - anchors
            before = np.minimum(anchors - first_window, start)
            after = np.minimum(last_window + window - anchors, remaining)

            is_valid = (
                (base + anchors) // _CHUNK_BYTES == chunk_start // _CHUNK_BYTES
            ) & (remaining >= seed)
            anchors = anchors[is_valid]
            hop = minimizers[anchors + last_minimizer_offset] - anchors
            digests = b"".join(
                [_digest(chunk[pos : pos + seed]) for pos in anchors.tolist()]
            )
            digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_keys = [
                batch[name].take(row_idx[is_valid]) for name in DOCUMENT_COLUMNS
            ]
            columns = [
                *doc_keys,
                start[is_valid],
                hop,
                before[is_valid],
                after[is_valid],
                *digest_halves,
            ]
            yield pa.record_batch(columns, schema=_ANCHORS_SCHEMA)


def _minimizer_positions(chunk: bytes, sampling: _Sampling) -> np.ndarray:
    """For each offset, return the leftmost minimum-hash position among the next ``reach``."""
    _, reach, gram, _ = sampling
    size = len(chunk) + reach
    ngrams = np.ndarray(size, "<u8", chunk + bytes(reach + 8), strides=1)
    keys = (ngrams & np.uint64(256**gram - 1)) * _HASH_MULTIPLIER
    keys &= np.uint64(0xFFFFFFFF << 32)
    keys |= np.arange(size, dtype=np.uint64)
    covered = 1
    while step := min(covered, reach - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.int32)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*DOCUMENT_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        *DOCUMENT_COLUMNS, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _anchors_to_compare(
    candidates: DataFrame,
    confirmed_spans: DataFrame,
    sampling: _Sampling,
    anchors_per_slice: int,
    scratch: Scratch,
) -> DataFrame:
    """Return all anchors of each rank that has a window not covered by ``confirmed_spans``."""
    anchors = candidates.where(col("before") + col("after") >= sampling.window)
    anchor_ranges = anchors.select(
        *DOCUMENT_COLUMNS,
        (col("start") - col("before")).alias("start"),
        (col("start") + col("after")).alias("needed"),
        "rank",
    )
    window_spec = Window.partitionBy(*DOCUMENT_COLUMNS).orderBy("start")
    is_uncovered = coalesce(F.max("end").over(window_spec) < col("needed"), lit(True))
    flagged = anchor_ranges.unionByName(
        confirmed_spans, allowMissingColumns=True
    ).withColumn("is_open", is_uncovered)
    ranks = (
        flagged.where(col("rank").isNotNull())
        .groupBy("rank")
        .agg(
            F.max("is_open").alias("is_open"),
            ceil(count("*") / anchors_per_slice).alias("n_slices"),
        )
    )
    # Both sides are freshly shuffled, so AQE's skew join handling can split a hot rank.
    return anchors.join(scratch.store(ranks.where("is_open").drop("is_open")), "rank")


def _find_repeated_boundary_spans(
    anchors: DataFrame, texts: DataFrame, sampling: _Sampling, scratch: Scratch
) -> DataFrame:
    """Return the spans of duplicate windows around ``anchors``."""
    with_flanks = _with_flanks(anchors, texts, sampling)
    salted = with_flanks.withColumn(
        "slice", pmod(xxhash64(*DOCUMENT_COLUMNS, "start"), "n_slices")
    )
    partitioned = salted.repartition("rank", "slice").sortWithinPartitions(
        "rank", "slice"
    )
    compare = partial(_compare_slices, sampling.window)
    matches = scratch.store(
        partitioned.mapInArrow(compare, from_arrow_schema(_MATCHES_SCHEMA))
    )

    # Each slice emits a window's digest at most once, however often the window occurs.
    n_slices = count("*").over(Window.partitionBy("digest"))
    cross_slice_matches = (
        matches.where("digest IS NOT NULL")
        .withColumn("n", n_slices)
        .where("n > 1")
        .drop("n")
    )
    return (
        matches.where("digest IS NULL").unionByName(cross_slice_matches).drop("digest")
    )


def _with_flanks(
    anchors: DataFrame, texts: DataFrame, sampling: _Sampling
) -> DataFrame:
    """Add ``flanks``: the bytes of an anchor's windows before and after its ranked prefix.

    Texts are joined to their anchors by chunk, so a very long text is spread across tasks.
    """
    chunk_index = floor(col("start") / _CHUNK_BYTES).cast("int").alias("stretch")
    fields = ["rank", "n_slices", "start", "length", "before"]
    anchors_by_chunk = anchors.groupBy(*DOCUMENT_COLUMNS, chunk_index).agg(
        collect_list(struct(*fields, "after")).alias("anchors")
    )

    def get_chunk_start(index: Column) -> Column:
        return greatest(index * _CHUNK_BYTES - sampling.reach, lit(0))

    def split_into_chunks(text: Column) -> Column:
        chunk_indices = sequence(
            lit(0), (octet_length(text) / _CHUNK_BYTES).cast("int")
        )
        size = sampling.reach + _CHUNK_BYTES + sampling.window
        return transform(
            chunk_indices,
            lambda index: substring(text, get_chunk_start(index) + 1, size),
        )

    def add_flanks(chunk: Column) -> Column:
        def add_anchor_flanks(anchor: Column) -> Column:
            offset = anchor.start - get_chunk_start(col("stretch"))
            left = _slice_bytes(chunk, offset - anchor.before, offset)
            right = _slice_bytes(chunk, offset + anchor.length, offset + anchor.after)
            anchor_cols = [anchor[name].alias(name) for name in fields]
            return struct(*anchor_cols, concat(left, right).alias("flanks"))

        return transform("anchors", add_anchor_flanks)

    chunks = posexplode(evaluate_once("text", split_into_chunks)).alias(
        "stretch", "excerpt"
    )
    joined = texts.select(*DOCUMENT_COLUMNS, chunks).join(
        anchors_by_chunk, [*DOCUMENT_COLUMNS, "stretch"]
    )
    return joined.select(
        *DOCUMENT_COLUMNS, inline(evaluate_once("excerpt", add_flanks))
    )


def _compare_slices(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        column_groups = [
            ("rank", "slice", "n_slices", "length"),
            ("before", "flanks"),
            POSITION_COLUMNS,
        ]
        values = {name: np.asarray(batch[name]).tolist() for name in batch.column_names}
        return zip(*[zip(*[values[name] for name in group]) for group in column_groups])

    def iter_matches() -> Iterator[tuple]:
        rows = chain.from_iterable(map(iter_rows, batches))
        for (rank, _, n_slices, prefix_length), slice_rows in groupby(
            rows, itemgetter(0)
        ):
            positions_by_context = defaultdict(list)
            for _, context, position in slice_rows:
                positions_by_context[context].append(position)
            yield from _compare_flanks(
                positions_by_context,
                window,
                prefix_length,
                rank if n_slices > 1 else None,
            )

    matches = iter_matches()
    while spans := list(islice(matches, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*spans)), schema=_MATCHES_SCHEMA)


def _compare_flanks(
    positions_by_context: dict[tuple[int, bytes], list],
    window: int,
    prefix_length: int,
    split_rank: int | None,
) -> Iterator[tuple]:
    """Yield duplicate spans around equally ranked anchors, whose windows differ only in the flanks.

    If the rank is split across slices, also yield each distinct window once with a digest, so it
    can be matched against the other slices.
    """
    flank_width = window - prefix_length
    window_groups = [
        [
            (before - i, flanks[i : i + flank_width])
            for i in range(len(flanks) - flank_width + 1)
        ]
        for before, flanks in positions_by_context
    ]
    counts = Counter(chain.from_iterable(window_groups))
    for window_keys, positions in zip(window_groups, positions_by_context.values()):
        if duplicates := (
            window_keys
            if len(positions) > 1
            else [key for key in window_keys if counts[key] > 1]
        ):
            for *doc_key, start in positions:
                yield *doc_key, start - duplicates[0][0], start - duplicates[-1][
                    0
                ] + window, None
    if split_rank is not None:
        pairs = zip(window_groups, positions_by_context.values())
        position_by_window = {
            key: positions[0] for window_keys, positions in pairs for key in window_keys
        }
        for (anchor_offset, flanks), (*doc_key, start) in position_by_window.items():
            digest = _digest(b"%d %d %b" % (split_rank, anchor_offset, flanks))
            yield *doc_key, start - anchor_offset, start - anchor_offset + window, digest


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return substring(text, start + 1, end - start)


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()
