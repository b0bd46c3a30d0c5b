"""Tests for substring deduplication against a brute-force sliding-window count in Python."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from rostrum.llm import jobs
from rostrum.llm.suffix_dedup import cap_duplicate_rows, remove_duplicate_substrings
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    documents,
    generate_prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, settings


def brute_force(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[n : n + size] for _, text in texts for n in range(len(text) - size + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - size + 1):
            if counts[text[n : n + size]] > 1:
                duplicate_mask[n : n + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_texts(size, n_documents=120):
    """Generate texts from random letters, periodic runs and shared substrings of about ``size`` bytes."""
    rng = random.Random(size)
    source = "".join(rng.choices("abcé ", k=12 * size))
    boilerplate = "".join(rng.choices("xyz", k=size + 3))

    def generate_segment():
        length = max(
            1, rng.choice([size - 1, size, size + 1, rng.randint(1, 3 * size)])
        )
        start = rng.randrange(len(source))
        pattern = "".join(rng.choices("pq", k=rng.randint(1, 9)))
        random_text = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, size)))
        return rng.choice(
            [
                source[start:][:length],
                (pattern * length)[:length],
                boilerplate,
                random_text,
            ]
        )

    return [
        (n, "".join(generate_segment() for _ in range(rng.randint(0, 5))))
        for n in range(n_documents)
    ]


@pytest.mark.parametrize("size", [2, 9, 50, 400])
def test_removes_exactly_the_duplicate_windows(spark, size):
    rows = generate_overlapping_texts(size)
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), size),
        brute_force(rows, size),
    )


def test_handles_groups_spanning_batches_tasks_and_slices(spark, no_broadcasts):
    rows = generate_overlapping_texts(64)
    with settings(spark, SMALL_BATCH_SETTINGS):
        result_df = remove_duplicate_substrings(
            documents(spark, rows).repartition(5), 64, anchors_per_slice=2
        )
        assert_same_rows(result_df, brute_force(rows, 64))


def test_handles_edge_case_rows(spark):
    shared_text = generate_prose(1, 200).encode("ascii", "ignore").decode()
    long_text = generate_prose(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        *[(5, generate_prose(3, 150))] * 3,
        (None, generate_prose(4, 150)),
        (None, f"<{shared_text[:400]}>"),
        (0, f"({shared_text[:400]})"),
        (0, f"({shared_text[500:899]})"),
        (6, f"<{shared_text[500:899]}>"),
        (7, long_text + "|" + long_text[130_000:133_000]),
        # If concatenated, these two documents would duplicate a substring of long_text.
        (8, generate_prose(5, 150) + long_text[5_000:5_300]),
        (9, long_text[5_300:5_600] + generate_prose(6, 150)),
        (10, "a" * 400),
        (11, "b" * 401),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "spans", "variant", "start", "kept"
    )
    expected = list(brute_force(rows, 400))
    assert [doc_id for doc_id, _, spans, _ in expected if spans] == [
        5,
        5,
        5,
        None,
        0,
        7,
        11,
    ]
    assert_same_rows(remove_duplicate_substrings(input_df.coalesce(1), 400), expected)


def test_handles_long_periodic_text_and_heavily_duplicated_row(spark):
    rows = [(1, "<" + "ab " * 300_000 + ">"), *[(2, generate_prose(7, 80))] * 700]
    result_df = remove_duplicate_substrings(documents(spark, rows), 400)
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, b"<>"), *[(2, b"")] * 700]
    )


def test_caps_duplicate_rows_at_two_before_shuffle(spark):
    expected = [*[(1, 7, "often")] * 2, *[(1, 8, "twice")] * 2, (2, 7, "once")]
    input_df = make_df(
        spark,
        expected + [expected[0]] * 500,
        "doc_key bigint, variant int, text string",
    )
    capped_df = cap_duplicate_rows(input_df)
    assert re.search("WindowGroupLimit.*Partial", physical_plan(capped_df))
    assert_same_rows(capped_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, []), 400).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in brute_force(
            sample_texts(small_dir), 400
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
