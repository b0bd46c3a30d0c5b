"""Tests for SimHash near-deduplication against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rostrum.llm import bk_tree, jobs, simhash
from tests.llm.support import (
    documents,
    generate_prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan, to_tuples


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, near_pairs(distinct, 3))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def clustered_fingerprints():
    """Generate random-walk fingerprints plus one dense cluster with about a third of the total."""
    rng, fingerprints = random.Random(0), [0]
    for n in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if n % 10 else rng.getrandbits(64)
        )
    fingerprints += [
        fingerprints[1] ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        for _ in range(300)
    ]
    return np.unique(np.array(fingerprints, np.uint64))


@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints()
    queries = np.concatenate([fingerprints[::3], ~fingerprints[:5]])
    batches = bk_tree.search(bk_tree.build(fingerprints), queries, radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert sorted(actual) == list(zip(*expected))


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 1e6, 1e9]))
def test_near_fingerprints_match_under_a_block_mask_at_any_scale(bits, n_keys):
    difference = sum(1 << bit for bit in bits)
    assert any(mask & difference == 0 for mask in simhash.block_masks(3, n_keys))


@pytest.mark.parametrize(
    "radius, tree_size, broadcast", [(3, 512, True), (4, 16, False)]
)
def test_connected_components_match_brute_force(
    spark, request, radius, tree_size, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    fingerprints = clustered_fingerprints().view(np.int64).tolist()
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges_df = simhash.link_fingerprints(fingerprints_df, radius, tree_size)
    assert ("BroadcastExchange" in physical_plan(edges_df)) == broadcast
    pairs = near_pairs(fingerprints, radius)
    assert connected_components(
        fingerprints, to_tuples(edges_df)
    ) == connected_components(fingerprints, pairs)
    assert edges_df.count() < len(pairs) / 2


@pytest.mark.parametrize("radius, is_split", [(3, True), (12, False)])
def test_splitting_oversized_shard_keeps_near_fingerprints_colocated(
    spark, radius, is_split
):
    rng = np.random.default_rng(0)
    bits = rng.random((1_500, 64)) < np.where(np.arange(64) % 3, 0.002, 0.3)
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.int64))
    sharded_df = make_df(
        spark,
        [(n, 0) for n in fingerprints.tolist()],
        "fingerprint bigint, shard bigint",
    )
    split_pdf = simhash.split_oversized_shards(
        sharded_df, radius, tree_size=8
    ).toPandas()

    shares_shard = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for _, members in split_pdf.groupby("shard").fingerprint:
        indices = fingerprints.searchsorted(members)
        shares_shard[np.ix_(indices, indices)] = True
    assert shares_shard[
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    ].all()
    assert (split_pdf.n_trees.max() <= 16 and shares_shard.mean() < 0.25) == is_split


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(0, 70_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two words"),
        (3, "Two words"),
        (None, "two  WORDS"),
    ]
    rows += [
        (None, "no id"),
        (5, long_text + " more"),
        (4, long_text),
        (4, "same id, other text"),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "fingerprint", "variant", "document"
    )
    actual = to_tuples(simhash.find_near_duplicates(input_df))
    assert_same_rows(
        [(doc_id, bits % 2**64, min_id) for doc_id, bits, min_id in actual],
        brute_force(rows),
    )

    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (0, 2, 5, 7, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_dir):
    rows = sample_texts(medium_dir)
    expected = [
        (doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in brute_force(rows)
    ]
    assert_same_rows(jobs.near_copies(spark, medium_dir), expected)
