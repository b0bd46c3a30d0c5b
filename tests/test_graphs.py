"""Test ID linkage, squad networks and committee ratings against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from rostrum.jobs import linkage, reports
from rostrum.operators.components import connected_components, build_edges_within_groups
from rostrum.operators.rating import rate_competitors
from rostrum.plans import identity
from tests import brute_force
from tests.brute_force import MEDALS, MISSING
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    read_rows,
    settings,
)


def make_mixed_graph():
    rng = random.Random(5)
    ids = rng.sample(range(-(2**40), 2**40), 400)
    chain = list(zip(ids[:120], ids[1:121]))
    star = [(ids[121], leaf) for leaf in ids[122:240]]
    random_edges = [tuple(rng.choices(ids[240:380], k=2)) for _ in range(80)]
    return ids, [*chain, *star, *random_edges, chain[0], (ids[399], ids[399])]


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_components_of_chains_stars_and_isolated_nodes(spark, links_per_batch):
    ids, edges = make_mixed_graph()
    nodes_df = make_df(spark, [(node,) for node in ids * 2], "id bigint")
    edges_df = make_df(spark, edges, "a bigint, b bigint")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        components_df = connected_components(nodes_df, edges_df)
    assert_same_rows(components_df, brute_force.components(ids, edges))


def test_contraction_converges_without_broadcasts(spark, no_broadcasts):
    edges = [(0, 1), (1, 2), (2, 3), (3, 4), (6, 7)]
    components_df = connected_components(
        spark.range(9), make_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, brute_force.components(range(9), edges))


def test_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(30_000).selectExpr(
        "id % 10000 AS id", "'everyone' AS squad"
    )
    assert build_edges_within_groups(members_df, ["squad"]).count() == 9_999


def test_squad_networks(spark, awkward_dir):
    def are_teammates(a, b):
        return all(
            a[key] == b[key] and a[key] not in MISSING for key in identity.SQUAD_KEY
        )

    rows = brute_force.read_distinct_entries(awkward_dir)
    expected = brute_force.connected_components_of_rows(rows, are_teammates)
    assert_same_rows(linkage.squad_networks(spark, awkward_dir), expected)


def test_link_athlete_ids(spark, awkward_dir):
    def get_match_key(row):
        key_values = [row[key] for key in ("name", "sex", "noc")]
        if None in (row["year"], row["age"]) or any(
            v in MISSING or not v.strip(" ") for v in key_values
        ):
            return None
        return row["name"].strip(" ").lower(), row["sex"], row["noc"]

    def is_same_person(a, b):
        keys_match = a["person"] and a["person"] == b["person"]
        return keys_match and abs(a["year"] - a["age"] - b["year"] + b["age"]) <= 1

    rows = [
        row | {"person": get_match_key(row)}
        for row in brute_force.read_distinct_entries(awkward_dir)
    ]
    expected = brute_force.connected_components_of_rows(rows, is_same_person)
    assert_same_rows(linkage.link_athlete_ids(spark, awkward_dir), expected)


def test_links_consecutive_birth_years_transitively_but_not_across_gaps(spark):
    rows = [
        make_entry(id=age, age=str(age), name="Émile Example")
        for age in (20, 21, 22, 24)
    ]
    rows += [
        make_entry(id=25, age="25", name=" ÉMILE EXAMPLE"),
        make_entry(id=26, name="Emile Example"),
    ]
    expected = [
        (20, 20, 3),
        (21, 20, 3),
        (22, 20, 3),
        (24, 24, 2),
        (25, 24, 2),
        (26, 26, 1),
    ]
    assert_same_rows(identity.link_athlete_ids(make_entries_df(spark, rows)), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_committee_strength(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tiers = defaultdict(dict)
    for row in read_rows(data_dir):
        if all(row[key] not in MISSING for key in ("games", "event", "noc")):
            contest_tiers = tiers[row["games"], row["event"]]
            tier = MEDALS.index(row["medal"]) if row["medal"] in MEDALS else -1
            contest_tiers[row["noc"]] = max(tier, contest_tiers.get(row["noc"], -1))
    assert_same_rows(
        reports.committee_strength(spark, data_dir),
        brute_force.compute_strengths(tiers),
    )


def test_ratings_with_undefeated_and_unopposed_competitors(spark):
    rng = random.Random(2)
    names = "abcdefghijkl"
    tiers = {
        contest: {name: rng.randint(1, 4) for name in names} for contest in range(40)
    }
    tiers |= {40: {"unbeaten": 4, "a": 1}, 41: {"alone": 1}}
    rows = [
        (contest, *result)
        for contest, contest_tiers in tiers.items()
        for result in contest_tiers.items()
    ]
    results_df = make_df(spark, rows, "contest int, competitor string, tier int")
    assert_same_rows(
        rate_competitors(results_df, ["contest"]), brute_force.compute_strengths(tiers)
    )
