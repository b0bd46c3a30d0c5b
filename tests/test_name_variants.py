"""Tests for fuzzy name matching. All names and typos are synthetic."""

import random
import string

from rostrum.operators.skew import ROWS_PER_TASK_SETTING
from rostrum.plans.archive import read_raw_entries
from rostrum.plans.name_variants import find_variants
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    physical_plan,
    settings,
    shuffled_bytes,
    to_tuples,
)

ATHLETE_NAME = "Renée Maria Kolbrück"


def test_detects_each_variant_type_without_false_positives(spark):
    variants = {
        "RENÉE  MARIA KOLBRÜCK ": "case or spacing",
        "Renee-Maria Kolbruck": "accents or punctuation",
        "Rene\u0301e Maria Kolbru\u0308ck": "accents or punctuation",
        "Kolbrück, Renée Maria": "word order",
        "Renée Maria Kolbrückk": "one letter",
        "Zolbrück Renée Maria": "one letter",
        "Renée Maira Kolbrück": "one letter",
    }
    misspelt_name = "Renée Maria Kolbrük"
    rows = [
        make_entry(id=1, name=ATHLETE_NAME),
        make_entry(id=1, name=ATHLETE_NAME),
        *[make_entry(id=i, name=name) for i, name in enumerate(variants, 10)],
        make_entry(id=20, name=misspelt_name, year=2005, age="30", sport="Fencing"),
        make_entry(id=30, name=ATHLETE_NAME),
        make_entry(id=31, name=misspelt_name, age="27"),
        make_entry(id=32, name=misspelt_name, sex="M"),
        make_entry(id=33, name=misspelt_name, noc="SOU"),
        make_entry(id=34, name="Renée Marta Kolbrand"),
        make_entry(id=None, name=misspelt_name),
        *[
            make_entry(id=i, name=name)
            for i, name in enumerate([None, "", "NA", "?", "!"], 40)
        ],
    ]
    matches_df = find_variants(make_entries_df(spark, rows))
    expected = [
        (i, 1, difference, True) for i, difference in enumerate(variants.values(), 10)
    ]
    assert_same_rows(
        matches_df.select("id", "matched_id", "difference", "same_sport"),
        [*expected, (20, 1, "one letter", False), (30, 1, "same spelling", True)],
    )


def test_exact_matches_to_lowest_id_are_reported_only_when_a_variant_exists(spark):
    rows = [
        make_entry(id=1, name=ATHLETE_NAME),
        make_entry(id=2, name=ATHLETE_NAME),
        make_entry(id=3, name=ATHLETE_NAME.upper()),
        make_entry(id=4, name=ATHLETE_NAME, age="50"),
        make_entry(id=5, name=ATHLETE_NAME, age="50"),
        make_entry(id=6, name="Tom Berger"),
        make_entry(id=7, name="Tom Berger", age="NA"),
        make_entry(id=8, name="Tmo Berger", age="NA"),
    ]
    matches_df = find_variants(make_entries_df(spark, rows)).select(
        "id", "matched_id", "difference"
    )
    expected_with_birth_year = [(2, 1, "same spelling"), (3, 1, "case or spacing")]
    assert_same_rows(
        matches_df,
        [*expected_with_birth_year, (7, 6, "same spelling"), (8, 7, "one letter")],
    )


def test_shared_spelling_does_not_suppress_id_pair_or_its_variant(spark):
    names = [(1, ATHLETE_NAME), (2, ATHLETE_NAME), (2, ATHLETE_NAME.upper())]
    names += [(3, "Tom Berger"), (3, "Tom Bergre"), (4, "Tom Berger")]
    matches_df = find_variants(
        make_entries_df(spark, [make_entry(id=i, name=name) for i, name in names])
    )
    assert_same_rows(
        matches_df.select("id", "matched_id", "difference"),
        [(2, 1, "case or spacing"), (4, 3, "same spelling")],
    )


def test_match_requires_same_sport_when_birth_years_are_missing(spark):
    rows = [
        make_entry(id=1, name=ATHLETE_NAME, age="NA", sport="Fencing"),
        make_entry(id=2, name=ATHLETE_NAME.upper(), age=None),
        make_entry(id=3, name=ATHLETE_NAME.lower(), year=None),
    ]
    assert to_tuples(
        find_variants(make_entries_df(spark, rows)).select("id", "matched_id")
    ) == [(3, 2)]


def test_detects_short_word_spacing_and_double_letter_variants(spark):
    pairs = {
        ("Tom Berger", "Tmo Berger"): "one letter",
        ("Anna Maria Berg", "AnnaMaria Berg"): "case or spacing",
        ("Jan van der Berg", "Jan Vanderberg"): "case or spacing",
        ("Hans Strauß", "Hans Strauss"): "accents or punctuation",
    }
    names = [name for pair in pairs for name in pair] + ["Ed Berger", "Tmo Burger"]
    matches_df = find_variants(
        make_entries_df(
            spark, [make_entry(id=i, name=name) for i, name in enumerate(names)]
        )
    )
    expected = [(*pair, difference) for pair, difference in pairs.items()]
    expected += [("Tmo Berger", "Tmo Burger", "one letter")]
    assert_same_rows(matches_df.select("matched_name", "name", "difference"), expected)


def test_missing_birth_year_matches_any_birth_year_in_same_sport(spark):
    rows = [
        make_entry(id=1, name="Renée Kolb"),
        make_entry(id=2, name="Kolb Renee", age="NA"),
        make_entry(id=3, name="RENEE KOLB", age="50"),
        make_entry(id=4, name="Renee Kolb", age="70", sport="Fencing"),
    ]
    matches_df = find_variants(make_entries_df(spark, rows)).select(
        "id", "matched_id", "birth_year"
    )
    assert_same_rows(matches_df, [(2, 1, None), (3, 2, 1951)])


def test_detects_injected_typos_at_any_position(spark):
    rng = random.Random(4)

    def generate_words(n_words):
        return [
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(n_words)
        ]

    rows, expected_pairs = [], set()
    for i in range(300):
        words = generate_words(400 if i == 0 else rng.randint(1, 4))
        rows.append(make_entry(id=i, name=" ".join(words)))
        if i % 2 == 0:
            position = rng.randrange(7)
            replacement = rng.choice(["", "7", f"7{words[-1][position]}"])
            words[-1] = words[-1][:position] + replacement + words[-1][position + 1 :]
            rows.append(
                make_entry(id=1_000 + i, name=" ".join(rng.sample(words, len(words))))
            )
            expected_pairs.add((1_000 + i, i))
    assert_same_rows(
        find_variants(make_entries_df(spark, rows)).select("id", "matched_id"),
        expected_pairs,
    )


def test_very_long_name_is_matched_on_full_string(spark):
    name = " ".join(f"word{i}" for i in range(20_000))
    rows = [
        make_entry(id=i, name=text)
        for i, text in enumerate([name, name.upper(), f"{name} junior"])
    ]
    assert to_tuples(
        find_variants(make_entries_df(spark, rows)).select("id", "matched_id")
    ) == [(1, 0)]


def test_common_name_yields_one_match_per_additional_id(spark):
    rows = [
        make_entry(id=i, name=ATHLETE_NAME.upper() if i % 2 else ATHLETE_NAME)
        for i in range(2_000)
    ]
    matches = to_tuples(
        find_variants(make_entries_df(spark, rows)).select("id", "matched_id")
    )
    assert sorted(matches) == [(i, 0) for i in range(1, 2_000)]


def test_blocking_keys_do_not_inflate_shuffle_size(spark, medium_dir, no_broadcasts):
    entries_df = read_raw_entries(spark, medium_dir)
    baseline_bytes = shuffled_bytes(spark, entries_df.distinct)
    assert shuffled_bytes(spark, lambda: find_variants(entries_df)) < 2 * baseline_bytes


def test_skew_handling_for_common_names_does_not_change_matches(spark):
    names = ["Tom Berger", "Tom Bergre", "TOM BERGER", "Tom Kolb"] * 50 + [
        ATHLETE_NAME,
        ATHLETE_NAME.upper(),
    ]
    ages = ["24", "NA", "26", "40", "25", "24", "23"]
    rows = [
        make_entry(id=i, name=name, age=ages[i % 7]) for i, name in enumerate(names)
    ]
    expected = to_tuples(find_variants(make_entries_df(spark, rows)))
    with settings(spark, {ROWS_PER_TASK_SETTING: 800}):
        matches_df = find_variants(make_entries_df(spark, rows))
    assert "Union" in physical_plan(matches_df)
    assert (201, 200) in [row[:2] for row in expected]
    assert_same_rows(matches_df, expected)


def test_long_names_are_returned_in_full_but_not_shuffled_per_word(spark):
    prefix = " ".join(f"word{i}" for i in range(2_000))
    names = [(1, f"{prefix} BERGER"), (1, f"{prefix} Berger"), (2, f"{prefix} Bergre")]
    entries_df = make_entries_df(
        spark, [make_entry(id=i, name=name) for i, name in names]
    )
    matches_df = find_variants(entries_df)
    assert to_tuples(matches_df.select("id", "name", "matched_id", "matched_name")) == [
        names[2] + names[0]
    ]
    assert shuffled_bytes(spark, lambda: matches_df) < 100 * len(prefix)
