import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrays_overlap, col, lit

from rostrum.functions import significance
from rostrum.functions.conditions import (
    all_of,
    any_missing,
    any_of,
    concat_matching_names,
)
from rostrum.functions.keys import composite_key, fingerprint
from rostrum.functions.names import half_keys, name_words, typo_keys
from rostrum.functions.numbers import bin_start, clamp, parse_number, safe_divide
from tests.support import make_df, to_tuples


def evaluate(spark, build_expr, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in to_tuples(df.select(build_expr(col("x"))))]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                " +24 ": 24,
                "-1": -1,
                "007": 7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
            },
        ),
        (
            "int",
            dict.fromkeys(
                ["24.5", "24.", "NA", "", " ", "2 4", "24\n", "\t24", "٢٤", None]
            ),
        ),
        (
            "double",
            {"72.5": 72.5, " -0.25": -0.25, "100": 100.0, "1" + "0" * 400: None},
        ),
        (
            "double",
            dict.fromkeys(
                ["NaN", "Infinity", "1e2", "7d", ".5", "5.", "72,5", "60-64"]
            ),
        ),
    ],
)
def test_parse_number(spark, data_type, expected):
    parsed = evaluate(spark, lambda text: parse_number(text, data_type), expected)
    assert parsed == list(expected.values())


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("019+-. e\n", max_size=5), min_size=50, max_size=200))
def test_parse_number_matches_python(spark, texts):
    expected = [
        float(t) if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", t) else None for t in texts
    ]
    assert evaluate(spark, lambda text: parse_number(text, "double"), texts) == expected


def test_parse_number_rejects_disallowed_padding_and_unsupported_types(spark):
    assert evaluate(
        spark, lambda x: parse_number(x, "int", padded=False), ["1", " 1"]
    ) == [1, None]
    with pytest.raises(ValueError, match="date"):
        parse_number(col("x"), "date")


def test_bins_are_left_closed_including_negative_and_large_values(spark):
    starts = {
        0.0: 0,
        4.99: 0,
        5.0: 5,
        -1.0: -5,
        -5.0: -5,
        -1e-20: -5,
        1e30: 1e30,
        None: None,
    }
    assert evaluate(spark, lambda x: bin_start(x, 5), starts, "double") == list(
        starts.values()
    )


def test_safe_divide_and_clamp_propagate_nulls(spark):
    assert evaluate(spark, lambda x: safe_divide(lit(1), x), [4, 0, None], "int") == [
        0.25,
        None,
        None,
    ]
    assert evaluate(spark, lambda x: clamp(x, 1, 3), [0, 2, 9, None], "int") == [
        1,
        2,
        3,
        None,
    ]


def test_conditions(spark):
    texts = [None, "", "NA", " ", "na"]
    assert evaluate(spark, lambda _: any_missing("x"), texts) == [
        True,
        True,
        True,
        False,
        False,
    ]
    matching_names = concat_matching_names(
        {"all": all_of([]), "any": any_of([]), "big": col("x") > 1}
    )
    assert evaluate(spark, lambda _: matching_names, [2, None], "int") == [
        "all,big",
        "all",
    ]


def test_composite_key_is_null_if_any_column_is_null(spark):
    df = make_df(
        spark, [(-7, "A "), (7, ""), (7, None), (None, "A")], "id bigint, noc string"
    )
    keys = to_tuples(df.select(composite_key(["id", "noc"])))
    assert keys == [("-7_A ",), ("7_",), (None,), (None,)]


def test_fingerprint_distinguishes_value_and_null_positions(spark):
    values = [None, "", "a", "b", "ab", "|", "||", "|-", "|,", ",", "-", "a|,", "|,a"]
    df = make_df(
        spark, [(a, b) for a in values for b in values], "`a b` string, `c``d` string"
    )
    assert df.select(fingerprint(df.columns)).distinct().count() == len(values) ** 2


def test_name_words_ignore_case_accents_and_punctuation(spark):
    # Synthetic names.
    expected = {
        "Zoë  d'Årlø-Łuk, Jr.": ["zoe", "darlo", "luk", "jr"],
        "ZOE\u0308 ИВЁ": ["zoe", "иве"],
        "山田 花": ["山田", "花"],
        "Strauß STRAẞE Ærø": ["strauss", "strasse", "aero"],
        "?": [],
    }
    assert evaluate(spark, name_words, expected) == list(expected.values())


def test_typo_keys_overlap_only_within_one_edit(spark):
    similar = ["marten", "martens", "marte", "morten", "matren", "arten"]
    dissimilar = ["mortens", "mart", "netram"]
    keys = [
        set(word_keys)
        for word_keys in evaluate(spark, typo_keys, [*similar, *dissimilar, "li", "lu"])
    ]
    assert [bool(keys[0] & other) for other in keys[:-2]] == [True] * len(similar) + [
        False
    ] * len(dissimilar)
    assert keys[-2] & keys[-1]


def test_half_keys_overlap_after_any_single_edit(spark):
    pairs = [
        (word, variant)
        for word in ("abcdefghij"[:length] for length in range(1, 11))
        for head, tail in ((word[:i], word[i:]) for i in range(len(word) + 1))
        for variant in (
            head + "x" + tail,
            head + tail[1:],
            head + "x" + tail[1:],
            head + tail[1::-1] + tail[2:],
        )
    ]
    pairs_df = make_df(spark, pairs, "word string, slipped string")
    keys_overlap = arrays_overlap(half_keys(col("word")), half_keys(col("slipped")))
    assert to_tuples(pairs_df.filter(~keys_overlap)) == []


def test_p_values_match_closed_forms(spark):
    statistics = [0.0, 0.5, 2.0, 4.0]
    closed_forms = [
        (significance.normal_p_value, lambda z: math.erfc(z / math.sqrt(2))),
        (
            lambda x: significance.chi_square_p_value(x, lit(2)),
            lambda x: math.exp(-x / 2),
        ),
        (
            lambda t: significance.student_p_value(-t, lit(2)),
            lambda t: 1 - t / (t * t + 2) ** 0.5,
        ),
        (
            lambda t: significance.student_p_value(t, lit(1e12)),
            lambda t: math.erfc(t / 2**0.5),
        ),
    ]
    for p_value_fn, closed_form in closed_forms:
        *p_values, extreme_result, null_result = evaluate(
            spark, p_value_fn, [*statistics, 1e9, None], "double"
        )
        assert p_values == pytest.approx(
            [closed_form(value) for value in statistics], abs=1e-10
        )
        assert (extreme_result, null_result) == (significance.MIN_P_VALUE, None)
