"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm import jobs, personal_data
from rostrum.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    documents,
    generate_prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan

ANCHORS = personal_data.build_automaton()
TEXT_FRAGMENTS = [
    *"@@..+-- ()a_é🙂٣0125",
    "255",
    "256",
    "1.2",
    "007",
    "4111 1111",
    "11111111",
    "x.y",
    "+1 ",
]


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_anchor_search_matches_regex_scan(text):
    actual = [
        span
        for span in personal_data.find_spans(text, ANCHORS)
        if span[0] in BASE_KINDS
    ]
    assert actual == find_spans_with_regex(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "a@b.example_c@d.example",
            [("email", "a@b.example"), ("email", "_c@d.example")],
        ),
        ("🙂 192.0.2.001, not 999.192.0.2.1", [("ip", "192.0.2.001")]),
        (
            "4111-1111-1111-1111, not 4111111111111112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("+1 (202) 555-0100.", [("phone", "+1 (202) 555-0100")]),
        (
            "+1 202 555 0100 192.0.2.1",
            [("contact", "+1 202 555 0100"), ("ip", "192.0.2.1")],
        ),
        ("4111 1111 1111 1111 12/30", [("account", "4111 1111 1111 1111")]),
        ("4111111111111112 2030, in 1990 1991 1992 1993 1994", []),
        ("at 2001:db8::7, 12:30:45, in std::add", [("ipv6", "2001:db8::7")]),
        ("ftp://ann:made-up@localhost/", [("login", "ann:made-up")]),
        ("Phone: (202) 555-0100, saxophone 1234567", [("contact", "(202) 555-0100")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("SSN: 123-45-6789, ssn 000-45-6789", [("account", "123-45-6789")]),
        ("account no. 12345678, on account of 12", [("account", "12345678")]),
        (
            'my_token = "0123456789abcdef"; a token of thanks',
            [("secret", "0123456789abcdef")],
        ),
        ("at 12 Made Up Street, 3 Big Streetcars", [("address", "12 Made Up Street")]),
    ],
)
def test_detects_pii_and_ignores_near_misses(text, expected):
    spans = personal_data.find_spans(text, ANCHORS)
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


@pytest.mark.parametrize("gap", [" ", ". "])
def test_redacts_all_adjacent_numbers(spark, gap):
    numbers = [
        "+1 (202) 555-0100",
        "192.0.2.1",
        "4111111111111111",
        "3782-822463-10005",
    ]
    texts = [f"see {gap.join(triple)} there" for triple in product(numbers, repeat=3)]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert [row.text for row in redacted_df.collect() if extract_digits(row.text)] == []


@pytest.mark.parametrize("unit", ["4", "4111 ", "+1 202 555 01 "])
def test_long_numeric_runs_produce_no_false_positives(unit):
    assert personal_data.find_spans(unit * 50_000, ANCHORS) == []


@pytest.mark.parametrize(
    "unit", ["1", "1 ", "999.", "a@", "+", "+1(", ":", "://", "token "]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert personal_data.find_spans(unit * 200_000, ANCHORS) == []


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = generate_prose(0, 100_000)
    rows = [(1, None), (2, ""), (None, "clean"), (4, f"{long_text} a@b.example")]
    rows += [(3, "x@192.0.2.1!")] * 2
    input_df = with_clashing_columns(documents(spark, rows), "spans")
    spans = [[], [], [], [("email", len(long_text) + 1, len(long_text) + 12)]]
    spans += [[("email", 0, 11), ("ip", 2, 11)]] * 2
    assert_same_rows(
        find_personal_data(input_df), [(row[0], s) for row, s in zip(rows, spans)]
    )

    redacted_df = redact_personal_data(input_df)
    assert redacted_df.columns == input_df.columns
    expected = [
        *rows[:3],
        (4, f"{long_text} [EMAIL]"),
        (3, "[EMAIL]!"),
        (3, "[EMAIL]!"),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_personal_data(redact_personal_data(documents(spark, []))).isEmpty()


def test_updates_length_only_for_redacted_text_and_evaluates_udf_once(spark):
    input_df = documents(spark, [(1, "clean"), (2, "a@b.example")]).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = redact_personal_data(input_df, "n_chars")
    assert (
        "pythonUDF1" not in physical_plan(redacted_df)
        and redacted_df.dtypes == input_df.dtypes
    )
    assert_same_rows(redacted_df, [(1, "clean", -1), (2, "[EMAIL]", 7)])


def test_job_matches_regex_scan(spark, medium_dir):
    expected = []
    for doc_id, text in sample_texts(medium_dir):
        spans = find_spans_with_regex(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    assert_same_rows(
        jobs.personal_data_spans(spark, medium_dir).drop("spans"), expected
    )
