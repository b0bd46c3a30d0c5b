"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, plus signs, digits, URL
schemes, and keywords such as "IBAN" or "password". A parser for that kind of anchor then expands it
to a candidate span and validates it. Parsers never rescan their own earlier candidates, so runtime
is linear in the text length.

A phone or card number directly adjacent to another number is parsed together with it and fails
``phone`` or ``card`` validation. It is still detected, as a ``contact`` or an ``account``.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from rostrum.llm.frames import valid_text

# Base kinds are detected by format alone; the rest need a scheme, keyword or surrounding context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ipv6", "login", "contact", "account", "secret", "address")

Span = tuple[str, int, int]
# A candidate span as (start, end, is_valid).
Candidate = tuple[int, int, bool]
# Called with the text, an anchor's start and end, and the end of the parser's last candidate.
Parser = Callable[[str, int, int, int], Candidate | None]

_LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
_IPV6_CHARACTERS = frozenset(hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_NUMBER = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Standard card number formats, restricted to the prefixes used by payment networks.
_CARD_LAYOUT = re.compile(
    r"(?=[3-6]|2[2-7])"
    r"(?:[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))"
    r"(?![0-9])"
)
_GAP_BETWEEN_DIGITS = re.compile(r"(?<=[0-9])[ -][0-9]")
_PHONE_BEFORE_SPACE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}(?=\.? )")
_IPV6 = re.compile(r"[0-9A-Fa-f:]+")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,20}){1,3} \Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 75
_IBAN = r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"

# Separators allowed between a keyword and its number, and between a keyword and an assigned value.
_KEYWORD_SEPARATOR = r"(?i: ?(?:number|no\.?|#))?(?: is)?[ :=#]{0,3}"
_ASSIGNMENT_SEPARATOR = r"""["']? ?[:=] ?["']?"""


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data found in each full ``text``.

    A span has a ``kind`` from :data:`KINDS`, a ``start`` and an exclusive ``end`` in code points.
    Spans are sorted by start, then in ``KINDS`` order; spans of different kinds may overlap. Null
    or empty texts have no spans. Rows are scanned independently, including duplicates and rows with
    a null id. Other columns are ignored. Does not shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        automaton = build_automaton()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [find_spans(text.as_py(), automaton) for text in texts], pa.list_(span_type)
        )

    spans_udf = arrow_udf(
        detect_spans, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return documents.select("doc_id", spans_udf(valid_text()).alias("spans"))


def redact_personal_data(
    documents: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first span's kind. For
    redacted rows, ``length_column`` is set to the new text length. Other columns, and rows with no
    personal data or no text, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        automaton = build_automaton()
        return pa.array(
            [_redact_text(text.as_py(), automaton) for text in texts], pa.string()
        )

    redacted = arrow_udf(redact, "string")(valid_text())
    updates = {"text": redacted} | (
        {length_column: F.length(redacted)} if length_column else {}
    )
    return documents.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )


def build_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor's common case variants to its length and parsers."""
    parsers_by_anchor = defaultdict(list)
    for kind, anchors, parser in _PARSERS:
        for anchor in anchors:
            for variant in {anchor, anchor.upper(), anchor.title()}:
                parsers_by_anchor[variant].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return the sorted spans in one text. Invalid candidates are discarded entirely."""
    spans, last_end = set(), defaultdict(int)
    for anchor_last, (length, parsers) in automaton.iter(text):
        anchor_start = anchor_last + 1 - length
        for kind, parser in parsers:
            floor = last_end[parser]
            if anchor_start >= floor and (
                candidate := parser(text, anchor_start, anchor_last + 1, floor)
            ):
                start, last_end[parser], is_valid = candidate
                if is_valid:
                    spans.add((kind, start, last_end[parser]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _redact_text(text: str, automaton: ahocorasick.Automaton) -> str | None:
    """Return the redacted text, or None if it has no spans, to avoid sending it back to the JVM."""
    parts, last_end = [], 0
    for kind, start, end in find_spans(text, automaton):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if parts else None


def _expand_left(text: str, start: int, floor: int, allowed: frozenset[str]) -> int:
    while start > floor and text[start - 1] in allowed:
        start -= 1
    return start


def _parse_email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    start = _expand_left(text, at, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, after)
    return (start, domain.end(), True) if domain and start < at else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> Candidate:
    match = _DOTTED_NUMBER.match(text, at)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return (
        at,
        match.end(),
        len(octets) == 4 and all((len(o), o) <= (3, "255") for o in octets),
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> Candidate:
    match = _GROUPED_DIGITS.match(text, at)
    number = _extract_digits(match[0])
    return at, match.end(), 14 <= len(number) <= 19 and _passes_luhn(number)


def _parse_phone(text: str, at: int, after: int, floor: int) -> Candidate | None:
    match = _PHONE.match(text, at)
    return match and (at, match.end(), 10 <= len(_extract_digits(match[0])) <= 15)


def _parse_card_with_trailing_digits(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    if text[at - 1 : at].isdigit() or not (match := _CARD_LAYOUT.match(text, at)):
        return None
    has_adjacent_digits = any(
        _GAP_BETWEEN_DIGITS.match(text, pos) for pos in (at - 1, match.end())
    )
    return (
        (at, match.end(), True)
        if has_adjacent_digits and _passes_luhn(_extract_digits(match[0]))
        else None
    )


def _parse_phone_with_trailing_digits(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    match = _PHONE_BEFORE_SPACE.match(text, at)
    return match and (
        at,
        match.end(),
        len(_extract_digits(_PHONE.match(text, at)[0])) > 15,
    )


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> Candidate:
    start, end = _IPV6.match(
        text, _expand_left(text, at, floor, _IPV6_CHARACTERS)
    ).span()
    in_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    # Shorter forms, such as "a::b", are more often source code than addresses.
    if in_word or sum(map(bool, text[start:end].split(":"))) < 3:
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_street_address(
    text: str, at: int, after: int, floor: int
) -> Candidate | None:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, at - _MAX_ADDRESS_PREFIX_LENGTH), at
    )
    return match and (match.start(), after, not text[after : after + 1].isalpha())


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for the group ``pattern`` captures after a keyword that starts a word."""
    value_regex = re.compile(pattern)

    def parse(text: str, at: int, after: int, floor: int) -> Candidate | None:
        if text[at].isalpha() and text[at - 1 : at].isalpha():
            return None
        match = value_regex.match(text, after)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_iban(candidate: str) -> bool:
    iban = candidate.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _has_valid_phone_length(candidate: str) -> bool:
    return 7 <= len(_extract_digits(candidate)) <= 15


def _is_secret_key(candidate: str) -> bool:
    return 0 < len(_extract_digits(candidate)) < len(candidate)


# Parser registry: (kind, anchors, parser that expands those anchors).
_PARSERS: list[tuple[str, list[str], Parser]] = [
    ("email", ["@"], _parse_email),
    ("ip", list(digits), _parse_ipv4),
    ("card", list(digits), _parse_card),
    ("phone", ["+"], _parse_phone),
    ("ipv6", [":"], _parse_ipv6),
    ("login", ["://"], _make_keyword_parser(r"([^\s/?#@]{1,256})@")),
    (
        "contact",
        ["tel:", "sms:", "phone", "telephone", "mobile", "fax"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])\b",
            _has_valid_phone_length,
        ),
    ),
    ("contact", ["+"], _parse_phone_with_trailing_digits),
    ("account", list("23456"), _parse_card_with_trailing_digits),
    ("account", ["iban"], _make_keyword_parser(_KEYWORD_SEPARATOR + _IBAN, _is_iban)),
    (
        "account",
        ["ssn", "social security"],
        _make_keyword_parser(
            _KEYWORD_SEPARATOR
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
        ),
    ),
    (
        "account",
        ["account", "acct", "passport"],
        _make_keyword_parser(_KEYWORD_SEPARATOR + r"([A-Z]{0,2}[0-9]{6,17})\b"),
    ),
    (
        "secret",
        ["password", "passwd"],
        _make_keyword_parser(_ASSIGNMENT_SEPARATOR + r"""([^\s"']{6,})"""),
    ),
    (
        "secret",
        ["token", "secret", "api_key", "api-key", "apikey", "access_key", "secret_key"],
        _make_keyword_parser(
            _ASSIGNMENT_SEPARATOR + r"([A-Za-z0-9_./+=-]{16,})", _is_secret_key
        ),
    ),
    (
        "address",
        ["Street", "Avenue", "Road", "Lane", "Boulevard", "Drive"],
        _parse_street_address,
    ),
]
