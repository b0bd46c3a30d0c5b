"""Numeric parsing of free text, and arithmetic that never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    try_divide,
    when,
)

# Accepted format for each type. A plain cast would also accept 'NaN', '1e3' or '7d'.
_NUMBER_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
}
_DIGITS_TO_OVERFLOW = 309

# Matches a number or numeric range, optionally followed by a metric unit or 'years'.
_LENIENT_NUMBER_PATTERN = r"(?i)\A *([0-9]+(?:\.[0-9]+)?)(?: *- *([0-9]+(?:\.[0-9]+)?))? *(mm|cm|m|kg|years)? *\z"


def is_number(text: Column, data_type: str, *, padded: bool = True) -> Column:
    """Check whether ``text`` matches the numeric format for ``data_type``.

    If ``padded`` is true, leading and trailing spaces are allowed.
    """
    if data_type not in _NUMBER_PATTERNS:
        raise ValueError(
            f"cannot read {data_type} from text, only {', '.join(_NUMBER_PATTERNS)}"
        )
    padding = " *" if padded else ""
    return text.rlike(rf"\A{padding}{_NUMBER_PATTERNS[data_type]}{padding}\z")


def parse_number(text: Column, data_type: str, *, padded: bool = True) -> Column:
    """Parse ``text`` as 'int', 'bigint' or 'double'; return null if malformed or out of range."""
    is_well_formed = is_number(text, data_type, padded=padded)
    parsed = text.try_cast(data_type)
    if data_type == "double":
        # Check the length first to short-circuit a second cast for typical values.
        is_finite = (octet_length(text) < _DIGITS_TO_OVERFLOW) | (
            F.abs(parsed) < float("inf")
        )
        return when(is_well_formed & is_finite, parsed)
    return when(is_well_formed, parsed)


def parse_number_lenient(text: Column) -> Column:
    """Parse a number, accepting decimal commas, unit suffixes and ranges (as their midpoint).

    For example, '72,5' becomes 72.5, '180 cm' becomes 180 and '60-64' becomes 62.
    """
    normalized = replace(text, lit(","), lit("."))
    start, end = (
        regexp_extract(normalized, _LENIENT_NUMBER_PATTERN, group) for group in (1, 2)
    )
    return (
        when(is_number(text, "double"), text.cast("double"))
        .when(start == "", None)
        .when(end == "", start.cast("double"))
        .otherwise((start.cast("double") + end.cast("double")) / 2)
    )


def extract_unit(text: Column) -> Column:
    """Extract the lowercase unit from text accepted by :func:`parse_number_lenient`.

    Returns an empty string if there is no unit or the text does not match.
    """
    return lower(
        regexp_extract(replace(text, lit(","), lit(".")), _LENIENT_NUMBER_PATTERN, 3)
    )


def bin_start(value: Column, width: float) -> Column:
    """Round ``value`` down to a multiple of ``width``, even outside the integer range."""
    remainder = value.cast("double") % width
    return value - remainder - when(remainder < 0, width).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
