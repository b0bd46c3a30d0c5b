"""Shared constants and helpers for entries, medals and measures."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate, trim

from rostrum.functions.numbers import parse_number
from rostrum.operators.cleaning import cast_measures
from rostrum.operators.duplicates import drop_duplicates
from rostrum.operators.filters import filter_not_null

# Composite key of an entry: one athlete in one event of one edition.
ENTRY_KEY = ("id", "games", "event")

MEDALS = ("Gold", "Silver", "Bronze")
SEXES = ("F", "M")
SEASONS = ("Summer", "Winter")

# Measure columns (in years, centimetres and kilograms) and the types they are cast to.
MEASURE_TYPES = {"age": "int", "height": "double", "weight": "double"}
MEASURES = tuple(MEASURE_TYPES)

# Inclusive bounds on the values used to train models; reports also keep out-of-range values.
PLAUSIBLE = {"age": (10, 80), "height": (120, 230), "weight": (25, 220)}


def won_medal() -> Column:
    """Check whether ``medal`` exactly matches one of the three medals. Never null."""
    return col("medal").isNotNull() & col("medal").isin(*MEDALS)


def medal_kinds() -> dict[str, Column]:
    """Return a condition for each medal type, keyed by ``gold``, ``silver`` and ``bronze``."""
    return {medal.lower(): col("medal") == medal for medal in MEDALS}


def birth_year() -> Column:
    """Estimate the birth year from a raw entry as year minus age."""
    return (col("year").cast("bigint") - parse_number(col("age"), "int")).alias(
        "birth_year"
    )


def committee_code() -> Column:
    """Normalize a raw entry's ``noc`` by trimming spaces and uppercasing ASCII letters."""
    return translate(trim("noc"), ascii_lowercase, ascii_uppercase)


def is_plausible(measure: str) -> Column:
    """Check whether a measure is in its plausible range. The column must already be numeric."""
    return col(measure).between(*PLAUSIBLE[measure])


def with_numeric_measures(df: DataFrame) -> DataFrame:
    """Cast the measure columns present in ``df`` to their numeric types."""
    return cast_measures(
        df, {name: dtype for name, dtype in MEASURE_TYPES.items() if name in df.columns}
    )


def deduplicate_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate raw entries and return ``columns``, with measures cast to numeric types."""
    return with_numeric_measures(drop_duplicates(entries, keep=columns))


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot numeric measures into ``measure`` and ``value`` rows, dropping null values."""
    numeric = df.select(*id_columns, *[col(name).cast("double") for name in measures])
    return filter_not_null(
        numeric.unpivot(list(id_columns), list(measures), "measure", "value"), "value"
    )
