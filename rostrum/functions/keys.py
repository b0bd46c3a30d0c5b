"""Composite keys and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when

from rostrum.functions.conditions import all_not_null


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def composite_key(columns: Sequence[str], separator: str = "_") -> Column:
    """Concatenate the columns as strings with ``separator``; return null if any is null."""
    parts = [col(name).cast("string") for name in columns]
    return when(all_not_null(*columns), concat_ws(separator, *parts))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a collision-resistant, 32-byte SHA-256 hash of string and numeric columns.

    The encoding is unambiguous because a pipe always starts a two-character escape sequence:
    ``||`` for a literal pipe, ``|-`` for null and ``|,`` for the column delimiter.
    """
    escaped = [
        f"ifnull(replace(string({name}), '|', '||'), '|-')"
        for name in map(quoted, columns)
    ]
    return expr(f"unhex(sha2(concat_ws('|,', {', '.join(escaped)}), 256))")
