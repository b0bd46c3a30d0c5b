"""Transformations for the entry change feed. All support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from rostrum.functions.conditions import any_missing, all_not_null
from rostrum.operators.changes import latest_per_key
from rostrum.operators.filters import filter_equals, filter_not_null
from rostrum.operators.joins import left_lookup
from rostrum.plans.entries import ENTRY_KEY, MEASURES
from rostrum.sources.schemas import ENTRY_COLUMNS

ADD = "add"
CORRECT = "correct"
WITHDRAW = "withdraw"


def is_valid_message() -> Column:
    """Check whether a message has a known change kind and a complete entry key. Never null."""
    is_known_kind = col("change_kind").isin(ADD, CORRECT, WITHDRAW)
    return all_not_null("change_kind", *ENTRY_KEY) & is_known_kind


def is_withdrawal() -> Column:
    """Check whether a message withdraws its entry."""
    return col("change_kind") == WITHDRAW


def added_entries(feed: DataFrame) -> DataFrame:
    """Return the raw entries from the feed's ``add`` messages."""
    return filter_equals(feed, "change_kind", ADD).select(*ENTRY_COLUMNS)


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message per entry by event time, regardless of arrival order."""
    return latest_per_key(
        feed.filter(is_valid_message()), ENTRY_KEY, ["sent_at", "message_id"]
    )


def quality_flags(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``message_id``, ``sent_day`` and a flag per metric for each timestamped message."""
    kind = col("change_kind")
    flags = {
        "n_messages": lit(True),
        "n_adds": kind == ADD,
        "n_corrections": kind == CORRECT,
        "n_withdrawals": kind == WITHDRAW,
        "n_missing_key": ~all_not_null(*ENTRY_KEY),
        "n_missing_measure": any_missing(*MEASURES),
        "n_unlisted_noc": isnull("is_listed"),
    }
    known_nocs = regions.select("noc", lit(True).alias("is_listed"))
    return left_lookup(filter_not_null(feed, "sent_at"), known_nocs, "noc").select(
        "message_id",
        col("sent_at").cast("date").alias("sent_day"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
