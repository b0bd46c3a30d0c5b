"""Participation summaries of editions and athlete careers, computed from raw entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    when,
)

from rostrum.functions.aggregates import max_by_non_null
from rostrum.functions.conditions import any_missing, all_not_null
from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.duplicates import distinct_values
from rostrum.operators.filters import filter_not_null
from rostrum.operators.joins import enrich, left_lookup
from rostrum.operators.profile import distinct_counts
from rostrum.operators.reshape import fan_out
from rostrum.plans.entries import (
    SEASONS,
    SEXES,
    committee_code,
    medal_kinds,
    deduplicate_entries,
    won_medal,
)
from rostrum.plans.preparation import known_committees, present_day_hosts


def games_summary(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Summarize each edition: main city, host country, entry and medal totals, distinct counts."""
    entries = filter_not_null(entries, "games")
    count_aliases = {
        "id": "n_athletes",
        "noc": "n_committees",
        "team": "n_teams",
        "sport": "n_sports",
        "event": "n_events",
    }
    cardinalities = distinct_counts(
        entries, list(count_aliases), by=["games"]
    ).withColumnsRenamed(count_aliases)

    per_city = conditional_counts(
        deduplicate_entries(entries, "games", "city", "medal"),
        ["games", "city"],
        {"n_entries": lit(True), "n_medals": won_medal()},
    )
    totals = per_city.groupBy("games").agg(
        max_by_non_null("city", col("n_entries")).alias("main_city"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_medals").alias("n_medals"),
    )
    country_lookup = (
        present_day_hosts(hosts)
        .groupBy(col("city").alias("main_city"))
        .agg(F.min("country").alias("host_country"))
    )
    summary = left_lookup(
        totals.join(cardinalities, "games"), country_lookup, "main_city"
    )
    return summary.select(
        "games",
        "main_city",
        "host_country",
        "n_entries",
        *count_aliases.values(),
        "n_medals",
    )


def female_share_trend(entries: DataFrame) -> DataFrame:
    """Compute the female athlete share per season and year, and its change between editions."""
    is_valid = (
        all_not_null("id", "year")
        & col("season").isin(*SEASONS)
        & col("sex").isin(*SEXES)
    )
    counts = conditional_counts(
        distinct_values(entries.filter(is_valid), ["season", "year", "sex", "id"]),
        ["season", "year"],
        {"female_athletes": col("sex") == "F", "male_athletes": col("sex") == "M"},
    )
    share = col("female_athletes") / (col("female_athletes") + col("male_athletes"))
    season_window = Window.partitionBy("season").orderBy("year")
    return counts.withColumns(
        {
            "female_share": share,
            "previous_year": lag("year").over(season_window),
            "share_change": share - lag(share).over(season_window),
        }
    )


def athlete_careers(entries: DataFrame) -> DataFrame:
    """Summarize each athlete: latest name and committee, year range, distinct counts and medals.

    Entries are scanned once and pre-aggregated to each athlete's distinct attribute values and
    their year ranges. That shuffle key includes the attribute value, so even a heavily skewed id
    is spread across partitions.
    """
    null_event = lit(None).cast("string")
    attribute_specs = [
        (name, col(name), null_event) for name in ("name", "noc", "games", "sport")
    ]
    attribute_specs.append(
        (when(won_medal(), col("medal")), col("games"), col("event"))
    )
    projections = [
        dict(zip(("kind", "value", "event"), spec)) for spec in attribute_specs
    ]
    attributes = (
        fan_out(filter_not_null(entries, "id"), projections, keep=["id", "year"])
        .filter(isnotnull("kind"))
        .groupBy("id", "kind", "value", "event")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    kind = col("kind")
    count_aliases = {"games": "n_games", "sport": "n_sports", "noc": "n_committees"}
    values = {
        name: when(kind == name, col("value")) for name in ("name", *count_aliases)
    }
    by_athlete = attributes.withColumns(values | {"medal": kind}).groupBy("id")
    return by_athlete.agg(
        max_by_non_null("name", col("last_year")).alias("latest_name"),
        max_by_non_null("noc", col("last_year")).alias("latest_noc"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        *[count(name).alias(alias) for name, alias in count_aliases.items()],
        *[count_if(condition).alias(name) for name, condition in medal_kinds().items()],
    )


def athlete_retention(entries: DataFrame) -> DataFrame:
    """Count athletes, season debutants and those who later returned, per season and year."""
    valid_entries = entries.filter(
        all_not_null("id", "year") & col("season").isin(*SEASONS)
    )
    # Each window partition has one row per year, regardless of the athlete's number of entries.
    career_window = Window.partitionBy("id", "season").orderBy("year")
    appearances = distinct_values(valid_entries, ["id", "season", "year"]).withColumns(
        {
            "previous": lag("year").over(career_window),
            "next": lead("year").over(career_window),
        }
    )
    conditions = {
        "n_athletes": lit(True),
        "n_debutants": isnull("previous"),
        "n_returned": isnotnull("next"),
    }
    counts = conditional_counts(appearances, ["season", "year"], conditions)
    return counts.withColumn("return_rate", col("n_returned") / col("n_athletes"))


def committee_transfers(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Count athletes per ``from_noc`` and ``to_noc``, with the year range and a same-region flag.

    Between an athlete's consecutive active years, parsed from ``games``, a transfer is counted from
    every code dropped to every code added. Codes are trimmed and compared case-insensitively.
    """
    year = regexp_extract("games", r"\A([0-9]{4}) (?:Summer|Winter)\z", 1).try_cast(
        "int"
    )
    memberships = entries.select(
        "id", year.alias("year"), committee_code().alias("noc")
    )
    valid_memberships = memberships.filter(
        all_not_null("id", "year") & ~any_missing("noc")
    ).distinct()
    # Each window partition has one row per year, regardless of the athlete's number of entries.
    yearly_codes = valid_memberships.groupBy("id", "year").agg(
        collect_list("noc").alias("codes")
    )
    transfers = (
        yearly_codes.withColumn(
            "earlier", lag("codes").over(Window.partitionBy("id").orderBy("year"))
        )
        .withColumn("from_noc", explode(array_except("earlier", "codes")))
        .withColumn("to_noc", explode(array_except("codes", "earlier")))
        .groupBy("from_noc", "to_noc")
        .agg(
            count_distinct("id").alias("n_athletes"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    region_lookup = known_committees(regions).filter(~any_missing("region"))
    lookups = [
        (region_lookup.toDF(f"{prefix}_noc", f"{prefix}_region"), f"{prefix}_noc")
        for prefix in ("from", "to")
    ]
    same_region = (col("from_region") == col("to_region")).eqNullSafe(True)
    return enrich(transfers, lookups).select(
        *transfers.columns, same_region.alias("same_region")
    )
