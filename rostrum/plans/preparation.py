"""Pipeline stages that build the clean table from raw entries and two lookup tables.

    joined      entries enriched with committee region and notes, and host country
    conformed   region and country names standardized, columns in their final order
    distinct    conformed rows deduplicated
    clean       'NA' replaced with null in medal and region, measures parsed as numbers

'NA' is replaced after deduplication, so two rows that differ only by 'NA' versus null both remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostrum.operators.cleaning import (
    RecodeRule,
    nullify_sentinels,
    recode,
    replace_values,
    select_columns,
)
from rostrum.operators.joins import build_lookup, enrich, left_lookup
from rostrum.operators.reshape import create_small_dataframe
from rostrum.plans.entries import with_numeric_measures

# Rules that align region names with host country names; the first match wins.
REGION_RULES = (
    RecodeRule("noc", "SGP", "Singapore"),
    RecodeRule("region", "USA", "United States"),
    RecodeRule("region", "UK", "United Kingdom"),
    RecodeRule("team", "Tuvalu", "Tuvalu"),
)
# Maps former host countries to their present-day regions.
COUNTRY_SUCCESSORS = {"Yugoslavia": "Serbia"}

# The only columns where 'NA' is a known null sentinel; a name or a team may really be "NA".
SENTINEL_COLUMNS = ("medal", "region")

# The columns of the conformed, distinct and clean tables, in order.
FINAL_COLUMNS = (
    "id",
    "name",
    "sex",
    "age",
    "height",
    "weight",
    "team",
    "noc",
    "region",
    "games",
    "year",
    "season",
    "sport",
    "event",
    "city",
    "country",
    "medal",
    "notes",
)


def host_countries(hosts: DataFrame) -> DataFrame:
    """Return distinct ``city`` and ``country`` pairs, so repeat hosts do not fan out joins."""
    return build_lookup(hosts, "city", "country")


def present_day_hosts(hosts: DataFrame) -> DataFrame:
    """Like :func:`host_countries`, but with present-day country names."""
    return host_countries(replace_values(hosts, "country", COUNTRY_SUCCESSORS))


def known_committees(regions: DataFrame) -> DataFrame:
    """Return ``noc`` and ``region`` for committees defined in the lookup or by a recode rule."""
    overrides = {
        value: region for column, value, region in REGION_RULES if column == "noc"
    }
    lookup_df = regions.select("noc", "region").filter(~col("noc").isin(*overrides))
    overrides_df = create_small_dataframe(
        regions.sparkSession, list(overrides.items()), "noc string, region string"
    )
    return lookup_df.union(overrides_df)


def join_lookups(
    entries: DataFrame, regions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the joined stage. All entries are kept; a city with two countries doubles its rows."""
    return enrich(entries, [(regions, "noc"), (countries, "city")])


def standardize_country_names(joined: DataFrame) -> DataFrame:
    """Recode ``region`` and ``country`` so that they match for the host nation's entries."""
    return replace_values(
        recode(joined, "region", REGION_RULES), "country", COUNTRY_SUCCESSORS
    )


def conform(joined: DataFrame) -> DataFrame:
    """Build the conformed stage."""
    return select_columns(standardize_country_names(joined), FINAL_COLUMNS)


def with_region(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``notes`` and the conformed ``region`` without introducing duplicate rows."""
    return recode(left_lookup(entries, regions, "noc"), "region", REGION_RULES)


def with_host_country(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the conformed ``country`` without introducing duplicate rows."""
    return left_lookup(entries, present_day_hosts(hosts), "city")


def clear_sentinels(df: DataFrame) -> DataFrame:
    """Replace 'NA' with null in the medal and region columns, where present."""
    return nullify_sentinels(
        df, [name for name in SENTINEL_COLUMNS if name in df.columns]
    )


def clean(distinct_df: DataFrame) -> DataFrame:
    """Build the clean stage from the distinct stage or a subset of its columns."""
    return with_numeric_measures(clear_sentinels(distinct_df))
