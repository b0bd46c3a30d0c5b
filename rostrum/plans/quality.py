"""Data quality checks on raw entries and their referential integrity with the lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    split,
    when,
    zeroifnull,
)

from rostrum.functions.conditions import NA, all_of, any_missing, concat_matching_names
from rostrum.functions.keys import composite_key
from rostrum.functions.numbers import is_number, parse_number
from rostrum.operators.aggregates import count_by
from rostrum.operators.duplicates import (
    count_copies,
    distinct_values,
    with_row_fingerprint,
)
from rostrum.operators.filters import filter_not_null
from rostrum.operators.joins import enrich
from rostrum.operators.reshape import fan_out
from rostrum.operators.skew import find_multivalued_keys
from rostrum.plans import preparation
from rostrum.plans.entries import MEDALS, SEXES

# Expected functional dependencies, as (key, dependent column) pairs.
DEPENDENCIES = (("games", "city"), ("name", "id"), ("id", "name"), ("id", "sex"))


def validate(entries: DataFrame, regions: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``failed_rules``: comma-separated names of violated rules, or an empty string."""
    key_lookups = [
        (distinct_values(lookup, [key]).withColumn(f"{key}_is_listed", lit(True)), key)
        for lookup, key in ((regions, "noc"), (hosts, "city"))
    ]
    violations = {
        rule: ~is_valid.eqNullSafe(True) for rule, is_valid in _validity_rules().items()
    }
    failed_rules = concat_matching_names(violations).alias("failed_rules")
    return enrich(entries, key_lookups).select(*entries.columns, failed_rules)


def failures_per_rule(validated: DataFrame) -> DataFrame:
    """Return a single row with the number of entries that fail each rule."""
    failed = split("failed_rules", ",")
    counts = [
        count_if(array_contains(failed, rule)).alias(rule) for rule in _validity_rules()
    ]
    return validated.agg(*counts)


def _validity_rules() -> dict[str, Column]:
    """Return validation predicates by rule name; a null result counts as a failure."""
    numeric_checks = {
        "age": parse_number(col("age"), "int").isNotNull(),
        "height": is_number(col("height"), "double"),
        "weight": is_number(col("weight"), "double"),
    }
    return {
        "id": col("id").isNotNull(),
        "sex": col("sex").isin(*SEXES),
        "measure": all_of(
            any_missing(name) | check for name, check in numeric_checks.items()
        ),
        "games": col("games") == composite_key(["year", "season"], " "),
        "medal": col("medal").isNull() | col("medal").isin(NA, *MEDALS),
        "noc": col("noc_is_listed"),
        "city": col("city_is_listed"),
    }


def dependency_violations(entries: DataFrame) -> DataFrame:
    """Find each ``key_value`` that violates a functional ``dependency`` (``n_values`` > 1)."""
    columns = sorted(set().union(*DEPENDENCIES))
    string_df = entries.select([col(name).cast("string") for name in columns])
    projections = [
        {"dependency": f"{key}_{column}", "key_value": col(key), "value": col(column)}
        for key, column in DEPENDENCIES
    ]
    n_rows = entries.count() * len(projections)
    return find_multivalued_keys(
        fan_out(string_df, projections), ["dependency", "key_value"], "value", n_rows
    )


def stage_row_counts(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one row with the ``raw``, ``joined`` and ``distinct`` row counts, in a single scan.

    No stage is materialized: each NOC has one region, so only the city join can fan out.
    """
    lookups = {
        "n_listed": preparation.host_countries(hosts),
        "n_today": preparation.present_day_hosts(hosts),
    }
    factors = [
        (count_by(df, ["city"], alias=name), "city") for name, df in lookups.items()
    ]
    df = enrich(count_copies(with_row_fingerprint(entries, ["city"])), factors).fillna(
        1, [*lookups]
    )
    counts = {
        "raw": "copies",
        "joined": col("copies") * col("n_listed"),
        "distinct": "n_today",
    }
    return df.agg(
        *[zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
    )


def unmatched_lookup_keys(
    entries: DataFrame, regions: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Report NOCs and cities unmatched on either join side, with ``problem`` and ``n_entries``."""
    has_country = col("country").isNotNull()
    nocs = _key_mismatches(entries, regions, "noc", lit(True), "unlisted_noc")
    cities = _key_mismatches(
        entries, hosts, "city", has_country, "city_without_country"
    )
    return nocs.unionByName(cities)


def _key_mismatches(
    entries: DataFrame,
    lookup: DataFrame,
    key: str,
    covers_key: Column,
    unmatched_label: str,
) -> DataFrame:
    entry_counts = count_by(entries, [key], alias="n_entries")
    lookup_keys = lookup.groupBy(key).agg(bool_or(covers_key).alias("is_covered"))
    problem = when(isnull("n_entries"), f"unused_{key}").when(
        ~col("is_covered").eqNullSafe(True), unmatched_label
    )
    keys = entry_counts.join(lookup_keys, key, "full").select(
        problem.alias("problem"),
        col(key).alias("key_value"),
        coalesce("n_entries", lit(0)).alias("n_entries"),
    )
    return filter_not_null(keys, "problem")


def recode_audit(entries: DataFrame, regions: DataFrame, hosts: DataFrame) -> DataFrame:
    """Report each ``old_value`` to ``new_value`` change made by conforming, with its ``n_rows``."""
    recoded_columns = ("region", "country")
    rule_columns = {rule.column for rule in preparation.REGION_RULES}
    input_columns = [
        name for name in entries.columns if name in {"noc", "city", *rule_columns}
    ]
    # Pre-aggregate on the join keys and rule columns so each combination is recoded only once.
    counts = count_by(entries, input_columns, alias="n_rows")
    joined = preparation.join_lookups(
        counts, regions, preparation.host_countries(hosts)
    )
    standardized = preparation.standardize_country_names(
        joined.withColumns({f"old_{c}": col(c) for c in recoded_columns})
    )
    values = fan_out(
        standardized,
        [
            {"col_name": c, "old_value": col(f"old_{c}"), "new_value": col(c)}
            for c in recoded_columns
        ],
        keep=["n_rows"],
    )
    changed = values.filter(~col("old_value").eqNullSafe(col("new_value")))
    total = F.sum("n_rows").alias("n_rows")
    return changed.groupBy("col_name", "old_value", "new_value").agg(total)
