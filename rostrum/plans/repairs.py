"""Detect data errors by cross-checking the rest of the dataset, and suggest corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    nvl2,
    struct,
    try_divide,
    when,
)

from rostrum.functions.aggregates import max_by_non_null
from rostrum.functions.conditions import (
    any_missing,
    concat_matching_names,
    all_not_null,
)
from rostrum.functions.numbers import parse_number_lenient, parse_number, extract_unit
from rostrum.operators.aggregates import conditional_counts, count_by, count_distinct_by
from rostrum.operators.duplicates import distinct_values
from rostrum.operators.filters import filter_not_null
from rostrum.operators.joins import left_lookup
from rostrum.operators.skew import Lookup
from rostrum.plans.entries import (
    MEASURE_TYPES,
    PLAUSIBLE,
    birth_year,
    is_plausible,
    medal_kinds,
    with_numeric_measures,
    won_medal,
)
from rostrum.plans.standings import AWARD_KEY
from rostrum.sources.checkpoints import checkpoint

# Physically possible (min, max) values for a person, however unlikely for an athlete.
_POSSIBLE_RANGES = {"age": (5, 110), "height": (50, 275), "weight": (15, 300)}
# Accepted units for each measure, with their conversion factors.
_UNIT_FACTORS = {
    "age": {"years": 1},
    "height": {"mm": 0.1, "cm": 1, "m": 100},
    "weight": {"kg": 1},
}
# Scale factors to try on out-of-range values with no unit: heights in metres or millimetres, and
# weights missing their decimal point.
_SCALE_CORRECTIONS = {"age": (), "height": (100, 0.1), "weight": (0.1,)}


def repair_measures(entries: DataFrame) -> DataFrame:
    """Parse each entry's measures as numbers, using null where no valid value can be recovered.

    An explicit unit takes precedence; a unit for a different measure invalidates the value.
    ``repaired`` and ``discarded`` list the measures whose raw value was corrected or set to null,
    and ``unusual`` lists those kept despite being implausible.
    """
    numbers = {}
    repaired = {}
    discarded = {}
    unusual = {}
    for measure in MEASURE_TYPES:
        parsed_column = f"{measure}_reading"
        entries = entries.withColumn(parsed_column, parse_number_lenient(col(measure)))
        entries = entries.withColumn("unit", extract_unit(col(measure)))
        entries = entries.withColumn(
            parsed_column, _to_standard_unit(col(parsed_column), col("unit"), measure)
        )
        numbers[measure] = number = col(parsed_column)
        original_value = parse_number(col(measure), "double")
        repaired[measure] = number.isNotNull() & ~number.eqNullSafe(original_value)
        discarded[measure] = number.isNull() & ~any_missing(measure)
        unusual[measure] = ~number.between(*PLAUSIBLE[measure])
    flags = {"repaired": repaired, "discarded": discarded, "unusual": unusual}
    output_columns = numbers | {
        name: concat_matching_names(conditions) for name, conditions in flags.items()
    }
    return entries.withColumns(output_columns).drop("unit", *numbers.values())


def _to_standard_unit(number: Column, unit: Column, measure: str) -> Column:
    conversions = [
        (name, factor, _POSSIBLE_RANGES)
        for name, factor in ({"": 1} | _UNIT_FACTORS[measure]).items()
    ]
    fallbacks = [("", factor, PLAUSIBLE) for factor in _SCALE_CORRECTIONS[measure]]
    candidates = [
        when(
            (unit == name) & (number * factor).between(*limits[measure]),
            number * factor,
        )
        for name, factor, limits in conversions + fallbacks
    ]
    return coalesce(*candidates).cast(MEASURE_TYPES[measure])


def birth_year_conflicts(entries: DataFrame, tolerance: int = 2) -> DataFrame:
    """Find (year, age) pairs whose implied birth year is far from the athlete's most common one.

    Either value may be mistyped, or two people may share the id. Implausible ages are excluded.
    Ties for ``usual_birth_year`` are broken in favour of the latest year.
    """
    typed = with_numeric_measures(entries.select("id", "year", "age", birth_year()))
    valid_df = typed.filter(all_not_null("id", "year") & is_plausible("age"))
    conflicts = (
        count_by(valid_df.distinct(), ["id", "birth_year"])
        .groupBy("id")
        .agg(
            max_by("birth_year", struct("count", "birth_year")).alias(
                "usual_birth_year"
            ),
            (F.max("birth_year") - F.min("birth_year")).alias("spread"),
        )
        .filter(col("spread") > tolerance)
    )
    is_outlier = F.abs(col("birth_year") - col("usual_birth_year")) > tolerance
    return (
        Lookup(conflicts, ["id"])
        .join(valid_df)
        .filter(is_outlier)
        .drop("spread")
        .distinct()
    )


def irregular_podiums(entries: DataFrame) -> DataFrame:
    """Find contests without exactly one gold, one silver, and one or two bronzes.

    ``n_entrants`` counts a contest's athletes, which shows whether it could fill a podium at all.
    """
    entries = entries.filter(all_not_null("games", "event"))
    contest_keys = ["games", "event"]
    awards = distinct_values(entries.filter(won_medal()), AWARD_KEY)
    medal_counts = conditional_counts(awards, contest_keys, medal_kinds())
    entrant_counts = count_distinct_by(entries, contest_keys, "id", "n_entrants")
    podiums = medal_counts.join(entrant_counts, contest_keys, "right").fillna(0)
    return podiums.filter("NOT (gold = 1 AND silver = 1 AND bronze IN (1, 2))")


def suggest_lookup_keys(
    entries: DataFrame, regions: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Suggest the most likely lookup key for each unmatched NOC and city.

    Each row with an unmatched NOC votes for its team's most frequent valid NOC, and each row with
    an unmatched city votes for its edition's most frequent valid city. Keys with no votes are
    returned with a null ``suggestion``.
    """
    nocs = _suggest_key_by_vote(entries, regions, "noc", witness="team")
    return nocs.unionByName(
        _suggest_key_by_vote(entries, hosts, "city", witness="games")
    )


def _suggest_key_by_vote(
    entries: DataFrame, lookup: DataFrame, key: str, witness: str
) -> DataFrame:
    key_counts = count_by(entries.filter(~any_missing(key)), [key, witness])
    lookup_keys = distinct_values(lookup, [key]).withColumn("listed_key", col(key))
    key_counts = checkpoint(left_lookup(key_counts, lookup_keys, key))
    most_frequent_key = max_by_non_null("listed_key", col("count")).alias("suggestion")
    suggestions = (
        key_counts.filter(~any_missing(witness)).groupBy(witness).agg(most_frequent_key)
    )
    votes = (
        Lookup(filter_not_null(suggestions, "suggestion"), [witness])
        .join(key_counts.filter(isnull("listed_key")), "left")
        .groupBy(col(key).alias("key_value"), "suggestion")
        .agg(F.sum(nvl2("suggestion", "count", lit(0))).alias("n_votes"))
    )
    return votes.groupBy(lit(key).alias("col_name"), "key_value").agg(
        max_by_non_null("suggestion", col("n_votes")).alias("suggestion"),
        F.max("n_votes").alias("n_votes"),
        try_divide(F.max("n_votes"), F.sum("n_votes")).alias("vote_share"),
    )
