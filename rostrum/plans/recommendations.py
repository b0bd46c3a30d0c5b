"""Recommend the sports where additional entries would win a committee the most medals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, percentile

from rostrum.functions.conditions import any_missing, all_not_null
from rostrum.operators.aggregates import count_by
from rostrum.operators.duplicates import distinct_values, drop_duplicates
from rostrum.operators.ordering import top_k_per_group
from rostrum.plans.entries import ENTRY_KEY, won_medal
from rostrum.plans.standings import AWARD_KEY
from rostrum.sources.checkpoints import checkpoint_and_measure

# Half-life of the exponential decay applied to past results.
HALF_LIFE_YEARS = 24
# A sport that has not been held for longer than this is treated as discontinued.
DISCONTINUED_AFTER_YEARS = 8
# Smoothing pseudo-counts: the sample size that moves an estimate halfway from its prior.
_SPORT_PRIOR_ENTRIES = 30
_COMMITTEE_PRIOR_AWARDS = 2
_SPECIALITY_PRIOR_AWARDS = 10


def recommend_sports(entries: DataFrame, k: int = 3) -> DataFrame:
    """Return each committee's top ``k`` sports to grow, among active sports it has entered.

    ``medal_rate`` is the expected awards per entry: the product of the sport's base rate (low in
    team sports), the committee's overall lift, and its additional lift in this sport. Each factor
    is recency-weighted and shrunk towards its prior, so a single lucky medal does not trigger a
    recommendation.

    Awards per sport are limited, and new entries also compete with the committee's existing ones.
    The rate is therefore discounted by its current expected share, ``medal_share``, to give
    ``extra_medals_per_100_entries``, by which the sports are ranked.
    """
    # Use a high percentile: one mistyped future year would make every sport look discontinued.
    history, metrics = checkpoint_and_measure(
        _yearly_counts(entries), today=percentile("year", 0.99, col("n_entries"))
    )
    years_ago = greatest(lit(metrics["today"]).cast("double") - col("year"), lit(0))
    recency_weight = F.pow(0.5, years_ago / HALF_LIFE_YEARS)
    totals = history.groupBy("noc", "sport").agg(
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_awards").alias("n_awards"),
        F.sum(recency_weight * col("n_entries")).alias("entered"),
        F.sum(recency_weight * col("n_awards")).alias("won"),
        F.min(years_ago).alias("idle_years"),
    )

    # From here on there is one row per committee and sport, so window partitions are small.
    sport_window = Window.partitionBy("sport")
    noc_window = Window.partitionBy("noc")
    with_sport_totals = totals.withColumns(
        {
            "sport_awards": F.sum("won").over(sport_window),
            "sport_entries": F.sum("entered").over(sport_window),
            "idle_years": F.min("idle_years").over(sport_window),
        }
    )
    sport_rate = col("sport_awards") / (col("sport_entries") + _SPORT_PRIOR_ENTRIES)
    expected = col("entered") * sport_rate
    overall_lift = _smoothed_lift(
        F.sum("won").over(noc_window),
        F.sum(expected).over(noc_window),
        _COMMITTEE_PRIOR_AWARDS,
    )
    sport_lift = _smoothed_lift(
        col("won"), expected * col("form"), _SPECIALITY_PRIOR_AWARDS
    )
    share = least(col("medal_rate") * col("entered") / col("sport_awards"), lit(1.0))
    score_column = "extra_medals_per_100_entries"
    candidates = (
        with_sport_totals.withColumn("form", overall_lift)
        .filter(
            (col("idle_years") <= DISCONTINUED_AFTER_YEARS) & (col("sport_awards") > 0)
        )
        .withColumn("medal_rate", sport_rate * col("form") * sport_lift)
        .withColumn("medal_share", share)
        .withColumn(score_column, 100 * col("medal_rate") * (1 - col("medal_share")))
    )
    return top_k_per_group(
        candidates, ["noc"], [desc(score_column), "sport"], k
    ).select(
        "noc",
        "place",
        "sport",
        "n_entries",
        "n_awards",
        "medal_rate",
        "medal_share",
        score_column,
    )


def _yearly_counts(entries: DataFrame) -> DataFrame:
    """Compute deduplicated ``n_entries`` and ``n_awards`` per committee, sport and year."""
    keys = ["noc", "sport", "year"]
    valid_df = entries.filter(~any_missing("noc", "sport") & all_not_null("year"))
    distinct_df = drop_duplicates(valid_df.select(*keys, *ENTRY_KEY), keep=keys)
    awards = distinct_values(
        valid_df.filter(won_medal()), ["sport", "year", *AWARD_KEY]
    )
    counts = count_by(distinct_df, keys, alias="n_entries")
    return counts.join(count_by(awards, keys, alias="n_awards"), keys, "left").fillna(0)


def _smoothed_lift(observed: Column, expected: Column, prior_awards: float) -> Column:
    """Return the ratio of observed to expected awards, shrunk towards 1."""
    return (observed + prior_awards) / (expected + prior_awards)
