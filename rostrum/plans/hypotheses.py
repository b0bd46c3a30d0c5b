"""Statistical analyses of how home advantage, age and physique relate to winning medals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    floor,
    isnotnull,
    lit,
    sqrt,
    var_samp,
    when,
)

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.numbers import clamp, safe_divide
from rostrum.functions.significance import (
    chi_square_p_value,
    normal_p_value,
    student_p_value,
)
from rostrum.operators.aggregates import conditional_counts
from rostrum.operators.filters import filter_not_null
from rostrum.operators.reshape import fan_out
from rostrum.plans.entries import (
    SEXES,
    unpivot_measures,
    deduplicate_entries,
    won_medal,
)

YEARS_BETWEEN_EDITIONS = 4


def home_advantage(clean_entries: DataFrame) -> DataFrame:
    """Run a pooled two-proportion z-test of home versus away medal rates for each region."""
    is_home = col("region") == col("country")
    counts = conditional_counts(
        filter_not_null(clean_entries, "region", "country"),
        ["region"],
        {
            "home_entries": is_home,
            "home_medals": is_home & won_medal(),
            "away_entries": ~is_home,
            "away_medals": ~is_home & won_medal(),
        },
    )
    n_home = col("home_entries")
    n_away = col("away_entries")
    pooled_rate = (col("home_medals") + col("away_medals")) / (n_home + n_away)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_home + 1 / n_away))
    rate_difference = col("home_medals") / n_home - col("away_medals") / n_away
    return (
        counts.filter((n_home > 0) & (n_away > 0))
        .withColumn("z_statistic", safe_divide(rate_difference, standard_error))
        .withColumn("p_value", normal_p_value(col("z_statistic")))
    )


def host_medal_lift(clean_entries: DataFrame) -> DataFrame:
    """Compute each host country's medal share when hosting, one edition before and one after."""
    offsets = {
        "before": -YEARS_BETWEEN_EDITIONS,
        "hosting": 0,
        "after": YEARS_BETWEEN_EDITIONS,
    }
    medal_counts = conditional_counts(
        filter_not_null(clean_entries, "year", "season"),
        ["year", "season", "country", "region"],
        {"medals": won_medal()},
    )
    # Expand each count into a row marking the host, plus a row for each of the three editions
    # whose comparison includes this year.
    year = col("year").cast("bigint")
    projections = [{"role": "host", "year": year, "country": col("country")}] + [
        {"role": role, "year": year - offset, "country": col("region")}
        for role, offset in offsets.items()
    ]
    per_country = (
        fan_out(medal_counts, projections, keep=["season", "medals"])
        .groupBy("year", "season", "country")
        .agg(
            bool_or(col("role") == "host").alias("is_host"),
            *[
                F.sum(when(col("role") == role, col("medals")).otherwise(0)).alias(role)
                for role in offsets
            ],
        )
    )
    edition_window = Window.partitionBy("year", "season")
    shares = {
        f"share_{role}": safe_divide(role, F.sum(role).over(edition_window))
        for role in offsets
    }
    hosts = per_country.withColumns(shares).filter(
        col("is_host") & isnotnull("country")
    )
    return hosts.select(col("year").cast("int"), "season", "country", *shares)


def age_band_dependence(entries: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of independence between age band and medal outcome per sport.

    The bands are under 20, 20 to 24, 25 to 29, 30 to 34, and 35 and over.
    """
    valid_entries = filter_not_null(
        deduplicate_entries(entries, "sport", "age", "medal"), "sport", "age"
    )
    band_counts = conditional_counts(
        valid_entries.withColumn("band", floor(clamp(col("age"), 19, 35) / 5)),
        ["sport", "band"],
        {"entries": lit(True), "medals": won_medal()},
    )
    sport_window = Window.partitionBy("sport")
    with_rate = band_counts.withColumn(
        "rate", F.sum("medals").over(sport_window) / F.sum("entries").over(sport_window)
    )
    expected = col("entries") * col("rate")
    # A band's medal and no-medal cells have equal squared residuals, so they combine into one term.
    chi_square_term = safe_divide(
        F.pow(col("medals") - expected, 2), expected * (1 - col("rate"))
    )
    return (
        with_rate.groupBy("sport")
        .agg(
            F.sum("entries").alias("n_entries"),
            F.sum("medals").alias("n_medals"),
            F.sum(chi_square_term).alias("chi_square"),
            (count("*") - 1).cast("int").alias("dof"),
        )
        .filter((col("dof") > 0) & col("n_medals").between(1, col("n_entries") - 1))
        .withColumn("p_value", chi_square_p_value(col("chi_square"), col("dof")))
    )


def medalist_physique(entries: DataFrame) -> DataFrame:
    """Run Welch's t-test on medalist versus non-medalist height and weight, per sport and sex."""
    valid_entries = deduplicate_entries(
        entries, "sport", "sex", "height", "weight", "medal"
    ).filter(isnotnull("sport") & col("sex").isin(*SEXES))
    group_stats = (
        unpivot_measures(valid_entries, ["sport", "sex", "medal"], ["height", "weight"])
        .groupBy("sport", "sex", "measure")
        .agg(
            *_sample_stats("medal", won_medal()), *_sample_stats("other", ~won_medal())
        )
    )
    n_medal = col("n_medal")
    n_other = col("n_other")
    se_sq_medal = col("variance_medal") / n_medal
    se_sq_other = col("variance_other") / n_other
    se_sq = se_sq_medal + se_sq_other
    t = safe_divide(col("mean_medal") - col("mean_other"), sqrt(se_sq))
    dof = safe_divide(
        se_sq**2, se_sq_medal**2 / (n_medal - 1) + se_sq_other**2 / (n_other - 1)
    )
    summary_columns = [
        "sport",
        "sex",
        "measure",
        n_medal,
        n_other,
        "mean_medal",
        "mean_other",
    ]
    return (
        group_stats.filter((n_medal > 1) & (n_other > 1))
        .select(*summary_columns, t.alias("t_statistic"), dof.alias("dof"))
        .withColumn("p_value", student_p_value(col("t_statistic"), col("dof")))
    )


def _sample_stats(group_name: str, condition: Column) -> list[Column]:
    value = when(condition, col("value"))
    # Merging partial variances of identical values can leave floating-point error instead of 0.
    variance = when(has_multiple_values(value), var_samp(value)).otherwise(0.0)
    return [
        count(value).alias(f"n_{group_name}"),
        avg(value).alias(f"mean_{group_name}"),
        variance.alias(f"variance_{group_name}"),
    ]
