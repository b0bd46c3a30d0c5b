"""Distributions of age, height and weight, and their trends over time."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
)

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.conditions import all_of
from rostrum.functions.numbers import parse_number
from rostrum.operators.aggregates import count_by, histogram
from rostrum.operators.correlation import correlations
from rostrum.operators.duplicates import with_row_fingerprint
from rostrum.operators.quantiles import exact_quantiles
from rostrum.operators.reshape import fan_out
from rostrum.operators.sampling import stratified_sample
from rostrum.operators.skew import Lookup
from rostrum.plans.entries import (
    ENTRY_KEY,
    MEASURES,
    SEXES,
    unpivot_measures,
    deduplicate_entries,
    with_numeric_measures,
)

# Measures are compared within a peer group: entries with the same sport and sex.
PEER_GROUP_KEYS = ("sport", "sex")
BOX_PLOT_FRACTIONS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def measure_histograms(clean_df: DataFrame, bin_width: float = 5) -> DataFrame:
    """Count clean entries per ``measure``, sex and bin."""
    return histogram(
        unpivot_measures(clean_df, ["sex"]), "value", ["measure", "sex"], bin_width
    )


def box_plot_quantiles(entries: DataFrame) -> DataFrame:
    """Compute box-plot quantiles per peer group and ``measure`` over deduplicated entries.

    Approximate quantiles would suffice, but measures have such low cardinality that counting
    values is cheaper than merging a sketch from every task, and gives exact results.
    """
    return _peer_quantiles(entries, BOX_PLOT_FRACTIONS)


def find_outliers(entries: DataFrame, iqr_factor: float = 3) -> DataFrame:
    """Find measures more than ``iqr_factor`` IQRs outside their peer group's exact quartiles."""
    group_keys = [*PEER_GROUP_KEYS, "measure"]
    quartiles = Lookup(_peer_quantiles(entries, {"q1": 0.25, "q3": 0.75}), group_keys)

    # The second pass filters raw rows, so only the few outliers need deduplicating.
    df = with_row_fingerprint(entries, [*ENTRY_KEY, *PEER_GROUP_KEYS, *MEASURES])
    raw_df = df.withColumns({f"{name}_text": col(name) for name in MEASURES})
    id_columns = [name for name in raw_df.columns if name not in MEASURES]
    joined = quartiles.join(unpivot_measures(with_numeric_measures(raw_df), id_columns))
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    outliers = joined.filter(
        (value < q1 - iqr_factor * (q3 - q1)) | (value > q3 + iqr_factor * (q3 - q1))
    )
    return outliers.distinct().select(
        *ENTRY_KEY, *group_keys, value.alias("measure_value"), q1, q3
    )


def fit_measure_trends(entries: DataFrame) -> DataFrame:
    """Fit a linear regression of each ``measure`` on year, for peer groups with multiple years."""
    df = deduplicate_entries(entries, *PEER_GROUP_KEYS, "year", *MEASURES).filter(
        isnotnull("sport") & col("sex").isin(*SEXES) & isnotnull("year")
    )
    decades_since_2000 = (col("year") - 2000.0) / 10
    return (
        unpivot_measures(df, [*PEER_GROUP_KEYS, "year"])
        .groupBy(*PEER_GROUP_KEYS, "measure")
        .agg(
            count("*").alias("n_entries"),
            regr_slope("value", decades_since_2000).alias("slope_per_decade"),
            regr_intercept("value", decades_since_2000).alias("fitted_2000"),
            has_multiple_values("year").alias("spans_years"),
        )
        .filter("spans_years")
        .drop("spans_years")
    )


def measure_correlations(entries: DataFrame) -> DataFrame:
    """Correlate each pair of measures per sex and sport; a null ``sport`` is the per-sex rollup."""
    df = deduplicate_entries(
        entries.filter(col("sex").isin(*SEXES)), *PEER_GROUP_KEYS, *MEASURES
    )
    projections = [
        {
            "measure_a": a,
            "measure_b": b,
            "a": col(a).cast("double"),
            "b": col(b).cast("double"),
        }
        for a, b in combinations(sorted(MEASURES), 2)
    ]
    keys = ["sex", "sport", "measure_a", "measure_b"]
    pairs = fan_out(df, projections, keep=PEER_GROUP_KEYS).dropna(subset=["a", "b"])
    sport_rollup = explode(array_distinct(array("sport", lit(None))))
    pair_counts = count_by(pairs, [*keys, "a", "b"], alias="n").withColumn(
        "sport", sport_rollup
    )
    return correlations(pair_counts, keys).withColumnRenamed("n", "n_entries")


def chart_sample(entries: DataFrame, n_per_sex: int = 2_000) -> DataFrame:
    """Deterministically sample ``n_per_sex`` distinct entries with height and weight per sex."""
    columns = [*ENTRY_KEY, "sex", "height", "weight"]
    has_measures = all_of(
        parse_number(col(m), "double").isNotNull() for m in ("height", "weight")
    )
    eligible = with_row_fingerprint(entries.filter(has_measures), columns).distinct()
    sample = stratified_sample(eligible, "sex", SEXES, n_per_sex)
    return with_numeric_measures(sample.select(*columns, "n_eligible"))


def _peer_quantiles(entries: DataFrame, fractions: dict[str, float]) -> DataFrame:
    values = unpivot_measures(
        deduplicate_entries(entries, *PEER_GROUP_KEYS, *MEASURES), PEER_GROUP_KEYS
    )
    return exact_quantiles(values, [*PEER_GROUP_KEYS, "measure"], "value", fractions)
