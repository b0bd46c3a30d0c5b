"""Reporting jobs for standings, participation, physique and hypothesis tests."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.sketches import approx_distinct_cube
from rostrum.plans import hypotheses, participation, physique, standings
from rostrum.plans.archive import Archive, read_raw_entries


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each edition's ranked medal table, counting each team medal once."""
    return standings.medal_table(read_raw_entries(spark, data_dir))


def sport_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading committee and the medal concentration in each sport."""
    return standings.sport_dominance(read_raw_entries(spark, data_dir))


def top_athletes_per_sport(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the top medalists per sport, without merging athletes who share a name."""
    return standings.top_athletes_per_sport(read_raw_entries(spark, data_dir), k)


def committee_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate committees, weighting medals by the strength of the opposition."""
    return standings.committee_strength(read_raw_entries(spark, data_dir))


def games_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each edition: host, participation, programme size and medals."""
    archive = Archive(spark, data_dir)
    return participation.games_summary(archive.entries, archive.hosts)


def female_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of female athletes across editions."""
    return participation.female_share_trend(read_raw_entries(spark, data_dir))


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one career record per athlete."""
    return participation.athlete_careers(read_raw_entries(spark, data_dir))


def athlete_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and retained athletes per edition."""
    return participation.athlete_retention(read_raw_entries(spark, data_dir))


def committee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track athlete transfers between committees, distinguishing same-region successors."""
    archive = Archive(spark, data_dir)
    return participation.committee_transfers(archive.entries, archive.regions)


def approx_athlete_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athletes per committee and edition, with deduplicated subtotals."""
    entries = read_raw_entries(spark, data_dir)
    return approx_distinct_cube(entries, ["noc", "games"], "id", "approx_athletes")


def measure_histograms(
    spark: SparkSession, data_dir: str, width: float = 5
) -> DataFrame:
    """Build histograms of age, height and weight by sex."""
    clean_entries = Archive(spark, data_dir).clean("sex", "age", "height", "weight")
    return physique.measure_histograms(clean_entries, width)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box-plot quantiles of age, height and weight per sport and sex."""
    return physique.box_plot_quantiles(read_raw_entries(spark, data_dir))


def physique_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag age, height and weight outliers within each sport and sex."""
    return physique.find_outliers(read_raw_entries(spark, data_dir))


def physique_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit age, height and weight trends over time per sport and sex."""
    return physique.fit_measure_trends(read_raw_entries(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations between age, height and weight."""
    return physique.measure_correlations(read_raw_entries(spark, data_dir))


def sample_entries_for_charts(
    spark: SparkSession, data_dir: str, per_sex: int = 2_000
) -> DataFrame:
    """Draw a balanced, reproducible sample, stratified by sex, for a height vs. weight chart."""
    return physique.chart_sample(read_raw_entries(spark, data_dir), per_sex)


def home_advantage_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per region, whether entries win medals more often at home than abroad."""
    return hypotheses.home_advantage(
        Archive(spark, data_dir).clean("region", "country", "medal")
    )


def host_medal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host country's share of medals with its share four years before and after."""
    clean_entries = Archive(spark, data_dir).clean(
        "year", "season", "region", "country", "medal"
    )
    return hypotheses.host_medal_lift(clean_entries)


def age_band_medal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per sport, whether medal probability depends on age."""
    return hypotheses.age_band_dependence(read_raw_entries(spark, data_dir))


def medalist_physique_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per sport and sex, whether medalists differ from non-medalists in height or weight."""
    return hypotheses.medalist_physique(read_raw_entries(spark, data_dir))
