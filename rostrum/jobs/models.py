"""Jobs that train models on the entries and log evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans import body_types, medal_model, recommendations, weight_model
from rostrum.plans.archive import Archive, read_raw_entries
from rostrum.plans.entries import committee_code
from rostrum.plans.preparation import known_committees
from rostrum.sources.checkpoints import checkpoint

log = logging.getLogger(__name__)


def predict_medals(
    spark: SparkSession, data_dir: str, first_year: int = medal_model.FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on earlier editions and predict medal probabilities for entries in later ones."""
    scored = checkpoint(
        medal_model.score_later_editions(read_raw_entries(spark, data_dir), first_year)
    )
    log.info("area under the ROC curve: %s", medal_model.compute_roc_auc(scored))
    return scored.drop("baseline_probability")


def impute_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights with a model trained on sex, sport, age and height."""
    imputed = weight_model.impute_weights(read_raw_entries(spark, data_dir))
    log.info("weight model: %s", weight_model.evaluate_imputation(imputed))
    return imputed


def physique_clusters(
    spark: SparkSession, data_dir: str, n_types: int = 5
) -> DataFrame:
    """Cluster athletes into body types by height and weight."""
    athletes = body_types.assign_body_types(read_raw_entries(spark, data_dir), n_types)
    log.info(
        "body types: %s", sorted(body_types.describe_body_types(athletes).take(n_types))
    )
    return athletes


def recommend_sports(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Recommend the sports where each committee can expect the most medals from extra entries.

    Committee codes are matched ignoring case and surrounding spaces. Unknown codes are excluded.
    """
    archive = Archive(spark, data_dir)
    entries = archive.entries.withColumn("noc", committee_code())
    recommended_sports = recommendations.recommend_sports(entries, k)
    return recommended_sports.join(known_committees(archive.regions), "noc", "semi")
