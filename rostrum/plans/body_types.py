"""Cluster athletes into body types by height and weight."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, isnotnull

from rostrum.operators.clustering import assign_clusters
from rostrum.plans.entries import is_plausible, deduplicate_entries

_BODY_MEASURES = ("height", "weight")


def assign_body_types(entries: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Cluster athletes by mean plausible height and weight; ``body_type`` 0 is the shortest."""
    measurements = deduplicate_entries(entries, "id", *_BODY_MEASURES).filter(
        isnotnull("id") & is_plausible("height") & is_plausible("weight")
    )
    athletes = measurements.groupBy("id").agg(
        *[avg(name).alias(name) for name in _BODY_MEASURES]
    )
    return assign_clusters(athletes, _BODY_MEASURES, n_clusters).withColumnRenamed(
        "cluster", "body_type"
    )


def describe_body_types(athletes: DataFrame) -> DataFrame:
    """Compute ``n_athletes``, ``avg_height`` and ``avg_weight`` for each ``body_type``."""
    means = [avg(name).alias(f"avg_{name}") for name in _BODY_MEASURES]
    return athletes.groupBy("body_type").agg(count("*").alias("n_athletes"), *means)
