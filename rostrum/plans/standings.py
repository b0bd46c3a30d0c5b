"""Committee and athlete rankings from raw entries. Duplicate rows do not affect the results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    rank,
    struct,
    when,
)

from rostrum.functions.conditions import any_missing, all_not_null
from rostrum.operators.aggregates import conditional_counts, count_by
from rostrum.operators.duplicates import distinct_values
from rostrum.operators.ordering import top_k_per_group
from rostrum.operators.rating import rate_competitors
from rostrum.plans.entries import MEDALS, medal_kinds, won_medal

# Teammates share this key, so a team medal counts as a single award.
AWARD_KEY = ("games", "event", "team", "noc", "medal")


def medal_table(entries: DataFrame) -> DataFrame:
    """Rank committees per edition by gold, then silver, then bronze awards; ties share a rank."""
    awards = distinct_values(
        entries.filter(won_medal() & all_not_null("games", "noc")), AWARD_KEY
    )
    medal_conditions = medal_kinds()
    table = conditional_counts(
        awards, ["games", "noc"], {**medal_conditions, "total": lit(True)}
    )
    rank_window = Window.partitionBy("games").orderBy(*map(desc, medal_conditions))
    return table.withColumn("place", rank().over(rank_window))


def changed_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two medal tables, returning the standings that were 'added', 'removed' or 'changed'."""
    value_columns = [*medal_kinds(), "place"]
    old_columns, new_columns = (
        [f"{side}_{name}" for name in value_columns] for side in ("old", "new")
    )
    old, new = (
        table.select("games", "noc", *value_columns).toDF("games", "noc", *names)
        for table, names in ((old, old_columns), (new, new_columns))
    )
    kind = (
        when(isnull("old_place"), "added")
        .when(isnull("new_place"), "removed")
        .when(array(*old_columns) != array(*new_columns), "changed")
    )
    changes = old.join(new, ["games", "noc"], "full").filter(kind.isNotNull())
    return changes.select(
        "games", "noc", kind.alias("change_kind"), *old_columns, *new_columns
    )


def sport_dominance(entries: DataFrame) -> DataFrame:
    """Return each sport's top committee by awards, its share, and the Herfindahl index."""
    medal_entries = entries.filter(won_medal() & all_not_null("sport", "noc"))
    award_counts = count_by(
        distinct_values(medal_entries, ["sport", *AWARD_KEY]),
        ["sport", "noc"],
        alias="n",
    )
    n_awards = F.sum("n")
    return award_counts.groupBy("sport").agg(
        n_awards.alias("n_awards"),
        count("*").alias("n_committees"),
        min_by("noc", struct(-col("n"), "noc")).alias("leader_noc"),
        (F.max("n") / n_awards).alias("leader_share"),
        (F.sum(F.pow("n", 2)) / F.pow(n_awards, 2)).alias("concentration"),
    )


def top_athletes_per_sport(entries: DataFrame, k: int = 3) -> DataFrame:
    """Return each sport's top ``k`` athletes by most medals, then most golds, then lowest id."""
    medals = (
        entries.filter(won_medal() & all_not_null("id", "sport"))
        .groupBy("sport", "id", "games", "event", "medal")
        .agg(F.min("name").alias("name"))
    )
    athletes = medals.groupBy("sport", "id").agg(
        F.min("name").alias("name"),
        count("*").alias("medals"),
        count_if(medal_kinds()["gold"]).alias("gold"),
    )
    top_athletes = top_k_per_group(
        athletes, ["sport"], [desc("medals"), desc("gold"), "id"], k
    )
    return top_athletes.select("sport", "place", "id", "name", "medals", "gold")


def committee_strength(entries: DataFrame) -> DataFrame:
    """Rate committees on head-to-head results, using each one's best medal per contest."""
    medals_ascending = lit(list(reversed(MEDALS)))
    tier = 1 + coalesce(array_position(medals_ascending, col("medal")), lit(0))
    results = (
        entries.filter(~any_missing("games", "event", "noc"))
        .groupBy("games", "event", col("noc").alias("competitor"))
        .agg(F.max(tier).alias("tier"))
    )
    return rate_competitors(results, ["games", "event"]).withColumnRenamed(
        "competitor", "noc"
    )
