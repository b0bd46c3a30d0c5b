"""Link athlete ids for entity resolution and teammate networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    isnotnull,
    lower,
    trim,
)

from rostrum.functions.conditions import all_of, any_missing
from rostrum.operators.components import connected_components, build_edges_within_groups
from rostrum.operators.filters import filter_not_null
from rostrum.plans.entries import birth_year

# Athletes whose entries match on these columns are teammates.
SQUAD_KEY = ("games", "event", "noc", "team")


def squad_networks(entries: DataFrame) -> DataFrame:
    """Return each ``id`` with the id and size of its connected component in the teammate graph."""
    athletes = filter_not_null(entries, "id")
    members = athletes.filter(~any_missing(*SQUAD_KEY)).select("id", *SQUAD_KEY)
    components = connected_components(
        athletes, build_edges_within_groups(members, SQUAD_KEY)
    )
    return components.toDF("id", "network_id", "network_size")


def link_athlete_ids(entries: DataFrame) -> DataFrame:
    """Resolve each ``id`` to a likely ``person_id``, with the number of ids for that person.

    Ids are linked when name (trimmed, case-insensitive), sex and committee match and birth years
    differ by at most one. Links are transitive.
    """
    with_birth_year = filter_not_null(registrations(entries), "birth_year")
    normalized_name = lower(trim("name")).alias("name")
    members = with_birth_year.select(
        "id", normalized_name, "sex", "noc", explode_birth_cohorts(col("birth_year"), 1)
    )
    edges = build_edges_within_groups(members, ["name", "sex", "noc", "cohort"])
    components = connected_components(filter_not_null(entries, "id"), edges)
    return components.toDF("id", "person_id", "n_ids")


def registrations(entries: DataFrame) -> DataFrame:
    """Return entries with an id, name, sex and NOC, adding ``birth_year`` where derivable."""
    required = ("name", "sex", "noc")
    is_complete = (
        isnotnull("id")
        & ~any_missing(*required)
        & all_of(trim(c) != "" for c in required)
    )
    return entries.filter(is_complete).select("*", birth_year())


def explode_birth_cohorts(
    birth_year_col: Column, max_birth_gap: int, width: int = 1
) -> Column:
    """Explode a birth year into one row per ``cohort`` bucket of ``width`` years.

    Birth years at most ``max_birth_gap`` apart share a cohort. With a width of 1, no others do.
    """
    cohorts = [
        floor((birth_year_col + offset) / width) for offset in range(max_birth_gap + 1)
    ]
    return explode(array_distinct(array(*cohorts))).alias("cohort")
