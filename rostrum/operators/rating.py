"""Competitor ratings using PageRank on a graph with edges from losers to winners."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide, when, zeroifnull

from rostrum.operators.aggregates import count_by
from rostrum.operators.skew import Lookup
from rostrum.sources.checkpoints import checkpoint

DAMPING = 0.85
# Convergence threshold for the total absolute change in strengths between iterations.
TOLERANCE = 1e-12


def rate_competitors(results: DataFrame, contest_keys: Sequence[str]) -> DataFrame:
    """Return ``n_contests`` and a PageRank ``strength`` per ``competitor``; strengths sum to 1.

    ``results`` has one row per ``competitor`` and contest (identified by ``contest_keys``), with
    a ``tier`` of 1 for unplaced competitors and higher for better placings. A competitor's strength
    is distributed to those that beat it, weighted by win count, or uniformly to all if it is
    unbeaten (a dangling node). Win counts are computed once and reused in every iteration.
    """
    results = checkpoint(results)
    contest_counts = count_by(results, ["competitor"], alias="n_contests")
    edges = checkpoint(_transition_weights(results, contest_counts, contest_keys))
    n_nodes = contest_counts.count() or 1

    def build_state(strengths: DataFrame) -> Lookup:
        return Lookup(
            strengths,
            ["competitor"],
            unbeaten=zeroifnull(F.sum(when(col("is_unbeaten"), col("strength")))),
            movement=zeroifnull(F.sum(F.abs(col("strength") - col("previous")))),
        )

    is_self_loop = col("competitor") == col("winner")
    nodes = edges.filter(is_self_loop).select(
        "competitor", isnull("share").alias("is_unbeaten")
    )
    state = build_state(
        nodes.withColumns({"previous": lit(0.0), "strength": lit(1 / n_nodes)})
    )
    # Each iteration shrinks the error by at least the damping factor, bounding the iteration count.
    for _ in range(math.ceil(math.log(TOLERANCE / 2, DAMPING))):
        base_strength = (1 - DAMPING + DAMPING * state.totals["unbeaten"]) / n_nodes
        contributions = zeroifnull(F.sum(col("strength") * col("share")))
        strengths = (
            state.join(edges)
            .groupBy("winner")
            .agg(
                F.max(is_self_loop & col("is_unbeaten")).alias("is_unbeaten"),
                F.max(when(is_self_loop, col("strength"))).alias("previous"),
                (base_strength + DAMPING * contributions).alias("strength"),
            )
        )
        state = build_state(strengths.withColumnRenamed("winner", "competitor"))
        if state.totals["movement"] < TOLERANCE:
            break
    return state.join(contest_counts).select("competitor", "n_contests", "strength")


def _transition_weights(
    results: DataFrame, nodes: DataFrame, contest_keys: Sequence[str]
) -> DataFrame:
    """Compute edge weights: each ``winner``'s ``share`` of a ``competitor``'s defeats.

    Every competitor also gets a self-loop with a share of 0, or null if it is unbeaten.
    """
    # Join only placed competitors to the contest's results, which have one row per competitor.
    placed = results.filter(col("tier") > 1).select(
        *contest_keys,
        col("competitor").alias("winner"),
        col("tier").alias("winning_tier")
    )
    defeats = results.join(placed, list(contest_keys)).filter(
        col("tier") < col("winning_tier")
    )
    self_loops = nodes.select("competitor", col("competitor").alias("winner"), lit(0))
    wins = checkpoint(count_by(defeats, ["competitor", "winner"]).union(self_loops))
    totals = Lookup(
        wins.groupBy("competitor").agg(F.sum("count").alias("total")), ["competitor"]
    )
    share = try_divide("count", "total").alias("share")
    return totals.join(wins).select("competitor", "winner", share)
