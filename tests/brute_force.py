"""Brute-force Python reference implementations for results that are hard to express in SQL."""

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from tests.support import read_rows

MEDALS = ("Bronze", "Silver", "Gold")
MISSING = (None, "", "NA")


def parse_int(text: str | None) -> int | None:
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    return None


def parse_float(text: str | None) -> float | None:
    if text is not None and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def read_distinct_entries(data_dir: str) -> list[dict]:
    """Read and deduplicate raw entries, parse numeric fields and add a ``won`` medal flag."""
    return [
        row
        | {"age": parse_int(row["age"]), "won": row["medal"] in MEDALS}
        | {measure: parse_float(row[measure]) for measure in ("height", "weight")}
        for row in {tuple(row.values()): row for row in read_rows(data_dir)}.values()
    ]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return each node with the minimum node ID and the size of its connected component."""
    reachable = {node: {node} for node in nodes}
    for a, b in edges:
        if reachable[a] is not reachable[b]:
            merged = reachable[a] | reachable[b]
            reachable.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def connected_components_of_rows(
    rows: list[dict], are_linked: Callable[[dict, dict], bool]
) -> list[tuple]:
    nodes = [row for row in rows if row["id"] is not None]
    edges = [
        (a["id"], b["id"])
        for a, b in itertools.combinations(nodes, 2)
        if are_linked(a, b)
    ]
    return components([row["id"] for row in nodes], edges)


def compute_strengths(contests: dict[Hashable, dict[str, int]]) -> list[tuple]:
    """Return (competitor, contest count, PageRank score) from each contest's competitor tiers."""
    names = sorted({name for tiers in contests.values() for name in tiers})
    wins = np.zeros((len(names), len(names)))
    for tiers in contests.values():
        for loser, winner in itertools.permutations(tiers, 2):
            wins[names.index(loser), names.index(winner)] += (
                tiers[winner] > tiers[loser]
            )
    wins[wins.sum(axis=1) == 0] = 1
    scores = np.full(len(names), 1 / len(names))
    for _ in range(300):
        scores = 0.15 / len(names) + 0.85 * (scores / wins.sum(axis=1)) @ wins
    contest_counts = [
        sum(name in tiers for tiers in contests.values()) for name in names
    ]
    return list(zip(names, contest_counts, scores.tolist()))


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def integrate(density: Callable[[np.ndarray], np.ndarray], upper: float) -> float:
    """Integrate a smooth function from 0 to ``upper`` using Gauss-Legendre quadrature."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    return float(weights @ density((nodes + 1) * upper / 2) * upper / 2)
