"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from rostrum.llm.boosting import BoostedTrees, fit_trees, sigmoid_column
from rostrum.llm.frames import bounded_sample
from rostrum.operators.skew import Lookup

MAX_TRAINING_URLS = 100_000

# Host suffix column name -> number of trailing DNS labels.
_SUFFIXES = {"top_level": 1, "domain": 2}
# Skip statistics for rarer suffixes to avoid target leakage from their few URLs.
_MIN_URLS_PER_SUFFIX = 20
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class Rule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class UrlModel(NamedTuple):
    """Fitted trees and the labelled-URL statistics for each host suffix type."""

    trees: BoostedTrees
    suffix_statistics: list[Lookup]


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for pages that match a rule, for use when no labels exist."""
    with_verdict = _parse_urls(pages.select("url")).withColumn(
        "verdict", _match_longest_rule(rules)["verdict"]
    )
    return with_verdict.select(
        "url", (col("verdict") == "block").alias("blocked")
    ).dropna()


def train_url_model(
    labelled_urls: DataFrame, max_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Train a model to predict the boolean ``blocked`` label from ``url``.

    Suffix statistics use all labelled URLs, while the trees are fitted on at most ``max_urls`` of
    them. Duplicate rows and rows with a null in either column are dropped. A model trained without
    any labels allows every URL.
    """
    urls = _parse_urls(
        labelled_urls.select("url", col("blocked").cast("int")).dropna().distinct()
    )
    suffix_statistics = []
    for suffix in _SUFFIXES:
        stats = urls.groupBy(suffix).agg(
            count("*").alias(f"{suffix}_urls"),
            avg("blocked").alias(f"{suffix}_blocked"),
        )
        frequent_suffixes = stats.filter(col(f"{suffix}_urls") >= _MIN_URLS_PER_SUFFIX)
        suffix_statistics.append(Lookup(frequent_suffixes, [suffix]))
    sample = _with_features(
        bounded_sample(urls, max_urls, by=["url", "blocked"]), suffix_statistics
    )
    rows = sorted(sample.select("features", "blocked").collect())
    trees = fit_trees(
        np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    )
    return UrlModel(trees, suffix_statistics)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``. The longest
    matching rule takes precedence, with ties going to the first listed. If no rule matches,
    ``rule`` is null and the page is blocked when the predicted probability exceeds ``threshold``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``;
    the model still scores such URLs. Rows are classified independently; other columns are ignored.
    """
    urls = _with_features(
        _parse_urls(pages.select("page_id", "url")), model.suffix_statistics
    )
    probability = sigmoid_column(model.trees.log_odds_column("features"))
    scored = urls.withColumns(
        {"fitting": _match_longest_rule(rules), "block_chance": probability}
    )
    prediction = when(col("block_chance") > threshold, "block").otherwise("allow")
    verdict = coalesce("fitting.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", verdict, "block_chance"
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    parsed = urls.withColumns({"url": url, "host": host, "path": path, "query": query})
    return parsed.withColumns(
        {
            name: substring_index("host", ".", -n_labels)
            for name, n_labels in _SUFFIXES.items()
        }
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict must be 'allow' or 'block', not {verdict!r}"
            )
        matches_host = concat(lit("."), "host").endswith(f".{host}")
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        candidates.append(when(matches_host & col("path").startswith(path), outcome))
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(urls: DataFrame, suffix_statistics: Sequence[Lookup]) -> DataFrame:
    for stats in suffix_statistics:
        urls = stats.join(urls, "left")
    features = [
        *[F.length(part) for part in ("url", "host", "path", "query", "top_level")],
        _occurrences("path", "[^/]+"),
        _occurrences("host", "[^.]+"),
        _occurrences("host", "-"),
        _occurrences("query", "[^&]+"),
        _occurrences("query", "="),
        *[
            try_divide(_occurrences(part, "[0-9]"), F.length(part))
            for part in ("url", "host")
        ],
        *[_entropy(part) for part in ("url", "host", "path")],
        F.length(regexp_extract("path", r"\.([^./]*+)$", 1)),
        *[
            col(f"{suffix}_{metric}")
            for suffix in _SUFFIXES
            for metric in ("urls", "blocked")
        ],
    ]
    imputed = [coalesce(feature.cast("double"), lit(-1.0)) for feature in features]
    return urls.withColumn("features", array(*imputed))


def _occurrences(column: str, pattern: str) -> Column:
    return regexp_count(column, lit(pattern))


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy of a string column, in bits."""
    distinct_chars = array_remove(array_distinct(split(column, "")), "")
    length = F.length(column)
    probabilities = transform(
        distinct_chars, lambda char: 1 - F.length(replace(column, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
