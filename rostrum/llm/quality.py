"""A document quality classifier, co-trained on two views: text content and page metadata.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training", 1998. Each view
has its own boosted trees. In each round, both views score all unlabelled documents, and one view's
high-confidence predictions become pseudo-labels for the other. Both are calibrated on held-out
labelled rows, so a weak view is rarely confident and contributes little when their log odds are
summed.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    concat,
    count,
    explode,
    from_json,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
    xxhash64,
)

from rostrum.llm.boosting import BoostedTrees, fit_trees, sigmoid, sigmoid_column
from rostrum.llm.frames import (
    Scratch,
    bounded_sample,
    store,
    text_bytes,
    deterministic_uniform,
)

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")

# Byte classes whose relative frequencies are text features; all other bytes form one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b" \t\r",
    b"\n",
)
_CLASS_OF_BYTE = np.array(
    [
        next((n + 1 for n, chars in enumerate(_BYTE_CLASSES) if byte in chars), 0)
        for byte in range(256)
    ]
)
_CALIBRATION_FRACTION = 0.25
# Rarer categories are not target-encoded, as that would leak the labels of their few documents.
_MIN_ROWS_PER_CATEGORY = 20


class CoTrainingConfig(NamedTuple):
    """Metadata feature columns and limits on the training data."""

    categories: Sequence[str] = ("source", "lang")
    numbers: Sequence[str] = ("n_chars",)
    max_labelled: int = 40_000
    exchanges: int = 3
    pseudo_labels: int = (
        2_000  # each view's pseudo-label limit grows by this much per round
    )
    confidence: float = 0.95  # minimum calibrated probability for a pseudo-label


class ViewModel(NamedTuple):
    """One view's boosted trees and the linear calibration of their log odds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    n_pseudo_labels: int


class QualityModel(NamedTuple):
    """View models by name, the positive label rate per category, and the overall prior."""

    views: dict[str, ViewModel]
    category_rates: dict[int, float]
    prior_log_odds: float


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, the overall quality ``score``, ``content_score`` and ``metadata_score``.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 0 or 1. Other values, and ids
    with conflicting labels, are treated as unlabelled. Labelled documents are scored like all
    others. With no labels, every score is 0.5.

    Null text is treated as empty, a null category as its own category, and a null number as -1.
    Duplicate rows are all scored. Metadata columns not listed in ``config`` are ignored.
    """
    features_df = store(documents.select("doc_id", *_feature_columns(config)))
    scored_df = _with_scores(features_df, _co_train(features_df, labels, config))
    return scored_df.select("doc_id", "score", *[f"{name}_score" for name in VIEWS])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train the model used by :func:`score_quality`."""
    with Scratch(documents.sparkSession) as scratch:
        features_df = scratch.store(
            documents.select("doc_id", *_feature_columns(config))
        )
        return _co_train(features_df, labels, config)


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, with all their columns. Does not shuffle."""
    features_df = documents.select(
        struct("*").alias("document"), *_feature_columns(config)
    )
    return (
        _with_scores(features_df, model)
        .filter(F.col("score") >= threshold)
        .select("document.*")
    )


def compute_text_features(text: bytes) -> list[float]:
    """Compute content features for a full text: byte class ratios, word stats and repetition."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.splitlines()
    frequencies = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(np.bincount(_CLASS_OF_BYTE, counts) / max(len(text), 1)).tolist(),
        len(words),
        len(text) / n_words,
        n_words / n_lines,
        len(frequencies) / n_words,
        max(frequencies.values(), default=0) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]


def _feature_columns(config: CoTrainingConfig) -> list[Column]:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    # Mark the UDF nondeterministic so it runs once instead of being inlined into every predicate.
    content = arrow_udf(extract_features, "array<double>").asNondeterministic()(
        text_bytes()
    )
    category_cols = [xxhash64(lit(name), name) for name in config.categories]
    numeric_cols = [F.col(name).cast("double") for name in config.numbers]
    numeric_cols = [
        when(F.abs(col) < math.inf, col).otherwise(-1.0) for col in numeric_cols
    ]
    return [
        content.alias("content"),
        array(*category_cols).cast("array<bigint>").alias("categories"),
        array(*numeric_cols).cast("array<double>").alias("numbers"),
    ]


def _co_train(
    features_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    quality = F.col("quality").cast("double")
    doc_labels_df = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    doc_labels_df = doc_labels_df.filter(F.col("label").isin(0, 1))
    with Scratch(features_df.sparkSession) as scratch:
        joined_df = scratch.store(features_df.join(doc_labels_df, "doc_id", "left"))
        sample_df = bounded_sample(
            joined_df.filter("label IS NOT NULL"), config.max_labelled, ["doc_id"]
        )
        sample_df = scratch.store(sample_df)
        is_held_out = (
            deterministic_uniform(lit("calibration"), "doc_id") < _CALIBRATION_FRACTION
        )
        rates = _compute_category_rates(sample_df.filter(~is_held_out))
        sample_df = _with_metadata(sample_df, rates)
        labelled = (
            sample_df.filter(~is_held_out).select("doc_id", *VIEWS, "label").toArrow()
        )
        held_out = sample_df.filter(is_held_out).select(*VIEWS, "label").toArrow()

        train_sets = dict.fromkeys(VIEWS, labelled)
        views = {
            name: _fit_view(name, labelled, held_out, len(labelled)) for name in VIEWS
        }
        unlabelled_df = _with_metadata(joined_df.filter("label IS NULL"), rates)
        for round_num in range(1, config.exchanges + 1):
            for teacher, student in (VIEWS, VIEWS[::-1]):
                pseudo_labelled = _sample_pseudo_labels(
                    unlabelled_df, teacher, views[teacher], round_num, config
                )
                train_sets[student] = pa.concat_tables(
                    [labelled, pseudo_labelled.cast(labelled.schema)]
                )
            views = {
                name: _fit_view(name, train_sets[name], held_out, len(labelled))
                for name in VIEWS
            }

    for name, view in views.items():
        log.info(
            "%s view: %d labels, %d pseudo-labels",
            name,
            len(labelled),
            view.n_pseudo_labels,
        )
    _, prior_log_odds = _calibrate(
        np.zeros(len(held_out)), held_out["label"].to_numpy()
    )
    return QualityModel(views, rates, prior_log_odds)


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    name: str,
    view: ViewModel,
    round_num: int,
    config: CoTrainingConfig,
) -> pa.Table:
    """Sample the view's high-confidence predictions, with a limit that grows each round."""
    scored_df = unlabelled_df.withColumn("log_odds", _log_odds(name, view))
    is_confident = F.abs("log_odds") >= math.log(
        config.confidence / (1 - config.confidence)
    )
    sample_df = bounded_sample(
        scored_df.filter(is_confident), round_num * config.pseudo_labels, ["doc_id"]
    )
    label = (F.col("log_odds") > 0).cast("double").alias("label")
    return sample_df.select("doc_id", *VIEWS, label).toArrow()


def _fit_view(
    name: str, train_set: pa.Table, held_out: pa.Table, n_labelled: int
) -> ViewModel:
    def to_feature_matrix(table: pa.Table) -> np.ndarray:
        values = table[name].combine_chunks().flatten().to_numpy()
        return values.reshape(len(table), len(values) // max(len(table), 1))

    train_set = train_set.sort_by("doc_id")
    trees = fit_trees(to_feature_matrix(train_set), train_set["label"].to_numpy())
    log_odds = (
        trees.log_odds(to_feature_matrix(held_out)) if len(held_out) else np.empty(0)
    )
    calibration = _calibrate(log_odds, held_out["label"].to_numpy())
    return ViewModel(trees, *calibration, len(train_set) - n_labelled)


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the slope and intercept.

    Light L2 regularization towards the identity mapping keeps the coefficients finite.
    """
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    identity_coef = np.array([1.0, 0.0])
    coef = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coef)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
        coef += np.linalg.solve(
            hessian, inputs.T @ (labels - probs) + identity_coef - coef
        )
    return float(coef[0]), float(coef[1])


def _compute_category_rates(labelled_df: DataFrame) -> dict[int, float]:
    by_category = labelled_df.select(
        explode("categories").alias("key"), "label"
    ).groupBy("key")
    rates_df = by_category.agg(avg("label"), count("*").alias("n"))
    return dict(
        rates_df.filter(F.col("n") >= _MIN_ROWS_PER_CATEGORY).drop("n").collect()
    )


def _with_metadata(
    features_df: DataFrame, category_rates: dict[int, float]
) -> DataFrame:
    keys = from_json(lit(str(list(category_rates))), "array<bigint>")
    values = from_json(lit(str(list(category_rates.values()))), "array<double>")
    rate_map = map_from_arrays(keys, values)
    rates = transform("categories", lambda key: coalesce(rate_map[key], lit(-1.0)))
    # The single-element explode stops filters on scores from recomputing the rates in every tree.
    return features_df.withColumn("metadata", explode(array(concat(rates, "numbers"))))


def _log_odds(name: str, view: ViewModel) -> Column:
    return view.slope * view.trees.log_odds_column(name) + view.intercept


def _with_scores(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add per-view scores and a combined score that treats the views as independent evidence."""
    view_log_odds = {
        f"{name}_score": _log_odds(name, view) for name, view in model.views.items()
    }
    scored_df = _with_metadata(features_df, model.category_rates).withColumns(
        view_log_odds
    )
    log_odds = {name: F.col(name) for name in view_log_odds}
    log_odds["score"] = sum(log_odds.values(), lit(-model.prior_log_odds))
    return scored_df.withColumns(
        {name: sigmoid_column(value) for name, value in log_odds.items()}
    )
