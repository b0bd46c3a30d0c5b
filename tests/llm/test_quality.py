"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest

from rostrum.llm import jobs
from rostrum.llm.quality import (
    CoTrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from rostrum.sources.tables import scan_table
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan, read_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def generate_corpus(n):
    """Yield prose from one source for odd IDs and garbled text from another for even IDs."""
    for doc_id in range(n):
        text = (
            generate_prose(doc_id)
            if doc_id % 2
            else generate_prose(doc_id).upper().replace(" ", "$$ ")
        )
        yield doc_id, text, "en", f"site{doc_id % 2}", 400


def test_accuracy_on_held_out_labels(spark, medium_dir):
    labels_df = scan_table(spark, medium_dir, "labels").filter("doc_id % 3 != 0")
    scored_df = score_quality(scan_table(spark, medium_dir, "documents"), labels_df)
    scores = dict(scored_df.select("doc_id", "score").collect())
    held_out = [
        row for row in read_rows(medium_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    for quality, min_recall in [(1, 0.98), (0, 0.9)]:
        predictions = [
            scores[row["doc_id"]] >= 0.5
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) >= min_recall


def test_text_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    # Deliberately repetitive but otherwise prose-like texts. The last is from an unseen source.
    texts = [
        " ".join([generate_prose(n, 6)[:-1].lower()] * 10).capitalize() + "."
        for n in range(201)
    ]
    sources = ["site0"] * 200 + ["elsewhere"]
    spam_rows = [
        (1_000 + n, text, "en", sources[n], 400) for n, text in enumerate(texts)
    ]
    docs_df = make_df(spark, [*generate_corpus(600), *spam_rows], SCHEMA)
    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    baseline, co_trained = (
        score_quality(docs_df, labels_df, CoTrainingConfig(exchanges=n))
        .filter("doc_id = 1200")
        .first()
        for n in (0, 2)
    )
    assert baseline.score > 0.5 > co_trained.score


def test_handles_edge_case_rows_and_training_row_limits(spark):
    edge_case_rows = [
        (None, generate_prose(1), None, None, None),
        (900, generate_prose(2, 50_000), "en", "site1", -1),
    ]
    edge_case_rows += [
        (901, None, None, "site0", None),
        (902, "", "", "", 0),
        *generate_corpus(2),
    ]
    docs_df = make_df(spark, [*generate_corpus(300), *edge_case_rows], SCHEMA)
    docs_df = with_clashing_columns(
        docs_df, "score", "label", "quality", "content", "document"
    )
    invalid_labels = [(None, 1), (200, None), (201, 7), (202, 0), (202, 1)]
    labels_df = labels(spark, [(n, n % 2) for n in range(200)] * 2 + invalid_labels)
    config = CoTrainingConfig(max_labelled=150, exchanges=2, pseudo_labels=10)

    scored = score_quality(docs_df, labels_df, config).collect()
    assert len(scored) == 306 and all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(300)
    )
    model = train_quality_model(docs_df, labels_df, config)
    assert model.views["metadata"].n_pseudo_labels == 20
    filtered_df = filter_by_quality(docs_df, model, config)
    assert filtered_df.columns == docs_df.columns
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("EvalPython") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in scored if row.score >= 0.5]
    )


@pytest.mark.parametrize("n_documents", [0, 5])
def test_scores_default_to_one_half_without_labels(spark, n_documents):
    scored_df = score_quality(
        make_df(spark, generate_corpus(n_documents), SCHEMA), labels(spark, [])
    )
    assert_same_rows(scored_df, [(n, 0.5, 0.5, 0.5) for n in range(n_documents)])


def test_keeps_all_documents_when_all_labels_are_positive(spark):
    labels_df = labels(spark, [(n, 1) for n in range(9)])
    assert (
        score_quality(make_df(spark, generate_corpus(20), SCHEMA), labels_df)
        .filter("score < 0.5")
        .isEmpty()
    )


def test_job_scores_every_document(spark, small_dir):
    scored = jobs.quality_scores(spark, small_dir).collect()
    assert len(scored) == len(read_rows(small_dir, "documents"))
    assert {row.kept for row in scored} == {True, False}
