"""Pipeline tests from raw documents to packed sequences, using sample data and injected cases."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rostrum.llm.frames import store
from rostrum.sources.tables import scan_table
from tests.llm.support import with_clashing_columns
from tests.support import make_df, read_rows


def decode_documents(pieces_df, tokenizer):
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_each_stage_processes_previous_stage_output(spark, medium_dir, library):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(medium_dir, "labels") if row["quality"]
    }
    texts = {
        row["text"]
        for row in read_rows(medium_dir, "documents")
        if row["doc_id"] in high_quality_ids
    }
    first, second, third = sorted(texts, key=lambda text: (len(text), text))[-3:]
    # Synthetic cases: garbled text, an exact duplicate, near duplicates and an email address.
    injected_texts = {
        -1: first[:2_000].replace(" ", "### "),
        -2: first,
        -3: second.replace(" ", "  ", 1),
        -4: second.replace(" ", "  ", 2),
        -5: f"{third[:1_500]} ann@mail.example {first[:1_500]}",
    }
    docs_df = scan_table(spark, medium_dir, "documents")
    rows = [
        (doc_id, text, "en", "src1", len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = input_df = docs_df.union(make_df(spark, rows, docs_df.schema))

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        cleaning_stages, [{-2, -3, -4, -5}, {-3, -4, -5}, {-4, -5}, {-4, -5}]
    ):
        docs_df = store(stage(spark, docs_df, medium_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in docs_df.filter("doc_id < 0").collect()
        } == expected_ids
    cleaned_texts = {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    }
    assert "@" not in cleaned_texts[-5] and " [EMAIL] " in cleaned_texts[-5]
    assert decode_documents(pack(spark, docs_df, medium_dir), library) == cleaned_texts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    schema = scan_table(spark, small_dir, "documents").schema
    rows = [
        (None,) * 5,
        (-1, "", "", "", 0),
        *[(-2, "word " * 30_000, None, None, None)] * 2,
    ]
    input_df = with_clashing_columns(
        make_df(spark, rows, schema), "score", "kept", "ids", "document"
    )
    result_df = stage(spark, input_df, small_dir)
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {None, -1, -2}
    else:
        assert result_df.columns == input_df.columns
        assert len(result_df.collect()) == (2 if "dedup" in name else 4)
    assert stage(spark, make_df(spark, [], schema), small_dir).isEmpty()


def test_end_to_end_run_keeps_most_documents_and_removes_duplicates(
    spark, small_dir, library
):
    texts = decode_documents(corpus_pipeline.run(spark, small_dir), library)
    n_input_docs = len(read_rows(small_dir, "documents"))
    assert 0.7 * n_input_docs < len(set(texts.values())) == len(texts) < n_input_docs
