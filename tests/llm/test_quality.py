"""Tests for the quality model, which is trained on positive and unlabelled text only."""

import random
import zlib

import pytest

from stocktide.llm.quality import BANDS, QualityModel, extract_text_features
from stocktide.llm.queries import quality_scores, read_documents
from tests.llm.support import (
    documents,
    generate_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_records, rows


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_text_features_match_known_values(spark):
    docs_df = documents(spark, [(1, "Ab ab\né1 !"), (2, None)])
    text_features, null_text_features = (
        row[0].asDict()
        for row in docs_df.select(extract_text_features("text")).collect()
    )
    assert text_features == pytest.approx(
        dict(zip(BANDS, (4, 1.75, 0.5, 0.75, 0.5, 0.1, 0.1, 0.1)))
    )
    assert set(null_text_features.values()) == {0}


def test_every_document_is_scored(spark, corpus_dir):
    scored_rows = collect_records(quality_scores(spark, corpus_dir))
    doc_ids = rows(read_documents(spark, corpus_dir), "doc_id")
    assert_rows_equal(
        (row[:2] for row in scored_rows),
        ((doc_id, held_out(doc_id)) for (doc_id,) in doc_ids),
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_accuracy_on_held_out_labels(spark, data_root, scale):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(data_root, "labels", scale)
    }
    held_out_rows = [
        row
        for row in collect_records(quality_scores(spark, f"{data_root}/{scale}"))
        if row.held_out
    ]
    for label, min_recall in ((1, 0.97), (0, 0.9)):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_training_ignores_held_out_and_negative_labels(spark, data_root, write_corpus):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(data_root, "documents")
    ]
    positive_ids = [
        row["doc_id"]
        for row in read_sample_table(data_root, "labels")
        if row["quality"] == 1
    ]
    labels = [
        (doc_id, 1) for doc_id, _ in docs if held_out(doc_id) or doc_id in positive_ids
    ]
    assert rows(quality_scores(spark, write_corpus(docs, labels))) == rows(
        quality_scores(spark, f"{data_root}/sf0.01")
    )


@pytest.mark.parametrize("share", [0.25, 0.7])
def test_estimates_class_prior(spark, share):
    rng = random.Random(1)
    # Negative examples are synthetic: the same prose in uppercase with exclamation marks.
    texts = [
        (
            generate_random_text(80, n)
            if n < 2000 * share
            else generate_random_text(80, n).upper().replace(" ", "!! ")
        )
        for n in range(2000)
    ]
    labels = [
        ("yes" if n < 2000 * share and rng.random() < 0.3 else None)
        for n in range(2000)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, zip(range(2000), texts, labels))
    )
    model = QualityModel.fit(
        docs_df, extract_text_features("text"), docs_df["lang"] == "yes"
    )
    assert model.prior == pytest.approx(share, abs=0.04)
    for doc_id, score in docs_df.select(
        "doc_id", model.score(extract_text_features("text"))
    ).collect():
        assert (score > 0.5) == (doc_id < 2000 * share)


def test_score_defaults_to_half_without_positive_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)]).withColumn(
        "traits", extract_text_features("text")
    )
    model = QualityModel.fit(docs_df, "traits", docs_df["lang"] == "yes")
    assert rows(docs_df.select(model.score("traits").alias("score"))) == [
        (0.5,),
        (0.5,),
    ]
