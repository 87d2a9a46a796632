"""Tests for language identification, which predicts the language whose dictionary best compresses a text."""

import pytest

from stocktide.llm.language import LanguageModel
from stocktide.llm.queries import is_held_out, predicted_languages, read_documents
from tests.llm.support import (
    documents,
    generate_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_records, rows

# Two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten", "ru", "sha"),
    "bb": ("zü", "vi", "ob", "qe", "yx", "wod"),
}


@pytest.fixture(scope="module")
def training(spark):
    counts = {"aa": 30, "bb": 45}
    doc_rows = [
        (n, generate_random_text(200, n, SYLLABLES[lang]), lang)
        for lang, count in counts.items()
        for n in range(count)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            [*doc_rows, (1, "123", "digits"), (2, None, "none"), (3, "abc", None)],
        )
    )


def identify_languages(spark, model, texts):
    return [
        tuple(row[0])
        for row in documents(spark, enumerate(texts))
        .select(model.identify("text"))
        .collect()
    ]


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir).collect()
    predictions = collect_records(predicted_languages(spark, corpus_dir))
    expected_undetermined = (
        (doc.doc_id, not any(map(str.isalpha, doc.text or ""))) for doc in docs
    )
    assert_rows_equal(
        ((row.doc_id, row.lang_pred == "und") for row in predictions),
        expected_undetermined,
    )
    assert {row.lang_pred for row in predictions} <= {doc.lang for doc in docs} - {
        None
    } | {"und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_accuracy_on_held_out_documents(spark, data_root):
    langs = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_table(data_root, "documents", "sf0.1")
    }
    held_out = [
        row
        for row in collect_records(predicted_languages(spark, f"{data_root}/sf0.1"))
        if row.held_out
    ]
    accepted = [row for row in held_out if not row.rejected]
    assert sum(row.lang_pred == langs[row.doc_id] for row in held_out) >= 0.985 * len(
        held_out
    )
    assert (
        sum(row.lang_pred == langs[row.doc_id] for row in accepted)
        >= 0.995 * len(accepted)
        >= 0.98 * len(held_out)
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, write_corpus):
    docs = (
        read_documents(spark, f"{data_root}/sf0.001")
        .select("doc_id", "text", "lang", is_held_out())
        .collect()
    )
    relabelled_dir = write_corpus(
        (doc_id, text, "xx" if held_out else lang)
        for doc_id, text, lang, held_out in docs
    )
    assert rows(predicted_languages(spark, relabelled_dir)) == rows(
        predicted_languages(spark, f"{data_root}/sf0.001")
    )


def test_rejects_only_low_confidence_predictions(spark, training):
    aa_text, bb_text = (
        generate_random_text(60, "new", syllables) for syllables in SYLLABLES.values()
    )
    mostly_bb_text = aa_text * 20 + generate_random_text(
        40_000, "tail", SYLLABLES["bb"]
    )
    texts = [
        aa_text,
        aa_text.upper().replace(" ", "### 12 "),
        bb_text,
        mostly_bb_text,
        "日本語 の 文" * 40,
        "4 + 4",
        None,
    ]
    plain, noisy, other, long, unknown, *no_letters = identify_languages(
        spark, LanguageModel.fit(training), texts
    )
    assert plain == noisy
    assert [(lang, rejected) for lang, _, rejected in (plain, other, long)] == [
        ("aa", False),
        *[("bb", False)] * 2,
    ]
    assert unknown == ("bb", 0.0, True)
    assert no_letters == [("und", 0.0, True)] * 2


def test_identifies_short_texts(spark, training):
    texts = [generate_random_text(4, f"short {n}", SYLLABLES["aa"]) for n in range(100)]
    assert (
        sum(
            prediction[::2] == ("aa", False)
            for prediction in identify_languages(
                spark, LanguageModel.fit(training), texts
            )
        )
        >= 95
    )


def test_model_is_size_bounded_and_independent_of_row_order(training):
    model = LanguageModel.fit(training, total_passages=20)
    assert list(model.dictionaries) == ["bb", "aa"]
    assert all(
        1000 < len(content.decode()) <= 10 * 257
        for content in model.dictionaries.values()
    )
    assert LanguageModel.fit(training.repartition(3), total_passages=20) == model


def test_learns_language_from_duplicates_of_one_text(spark):
    duplicates = documents(
        spark, ((n, generate_random_text(50, "only"), "aa") for n in range(500))
    )
    assert list(LanguageModel.fit(duplicates, passages=2).dictionaries) == ["aa"]


def test_handles_single_language_and_empty_training_sets(spark, training):
    texts = [generate_random_text(60, "new", SYLLABLES["aa"])]
    assert identify_languages(
        spark, LanguageModel.fit(training.where("lang = 'aa'")), texts
    )[0][::2] == ("aa", False)
    assert identify_languages(spark, LanguageModel.fit(training.limit(0)), texts) == [
        ("und", 0.0, True)
    ]
