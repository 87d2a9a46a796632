"""Tests that each corpus pipeline stage passes its output to the next."""

import os

from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from stocktide.llm.queries import read_documents
from stocktide.workspace import materialize
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support import collect_records, rows


def test_pipeline_runs_end_to_end(spark, corpus_dir):
    input_ids = set(rows(read_documents(spark, corpus_dir), "doc_id"))
    result = run(spark, corpus_dir)
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    output_ids = set(rows(result, "doc_id"))
    assert output_ids <= input_ids and len(output_ids) >= len(input_ids) / 10


def test_each_stage_produces_expected_output(spark):
    footer = generate_random_text(8, "footer")
    other_syllables = ("zü", "vi", "ob", "qe", "yx")
    base_texts = {
        n: (
            generate_random_text(100, n, other_syllables)
            if n % 2
            else generate_random_text(100, n)
        )
        for n in range(40)
    }
    texts = {
        **base_texts,
        **{n: f"{base_texts[n]}\n{footer}" for n in (0, 2, 4)},
        40: f"{base_texts[6]} ka",
        41: "1 + 1",
        42: None,
    }
    input_rows = (
        (n, text, "bb" if n % 2 else "aa", "books" if n < 10 else "web")
        for n, text in texts.items()
    )
    docs, outputs = with_conflicting_columns(documents(spark, input_rows)), {}
    columns = docs.columns
    for name, stage in STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"), name)
        outputs[name] = collect_records(docs.drop("ids"))

    def get_doc_ids(stage_name):
        return [row.doc_id for row in outputs[stage_name]]

    assert get_doc_ids("language_id") == get_doc_ids("line_dedup") == list(range(41))
    assert get_doc_ids("near_dedup") == list(range(40))
    expected_texts = {**base_texts, 4: texts[4]}
    assert [(row.text, row.n_chars) for row in outputs["near_dedup"]] == [
        (text, len(text)) for text in expected_texts.values()
    ]
    assert (
        get_doc_ids("source_mixing")[:20] == sorted([*range(10)] * 2)
        and abs(len(get_doc_ids("source_mixing")) - 60) <= 1
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    assert get_doc_ids("sentencepiece") == get_doc_ids("source_mixing")
    assert all(
        row.ids == reference_tokenizer.encode(expected_texts[row.doc_id], add_eos=True)
        for row in docs.collect()
    )
