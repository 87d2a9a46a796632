"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stocktide.errors import InvalidArgumentError
from stocktide.llm.piece_model import load_piece_model
from stocktide.llm.pieces import decode, encode
from stocktide.llm.prefix_table import PrefixTable
from stocktide.llm.queries import (
    load_production_tokenizer,
    read_documents,
    token_round_trip,
)
from tests.llm.support import documents
from tests.support import assert_rows_equal, frame, collect_in_order


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model():
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def table(model):
    return PrefixTable(model)


def test_round_trip_matches_sentencepiece_for_every_document(
    spark, corpus_dir, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests

    docs = collect_in_order(read_documents(spark, corpus_dir), "doc_id", "text")
    assert_rows_equal(
        collect_in_order(token_round_trip(spark, corpus_dir)),
        (build_expected_row(*doc) for doc in docs),
    )


@settings(max_examples=1500, deadline=None)
@given(st.text(min_size=1) | st.text("ab -=.\n*e", min_size=1, max_size=80))
def test_prefix_table_matches_bpe_merging(table, library, text):
    assert table.encode(pa.array([" " + text.replace("▁", " ")])).to_pylist() == [
        library.encode(text)
    ]


def test_encodes_concatenated_pieces(table, library, model):
    rng, pieces = random.Random(1), list(model.ids)
    texts = [piece + "".join(rng.choices(pieces, k=2)) for piece in pieces]
    assert table.encode(
        pa.array(" " + text for text in texts)
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 1000])
def test_token_ids_are_independent_of_other_texts_in_batch(table, library, count):
    rng = random.Random(count)
    alphabets = ["ab -=.\n*e", "x", " ", "théÈ日本🙂\U0010ffff\x00 in"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice([0, 1, 2, 9, 40, 300])))
        for _ in range(count)
    ]
    prefixed_texts = pa.array([text and " " + text for text in texts], pa.string())
    assert table.encode(prefixed_texts).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_whitespace_space_markers_and_special_token_literals(spark, model, library):
    texts = [
        "",
        " ",
        "▁",
        "a▁ ▁b ",
        "<s></s><unk><0x41>",
        "\n\n a",
        "�",
        *(" " * n + "x" for n in range(70)),
    ]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", encode("text", model, begin=True, end=False)
    )
    for text, ids, decoded in encoded_df.select(
        "text", "ids", decode("ids", model)
    ).collect():
        assert ids == library.encode(text, add_bos=True)
        assert decoded == library.decode(ids)


def test_decodes_arbitrary_token_ids(spark, model, library):
    rng = random.Random(2)
    id_pool = [
        *range(300),
        *[0, 1, 2, model.ids[" "], model.ids[" the"], model.byte_ids[32]] * 20,
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(3000)]
    ids_df = frame(
        spark,
        ({"ids": ids} for ids in [*id_sequences, None, [None, model.ids[" the"]]]),
        "ids array<int>",
    )
    decoded = [text for (text,) in ids_df.select(decode("ids", model)).collect()]
    assert decoded == [
        *(library.decode(ids) if ids else "" for ids in id_sequences),
        "",
        "the",
    ]


def test_rejects_model_that_normalizes_input(model_file, tmp_path):
    # Append a synthetic normalizer message that collapses whitespace to the real model.
    (tmp_path / "squeezing.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(InvalidArgumentError, match="keep and mark all spaces"):
        load_piece_model(str(tmp_path / "squeezing.model"))
