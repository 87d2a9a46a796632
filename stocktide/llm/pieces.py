"""Shuffle-free column functions for SentencePiece encoding (using ``PrefixTable``) and decoding."""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from stocktide.functions.columns import as_column
from stocktide.llm.batches import (
    apply_in_chunks,
    list_array,
    lengths_to_offsets,
    apply_text_kernel,
    utf8_bytes,
)
from stocktide.llm.piece_model import SPACE_MARK, PieceModel
from stocktide.llm.prefix_table import PrefixTable

_CHUNK_BYTES = 2**21


def encode(
    text: Column | str, model: PieceModel, begin: bool = False, end: bool = True
) -> Column:
    """Encode text as an ``array<int>`` of token ids. ``begin`` and ``end`` add the model's BOS and EOS ids.

    Null or empty text yields only those ids. Control tokens in the input, such as ``</s>``, are encoded as plain text.
    """
    encoder = _Encoder(model, [model.begin_id] * begin, [model.end_id] * end)
    return apply_text_kernel(encoder, "array<int>", text, _CHUNK_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null and control ids are skipped; invalid UTF-8 bytes become U+FFFD.

    A null array decodes to an empty string. An out-of-vocabulary id raises an error.
    """
    return apply_in_chunks(
        _Decoder(model), "string", coalesce(as_column(ids), array()).cast("array<int>")
    )


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text in one Python worker, returning a struct of ``ids`` (with EOS) and ``decoded``."""
    encoder = _Encoder(model, [], [model.end_id])
    decoder = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return apply_text_kernel(
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        text,
        _CHUNK_BYTES,
    )


class _Encoder:
    """Splits texts before each run of spaces (no piece crosses that boundary) and encodes each distinct word once."""

    def __init__(self, model: PieceModel, opening: list[int], closing: list[int]):
        self._model = model
        self._opening = opening
        self._closing = closing

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._model)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._table.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids = ids_by_word.flatten().to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        for special_ids, offset_slice in (
            (self._opening, slice(None, -1)),
            (self._closing, slice(1, None)),
        ):
            for special_id in special_ids:
                ids = np.insert(ids, offsets[offset_slice], special_id)
                offsets = offsets + np.arange(len(offsets))
        return list_array(offsets, ids)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        if self._model.leading_space:
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)


class _Decoder:
    """Concatenates the pieces' bytes and strips the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self._model = model

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        surfaces = self._surfaces.take(ids).fill_null(b"")
        # Split at control ids so that the bytes on either side are never decoded as one character.
        boundaries = np.union1d(
            offsets, np.flatnonzero(pc.binary_length(surfaces).to_numpy() == 0) + 1
        )
        segments = list(
            map(
                _decode_with_replacement,
                pc.binary_join(list_array(boundaries, surfaces), b"").to_pylist(),
            )
        )
        texts = []
        for start, end in pairwise(np.searchsorted(boundaries, offsets).tolist()):
            text = "".join(segments[start:end])
            if self._model.leading_space and text.startswith(" "):
                first_index = next(
                    boundaries[i] for i in range(start, end) if segments[i]
                )
                text = text[1:] if self._is_ordinary(ids[first_index].as_py()) else text
            texts.append(text)
        return pa.array(texts, pa.string())

    def _is_ordinary(self, piece_id: int) -> bool:
        return self._model.ids.get(self._model.surfaces[piece_id].decode()) == piece_id


def _decode_with_replacement(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte; Python's ``errors="replace"`` can emit one for several bytes."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
