"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built by concatenating passages of its training texts.
A text is compressed with every dictionary and assigned the language with the smallest output. Texts are
normalized to lowercase words first, so markup, numbers and capitalization do not bias the prediction.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    sort_array,
)

from stocktide.llm.batches import character_classes, code_points, apply_text_kernel
from stocktide.llm.rows import deterministic_uniform
from stocktide.operators.joins import lookup_table
from stocktide.workspace import materialize

UNDETERMINED = "und"

_LETTER, _MARK = 1, 2
_PASSAGE_CHARS = 256
_PASSAGES_PER_TEXT = 4

# Compress long texts in blocks; otherwise matches within the text itself would outweigh dictionary matches.
_BLOCK_BYTES = 4096

# Compressed sizes of a short text differ by only a few bytes, so use a high level against each dictionary part in turn.
_SHORT_BYTES, _PARTS = 512, 4
_LEVEL, _THOROUGH_LEVEL = 5, 19

# zstandard stores barely compressible blocks raw, which would tie all languages. Padding makes every block compressible.
_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, most frequent language first. Create with ``LanguageModel.fit``."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, passages: int = 1_000, total_passages: int = 200_000
    ) -> Self:
        """Sample up to ``passages`` distinct 256-character passages per ``lang`` from across its texts.

        With many languages, ``total_passages`` is split among them instead to bound the model size. Rows with no
        language or no letters are ignored. The sample depends only on the texts, not on ids, order or partitioning.
        """
        texts = docs.select("lang", "text").where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        lang_counts = materialize(
            texts.groupBy("lang").agg(approx_count_distinct("text").alias("count")),
            "languages",
        )
        num_langs = lang_counts.count()
        passages = min(passages, math.ceil(total_passages / max(num_langs, 1)))
        sampled_texts = texts.join(lookup_table(lang_counts, num_langs), "lang").where(
            deterministic_uniform("text") * col("count") < passages
        )
        passage = explode(
            regexp_extract_all(
                "text", lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
            )
        )
        # Down-weight passages from long texts so that no single text dominates the sample.
        length_penalty = greatest(
            length("text") / (_PASSAGE_CHARS * _PASSAGES_PER_TEXT), lit(1)
        )
        lang_samples = (
            sampled_texts.select("lang", "count", length_penalty.alias("delay"), "text")
            .select("lang", "count", "delay", passage.alias("passage"))
            .groupBy("lang", "count", "passage")
            .agg((F.min("delay") * deterministic_uniform("passage")).alias("turn"))
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("lang").orderBy("turn", "passage")
                ),
            )
            .where(col("place") <= passages)
            .groupBy(-col("count"), "lang")
            .agg(make_valid_utf8(concat_ws(" ", sort_array(collect_list("passage")))))
        )
        return cls(
            {
                lang: _normalize_texts(pa.array([text]))[0]
                for _, lang, text in sorted(lang_samples.collect())
            }
        )

    def identify(self, text: Column | str, min_margin: float = 0.01) -> Column:
        """Predict the language of a full text as a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the runner-up.
        Below ``min_margin`` the text is flagged ``rejected``, but the prediction is still returned. Ties go to
        the most frequent language. Null texts and texts without letters are rejected as ``und`` with score 0,
        as is every text if the model has no languages.
        """
        return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
        return apply_text_kernel(
            _Classifier(self.dictionaries, min_margin), return_type, text
        )


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._dictionaries = dictionaries
        self._least_margin = min_margin

    @cached_property
    def _contents(self) -> list[bytes]:
        """Dictionary contents, with an empty baseline dictionary added if there is only one language."""
        return [*self._dictionaries.values(), b""][: max(len(self._dictionaries), 2)]

    @cached_property
    def _for_long(self) -> list[list[zstandard.ZstdCompressor]]:
        return [[_build_compressor(content, _LEVEL)] for content in self._contents]

    @cached_property
    def _for_short(self) -> list[list[zstandard.ZstdCompressor]]:
        split_contents = (
            np.array_split(np.frombuffer(content, np.uint8), _PARTS)
            for content in self._contents
        )
        return [
            [_build_compressor(part.tobytes(), _THOROUGH_LEVEL) for part in parts]
            for parts in split_contents
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(map(self._verdict, _normalize_texts(texts)), return_type)

    def _verdict(self, text: bytes) -> tuple[str, float, bool]:
        if not text or not self._dictionaries:
            return UNDETERMINED, 0.0, True
        blocks = [
            text[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        compressed_sizes = [
            sum(
                len(compressor.compress(block))
                for compressor in compressors
                for block in blocks
            )
            for compressors in (
                self._for_short if len(text) < _SHORT_BYTES else self._for_long
            )
        ]
        lang, best_size = min(
            zip(self._dictionaries, compressed_sizes), key=itemgetter(1)
        )
        margin = 1 - best_size / sorted(compressed_sizes)[1]
        return lang, margin, margin < self._least_margin


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level, dictionary, write_content_size=False, write_dict_id=False
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to lowercase letters and marks with one space before each word, or empty if it has no letters."""
    codepoints, offsets = code_points(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    classes = character_classes(codepoints, {"L": _LETTER, "M": _MARK})
    in_word = classes > 0
    keep_indices = np.flatnonzero(in_word | np.roll(in_word, -1))
    normalized = str(
        np.where(in_word, codepoints, ord(" ")).take(keep_indices).astype("<u4"),
        "utf-32-le",
    )
    has_letter = np.logical_or.reduceat(classes == _LETTER, offsets[:-1])
    bounds = pairwise(np.searchsorted(keep_indices, offsets).tolist())
    return [
        normalized[start:end].encode() if is_valid else b""
        for (start, end), is_valid in zip(bounds, has_letter)
    ]
