"""Shuffle-free column functions for document fingerprinting with locally consistent parsing.

A text's bytes are split into short phrases, which are merged level by level up to a single root. Each level first
run-length encodes repeated symbols. Deterministic coin tossing then reduces the symbols to six labels, keeping
adjacent labels distinct. Each local maximum starts a phrase, identified by a hash of its children. Boundaries depend
only on a few nearby symbols, so identical passages produce the same interior phrases regardless of offset.

A fingerprint is a binary value: an 8-byte root hash for equality checks, followed by a bottom-k sketch of
4-byte phrase hashes, which is a uniform sample of the phrases used to estimate similarity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stocktide.llm.batches import (
    list_array,
    odd_constants,
    lengths_to_offsets,
    apply_text_kernel,
    splitmix64,
    utf8_bytes,
)

SKETCH_SIZE = 64

# Level 1 phrases are only about three bytes long, so they are common to all texts in a language.
_MIN_SAMPLED_LEVEL = 2

# Four rounds reduce 64-bit hashes to labels below 128, 14, 8 and then 6, so every phrase has fewer than 16 children.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = odd_constants(16, seed=1)
_EMPTY_SYMBOL = 256
_SYMBOL_HASHES = odd_constants(_EMPTY_SYMBOL + 1, seed=2)


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text. Null is treated as an empty string."""
    return apply_text_kernel(_compute_fingerprints, "binary", text)


def phrase_hashes(text: Column | str, level: int) -> Column:
    """Return a text's phrase hashes at ``level``, in order, as ``array<long>``, for looking up shared passages.

    A phrase spans about ``3 ** level`` bytes. Shorter texts, including null and empty ones, yield a single phrase.
    """
    return apply_text_kernel(partial(_hashes_at_level, level), "array<long>", text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets. Return null if either is null."""

    def estimate_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_estimate_similarity, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(estimate_similarities, "double")(left, right)


def iter_phrase_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated phrase hashes and per-text start offsets for each level, from 0 indefinitely."""
    data, offsets = utf8_bytes(texts)
    is_empty = np.diff(offsets) == 0
    hashes = _SYMBOL_HASHES.take(
        np.insert(data.astype(np.uint16), offsets[:-1][is_empty], _EMPTY_SYMBOL)
    )
    text_starts = (offsets + lengths_to_offsets(is_empty))[:-1]
    while True:
        yield hashes, text_starts
        hashes, text_starts = _merge_phrases(*_collapse_runs(hashes, text_starts))


def _collapse_runs(
    hashes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(hashes))
    run_hashes = hashes.take(run_starts)
    repeat_indices = np.flatnonzero(lengths > 1)
    run_hashes[repeat_indices] = splitmix64(
        run_hashes[repeat_indices] + lengths[repeat_indices].astype(np.uint64)
    )
    return run_hashes, np.searchsorted(run_starts, text_starts)


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the previous label. Adjacent labels stay distinct."""
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    diff_bits &= -diff_bits
    return 2 * np.bitwise_count(diff_bits - 1) + ((labels & diff_bits) != 0)


def _merge_phrases(
    hashes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge symbols into the next level's phrases.

    A text is never split before its last symbol, so it always shrinks to a single root. A single-symbol phrase
    keeps its hash, so root hashes are stable across levels.
    """
    labels = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_phrase_start = np.zeros(len(hashes), bool)
    is_phrase_start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_phrase_start[text_starts - 1] = False
    is_phrase_start[text_starts] = True
    phrase_starts = np.flatnonzero(is_phrase_start)
    lengths = np.diff(phrase_starts, append=len(hashes))
    prefix_sums = np.cumsum(
        hashes
        * _POSITION_MULTIPLIERS.take(
            np.arange(len(hashes)) - np.repeat(phrase_starts, lengths)
        )
    )
    merged_hashes = splitmix64(
        np.diff(prefix_sums.take(phrase_starts + lengths - 1), prepend=np.uint64(0))
    )
    singleton_indices = np.flatnonzero(lengths == 1)
    merged_hashes[singleton_indices] = hashes[phrase_starts[singleton_indices]]
    return merged_hashes, np.searchsorted(phrase_starts, text_starts)


def _hashes_at_level(level: int, texts: pa.Array) -> pa.Array:
    hashes, text_starts = next(islice(iter_phrase_levels(texts), level, None))
    return list_array(np.append(text_starts, len(hashes)), hashes.view(np.int64))


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    text_id_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    keys_by_level = []
    for level, (hashes, text_starts) in enumerate(iter_phrase_levels(texts)):
        if level >= _MIN_SAMPLED_LEVEL:
            keys_by_level.append(
                np.repeat(
                    text_id_prefixes[:-1], np.diff(text_starts, append=len(hashes))
                )
                | (hashes >> 32)
            )
            if len(hashes) == len(texts):
                break
    sorted_keys = np.sort(np.concatenate(keys_by_level))
    distinct_keys = sorted_keys[
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    ]
    hashes_by_text = np.split(
        distinct_keys.astype(">u4"),
        np.searchsorted(distinct_keys, text_id_prefixes[1:-1]),
    )
    fingerprints = (
        root.to_bytes(8) + text_hashes[:SKETCH_SIZE].tobytes()
        for root, text_hashes in zip(hashes.tolist(), hashes_by_text)
    )
    return pa.array(fingerprints, pa.binary())


def _estimate_similarity(left: bytes | None, right: bytes | None) -> float | None:
    """Estimate Jaccard similarity as the fraction of the union's bottom-k sample that appears in both sketches."""
    if left is None or right is None:
        return None
    left_sketch, right_sketch = (
        set(np.frombuffer(buffer, ">u4", offset=8).tolist()) for buffer in (left, right)
    )
    union_sample = sorted(left_sketch | right_sketch)[:SKETCH_SIZE]
    return len(left_sketch.intersection(right_sketch, union_sample)) / len(union_sample)
