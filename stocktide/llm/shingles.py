"""Words and word shingles of texts, as arrays inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stocktide.llm.batches import odd_constants, lengths_to_offsets, splitmix64

_MATRIX_CELLS = 2**22
_SHINGLE_BATCH_SIZE = 512


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, with A-Z lower-cased, and the index of each one's text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(filled).dictionary_encode(),
        pc.list_parent_indices(lists).filter(filled).to_numpy(),
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words, as ascending 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle, and a text without words has none.
    """
    words, owners = split_words(texts)
    spellings = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)
    counts = np.bincount(owners, minlength=len(texts))
    # Zeros after each text keep its shingles from reaching into the next.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words)) + owners * width] = hashes[words.indices.to_numpy()]
    factors = enumerate(odd_constants(width, seed=3))
    shingles = splitmix64(
        sum(padded[shift : shift + starts[-1]] * factor for shift, factor in factors)
    )
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    return [
        _distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhash_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Under each permutation, 32 bits of the set's least member. Two sets agree in one as often as they are alike."""
    least = np.full(len(permutations), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            permutations, shingles[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(least, permuted.min(axis=1), out=least)
    return least.astype(np.uint32)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many members each two different sets share, as a matrix product over the members that recur."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    members = members[order]
    owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    repeats = np.concatenate([[False], members[1:] == members[:-1]])
    recurring = repeats | np.roll(repeats, -1)
    owners = owners[recurring]
    columns = np.cumsum(~repeats[recurring]) - 1
    shared = np.zeros((len(sets), len(sets)), np.int64)
    count = columns.max(initial=-1) + 1
    step = _MATRIX_CELLS // len(sets)
    for first in range(0, count, step):
        start, end = np.searchsorted(columns, [first, first + step])
        holds = np.zeros((len(sets), min(step, count - first)), np.float32)
        holds[owners[start:end], columns[start:end] - first] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]
