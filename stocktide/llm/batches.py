"""Apply vectorized kernels to a column in small Arrow chunks, so that task memory does not grow with input size."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stocktide.llm.rows import or_empty

Kernel = Callable[[pa.Array], pa.Array]

CHUNK_SIZE = 2**17


def iter_chunks(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array. Only a slice's last value can take it over ``limit`` bytes or items."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*chunk_starts, len(values)]))


def apply_in_chunks(
    kernel: Kernel, return_type: str, values: Column, limit: int = CHUNK_SIZE
) -> Column:
    """Apply a length-preserving array ``kernel`` to a column in chunks. Each task gets its own copy of the kernel."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_chunks(batch, limit))

    return arrow_udf(process_batches, return_type)(values)


def apply_text_kernel(
    kernel: Kernel, return_type: str, text: Column | str, limit: int = CHUNK_SIZE
) -> Column:
    """Run ``apply_in_chunks`` on a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return apply_in_chunks(kernel, return_type, make_valid_utf8(or_empty(text)), limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts, and their offsets."""
    codes = np.frombuffer(str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_classes(codes: np.ndarray, classes: Mapping[str, int]) -> np.ndarray:
    """Map code points to classes by Unicode category (e.g. ``Lu``), falling back to the major category, then to 0."""
    counts = np.bincount(codes)
    lookup_table = np.zeros(len(counts), np.uint8)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))
        lookup_table[code] = classes.get(category, classes.get(category[0], 0))
    return lookup_table.take(codes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the standard SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudorandom multipliers. Each is odd, so multiplying by it permutes the 64-bit values."""
    return splitmix64(
        np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
