"""BPE encoding by dynamic programming over the last piece of each prefix, instead of iterative merging.

A piece sequence is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its own
concatenation. Each prefix therefore has exactly one valid last piece: of the automaton's matches ending at that
position, the one compatible with the last piece of the preceding prefix. The token ids are then recovered by
backtracking. This runs in linear time, even for text without spaces.
"""

import math
from collections.abc import Callable, Collection
from functools import cache, lru_cache
from itertools import accumulate, chain, count, pairwise

import numpy as np
import pyarrow as pa

from stocktide.llm.batches import code_points, list_array, odd_constants, utf8_bytes
from stocktide.llm.piece_model import PieceModel

# The automaton's root state. In the table it means "no piece": start of text or an out-of-vocabulary character.
_NONE = 0

# With fewer active texts than this, a vectorized step is slower than a scalar step per text.
_MIN_VECTORIZED_BATCH = 64

_SLOT_BITS, _REMEMBERED_CALLS = 20, 2**16
(_SLOT_FACTOR,) = odd_constants(1, seed=5)


class PrefixTable:
    """Vectorized BPE encoder with bounded caches for automaton transitions and pair compatibility checks."""

    def __init__(self, model: PieceModel):
        self._ranks = model.ranks
        self._automaton = _Automaton(model.ids)
        self._ids = np.array(
            [model.ids.get(text, -1) for text in self._automaton.texts], np.int32
        )
        self._lengths = np.array([len(text) or 1 for text in self._automaton.texts])
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._stages = cache(self._merge_stages)
        self._step, self._follows = _PairCache(
            self._automaton.step, np.int64
        ), _PairCache(self._compatible, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids without preprocessing. Out-of-vocabulary characters use byte fallback."""
        codepoints, offsets = code_points(texts)
        last_pieces = self._last_pieces(codepoints, offsets)
        data, byte_offsets = utf8_bytes(texts)
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        pieces = last_pieces.take(char_indices)
        token_positions = np.flatnonzero(
            self._piece_ends(last_pieces, offsets).take(char_indices)
            & (is_lead_byte | (pieces == _NONE))
        )
        pieces = pieces.take(token_positions)
        ids = np.where(
            pieces == _NONE,
            self._byte_ids.take(data.take(token_positions)),
            self._ids.take(pieces),
        )
        return list_array(np.searchsorted(token_positions, byte_offsets), ids)

    def _last_pieces(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last piece of the prefix ending at each character, trying the longest match first."""
        last_pieces = np.full(len(codepoints), _NONE)
        starts = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(offsets) - 1, _NONE)
        for n_consumed in count():
            active = np.flatnonzero(starts + n_consumed < ends)
            starts = starts.take(active)
            ends = ends.take(active)
            states = states.take(active)
            if len(starts) < _MIN_VECTORIZED_BATCH:
                break
            positions = starts + n_consumed
            states = self._step.each(states, codepoints.take(positions))
            pieces = self._automaton.longest.take(states)
            while len(positions):
                last_pieces[positions], lengths = pieces, self._lengths.take(pieces)
                previous_pieces = np.where(
                    lengths <= n_consumed, last_pieces.take(positions - lengths), _NONE
                )
                incompatible = np.flatnonzero(
                    ~self._follows.each(previous_pieces, pieces)
                )
                positions = positions.take(incompatible)
                pieces = self._automaton.shorter.take(pieces.take(incompatible))
        for start, end, state in zip(starts.tolist(), ends.tolist(), states.tolist()):
            last_pieces[start:end] = self._extended(
                last_pieces[start : start + n_consumed],
                state,
                codepoints[start + n_consumed : end],
            )
        return last_pieces

    def _extended(
        self, computed_pieces: np.ndarray, state: int, codepoints: np.ndarray
    ) -> list[int]:
        """Extend ``computed_pieces`` over the remaining ``codepoints`` of a text the vectorized loop did not finish."""
        last_pieces = [_NONE, *computed_pieces.tolist()]
        is_compatible = self._follows.one
        get_length = self._lengths.item
        for codepoint in codepoints.tolist():
            state = self._step.one(state, codepoint)
            piece = self._automaton.longest.item(state)
            while not is_compatible(last_pieces[-get_length(piece)], piece):
                piece = self._automaton.shorter.item(piece)
            last_pieces.append(piece)
        return last_pieces[1:]

    def _piece_ends(self, last_pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each text and return a mask of the characters that end a piece."""
        is_end = np.zeros(len(last_pieces), bool)
        positions = offsets[1:][np.diff(offsets) > 0] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self._lengths.take(last_pieces.take(positions))
            # Stepping past a text's start hits the end of the previous text (or wraps to the last), already marked.
            positions = positions[~is_end.take(positions)]
        return is_end

    def _merge_stages(self, piece: int) -> list[tuple[str, str, float]]:
        """Run BPE on a piece's text and return (first symbol, last symbol, next merge rank) for each stage."""
        symbols = list(self._automaton.texts[piece])
        stages = []
        while not stages or stages[-1][2] < math.inf:
            ranks = (
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            )
            rank, index = min(
                ((rank, index) for index, rank in enumerate(ranks)),
                default=(math.inf, 0),
            )
            stages.append((symbols[0], symbols[-1], rank))
            symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
        return stages

    def _compatible(self, left: int, right: int) -> bool:
        """Check that BPE produces ``right`` with no merge across its boundary with ``left``. Ties merge leftmost."""
        if (
            right != _NONE
            and self._stages(right)[-1][0] != self._automaton.texts[right]
        ):
            return False
        if _NONE in (left, right):
            return True
        left_stages = self._stages(left)
        right_stages = self._stages(right)
        left_index = 0
        right_index = 0
        while True:
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            left_index = left_index + (left_rank <= right_rank)
            right_index = right_index + (left_rank > right_rank)


class _Automaton:
    """An Aho-Corasick automaton with one state per piece prefix (``texts``), so every piece is also a state.

    To list the pieces that end at a state, start from ``longest`` and follow the ``shorter`` suffix links.
    """

    def __init__(self, pieces: Collection[str]):
        self.texts = sorted(
            {"", *chain.from_iterable(map(accumulate, pieces))}, key=len
        )
        self._states = dict(zip(self.texts, count()))
        longest, shorter = [_NONE], [_NONE]
        for state, text in enumerate(self.texts[1:], 1):
            shorter.append(longest[self._state_after(text[1:])])
            longest.append(state if text in pieces else shorter[-1])
        self.longest = np.array(longest)
        self.shorter = np.array(shorter)

    def step(self, state: int, codepoint: int) -> int:
        """Return the next state after consuming one character."""
        return self._state_after(self.texts[state] + chr(codepoint))

    def _state_after(self, text: str) -> int:
        while text not in self._states:
            text = text[1:]
        return self._states[text]


class _PairCache:
    """Memoizes a function of two 32-bit ints: an LRU cache for scalars (``one``), direct-mapped for arrays (``each``)."""

    def __init__(self, function: Callable[[int, int], int], result_dtype: type):
        self.one = lru_cache(_REMEMBERED_CALLS)(function)
        self._function = function
        self._pairs = np.full(2**_SLOT_BITS, -1)
        self._results = np.zeros(2**_SLOT_BITS, result_dtype)

    def each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slots = (keys.view(np.uint64) * _SLOT_FACTOR >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        results = self._results.take(slots)
        misses = np.flatnonzero(self._pairs.take(slots) != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.array(
                [self._function(*divmod(key, 2**32)) for key in missing_keys.tolist()]
            )[inverse]
            self._pairs[slots[misses]], self._results[slots[misses]] = (
                keys[misses],
                results[misses],
            )
        return results
