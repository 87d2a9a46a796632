"""Array kernels that run on executors, for the few operations with no built-in Spark expression.

Each processes a bounded chunk of data that Spark has already partitioned. The module is pickled by
value, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_DAY = 86400
_MINUTES = 1440

# Bits needed, including the sign, for the difference in seconds between any two timestamps with four-digit years.
_LAG_BITS = 40


def per_row(kernel: Callable[..., np.ndarray]) -> Callable[..., pd.Series]:
    """Wrap a single-row array kernel so it can be applied to the input Series of a pandas UDF."""

    def apply_to_rows(*columns: pd.Series) -> pd.Series:
        return pd.Series([kernel(*row) for row in zip(*columns)], dtype=object)

    return apply_to_rows


def _flag_group_starts(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of group starts. Rows must be sorted by ``keys``; nulls compare equal."""
    previous = None
    for batch in filter(len, batches):
        start_mask = np.zeros(len(batch), dtype=bool)
        for key in keys:
            codes = pc.dictionary_encode(
                batch[key], null_encoding="encode"
            ).indices.to_numpy()
            start_mask[0] |= previous is None or not previous[key][-1].equals(
                batch[key][0]
            )
            start_mask[1:] |= codes[1:] != codes[:-1]
        previous = batch
        yield batch, start_mask


def iter_complete_groups(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk the output of ``_flag_group_starts`` on group boundaries, buffering at most one incomplete group."""
    buffer, masks = [], []
    for batch, start_mask in _flag_group_starts(keys, batches):
        if buffer and start_mask.any():
            boundary = int(start_mask.argmax())
            yield pa.Table.from_batches([*buffer, batch[:boundary]]), np.concatenate(
                [*masks, start_mask[:boundary]]
            )
            buffer = []
            masks = []
            batch = batch[boundary:]
            start_mask = start_mask[boundary:]
        buffer.append(batch)
        masks.append(start_mask)
    if buffer:
        yield pa.Table.from_batches(buffer), np.concatenate(masks)


def serve_in_turn(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the running ``balance`` before each row's ``claim``. Rows must be sorted within non-null ``keys``.

    Each group starts from its ``opening`` balance. A row first applies its ``reset``, if any, and its ``change``.
    The claim is then deducted in full if it does not exceed ``max(balance, 0)``.
    """
    balance = 0
    for batch, start_mask in _flag_group_starts(keys, batches):
        resets = pc.coalesce(
            batch["reset"], pc.if_else(start_mask, batch["opening"], None)
        )
        columns = (
            resets.is_valid(),
            resets.fill_null(0),
            batch["change"],
            batch["claim"],
        )
        balances = []
        for is_reset, reset, change, claim in zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in columns)
        ):
            balance = (reset if is_reset else balance) + change
            balances.append(balance)
            if claim <= balance or claim <= 0:
                balance -= claim
        yield batch.append_column("balance", pa.array(balances, pa.int64()))


def closing_balances(
    min_opening: int, count: int, changes: np.ndarray, claims: np.ndarray
) -> np.ndarray:
    """Compute closing balances for ``count`` consecutive opening balances from ``min_opening``, assuming no resets."""
    balances = np.arange(min_opening, min_opening + count)
    running_change = np.cumsum(changes - np.minimum(claims, 0))
    for threshold, claim in zip(
        (claims - running_change)[claims > 0].tolist(), claims[claims > 0].tolist()
    ):
        np.subtract(balances, claim, out=balances, where=balances >= threshold)
    return balances + running_change[-1]


def first_of_each(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch independently by ``key``, keeping the first row."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))


class RoutingTable:
    """Fulfillment center fallback order: the home center, its region, then all others, each tier sorted by ID."""

    def __init__(self, region_by_center: Mapping[str, str]):
        self.centers = sorted(region_by_center)
        self._regions = region_by_center
        self._ranks: dict[str, list[int]] = {}
        for rank, center in enumerate(self.centers):
            self._ranks.setdefault(region_by_center[center], []).append(rank)

    def asked(self, home: str, attempt: int) -> str:
        """Return the center to try on a zero-based ``attempt``, using ranks to avoid materializing the route."""
        region_ranks = self._ranks[self._regions[home]]
        if attempt == 0:
            return home
        if attempt < len(region_ranks):
            return self.centers[
                region_ranks[attempt - (self.centers[region_ranks[attempt - 1]] < home)]
            ]
        offset = attempt - len(region_ranks)
        return self.centers[
            offset
            + bisect_right(
                range(len(region_ranks)), offset, key=lambda i: region_ranks[i] - i
            )
        ]


def allocate_with_spillover(
    routes: RoutingTable, requests: pa.Table, stock: pa.Table
) -> pa.Table:
    """Allocate stock across all requests for a set of SKUs, appending ``placed_fc_id`` and ``placed_round``."""
    requests = requests.sort_by("event_seq")
    remaining = dict(
        zip(
            zip(stock["sku_id"].to_pylist(), stock["fc_id"].to_pylist()),
            stock["stock"].to_pylist(),
        )
    )
    skus, home_centers, quantities = (
        requests[name].to_pylist() for name in ("sku_id", "home", "qty")
    )
    centers = [None] * len(requests)
    attempts = [None] * len(requests)
    pending = range(len(requests))
    for attempt in range(len(routes.centers)):
        candidate_by_home = {
            home: routes.asked(home, attempt)
            for home in {home_centers[index] for index in pending}
        }
        for index in pending:
            position = skus[index], candidate_by_home[home_centers[index]]
            if remaining.get(position, 0) >= quantities[index]:
                remaining[position] -= quantities[index]
                centers[index], attempts[index] = position[1], attempt + 1
        pending = [index for index in pending if centers[index] is None]
    result = requests.append_column("placed_fc_id", pa.array(centers, pa.string()))
    return result.append_column("placed_round", pa.array(attempts, pa.int32()))


class AllocationIndex:
    """Prefix sums of allocation counts, sorted by a composite integer key of order ID and second."""

    def __init__(self, moments: pa.Table):
        """Build the index from ``moments``, the number of ``allocations`` per ``order_id`` and ``second``."""
        self._ids = pc.unique(moments["order_id"])
        composite_keys = (
            self.origins(moments["order_id"]) + moments["second"].to_numpy()
        )
        sort_indices = np.argsort(composite_keys)
        self._points = composite_keys[sort_indices]
        self._running = np.concatenate(
            [[0], np.cumsum(moments["allocations"].to_numpy()[sort_indices])]
        )

    def origins(self, order_ids: pa.ChunkedArray) -> np.ndarray:
        """Return the base offset (the composite key at second 0) for each order ID."""
        return pc.index_in(order_ids, self._ids).to_numpy().astype(np.int64) << (
            _LAG_BITS + 1
        )

    def count_up_to(self, composite_keys: np.ndarray) -> np.ndarray:
        """Count the allocations at or before each composite key."""
        return self._running[
            np.searchsorted(self._points, composite_keys, side="right")
        ]


def append_lag_quantiles(
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction],
    index: AllocationIndex,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append per-group lag quantiles to rows holding the count of ``lines`` per ``order_id`` and ``second``."""
    for table, start_mask in iter_complete_groups(keys, batches):
        for name, quantile in quantiles.items():
            table = table.append_column(
                name, _lag_quantile(table, start_mask, quantile, index)
            )
        yield from table.to_batches()


def _lag_quantile(
    table: pa.Table, start_mask: np.ndarray, quantile: Fraction, index: AllocationIndex
) -> pa.Array:
    """Find the nearest-rank lag quantile of each group's line-allocation pairs with a vectorized binary search."""
    group_offsets = np.flatnonzero(start_mask)
    group_ids = np.cumsum(start_mask) - 1
    line_counts = pc.if_else(table["second"].is_valid(), table["lines"], 0).to_numpy()
    line_keys = (
        index.origins(table["order_id"]) + table["second"].fill_null(0).to_numpy()
    )
    lag = np.full(len(group_offsets), -(2 ** (_LAG_BITS - 1)))
    baseline = index.count_up_to(line_keys + lag[group_ids])

    def count_pairs_up_to(lags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            line_counts * (index.count_up_to(line_keys + lags[group_ids]) - baseline),
            group_offsets,
        )

    quotient, remainder = np.divmod(count_pairs_up_to(-lag), quantile.denominator)
    rank = (
        quotient * quantile.numerator
        - (-remainder * quantile.numerator) // quantile.denominator
    )
    for bit in reversed(range(_LAG_BITS)):
        lag += np.where(count_pairs_up_to(lag + 2**bit - 1) < rank, 2**bit, 0)
    return pa.array(lag[group_ids], mask=rank[group_ids] == 0)


def count_by_minute_of_lag(
    line_seconds: np.ndarray,
    line_counts: np.ndarray,
    allocation_seconds: np.ndarray,
    allocation_counts: np.ndarray,
) -> np.ndarray:
    """Count line-allocation pairs per whole minute of lag (-1440 to 1439), given times as seconds of the day.

    Order lines with the same second of the minute reuse one allocation histogram, shifted by their minute.
    """
    prefix_sums = np.zeros(_DAY + 121, dtype=np.int64)
    prefix_sums[allocation_seconds + 61] = allocation_counts
    np.cumsum(prefix_sums, out=prefix_sums)
    histograms = [
        np.diff(prefix_sums[offset::60][: _MINUTES + 2]) for offset in range(60)
    ]
    pair_counts = np.zeros(2 * _MINUTES, dtype=np.int64)
    for second, count in zip(line_seconds.tolist(), line_counts.tolist()):
        minute, offset = divmod(second, 60)
        pair_counts[_MINUTES - 1 - minute : 2 * _MINUTES - minute] += (
            count * histograms[offset]
        )
    return pair_counts


def count_later(
    days_apart: int,
    line_seconds: np.ndarray,
    allocation_seconds: np.ndarray,
    allocation_counts: np.ndarray,
) -> np.ndarray:
    """Count one day's allocations that occur at or after each order line."""
    counts = np.zeros(_DAY, dtype=np.int64)
    counts[allocation_seconds] = allocation_counts
    return np.cumsum(counts[::-1])[::-1][
        np.maximum(line_seconds - int(days_apart) * _DAY, 0)
    ]


def sum_log_lags(
    days_apart: int,
    line_seconds: np.ndarray,
    allocation_seconds: np.ndarray,
    allocation_counts: np.ndarray,
) -> np.ndarray:
    """Sum ln(1 + lag) over one day's allocations that occur at or after each order line.

    Computed as an FFT cross-correlation of the day's allocation counts with the log lags.
    """
    fft_size = 2 * _DAY
    counts = np.zeros(fft_size)
    counts[allocation_seconds] = allocation_counts
    offsets = np.fft.ifftshift(np.arange(-_DAY, _DAY))
    log_lags = np.log1p(np.maximum(int(days_apart) * _DAY + offsets, 0))
    return np.fft.irfft(np.fft.rfft(counts) * np.conj(np.fft.rfft(log_lags)), fft_size)[
        line_seconds
    ]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
