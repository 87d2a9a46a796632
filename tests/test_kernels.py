"""Tests for the array kernels against reference implementations, without Spark."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.functions import kernels

examples = settings(max_examples=40, deadline=None, derandomize=True, database=None)

counts_per_second = st.dictionaries(
    st.sampled_from([0, 1, 59, 60, 61, 7_000, 86_399]), st.integers(1, 9), min_size=1
)
seconds = st.integers(-5, 5) | st.sampled_from([-62_135_596_800, 253_402_300_799])


def counts_to_arrays(counts):
    return np.array(list(counts)), np.array(list(counts.values()))


@examples
@given(counts_per_second, counts_per_second)
def test_pair_counts_by_lag_minute_match_reference(lines, allocations):
    expected = Counter()
    for ordered_at, line_count in lines.items():
        for allocated_at, allocation_count in allocations.items():
            expected[(allocated_at - ordered_at) // 60] += line_count * allocation_count
    histogram = kernels.count_by_minute_of_lag(
        *counts_to_arrays(lines), *counts_to_arrays(allocations)
    )
    assert {
        bin_index - 1440: pair_count
        for bin_index, pair_count in enumerate(histogram)
        if pair_count
    } == expected


@examples
@given(st.sampled_from([0, 1, 20_000]), counts_per_second, counts_per_second)
def test_later_allocation_counts_and_log_lag_sums_match_reference(
    days_apart, lines, allocations
):
    args = (days_apart, counts_to_arrays(lines)[0], *counts_to_arrays(allocations))
    for ordered_at, later_count, log_lag_sum in zip(
        lines, kernels.count_later(*args), kernels.sum_log_lags(*args)
    ):
        lags = [
            days_apart * 86_400 + allocated_at - ordered_at
            for allocated_at in Counter(allocations).elements()
        ]
        assert later_count == sum(lag >= 0 for lag in lags)
        assert log_lag_sum == pytest.approx(
            sum(math.log1p(lag) for lag in lags if lag >= 0), abs=1e-8
        )


@examples
@given(
    lines=st.lists(
        st.tuples(
            st.sampled_from([None, "", "g"]), st.sampled_from("xy"), st.none() | seconds
        ),
        min_size=1,
    ),
    allocations=st.lists(st.tuples(st.sampled_from("xy"), seconds)),
    share=st.sampled_from(
        [Fraction(1, 100), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
    ),
    batch_rows=st.integers(1, 4),
)
def test_lag_quantiles_are_exact_for_any_batch_size(
    lines, allocations, share, batch_rows
):
    allocation_counts = Counter(allocations)
    allocation_counts.update({(order_id, 0): 0 for order_id in "xy"})
    index_rows = [
        {"order_id": key[0], "second": key[1], "allocations": count}
        for key, count in allocation_counts.items()
    ]
    index = kernels.AllocationIndex(pa.Table.from_pylist(index_rows))
    schema = pa.schema(
        {
            "group": pa.string(),
            "order_id": pa.string(),
            "second": pa.int64(),
            "lines": pa.int64(),
        }
    )
    line_counts = sorted(Counter(lines).items(), key=lambda entry: repr(entry[0][0]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*line, count))) for line, count in line_counts], schema
    )

    batches = kernels.append_lag_quantiles(
        ["group"], {"lag": share}, index, iter(table.to_batches(batch_rows))
    )
    result = pa.Table.from_batches(batches)

    assert result.drop_columns("lag") == table
    for row in result.to_pylist():
        group_lines = [
            (order_id, ordered_at)
            for group, order_id, ordered_at in lines
            if group == row["group"] and ordered_at is not None
        ]
        lags = sorted(
            allocated_at - ordered_at
            for order_id, ordered_at in group_lines
            for allocated_order_id, allocated_at in allocations
            if allocated_order_id == order_id
        )
        assert row["lag"] == (lags[math.ceil(share * len(lags)) - 1] if lags else None)


@examples
@given(st.dictionaries(st.text("abé", max_size=3), st.sampled_from("NSW"), min_size=1))
def test_routing_order_is_home_center_then_same_region_then_other_regions(regions):
    routing_table = kernels.RoutingTable(regions)
    for home_fc, region in regions.items():
        expected = sorted(
            regions,
            key=lambda fc_id: (fc_id != home_fc, regions[fc_id] != region, fc_id),
        )
        assert [
            routing_table.asked(home_fc, attempt) for attempt in range(len(regions))
        ] == expected


def test_spillover_reaches_last_center_in_large_routing_table():
    routing_table = kernels.RoutingTable(
        {f"F{n:05}": str(n % 7) for n in range(20_000)}
    )
    request = pa.table(
        {"event_seq": [1], "sku_id": ["A"], "home": ["F00001"], "qty": [1]}
    )
    placements = kernels.allocate_with_spillover(
        routing_table,
        request,
        pa.table({"sku_id": ["A"], "fc_id": ["F19999"], "stock": [1]}),
    )
    assert placements["placed_round"].to_pylist() == [20_000]
