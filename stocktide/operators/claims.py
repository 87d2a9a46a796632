"""Sequential, all-or-nothing allocation of claims against a running balance.

A claim is granted only if the balance covers it in full. A rejected claim consumes nothing, so a later,
smaller one can still succeed, which a running sum cannot express. A running sum therefore handles each
segment between resets up to its first rejection. Only the remaining rows are processed sequentially, in
Arrow batches with the balance as the only state.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stocktide.functions import kernels
from stocktide.functions.stock import promisable
from stocktide.operators.timeline import IS_HOT_KEY_COL, SLICE_COL, Timeline
from stocktide.workspace import materialize

# Sentinel for an unlimited opening balance, small enough that sums do not overflow 64 bits.
_ENDLESS = 2**61

# Limits on simulating unresolved slices over a range of opening balances: passes, and openings per slice and pass.
_RANGE_PASSES = 2
_OPENINGS_PER_SLICE = 2**13
_OPENINGS_PER_PASS = 2**24


def is_granted() -> Column:
    """Return whether the balance covers the claim, for rows produced by ``apply_claims``."""
    return promisable("balance") >= col("claim")


def balance_after() -> Column:
    """Return the balance after the claim is granted or rejected, for rows produced by ``apply_claims``."""
    return col("balance") - when(is_granted(), col("claim")).otherwise(0)


def apply_claims(timeline: Timeline) -> DataFrame:
    """Add the ``balance`` available to each row's claim. Keys must be non-null and start with a balance of 0.

    Rows have three 64-bit columns, applied in this order: a non-null ``reset`` replaces the balance,
    ``change`` is added to it, and ``claim`` is subtracted if the balance covers it.
    """
    if timeline.sliced:
        group_cols = [*timeline.keys, SLICE_COL]
        openings_df = broadcast(_compute_opening_balances(timeline))
        df = (
            timeline.frame.drop(IS_HOT_KEY_COL)
            .join(openings_df, group_cols, "left")
            .fillna({"opening": 0})
        )
    else:
        group_cols = list(timeline.keys)
        df = timeline.rows.withColumn("opening", lit(0).cast("long"))
    return _compute_group_balances(df, group_cols, timeline.order).drop(
        "opening", SLICE_COL
    )


def _compute_group_balances(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``balance``, starting each group from its ``opening``. Both branches of the union reuse the same shuffle."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    net_change = col("change") - col("claim")
    running_net = col("_moved")
    segment_id = col("_stretch")
    base = coalesce(
        last(col("reset") - running_net + net_change, ignorenulls=True).over(window),
        "opening",
    )
    running_df = (
        rows.withColumns(
            {
                "_moved": F.sum(net_change).over(window),
                "_stretch": count("reset").over(window),
            }
        )
        .withColumn("balance", base + running_net + col("claim"))
        .withColumn(
            "_short",
            F.max(when(~is_granted(), segment_id)).over(window).eqNullSafe(segment_id),
        )
    )
    shortfall_df = running_df.where("_short").withColumn(
        "opening", col("balance") - col("change")
    )
    recomputed_df = _fold_balances(
        shortfall_df.select(*rows.columns, "_stretch"), [*group_cols, "_stretch"], order
    ).drop("_stretch")
    return (
        running_df.where(~col("_short"))
        .select(*recomputed_df.columns)
        .union(recomputed_df)
    )


def _fold_balances(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute ``balance`` row by row. Each group must already be in a single partition."""
    schema = rows.withColumn("balance", lit(None).cast("long")).schema
    return rows.sortWithinPartitions(*group_cols, *order).mapInArrow(
        partial(kernels.serve_in_turn, list(group_cols)), schema
    )


class _SliceSimulation(NamedTuple):
    """The result of simulating a slice from one ``opening`` balance.

    Every opening balance from ``lowest`` to ``highest`` grants and rejects the same claims.
    """

    opening: int
    closing: int
    lowest: int
    highest: int
    resets: bool

    def predict(self, opening: int) -> tuple[int, int]:
        """Return the distance of ``opening`` from this simulation's valid range and the estimated closing balance."""
        if self.resets:
            return 0, self.closing
        clamped = min(max(opening, self.lowest), self.highest)
        return abs(opening - clamped), self.closing + clamped - self.opening


def _try_openings(
    rows: DataFrame, slices: Sequence[str], order: Sequence[str]
) -> pa.Table:
    """Simulate each slice from each given ``opening``, returning one row of ``_SliceSimulation`` fields per pair."""
    required_opening = col("opening") + col("claim") - col("balance")
    return (
        _fold_balances(
            rows.repartition(*slices, "opening"), [*slices, "opening"], order
        )
        .groupBy(*slices, "opening")
        .agg(
            max_by(balance_after(), struct(*order)).alias("closing"),
            F.max(
                when(is_granted() & (col("claim") > 0), required_opening).otherwise(
                    -_ENDLESS
                )
            ).alias("lowest"),
            F.min(when(is_granted(), _ENDLESS).otherwise(required_opening - 1)).alias(
                "highest"
            ),
            bool_or(col("reset").isNotNull()).alias("resets"),
        )
        .toArrow()
    )


def _try_ranges(
    rows: DataFrame, slices: Sequence[str], order: Sequence[str], reach: int
) -> pa.Table:
    """Simulate each slice from every balance within ``reach`` of its ``opening`` in a single pass.

    Returns the ``lowest`` opening balance tried and all resulting ``closings`` for each slice.
    """

    def simulate_slice(slice_rows: pa.Table) -> pa.Table:
        sorted_rows = slice_rows.sort_by([(name, "ascending") for name in order])
        min_opening = sorted_rows["opening"][0].as_py() - reach
        amounts = sorted_rows["change"].to_numpy(), sorted_rows["claim"].to_numpy()
        closings = pa.array(
            [kernels.closing_balances(min_opening, 2 * reach + 1, *amounts)]
        )
        return (
            sorted_rows.select(slices)[:1]
            .append_column("lowest", [[min_opening]])
            .append_column("closings", closings)
        )

    template_df = rows.select(
        *slices,
        col("opening").alias("lowest"),
        lit(None).cast("array<long>").alias("closings")
    )
    return (
        rows.groupBy(*slices).applyInArrow(simulate_slice, template_df.schema).toArrow()
    )


def _compute_opening_balances(timeline: Timeline) -> DataFrame:
    """Compute the exact ``opening`` balance of each hot key slice in at most four passes.

    All slices are first simulated in parallel with unlimited stock and with no stock. This resolves every slice
    that contains a reset, never runs short or never has stock. A shortfall leaves a balance smaller than one
    claim, so the remaining slices are simulated from every opening balance about that close to the propagated
    estimate. A key falls back to a sequential scan only if its true opening balances are still outside those
    ranges, as can happen with claims of many thousands of units.
    """
    spark = timeline.frame.sparkSession
    slice_cols = [*timeline.keys, SLICE_COL]
    hot_df = timeline.frame.where(IS_HOT_KEY_COL).select(
        *slice_cols, *timeline.order, "reset", "change", "claim"
    )
    hot_df = materialize(hot_df, "claims")
    extremes_df = hot_df.withColumn(
        "opening", explode(array(lit(-_ENDLESS), lit(_ENDLESS)))
    )
    results = _try_openings(extremes_df, slice_cols, timeline.order)
    simulations: dict[tuple, list[_SliceSimulation]] = defaultdict(list)
    for row in results.to_pylist():
        simulations[tuple(row.pop(name) for name in slice_cols)].append(
            _SliceSimulation(**row)
        )
    openings, unresolved = _propagate_balances(simulations, {})

    def build_openings_df(slice_ids: Sequence[tuple]) -> DataFrame:
        rows = [
            dict(zip([*slice_cols, "opening"], (*slice_id, openings[slice_id])))
            for slice_id in slice_ids
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, results.select([*slice_cols, "opening"]).schema)
        )

    ranges: dict[tuple, tuple[int, np.ndarray]] = {}
    for _ in range(_RANGE_PASSES):
        if not unresolved:
            break
        max_width = min(_OPENINGS_PER_SLICE, _OPENINGS_PER_PASS // len(unresolved))
        reach = min(2 * hot_df.agg(F.max("claim")).first()[0], max_width // 2)
        range_results = _try_ranges(
            hot_df.join(broadcast(build_openings_df(unresolved)), slice_cols),
            slice_cols,
            timeline.order,
            reach,
        )
        for row, closings in zip(
            range_results.drop_columns("closings").to_pylist(),
            range_results["closings"],
        ):
            ranges[tuple(row[name] for name in slice_cols)] = (
                row["lowest"],
                closings.values.to_numpy(),
            )
        openings, unresolved = _propagate_balances(simulations, ranges)
    if not unresolved:
        return build_openings_df(list(openings))

    keys = list(timeline.keys)
    unresolved_keys_df = broadcast(build_openings_df(unresolved).select(*timeline.keys))
    amounts_df = hot_df.join(unresolved_keys_df, keys, "semi").withColumn(
        "opening", lit(0).cast("long")
    )
    opening = min_by(col("balance") - col("change"), struct(*timeline.order)).alias(
        "opening"
    )
    fallback_df = (
        _fold_balances(amounts_df.repartition(*keys), keys, timeline.order)
        .groupBy(*slice_cols)
        .agg(opening)
    )
    return materialize(fallback_df, "openings").unionByName(
        build_openings_df(list(openings)).join(unresolved_keys_df, keys, "anti")
    )


def _propagate_balances(
    simulations: dict[tuple, list[_SliceSimulation]],
    ranges: dict[tuple, tuple[int, np.ndarray]],
) -> tuple[dict[tuple, int], list[tuple]]:
    """Carry each key's balance forward through its slices.

    Returns the opening balances and the unresolved slices, whose closing balances had to be estimated.
    """
    balances: dict[tuple, int] = defaultdict(int)
    openings, unresolved = {}, []
    for slice_id in sorted(simulations):
        key = slice_id[:-1]
        opening = openings[slice_id] = balances[key]
        min_opening, closings = ranges.get(slice_id, (0, ()))
        if 0 <= opening - min_opening < len(closings):
            balances[key] = int(closings[opening - min_opening])
            continue
        distance, balances[key] = min(
            simulation.predict(opening) for simulation in simulations[slice_id]
        )
        if distance:
            unresolved.append(slice_id)
    return openings, unresolved
