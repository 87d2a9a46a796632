"""Attribution of allocation lag to SKUs and fulfillment centers."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    explode,
    from_json,
    get,
    lit,
    struct,
)

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.stock import has_position
from stocktide.operators.joins import lookup_table
from stocktide.operators.matches import Matches
from stocktide.schema import POSITION_KEY
from stocktide.workspace import materialize

# Maximum error in a center's effect, on the log scale.
_TOLERANCE = 1e-5


def attribute_lag(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate a ``lag_factor`` for each SKU and each center by ridge regression on ln(1 + lag seconds).

    The model is the global mean plus a SKU effect plus a center effect. Given the center effects, each
    SKU's optimal effect has a closed form, so SKU data is never collected to the driver. Only the small
    system for the centers is solved there, by conjugate gradients on a few values per center. The sums are
    grouped by SKU once up front, so each iteration is a scan.
    """
    matches = Matches.of(
        events, POSITION_KEY, keep_lines=lambda df: df.where(has_position())
    )
    sums_df = materialize(matches.lags().log_sums(POSITION_KEY), "lag-sums")
    totals = sums_df.groupBy("fc_id").agg(*sum_columns("pairs", "log_total")).toArrow()
    center_pairs = totals["pairs"].to_numpy()
    mean = float(totals["log_total"].to_numpy().sum() / max(center_pairs.sum(), 1))
    centers_df = events.sparkSession.createDataFrame(
        totals.append_column("center", [np.arange(len(totals), dtype="i4")])
    )

    cell = struct(
        "center", "pairs", (col("log_total") - mean * col("pairs")).alias("centred")
    )
    indexed_df = sums_df.join(
        lookup_table(centers_df.select("fc_id", "center"), len(totals)), "fc_id"
    )
    skus_df = indexed_df.groupBy("sku_id").agg(
        F.sum("pairs").alias("pair_count"), collect_list(cell).alias("cells")
    )
    skus_df = materialize(skus_df, "lag-cells")

    def compute_sku_effect(effects: Column, lag_weight: float) -> Column:
        total = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + _cell_residual(cell, effects, lag_weight),
        )
        return total / (col("pair_count") + penalty)

    def sum_residuals(center_effects: np.ndarray, lag_weight: float) -> np.ndarray:
        """Sum residuals per center: centered log lags times ``lag_weight``, minus center and optimal SKU effects."""
        effects = _array_literal(center_effects)
        by_center = np.zeros(len(totals))
        cells_df = skus_df.select(
            "cells", compute_sku_effect(effects, lag_weight).alias("own")
        ).withColumn("cell", explode("cells"))
        residual = _cell_residual(col("cell"), effects, lag_weight) - col(
            "cell.pairs"
        ) * col("own")
        residual_sums = (
            cells_df.groupBy("cell.center").agg(F.sum(residual).alias("left")).toArrow()
        )
        by_center[residual_sums["center"].to_numpy()] = residual_sums["left"].to_numpy()
        return by_center

    solution = _conjugate_gradients(
        multiply=lambda vector: penalty * vector - sum_residuals(vector, 0.0),
        target=sum_residuals(np.zeros(len(totals)), 1.0),
        diagonal=center_pairs + penalty,
        residual_limit=penalty * _TOLERANCE,
    )
    effects = _array_literal(solution)
    sku_factors_df = skus_df.select(
        lit("sku"), "sku_id", "pair_count", exp(compute_sku_effect(effects, 1.0))
    )
    center_factors_df = centers_df.select(
        lit("fc"), "fc_id", "pairs", exp(get(effects, "center"))
    )
    return sku_factors_df.union(center_factors_df).toDF(
        "factor", "member", "pair_count", "lag_factor"
    )


def _array_literal(values: np.ndarray) -> Column:
    """Build an array column from a single JSON literal, regardless of the number of values."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _cell_residual(cell: Column, effects: Column, lag_weight: float) -> Column:
    return lag_weight * cell["centred"] - cell["pairs"] * get(effects, cell["center"])


def _conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    residual_limit: float,
) -> np.ndarray:
    """Solve a symmetric positive definite system, preconditioned by an estimate of its diagonal."""
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    rho = residual @ direction
    # Exact arithmetic needs at most one iteration per unknown; allow extra for rounding error.
    for _ in range(4 * len(target) + 10):
        if np.linalg.norm(residual) <= residual_limit:
            return solution
        product = multiply(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    raise ArithmeticError("The center effects did not converge.")
