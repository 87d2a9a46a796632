"""Daily demand forecasting per SKU, in ordered units."""

from collections.abc import Mapping
from datetime import date
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    get,
    lit,
    log,
    posexplode,
    when,
)

from stocktide.functions.columns import sum_if
from stocktide.functions.stock import is_demand
from stocktide.functions.times import utc_date
from stocktide.operators.events import timed
from stocktide.workspace import materialize

_WEEK = 7

# History starts at this quantile of order dates, weighted by decayed lines. Earlier dates count as bad timestamps.
_OUTLIER_SHARE = 0.01

# The weekday median and the baseline get equal weight when the squared number of observed weeks equals this value.
_WEEKDAY_PRIOR = 3


def forecast_demand(
    events: DataFrame, cutoff: date, days: int = 3, decay: float = 0.93
) -> DataFrame:
    """Return forecast and actual units for ``days`` days from ``cutoff``, for every SKU ordered before it.

    The forecast is the product of the SKU's share of network order lines, the network's expected lines on
    that weekday, and the SKU's units per line. The full history is used, exponentially weighted by ``decay``
    per day. Shares are robust to network-wide spikes and bulk orders, and scaling all quantities scales the
    forecasts by the same factor.
    """
    offset, log_qty = col("offset"), log("qty")
    event_offset = datediff(utc_date("event_time"), lit(cutoff))
    measures = {
        "units": col("qty"),
        "lines": lit(1),
        "logs": log_qty,
        "squares": log_qty * log_qty,
    }
    daily_df = (
        timed(events.where(is_demand()))
        .where(event_offset < days)
        .groupBy("sku_id", event_offset.alias("offset"))
    )
    daily_df = materialize(
        daily_df.agg(*(F.sum(value).alias(name) for name, value in measures.items())),
        "demand",
    )
    network_lines = dict(
        daily_df.where(offset < 0).groupBy("offset").sum("lines").collect()
    )
    latest_offset = max(network_lines, default=0)
    weighted_total = (
        sum(
            lines * decay ** (latest_offset - day)
            for day, lines in network_lines.items()
        )
        or 1.0
    )

    history_measures = {name: col(name) for name in ("lines", "logs", "squares")}
    history_measures["share"] = (
        col("lines") * F.pow(decay, latest_offset - offset) / weighted_total
    )
    skus_df = daily_df.groupBy("sku_id").agg(
        *(
            F.sum(when(offset < 0, value)).alias(name)
            for name, value in history_measures.items()
        ),
        array(
            *(sum_if(offset == days_ahead, "units") for days_ahead in range(days))
        ).alias("actuals"),
    )
    skus_df = skus_df.where(col("lines") > 0)
    network_forecast = lit(
        [
            _forecast_network_lines(network_lines, days_ahead, decay)
            for days_ahead in range(days)
        ]
    )
    units_per_network_line = (col("share") * _units_per_line(skus_df)).alias("rate")
    return skus_df.select(
        "sku_id",
        units_per_network_line,
        posexplode("actuals").alias("ahead", "actual_qty"),
    ).select(
        "sku_id",
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        "actual_qty",
        (col("rate") * get(network_forecast, "ahead")).alias("forecast_qty"),
    )


def _units_per_line(skus_df: DataFrame) -> Column:
    """Estimate each SKU's mean quantity per line, assuming a log-normal distribution.

    Estimates shrink toward the network mean according to the ratio of within-SKU to between-SKU variance.
    """
    lines, log_sum = col("lines"), col("logs")
    totals = skus_df.agg(
        count("*"),
        F.sum(lines),
        F.sum(log_sum),
        F.sum("squares"),
        F.sum(log_sum * log_sum / lines),
    ).first()
    num_skus, total_lines, total_log_sum, sum_squares, explained_squares = totals
    if not num_skus:
        return lit(0.0)
    mean = total_log_sum / total_lines
    within_var = max(sum_squares - explained_squares, 0) / max(
        total_lines - num_skus, 1
    )
    between_var = max(
        (explained_squares - total_log_sum * mean - (num_skus - 1) * within_var)
        / total_lines,
        1e-6,
    )
    return exp(
        mean
        + (log_sum - lines * mean) / (lines + within_var / between_var)
        + within_var / 2
    )


def _forecast_network_lines(
    daily_lines: Mapping[int, int], days_ahead: int, decay: float
) -> float:
    """Forecast network order lines ``days_ahead`` days after the cutoff from past counts keyed by day offset."""
    if not daily_lines:
        return 0.0
    offsets, counts = np.array(sorted(daily_lines.items())).T
    weights = decay ** (offsets[-1] - offsets)
    history = range(
        np.quantile(
            offsets, _OUTLIER_SHARE, weights=weights * counts, method="inverted_cdf"
        ),
        0,
    )
    active_day_ratio = sum(day in daily_lines for day in history) / len(history)
    baseline = (
        np.quantile(counts, 0.5, weights=weights, method="inverted_cdf")
        * active_day_ratio
    )
    weekday_counts = [
        daily_lines.get(day, 0) for day in history if (day - days_ahead) % _WEEK == 0
    ]
    weekday_weight = len(weekday_counts) ** 2 / (
        len(weekday_counts) ** 2 + _WEEKDAY_PRIOR
    )
    return float(
        baseline + weekday_weight * (median(weekday_counts or [baseline]) - baseline)
    )
