"""Short-term stock-out risk scoring for each inventory position."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    max_by,
    struct,
    when,
)

from stocktide.functions.stock import has_position, is_demand, is_stock_out, is_type
from stocktide.functions.times import timestamp_literal, seconds_between
from stocktide.operators.events import timed
from stocktide.schema import BACKORDERED, POSITION_KEY, STOCK_UPDATE
from stocktide.workspace import materialize

# The full history is used, with event weights decaying exponentially at this half-life.
_HALF_LIFE = timedelta(days=7)


def _position_state_at(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a position's state at ``as_of``, and whether it ``stocked_out`` within the following ``horizon``."""
    event_time = col("event_time")
    is_past = event_time < timestamp_literal(as_of)
    weight = F.pow(
        0.5,
        seconds_between(event_time, timestamp_literal(as_of))
        / _HALF_LIFE.total_seconds(),
    )

    def decayed_sum(condition: Column, amount: Column | int = 1) -> Column:
        return F.sum(when(is_past & condition, weight * amount).otherwise(0.0))

    def latest_value(col_name: str) -> Column:
        return max_by(
            col_name, when(is_past & col(col_name).isNotNull(), col("event_seq"))
        )

    return struct(
        bool_or(is_past).alias("is_known"),
        (
            count_if(
                is_stock_out()
                & ~is_past
                & (event_time < timestamp_literal(as_of + horizon))
            )
            > 0
        ).alias("stocked_out"),
        latest_value("available_qty").alias("on_hand"),
        latest_value("atp_qty").alias("promisable"),
        F.min(when(is_past, col("available_qty"))).alias("lowest"),
        decayed_sum(is_demand(), col("qty")).alias("ordered"),
        decayed_sum(is_stock_out()).alias("stock_outs"),
        decayed_sum(is_type(STOCK_UPDATE)).alias("updates"),
        decayed_sum(is_type(BACKORDERED)).alias("backorders"),
    )


def _stock_out_rate() -> Column:
    return col("stock_outs") / (col("updates") + 1)


def _with_features(snapshot_df: DataFrame) -> DataFrame:
    count_cols = (
        "on_hand",
        "promisable",
        "lowest",
        "ordered",
        "stock_outs",
        "updates",
        "backorders",
    )
    log_counts = [log1p(greatest(name, lit(0))) for name in count_cols]
    is_out_of_stock = col("on_hand").eqNullSafe(0).cast("double")
    return snapshot_df.where("is_known").withColumn(
        "features", array(*log_counts, is_out_of_stock, _stock_out_rate())
    )


def score_stock_out_risk(
    events: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=3)
) -> DataFrame:
    """Return the stock-out ``risk`` within ``horizon`` and the actual outcome for each position known at ``cutoff``.

    A logistic regression is trained on a snapshot taken one horizon earlier, so all of its labels predate
    the cutoff. Both snapshots are computed in a single pass over the event log.
    """
    snapshots_df = (
        timed(events.where(has_position()))
        .groupBy(*POSITION_KEY)
        .agg(
            _position_state_at(cutoff - horizon, horizon).alias("earlier"),
            _position_state_at(cutoff, horizon).alias("now"),
        )
    )
    snapshots_df = materialize(snapshots_df, "situations")
    train_df = _with_features(snapshots_df.select("earlier.*")).withColumn(
        "label", col("stocked_out").cast("double")
    )
    positions_df = _with_features(snapshots_df.select(*POSITION_KEY, "now.*"))

    base_rate = train_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        # The training set is empty or has a single class, so fall back to each position's historical stock-out rate.
        scored_df = positions_df.withColumn("risk", _stock_out_rate())
    else:
        vectors_df = train_df.select(
            "label", array_to_vector(col("features")).alias("features")
        )
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(vectors_df)
        weights = model.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        scored_df = positions_df.withColumn(
            "risk", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    return scored_df.select(*POSITION_KEY, "stocked_out", "risk")
