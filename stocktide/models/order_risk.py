"""Prediction of allocation SLA misses and allocation lag at order time.

Both models are backtests. They train on events before a cutoff, score order lines from the cutoff onward
using only each line's own columns, and return each prediction with the actual outcome.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expm1, greatest, least, lit, log1p, log2

from stocktide.functions.stock import had_stock
from stocktide.functions.times import timestamp_literal
from stocktide.models.effects import AdditiveEffects
from stocktide.operators.events import timed
from stocktide.operators.orders import compute_timestamped_outcomes
from stocktide.schema import SLA_SECONDS

# (term, prior weight) pairs, in fitting order.
_PRECONDITION_COLUMNS = ("has_id", "had_stock")
_MISS_TERMS = (
    (_PRECONDITION_COLUMNS, 1.0),
    ((*_PRECONDITION_COLUMNS, "fc_id"), 50.0),
    ((*_PRECONDITION_COLUMNS, "sku_id"), 200.0),
)
_LAG_TERMS = ((("fc_id",), 2.0), (("size",), 5.0), (("sku_id",), 5.0))


def _split_at_cutoff(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split order lines into a training set (before the cutoff, with outcomes as of then) and a test set."""
    features = {
        "has_id": col("order_id").isNotNull(),
        "had_stock": had_stock(),
        "size": ceil(log2(greatest("qty", lit(1)))),
    }
    is_before_cutoff = col("event_time") < timestamp_literal(
        cutoff.replace(microsecond=0)
    )

    def build_split(condition: Column) -> DataFrame:
        return compute_timestamped_outcomes(
            events, keep=lambda df: timed(df).where(condition)
        ).withColumns(features)

    return build_split(is_before_cutoff), build_split(~is_before_cutoff)


def predict_misses(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each test line's ``miss_probability`` from its stock, center and SKU, alongside the ``missed`` label."""
    train_df, test_df = _split_at_cutoff(events, cutoff)
    # Exclude lines within the SLA window before the cutoff: they could still be allocated in time.
    labeled_df = train_df.where(
        col("event_time") < timestamp_literal(cutoff - timedelta(seconds=SLA_SECONDS))
    )
    model = AdditiveEffects.fit(labeled_df, col("missed").cast("double"), _MISS_TERMS)
    probability = least(greatest("prediction", lit(0.0)), lit(1.0))
    return model.predict(test_df).select(
        "event_seq", "missed", probability.alias("miss_probability")
    )


def predict_lags(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict allocation lag from center, size and SKU.

    Returns the actual and predicted lag of each allocated test line that had enough stock.
    """
    is_eligible = col("had_stock") & col("lag_seconds").isNotNull()
    train_df, test_df = (
        df.where(is_eligible) for df in _split_at_cutoff(events, cutoff)
    )
    model = AdditiveEffects.fit_medians(train_df, log1p("lag_seconds"), _LAG_TERMS)
    predicted_lag = greatest(expm1("prediction"), lit(0.0))
    return model.predict(test_df).select(
        "event_seq", "lag_seconds", predicted_lag.alias("predicted_lag_seconds")
    )
