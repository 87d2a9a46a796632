"""Tests for the fitted models: exact solutions where available, holdout accuracy, and no data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, timestamp_add, when

from stocktide.functions.times import timestamp_literal
from stocktide.models.demand import forecast_demand
from stocktide.models.order_risk import predict_lags, predict_misses
from stocktide.models.profiles import cluster_profiles
from stocktide.models.stock_risk import score_stock_out_risk
from stocktide.plans import predictions, predictions_sql
from stocktide.plans.period import TRAINING_CUTOFF
from stocktide.sources.tables import read_events
from tests.support import assert_matches_sql, event, make_event_log, rows, run_sql

# Backtest name -> (prediction column, reference SQL for the remaining columns).
BACKTESTS = {
    "sla_miss_model": ("miss_probability", predictions_sql.HOLDOUT_MISSES),
    "allocation_lag_model": ("predicted_lag_seconds", predictions_sql.HOLDOUT_LAGS),
    "demand_forecast": ("forecast_qty", predictions_sql.HOLDOUT_DEMAND),
    "stock_out_risk": ("risk", predictions_sql.HOLDOUT_STOCK_OUTS),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return f"{data_root}/{request.param}"


def query_scalar(data_dir, statement):
    return run_sql(data_dir, statement)[0][0].as_py()


@pytest.mark.parametrize("name", BACKTESTS)
def test_backtest_reports_actuals_and_scores_every_row(spark, messy_dir, name):
    prediction_col, actuals_sql = BACKTESTS[name]
    result_df = getattr(predictions, name)(spark, messy_dir)
    assert_matches_sql(result_df.drop(prediction_col), messy_dir, actuals_sql)
    upper_bound = 1 if prediction_col in ("miss_probability", "risk") else math.inf
    assert all(
        0 <= value <= upper_bound for (value,) in rows(result_df, prediction_col)
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (predict_misses, TRAINING_CUTOFF, "missed"),
        (predict_lags, TRAINING_CUTOFF, "lag_seconds"),
        (forecast_demand, TRAINING_CUTOFF.date(), "actual_qty"),
        (score_stock_out_risk, TRAINING_CUTOFF, "stocked_out"),
    ],
)
def test_predictions_do_not_depend_on_events_after_cutoff(
    spark, messy_dir, model, cutoff, outcome
):
    events_df = read_events(spark, messy_dir)
    sampled_df = events_df.where(
        (col("event_time") < timestamp_literal(TRAINING_CUTOFF))
        | (col("event_seq") % 3 > 0)
    )
    full_preds, sampled_preds = (
        {row[:-1]: row[-1] for row in rows(model(df, cutoff).drop(outcome))}
        for df in (events_df, sampled_df)
    )
    assert sampled_preds and sampled_preds == pytest.approx(
        {key: full_preds[key] for key in sampled_preds}
    )


def test_miss_probabilities_beat_training_miss_rate_baseline(spark, sample_dir):
    pdf = predictions.sla_miss_model(spark, sample_dir).toArrow().to_pandas()
    base_rate = query_scalar(sample_dir, predictions_sql.TRAINING_MISS_RATE)
    assert ((pdf.miss_probability - pdf.missed) ** 2).mean() < 0.7 * (
        (base_rate - pdf.missed) ** 2
    ).mean()


def test_predicted_lags_beat_training_median_baseline(spark, sample_dir):
    log_pdf = np.log1p(
        predictions.allocation_lag_model(spark, sample_dir).toArrow().to_pandas()
    )
    log_median = math.log1p(
        query_scalar(sample_dir, predictions_sql.TRAINING_MEDIAN_LAG)
    )
    assert (log_pdf.predicted_lag_seconds - log_pdf.lag_seconds).abs().mean() < 0.9 * (
        log_median - log_pdf.lag_seconds
    ).abs().mean()


def test_lag_model_learns_lags_over_one_hour(spark, sample_dir):
    delay = when(col("event_type") == "ALLOCATED", 3600).otherwise(0)
    delayed_df = read_events(spark, sample_dir).withColumn(
        "event_time", timestamp_add("SECOND", delay, "event_time")
    )
    log_pdf = np.log1p(predict_lags(delayed_df, TRAINING_CUTOFF).toArrow().to_pandas())
    baseline_mae = (log_pdf.lag_seconds.median() - log_pdf.lag_seconds).abs().mean()
    assert (
        log_pdf.predicted_lag_seconds - log_pdf.lag_seconds
    ).abs().mean() < 0.9 * baseline_mae


@pytest.mark.parametrize("pack", [1, 24])
def test_forecast_beats_naive_last_day_baseline(spark, sample_dir, pack):
    events_df = read_events(spark, sample_dir).withColumn(
        "qty", col("qty").cast("long") * pack
    )
    pdf = forecast_demand(events_df, TRAINING_CUTOFF.date()).toArrow().to_pandas()
    naive_forecast = pack * pdf.sku_id.map(
        dict(rows(run_sql(sample_dir, predictions_sql.LAST_TRAINING_DAY_DEMAND)))
    ).fillna(0)
    assert (pdf.forecast_qty - pdf.actual_qty).abs().sum() < 0.92 * (
        naive_forecast - pdf.actual_qty
    ).abs().sum()
    assert pdf.forecast_qty.sum() == pytest.approx(pdf.actual_qty.sum(), rel=0.25)


def test_forecast_matches_constant_demand(spark):
    daily_qty = {"A": 6, "B": 2, "C": 100}
    events = [
        event("ORDER_CREATED", -day * 86_400, sku_id=sku, qty=daily_qty[sku])
        for day in range(1, 15)
        for sku in daily_qty
    ]
    forecast_df = forecast_demand(
        make_event_log(spark, events), date(2025, 3, 1), days=1
    )
    assert dict(rows(forecast_df, "sku_id", "forecast_qty")) == pytest.approx(daily_qty)


def test_forecast_reflects_weekly_seasonality_and_old_orders(spark):
    events = [
        event("ORDER_CREATED", -day * 86_400, qty=10) for day in range(1, 57) if day % 7
    ]
    forecast_df = forecast_demand(
        make_event_log(spark, [*events, {**events[31], "sku_id": "old"}]),
        date(2025, 3, 1),
        days=2,
    )
    closed_day_qty, open_day_qty, _, old_sku_qty = (
        qty for *_, qty in rows(forecast_df)
    )
    assert (
        closed_day_qty < 0.5
        and open_day_qty == pytest.approx(10, rel=0.05)
        and old_sku_qty > 0
    )


def test_stock_out_risk_exceeds_minimum_auc(spark, sample_dir):
    pdf = predictions.stock_out_risk(spark, sample_dir).toArrow().to_pandas()
    num_positive = pdf.stocked_out.sum()
    num_negative = (~pdf.stocked_out).sum()
    mann_whitney_u = (
        pdf.risk.rank()[pdf.stocked_out].sum() - num_positive * (num_positive + 1) / 2
    )
    assert mann_whitney_u > 0.7 * num_positive * num_negative


def test_lag_factors_match_closed_form_ridge_solution(spark, any_task_size, messy_dir):
    pairs = rows(run_sql(messy_dir, predictions_sql.ATTRIBUTED_LAGS))
    features = sorted(
        {("sku", sku_id) for sku_id, _, _ in pairs}
        | {("fc", fc_id) for _, fc_id, _ in pairs}
    )
    design = np.array(
        [
            [feature in (("sku", sku), ("fc", fc)) for feature in features]
            for sku, fc, _ in pairs
        ],
        float,
    )
    log_lags = np.log1p([lag for _, _, lag in pairs])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(features)),
        design.T @ (log_lags - log_lags.mean()),
    )
    assert rows(predictions.lag_attribution(spark, messy_dir)) == [
        (*feature, count, pytest.approx(math.exp(effect), rel=1e-4))
        for feature, count, effect in zip(features, design.sum(axis=0), effects)
    ]


def test_clusters_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    expected = rows(run_sql(sample_dir, predictions_sql.DEMAND_PROFILES))
    result = rows(predictions.demand_profile_clusters(spark, sample_dir))
    assert [row[:2] for row in result] == [row[:2] for row in expected]

    profiles = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[3] for row in result] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_do_not_depend_on_input_partitioning(spark, data_root):
    events_df = read_events(spark, f"{data_root}/sf0.01")
    original, repartitioned = (
        rows(cluster_profiles(df), "sku_id", "cluster")
        for df in (events_df, events_df.repartition(5))
    )
    assert original == repartitioned
