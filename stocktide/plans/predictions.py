"""Model queries. Predictive models train on events before the training cutoff and score the holdout period."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.models.attribution import attribute_lag
from stocktide.models.demand import forecast_demand
from stocktide.models.order_risk import predict_lags, predict_misses
from stocktide.models.profiles import cluster_profiles
from stocktide.models.stock_risk import score_stock_out_risk
from stocktide.plans.period import TRAINING_CUTOFF
from stocktide.sources.tables import read_events


def lag_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each SKU and each center on allocation lag."""
    return attribute_lag(read_events(spark, data_dir))


def demand_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into four clusters by their time-of-day demand profile."""
    return cluster_profiles(read_events(spark, data_dir))


def sla_miss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout order's probability of missing the ten-minute SLA."""
    return predict_misses(read_events(spark, data_dir), TRAINING_CUTOFF)


def allocation_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the allocation lag of each holdout order with sufficient stock."""
    return predict_lags(read_events(spark, data_dir), TRAINING_CUTOFF)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily ordered units per SKU for the three days after the cutoff."""
    return forecast_demand(read_events(spark, data_dir), TRAINING_CUTOFF.date())


def stock_out_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each position's risk of a stock-out in the three days after the cutoff."""
    return score_stock_out_risk(read_events(spark, data_dir), TRAINING_CUTOFF)
