"""Publish all ten dashboard panels for every saved view."""

from functools import partial

from pyspark.sql import DataFrame

from stocktide.functions.stock import is_stock_issue, is_type
from stocktide.operators import panels
from stocktide.operators.matches import Matches
from stocktide.operators.views import Views
from stocktide.parallel import run_concurrently
from stocktide.schema import ALLOCATED, POSITION_REGION_KEY, QUANTITY_FIELDS
from stocktide.workspace import materialize, scratch_scope

_ORDER_PANELS = {
    "kpi_success_rate": panels.success_rate,
    "success_trend": panels.success_trend,
    "kpi_p95_lag": panels.p95_lag,
    "lag_histogram": panels.lag_histogram,
}
_STOCK_PANELS = {
    "kpi_negative_inventory": panels.negative_inventory,
    "top_stock_out_skus": panels.top_stock_out_skus,
    "top_backorder_skus": panels.top_backorder_skus,
    "detail_stock_outs": panels.stock_out_details,
    "detail_backorders": panels.backorder_details,
    "detail_accuracy": panels.accuracy_details,
}
PANELS = _ORDER_PANELS | _STOCK_PANELS


def refresh_dashboard(
    events: DataFrame, saved_views: DataFrame, output: str, prune_dates: bool = False
) -> None:
    """Overwrite one Parquet table per panel under ``output``.

    Matched orders and stock issues are each materialized once, and every panel reads one of the two.
    Set ``prune_dates`` if ``events`` is partitioned by date, to prune partitions that no view covers.
    """
    spark = events.sparkSession
    views = Views.of(saved_views)
    if prune_dates:
        events = events.where(is_type(ALLOCATED) | views.with_last_day().on_dates())

    def publish_panel(name: str, source: DataFrame | Matches) -> None:
        PANELS[name](source, views).write.mode("overwrite").parquet(f"{output}/{name}")

    def publish_order_panels() -> None:
        matches = panels.get_matches_for_views(events, views).stored()
        run_concurrently(
            spark, (partial(publish_panel, name, matches) for name in _ORDER_PANELS)
        )

    def publish_stock_panels() -> None:
        columns = (
            "event_type",
            "event_time",
            *POSITION_REGION_KEY,
            "order_id",
            *QUANTITY_FIELDS,
        )
        stock_issues = materialize(
            views.narrow(events.where(is_stock_issue())).select(*columns), "findings"
        )
        run_concurrently(
            spark,
            (partial(publish_panel, name, stock_issues) for name in _STOCK_PANELS),
        )

    with scratch_scope():
        run_concurrently(spark, (publish_order_panels, publish_stock_panels))
