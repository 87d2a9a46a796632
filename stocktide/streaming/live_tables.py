"""Registry of streaming jobs, keyed by public name."""

from stocktide.streaming import aggregates, orders
from stocktide.streaming.archiving import DeduplicatedArchive
from stocktide.streaming.closed_buckets import ClosedSuccessBuckets
from stocktide.streaming.decisions import LiveDecisions
from stocktide.streaming.heavy_hitters import LiveHeavyHitters
from stocktide.streaming.job import StreamingJob

LIVE_TABLES: dict[str, type[StreamingJob]] = {
    "stock-outs": aggregates.LiveStockOuts,
    "backorders": aggregates.LiveBackorders,
    "inventory-accuracy": aggregates.LiveAccuracy,
    "stock-figures": aggregates.LiveStockMetrics,
    "positions": aggregates.LivePositions,
    "overview": aggregates.LiveOverview,
    "order-status": aggregates.LiveOrderStatus,
    "allocation-success": orders.LiveSuccess,
    "closed-success": ClosedSuccessBuckets,
    "allocation-lag": orders.LiveLag,
    "sla-breaches": orders.LiveBreaches,
    "decisions": LiveDecisions,
    "heavy-hitters": LiveHeavyHitters,
    "distinct-events": DeduplicatedArchive,
}
