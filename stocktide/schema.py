"""Field names, event types and business thresholds shared across the library."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types in the log.
STOCK_UPDATE = "STOCK_UPDATE"
ORDER_CREATED = "ORDER_CREATED"
ALLOCATED = "ALLOCATED"
BACKORDERED = "BACKORDERED"
INVENTORY_ADJUSTMENT = "INVENTORY_ADJUSTMENT"
EVENT_TYPES = (
    STOCK_UPDATE,
    ORDER_CREATED,
    ALLOCATED,
    BACKORDERED,
    INVENTORY_ADJUSTMENT,
)

# Reason code recorded when available-to-promise (ATP) stock does not cover an order.
INSUFFICIENT_ATP = "INSUFFICIENT_ATP"

# The twelve event fields and eight inventory snapshot fields, in serialization order.
REQUIRED_FIELDS = ("event_type", "event_ts", "sku_id", "fc_id", "region")
STOCK_FIELDS = ("available_qty", "allocated_qty", "atp_qty")
QUANTITY_FIELDS = ("qty", *STOCK_FIELDS)
EVENT_FIELDS = (
    *REQUIRED_FIELDS,
    "order_id",
    *QUANTITY_FIELDS,
    "inventory_snapshot_id",
    "reason",
)
SNAPSHOT_FIELDS = (
    "inventory_snapshot_id",
    "event_ts",
    "sku_id",
    "fc_id",
    "region",
    *STOCK_FIELDS,
)

# A position is one SKU at one fulfillment center. POSITION_REGION_KEY adds the region reported by the producer.
POSITION_KEY = ("sku_id", "fc_id")
POSITION_REGION_KEY = (*POSITION_KEY, "region")

# Default business thresholds.
SLA_SECONDS = 600
BUCKET_SECONDS = 300
LATENESS_SECONDS = 900
MISMATCH_TOLERANCE = 5


def build_schema(fields: tuple[str, ...]) -> StructType:
    """Build a Spark schema with quantity fields as integers and all other fields as strings."""
    return StructType(
        [
            StructField(
                name, IntegerType() if name in QUANTITY_FIELDS else StringType()
            )
            for name in fields
        ]
    )


EVENT_SCHEMA = build_schema(EVENT_FIELDS)
SNAPSHOT_SCHEMA = build_schema(SNAPSHOT_FIELDS)
ARCHIVE_SCHEMA = (
    build_schema(EVENT_FIELDS)
    .add("event_time", TimestampType())
    .add("event_date", DateType())
)
