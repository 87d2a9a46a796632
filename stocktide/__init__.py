"""Stock and order-fulfillment analytics on PySpark."""

__version__ = "0.1.0"
