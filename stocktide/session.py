"""SparkSession factory with the recommended settings for stocktide jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from stocktide.settings import get_local_settings

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "stocktide", web_ui: bool = False) -> SparkSession:
    """Get or create a session. Cluster and ``spark-submit`` settings take precedence over the recommended ones."""
    sc = SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).set("spark.ui.enabled", str(web_ui).lower())
    )
    existing_conf = sc.getConf()
    recommended = RECOMMENDED_SETTINGS | get_local_settings(sc)
    missing_settings = {
        key: value
        for key, value in recommended.items()
        if not existing_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_settings).getOrCreate()
