"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstream.workspace import SHUFFLE_PARTITIONS_CONF_KEY

# Applied only if not already set by the cluster config or spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(app_name: str = "tillstream") -> SparkSession:
    """Return the active session, or create one with `DEFAULT_SETTINGS` and the Spark UI disabled."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sc = spark.sparkContext
    local_settings = (
        {SHUFFLE_PARTITIONS_CONF_KEY: sc.defaultParallelism}
        if sc.master.startswith("local")
        else {}
    )
    for key, value in {**DEFAULT_SETTINGS, **local_settings}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
