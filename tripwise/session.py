"""A SparkSession configured for the trip jobs.

Settings that matter at scale: adaptive query execution (coalesces small shuffle partitions,
splits skewed ones at runtime), UTC session time (request and log times are UTC instants; trip
times are zone-free wall-clock values and are not shifted), and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tripwise", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
