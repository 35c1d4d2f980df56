"""A SparkSession configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "quarterdeck", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution, UTC time and the given settings.

    On a cluster, set ``spark.checkpoint.dir`` to a shared folder: jobs that write keep
    their tables and checkpoints there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
