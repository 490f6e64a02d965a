"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# skew-join splitting, broadcast of small join sides measured at run time),
# microsecond Parquet timestamps instead of legacy INT96, UTC session time,
# and streaming state kept in RocksDB (off the JVM heap, so large keyed state
# does not pressure executor memory).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "linesmith",
                  extra_conf: dict[str, str] | None = None, ui: bool = False) -> SparkSession:
    """Create or reuse a session with the recommended settings applied.

    The Spark web UI stays off unless ``ui`` is set: batch jobs here report
    their figures through their return values and logs.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and stream state.

    It is the folder the session names in ``spark.checkpoint.dir``; when the
    session names none, the checkpoint folder of the Spark context.  A local
    session may do without both: it uses a ``_linesmith`` folder inside its
    SQL warehouse.  On a cluster that is an error, as the executors may not
    see that folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_linesmith"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
