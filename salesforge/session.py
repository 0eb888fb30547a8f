"""Session helpers: building a session and locating shared storage.

Jobs that cut lineage or write tables need a folder every executor can see.
On a cluster that folder is named by ``spark.checkpoint.dir``; these helpers
read it from the session and only fall back to the session's warehouse
folder when nothing names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salesforge") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes when the caller names none."""
    named = spark.conf.get("salesforge.output.dir", None)
    if named:
        return named.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/salesforge-output"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
