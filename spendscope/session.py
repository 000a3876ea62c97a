"""Session helpers: building a session and locating the shared output folder.

Jobs that persist tables (the cleaned ledger, the catalog, the matched table,
the streaming rollup) write them under the folder named by the session setting
``spark.checkpoint.dir``, which on a cluster is shared storage every executor can
reach. Each run writes into a fresh sub-folder, so nothing already there is
overwritten or removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "spendscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it is
    unset on a local master, a private folder is created and registered; on a
    cluster an unset value is an error, because a machine-local folder would not be
    visible to other executors.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write tables")
    value = tempfile.mkdtemp(prefix="spendscope-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one table of one run."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back, cutting the lineage.

    The write fails if the path exists, so an earlier result is never replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Persist an intermediate table in the shared folder and continue from the copy."""
    return write_and_reload(df, new_output_dir(df.sparkSession, name))
