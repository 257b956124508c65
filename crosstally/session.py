"""Session settings and the shared working folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: one explicit time zone so dates never shift,
# adaptive execution for join choice, skew splitting and partition coalescing.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # MIN/MAX/COUNT over plain columns (the default run dates) come from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    # Stream state (hit report groups, CRM day counts) can outgrow memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "crosstally",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at
    storage every executor can reach. Without that setting a cluster uses a folder
    in its warehouse, and a local session a fresh temporary folder, so tests run anywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if _is_local(spark):
            root = tempfile.mkdtemp(prefix="crosstally-")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/crosstally-work"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the workspace for one run of one job."""
    return f"{workspace(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and read it back with a fresh plan.

    Iterative jobs use this between rounds: unlike a checkpoint, the read
    carries no trace of the plan that produced it, so plans stay the same
    size however many rounds run, and a lost executor only redoes a round.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote in this run and no longer needs, on whatever file system it is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
