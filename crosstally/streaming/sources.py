"""Streaming reads of the input feeds and the upsert sink the stream jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosstally.sinks import tables as sink
from crosstally.sources.schemas import TABLES
from crosstally.sources.tables import conform


def stream_table(spark: SparkSession, folder: str, name: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream of the Parquet files landing in ``folder``.

    The feed is ``<name>.parquet`` and every ``<name>-*.parquet``, each a file or a
    folder of part files; ``files`` is a glob of file names to pick up instead.
    New matching files become new micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files:
        reader = reader.option("pathGlobFilter", files)
    else:
        folder = f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), TABLES[name])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def group_key(keys: list[str]) -> F.Column:
    """One exact, NULL-aware text key for a group of columns, timestamps to the microsecond."""
    return F.to_json(F.struct(*keys), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition: str) -> None:
    """Replace the rows of ``path`` whose keys appear in ``updates``; add new keys.

    Only partitions (by ``partition``) that ``updates`` touches are read and
    rewritten, with dynamic partition overwrite. The merged rows are staged
    in a checkpoint because a table cannot be read and overwritten in one job.
    A replayed micro-batch carries the same totals, so replaying it is harmless.
    """
    if sink.existing_schema(spark, path) is None:
        sink.replace_table(updates, path, [partition])
        return
    current = spark.read.parquet(path).select(*updates.columns)
    fresh = updates.withColumn("_k", group_key(keys))
    kept = (sink.in_partitions(current, partition, updates).withColumn("_k", group_key(keys))
            .join(fresh.select("_k"), "_k", "left_anti"))
    merged = kept.unionByName(fresh).drop("_k").select(*updates.columns).checkpoint(eager=True)
    sink.replace_partitions(spark, merged, path, [partition])


def bucket(keys: list[str], buckets: int = 64) -> F.Column:
    """A stable hash bucket for tables without a natural date partition."""
    return F.pmod(F.xxhash64(group_key(keys)), F.lit(buckets)).cast("int")
