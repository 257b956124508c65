"""Write job results to Parquet tables.

Three ways to write, as the jobs need them:

* ``replace_table``: the whole table is rebuilt (statistics).
* ``append_rows``: rows are added to an existing table after a schema check.
* ``replace_partitions``: only the date partitions present in the batch are
  replaced (dynamic partition overwrite), so a rerun or a restart leaves one
  copy of each day and an empty batch clears nothing.

A table is a folder of Parquet files, given by its path, or a table of the
session's catalog, given as ``TableName("database.table")``.

Plain Parquet has no transactions: a replace that dies half way leaves a
partial table, and the rerun repairs it. Tables that need atomic commits
belong in a table format with a transaction log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sources.tables import conform


class TableName(str):
    """The name of a catalog table, where a folder's path could be given."""


class SchemaMismatch(ValueError):
    """The rows to write do not fit the schema of the existing table."""


def existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the table at ``path``, or None if there is no such folder or no file in it."""
    if isinstance(path, TableName):
        return spark.table(path).schema if spark.catalog.tableExists(path) else None
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _fields(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def check_schema(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Raise unless ``df`` has exactly the columns and types of the table."""
    current = existing_schema(spark, path)
    if current is None:
        return
    if _fields(current) != _fields(df.schema):
        raise SchemaMismatch(f"rows for {path} have {df.schema.simpleString()}, "
                             f"table has {current.simpleString()}")


def _writer(df: DataFrame, partition_by: list[str] | None):
    """A writer that gathers each partition's rows in files of a good size.

    Adaptive execution splits a partition value with many rows over several
    tasks and writes one with few rows as a single file.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def _save(writer, path: str) -> None:
    if isinstance(path, TableName):
        writer.saveAsTable(path, format="parquet")
    else:
        writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    _save(_writer(df, partition_by).mode("overwrite"), path)


def append_rows(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> None:
    check_schema(spark, path, df)
    _save(_writer(df, partition_by).mode("append"), path)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    check_schema(spark, path, df)
    if not isinstance(path, TableName) or existing_schema(spark, path) is None:
        _save(_writer(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic"), path)
        return
    # Inserts into a catalog table take the overwrite mode from the session alone.
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.hint("rebalance", *partition_by).select(*spark.table(path).columns).write.insertInto(path, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def clear_partition(spark: SparkSession, path: str, values: dict[str, str]) -> None:
    """Empty one partition, given by the values of all partition columns, if it holds rows."""
    if existing_schema(spark, path) is None:
        return
    stored = spark.table(path) if isinstance(path, TableName) else spark.read.parquet(path)
    for column, value in values.items():
        stored = stored.where(F.col(column) == value)
    if stored.isEmpty():
        return
    if isinstance(path, TableName):
        spark.sql(f"ALTER TABLE {path} DROP PARTITION ({', '.join(f'{c} = {v!r}' for c, v in values.items())})")
    else:
        folder = "/".join([path, *(f"{c}={v}" for c, v in values.items())])
        empty(spark, stored.drop(*values).schema).write.mode("overwrite").parquet(folder)


def in_partitions(table: DataFrame, column: str, updates: DataFrame) -> DataFrame:
    """The rows of a stored table in the partitions, by ``column``, that ``updates`` has rows for.

    Partition values (days or buckets) are few, and as literals they keep the scan
    from opening any other partition.
    """
    values = [r[0] for r in updates.select(column).distinct().collect()]
    touched = F.col(column).isin([v for v in values if v is not None])
    return table.where(touched | F.col(column).isNull() if None in values else touched)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written table read back in its declared column order."""
    stored = spark.table(path) if isinstance(path, TableName) else spark.read.schema(schema).parquet(path)
    return conform(stored, schema)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
