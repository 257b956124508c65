"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sources.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Missing columns become typed NULLs; extra columns are dropped, so the
    scan reads only what the schema names.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table from ``data_dir``, cast to its declared schema; a missing column is an error."""
    table = spark.read.parquet(table_path(data_dir, name))
    missing = sorted(set(TABLES[name].fieldNames()) - set(table.columns))
    if missing:
        raise ValueError(f"{table_path(data_dir, name)} lacks the columns {', '.join(missing)}")
    return conform(table, TABLES[name])


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
