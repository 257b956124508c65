"""Daily series: complete calendars, zero-filled counts and day-over-day joins.

Calendars are generated from one-row min/max aggregates and exploded per
key, never cross-joined. Day-over-day comparisons join a series with a copy
shifted by one day, so no window runs over a whole table in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def span(df: DataFrame, column: str = "date") -> DataFrame:
    """One row: the first and last date of ``column``."""
    return df.agg(F.min(column).alias("first"), F.max(column).alias("last"))


def with_span(keys: DataFrame, day_span: DataFrame) -> DataFrame:
    """Attach a one-row frame (such as a span) to every row through a constant equi-join key."""
    return (keys.withColumn("_k", F.lit(1))
            .join(day_span.withColumn("_k", F.lit(1)), "_k").drop("_k"))


def calendar_grid(keys: DataFrame, day_span: DataFrame, column: str = "date") -> DataFrame:
    """Every key row repeated for each calendar day of the span."""
    return (with_span(keys, day_span).where(F.col("first").isNotNull())
            .withColumn(column, F.explode(F.sequence("first", "last")))
            .drop("first", "last"))


def calendar(day_span: DataFrame, column: str = "date") -> DataFrame:
    """All calendar days of the span, one per row."""
    return day_span.select(F.explode(F.sequence("first", "last")).alias(column))


def zero_filled(counts: DataFrame, grid: DataFrame, keys: list[str], value: str = "rows") -> DataFrame:
    """``counts`` on every grid row, 0 where the grid day has no count."""
    return (grid.join(counts, keys, "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long")))


def with_previous(series: DataFrame, keys: list[str], value: str = "rows",
                  previous: str = "previous_rows") -> DataFrame:
    """Add the value of the day before (0 when that day is not in the series)."""
    shifted = series.select(*keys, F.date_add("date", 1).alias("date"), F.col(value).alias(previous))
    return (series.join(shifted, keys + ["date"], "left")
            .withColumn(previous, F.coalesce(F.col(previous), F.lit(0)).cast("long")))
