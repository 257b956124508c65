"""Raw hits kept in a table by day, from many small deliveries in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.expressions import compact_date
from crosstally.sinks.versions import VersionedTable
from crosstally.sources.schemas import HITS
from crosstally.streaming.sources import run_to_end

ARCHIVE = T.StructType([*HITS.fields, T.StructField("day", T.DateType())])
MERGE_EVERY = 20


def archive_table(spark, path: str) -> VersionedTable:
    """Hits with all their columns in folders by ``day``, which is null where the date text is no calendar date."""
    return VersionedTable(spark, path, ARCHIVE, "day")


def archive_hits(stream: DataFrame, archive: VersionedTable, checkpoint: str, merge_every: int = MERGE_EVERY) -> None:
    """Store every delivery of the hit stream, and merge small files after every few and at the end.

    A delivery is labelled with its number, so one that comes again after a stop adds nothing.
    """
    def store(batch: DataFrame, number: int) -> None:
        archive.append(batch.withColumn("day", compact_date("date")), label=f"delivery {number}")
        if number % merge_every == merge_every - 1:
            archive.merge_files()

    run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    archive.merge_files()


def archived_days(archive: VersionedTable) -> DataFrame:
    """Per day, the stored hits, when the last one was received, and the number of data files."""
    files = (archive.folders().groupBy(F.try_to_date(F.substring_index("folder", "=", -1), "yyyy-MM-dd").alias("day"))
             .agg(F.sum("files").alias("files")))
    hits = archive.read().groupBy("day").agg(F.count(F.lit(1)).alias("hits"), F.max("received_at").alias("last_received"))
    return (hits.join(files, hits["day"].eqNullSafe(files["day"]))
            .select(hits["day"].alias("date"), "hits", "last_received", "files"))
