"""Tables whose changes become visible all at once, and whose earlier versions stay readable.

Such a table is a folder of data files that never change and a log that says which of
them make up each version. A change first writes new files, then adds one
small file to the log; renaming that file into place is what publishes the
change. A stop before that leaves the version before it, and what was written so
far is never read. Readers hold on to the files of the version they began with.

A table has one writer at a time. Files that no recent version uses stay until
someone removes them; ``unused_folders`` lists them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.sinks import tables as sink

LOG = "version long, label string, folder string, rows long, files long, live boolean"
ROWS_PER_FILE = 1_000_000


class VersionedTable:
    """A table under ``path`` with the columns of ``schema``, in folders by the column ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition

    def log(self) -> DataFrame:
        """One row for each folder that a version added or retired, and one without a folder for each version."""
        try:
            # The log is short: one task reads it without a shuffle.
            return self.spark.read.schema(LOG).parquet(f"{self.path}/log").coalesce(1)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def version(self) -> int:
        """The number of the last version; 0 for a table that does not exist yet."""
        return self.log().agg(F.max("version")).first()[0] or 0

    def has(self, label: str) -> bool:
        """Whether some version carries this label."""
        return not self.log().where(F.col("label") == label).isEmpty()

    def folders(self, version: int | None = None) -> DataFrame:
        """The folders that make up a version, with their ``rows`` and ``files``."""
        log = self.log().where("folder is not null")
        if version is not None:
            log = log.where(F.col("version") <= version)
        last = log.groupBy("folder").agg(F.max_by(F.struct("live", "rows", "files"), "version").alias("last"))
        return last.where("last.live").select("folder", "last.rows", "last.files")

    def unused_folders(self, since: int) -> DataFrame:
        """Folders under ``data`` that no version from ``since`` on reads."""
        retired = self.log().where("folder is not null").groupBy("folder").agg(F.max_by("live", "version").alias("live"), F.max("version").alias("version"))
        return retired.where(~F.col("live") & (F.col("version") <= since)).select("folder")

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the last one."""
        return self._read([r.folder for r in self.folders(version).collect()])

    def read_partitions(self, values: DataFrame) -> DataFrame:
        """The last version's rows whose partition value occurs in ``values``; no other folder is opened."""
        return sink.in_partitions(self.read(), self.partition, values)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Add rows; nothing happens if a version already carries the ``label``."""
        if label is None or not self.has(label):
            self._publish(self._write(rows), lambda folder: False, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace all rows."""
        self._publish(self._write(rows), lambda folder: True, label)

    def replace_partitions(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the partitions that ``rows`` has values for, all at once; the others stay."""
        written = self._write(rows)
        values = {folder.partition("/")[2] for folder, _, _ in written}
        self._publish(written, lambda folder: folder.partition("/")[2] in values, label)

    def merge_files(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite the partitions with more files than one and one more per ``rows_per_file`` rows.

        Only the log decides which those are. The table stays readable, and a stop leaves it as it was.
        """
        value = F.substring_index("folder", "/", -1) if self.partition else F.lit("")
        live = self.folders().withColumn("value", value)
        room = 1 + F.floor(F.sum("rows") / rows_per_file)
        crowded = live.groupBy("value").agg(room.alias("room"), F.sum("files").alias("files")).where("files > room")
        merged = {r.folder: r.room for r in live.join(crowded.select("value", "room"), "value").collect()}
        if merged:
            rows = self._read(list(merged))
            if self.partition:
                rooms = {r.value: r.room for r in crowded.where("room > 1").collect()}
                most = F.lit(1)
                for text, room in rooms.items():
                    most = F.when(F.col(self.partition) == F.lit(text.partition("=")[2]).cast(self.schema[self.partition].dataType), room).otherwise(most)
                # By range, neighbouring small files share a task and full ones do not, however large the table is.
                files = crowded.agg(F.sum("room")).first()[0]
                dealt = rows.repartitionByRange(files, self.partition, F.pmod(F.xxhash64(*rows.columns), most))
            else:
                dealt = rows.repartition(max(merged.values()))
            self._publish(self._write(dealt, dealt=True), lambda folder: folder in merged, None)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return sink.empty(self.spark, self.schema)
        data = f"{self.path}/data"
        stored = self.spark.read.schema(self.schema).option("basePath", data).parquet(*(f"{data}/{f}" for f in folders))
        return stored.select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, dealt: bool = False) -> list[tuple[str, int, int]]:
        """Write rows to a new part; returns its folders with their numbers of rows and files."""
        part = f"crosstally_part=p{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames())
        if self.partition and not dealt:
            rows = rows.hint("rebalance", self.partition)
        writer = rows.write.partitionBy(self.partition) if self.partition else rows.write
        writer.parquet(f"{self.path}/data/{part}")
        file = F.col("_metadata.file_path")
        stored = self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{part}")
        sizes = stored.groupBy(file.alias("file")).count().groupBy(F.regexp_extract("file", f"({part}.*)/[^/]*$", 1).alias("folder"))
        return [(unquote(r.folder), r.rows, r.files) for r in sizes.agg(F.sum("count").alias("rows"), F.count("*").alias("files")).collect()]

    def _publish(self, written: list[tuple[str, int, int]], retires, label: str | None) -> None:
        last = self.log().groupBy("folder").agg(F.max("version").alias("version"), F.max_by("live", "version").alias("live")).collect()
        number = max((r.version for r in last), default=0) + 1
        changes = [(number, label, None, None, None, None)]
        changes += [(number, label, r.folder, None, None, False) for r in last if r.live and retires(r.folder)]
        changes += [(number, label, *folder, True) for folder in written]
        self.spark.createDataFrame(changes, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
