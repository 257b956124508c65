"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crosstally.llm.blocks import row_key
from crosstally.llm.components import join_roots
from crosstally.operators.graph import components
from crosstally.session import materialize, run_folder

SEED = 42
HALF_BITS = 32
# Fingerprints in a tile, and rows of a tile compared at a time.
TILE = 16_384
ROWS = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``fp``, the fingerprint as a signed long, for every row."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.array(found, "u8").view("i8"))], ["doc_id", "digest", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest")).mapInArrow(batches, "doc_id long, digest long, fp long")


def _links(a: np.ndarray, b: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, as pairs of ids, of the links between the fingerprints ``a`` and ``b``.

    ``ids`` has those of ``a``, then those of ``b``.
    """
    root = np.arange(len(ids))
    for at in range(0, len(a), ROWS):
        near = np.bitwise_count(a[at:at + ROWS, None] ^ b) <= max_distance
        if near.any():
            i, j = near.nonzero()
            join_roots(root, i + at, j + len(a))
    moved = (root != np.arange(len(ids))).nonzero()[0]
    return ids[moved], ids[root[moved]]


def _linked(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join up all fingerprints at most ``max_distance`` bits apart.

    ``fps`` has distinct fingerprints ``fp``, each with an ``id``. Those with
    equal population counts in both halves make a cell, and a cell is cut into
    tiles. Fingerprints within the radius lie in cells whose counts differ by no
    more than it in sum, so only those tiles meet.
    """
    spark = fps.sparkSession
    halves = fps.select("id", "fp", F.bit_count(F.shiftrightunsigned("fp", HALF_BITS)).alias("high"),
                        F.bit_count(F.col("fp").bitwiseAND(F.lit((1 << HALF_BITS) - 1))).alias("low"))
    # At most 33 x 33 cells, whatever the number of documents.
    cells = {(r.high, r.low): -(-r["count"] // TILE) for r in halves.groupBy("high", "low").count().collect()}
    if not cells:
        return spark.createDataFrame([], "a long, b long")
    sizes = spark.createDataFrame([(*c, n) for c, n in cells.items()], "high int, low int, tiles int")
    near = [(*c, *d, cells[d]) for c in cells for d in cells if c <= d and abs(c[0] - d[0]) + abs(c[1] - d[1]) <= max_distance]
    cell_pairs = spark.createDataFrame(near, "high int, low int, high2 int, low2 int, tiles2 int")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame({"high": [first.high], "low": [first.low], "tile": [first.tile],
                             "fps": [rows.fp.to_numpy("i8").tobytes()], "ids": [rows.id.to_numpy("i8").tobytes()]})

    tiles = (halves.join(F.broadcast(sizes), ["high", "low"])
             .withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
             .select("id", "fp", "high", "low", "tile").groupBy("high", "low", "tile")
             .applyInPandas(pack, "high int, low int, tile int, fps binary, ids binary"))
    tiles = materialize(tiles, f"{run_folder(spark, 'tiles')}/tiles")
    others = tiles.select(*(F.col(c).alias(f"{c}2") for c in tiles.columns))
    pairs = (tiles.join(F.broadcast(cell_pairs), ["high", "low"])
             .withColumn("tile2", F.explode(F.sequence(F.lit(0), F.col("tiles2") - 1)))
             .where("high <> high2 or low <> low2 or tile <= tile2")
             .join(others, ["high2", "low2", "tile2"]).select("fps", "ids", "fps2", "ids2"))

    def compare(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for r in batch.itertuples():
                ids = np.frombuffer(r.ids + r.ids2, "i8")
                a, b = _links(np.frombuffer(r.fps, "u8"), np.frombuffer(r.fps2, "u8"), ids, max_distance)
                yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The columns of ``fingerprints`` with ``part``, a fingerprint that stands for all that are linked to it, and ``component_id``."""
    folder = run_folder(docs.sparkSession, "fingerprints")
    found = materialize(fingerprints(docs, shingle_words), f"{folder}/all")
    fps = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("least")).where("least is not null"), f"{folder}/distinct")
    parts = components(_linked(fps.select("fp", F.col("fp").alias("id")), max_distance)).select(F.col("node").alias("fp"), F.col("component_id").alias("part"))
    named = fps.join(parts, "fp", "left").withColumn("part", F.coalesce("part", "fp"))
    ids = named.groupBy("part").agg(F.min("least").alias("component_id"))
    return found.join(named.join(ids, "part").select("fp", "part", "component_id"), "fp", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable, for every row of ``docs``; other columns are
    not read. Texts are split at ASCII white space and lower-cased in ASCII. A
    null or empty text has fingerprint 0, and such rows link like any other.
    Rows with a null ``doc_id`` link others to nothing, but get the component of
    their fingerprint, or null if no row with an id is linked to it. Repeated rows
    stay.

    Equal fingerprints count as one in the comparison, so copies cost nothing.
    """
    found = _grouped(docs, shingle_words, max_distance)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest ``doc_id`` stays.

    Of repeated rows of that document one stays. Different texts that share a ``doc_id`` are judged each. Rows without one
    stay if no other row of their group has one, and then one of them does. All columns are returned.
    """
    keyed = docs.withColumns({"_key": row_key(), "_digest": F.xxhash64("text")})
    found = _grouped(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, max_distance)
    first = found.groupBy("part").agg(F.min(F.struct(F.col("doc_id").alias("_key"), F.col("digest").alias("_digest"))).alias("first")).select("first.*")
    same = ["_key", "_digest"]
    return keyed.join(first, same, "left_semi").dropDuplicates(same).select(*docs.columns)
