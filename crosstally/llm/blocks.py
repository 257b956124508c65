"""Deal documents into blocks of bounded size that tasks can hold in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a null id in pandas, which would turn a column with nulls into inexact floats.
NO_ID = (1 << 63) - 1
# Text bytes of a block. A task holds one block and a few arrays of its size.
BLOCK_BYTES = 8 << 20


def filled(name: str) -> F.Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def unfilled(name: str) -> F.Column:
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def row_key() -> F.Column:
    """What a filter knows a document by: its ``doc_id`` or, without one, a hash of its text that comes after all usual ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61)))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, *carried: F.Column) -> tuple[DataFrame, int]:
    """The documents' ``doc_id`` and ``text`` with an int column ``block``, and the text bytes.

    Columns ``carried`` along come between ``text`` and ``block``.

    A row's block follows from its content alone, so later passes over the
    documents meet the same blocks again, also after a lost executor. A null
    text becomes empty and a null id ``NO_ID``. A text longer than a block still has one block.
    """
    total = text_bytes(docs)
    blocks = max(1, -(-total // block_bytes))
    rows = docs.select(filled("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *carried)
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")), total


def pack_hashes(keys: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as differences, highest bytes first: those are mostly zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).astype(">u8").view("u1").reshape(-1, 8).T.tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(8, -1).T).view(">u8").ravel().cumsum(dtype="u8")
