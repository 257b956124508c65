"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosstally.llm.blocks import filled, unfilled
from crosstally.session import materialize, run_folder

CAPACITY = 2048
END = 0
# Pieces packed together by one task.
GROUP = 16_384
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(source: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of byte strings and of special tokens in a tokenizer's JSON text.

    The file writes bytes that print as themselves, and the others, in order,
    as the characters from 256 on.
    """
    spec = json.loads(source)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    return {bytes(octet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with ``END``, and cut those over ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` per piece. All pieces of a cut document but the first are full.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = read_vocabulary(source)
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # its patterns fail on very long runs of white space
                return Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids

        for batch in rows:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                out += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if out:
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _largest(mask: int, most: int) -> int:
    """The largest set bit of ``mask`` up to ``most``, or 0."""
    return max(0, (mask & ((2 << most) - 1)).bit_length() - 1)


class _Shelf:
    """Pieces of underfull bins by length, with a bit mask of the lengths there are."""

    def __init__(self, size: int):
        self.rows: list[set[int]] = [set() for _ in range(size + 1)]
        self.mask = 0

    def put(self, piece: int, length: int) -> None:
        self.rows[length].add(piece)
        self.mask |= 1 << length

    def take(self, piece: int, length: int) -> None:
        self.rows[length].discard(piece)
        if not self.rows[length]:
            self.mask &= ~(1 << length)


def deal(lengths: list[int], capacity: int = CAPACITY) -> list[int]:
    """The bin of each piece if pieces are dealt in order, each into the last bin or, where they don't fit, a new one."""
    home, last, free = [], -1, 0
    for need in lengths:
        if need > free:
            last, free = last + 1, capacity
        free -= need
        home.append(last)
    return home


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> list[int]:
    """The bin of each piece if the longest go first, each into the fullest bin that has room."""
    home, bins = [0] * len(lengths), 0
    spaces: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[piece]
        fits = mask >> need
        if fits:
            space = need + (fits & -fits).bit_length() - 1
            home[piece] = spaces[space].pop()
            if not spaces[space]:
                mask ^= 1 << space
        else:
            home[piece], space, bins = bins, capacity, bins + 1
        if space > need:
            spaces[space - need].append(home[piece])
            mask |= 1 << (space - need)
    return home


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[int]:
    """The bin of each piece, by local search from a plain deal.

    Where that leaves more bins than the lengths need, as with many long pieces, the
    search also starts from best fit, and the fewer bins win.
    """
    found = search(lengths, deal(lengths, capacity), capacity)
    if len(set(found)) * capacity >= sum(lengths) + capacity:
        found = min(found, search(lengths, best_fit(lengths, capacity), capacity), key=lambda home: len(set(home)))
    return found


def search(lengths: list[int], home: list[int], capacity: int = CAPACITY) -> list[int]:
    """Better bins than those in ``home``.

    The search takes underfull bins from the fullest on. It fills a bin's gap
    from the other underfull bins by moving a piece in, by exchanging one piece
    for a longer one, or one for two. Each step moves length into a fuller bin, so the
    sum of squared fills grows, until bins run empty or no step is left. It
    ends early when the free space left is less than a bin.
    """
    home = list(home)
    bins: list[set[int]] = [set() for _ in range(max(home, default=-1) + 1)]
    free = [capacity] * len(bins)
    for piece, b in enumerate(home):
        bins[b].add(piece)
        free[b] -= lengths[piece]

    def improve() -> bool:
        shelf, moved = _Shelf(capacity), False
        under = sorted((b for b in range(len(bins)) if bins[b] and free[b]), key=free.__getitem__)
        if sum(free[b] for b in under) < capacity:
            return False
        for b in under:
            for p in bins[b]:
                shelf.put(p, lengths[p])

        def shift(piece: int, to: int) -> None:
            old = home[piece]
            bins[old].discard(piece)
            free[old] += lengths[piece]
            bins[to].add(piece)
            free[to] -= lengths[piece]
            home[piece] = to

        def find(gap: int, given: int, b: int, without: int | None = None) -> int | None:
            """A piece of at most ``gap`` that leaves a bin less full than ``b`` becomes."""
            length = _largest(shelf.mask, gap)
            if length <= given:
                return None
            return next((p for p in shelf.rows[length] if p != without and free[home[p]] + length - given > free[b]), None)

        def step(b: int) -> bool:
            new = find(free[b], 0, b)
            if new is not None:
                shelf.take(new, lengths[new])
                shift(new, b)
                return True
            for old in sorted(bins[b], key=lengths.__getitem__):
                gap = free[b] + lengths[old]
                new = find(gap, lengths[old], b)
                if new is not None:
                    other = home[new]
                    shelf.take(new, lengths[new])
                    shift(old, other)
                    shift(new, b)
                    shelf.put(old, lengths[old])
                    return True
                rest = shelf.mask & ((1 << gap) - 1)
                while rest:
                    long = rest.bit_length() - 1
                    if 2 * long < gap - free[b]:
                        break
                    rest ^= 1 << long
                    one = next(iter(shelf.rows[long]))
                    two = find(gap - long, max(0, lengths[old] - long), b, one)
                    if two is not None and free[home[one]] + long > free[b]:
                        other = home[one]
                        if free[other] + long < lengths[old]:
                            continue
                        for new in (one, two):
                            shelf.take(new, lengths[new])
                            shift(new, b)
                        shift(old, other)
                        shelf.put(old, lengths[old])
                        return True
            return False

        for b in under:
            for p in bins[b]:
                shelf.take(p, lengths[p])
            while bins[b] and free[b] and step(b):
                moved = True
        return moved

    before = None
    while (left := sum(map(bool, bins))) != before and improve():
        before = left
    return home


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE vocabulary; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Returns the
    columns of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's
    place. A null or empty text is packed as its end token alone. Repeated rows
    are packed each. Other columns are not read.

    Pieces are dealt by hash into groups of about ``GROUP`` and packed there, so each
    group may leave one sequence underfull.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(token_pieces(docs, tokenizer, capacity), f"{run_folder(docs.sparkSession, 'packing')}/pieces")
    groups = max(1, -(-pieces.where(F.col("length") < capacity).count() // GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        rows["sequence_id"] = np.array(pack(rows.length.tolist(), capacity), "i8") * groups + rows.group
        rows["offset"] = rows.groupby("sequence_id").length.cumsum() - rows.length
        return rows.drop(columns="group")

    part = pieces.where(F.col("length") < capacity).withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))).withColumn("doc_id", filled("doc_id"))
    packed = part.groupBy("group").applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumn("doc_id", unfilled("doc_id"))
    full = pieces.where(F.col("length") == capacity)
    return packed.unionByName(full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
