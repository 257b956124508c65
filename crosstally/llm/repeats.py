"""Remove byte strings that already occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crosstally.llm.blocks import BLOCK_BYTES, NO_ID, in_blocks, pack_hashes, unfilled, unpack_hashes
from crosstally.llm.suffixes import common_prefixes, suffix_array

# Bytes of a repeated string, and of the grams that bring equal strings together.
MATCH = 50
GRAM = 20
BEFORE = MATCH - GRAM
SPAN = BEFORE + MATCH
SLICE = 1 << 20
# Text bytes for each bucket of gram hashes, and bytes whose suffixes are sorted at a time.
BUCKET_BYTES = 16 << 20
SORTED_BYTES = 2 << 20

RULES = "bucket int, block int, kind int, a binary, b binary, c binary, d binary, e binary"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(octets: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams with the least hash in any ``MATCH`` bytes of a document.

    Two equal strings of ``MATCH`` bytes have the same such grams at the same places.
    """
    padded = np.append(octets, np.zeros(MATCH + 16, "u1"))
    places, hashes = [np.zeros(0, "i8")], [np.zeros(0, "u8")]
    for at in range(0, len(octets), SLICE):
        size = min(SLICE, len(octets) - at)
        grams = size + BEFORE
        words = np.ndarray(grams + GRAM - 8, "<u8", padded, at, (1,))
        mixed = (words[:grams] * np.uint64(0x9E3779B97F4A7C15) + words[8:grams + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + words[GRAM - 8:] * np.uint64(0x165667B19E3779F9))
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        rank = mixed.astype("u4") | np.uint32(1)
        least = _sliding(rank, BEFORE + 1, np.minimum)
        least[room[at:at + size] < MATCH] = 0
        edge = np.zeros(BEFORE, "u4")
        chosen = (_sliding(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == rank).nonzero()[0]
        places.append(chosen + at)
        hashes.append(mixed[chosen])
    places, kept = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[kept]


class Block:
    """The documents of a block as one byte array, by ascending id, with their anchors."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
        self.ids = self.rows.doc_id.to_numpy()
        texts = [t.encode() for t in self.rows.text]
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = np.append(0, self.ends[:-1])
        self.octets = np.frombuffer(b"".join(texts), "u1")

    def find(self) -> None:
        room = np.repeat(self.ends.astype("i4"), self.ends - self.starts)
        room -= np.arange(len(room), dtype="i4")
        self.at, hashes = anchors(self.octets, room)
        self.doc = np.searchsorted(self.ends, self.at, "right")
        self.keys, self.key = np.unique(hashes, return_inverse=True)

    def cuts(self, buckets: int) -> np.ndarray:
        """Where each bucket's share of the sorted keys begins; buckets are ranges of hashes."""
        return np.searchsorted((self.keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24), np.arange(buckets + 1))


def _row(bucket: int, block: int, kind: int, *parts: np.ndarray | bytes) -> tuple:
    return (bucket, block, kind, *(p if isinstance(p, bytes) else p.tobytes() for p in parts), *[b""] * (5 - len(parts)))


def _joined(parts: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "block", "kind", "a", "b", "c", "d", "e"])


def _mixed(spans: np.ndarray) -> np.ndarray:
    """A hash of each row; rows have a multiple of eight bytes."""
    mixed = np.zeros(len(spans), "u8")
    for word in np.ascontiguousarray(spans).view("<u8").T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _comparable(spans: np.ndarray) -> np.ndarray:
    """Which of different ``spans`` may share ``MATCH`` bytes around their gram with another.

    Such bytes begin 0 to 30 before the gram, so they hold the gram with the 20
    bytes after it, the 20 before it, or 10 on either side.
    """
    kept = np.zeros(len(spans), bool)
    for at in (BEFORE - 20, BEFORE - 10, BEFORE):
        _, where, count = np.unique(_mixed(spans[:, at:at + GRAM + 20]), return_inverse=True, return_counts=True)
        kept |= count[where] > 1
    return kept


def _content_order(spans: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``spans`` ordered by content and document; for each the smallest document of its content, and whether the content is new."""
    words, mixed = np.ascontiguousarray(spans).view("<u8"), _mixed(spans)
    order = np.lexsort((docs, mixed))
    new = np.append(True, (mixed[order[1:]] != mixed[order[:-1]]) | (words[order[1:]] != words[order[:-1]]).any(1))
    least = docs[order[new.nonzero()[0]]][new.cumsum() - 1]
    return order, least, new


def _search(spans: np.ndarray, lead: np.ndarray, size: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of bytes in ``spans`` covered by strings that a smaller document has too.

    Span k is the ``size[k]`` bytes from ``lead[k]`` on in its row. Returns the span and the
    first and last byte + 1 of each run, counted from the span's start.
    """
    column = np.arange(SPAN)
    inside = (column >= lead[:, None]) & (column < (lead + size)[:, None])
    # After each span a 1 divides it from the next; the text ends with a 0.
    where = np.cumsum(size + 1) - (size + 1)
    text = np.ones(int((size + 1).sum()) + 1, "u2")
    text[-1] = 0
    room = np.repeat(where + size, size + 1) - np.arange(len(text) - 1)
    octets = np.zeros(len(text), "u1")
    octets[:-1][room > 0] = spans[inside]
    text[:-1][room > 0] = spans[inside] + np.uint16(2)
    room = np.append(room, 0)
    order = suffix_array(text)
    shared = common_prefixes(octets, room, where, order, MATCH, SPAN)
    new = shared[order] < MATCH
    new[0] = True
    owner = np.append(np.repeat(np.arange(len(size)), size + 1), len(size))
    held = np.append(docs, NO_ID)[owner[order]]
    least = np.minimum.reduceat(held, new.nonzero()[0])[new.cumsum() - 1]
    covered = np.zeros(len(text) + 1, bool)
    covered[order] = (held > least) & (room[order] >= MATCH)
    turns = np.diff(np.append(False, covered).astype("i1"))
    first, last = (turns == 1).nonzero()[0], (turns == -1).nonzero()[0]
    span = owner[first]
    return span, first - where[span], last - 1 + MATCH - where[span]


def _covered(parts: DataFrame, total: int) -> DataFrame:
    """For each block of ``parts`` the runs of bytes that a smaller document has too.

    1. Every block of documents hashes its anchor grams, and buckets of hashes
       tell it which of them other documents have.
    2. The bytes around those anchors, in which any repeated string must lie, go
       to the bucket of their anchor. Spans with the same content go there once
       from each block; the larger documents' copies are covered at once.
    3. Each bucket sorts the suffixes of its different spans and finds common
       prefixes of 50 bytes.
    """
    buckets = max(1, -(-total // BUCKET_BYTES))
    by_block = parts.groupBy("block")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        block.find()
        ids = block.ids[block.doc]
        low, high = np.full(len(block.keys), NO_ID), np.full(len(block.keys), np.iinfo("i8").min)
        np.minimum.at(low, block.key, ids)
        np.maximum.at(high, block.key, ids)
        cuts = block.cuts(buckets)
        return _frame([_row(k, rows.block.iloc[0], 0, pack_hashes(block.keys[a:b]), low[a:b] < high[a:b])
                       for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys, shared = np.concatenate([unpack_hashes(a) for a in rows.a]), _joined(rows.b, "?").copy()
        order = np.argsort(keys)
        twice = keys[order[1:]] == keys[order[:-1]]
        shared[order[1:][twice]] = shared[order[:-1][twice]] = True
        cuts = np.cumsum([0, *(len(b) for b in rows.b)])
        return _frame([_row(r.bucket, r.block, 0, shared[a:b]) for r, a, b in zip(rows.itertuples(), cuts, cuts[1:])])

    def cut_out(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(answers):
            return _frame([])
        block = Block(rows)
        block.find()
        shared = _joined(answers.sort_values("bucket").a, "?")[block.key]
        at, doc, key = block.at[shared], block.doc[shared], block.key[shared]
        lead = np.maximum(0, BEFORE - (at - block.starts[doc])).astype("u1")
        size = (np.minimum(SPAN, block.ends[doc] - at + BEFORE) - lead).astype("u1")
        padded = np.concatenate([np.zeros(BEFORE, "u1"), block.octets, np.zeros(MATCH, "u1")])
        spans = np.lib.stride_tricks.sliding_window_view(padded, SPAN)[at]
        part = (size < SPAN).nonzero()[0]
        column = np.arange(SPAN)
        spans[part] *= (column >= lead[part, None]) & (column < (lead[part] + size[part].astype("i4"))[:, None])
        start = (at - BEFORE + lead - block.starts[doc]).astype("i4")
        ids = block.ids[doc]
        order, least, _ = _content_order(spans, ids)
        copies, order = order[ids[order] > least], order[ids[order] == least]
        number = int(rows.block.iloc[0])
        out = [_row(number % buckets, number, 1, doc[copies].astype("i4"), start[copies], start[copies] + size[copies])]
        order = order[np.argsort(key[order], kind="stable")]
        cuts = np.searchsorted(key[order], block.cuts(buckets))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own = order[a:b]
                out.append(_row(k, number, 0, spans[own], np.stack([lead[own], size[own], block.keys[key[own]].astype("u1")], 1), ids[own], doc[own].astype("i4"), start[own]))
        return _frame(out)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        done, rows = rows[rows.kind == 1], rows[rows.kind == 0]
        if not len(rows):
            return done
        spans = _joined(rows.a, "u1").reshape(-1, SPAN)
        lead, size, part = _joined(rows.b, "u1").reshape(-1, 3).T.astype("i8")
        ids, doc, start = _joined(rows.c, "i8"), _joined(rows.d, "i4"), _joined(rows.e, "i4")
        block = np.repeat(rows.block.to_numpy(), [len(d) // 4 for d in rows.d])
        order, least, new = _content_order(spans, ids)
        copies, own = order[ids[order] > least], order[new]
        # Where the smallest document repeats a content, what covers it once covers it each time.
        again = order[ids[order] == least]
        times = np.diff(np.append(new[ids[order] == least].nonzero()[0], len(again)))
        before = np.zeros(len(ids), "i8")
        before[own] = times.cumsum() - times
        count = np.zeros(len(ids), "i8")
        count[own] = times
        own = own[_comparable(spans[own])]
        found = [(np.zeros(0, "i8"),) * 3]
        parts = min(256, 1 + int(size[own].sum()) // SORTED_BYTES)
        for k in range(parts):  # spans around equal grams are in the same part
            these = own[part[own] % parts == k]
            if len(these):
                span, first, last = _search(spans[these], lead[these], size[these], ids[these])
                found.append((these[span], first, last))
        span, first, last = map(np.concatenate, zip(*found))
        each = count[span]
        at = np.repeat(before[span] - (each.cumsum() - each), each) + np.arange(each.sum())
        span, first, last = again[at], np.repeat(first, each), np.repeat(last, each)
        to = np.append(block[copies], block[span])
        by = np.argsort(to, kind="stable")
        found = [np.append(doc[copies], doc[span])[by], np.append(start[copies], start[span] + first)[by].astype("i4"),
                 np.append(start[copies] + size[copies], start[span] + last)[by].astype("i4")]
        blocks, cuts = np.unique(to[by], return_index=True)
        return pd.concat([done, _frame([_row(rows.bucket.iloc[0], b, 1, *(f[i:j] for f in found))
                                        for b, i, j in zip(blocks, cuts, [*cuts[1:], len(to)])])])

    asked = by_block.applyInPandas(ask, RULES)
    answers = asked.groupBy("bucket").applyInPandas(answer, RULES)
    pieces = by_block.cogroup(answers.groupBy("block")).applyInPandas(cut_out, RULES)
    return pieces.groupBy("bucket").applyInPandas(compare, RULES)


def _removed(block: Block, found: pd.DataFrame) -> np.ndarray:
    """Which bytes of a block lie in its runs."""
    doc = _joined(found.a, "i4")
    change = np.zeros(len(block.octets) + 1, "i4")
    np.add.at(change, block.starts[doc] + _joined(found.b, "i4"), 1)
    np.add.at(change, block.starts[doc] + _joined(found.c, "i4"), -1)
    return change[:-1].cumsum(dtype="i4") > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte of a 50-byte string that also starts in a document of smaller id.

    Strings are judged on the input, as UTF-8 bytes, and never cross documents.
    Returns for every row of ``docs``: ``doc_id``, ``text`` as it was, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``spans`` (their first and
    last byte + 1) and ``kept``, the other bytes. A null text counts as empty, and
    a null ``doc_id`` as larger than any other. Rows that share an id leave each
    other alone.
    """
    parts, total = in_blocks(docs)

    def remove(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        gone = _removed(block, found)
        out = []
        for a, b in zip(block.starts, block.ends):
            turns = np.diff(np.concatenate([[0], gone[a:b].view("i1"), [0]])).nonzero()[0].reshape(-1, 2)
            out.append((int(b - a), int(gone[a:b].sum()), len(turns), turns.tolist(), block.octets[a:b][~gone[a:b]].tobytes()))
        result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "spans", "kept"])
        return pd.concat([block.rows[["doc_id", "text"]], result], axis=1)

    return parts.groupBy("block").cogroup(_covered(parts, total).groupBy("block")).applyInPandas(
        remove, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary").withColumn("doc_id", unfilled("doc_id"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings removed from ``text``; all rows and columns stay.

    A character cut in two becomes U+FFFD. ``n_chars``, if there is such a
    column, is counted anew. Rows without a repeated string stay as they are.
    """
    names, kinds = docs.columns, to_arrow_schema(docs.schema)
    # The other columns travel with the texts, so the cut texts need no join with their rows.
    others = F.struct(*(docs[c].alias(f"c{k}") for k, c in enumerate(names) if c != "text"), docs["text"].isNull().alias("no_text"))
    parts, total = in_blocks(docs, BLOCK_BYTES, others.alias("others"))

    def remove(rows: pa.Table, found: pa.Table) -> pa.Table:
        texts = rows.select(["doc_id", "text"]).to_pandas()
        block = Block(texts.assign(row=np.arange(len(texts))))
        gone = _removed(block, found.select(["a", "b", "c"]).to_pandas())
        *columns, no_text = rows["others"].flatten()
        new = [None if empty else text for text, empty in zip(texts.text, no_text.to_pylist())]
        cut = np.zeros(len(new), bool)
        for row, a, b in zip(block.rows.row, block.starts, block.ends):
            if gone[a:b].any():
                new[row], cut[row] = block.octets[a:b][~gone[a:b]].tobytes().decode(errors="replace"), True
        columns.insert(names.index("text"), pa.array(new, rows["text"].type))
        if "n_chars" in names:
            at = names.index("n_chars")
            counted = pa.array([len(t) if c else None for t, c in zip(new, cut)], "int64").cast(columns[at].type)
            columns[at] = pc.if_else(pa.array(cut), counted, columns[at])
        return pa.table(columns, names).cast(kinds)  # times come in the session's zone and must go in UTC

    return parts.groupBy("block").cogroup(_covered(parts, total).groupBy("block")).applyInArrow(remove, docs.schema)
