"""Rank documents for short texts by the words they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.blocks import filled, unfilled
from crosstally.session import materialize, run_folder

# Bytes of item text searched for in one pass over the documents.
ITEM_BYTES = 1 << 20
# Numbers in the table that a bucket of vectors is unfolded into.
TABLE = 1 << 22
# Coordinates of an item on which documents are filtered.
FOCUS = 3
# Letters and digits as they are, capitals made small; other ASCII characters part terms.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


class Items:
    """The terms of some items and how often each item has them."""

    def __init__(self, ids: list, texts: list[str | None]):
        counts = [Counter(terms_of(t)) for t in texts]
        self.numbers = {t: k for k, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        self.ids = ids
        self.terms = [np.fromiter((self.numbers[t] for t in c), "i8", len(c)) for c in counts]
        self.times = [np.fromiter(c.values(), "i8", len(c)) for c in counts]
        self.length = np.array([math.sqrt((t * t).sum()) for t in self.times])


def _vectors(docs: DataFrame, items: Items) -> DataFrame:
    """For every document its number of terms, and which of the items' terms it has, how often."""
    numbers = items.numbers

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column(1):
                found = terms_of(text.as_py())
                shared = [(numbers[t], n) for t, n in Counter(found).items() if t in numbers]
                sizes.append(len(found))
                terms += [k for k, _ in shared]
                times += [n for _, n in shared]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    return docs.select(filled("doc_id"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, size long, terms array<int>, times array<int>")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a list column, and where each row ends."""
    ends = column.offsets.to_numpy()
    return column.values.to_numpy()[ends[0]:ends[-1]].astype("i8"), ends[1:] - ends[0]


def _holding(vectors: DataFrame, different: int) -> np.ndarray:
    """How many documents hold each term."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(different, "i8")
        for batch in rows:
            held += np.bincount(_flat(batch.column(0))[0], minlength=different)
        yield pa.record_batch([pa.array(np.arange(different)), pa.array(held)], ["term", "held"])

    found = vectors.select("terms").mapInArrow(batches, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(different, "i8")
    held[found.term] = found.held
    return held


class Best:
    """The best documents found so far for each item."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.score = [np.zeros(0, "i8")] * items
        self.doc = [np.zeros(0, "i8")] * items
        self.least = np.ones(items)  # what a document must reach to get on the list

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.doc[item], docs), np.append(self.score[item], scores)
        order = np.lexsort((docs, -scores))[:self.most]
        self.doc[item], self.score[item] = docs[order], scores[order]
        if len(order) == self.most:
            self.least[item] = scores[order[-1]]


def search_bucket(items: Items, best: Best, docs: np.ndarray, table: np.ndarray, length: np.ndarray) -> None:
    """Take the best documents of a bucket; ``table`` has a row of impacts for each, ``length`` their Euclidean norms.

    An item's score is the product of its counts with a row. It is at most the product
    of both lengths, which rules out whole buckets, and then documents by their impacts on
    the item's ``FOCUS`` strongest terms and the length of the rest. Who is left is scored in integers.
    """
    near, slack = 1 + 1e-9, 1e-12 * length ** 2  # for what rounding may take off
    peak = table.max(0)
    for k in (items.length * length.max() * near >= best.least).nonzero()[0]:
        terms, times = items.terms[k], items.times[k]
        if not len(terms):
            continue
        focus = np.argsort(-times * peak[terms], kind="stable")[:FOCUS]
        known = table[:, terms[focus]].astype("f8")
        rest = math.sqrt(max(0, items.length[k] ** 2 - (times[focus] ** 2).sum()))
        most = known @ times[focus] + rest * np.sqrt(np.maximum(0, length ** 2 - (known ** 2).sum(1)) + slack)
        left = (most * near >= best.least[k]).nonzero()[0]
        scores = table[left[:, None], terms] @ times
        good = scores >= best.least[k]
        if good.any():
            best.add(k, docs[left[good]], scores[good])


def _search(docs: DataFrame, items: Items, most: int, folder: str) -> DataFrame:
    vectors = materialize(_vectors(docs, items), folder)
    number, words = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    different = len(items.numbers)
    held = _holding(vectors, different)
    weight = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * h + 1))) for h in held.tolist()], "i8")

    def impacts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and impact of all numbers in the batch."""
        (terms, ends), times = _flat(batch["terms"]), _flat(batch["times"])[0]
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        share = 100 - 75 + 75 * batch["size"].to_numpy() * number // words
        return row, terms, weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * share[row]))

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            row, _, impact = impacts(batch)
            length = np.sqrt(np.bincount(row, impact.astype("f8") ** 2, len(batch)))
            yield pa.record_batch([*batch.columns, pa.array(length)], [*batch.schema.names, "length"])

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, room = Best(len(items.ids), most), max(64, TABLE // max(1, different))
        for batch in rows:
            row, terms, impact = impacts(batch)
            doc, length = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
            for at in range(0, len(doc), room):
                own = slice(*np.searchsorted(row, [at, at + room]))
                table = np.zeros((min(room, len(doc) - at), different), "i8")
                table[row[own] - at, terms[own]] = impact[own]
                search_bucket(items, best, doc[at:at + room], table, length[at:at + room])
        where = np.repeat(np.arange(len(items.ids)), [len(d) for d in best.doc])
        yield pa.record_batch([
            pa.array(where), pa.array(np.concatenate([np.zeros(0, "i8"), *best.doc])), pa.array(np.concatenate([np.zeros(0, "i8"), *best.score])),
        ], ["item", "doc_id", "score"])

    shape = "doc_id long, size long, terms array<int>, times array<int>"
    found = (vectors.where("size > 0").mapInArrow(measure, f"{shape}, length double")
             .sortWithinPartitions(F.desc("length")).mapInArrow(search, "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(names, "item").select("item_id", "rank", unfilled("doc_id").alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that match each item best by their shared words, in order.

    Terms are runs of letters and digits, with ASCII capitals made small. A term's impact on a document grows with its
    occurrences there, less in long documents, and with its rarity in all documents (BM25 in integers);
    the score sums the impacts of the item's terms. Documents are read in order of the length of their
    impact vectors, so that most can be ruled out by length or a few coordinates alone.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score`` (above 0). Equal scores go by ``doc_id``, null last. A null text has no terms; an item without terms, or whose
    terms no document has, has no rows. Equal rows of ``items`` count once, and different texts of one
    ``item_id`` are ranked each. Repeated documents are ranked each. Other columns are not read.
    """
    folder = run_folder(docs.sparkSession, "search")
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    asked = materialize(asked, f"{folder}/items")
    passes = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES))
    out = None
    for k in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        found = _search(docs, Items([r.item_id for r in rows], [r.text for r in rows]), most, f"{folder}/vectors-{k}")
        out = found if out is None else out.unionByName(found)
    return out
