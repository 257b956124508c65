"""Group words that are spelling variants of each other."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.session import materialize, run_folder

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Code points a to z, then those from À on.
KINDS = 26 + 64
# Words a task holds in its tree, words of a leaf there, and which share of the words the cells are cut by.
CELL = 32_768
LEAF = 256
SAMPLED = 256
# Text characters counted at a time, and letter pairs checked at a time.
SLICE = 1 << 23
CHECKED = 1 << 20


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters in the texts, with ASCII capitals made small."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        total, size = Counter(), 0
        for batch in rows:
            for text in batch.column(0).to_pylist():
                total.update(LETTERS.findall(text.encode().lower().decode()))
                size += len(text)
                if size >= SLICE:
                    yield counted()
                    total, size = Counter(), 0
        yield counted()

    texts = docs.where("text is not null").select(F.col("text").cast("string"))
    return texts.mapInArrow(batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes_of(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of letter numbers."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).astype("i2")
    return np.where(points < 128, points - ord("a"), points - 0xC0 + 26)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter, in floats that hold the sums of squares exactly."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    return np.bincount(rows * KINDS + codes.ravel(), minlength=len(codes) * KINDS).reshape(-1, KINDS).astype("f4" if codes.shape[1] < 2048 else "f8")


class LetterTree:
    """A k-d tree over letter counts: each node parts its words by how often they have one letter."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.split: list[tuple[int, float, int, int] | None] = []  # letter, most on the left, left and right node
        self.words: list[np.ndarray] = []
        self._grow(counts, np.arange(len(counts)), leaf)

    def _grow(self, counts: np.ndarray, own: np.ndarray, leaf: int) -> int:
        node = len(self.split)
        self.split.append(None)
        self.words.append(own)
        if len(own) > leaf:
            here = counts[own]
            # The number of words with at most t of a letter, for t from 0: the most even cut wins.
            shares = np.stack([(here <= t).sum(0) for t in range(int(min(here.max(), 8)))])
            t, letter = np.unravel_index(np.abs(shares - len(own) / 2).argmin(), shares.shape)
            if 0 < shares[t, letter] < len(own):
                low = here[:, letter] <= t
                self.words[node] = own[:0]
                self.split[node] = (int(letter), float(t), self._grow(counts, own[low], leaf), self._grow(counts, own[~low], leaf))
        return node

    def reach(self, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the rows of ``counts`` that may be near a word in its box.

        A near word has up to ``more`` letters that the row lacks and lacks up to ``less`` of its
        letters. So a row enters the box beyond a cut only if one letter more or less leads there.
        """
        rows = np.arange(len(counts))
        todo = [(0, rows, np.full(len(rows), -1 if more else KINDS), np.full(len(rows), -1 if less else KINDS))]
        while todo:
            node, rows, added, gone = todo.pop()
            if not len(rows):
                continue
            if self.split[node] is None:
                yield node, rows
                continue
            letter, most, left, right = self.split[node]
            has = counts[rows, letter] + (added == letter) - (gone == letter)
            low = has <= most
            up, down = (has == most) & (added < 0), (has == most + 1) & (gone < 0)
            join = lambda *parts: np.concatenate(parts)
            todo.append((left, join(rows[low], rows[down]), join(added[low], added[down]), join(gone[low], np.full(down.sum(), letter))))
            todo.append((right, join(rows[~low], rows[up]), join(added[~low], np.full(up.sum(), letter)), join(gone[~low], gone[up])))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit: one replaced letter, or one more in ``b`` if it is longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    same = lambda equal: np.cumprod(equal, 1, dtype="i1").sum(1, dtype="i8")
    return same(a == b[:, :-1]) + same((a == b[:, 1:])[:, ::-1]) >= length


def near_pairs(tree: LetterTree, held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``asked`` and ``held`` that are one edit apart; ``asked`` has as many letters or one fewer."""
    longer = held.shape[1] - asked.shape[1]
    own, other = letter_counts(held), letter_counts(asked)
    for leaf, rows in tree.reach(other, 1, 1 - longer):
        words = tree.words[leaf]
        room = max(1, CHECKED // max(1, len(words)))
        squares = (own[words] ** 2).sum(1)
        for at in range(0, len(rows), room):
            part = rows[at:at + room]
            apart = (other[part] ** 2).sum(1)[:, None] + squares - 2 * other[part] @ own[words].T
            i, j = (apart == 2 - longer).nonzero()
            i, j = part[i], words[j]
            near = np.concatenate([np.zeros(0, bool), *(one_edit(asked[i[k:k + CHECKED]], held[j[k:k + CHECKED]]) for k in range(0, len(i), CHECKED))])
            yield i[near], j[near]


def _best(size: int, i: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The least ``rank`` that goes with each of ``size`` numbers in ``i``, or the largest integer."""
    out = np.full(size, np.iinfo("i8").max)
    np.minimum.at(out, i, rank)
    return out


NEAR = "word string, near long, best_n long, best string"


def _in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """The number of near words, and the most frequent one, for the words of a cell and those that ask it.

    The cell owns words of one length; words of that length and of one letter fewer ask.
    """
    rows = rows.sort_values("word", ignore_index=True)
    rows["size"] = rows.word.str.len()
    own = rows[rows.owned].reset_index(drop=True)
    out = [pd.DataFrame({"word": pd.Series(dtype="str"), "near": pd.Series(dtype="i8"), "best_n": pd.Series(dtype="i8"), "best": pd.Series(dtype="str")})]

    def report(to: pd.DataFrame, by: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> None:
        order = np.lexsort((np.arange(len(by)), -by.n.to_numpy()))
        rank = np.empty(len(by), "i8")
        rank[order] = np.arange(len(by))
        found = np.bincount(i, minlength=len(to))
        some = found.nonzero()[0]
        best = order[_best(len(to), i, rank[j])[some]]
        out.append(pd.DataFrame({"word": to.word.to_numpy()[some], "near": found[some], "best_n": by.n.to_numpy()[best], "best": by.word.to_numpy()[best]}))

    if len(own):
        length = int(own["size"][0])
        held = codes_of(own.word.tolist(), length)
        tree = LetterTree(letter_counts(held), LEAF)
        for size, asking in rows.groupby("size"):
            asking = asking.reset_index(drop=True)
            pairs = list(near_pairs(tree, held, codes_of(asking.word.tolist(), size)))
            if pairs:
                i, j = (np.concatenate(x) for x in zip(*pairs))
                report(asking, own, i, j)
                if size < length:
                    report(own, asking, j, i)
    return pd.concat(out, ignore_index=True)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with words one edit away: how many there are, and the most frequent one with its ``n``.

    Words of one length are cut into cells along a k-d tree that is fitted on a sample of them, one in ``SAMPLED``. A word
    is owned by one cell, and asks all cells whose box holds letter counts one edit away from its own.
    """
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(SAMPLED)) == 0).select("word").toPandas().word
    trees = {int(size): LetterTree(letter_counts(codes_of(sorted(own), int(size))), CELL // SAMPLED)
             for size, own in sample.groupby(sample.str.len())}

    def deal(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for size, own in batch.groupby(batch.word.str.len()):
                counts = letter_counts(codes_of(own.word.tolist(), int(size)))
                for longer in (0, 1):
                    tree = trees.get(int(size) + longer) or LetterTree(counts[:0], CELL)
                    home = np.full(len(own), -1)
                    if not longer:
                        for leaf, at in tree.reach(counts, 0, 0):
                            home[at] = leaf
                    for leaf, at in tree.reach(counts, 1, 1 - longer):
                        yield own.iloc[at].assign(length=size + longer, cell=leaf, owned=home[at] == leaf)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell int, owned boolean")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    return (dealt.groupBy("length", "cell").applyInPandas(_in_cell, NEAR).groupBy("word").agg(F.sum("near").alias("n_near"), best)
            .select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n")))


def group_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """The words of all texts, each with the more usual spelling it is a variant of.

    Words are runs of Latin letters, with ASCII capitals made small, of ``least_letters`` and with ``least_count``
    occurrences at least. Words are near if one inserted, deleted or replaced letter parts them. A word's form is its most
    frequent near word (ties: the first in code-point order), if that is at least ``ratio`` times as frequent.

    One edit changes a word's letter counts by two at most, so near words are searched in k-d trees over letter
    counts, for each pair of lengths, and then compared letter by letter.

    Returns ``word``, ``n``, ``n_near`` (number of near words), ``form`` and its ``form_n`` (null if none), and ``root``, where the
    forms lead in the end. Null texts have no words; repeated rows count each. Other columns are not read.
    """
    folder = run_folder(docs.sparkSession, "spellings")
    words = materialize(count_words(docs).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), f"{folder}/words")
    usual = F.col("best_n") >= ratio * F.col("n")
    known = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")), f"{folder}/forms")
    # Each round doubles how far a word has followed the forms. Frequencies grow along them, so there are no rings.
    ends, k = known.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = materialize(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{k}")
        if ends.where("moved").isEmpty():
            break
        ends, k = ends.drop("moved"), k + 1
    return known.join(ends.drop("moved"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
