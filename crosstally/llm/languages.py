"""Identify languages by comparing ranked n-gram profiles."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.llm.quality import in_training

# n-grams in a profile, the longest n-gram, and characters counted at a time.
PROFILE = 300
LONGEST = 3
SLICE = 1 << 19
UNKNOWN = "und"


def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def count_grams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words as numbers of 21 bits a letter, and how often each occurs.

    Words are runs of letters in lower case, with a blank (0) before and after.
    """
    found = []
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "surrogatepass"), "u4")
        codes = np.concatenate([[0], np.where(is_letter[codes], codes, 0), [0]]).astype("i8")
        codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
        pairs = codes[:-1] << 21 | codes[1:]
        triples = pairs[:-1] << 21 | codes[2:]
        found.append(np.unique(np.concatenate([codes[codes > 0], pairs[pairs > 0], triples[codes[1:-1] > 0]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    return _merged(found)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found]), len(grams)).astype("i8")


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each ``lang``, by rank, over all of ``docs``."""
    is_letter = letters()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in rows:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].append(count_grams(text.as_py(), is_letter))
                if len(held[lang]) == 256:
                    held[lang] = [_merged(held[lang])]
        for lang, found in held.items():
            grams, counts = _merged(found)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counts = (docs.select("lang", "text").mapInArrow(batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    profiles = defaultdict(list)
    for row in top.select("lang", "rank", "gram").orderBy("lang", "rank").collect():  # PROFILE rows a language
        profiles[row.lang].append(row.gram)
    return {lang: np.array(grams, "i8") for lang, grams in profiles.items()}


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict each document's language from the profiles of the labelled ones.

    A text's n-grams are ranked by frequency, and each language is as far away as
    its ranks are from those, summed; an n-gram that its profile lacks counts
    as far as the profile is long. Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (1 for equal ranks, 0 for no common n-gram) for
    every row. Rows of the held-out fold and those with a null ``doc_id``,
    ``lang`` or ``text`` are never learned from. A null text or one
    without letters is ``und`` with score 0, as is every text if nothing could be
    learned. Of equally near languages the first by name is taken.
    """
    profiles = learn_profiles(docs.where(in_training(F.col("doc_id"), folds, held_out) & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, "i8"), *profiles.values()]))
    ranks = np.full((len(names), len(known) + 1), PROFILE)
    for k, name in enumerate(names):
        ranks[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    is_letter = letters()

    def guess(text: str | None) -> tuple[str, float]:
        grams, counts = count_grams(text or "", is_letter) if text else ([], [])
        if not len(grams) or not len(known):
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        own = ranks[:, at]
        apart = np.where(own < PROFILE, np.abs(own - np.arange(len(grams))), PROFILE).sum(1)
        best = int(apart.argmin())
        return names[best], 1 - float(apart[best]) / (PROFILE * len(grams))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [guess(t.as_py()) for t in batch.column(2)]
            lang, score = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                  ["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), (~in_training(F.col("doc_id"), folds, held_out)).alias("held_out"), "text")
            .mapInArrow(batches, "doc_id long, held_out boolean, lang_pred string, score double"))
