"""Quality scores from an additive model with pairwise interactions.

The model sums one lookup table per feature of a text and one per chosen pair
of features. Boosting visits features and pairs in turn and adds to each table
the steps of a shallow tree. Scoring a text bins its features and adds up
table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.blocks import filled, row_key, unfilled
from crosstally.session import materialize, run_folder

# About how many labelled rows the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 50_000
KEEP_SCORE = 0.3
BINS = 32
ROUNDS = 150
RATE = 0.15
PAIRS = 6

MARKUP = b"#$%&*|<>{}[]=+~^\\/@_"
STOPS = b".,;:?"
FEATURES = [
    "log_bytes", "word_bytes", "letters", "capitals", "digits", "markup", "stops", "exclamations",
    "distinct_words", "capital_words", "marked_words", "repeated_lines", "line_words",
]


def features(text: str | None) -> list[float]:
    """The numbers of ``FEATURES`` for a whole text; shares are of its bytes, words or lines."""
    octets = (text or "").encode()
    words = octets.split()
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(octets, "u1"), minlength=256)
    size, capitals = len(octets), count[65:91].sum()
    lines = [x for x in octets.split(b"\n") if x]
    return [
        np.log1p(size), sum(map(len, words)) / len(words), (capitals + count[97:123].sum() + count[128:].sum()) / size,
        capitals / size, count[48:58].sum() / size, count[list(MARKUP)].sum() / size, count[list(STOPS)].sum() / size,
        count[33] / size, len(set(words)) / len(words), sum(map(bytes.isupper, words)) / len(words),
        sum(w[-1] in MARKUP for w in words) / len(words), 1 - len(set(lines)) / len(lines), len(words) / len(lines),
    ]


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of features for every row of ``docs``."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            x = [features(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, x array<double>")


def _steps(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over neighbouring bins: the Newton step of each bin's leaf."""
    if depth and len(slope) > 1:
        s, w = slope.cumsum(), weight.cumsum()
        gain = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > s[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.concatenate([_steps(slope[:cut], weight[:cut], depth - 1), _steps(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a pair of features: one cut of the rows, then one of the columns on either side."""
    rows = _steps(slope.sum(1), weight.sum(1), 1)
    out = np.empty_like(slope)
    for value in np.unique(rows):
        side = rows == value
        out[side] = _steps(slope[side].sum(0), weight[side].sum(0), 1)
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a lookup table per feature and one per pair."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        at = self.bins(x)
        z = self.base + sum(self.single[k][at[k]] for k in range(len(at)))
        for (i, j), table in self.pairs.items():
            z = z + table[at[i], at[j]]
        return _sigmoid(z)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1).

    Without both labels the model gives the same score to every text: the
    share of label 1, counting one more text of each label.
    """
    n = x.shape[1]
    prior = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, k], np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for k in range(n)]
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), np.zeros((n, BINS)), {})
    if len(np.unique(y)) < 2:
        return model
    at = model.bins(x)
    z = np.full(len(y), model.base)

    def boost(where: np.ndarray, table: np.ndarray, tree) -> None:
        p = _sigmoid(z)
        slope, weight = (np.bincount(where, v, table.size).reshape(table.shape) for v in (y - p, p * (1 - p)))
        step = RATE * tree(slope, weight)
        table += step
        z[:] += step.ravel()[where]

    for _ in range(ROUNDS):
        for k in range(n):
            boost(at[k], model.single[k], lambda s, w: _steps(s, w, 2))

    def left_over(i: int, j: int) -> float:
        p = _sigmoid(z)
        slope, weight = (np.bincount(at[i] * BINS + at[j], v, BINS * BINS).reshape(BINS, BINS) for v in (y - p, p * (1 - p)))
        return float((slope * _quadrants(slope, weight)).sum())

    for i, j in sorted(combinations(range(n), 2), key=lambda ij: -left_over(*ij))[:PAIRS]:
        model.pairs[i, j] = np.zeros((BINS, BINS))
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            boost(at[i] * BINS + at[j], table, _quadrants)
    return model


def learn(found: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit to the features ``found`` of documents with a ``quality`` label.

    About ``sample_rows`` rows are used at most, chosen by a hash of their id. Null
    labels are left out; repeated label rows count once.
    """
    marked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)").distinct()
    share = min(1.0, sample_rows / max(1, marked.count()))
    rows = (found.join(marked, "doc_id").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
            .select("x", "quality", "doc_id").toPandas().sort_values(["doc_id", "quality"]))
    x = np.array(rows.x.tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows.quality.to_numpy(float))


def in_training(doc_id: F.Column, folds: int, held_out: int) -> F.Column:
    """Whether a row's fold, the CRC-32 of its id's text, is not the held-out one; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds != held_out, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every document's quality by what ``labels`` mark.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better
    texts) and ``predicted`` (1 from a score of 0.3) for every row of ``docs``.
    Rows of the held-out fold and those with a null ``doc_id`` are scored but
    never learned from. Null and empty texts have all features 0 and get the
    score of those. Only ``doc_id`` and ``text`` are read.
    """
    found = materialize(document_features(docs), f"{run_folder(docs.sparkSession, 'quality')}/features")
    model = learn(found.where(in_training(F.col("doc_id"), folds, held_out)), labels)

    def batches(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch.doc_id, "held_out": batch.held_out, "score": model.score(np.stack(batch.x))})

    scored = found.select(filled("doc_id"), (~in_training(F.col("doc_id"), folds, held_out)).alias("held_out"), "x")
    return (scored.mapInPandas(batches, "doc_id long, held_out boolean, score double")
            .withColumn("doc_id", unfilled("doc_id")).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents the model rejects; all columns are returned.

    Rows that share a ``doc_id`` go together, if the model rejects all of them. Rows without one are judged by their text.
    """
    keyed = docs.withColumn("_key", row_key())
    scores = score_quality(keyed.select(F.col("_key").alias("doc_id"), "text"), labels)
    rejected = scores.groupBy(F.col("doc_id").alias("_key")).agg(F.max("predicted").alias("best")).where("best = 0")
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)
