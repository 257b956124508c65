"""Score texts with a backoff automaton over words, word pairs and word triples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crosstally.llm.blocks import in_blocks, pack_hashes, unfilled, unpack_hashes
from crosstally.llm.quality import in_training

# What every word's count is raised by, and how many times the shorter state's estimate counts in a state of one and of two words.
ADDED = 0.1
PRIORS = (500.0, 3.0)
# Bits of a run's hash beyond those that number all bytes of text: fewer than one run in 2 ** SPARE_BITS shares its hash.
SPARE_BITS = 16
# Text bytes for each bucket of hashes, and bytes of text counted at a time.
BUCKET_BYTES = 12 << 20
SLICE = 1 << 23
ASKED = "bucket int, block int, words int, keys binary, counts binary"


class _Numbers(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Tokens:
    """Texts as numbered words, each text closed by the end token, number 0."""

    def __init__(self, texts: list[str]):
        numbers = _Numbers({b"": 0})  # no word is empty
        found = []
        for text in texts:
            words = text.encode().lower().split()  # on bytes, both know ASCII only
            found += [np.fromiter(map(numbers.__getitem__, words), "i4", len(words)), np.zeros(1, "i4")]
        self.words = np.concatenate(found) if found else np.zeros(0, "i4")
        self.ends = np.cumsum([len(x) + 1 for x in found[::2]], dtype="i8")
        self.hashes = np.fromiter(map(xxh64_intdigest, numbers), "u8", len(numbers))


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24), np.arange(buckets + 1))


def _asked(keys: np.ndarray, counts: np.ndarray, buckets: int, block: int, words: int) -> list[tuple]:
    """A row for each bucket: its range of the hashes in order, with counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    cuts = _cuts(keys, buckets)
    return [(k, block, words, zstandard.compress(pack_hashes(keys[a:b]), 1), _pack_counts(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["bucket", "block", "words", "keys", "counts"])


def _summed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each hash in ``rows`` the number of its sum, and the sums."""
    keys = np.concatenate([unpack_hashes(zstandard.decompress(k)) for k in rows["keys"]])
    where = np.unique(keys, return_inverse=True)[1]
    return where, np.bincount(where, np.concatenate([_unpack_counts(c) for c in rows.counts])).astype("i8")


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts by byte place, as most are small."""
    return zstandard.compress(counts.astype("<i8").view("u1").reshape(-1, 8).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), "u1").reshape(8, -1).T).view("<i8").ravel()


def _grams(tokens: Tokens, bits: int = 64) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three tokens in a row: the hash of each different run, and the number of the run that ends at each token.

    Only the first ``bits`` of a longer run's hash are kept. What would lie before a text has the hash 0, so a
    block's runs are the same in whatever order its texts come.
    """
    size, unkept = len(tokens.hashes), np.uint64(max(0, 64 - bits))
    hashes, ids = tokens.hashes, tokens.words
    found = [(hashes, ids)]
    for _ in PRIORS:
        before = np.where(np.roll(tokens.words, 1) == 0, len(hashes), np.roll(ids, 1))
        runs, ids = np.unique(before.astype("i8") * size + tokens.words, return_inverse=True)
        mixed = np.append(hashes, np.uint64(0))[runs // size] * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32) ^ tokens.hashes[runs % size]) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = mixed ^ mixed >> np.uint64(29)
        found.append((hashes >> unkept << unkept, ids))
    return found


def _walk(words: np.ndarray, learned: list[np.ndarray], root: np.ndarray) -> np.ndarray:
    """The probability of each token on the way through the automaton.

    ``learned`` says for one, two and three tokens how often the run that ends at each token was learned, and
    ``root`` has the weights of the root's arcs. The two tokens before a token fix the state it is read in, so numpy
    takes all steps of the walk at once, from the arcs of the root to those of the longest state.
    """
    weight = root
    for prior, state, arc in zip(PRIORS, learned, learned[1:]):
        times = np.roll(state, 1)
        if arc is learned[2]:
            times[np.roll(words, 1) == 0] = 0  # a text begins in the state of the end token alone
        weight = np.where(times > 0, (arc + prior * weight) / (times + prior), weight)
    return weight


def vocabulary(docs: DataFrame, buckets: int) -> tuple[int, int]:
    """All tokens of ``docs`` and how many different ones there are."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        def counted(texts: list[str]) -> pd.DataFrame:
            tokens = Tokens(texts)
            return _frame(_asked(tokens.hashes, np.bincount(tokens.words), buckets, 0, 1))

        held, size = [], 0
        for batch in rows:
            for text in batch.text:
                held.append(text)
                size += len(text)
                if size >= SLICE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        sums = _summed(rows)[1]
        return pd.DataFrame({"n": [sums.sum()], "v": [np.count_nonzero(sums)]})

    sums = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(batches, ASKED)
            .groupBy("bucket").applyInPandas(total, "n long, v long").agg(F.sum("n"), F.sum("v")).first())
    return sums[0] or 0, sums[1] or 0


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """The log10 probability of every text under a model learned from the other folds.

    Each learned word and each learned pair of words is a state of the automaton. It has an arc for every word
    that followed it in the learned texts, with weight
    ``log10((run count + prior * shorter state's weight) / (state count + prior))``, and a failure
    arc of weight ``log10(prior / (state count + prior))`` to the state without its first word. A word's
    state fails to the root, which has an arc for every word. So all ways on from a state sum to 1. A text is
    read once from left to right, beginning in the state of the end token.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (of those in learned texts), ``train_tokens``,
    ``base_score`` (the root's weights alone) and ``score`` for every row. A null text is empty.
    Rows of the held-out fold and those with a null ``doc_id`` are not learned from.

    Blocks of documents ask for the counts of their own words, pairs and triples, and
    buckets of hashes sum and answer them, so no task holds the whole model.
    """
    parts, total = in_blocks(docs)
    buckets, bits = max(1, -(-total // BUCKET_BYTES)), total.bit_length() + SPARE_BITS
    train_tokens, different = vocabulary(docs.where(in_training(F.col("doc_id"), folds, held_out)), buckets)
    room = train_tokens + ADDED * (different + 1)
    by_block = parts.withColumn("learned", in_training(unfilled("doc_id"), folds, held_out)).groupBy("block")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, block = Tokens(list(rows.text)), int(rows.block.iloc[0])
        from_learned = np.repeat(rows.learned.to_numpy(bool), np.diff(tokens.ends, prepend=0))
        return _frame([row for words, (hashes, ids) in enumerate(_grams(tokens, bits), 1)
                       for row in _asked(hashes, np.bincount(ids[from_learned], minlength=len(hashes)), buckets, block, words)])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        where, sums = _summed(rows)
        cuts = np.cumsum([0, *(len(_unpack_counts(c)) for c in rows.counts)])
        return rows.assign(keys=b"", counts=[_pack_counts(sums[where[a:b]]) for a, b in zip(cuts, cuts[1:])])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens, answers, learned = Tokens(list(rows.text)), answers.sort_values("bucket"), []
        for words, (hashes, ids) in enumerate(_grams(tokens, bits), 1):
            counts = np.empty(len(hashes), "i8")
            counts[np.argsort(hashes)] = np.concatenate([_unpack_counts(c) for c in answers.counts[answers.words == words]])
            learned.append(counts[ids])
        root = (learned[0] + ADDED) / room
        starts = np.append(0, tokens.ends[:-1])
        added = lambda x: np.add.reduceat(x, starts)
        return pd.DataFrame({
            "doc_id": rows.doc_id, "held_out": ~rows.learned.to_numpy(bool), "n_tokens": tokens.ends - starts,
            "n_known": added((learned[0] > 0).astype("i8")), "train_tokens": train_tokens,
            "base_score": added(np.log10(root)), "score": added(np.log10(_walk(tokens.words, learned, root)))})

    answers = by_block.applyInPandas(ask, ASKED).groupBy("bucket", "words").applyInPandas(answer, ASKED)
    return by_block.cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumn("doc_id", unfilled("doc_id"))
