"""Find benchmark items inside documents, also with other numbers, names or units."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.blocks import row_key
from xxhash import xxh64_intdigest

# Words of a window, and how many of them at least must not be placeholders; else the window has none.
WINDOW = 8
LITERALS = 4
# Share of an item's windows that a document must hold, and of its slots that must be used alike.
SHARE = 0.5
AGREEING = 0.8
# Bytes of the filter over the items' windows: fixed, whatever the number of items.
FILTER_BYTES = 1 << 20
# Words a task remembers the codes of.
REMEMBERED = 500_000

EDGES = ".,;:!?\"'()[]{}<>«»“”‘’…"
# Letters of scripts written without spaces: each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u0f00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
NUMBER = re.compile(r"[+-]?[$£€]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
UNITS = {
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "lb", "oz", "ml", "cl", "l", "ms", "s", "sec",
    "min", "h", "hr", "kb", "mb", "gb", "tb", "hz", "khz", "mhz", "ghz", "w", "kw", "kwh", "v", "c", "f", "k",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "metre", "metres", "meter", "meters", "mile", "miles", "foot", "feet", "inch", "inches",
    "gram", "grams", "pound", "pounds", "ounce", "ounces", "litre", "litres", "liter", "liters", "dollar", "dollars",
    "euro", "euros", "cent", "cents", "percent", "degree", "degrees",
}
PLAIN, NUMERIC, NAME, UNIT = 1, 2, 3, 4
ENDS_SENTENCE = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """For each word a hash of its bare lower-case form, with its kind in the last four bits; 0 for marks alone."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        if not any(c.isalnum() or unicodedata.category(c)[0] == "M" for c in bare):
            kind = 0
        elif NUMBER.fullmatch(bare):
            kind = NUMERIC
        elif bare.lower() in UNITS:
            kind = UNIT
        else:
            kind = NAME if bare[0].isupper() and not (len(bare) > 1 and bare.isupper()) else PLAIN
        code = kind and xxh64_intdigest(bare.lower()) & ~15 | kind | ENDS_SENTENCE * (word.rstrip("\"')”’»")[-1:] in ".!?:")
        if len(self) < REMEMBERED:
            self[word] = code
        return code


def template(text: str | None, known: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's words as codes, the same with placeholders for quantities, and with placeholders for names as well.

    Quantities are numbers, and units after a number. Names are words with a
    capital that do not begin a sentence.
    """
    text = text or ""
    words = (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()
    codes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
    codes = codes[codes > 0]
    kind = codes & np.uint64(7)
    opens = np.append(True, (codes[:-1] & np.uint64(ENDS_SENTENCE)) > 0)[:len(codes)]
    number = kind == NUMERIC
    quantity = number | (kind == UNIT) & np.append(False, number[:-1])[:len(codes)]
    values = codes >> np.uint64(4)
    return values, np.where(quantity, kind, values), np.where(quantity | (kind == NAME) & ~opens, kind, values)


def _hashes(codes: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(start), width, "u8")
    for k in range(width):
        total = (total ^ codes[start + k]) * MIX
        total ^= total >> np.uint64(31)
    return total


def windows(values: np.ndarray, named: np.ndarray, masked: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of all windows, and whether each has enough words besides placeholders.

    A window with names has a hash with them, which is the same in capitals or
    small letters, and one with placeholders for them. Windows left with too few words
    are hashed by their real words.
    """
    start = np.arange(max(0, len(masked) - width + 1))

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, flags.cumsum())
        return total[start + width] - total[start]

    loose, bare = count(masked == values) >= LITERALS, count(named == values) < LITERALS
    hashes = _hashes(named, start, width)
    hashes[bare] = _hashes(values, start[bare], width)
    again = start[loose & (count(named != masked) > 0)]
    return np.append(start, again), np.append(hashes, _hashes(masked, again, width)), np.append(loose, loose[again])


def _window_rows(table: DataFrame, key: str, widths: list[int] | None, bits: np.ndarray | None) -> DataFrame:
    """A row per window: ``key``, ``at``, ``width``, ``hash``, its words as ``values``, the places of its ``slots`` among them, ``length``, the text's words, and whether it is ``loose``, that is, has placeholders; only those in the filter ``bits``.

    Without ``widths`` a text's windows are as long as the text allows, up to ``WINDOW``.
    """
    names = [key, "at", "width", "hash", "values", "slots", "length", "loose"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for batch in rows:
            out = []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values, named, masked = template(text.as_py(), known)
                slot = masked != values
                for width in widths or [max(1, min(WINDOW, len(masked)))]:
                    start, hashes, loose = windows(values, named, masked, width)
                    if bits is not None:
                        bit = hashes % np.uint64(8 * FILTER_BYTES)
                        hit = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1") & 1) > 0
                        start, hashes, loose = start[hit], hashes[hit], loose[hit]
                    for a, h, free in zip(start.tolist(), hashes.view("i8").tolist(), loose.tolist()):
                        out.append((number, a, width, h, values[a:a + width].view("i8").tolist(), slot[a:a + width].nonzero()[0].tolist(), len(masked), free))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.bool_()]
            columns = zip(*out) if out else [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return table.select(F.col(key).cast("long"), "text").mapInArrow(
        batches, f"{key} long, at int, width int, hash long, values array<long>, slots array<int>, length int, loose boolean")


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bit for each window hash of the items, joined from a few partial filters of fixed size."""
    def gather(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags = np.zeros(8 * FILTER_BYTES, bool)
        for batch in rows:
            flags[batch.hash.to_numpy("i8").view("u8") % np.uint64(len(flags))] = True
        yield pd.DataFrame({"bits": [np.packbits(flags, bitorder="little").tobytes()]})

    bits = np.zeros(FILTER_BYTES, "u1")
    for row in items.select("hash").coalesce(8).mapInPandas(gather, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row.bits, "u1")
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of a document and a benchmark item whose text it holds.

    Texts become templates, and windows of eight words are joined by hash. A
    document holds an item if one place in it has at least half of its windows, and if what
    fills the item's slots is consistent: at least eight in ten different slot
    values always meet the same value there. So a question asked with
    other numbers is found, also beside the question itself, and a text that
    only has the same build is not. Windows are of one place if they lie equally far ahead of
    their place in the item, or nearly so, as words may be put in or left out; the whole
    document counts as a place too.

    Windows with fewer than four words besides placeholders must be met word for
    word. As other numbers change them, half of the other windows is enough too.
    Capitals tell names, so a copy in other capitals is found by its real names.
    Scripts without spaces are cut into letters. An item of a word or two is
    found wherever these stand, so a benchmark should have whole questions.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows found),
    ``n_slots`` (different slot values) and ``n_changed`` (of those, values that
    differ in the document), all for the place that has most of the item. Items
    of under eight words are one window. Null texts and texts without a word match
    nothing. Documents with a null ``doc_id`` are not searched. Rows that share
    an id count as one text. Other columns are not read.
    """
    items = _window_rows(benchmark.where("item_id is not null").select("item_id", "text").distinct(), "item_id", None, None)
    bits = _filter_bits(items)
    # At most WINDOW different widths.
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    if not widths:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, n_slots long, n_changed long")
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("n"), F.countDistinct(F.when(F.col("loose"), F.col("at"))).alias("n_loose"))
    found = _window_rows(docs.where("doc_id is not null"), "doc_id", widths, bits).withColumnRenamed("at", "place").drop("slots", "length", "loose")
    sides = items.select("item_id", "at", "width", "hash", F.col("values").alias("asked"), "slots", "length", "loose")
    pair = lambda k: F.struct(F.col("asked")[k].alias("asked"), F.col("values")[k].alias("given"))
    ahead, half = F.col("place") - F.col("at"), F.greatest(F.lit(1), F.col("length") / 2)
    # The same offset, two rows of stretches that overlap by half, and the whole document.
    stretches = F.array(ahead.cast("long"), F.floor(ahead / half), F.floor(ahead / half + 0.5), F.lit(0).cast("long"))
    spot = ["doc_id", "item_id", "kind", "stretch"]
    met = (found.join(sides, ["hash", "width"])
           .select("doc_id", "item_id", F.struct("at", "loose").alias("at"), F.transform("slots", pair).alias("slots"),
                   F.posexplode(stretches).alias("kind", "stretch"))
           .select(*spot, "at", F.explode_outer("slots").alias("slot"))
           .select(*spot, "at", "slot.asked", "slot.given").distinct())
    slots = (met.groupBy(*spot, "asked")
             .agg(F.collect_set("at").alias("ats"), F.min("given").alias("low"), F.max("given").alias("high")))
    one = F.col("asked").isNotNull()
    ats = F.flatten(F.collect_list("ats"))
    number = lambda found: F.size(F.array_distinct(F.transform(found, lambda x: x["at"])))
    spots = slots.groupBy(*spot).agg(
        number(ats).alias("hits"), number(F.filter(ats, lambda x: x["loose"])).alias("hits_loose"), F.count_if(one).alias("n_slots"),
        F.count_if(one & (F.col("low") == F.col("high"))).alias("alike"),
        F.count_if(one & ((F.col("low") != F.col("asked")) | (F.col("high") != F.col("asked")))).alias("n_changed"))
    best = F.max(F.struct("share", "n_slots", (-F.col("n_changed")).alias("unchanged"))).alias("best")
    return (spots.join(sizes, "item_id")
            .withColumn("share", F.greatest(F.col("hits") / F.col("n"), F.try_divide("hits_loose", "n_loose")))
            .where((F.col("share") >= SHARE) & (F.col("alike") >= AGREEING * F.col("n_slots")))
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.share", "best.n_slots", (-F.col("best.unchanged")).alias("n_changed")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, those without a ``doc_id`` too; all columns are returned."""
    keyed = docs.withColumn("_key", row_key())
    found = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)
