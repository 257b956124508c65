"""Rebuild conversations from event logs and render them for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The marks around an assistant's turn, which is learned from, and around any other.
LEARNED = ("<s>", "</s>")
GIVEN = ("[INST]", "[/INST]")
LEARNED_ROLE = "assistant"
# Events that replace a message, and so end whatever followed it.
REPLACING = ("edit", "regenerate")
# Turns of a conversation that one task looks through at a time.
SPAN = 1 << 16

MARK = "|".join(map(re.escape, LEARNED + GIVEN))
IN_TEXT = re.compile(rf"\\|{MARK}")
IN_ROLE = re.compile(rf"\\|\n|{MARK}")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(rf"({MARK})((?:[^\\\n]|\\.)*)\n((?:[^\\<\[]+|\\.|(?!{MARK})[<\[])*)({MARK})", re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and the first and last character + 1 of its text.

    A backslash goes before every control string in the text or role and before
    every backslash, so ``read_turns`` gets both back unchanged.
    """
    first, last = LEARNED if role == LEARNED_ROLE else GIVEN
    head = first + IN_ROLE.sub(r"\\\g<0>", role) + "\n"
    body = IN_TEXT.sub(r"\\\g<0>", text)
    return head + body + last, len(head), len(head) + len(body)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a rendered text."""
    for turn in TURN.finditer(formatted):
        yield unescape(turn[2]), unescape(turn[3])


def _final_messages(events: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Fold the events of one turn, in order, into its messages.

    A first row with ``restart`` set says when an earlier turn was last replaced; events before that are void.
    """
    role, parts, restart = None, None, None
    for e in events:
        if e["restart"] is not None:
            restart = e["restart"]
            continue
        if restart is not None and (e["seq"] is None or e["seq"] < restart):
            continue
        if e["kind"] == "message" or parts is None:
            if parts is not None:
                yield role, "".join(parts)
            role, parts = e["role"] or "", []
        elif e["kind"] in REPLACING:
            parts = []
        parts.append(e["text"] or "")
    if parts is not None:
        yield role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _restarts(log: DataFrame) -> DataFrame:
    """For each turn that follows a replaced one, the ``seq`` of the last such replacement, as ``restart``.

    Running maxima are taken within spans of turns and over the spans, so no task sorts all turns of a long conversation.
    """
    replaces = F.col("kind").isin(*REPLACING)
    touched = log.where(replaces).select(F.col("conv_id").alias("touched")).distinct()
    turns = (log.join(touched, F.col("conv_id").eqNullSafe(F.col("touched")), "left_semi")
             .groupBy("conv_id", "turn").agg(F.max(F.when(replaces, F.col("seq"))).alias("last"))
             .withColumn("span", F.floor(F.col("turn") / SPAN)))

    def earlier(order: str, *keys: str) -> F.Column:
        return F.max("last").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    spans = (turns.groupBy(F.col("conv_id").alias("conv"), F.col("span").alias("part")).agg(F.max("last").alias("last"))
             .select("conv", "part", earlier("part", "conv").alias("before")))
    return (turns.withColumn("within", earlier("turn", "conv_id", "span"))
            .join(spans, F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("span").eqNullSafe(F.col("part")))
            .select("conv_id", "turn", F.greatest("within", "before").alias("restart")).where("restart IS NOT NULL"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages and render each in the chat template.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order within the conversation), ``kind``,
    ``role`` and ``text``. A ``message`` begins a message, a ``delta`` adds text to it,
    an ``edit`` replaces its text, and a ``regenerate`` drops it and
    begins anew with its own text. The last two may come at any time and restart the conversation
    after their turn: what later turns held until then is dropped. Null texts and roles are empty, a turn's first
    event begins a message whatever its kind, and each repeated ``message`` is a message. Events
    with equal ``seq`` are taken by kind (``message`` last), role and text. Other columns are not read.

    Returns a row per message: ``conv_id``, ``turn``, ``part`` (from 0 within the turn),
    ``formatted``, and ``loss_start`` and ``loss_end``, which bound the text to learn from
    (equal for turns that are given). A conversation's formatted text is that of its
    rows in order. Turns are dealt out singly, so a very long conversation is shared by many tasks.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for (conv, turn), own in groupby(_rows(found), lambda e: (e["conv_id"], e["turn"])):
            for part, (role, text) in enumerate(_final_messages(own)):
                formatted, start, end = render(role, text)
                out.append((conv, turn, part, formatted, start, end if role == LEARNED_ROLE else start))
                size += len(formatted)
                if size > 1 << 22:
                    yield packed(out)
                    out, size = [], 0
        yield packed(out)

    def packed(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               ["conv_id", "turn", "part", "formatted", "loss_start", "loss_end"])

    log = events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("seq").cast("long"), "kind", "role", "text")
    return (log.unionByName(_restarts(log), allowMissingColumns=True).repartition("conv_id", "turn")
            .sortWithinPartitions("conv_id", "turn", F.col("restart").isNull(), "seq", F.col("kind") == "message", "kind", "role", "text")
            .mapInArrow(batches, "conv_id long, turn long, part int, formatted string, loss_start long, loss_end long"))


def message_events(conversations: DataFrame) -> DataFrame:
    """The event log of a table that has a finished message in each row."""
    return conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed of each turn), ``loss_chars`` and ``loss_sha256`` (of all text to learn from) and
    ``formatted_chars``. Rows are read in order as a stream; no conversation is held whole.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, rows in groupby(_rows(found), lambda r: r["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in rows:
                chars += len(row["formatted"])
                learned = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
                loss_chars += len(learned)
                loss.update(learned.encode())
                for role, text in read_turns(row["formatted"]):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
            out.append((conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part").mapInArrow(
        batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
