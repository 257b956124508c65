"""Find passwords, keys and tokens in texts."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX = frozenset("0123456789abcdef")
LEAST_HEX = 32

# Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "repository", "package", "wallet")
# What is looked for in the lower-cased text, and the kind it may begin.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "repository", "gho_": "repository", "ghu_": "repository", "ghs_": "repository", "ghr_": "repository",
    "npm_": "package", "xprv": "wallet",
}


def _ends_in_crc(found: re.Match) -> bool:
    """Whether the last six digits are the CRC-32 of the rest behind the prefix, in base 62."""
    body, check = found[1], 0
    for digit in body[-6:]:
        check = check * 62 + BASE62.index(digit)
    return check == zlib.crc32(body[:-6].encode())


def _ends_in_digest(found: re.Match) -> bool:
    """Whether the last 4 of 82 bytes in base 58 begin the twice hashed rest."""
    number = 0
    for digit in found[0]:
        number = number * 58 + BASE58.index(digit)
    if number >> 656:
        return False
    octets = number.to_bytes(82, "big")
    return sha256(sha256(octets[:-4]).digest()).digest()[:4] == octets[-4:]


# For each kind the pattern that must match where its keyword begins, and what a match must hold.
CHECKS = {
    "assign": (re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), lambda m: len(m[1]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "repository": (re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _ends_in_crc),
    "package": (re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _ends_in_crc),
    "wallet": (re.compile(f"xprv[{BASE58}]{{107}}(?![A-Za-z0-9])"), _ends_in_digest),
}


def _keyword_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        finder.add_word(word, (len(word) - 1, kind))
    finder.make_automaton()
    return finder


def find_spans(text: str, finder: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every secret, sorted.

    Patterns are tried only where the finder sees their keyword. A match that fails
    its check still covers its text, so the next one of its kind begins behind it.
    """
    spans, behind = [], dict.fromkeys(KINDS, 0)
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()  # ASCII letters only, so places stay
    hits = sorted((end - back, kind) for end, (back, kind) in finder.iter(lowered))
    for start, kind in hits:
        if start >= behind[kind]:
            pattern, holds = CHECKS[kind]
            found = pattern.match(text, start)
            if found:
                behind[kind] = found.end()
                if holds(found):
                    spans.append((start, KINDS.index(kind), found.end()))
    # Hex digits have no keyword, but a run that is long enough covers a place in each LEAST_HEX.
    end = 0
    for k, letter in enumerate(text[LEAST_HEX - 1::LEAST_HEX], 1):
        place = k * LEAST_HEX - 1
        if letter in HEX and place >= end:
            start = place
            while start > end and text[start - 1] in HEX:
                start -= 1
            end = place + 1
            while end < len(text) and text[end] in HEX:
                end += 1
            if end - start >= LEAST_HEX:
                spans.append((start, KINDS.index("hex"), end))
    return sorted(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All secrets in the whole text of every document.

    An Aho-Corasick automaton looks for keywords; patterns are then tried only at its hits. Kinds:

    * ``assign``: a word like ``password``, then ``:`` or ``=``, then a value of 8 characters or more
    * ``access``: a cloud access key id of 16 characters or more
    * ``hex``: 32 lower-case hex digits or more
    * ``repository``, ``package``, ``wallet``: tokens of code hosts and package registries and
      extended private keys, if the checksum that ends them is right

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (code points,
    end exclusive) by start and then in the order above. Spans of different kinds may overlap. A null or empty
    text has none. Repeated rows and rows with a null ``doc_id`` are scanned each. Other columns are not read.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _keyword_finder()
        for batch in rows:
            found = [find_spans(text.as_py() or "", finder) for text in batch.column(1)]
            yield pa.record_batch([
                batch.column(0),
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, spans array<struct<kind: string, start: bigint, end: bigint>>")


def list_spans(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
