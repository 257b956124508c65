"""Write web pages to WARC archives, and make archives readable record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.blocks import NO_ID, filled
from crosstally.session import materialize, run_folder

# Bytes of an archive before the next one is begun, and bytes copied at a time.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
LEVEL = 6
PAGE = "urn:x-page:"
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Counted:
    """Counts what is written to a file."""

    def __init__(self, file: BinaryIO):
        self.file, self.size = file, 0

    def write(self, data: bytes) -> int:
        self.size += len(data)
        return self.file.write(data)

    def flush(self) -> None:
        self.file.flush()


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder as Spark names it."""
    folder = re.sub("^s3[an]://", "s3://", folder)
    return fs.FileSystem.from_uri(folder if "://" in folder else folder.removeprefix("file:"))


class _Safely:
    """A file that takes its name only once it is complete, so that a lost task leaves no broken one."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path, self.part = store, path, f"{path}.{uuid.uuid4().hex}"

    def __enter__(self) -> _Counted:
        self.stream = self.store.open_output_stream(self.part, compression=None)
        return _Counted(self.stream)

    def __exit__(self, failed, *_) -> None:
        self.stream.close()
        if not failed:
            self.store.move(self.part, self.path)


def record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, first: int | None) -> bytes:
    """The WARC record of a page: a response, or a revisit of the page ``first``, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>",
        "WARC-Date": DATE, "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{PAGE}{first}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a record per page to archives in ``folder``, each compressed as one stream.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with
    the smallest ``page_id`` is written whole and the others refer to it. A null ``html``
    is an empty payload. Rows with a null ``page_id``, and all repeated rows of a page written
    whole, are written whole. Returns the archives' names as ``archive``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).alias("size"))
    copied = (rows.where(F.col("size") >= least_revisit).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    first = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    rows = (rows.join(copied, "sha1", "left").withColumn("first", first)
            .select(filled("page_id"), "url", F.when(F.col("first").isNull(), F.col("html")).alias("html"), "sha1", "size", F.col("first").cast("string")))

    def write(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _place(folder)
        store.create_dir(path)
        records = (record(None if r.page_id == NO_ID else r.page_id, r.url, (r.html or "").encode(), r.size,
                          base64.b32encode(bytes.fromhex(r.sha1)).decode(), None if r.first is None else int(r.first))
                   for batch in found for r in batch.itertuples())
        task, number, following = TaskContext.get(), 0, next(records, None)
        while following:
            # Another attempt of the task, which may get its rows in another order, writes other files.
            name = f"{task.partitionId():06}-{task.taskAttemptId()}-{number:04}.warc.gz"
            with _Safely(store, f"{path}/{name}") as file, gzip.GzipFile("", "wb", LEVEL, file, 0) as packed:
                size = 0
                while following and size < ARCHIVE_BYTES:
                    size += packed.write(following)
                    following = next(records, None)
            yield pd.DataFrame({"archive": [name]})
            number += 1

    return materialize(rows.mapInPandas(write, "archive string"), f"{run_folder(pages.sparkSession, 'archives')}/written")


def _head(file: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as bytes and as fields, or None at the end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    raw, fields = [line], {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        raw.append(line)
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives so that every record is a compressed member of its own.

    ``archives`` names files in the folder ``source``. Each is inflated once, from start to
    end, and its records go to a file of the same name in ``target``, with an index
    beside it: a JSON line per record with its offset, length, type and id. Records are copied in
    chunks, so their size does not matter. Returns the index with ``archive``.
    """
    names = archives.select("archive").distinct()
    number = max(1, names.count())

    def rewrite(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in found:
            for name in batch.archive:
                store, path = _place(target)
                store.create_dir(path)
                old_store, old_path = _place(source)
                index = []
                with gzip.GzipFile(fileobj=old_store.open_input_stream(f"{old_path}/{name}", compression=None)) as old, _Safely(store, f"{path}/{name}") as new:
                    while head := _head(old):
                        offset, left = new.size, int(head[1].get("content-length", 0))
                        packer = zlib.compressobj(LEVEL, wbits=31)
                        new.write(packer.compress(head[0]))
                        while left > 0:
                            data = old.read(min(CHUNK, left))
                            if not data:
                                raise EOFError(f"{name} ends within a record")
                            new.write(packer.compress(data))
                            left -= len(data)
                        new.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        index.append({"offset": offset, "length": new.size - offset, "type": head[1].get("warc-type"), "id": head[1].get("warc-record-id")})
                with _Safely(store, f"{path}/{name}.idx") as file:
                    file.write("".join(json.dumps(x) + "\n" for x in index).encode())
                yield pd.DataFrame(index, columns=["offset", "length", "type", "id"]).assign(archive=name)

    found = names.repartitionByRange(number, "archive").mapInPandas(rewrite, "archive string, offset long, length long, type string, id string")
    return materialize(found, f"{run_folder(archives.sparkSession, 'archives')}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, each by its place.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits). Size and digest of a response are taken from
    its payload; those of a revisit are what its header says of the full payload.
    """
    def page(text: str | None) -> int | None:
        number = (text or "").strip("<>").removeprefix(PAGE)
        return int(number) if number else None

    def parsed(data: bytes) -> tuple:
        file = io.BytesIO(gzip.decompress(data))
        fields, http = _head(file)[1], _head(file)[1]
        kind, digest, size, payload = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]), None
        if kind == "response":
            payload = file.read()[:-4]  # a record ends with two line breaks
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        return page(fields["warc-record-id"]), size, digest, kind, page(fields.get("warc-refers-to")), payload

    def read(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in found:
            rows = sorted(batch.to_pylist(), key=lambda r: (r["archive"], r["offset"]))
            for name, own in groupby(rows, lambda r: r["archive"]):
                out, size = [], 0
                with store.open_input_file(f"{path}/{name}") as file:
                    for r in own:
                        out.append(parsed(file.read_at(r["length"], r["offset"])))
                        size += out[-1][1]
                        if size > CHUNK:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                            out, size = [], 0
                if out:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return index.select("archive", "offset", "length").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
