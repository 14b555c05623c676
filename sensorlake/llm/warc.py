"""Web archives: one gzip member per WARC record, written and read in parallel.

Each task writes its own file and reports it; only reported files belong to the
archive, so what a lost or repeated task leaves behind is never read. Reading is
splittable: a task scans a byte range for the gzip magic number, decodes the first
bytes of each candidate to see that a WARC header begins there, and owns the
records that start inside its range, reading the last one to its end.

Archives of other writers read alike, if they too compress each record by itself, as
the format recommends.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorlake.llm.storage import saved
from sensorlake.session import run_folder

REVISIT_BYTES = 100
SPLIT_BYTES = 8 << 20
#: Beyond this many splits, a task reads several.
MOST_TASKS = 20_000
STEP = 16 << 10
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url: str, payload: bytes, refers_to, date: str) -> bytes:
    """One compressed record; a revisit holds the HTTP header alone."""
    revisit = not pd.isna(refers_to)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{_number(page_id)}>"),
        ("WARC-Date", date), ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%")),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        *([("WARC-Refers-To", f"<urn:page:{_number(refers_to)}>"), ("WARC-Profile", PROFILE)] if revisit else []),
        ("Content-Type", "application/http; msgtype=response")]
    block += b"" if revisit else payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _number(value) -> str:
    return "" if pd.isna(value) else str(int(value))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` below ``folder``; returns the files as ``path, bytes``.

    Of equal payloads of 100 bytes or more the smallest ``page_id`` is stored and
    the others refer to it; rows repeated under that id are all stored, and so is
    every row of a group without ids. ``folder`` is storage that all executors
    share: a local path or a URI of a store that Arrow can open.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("n")) \
        .where(F.col("n") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("m")) \
        .where("m > 1").drop("m")
    marked = rows.join(first, "digest", "left").select("page_id", "url", "payload", F.when(
        ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    size += out.write(_record(row.page_id, row.url, row.payload, row.refers_to, date))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    return saved(marked.mapInPandas(write, "path string, bytes long"), "warc-files")


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _next_record(file, at: int, end: int) -> int | None:
    """The first record that starts from ``at`` on and before ``end``."""
    while at < end:
        file.seek(at)
        data = file.read(STEP)
        i = data.find(MAGIC)
        while 0 <= i < end - at:
            if len(data) - i < STEP // 4:
                file.seek(at + i)
                near = file.read(STEP)
            else:
                near = data[i:]
            if _starts_record(near):
                return at + i
            i = data.find(MAGIC, i + 1)
        if len(data) < STEP:
            return None
        at += len(data) - len(MAGIC) + 1
    return None


def records(file, start: int, end: int) -> Iterator[bytes]:
    """The uncompressed records that start in a byte range."""
    at = start
    while (at := _next_record(file, at, end)) is not None:
        file.seek(at)
        member, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not member.eof and (data := file.read(STEP)):
                parts.append(member.decompress(data))
                used += len(data)
        except zlib.error:
            parts = []
        if member.eof:
            yield b"".join(parts)
            at += used - len(member.unused_data)
        else:
            at += 1


READ = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, "
        "record_id string, refers_to_id string")


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, value in re.findall(r"^([\w-]+):(.*?)\r?$", head.decode(errors="replace"), re.M)}
    kind, payload, size = fields.get("warc-type"), block[:int(fields.get("content-length", len(block)))], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"^Content-Length:\s*(\d+)", http, re.I | re.M)
    if kind == "revisit":
        payload, size = None, int(size[1]) if size else None
    else:
        size = len(payload)
    of = lambda name: value.strip("<>") if (value := fields.get(name)) is not None else None
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"urn:page:(-?\d+)", of(name) or "")) else None
    digest = fields.get("warc-payload-digest")
    return (number("warc-record-id"), of("warc-target-uri"), kind, number("warc-refers-to"), size,
            digest and digest.removeprefix("sha256:"), payload, of("warc-record-id"), of("warc-refers-to"))


def archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Existing archive files as ``path, bytes``, by a path or pattern that Spark can list; none is opened."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"), F.col("length").alias("bytes"))


def read_archive(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of ``files`` (``path, bytes``), those about the crawl included.

    ``page_id`` and ``refers_to`` are known for archives of :func:`write_archive`; others name their
    records by ``record_id`` and ``refers_to_id``. The payload is what follows the HTTP header, as
    stored, or the whole block without one. A revisit has no payload of its own, and its size is
    null where its HTTP header doesn't tell. Digests other than SHA-256 keep their algorithm's name."""
    splits = files.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split in batch.itertuples():
                store, path = fs.FileSystem.from_uri(split.path)
                with store.open_input_file(path) as file:
                    rows = []
                    for record in records(file, split.start, split.start + split_bytes):
                        rows.append(_parsed(record))
                        if len(rows) == 500:
                            yield _frame(rows)
                            rows = []
                    yield _frame(rows)

    # A list of splits is tiny, whatever it stands for: without a number Spark would give it to one task.
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return splits.repartition(min(int(tasks), MOST_TASKS)).mapInPandas(read, READ)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in READ.split(", ")])
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as an archive in the session's shared folder and read it back."""
    return read_archive(write_archive(pages, run_folder(pages.sparkSession, "warc")))
