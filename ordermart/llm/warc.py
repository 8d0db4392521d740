"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Records are sorted by a hash of page and payload and cut into shards of equal hash ranges,
so the same pages always give the same files, with no sampled bounds. Each shard is written
as gzip members, one per record, and rolls to a new file at a compressed size. A file gets
its final name only when it is complete, and only files listed in the manifest count: what a
lost task left behind is never read.

A payload that several pages share is stored once; the other pages get ``revisit`` records
that name the page holding it.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import CHUNK_BYTES, shared_dir, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, n_records long, n_bytes long, sha256 string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix("urn:page:").partition("#")[0]
    return int(number) if number else None


def record_bytes(page_id: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record. ``copy`` tells repeated rows of a page apart; revisits omit the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_page_urn(page_id)}{f'#{copy}' if copy else ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else _page_urn(page_id),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{_page_urn(refers_to)}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _RollingFiles:
    """Files of one shard. Each is written under a temporary name and renamed when complete."""

    def __init__(self, folder: str, roll_bytes: int) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        self.roll_bytes, self.number, self.sink = roll_bytes, 0, None

    def add(self, shard: int, record: bytes) -> dict | None:
        if self.sink is None:
            self.path = f"{self.folder}/pages-{shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
            self.sink, self.digest = self.files.open_output_stream(self.temporary, compression=None), hashlib.sha256()
            self.n_records = self.n_bytes = 0
        member = gzip.compress(record, compresslevel=6, mtime=0)
        self.sink.write(member)
        self.digest.update(member)
        self.n_records, self.n_bytes = self.n_records + 1, self.n_bytes + len(member)
        return self.close() if self.n_bytes >= self.roll_bytes else None

    def close(self) -> dict | None:
        if self.sink is None:
            return None
        self.sink.close()
        self.files.move(self.temporary, self.path)
        self.sink, self.number = None, self.number + 1
        return {"path": self.path, "n_records": self.n_records, "n_bytes": self.n_bytes, "sha256": self.digest.hexdigest()}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 64 << 20,
    roll_bytes: int = 16 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; return the manifest.

    ``shard_bytes`` is the payload that one task writes, ``roll_bytes`` the compressed size
    at which it begins a new file. The manifest is also kept as Parquet in ``folder``.

    Of equal payloads of ``min_revisit_bytes`` or more, the page with the largest id keeps
    the payload; a row repeated in full revisits its first copy. A null html is an empty
    payload, a null url becomes the page's own URN, and a page without an id is archived like
    any other. No pages give an empty manifest; other columns of ``pages`` are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url"), F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    keys = stored(rows.select("page_id", "digest", F.octet_length("payload").alias("size")))
    shared = keys.where(F.col("size") >= min_revisit_bytes)
    holders = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 and refers_to is not null")
    revisits = shared.join(holders, "digest").where("not page_id <=> refers_to").select("page_id", "digest", "refers_to").distinct()
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = math.ceil(total / shard_bytes) or 1
    # A revisit's notice sorts just before its page, so no join has to move the payloads again.
    notices = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    position = F.xxhash64("page_id", "digest")
    share = (F.shiftright(position, 32) + (1 << 31)) * shards
    records = (
        rows.withColumn("refers_to", F.lit(None).cast("long"))
        .union(notices)
        .withColumn("position", position)
        .withColumn("shard", F.shiftright(share, 32).cast("int"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("position", "page_id", "digest", F.col("payload").isNotNull(), "url")
    )
    files, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, before, copy, holder, done = _RollingFiles(folder, roll_bytes), None, 0, None, []
        for batch in batches:
            for one in range(batch.num_rows):
                row = {name: batch.column(name)[one].as_py() for name in batch.schema.names}
                key = (row["page_id"], row["digest"])
                if row["payload"] is None:
                    before, copy, holder = key, -1, row["refers_to"]
                    continue
                if key != before:
                    before, copy, holder = key, -1, None
                copy += 1
                repeats = copy > 0 and len(row["payload"]) >= min_revisit_bytes and row["page_id"] is not None
                refers_to = row["page_id"] if holder is None and repeats else holder
                done.append(out.add(row["shard"], record_bytes(row["page_id"], copy, row["url"], row["payload"], refers_to, refers_to is not None, date)))
        complete = [file for file in [*done, out.close()] if file]
        names = ["path", "n_records", "n_bytes", "sha256"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([file[name] for file in complete], kind) for name, kind in zip(names, kinds, strict=True)], names)

    manifest = f"{folder}/manifest"
    records.select("shard", "page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _records(stream) -> Iterator[dict]:
    """Parse the records of one uncompressed archive stream, checking every digest."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if _digest(block) != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        revisit = headers["warc-type"] == "revisit"
        if not revisit and (len(payload) != length or _digest(payload) != headers["warc-payload-digest"]):
            raise ValueError(f"damaged payload of {headers['warc-record-id']}")
        yield {
            "page_id": _page_of(headers["warc-record-id"]),
            "url": headers["warc-target-uri"],
            "record_type": headers["warc-type"],
            "refers_to": _page_of(headers.get("warc-refers-to")),
            "payload_bytes": length,
            "payload_digest": b16encode(b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))).decode().lower(),
            "payload": None if revisit else payload,
        }


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the archives in ``folder`` that ``manifest`` lists, one row each.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload,
    for revisits too, whose own ``payload`` is null. A damaged file fails the job.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = fs.FileSystem.from_uri(folder)[0] if ":" in folder else fs.LocalFileSystem()
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows, size = [], 0
            with files.open_input_file(path) as source, gzip.GzipFile(fileobj=source) as stream:
                for record in _records(stream):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    n_files = manifest.count() or 1
    return manifest.select("path").repartition(n_files).mapInArrow(read, RECORD)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record holds."""
    folder = shared_dir(spark)
    manifest = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
