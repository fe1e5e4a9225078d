"""Sharded WARC archives of web pages: written, committed through a manifest, and read back.

Records are range-sorted by URL, so each task writes one stretch of the order.  It rolls to a new file when the
compressed size is reached, builds all headers and digests anew from the payload, and writes under a temporary name
that no other attempt uses.  A finished file is renamed to its final name, and the manifest lists the files of the
attempts that succeeded.  Readers go by the manifest, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.shared import stored

FILE_BYTES = 256 << 20
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
PAGE_NAMES = uuid.UUID("6f1c6f6e-8a0d-5d6c-9a43-0a3c1f3b5d10")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, digest, size, refers_to): of pages with equal payloads of at least ``least_bytes``, the
    one with the largest page_id keeps the payload and the others refer to it.

    A null html is an empty payload.  Rows that repeat the largest page_id with the same payload all keep it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    copies = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = rows.join(stored(copies.where("n > 1").drop("n"), "payload-copies"), "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("last")), F.col("last"))
    rows = rows.withColumn("refers_to", refers).drop("last")
    return rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))


def record_name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(PAGE_NAMES, str(page_id))}>"


def record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record; a revisit carries headers only.  The X- headers keep page ids and the payload's size."""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["size"]
    block += row["payload"] or b""
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": record_name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "X-Payload-Length": str(row["size"]),
    }
    if row["page_id"] is not None:
        headers["X-Page-ID"] = str(row["page_id"])
    if row["refers_to"] is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_name(row["refers_to"]), "X-Refers-To-Page": str(row["refers_to"])}
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Shard:
    """A file being written under a temporary name."""

    def __init__(self, system: fs.FileSystem, folder: str, name: str):
        self.system, self.final, self.open_name = system, f"{folder}/{name}", f"{folder}/.{uuid.uuid4().hex}-{name}"
        self.stream = system.open_output_stream(self.open_name, compression=None)
        self.name, self.records, self.bytes, self.digest = name, 0, 0, hashlib.sha256()

    def add(self, raw: bytes) -> None:
        member = gzip.compress(raw, 6, mtime=0)
        self.stream.write(member)
        self.digest.update(member)
        self.records += 1
        self.bytes += len(member)

    def commit(self) -> dict:
        self.stream.close()
        self.system.move(self.open_name, self.final)
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0) -> DataFrame:
    """Write a record per page below ``folder`` (a path or URI on storage that all executors share) and return the
    manifest, which is also stored there as Parquet.  ``date`` is the records' WARC-Date, so reruns write equal files."""
    schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(f"{folder}/archives")
        system.create_dir(path, recursive=True)
        part, done, shard = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for i in range(len(batch)):
                if shard is None:
                    shard = Shard(system, path, f"pages-{part:06d}-{len(done):04d}.warc.gz")
                shard.add(record(batch.slice(i, 1).to_pylist()[0], date))
                if shard.bytes >= file_bytes:
                    done.append(shard.commit())
                    shard = None
        yield pa.RecordBatch.from_pylist(done + ([shard.commit()] if shard else []), schema)

    rows = with_revisits(pages, least_bytes)
    ordered = rows.repartitionByRange("url", "page_id").sortWithinPartitions("url", "page_id", "digest")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the manifest's files.  Each response's payload is digested again; a mismatch is an error."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(f"{folder}/archives")
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            held: list[dict] = []
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as file:
                for row in parse(file):
                    held.append(row)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
            yield pa.RecordBatch.from_pylist(held, schema)

    # The list of files is small, so without a number adaptive execution would give all archives to one task.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, RECORDS)


def parse(file: gzip.GzipFile) -> Iterator[dict]:
    while file.readline():  # the version line
        headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(file.readline, b"\r\n"))
        block = file.read(int(headers["Content-Length"]))
        file.read(4)
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.split(b"\r\n\r\n", 1)[1]
        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
        yield {
            "page_id": int(headers["X-Page-ID"]) if "X-Page-ID" in headers else None,
            "url": headers["WARC-Target-URI"],
            "payload_bytes": int(headers["X-Payload-Length"]),
            "payload_digest": digest,
            "record_type": headers["WARC-Type"],
            "refers_to": int(headers["X-Refers-To-Page"]) if "X-Refers-To-Page" in headers else None,
        }


def archived(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write the pages and read them back."""
    return read_archives(write_archives(pages, folder, date), folder)
