"""Web pages as WARC records in ZIP-packaged archives, and back.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``,
where every record is a gzip member of its own, and ``indexes/records.jsonl``,
which gives each record's page, offset and length.  Records are read by byte
ranges, the archive is never unpacked.

A payload is written once.  The page with the smallest id holds it; pages of
equal payload are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import time
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm.storage import file_system
from gamelake.llm.zip_reader import ZipReader

DATA, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long"
READ_BYTES = 4 << 20   # compressed records fetched at once
BATCH_BYTES = 16 << 20  # payload handed to Spark at once


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit one if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[^!-~]+', lambda m: quote(m[0]), url or '') or 'about:blank'}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; a response's payload is measured and hashed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if fields[name] == "<urn:page:None>" else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None,
            "payload": None if revisit else payload}


class _Sink(io.RawIOBase):
    """What ``zipfile`` needs of a stream that only grows."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        return self.stream.write(bytes(data))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str | None = None) -> None:
    """Write a record per row of (page_id, url, html), one archive per task.

    Only payloads of at least ``least_bytes`` are shared.  A null html is an
    empty payload, a null url becomes about:blank.  Rows that repeat a
    payload's smallest page_id are responses too; a row without an id can
    revisit but is never referred to.  Other columns are not looked at.
    """
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = file_system(path)
        archive, index, at = None, [], 0
        for batch in batches:
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.wacz"
                    fs.create_dir(folder, recursive=True)
                    stream = fs.open_output_stream(f"{folder}/{name}")
                    archive = zipfile.ZipFile(_Sink(stream), "w", zipfile.ZIP_STORED)
                    data = archive.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
                packed = gzip.compress(record(page_id, url, payload, None if page_id == first else first, date), 1, mtime=0)
                data.write(packed)
                index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(packed)}))
                at += len(packed)
        if archive is not None:
            data.close()
            archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            archive.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{path}/{name}"], "records": [len(index)]})

    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                       F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    keyed = own.withColumn("digest", F.sha1("payload"))
    firsts = keyed.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    (keyed.join(firsts, "digest", "left").select("page_id", "url", "payload", "first")
     .mapInArrow(write, MANIFEST).write.mode("errorifexists").parquet(f"{path}/manifest"))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``: page_id, url, payload_bytes,
    payload_digest (both of the full payload), record_type, refers_to and, if
    asked for, the payload (null for revisits)."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + ", payload binary" * with_payload)
    layout = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (p for b in batches for p in b.column(0).to_pylist()):
            archive = ZipReader(source)
            base, _ = archive.locate(DATA)
            index = [json.loads(x) for x in archive.read(*archive.locate(INDEX)).splitlines()]
            rows, held, first = [], 0, 0
            while first < len(index):
                start, last = index[first]["offset"], first + 1
                while last < len(index) and index[last]["offset"] + index[last]["length"] - start <= READ_BYTES:
                    last += 1
                data = archive.read(base + start, index[last - 1]["offset"] + index[last - 1]["length"] - start)
                for entry in index[first:last]:
                    at = entry["offset"] - start
                    rows.append(parse_record(gzip.decompress(data[at:at + entry["length"]])))
                    held += len(rows[-1]["payload"] or b"") if with_payload else 0
                    if held >= BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, held = [], 0
                    elif not with_payload:
                        del rows[-1]["payload"]
                first = last
            if rows:
                yield pa.RecordBatch.from_pylist(rows, layout)

    archives = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
