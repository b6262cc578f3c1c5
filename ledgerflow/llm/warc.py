"""Web archives: pages written as WARC records, indexed, and read back by byte ranges.

Each task writes one archive file to shared storage, record by record, and returns an index
row for every record: file, offset, length, URL and digest. Only files named by the index
count, so a repeated or lost task leaves no records behind in the result. Reading takes the
index rows of interest in order of file and offset and fetches neighbours in one request.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.materialize import materialize
from ledgerflow.session import new_run_dir

INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string, record_type string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _header(value: str | None) -> str:
    """A header value on one line; line ends and control characters in URLs are escaped."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in value or "")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC/1.1 record in a gzip member of its own, dated when it is written.

    A response holds an HTTP response with the payload as its body; a revisit has no block of its own.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {now}",
             f"WARC-Target-URI: {_header(url)}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             f"X-Payload-Length: {len(payload)}", f"X-Page-ID: {'' if page_id is None else page_id}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page: {refers_to}"]
    else:
        lines.append("Content-Type: application/http;msgtype=response")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = b"" if revisit else http.encode() + payload
    lines.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """Headers and payload of a record; a response's digest and length are taken from its payload."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    response = headers["WARC-Type"] == "response"
    payload = block.partition(b"\r\n\r\n")[2]
    stored = base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2]).hex()
    digest = hashlib.sha1(payload).hexdigest() if response else stored
    if digest != stored:
        raise ValueError(f"payload of page {headers['X-Page-ID']} doesn't match its digest")
    return {"page_id": int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None, "url": headers["WARC-Target-URI"],
            "payload_bytes": len(payload) if response else int(headers["X-Payload-Length"]), "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": None if response else int(headers["X-Refers-To-Page"]),
            "payload": payload if response else None}


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """pages (page_id, url, payload) with digest and, for later copies of a payload, the page kept in full."""
    rows = pages.withColumn("payload_digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    repeated = (rows.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                .where("copies > 1").select(F.col("payload_digest").alias("repeated"), "original"))
    joined = rows.join(repeated, F.col("payload_digest") == F.col("repeated"), "left")
    return joined.select("page_id", "url", "payload", "payload_digest",
                         F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write a record for every page and return the index of the archives.

    Of pages with equal payloads of at least least_bytes, the one with the largest id is a
    response and the others are revisits that refer to it; all other pages are responses.
    folder must be storage that every worker can write (default: a new folder under
    spark.checkpoint.dir). A null payload is empty. Rows that repeat the largest id are all
    responses, as are copies of which none has an id; a page without an id can be a revisit.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page, url, payload, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                record = record_bytes(page, url, payload, digest, original, original is not None)
                out.write(record)
                rows.append((page, url, name, offset, len(record), digest, "response" if original is None else "revisit"))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        if out:
            out.close()

    names = [c.split()[0] for c in INDEX.split(", ")]
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in INDEX.split(", ")])
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"))
    index = _with_originals(rows, least_bytes).mapInArrow(run, INDEX)
    return materialize(index, "archive-index").withColumn("folder", F.lit(folder))


def coalesced(ranges: Iterable[tuple[int, int]], gap: int, most: int) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges in requests: neighbours at most gap bytes apart are read
    together, up to `most` bytes; a longer record is a request of its own."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > gap or offset + length - group[0][0] > most):
            yield group[0][0], sum(group[-1]) - group[0][0], group
            group = []
        group.append((offset, length))
    if group:
        yield group[0][0], sum(group[-1]) - group[0][0], group


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 1 << 23, share: int = 1 << 26) -> DataFrame:
    """The records that an index (or any selection of its rows) names, parsed and verified.

    Index rows are dealt out by file and stretches of `share` bytes, so a large file is read
    by several tasks, and sorted by offset; each request covers neighbouring records. An
    empty selection gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            start = 0
            while start < len(rows):
                end = start
                while end < len(rows) and rows[end][:2] == rows[start][:2]:
                    end += 1
                folder, file = rows[start][:2]
                if opened != (folder, file):
                    system, path = _open_folder(folder)
                    opened, source = (folder, file), system.open_input_file(f"{path}/{file}")
                for first, size, group in coalesced((r[2:4] for r in rows[start:end]), gap, most):
                    data = source.read_at(size, first)
                    yield pa.RecordBatch.from_pylist([parse_record(data[o - first:o - first + n]) for o, n in group], schema=schema)
                start = end

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORDS.split(", ")])
    stretch = F.floor(F.col("offset") / F.lit(share))
    # a fixed number of partitions: by the index's own small size they would be merged into one
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "folder", "file", stretch).sortWithinPartitions("folder", "file", "offset")
            .select("folder", "file", "offset", "length").mapInArrow(run, RECORDS))
