"""Web pages as WARC archives with an index, and reads of selected records.

Every record is a gzip member of its own.  The index is a table with the file,
offset, length, URL and payload digest of each record; only records in it
count, so a task that fails and runs again leaves no doubles.  Selected
records are read in the order of their offsets, neighbours in one request.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.session import run_folder

# Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Records of one file this close together are read in one request, of at most so many bytes.
GAP_BYTES, REQUEST_BYTES = 64 << 10, 8 << 20
STRETCH_BYTES = 64 << 20

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, url string, payload_digest string, record_type string, file string, offset bigint, length bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")


def warc_record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes,
                original: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that refers to ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from one record; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``path`` and return their index.

    ``path`` is a folder that all executors reach.  Among equal payloads of at
    least ``LEAST_SHARED_BYTES`` the one of the largest page id is stored as
    response and the others refer to it; rows that repeat that page are
    responses too.  A missing html is an empty payload.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit("").cast("binary"))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    originals = records.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(
        F.col("digest").alias("_digest"), "_original")
    original = F.when(F.col("_original") != F.col("page_id"), F.col("_original"))
    linked = records.join(originals, F.col("digest") == F.col("_digest"), "left").withColumn("original", original).select(
        "page_id", "url", "digest", "size", "original",
        F.when(F.col("original").isNull(), F.col("payload")).otherwise(F.lit("").cast("binary")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, out = "", None
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    member = gzip.compress(warc_record(
                        page["page_id"], page["url"], page["digest"], page["size"], page["payload"], page["original"], date), 6)
                    rows.append((page["page_id"], page["url"], page["digest"],
                                 "response" if page["original"] is None else "revisit", name, out.tell(), len(member)))
                    out.write(member)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()])],
                        names=["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    linked.mapInArrow(run, INDEX).write.parquet(f"{path}/index")
    return pages.sparkSession.read.parquet(f"{path}/index")


def requests(rows: list[tuple[str, int, int]]) -> Iterator[list[int]]:
    """Group sorted ``(file, offset, length)`` rows into one request each; yields their row numbers."""
    group: list[int] = []
    for i, (file, offset, length) in enumerate(rows):
        if group:
            first, last = rows[group[0]], rows[group[-1]]
            if file != last[0] or offset - last[1] - last[2] > GAP_BYTES or offset + length - first[1] > REQUEST_BYTES:
                yield group
                group = []
        group.append(i)
    if group:
        yield group


def read_records(selected: DataFrame, path: str) -> DataFrame:
    """The records of the index rows ``selected``, with payloads; a row selected twice is read twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                           ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for group in requests(rows):
                file, start, _ = rows[group[0]]
                with store.open_input_file(f"{folder}/{file}") as archive:
                    end = max(rows[i][1] + rows[i][2] for i in group)
                    data = archive.read_at(end - start, start)
                found = [parse_record(gzip.decompress(data[rows[i][1] - start:][:rows[i][2]])) for i in group]
                yield pa.RecordBatch.from_pylist(found, schema=types)

    # Stretches of a file, so that a large archive is read by several tasks.  Their number is
    # fixed: adaptive execution would go by the few bytes of the index and leave all to one task.
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = selected.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return rows.mapInArrow(run, RECORD)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read every record back and report what it holds.

    Size and digest of a response are those of the payload that was read; a
    revisit states them in its headers.
    """
    path = run_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    payload = F.col("payload")
    return read_records(index, path).select(
        "page_id", F.coalesce(F.octet_length(payload).cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1(payload), F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
