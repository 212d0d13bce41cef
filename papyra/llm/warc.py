"""WARC archives with an index, written and read by byte ranges in parallel tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, stored
from papyra.session import scratch_path

INDEX = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, file string, offset bigint, length bigint"
INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload or, with ``refers_to``, a revisit without it."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of one record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])][len(HTTP_HEAD):]


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the index, one row per page.

    The payload is the html in UTF-8, a null html being empty.  Of equal payloads of ``least_bytes`` or
    more, the page with the largest id is the response and the others revisit it; rows that repeat that
    id are responses too.  Each task writes a file of its own, named anew on every attempt, and the index
    lists only files of tasks that succeeded.  ``folder`` must be a path or address that pyarrow's file
    systems can open from every executor.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    responses = stored(pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "responses")
    rows = pages.join(responses, "digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = html.encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    record = warc_record(page_id, url, payload, digest, refers_to, date)
                    out.write(record)
                    index.append((page_id, url, "response" if refers_to is None else "revisit", refers_to, len(payload), digest, name, at, len(record)))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*index) if index else [[]] * len(INDEX_ARROW), INDEX_ARROW)], schema=INDEX_ARROW)

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def read_warc(index: DataFrame, folder: str, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The records of ``index`` rows, read from ``folder``: the index columns, ``headers`` and ``payload``.

    Rows are sorted by file and offset; records that lie at most ``gap`` bytes apart are read in one
    request of up to ``most`` bytes, or of one record if that is longer.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            first = 0
            while first < len(files):
                last, end = first, offsets[first] + lengths[first]
                while (last + 1 < len(files) and files[last + 1] == files[first] and offsets[last + 1] - end <= gap
                       and offsets[last + 1] + lengths[last + 1] - offsets[first] <= most):
                    last += 1
                    end = max(end, offsets[last] + lengths[last])
                with system.open_input_file(f"{path}/{files[first]}") as source:
                    data = source.read_at(end - offsets[first], offsets[first])
                found = [read_record(data[o - offsets[first]:o - offsets[first] + n]) for o, n in zip(offsets[first:last + 1], lengths[first:last + 1])]
                part = batch.slice(first, last + 1 - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([list(h.items()) for h, _ in found], pa.map_(pa.string(), pa.string())),
                                                  pa.array([p for _, p in found], pa.binary())], names=[*batch.schema.names, "headers", "payload"])
                first = last + 1

    return index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, INDEX + ", headers map<string,string>, payload binary")


def archive_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = scratch_path(spark, "warc")
    records = read_warc(write_warc(read_table(spark, root, "pages"), folder), folder)
    refers_to = F.regexp_extract(F.col("headers")["WARC-Refers-To"], r"urn:page:(-?\d+)", 1).cast("long")
    return records.select("page_id", F.when(F.col("headers")["WARC-Type"] == "revisit", F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
                          F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
                          F.col("headers")["WARC-Type"].alias("record_type"), refers_to.alias("refers_to"))
