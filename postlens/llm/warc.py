"""Web archives (WARC) written and read through an index of byte ranges.

Writing tasks compress every record on its own and give one index row for it: file,
offset, length, URL and digest.  Readers take the index rows that they want, sort them by
place, merge neighbouring ranges and read each merged range at once.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import file_system, stored
from postlens.session import maybe_broadcast

FILE_BYTES = 1_000_000_000  # a new archive file begins beyond this size
READ_BYTES = 8_000_000  # most bytes of one merged read, unless a single record is larger
GAP_BYTES = 64_000  # unwanted bytes between two records that a merged read may skip over
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("refers_to", pa.int64())])


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit without payload that names
    the record holding it.  Control characters of a URL are percent-encoded."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one compressed record; a revisit's payload is
    NULL, its digest and length are those of the full payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload": None if revisit else payload, "refers_to": number("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages (page_id, url, html)`` into archive files
    in the shared ``folder`` and return the stored index.

    Of records with equal payloads of at least ``least_revisit_bytes``, the one with the
    largest page_id is the response and the others revisit it; all other records are
    responses.  A NULL html is an empty payload, rows without page_id are responses, and
    rows that repeat the response's page_id are responses too.  A task that runs again
    writes new files and only its last run's files are in the index.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = stored(
        pages.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", F.sha1("html").alias("digest")),
        "payload-digests")
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low"))
    revisits = (
        digests.join(holders.where("low < refers_to"), "digest").where("page_id < refers_to")
        .select("page_id", "refers_to", "digest").distinct()
    )
    # The digest keeps apart rows that share a page_id but not a payload.
    records = pages.withColumn("digest", F.sha1("html")).join(
        maybe_broadcast(stored(revisits, "revisits"), 200_000), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        out, name = None, ""
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                record = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"],
                                      row["refers_to"], date)
                index.append({
                    "page_id": row["page_id"], "url": row["url"], "payload_digest": row["digest"],
                    "record_type": "response" if row["refers_to"] is None else "revisit",
                    "file": name, "offset": out.tell(), "length": len(record)})
                out.write(record)
            yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)
        if out:
            out.close()

    schema = "page_id bigint, url string, payload_digest string, record_type string, file string, offset bigint, length bigint"
    return stored(records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, schema), "warc-index")


def merged_ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge record places ``(file, offset, length)``, sorted, into reads ``(file, begin,
    end, records)``."""
    file, begin, end, records = None, 0, 0, []
    for name, offset, length in rows:
        if records and (name != file or offset > end + GAP_BYTES or offset + length - begin > READ_BYTES):
            yield file, begin, end, records
            records = []
        if not records:
            file, begin, end = name, offset, 0
        records.append((offset, length))
        end = max(end, offset + length)
    if records:
        yield file, begin, end, records


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to: page_id, url, record_type,
    payload_digest, payload_bytes, payload and refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        places = ((r["file"], r["offset"], r["length"]) for b in batches for r in b.to_pylist())
        source, opened = None, None
        for file, begin, end, records in merged_ranges(places):
            if file != opened:
                source, opened = system.open_input_file(f"{path}/{file}"), file
            data = source.read_at(end - begin, begin)
            yield pa.RecordBatch.from_pylist(
                [parse_record(data[o - begin : o - begin + n]) for o, n in records], RECORD_SCHEMA)

    schema = ("page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
              "payload binary, refers_to bigint")
    # A number of its own: index rows are small, the records behind them are not.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, schema)
