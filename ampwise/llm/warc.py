"""Web archives (WARC 1.1, a gzip member for each record): writing and parallel reading.

Payloads that repeat are stored once. Of the pages with equal payloads of at least
``SHARED_BYTES`` bytes, the one with the smallest id is a ``response``; the
others are ``revisit`` records that refer to it and hold only headers. Rows that
repeat that smallest id are responses too.

Archives are read by byte ranges, so one large file keeps many tasks busy: a task
looks for the first bytes of a gzip member in its range, accepts a candidate
only if it decodes to a record header, and owns the records that start inside
the range, up to their end.

Files are opened through Arrow's file systems. Each task writes a file of its own
name; only files that the returned list names count, so those of lost or
repeated tasks do no harm. NULL payloads are empty, NULL ids and addresses stay NULL.
"""

from __future__ import annotations

import io
import uuid
import zlib
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampwise.llm.tables import stored

SHARED_BYTES = 100
#: With more ranges than this, tasks read several.
MAX_TASKS = 1 << 16
RANGE_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
RECORDS = ("record_id bigint, record_type string, refers_to bigint, target_uri string, payload_length bigint, "
           "payload_digest string, payload binary")
#: Payload bytes that leave a task at a time.
BATCH_BYTES = 8 << 20


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) -> record_id, target_uri, payload, payload_digest, refers_to."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256))
    long = F.octet_length("payload") >= SHARED_BYTES
    first = records.where(long).groupBy("payload_digest").agg(F.min("record_id").alias("first_id"))
    records = records.join(first, "payload_digest", "left")
    return records.withColumn("refers_to", F.when(F.col("record_id") != F.col("first_id"), F.col("first_id"))).drop("first_id")


def _record(row) -> bytes:
    payload = b"" if pd.notna(row.refers_to) else bytes(row.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if pd.notna(row.refers_to) else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(row.record_id) else row.record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    if pd.notna(row.refers_to):
        fields |= {"WARC-Refers-To": f"<urn:page:{row.refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if row.target_uri is not None:
        fields["WARC-Target-URI"] = quote(row.target_uri, safe=":/?#[]@!$&'()*+,;=%~")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes ``records`` (as from with_revisits) below ``folder``; returns the files: path, n_bytes, n_records."""

    def write(batches):
        system, at = fs.FileSystem.from_uri(folder)
        path, size, n, out = f"{at}/{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            if out is None:
                system.create_dir(at)
                out = system.open_output_stream(path, compression=None)
            for row in batch.astype({"record_id": "Int64", "refers_to": "Int64"}).itertuples():
                size += out.write(_record(row))
                n += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path.rpartition("/")[2]], "n_bytes": [size], "n_records": [n]})

    files = stored(records.mapInPandas(write, "path string, n_bytes bigint, n_records bigint"), "archive-list")
    return files.withColumn("path", F.concat(F.lit(folder.rstrip("/") + "/"), "path"))


def _member(file, at: int) -> tuple[bytes, int] | None:
    """The record that starts at ``at`` and its stored size, or None if none does."""
    file.seek(at)
    unpacker, parts, read, step = zlib.decompressobj(31), [], 0, 4096
    try:
        while not unpacker.eof:
            data = file.read(step)
            if not data:
                return None
            read, step = read + len(data), min(2 * step, 1 << 20)
            parts.append(unpacker.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), read - len(unpacker.unused_data)


def records_in_range(file, start: int, end: int):
    """Uncompressed records of a seekable file that start in [start, end)."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(4096)
        found = data.find(MAGIC)
        if found < 0:
            if len(data) < len(MAGIC):
                return
            at += len(data) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        if got := _member(file, at):
            yield got[0]
            at += got[1]
        else:
            at += 1


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    number = lambda x: int(x[10:-1]) if x and x[10:-1] else None
    return (number(fields["WARC-Record-ID"]), fields["WARC-Type"], number(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"),
            length, fields["WARC-Payload-Digest"].removeprefix("sha256:"), payload)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``files`` (path, n_bytes) -> a row for each record. payload_length and
    payload_digest describe the full payload, as the headers state them; ``payload`` is what the record holds."""
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = files.select("path", "n_bytes", starts.alias("start"))
    # A stated number: by their few bytes, Spark would merge all ranges into one task.
    ranges = ranges.repartition(min(max(1, ranges.count()), MAX_TASKS))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                system, at = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(at) as raw:
                    for record in records_in_range(io.BufferedReader(raw, 1 << 20), start, start + range_bytes):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > BATCH_BYTES:
                            yield frame(rows)
                            rows, size = [], 0
                    yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"record_id": "Int64", "refers_to": "Int64"})

    return ranges.mapInPandas(read, RECORDS)
