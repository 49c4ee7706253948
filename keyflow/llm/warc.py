"""Web archives (WARC) as tables of payload chunks.

A payload is written and read as rows of a record id, a chunk number and at
most CHUNK bytes, so that no task holds a whole record.  The reader carries the
length and SHA-256 of the payload so far from chunk to chunk; the last chunk
has those of the whole.  Of records with equal payloads only one is stored; the
others revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import IO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.session import run_folder

CHUNK = 1 << 20
# Archives are closed when they reach this size.
ARCHIVE = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"

CHUNKS = (
    "page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, "
    "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean"
)


def page_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``payload``, its length and digest, and ``refers_to``.

    Of pages with equal payloads of ``least`` bytes or more, the smallest
    ``page_id`` keeps the payload and the others refer to it.  A null html is
    an empty payload.  A page with a null id can refer to others, but none to it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    repeated = stored(
        rows.where(F.col("payload_bytes") >= least)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "warc-repeats",
    )
    repeats = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(repeated, F.col("payload_digest") == F.col("digest"), "left").select(*rows.columns, repeats.alias("refers_to"))


def record_head(row: object, date: str) -> bytes:
    """The headers of a record, up to its payload.  The record of a page without an id gets a random one."""
    revisit = pd.notna(row.refers_to)
    record = f"{RECORD}{row.page_id}" if pd.notna(row.page_id) else uuid.uuid4().urn
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    length = len(http) + (0 if revisit else row.payload_bytes)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{record}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row.url or record, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{row.payload_digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {length}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD}{row.refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*lines, "", http]).encode()


def write_archives(records: DataFrame, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Write ``page_records`` as gzipped WARC files into ``folder``; returns ``path`` and ``records`` of each file.

    ``folder`` must be one that every executor reaches (a URI that pyarrow
    opens).  Each attempt of a task writes files of its own, and only those of
    the attempts that Spark accepted are listed, so a lost executor leaves
    unlisted files at worst.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    kept = F.when(F.col("refers_to").isNull(), F.col("payload"))
    numbers = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.octet_length(kept) / chunk).cast("int") - 1))
    chunks = records.withColumn("chunk", F.explode(F.coalesce(numbers, F.array(F.lit(0))))).select(
        # As text, since pandas rounds large numbers beside nulls.
        F.col("page_id").cast("string").alias("page_id"), F.col("refers_to").cast("string").alias("refers_to"),
        "url", "payload_bytes", "payload_digest", "chunk",
        F.substring(kept, F.col("chunk") * chunk + 1, F.lit(chunk)).alias("data"),
        (F.col("chunk") == F.coalesce(F.array_max(numbers), F.lit(0))).alias("last"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        out, path, size, records, files = None, "", 0, 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, size, records = posixpath.join(folder, name), 0, 0
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(posixpath.join(base, name), compression=None)
                if row.chunk == 0:
                    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
                    size += out.write(packed.compress(record_head(row, date)))
                size += out.write(packed.compress(row.data or b""))
                if row.last:
                    size += out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                    records += 1
                    if size >= ARCHIVE:
                        out.close()
                        out = files.append((path, records))
        if out is not None:
            out.close()
            files.append((path, records))
        yield pd.DataFrame(files, columns=["path", "records"])

    return stored(chunks.mapInPandas(write, "path string, records long"), "warc-files")


def headers(stream: IO[bytes]) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def page_number(record: str | None) -> int | None:
    name = (record or "").strip("<>")
    return int(name.removeprefix(RECORD)) if name.startswith(RECORD) else None


def chunk_table(rows: list[tuple]) -> pd.DataFrame:
    """Rows of CHUNKS as a table whose nullable ids stay exact."""
    columns = dict(zip([field.split()[0] for field in CHUNKS.split(", ")], map(list, zip(*rows))))
    return pd.DataFrame(columns | {name: pd.array(columns[name], dtype="Int64") for name in ("page_id", "refers_to")})


def archive_chunks(stream: IO[bytes], most: int) -> Iterator[tuple]:
    """Rows of CHUNKS of one archive, in order, with at most ``most`` bytes each."""
    while version := stream.readline():
        if not version.strip():
            continue
        warc = headers(stream)
        start = stream.tell()
        stream.readline()  # the HTTP status
        http = headers(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        about = (
            page_number(warc["warc-record-id"]), warc["warc-type"], warc["warc-target-uri"],
            page_number(warc.get("warc-refers-to")), int(http["content-length"]),
            warc["warc-payload-digest"].removeprefix("sha256:"),
        )
        digest, size, chunk = hashlib.sha256(), 0, 0
        while chunk == 0 or left:
            data = stream.read(min(left, most))
            if len(data) < min(left, most):
                raise EOFError(f"record {about[0]} ends early")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield (*about, chunk, data, size, digest.hexdigest(), not left)
            chunk += 1


def read_archives(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table (see CHUNKS) of the archives named in ``path``, one task for each archive."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, size = [], 0
                for row in archive_chunks(stream, chunk):
                    rows.append(row)
                    size += len(row[7]) + 500
                    if size > 8 * CHUNK:
                        yield chunk_table(rows)
                        rows, size = [], 0
                if rows:
                    yield chunk_table(rows)

    return files.select("path").repartition(max(1, files.count())).mapInPandas(read, CHUNKS)


def archive_pages(pages: DataFrame, least: int = 100, chunk: int = CHUNK) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and return their chunk table as read back."""
    folder = run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(page_records(pages, least), folder, chunk), chunk)
