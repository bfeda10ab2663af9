"""Web pages as WARC archives with one gzip member per record and an offset index.

Crawlers often deliver an archive as one gzip stream, in which no record can be
reached without inflating all before it. The normaliser inflates such a stream once,
writes every record as a member of its own, and lists the members' offsets in a file
beside the archive. Equal payloads are stored once: other pages revisit them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import attempt_file, dealt_files, open_file, saved, write_file
from tessera.session import scratch_path

FILE_BYTES = 256 << 20
_FILES = "file string, n_records long"


def record_urn(page_id: int) -> str:
    """The record id of a page."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 64))}>"


def page_of(urn: str) -> int:
    """The page id in a record id."""
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >= 1 << 63 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without it when ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_urn(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_urn(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The raw header lines up to the empty one, and their values by lower-case name."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    pairs = (x.decode().partition(":") for x in lines[1:])
    return b"".join(lines) + line, {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, header bytes, block) of every record in an inflated archive."""
    while True:
        head, headers = _headers(stream)
        if not head.strip():
            if not head:
                return
            continue
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, head, block


def normalise(source: str, target: str) -> int:
    """Rewrite the archive ``source`` with one gzip member per record, and ``target``.idx beside it; returns the records."""
    index = []

    def members() -> Iterator[bytes]:
        offset = 0
        with open_file(source) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for headers, head, block in read_records(stream):
                member = gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)
                index.append({"offset": offset, "length": len(member), "id": headers["warc-record-id"], "type": headers["warc-type"]})
                offset += len(member)
                yield member

    write_file(target, members())
    write_file(f"{target}.idx", (json.dumps(x).encode() + b"\n" for x in index))
    return len(index)


def read_member(archive: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(record headers, HTTP headers, payload) of the record at ``offset``."""
    import io

    archive.seek(offset)
    headers, _, block = next(read_records(io.BytesIO(gzip.decompress(archive.read(length)))))
    inner = io.BytesIO(block)
    _, http = _headers(inner)
    return headers, http, inner.read()


def write_streams(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html, ...)`` as WARC files of one gzip stream each; returns (file, n_records).

    Of pages with equal payloads of at least ``min_bytes`` bytes the largest page_id is the response and the others
    revisit it. Null html is an empty payload, a null url about:blank. Rows with a null page_id are left out: a
    record needs an id. Rows repeating a page_id and html are written again with the same type. Other columns are
    ignored.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    kept = pages.where(F.octet_length("html") >= min_bytes).groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    kept = kept.where("least < refers_to").select("sha", "refers_to")
    revisits = (pages.where(F.octet_length("html") >= min_bytes).select("page_id", "sha").join(kept, "sha")
                .where("page_id < refers_to").distinct())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in batches for row in zip(frame["page_id"], frame["url"], frame["html"], frame["refers_to"]))
        row = next(rows, None)
        while row is not None:
            written = 0

            def stream() -> Iterator[bytes]:
                nonlocal row, written
                packer, size = zlib.compressobj(1, wbits=31), 0
                while row is not None and size < FILE_BYTES:
                    page_id, url, html, refers_to = row
                    record = warc_record(int(page_id), url, html.encode(), None if pd.isna(refers_to) else int(refers_to), date)
                    written, size = written + 1, size + len(record)
                    yield packer.compress(record)
                    row = next(rows, None)
                yield packer.flush()

            file = attempt_file(folder, "stream", ".warc.gz")
            write_file(file, stream())
            yield pd.DataFrame({"file": [file], "n_records": [written]})

    records = pages.join(revisits, ["page_id", "sha"], "left").select("page_id", "url", "html", F.col("refers_to").cast("string"))
    return saved(records.mapInPandas(run, _FILES), "warc-streams")


def normalise_files(files: DataFrame, folder: str) -> DataFrame:
    """Normalise every listed archive into ``folder``; returns the new list (file, n_records)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for source in frame["file"]:
                target = attempt_file(folder, "pages", ".warc.gz")
                yield pd.DataFrame({"file": [target], "n_records": [normalise(source, target)]})

    return saved(dealt_files(files).mapInPandas(run, _FILES), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record, found through the indexes.

    A stored payload that differs from its digest or length raises an error.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for frame in batches:
            for file in frame["file"]:
                with open_file(f"{file}.idx") as listed:
                    index = [json.loads(x) for x in listed.read().splitlines()]
                with open_file(file) as archive:
                    rows = []
                    for entry in index:
                        headers, http, payload = read_member(archive, entry["offset"], entry["length"])
                        digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
                        if entry["type"] == "response" and (digest, size) != (payload_digest(payload), len(payload)):
                            raise ValueError(f"{file}: the record at {entry['offset']} is damaged")
                        refers = page_of(headers["warc-refers-to"]) if "warc-refers-to" in headers else None
                        rows.append((page_of(entry["id"]), size, digest, entry["type"], refers))
                    yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    return dealt_files(files).mapInPandas(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to normalised WARC archives and read back."""
    streams = write_streams(spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "warc"))
    return read_archives(normalise_files(streams, scratch_path(spark, "warc")))
