"""Write pages to WARC archives with payload deduplication, and read archives back."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import part_files
from storelens.llm.rows import join_annotations, sanitize_text
from storelens.llm.warc_format import (
    CorruptArchiveError,
    Record,
    digest,
    pack_record,
    read_records,
)
from storelens.llm.workers import map_batches, records
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, date string, url string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 4


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, finding duplicates by digest so no task receives all their payloads."""
    pages = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("html")
    )
    join_key = F.struct("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    digests = pages.filter(F.octet_length("html") >= min_revisit_bytes).select(
        join_key.alias("key")
    )
    digests = materialize(digests).withColumn("digest", F.col("key.digest"))
    originals = (
        digests.groupBy("digest")
        .agg(F.max("key.page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup_join(digests, originals, ["digest"], "inner")
    revisits = duplicates.filter(~F.col("key.page_id").eqNullSafe(F.col("original")))
    annotations = materialize(revisits.select("key", "original").distinct())
    return join_annotations(
        pages,
        join_key,
        annotations,
        lambda annotation: {"refers_to": annotation["original"]},
    )


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _pack_page(page: dict[str, Any], date: str) -> bytes:
    payload = page["html"].encode()
    original_id = page["refers_to"]
    payload_digest, url = digest(payload), page["url"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is None:
        return pack_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload, _COMPRESSION_LEVEL
        )
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(original_id, payload_digest)
    headers["Refers-To-Page-ID"] = original_id
    return pack_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload), _COMPRESSION_LEVEL
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[dict[str, Any]]:
    members = (_pack_page(page, date) for page in records(batches))
    for first_member, path in zip(
        members, part_files.generate_part_paths(folder, ".warc.gz")
    ):
        record_count = size_bytes = 0
        with part_files.create_file(path) as stream:
            for member in chain([first_member], members):
                record_count, size_bytes = record_count + 1, size_bytes + stream.write(
                    member
                )
                if size_bytes >= file_bytes:
                    break
        yield {"path": path, "records": record_count, "size_bytes": size_bytes}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return ``(path, records, size_bytes)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    becomes the response record and the rest become revisit records that refer to it. Output rolls
    over to a new file once the current one reaches ``file_bytes``.

    Null HTML is written as an empty payload. A null URL or id is omitted from the header, and null
    ids rank lowest. Rows tied for the largest id are all written as responses. Spaces and control
    characters in URLs are percent-encoded. Pages are never truncated, extra columns are ignored,
    and empty input produces no files.
    """
    folder = part_files.prepare_folder(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    annotated_pages = _with_revisit_references(pages, min_revisit_bytes)
    sorted_pages = annotated_pages.sortWithinPartitions("page_id", "url", "html")
    write_fn = partial(
        _write_partition, folder=folder, date=date, file_bytes=file_bytes
    )
    files = map_batches(
        sorted_pages, write_fn, "path string, records long, size_bytes long"
    )
    return part_files.write_with_manifest(files, folder)


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _record_to_row(record: Record) -> dict[str, Any]:
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    content_length = _parse_int(record.http_headers.get("content-length"))
    return {
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_int(get_header("page-id")),
        "refers_to": _parse_int(get_header("refers-to-page-id")),
        "payload_bytes": content_length if is_revisit else record.payload_bytes,
        "payload_digest": get_header("warc-payload-digest"),
        "payload": None if is_revisit else record.payload,
    }


def _read_partition(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[dict[str, Any]]:
    for file in records(batches):
        with part_files.open_file(file["path"]) as stream:
            buffered = pa.BufferedInputStream(stream, 1 << 22)
            try:
                for record in read_records(buffered, payloads=payloads):
                    yield _record_to_row(record) | file
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file['path']}: {error}") from error


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in the ``path`` column into a DataFrame with ``RECORD_SCHEMA``.

    Each archive is streamed by a single task, and corruption raises an error with the path and
    offset. Revisit records have the original payload's size and digest but a null ``payload``.
    With ``payloads=False``, payloads are verified but not returned. Null paths are skipped,
    duplicate paths are read once, and empty files produce no records.
    """
    paths = part_files.repartition_by_file(files.select("path").dropna().distinct())
    return map_batches(
        paths, partial(_read_partition, payloads=payloads), RECORD_SCHEMA
    )
