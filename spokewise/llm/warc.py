"""Read and write web archives (``.warc.zst``) on any file system supported by Spark."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, nullif, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from spokewise.llm.batches import CHUNK_BYTES, chunks, to_utf8_bytes
from spokewise.llm.skew import salted_join
from spokewise.llm.warc_format import (
    Record,
    compress_archive,
    format_record,
    labelled_digest,
    read_archive,
    skippable_frame,
)
from spokewise.sources.folder import HadoopFolder
from spokewise.workspace import materialise, release_checkpoints

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 16 << 20
MAX_RECORD_BYTES = 1 << 30

_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary(), "error": pa.string()}
)

Batches = Iterator[pa.RecordBatch]


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives under ``path`` into one row per record, with headers and ``payload``.

    Validates versions, required headers, lengths, checksums and SHA-1 digests. A record that is
    invalid or exceeds ``max_record_bytes`` produces a row with only ``archive``, ``offset`` and
    ``error`` set, or fails the job if ``strict`` is true. Each task holds one compressed archive
    in memory at a time, which Spark limits to 2 GB.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    records = files.select("path", "content").mapInArrow(
        partial(_read_archive_batches, strict, max_record_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "url": nullif("url", lit(_PLACEHOLDER_URL)),
            "date": col("date").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit records with their full payload size in ``payload_bytes``.

    ``refers_to`` is the ``page_id`` of the response a revisit references, and is null for
    responses. Both columns are null for a revisit whose response is missing from ``records``.
    """
    is_revisit = col("record_type") == "revisit"
    original = coalesce(when(is_revisit, col("refers_to_record")), "record_id")
    columns = ["page_id", "url", "record_type", "payload_digest"]
    captures = materialise(
        records.where(col("record_type").isin("response", "revisit")).select(
            *columns,
            "offset",
            original.alias("original"),
            length("payload").alias("own_bytes"),
        )
    )
    originals = captures.groupBy("original").agg(
        F.max(when(~is_revisit, col("own_bytes"))).cast("long").alias("payload_bytes"),
        F.max(when(~is_revisit, col("page_id"))).alias("original_page"),
    )
    return salted_join(captures, originals, "original", spread_by="offset").select(
        *columns,
        "payload_bytes",
        when(is_revisit, col("original_page")).alias("refers_to"),
    )


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response, and the rest as revisits without a payload. Rows with that same id or
    a null id are also written as responses. Null html becomes an empty payload, a null URL
    round-trips as null, and spaces and control characters in URLs are percent-encoded. Output
    rolls over to a new archive once the uncompressed size reaches ``archive_bytes``.
    """
    df = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    revisits = _find_revisits(df.where(length("payload") >= min_revisit_bytes))
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archives = df.join(revisits, ["page_id", "content"], "left").mapInArrow(
        partial(_write, date, archive_bytes), "archive BINARY"
    )
    # The text writer preserves raw bytes and commits files safely even if a task runs twice.
    archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, compression="none")
    release_checkpoints(revisits)
    folder = HadoopFolder(pages.sparkSession, path)
    for name in folder.names_in("."):
        folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def _find_revisits(df: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a larger ``response_id``, shuffling no payloads."""
    page_hashes = materialise(df.select("page_id", "content"))
    responses = (
        page_hashes.groupBy("content")
        .agg(
            F.max("page_id").alias("response_id"), F.min("page_id").alias("smallest_id")
        )
        .where("smallest_id < response_id")
        .drop("smallest_id")
    )
    duplicates = salted_join(page_hashes, responses, "content", spread_by="page_id")
    revisits = materialise(duplicates.where("page_id < response_id").distinct())
    release_checkpoints(page_hashes)
    return revisits


def _write(date: str, archive_bytes: int, batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for chunk in chain.from_iterable(map(chunks, batches)):
        for page in chunk.to_pylist():
            records.append(_format_page_record(date, **page))
            buffered_bytes += len(records[-1])
            if buffered_bytes >= archive_bytes:
                yield _encode_archive_as_line(records)
                records, buffered_bytes = [], 0
    if records:
        yield _encode_archive_as_line(records)


def _encode_archive_as_line(records: list[bytes]) -> pa.RecordBatch:
    """Build an archive whose trailing skippable frame is completed by the text writer's newline."""
    return pa.record_batch(
        {"archive": [compress_archive(records) + skippable_frame(b"\n")[:-1]]}
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    response_id: int | None,
) -> bytes:
    target_uri = (
        _PLACEHOLDER_URL
        if url is None
        else _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
    )
    headers = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if response_id is None:
        return format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    headers["WARC-Refers-To"] = _record_id(response_id, content)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    return format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{content_hash.hex()}').urn}>"


def _read_archive_batches(
    strict: bool, max_record_bytes: int, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in read_archive(content.as_py(), max_record_bytes):
                if strict and record.error:
                    raise ValueError(
                        f"{archive_path} at byte {record.offset}: {record.error}"
                    )
                rows.append(_record_row(archive_path, record))
                buffered_bytes += len(archive_path) + len(record.payload or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield _record_batch(rows)
                    rows, buffered_bytes = [], 0
    yield _record_batch(rows)


def _record_row(archive_path: str, record: Record) -> tuple:
    headers = map(record.headers.get, _HEADER_COLUMNS.values())
    return archive_path, record.offset, *headers, record.payload, record.error


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))
