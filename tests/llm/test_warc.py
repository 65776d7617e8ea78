"""Tests for WARC round trips, format compliance and error reporting."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from spokewise.llm.tables import PAGES_SCHEMA, read_pages
from spokewise.llm.warc import read_archives, resolve_revisits, write_archives
from spokewise.llm.warc_format import (
    compress_archive,
    format_record,
    labelled_digest,
    read_archive,
)
from tests.llm.corpus import generate_text, read_sorted_rows
from tests.support import at, make_df, rows

FETCHED_AT = at("2024-05-06 07:08:09")
SIZE_LIMIT_BYTES = 1 << 20
# The records in this file are synthetic, and several are deliberately corrupted.
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORD = format_record(HEADERS, b"twelve bytes")


def read_payloads_or_errors(archive):
    return [
        record.error or record.payload
        for record in read_archive(archive, SIZE_LIMIT_BYTES)
    ]


def test_sample_pages_round_trip_through_standard_zstd_archives(
    spark, sample_dir, tmp_path
):
    archive_dir = tmp_path / "crawl"
    write_archives(
        read_pages(spark, sample_dir),
        str(archive_dir),
        FETCHED_AT,
        archive_bytes=350_000,
    )
    records = read_archives(spark, str(archive_dir), strict=True)
    pages = read_sorted_rows(sample_dir, "pages")
    assert rows(records.select("page_id", "url", "payload", "date")) == [
        (page["page_id"], page["url"], page["html"].encode(), FETCHED_AT)
        for page in pages
    ]
    record_counts = []
    for data in (path.read_bytes() for path in archive_dir.glob("*.warc.zst")):
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
        decompressed = decoder.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        record_counts.append(decompressed.count(b"WARC/1.1\r\n"))
    assert len(record_counts) > 1 and sum(record_counts) == len(pages)


@pytest.mark.parametrize(("min_bytes", "empty_refers_to"), [(0, 5), (1, None)])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, min_bytes, empty_refers_to
):
    long_text = f"é\r\n\r\nWARC/1.1\r\n{generate_text(1, 400_000)}"
    archive_dir = str(tmp_path / "crawl")
    pages = [
        (1, "a", long_text),
        (9, None, long_text),
        (2, "b c\r\n", long_text),
        (4, "", None),
        (5, "é", ""),
    ]
    pages += [(9, None, long_text), (None, "n", long_text), (1, "a", "other")]
    write_archives(
        make_df(spark, PAGES_SCHEMA, pages), archive_dir, FETCHED_AT, min_bytes
    )
    records = read_archives(spark, archive_dir, strict=True)
    long_metadata = labelled_digest(long_text.encode()), len(long_text.encode())
    empty_metadata = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", 0
    assert rows(resolve_revisits(records)) == [
        (None, "n", "response", *long_metadata, None),
        (1, "a", "response", labelled_digest(b"other"), 5, None),
        (1, "a", "revisit", *long_metadata, 9),
        (2, "b%20c%0D%0A", "revisit", *long_metadata, 9),
        (
            4,
            "",
            "revisit" if empty_refers_to else "response",
            *empty_metadata,
            empty_refers_to,
        ),
        (5, "é", "response", *empty_metadata, None),
        *2 * [(9, None, "response", *long_metadata, None)],
    ]
    orphans = resolve_revisits(records.filter("page_id = 2"))
    assert rows(orphans.select("payload_bytes", "refers_to")) == [(None, None)]


@pytest.mark.parametrize("compressed", [False, True])
def test_reads_compressed_and_uncompressed_dictionaries(compressed):
    records = [
        format_record(HEADERS, generate_text(n, 50).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(2_000, records)
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compressed
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = b"".join(map(compressor.compress, records[:2]))
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    assert read_payloads_or_errors(dict_frame + frames) == [
        generate_text(0, 50).encode(),
        generate_text(1, 50).encode(),
    ]
    assert ["ictionary" in error for error in read_payloads_or_errors(frames)] == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "WARC version"),
        (b"WARC-Record-ID", b"Record", "warc-record-id is missing"),
        (b"WARC-Target-URI", b"Target", "warc-target-uri is missing"),
        (b"WARC-Type:", b"WARC-Type", "not a name and a value"),
        (b"2024-05-06T", b"yesterday ", "isoformat"),
        (b"Length: 12", b"Length: 11", "Content-Length"),
        (b"Length: 12", b"Length: +12", "Content-Length"),
        (b"bytes\r\n\r\n", b"bytes", "Content-Length"),
        (b"bytes\r\n\r\n", b"bytes\r\n\r\n" + RECORD, "Content-Length"),
        (b"twelve", b"eleven", "warc-block-digest"),
        (b"twelve", b"x" * SIZE_LIMIT_BYTES, "more than"),
    ],
    ids=lambda value: str(value[:20]),
)
def test_reports_invalid_record_and_continues_reading(old, new, error):
    first, second = read_payloads_or_errors(
        compress_archive([RECORD.replace(old, new), RECORD])
    )
    assert error in first and second == b"twelve bytes"


def test_parses_case_insensitive_header_names_and_folded_values():
    folded = RECORD.replace(b"WARC-Type: resource", b"warc-type:\r\n\tresource")
    (record,) = read_archive(compress_archive([folded]), SIZE_LIMIT_BYTES)
    assert record.headers["warc-type"] == "resource"


def test_single_byte_corruption_is_detected_without_losing_next_record():
    archive = compress_archive([RECORD])
    for offset in range(len(archive)):
        corrupted = (
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        *errors, payload = read_payloads_or_errors(corrupted + archive)
        assert (
            payload == b"twelve bytes"
            and errors
            and all(isinstance(e, str) for e in errors)
        )
        assert [
            type(result)
            for result in read_payloads_or_errors(archive + archive[: offset + 1])
        ][0] is bytes
    assert read_payloads_or_errors(archive + archive[:-1]) == [
        b"twelve bytes",
        "the archive ends inside a frame",
    ]
    assert read_payloads_or_errors(b"") == []


def test_errors_are_returned_as_rows_unless_strict(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(b"junk" + compress_archive([RECORD]))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert rows(
        read_archives(spark, str(tmp_path)).select("offset", "payload", "error")
    ) == [
        (0, None, "no Zstandard frame begins here"),
        (4, b"twelve bytes", None),
    ]
    with pytest.raises(PythonException, match="a.warc.zst at byte 0"):
        read_archives(spark, str(tmp_path), strict=True).collect()
