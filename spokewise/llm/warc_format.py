"""WARC 1.1 records in Zstandard archives: a dictionary frame followed by one frame per record."""

import struct
from base64 import b32encode
from collections.abc import Iterator, Sequence
from datetime import datetime
from hashlib import sha1
from typing import NamedTuple

import zstandard

# Magic numbers for data frames, the dictionary frame and the first of 16 skippable frame types.
_DATA_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_DICTIONARY_BYTES = 1 << 15
_DICTIONARY_SAMPLES = 256
_RUN_LENGTH_BLOCK = 1


class Record(NamedTuple):
    """A parsed record with lowercase header names, or the read error at that byte offset."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialise an uncompressed record, adding the block digest and content length headers."""
    fields = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def skippable_frame(content: bytes, magic: int = _SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a Zstandard skippable frame, which decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress serialised records, using a dictionary if there are enough to train one."""
    samples = list(records[:: 1 + len(records) // _DICTIONARY_SAMPLES])
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
        dict_frame = skippable_frame(
            zstandard.compress(dictionary.as_bytes()), _DICTIONARY_MAGIC
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(archive: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive, resuming at the next frame after an error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    view = memoryview(archive)
    while offset < len(archive):
        try:
            frame = view[offset : offset + _frame_length(view[offset:])]
            if frame[:4] == _DATA_MAGIC:
                yield _parse_record(
                    offset, _decompress(decompressor, frame, max_record_bytes)
                )
            elif int.from_bytes(frame[:4], "little") == _DICTIONARY_MAGIC:
                decompressor = _build_dictionary_decompressor(
                    bytes(frame[8:]), max_record_bytes
                )
            offset += len(frame)
        except (ValueError, zstandard.ZstdError) as exc:
            yield Record(offset, {}, None, str(exc))
            next_offset = archive.find(_DATA_MAGIC, offset + 1)
            offset = next_offset if next_offset > 0 else len(archive)


def _frame_length(buffer: memoryview) -> int:
    """Compute the length of the first frame from its headers, without decompressing it."""
    if int.from_bytes(buffer[:4], "little") & ~0xF == _SKIPPABLE_MAGIC:
        length = 8 + int.from_bytes(buffer[4:8], "little")
        is_last_block = True
    elif buffer[:4] == _DATA_MAGIC:
        length = zstandard.frame_header_size(buffer)
        is_last_block = False
        while not is_last_block and length < len(buffer):
            header = int.from_bytes(buffer[length : length + 3], "little")
            is_last_block = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            length += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        length += 4 * zstandard.get_frame_parameters(buffer).has_checksum
    else:
        raise ValueError("no Zstandard frame begins here")
    if length > len(buffer) or not is_last_block:
        raise ValueError("the archive ends inside a frame")
    return length


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(_DATA_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _parse_record(offset: int, data: bytes) -> Record:
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    try:
        headers = _parse_headers(raw_headers.decode())
        return Record(offset, headers, _extract_validated_payload(headers, body))
    except ValueError as exc:
        return Record(offset, {}, None, str(exc))


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n\t", " ").replace("\r\n ", " ").split("\r\n")
    )
    if version not in _VERSIONS:
        raise ValueError("the record does not begin with a WARC version")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ValueError("a header line is not a name and a value")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    uri_headers = (
        ["warc-target-uri"] if headers.get("warc-type") in _TYPES_WITH_TARGET else []
    )
    if missing := [
        name for name in (*_REQUIRED_HEADERS, *uri_headers) if name not in headers
    ]:
        raise ValueError(f"the header {missing[0]} is missing")
    datetime.fromisoformat(headers["warc-date"])
    return headers


def _extract_validated_payload(headers: dict[str, str], body: bytes) -> bytes:
    block = body.removesuffix(_HEADER_TERMINATOR)
    length = headers["content-length"]
    if not (
        body.endswith(_HEADER_TERMINATOR)
        and length.isdecimal()
        and int(length) == len(block)
    ):
        raise ValueError("Content-Length does not match the record")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    # Revisits and segments don't contain the full payload, so its digest can't be verified.
    is_partial = headers["warc-type"] == "revisit" or "warc-segment-number" in headers
    checks = {"warc-block-digest": block} | (
        {} if is_partial else {"warc-payload-digest": payload}
    )
    for name, data in checks.items():
        algorithm, _, expected_digest = headers.get(name, "").upper().partition(":")
        if algorithm == "SHA1":
            digest = sha1(data).digest()
            if expected_digest not in (
                b32encode(digest).decode(),
                digest.hex().upper(),
            ):
                raise ValueError(f"the header {name} does not match the record")
    return payload
