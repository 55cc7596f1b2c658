"""Read and write WARC 1.1 records following the IIPC's "Zstandard Compression for WARC Files".

An archive may begin with a skippable frame holding a dictionary, which may itself be compressed.
Each subsequent record is a single frame, compressed with that dictionary.
"""

import base64
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers in on-disk byte order. Skippable frames differ only in the first byte's low nibble.
FRAME_MAGIC = bytes.fromhex("28b52ffd")
DICTIONARY_FRAME_MAGIC = bytes.fromhex("5d2a4d18")

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
READ_BYTES = 1 << 20
FEED_BYTES = 8 << 10


class CorruptArchiveError(Exception):
    """Raised when a frame cannot be decompressed or a record violates the WARC format."""


class Record(NamedTuple):
    """A frame's offset, with either its headers (by lower-case name) and block, or an error."""

    offset: int
    headers: dict[str, str]
    block: bytes
    error: str | None = None


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, adding ``Content-Length`` and omitting headers set to ``None``."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def start_archive(file: BinaryIO, samples: Sequence[bytes]) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on sample records and return the compressor for the frames.

    The dictionary is omitted if there are too few samples, which the format allows.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=200, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records one at a time, resuming after corrupt data."""
    reader = _RandomAccessReader(file)
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(reader))
        decompressor.decompressobj()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Record(0, {}, b"", f"the dictionary is unusable: {error}")
        return

    offset = 0
    while frame_header := reader.read(offset, 8):
        start = offset
        skippable_end = offset + 8 + int.from_bytes(frame_header[4:], "little")
        if _is_skippable(frame_header) and reader.read(skippable_end - 1, 1):
            offset = skippable_end
            continue
        try:
            raw_record, offset = _read_frame(reader, start, decompressor)
            yield Record(start, *_parse_record(raw_record))
        except CorruptArchiveError as error:
            yield Record(start, {}, b"", str(error))
            if offset == start:
                offset = reader.find(FRAME_MAGIC, start + 1)


def extract_payload(record: Record) -> bytes:
    """Return the record's block without any HTTP headers. HTTP encodings are not decoded."""
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        return record.block.partition(BLANK_LINE)[2]
    return record.block


class _RandomAccessReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: BinaryIO):
        self._file, self._start, self._data = file, 0, b""
        self._size = file.seek(0, 2)

    def read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < end and not self._start <= offset <= end <= self._start + len(
            self._data
        ):
            self._file.seek(offset)
            self._start, self._data = offset, self._file.read(
                max(end - offset, READ_BYTES)
            )
        return (
            self._data[offset - self._start : end - self._start]
            if offset < end
            else b""
        )

    def find(self, pattern: bytes, offset: int) -> int:
        """Return the offset of the next match of ``pattern``, or the file size if there is none."""
        while data := self.read(offset, FEED_BYTES + len(pattern)):
            if pattern in data:
                return offset + data.index(pattern)
            offset += FEED_BYTES
        return self._size


def _is_skippable(header: bytes) -> bool:
    return (
        len(header) == 8
        and header[0] >> 4 == 5
        and header[1:4] == DICTIONARY_FRAME_MAGIC[1:]
    )


def _read_dictionary(
    reader: _RandomAccessReader,
) -> zstandard.ZstdCompressionDict | None:
    frame_header = reader.read(0, 8)
    if not frame_header.startswith(DICTIONARY_FRAME_MAGIC):
        return None
    size = int.from_bytes(frame_header[4:], "little")
    dict_data = reader.read(8, size)
    if len(frame_header) < 8 or len(dict_data) < size:
        raise CorruptArchiveError("the file ends inside it")
    if dict_data.startswith(FRAME_MAGIC):
        dict_data, _ = _read_frame(reader, 8, zstandard.ZstdDecompressor())
    return zstandard.ZstdCompressionDict(dict_data)


def _read_frame(
    reader: _RandomAccessReader, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    if reader.read(offset, len(FRAME_MAGIC)) != FRAME_MAGIC:
        raise CorruptArchiveError("no frame starts here")
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        chunk = reader.read(offset, FEED_BYTES)
        if not chunk:
            raise CorruptArchiveError("the file ends inside a frame")
        try:
            parts.append(stream.decompress(chunk))
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"the frame does not decompress: {error}"
            ) from error
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)


def _parse_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = raw_record.partition(BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError("the frame does not start with a WARC version")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header line has no name")
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")

    block = body.removesuffix(BLANK_LINE)
    expected_length = headers["content-length"]
    if len(block) == len(body):
        raise CorruptArchiveError("the record does not end in a blank line")
    if expected_length.lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"the content length is {len(block)}, not {expected_length}"
        )
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] in (
        "response",
        "resource",
    ) and not _payload_digest_may_differ(headers, block):
        _check_digest(
            headers, "warc-payload-digest", extract_payload(Record(0, headers, block))
        )
    return headers, block


def _payload_digest_may_differ(headers: dict[str, str], block: bytes) -> bool:
    """Return whether the payload digest may cover different bytes from those stored."""
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    return (
        is_partial
        or b"\ntransfer-encoding:" in block[: block.find(BLANK_LINE) + 1].lower()
    )


def _check_digest(headers: dict[str, str], header: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected not in (digest.hex(), base32_digest, base32_digest.rstrip("=")):
            raise CorruptArchiveError(f"the content does not match {header}")
