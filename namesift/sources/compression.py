"""Streaming decompression of capture files, with the codec inferred from the file extension.

Only corrupt data raises ``UnreadableCaptureError``. Disk and network errors propagate unchanged,
so Spark retries the task instead of skipping a valid file.
"""

import bz2
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

# Maps file extensions to codecs.
CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".snappy": "snappy",
    ".lz4": "lz4",
}
NO_CODEC = "none"

CHUNK_BYTES = 1 << 20


class UnreadableCaptureError(Exception):
    """Raised when a file fails to decompress or is not in the classic pcap format."""


def infer_codec(file_name: str) -> str:
    """Infer the compression codec from the file extension."""
    return next(
        (codec for ext, codec in CODECS.items() if file_name.endswith(ext)), NO_CODEC
    )


def iter_decompressed_chunks(stream: BinaryIO, codec: str) -> Iterator[bytes]:
    """Iterate over the decompressed contents of ``stream`` in chunks of bounded size."""
    readers = {
        NO_CODEC: _iter_raw_chunks,
        "gzip": partial(_inflate, window=zlib.MAX_WBITS + 16, many_members=True),
        "deflate": partial(_inflate, window=zlib.MAX_WBITS, many_members=False),
        "bzip2": _decompress_bzip2,
        "snappy": partial(_decompress_hadoop_blocks, expand=_decompress_snappy),
        "lz4": partial(_decompress_hadoop_blocks, expand=_decompress_lz4),
    }
    return readers[codec](stream)


def _iter_raw_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def _inflate(stream: BinaryIO, window: int, many_members: bool) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window)
    for pending in _iter_raw_chunks(stream):
        while pending:
            if decompressor.eof:
                # Zero padding may follow a gzip member; a zlib stream has only one member.
                pending = pending.lstrip(b"\0")
                if not (many_members and pending):
                    break
                decompressor = zlib.decompressobj(window)
            yield _decompress_next_chunk(decompressor, pending)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise UnreadableCaptureError("the compressed data ends early")


def _decompress_bzip2(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = bz2.BZ2Decompressor()
    for pending in _iter_raw_chunks(stream):
        while pending or not (decompressor.eof or decompressor.needs_input):
            if decompressor.eof:
                # Like the bzip2 CLI, ignore trailing bytes that do not start another stream.
                if not b"BZh".startswith(pending[:3]):
                    return
                decompressor = bz2.BZ2Decompressor()
            yield _decompress_next_chunk(decompressor, pending)
            pending = decompressor.unused_data
    if not decompressor.eof:
        raise UnreadableCaptureError("the compressed data ends early")


def _decompress_next_chunk(decompressor, compressed: bytes) -> bytes:
    try:
        return decompressor.decompress(compressed, CHUNK_BYTES)
    except (zlib.error, OSError) as error:
        raise UnreadableCaptureError(f"it does not decompress ({error})") from error


def _decompress_hadoop_blocks(
    stream: BinaryIO, expand: Callable[..., bytes | None]
) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each an uncompressed length followed by length-prefixed chunks."""
    size_hint = 0
    while first_byte := stream.read(1):
        remaining = int.from_bytes(first_byte + _read_exactly(stream, 3), "big")
        while remaining:
            chunk = _read_exactly(
                stream, int.from_bytes(_read_exactly(stream, 4), "big")
            )
            decompressed = expand(chunk, remaining, size_hint)
            if decompressed is None:
                raise UnreadableCaptureError("a chunk of it does not decompress")
            remaining -= len(decompressed)
            size_hint = len(decompressed) if remaining else size_hint
            yield decompressed


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = bytearray()
    while len(data) < size:
        chunk = stream.read(min(size - len(data), CHUNK_BYTES))
        if not chunk:
            raise UnreadableCaptureError("the compressed data ends early")
        data += chunk
    return bytes(data)


def _decompress_snappy(chunk: bytes, at_most: int, _usual: int) -> bytes | None:
    """Decompress a Snappy chunk prefixed with its uncompressed size as a little-endian varint."""
    size = 0
    for index, byte in enumerate(chunk[:5]):
        size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return _try_decompress("snappy", chunk, size) if size <= at_most else None


def _decompress_lz4(chunk: bytes, at_most: int, usual: int) -> bytes | None:
    """Decompress a raw LZ4 chunk into the smallest buffer that fits it.

    Neither the chunk nor Arrow reports the uncompressed size. Writers fill a chunk to their usual
    size or to the end of the block, so the binary search fallback is rarely needed.
    """

    def fits(buffer_size: int) -> bool:
        return _try_decompress("lz4_raw", chunk, buffer_size) is not None

    expected_size = usual if 0 < usual < at_most else at_most
    decompressed = _try_decompress("lz4_raw", chunk, expected_size)
    if decompressed is None or fits(expected_size - 1):
        return _try_decompress(
            "lz4_raw", chunk, bisect_left(range(at_most), True, key=fits)
        )
    return decompressed


def _try_decompress(codec: str, chunk: bytes, buffer_size: int) -> bytes | None:
    try:
        return pa.decompress(chunk, buffer_size, codec, asbytes=True)
    except (OSError, pa.ArrowInvalid):
        return None
