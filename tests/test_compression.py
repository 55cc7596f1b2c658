"""Test streaming decompression. The corrupt inputs are synthetic."""

import bz2
import gzip
import io
import random
import zlib
from unittest.mock import patch

import pyarrow as pa
import pytest

from namesift.sources.compression import (
    CHUNK_BYTES,
    UnreadableCaptureError,
    infer_codec,
    iter_decompressed_chunks,
)
from tests.support.frames import compress_hadoop_blocks

DATA = random.Random(0).randbytes(CHUNK_BYTES + 999) + bytes(3 * CHUNK_BYTES) + b"end"

PAYLOAD_FACTORIES = {
    "none": lambda: DATA,
    "gzip": lambda: gzip.compress(DATA[:7]) + gzip.compress(DATA[7:]),
    "bzip2": lambda: bz2.compress(DATA[:-7]) + bz2.compress(DATA[-7:]),
    "deflate": lambda: zlib.compress(DATA),
    "snappy": lambda: compress_hadoop_blocks(DATA, "snappy", 250_000, 90_000),
    "lz4": lambda: compress_hadoop_blocks(DATA, "lz4_raw", 250_000, 90_000),
}
COMPRESSION_CODECS = [codec for codec in PAYLOAD_FACTORIES if codec != "none"]


def read(payload: bytes, codec: str) -> list[bytes]:
    return list(iter_decompressed_chunks(io.BytesIO(payload), codec))


@pytest.mark.parametrize("codec", PAYLOAD_FACTORIES)
def test_round_trips_in_bounded_chunks(codec):
    chunks = read(PAYLOAD_FACTORIES[codec](), codec)
    assert b"".join(chunks) == DATA
    assert max(map(len, chunks)) <= CHUNK_BYTES


@pytest.mark.parametrize(("codec", "calls_per_chunk"), [("snappy", 1), ("lz4", 2.5)])
def test_decompress_calls_per_chunk_are_bounded(codec, calls_per_chunk):
    with patch.object(pa, "decompress", wraps=pa.decompress) as mock_decompress:
        chunks = read(PAYLOAD_FACTORIES[codec](), codec)
    assert len(chunks) <= mock_decompress.call_count <= calls_per_chunk * len(chunks)


@pytest.mark.parametrize("codec", COMPRESSION_CODECS)
def test_ignores_trailing_zero_padding(codec):
    assert b"".join(read(PAYLOAD_FACTORIES[codec]() + bytes(8), codec)) == DATA


@pytest.mark.parametrize("codec", COMPRESSION_CODECS)
def test_rejects_truncated_or_uncompressed_input(codec):
    for payload in (PAYLOAD_FACTORIES[codec]()[:-5], b"\0\0\0\x40\0\0\0\5plain bytes"):
        with pytest.raises(UnreadableCaptureError):
            read(payload, codec)


@pytest.mark.parametrize("codec", PAYLOAD_FACTORIES)
def test_io_error_is_not_reported_as_corruption(codec):
    class FailingStream(io.RawIOBase):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        list(iter_decompressed_chunks(FailingStream(), codec))


@pytest.mark.parametrize("codec", COMPRESSION_CODECS)
def test_reads_files_written_by_hadoop_codecs(spark, tmp_path, codec):
    lines = ["short", "long line " * 100_000, "last"]
    lines_df = spark.createDataFrame(
        [(line,) for line in lines], "value string"
    ).coalesce(1)
    lines_df.write.text(str(tmp_path / "out"), compression=codec)

    (path,) = (tmp_path / "out").glob("part-*")
    assert infer_codec(path.name) == codec
    assert b"".join(read(path.read_bytes(), codec)).decode().splitlines() == lines
