"""Read and write the classic pcap format: a file header, then a header and frame per packet."""

import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesift.sources.compression import UnreadableCaptureError
from namesift.sources.spans import Spans

# pcap format constants: header sizes, magic numbers, version and default snapshot length.
FILE_HEADER_BYTES = 24
RECORD_HEADER_BYTES = 16
MAGIC_MICROSECONDS = 0xA1B2C3D4
MAGIC_NANOSECONDS = 0xA1B23C4D
VERSION = (2, 4)
SNAPSHOT_BYTES = 262_144

FRAME_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "packet_no": pa.int64(),
        "ts": pa.timestamp("us", "UTC"),
        "link_type": pa.int32(),
        "wire_len": pa.int64(),
        "frame": pa.binary(),
    }
)


class TruncatedCaptureError(Exception):
    """A capture that ends inside a record. The records before that one are sound."""


class RecordLayout(NamedTuple):
    """Record format metadata parsed from the file header."""

    byte_order: str
    ticks_per_microsecond: int
    link_type: int


class Block(NamedTuple):
    """A buffer of complete records. ``bounds`` holds their start offsets, then the end offset."""

    data: bytes
    bounds: list[int]

    @property
    def packets(self) -> int:
        return len(self.bounds) - 1


class NumberedBlock(NamedTuple):
    """A block with its source file, record layout and first packet number."""

    file_name: str
    layout: RecordLayout
    first_packet_no: int
    block: Block


def read_header(chunks: Iterator[bytes]) -> tuple[RecordLayout, Iterator[bytes]]:
    """Parse the pcap file header and return the record layout and remaining chunks."""
    buffer = b""
    while len(buffer) < FILE_HEADER_BYTES:
        chunk = next(chunks, None)
        if chunk is None:
            raise UnreadableCaptureError("it is shorter than a capture file header")
        buffer += chunk
    for byte_order in "<>":
        magic, link_type = struct.unpack_from(f"{byte_order}I16xi", buffer)
        if magic in (MAGIC_MICROSECONDS, MAGIC_NANOSECONDS):
            layout = RecordLayout(
                byte_order, 1000 if magic == MAGIC_NANOSECONDS else 1, link_type
            )
            return layout, chain([buffer[FILE_HEADER_BYTES:]], chunks)
    raise UnreadableCaptureError(
        f"it starts with {buffer[:4].hex()}, not with a classic capture header"
    )


def iter_record_blocks(
    chunks: Iterable[bytes], layout: RecordLayout, size: int
) -> Iterator[Block]:
    """Yield blocks of complete records from ``size`` bytes, which must start at a record boundary.

    Records may be any length. One whose declared length exceeds the remaining input isn't buffered.
    """
    unpack_stored_len = struct.Struct(f"{layout.byte_order}8xI").unpack_from
    pending_chunks, bytes_needed = [], 0
    for chunk in chunks:
        pending_chunks.append(chunk)
        size = size - len(chunk)
        bytes_needed = bytes_needed - len(chunk)
        if bytes_needed > 0:
            continue
        data = b"".join(pending_chunks)
        offset = 0
        bounds = []
        # Per-packet hot loop: skip bounds checks and rely on struct.error at the end of the buffer.
        with suppress(struct.error):
            while True:
                bounds.append(offset)
                offset += unpack_stored_len(data, offset)[0] + RECORD_HEADER_BYTES
        bytes_needed = offset - len(data)
        if bytes_needed > 0:
            bounds.pop()
        pending_chunks = [data[bounds[-1] :]]
        if len(bounds) > 1:
            yield Block(data, bounds)
        if bytes_needed > size:
            break
    if any(pending_chunks):
        raise TruncatedCaptureError("it ends inside a record")


def blocks_to_frames(numbered_blocks: Sequence[NumberedBlock]) -> pa.RecordBatch:
    """Convert blocks, possibly from different files, to a record batch with ``FRAME_SCHEMA``."""
    file_names, layouts, first_packet_nos, blocks = zip(*numbered_blocks)
    byte_orders, ticks_per_microsecond, link_types = map(np.array, zip(*layouts))
    counts = np.array([block.packets for block in blocks])
    sizes = np.array([len(block.data) for block in blocks])
    block_index = np.repeat(np.arange(len(blocks)), counts)

    data = np.frombuffer(b"".join(block.data for block in blocks), np.uint8)
    starts = np.fromiter(
        chain.from_iterable(block.bounds[:-1] for block in blocks), np.int64
    )
    ends = sizes.cumsum()[block_index]
    records = Spans(data, starts + ends - sizes[block_index], ends)
    fields = records.fixed(0, RECORD_HEADER_BYTES).view("<u4")
    fields = np.where(
        (byte_orders == ">")[block_index, None], fields.byteswap(), fields
    )
    seconds, ticks, stored_len, wire_len = fields.astype(np.int64).T
    columns = [
        pa.array(file_names).take(block_index),
        np.arange(len(block_index))
        + (first_packet_nos - (counts.cumsum() - counts))[block_index],
        seconds * 1_000_000 + ticks // ticks_per_microsecond[block_index],
        link_types[block_index],
        wire_len,
        records.skip(RECORD_HEADER_BYTES).first(stored_len).to_arrow(),
    ]
    return pa.record_batch(columns, schema=FRAME_SCHEMA)


def encode_header(link_type: int) -> bytes:
    """Encode a little-endian pcap file header for microsecond timestamps."""
    return struct.pack(
        "<I2H8xIi", MAGIC_MICROSECONDS, *VERSION, SNAPSHOT_BYTES, link_type
    )


def encode_records(frames: pa.RecordBatch) -> bytes:
    """Encode ``ts``, ``wire_len`` and ``frame`` as pcap records matching ``encode_header``."""
    seconds, microseconds = np.divmod(
        frames["ts"].cast(pa.int64()).to_numpy(), 1_000_000
    )
    frame_bytes = frames["frame"].cast(pa.binary())
    fields = [seconds, microseconds, pc.binary_length(frame_bytes), frames["wire_len"]]
    headers = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(RECORD_HEADER_BYTES),
        len(frames),
        [None, pa.py_buffer(np.column_stack(fields).astype("<u4"))],
    )
    records = Spans.of(
        pc.binary_join_element_wise(headers.cast(pa.binary()), frame_bytes, b"")
    )
    return records.data[: records.end[-1]].tobytes()
