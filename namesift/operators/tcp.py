"""Reassemble DNS messages from TCP streams, handling segmentation and retransmission.

Spark assigns segments to streams, splits them into fixed-size *pages*, and drops retransmissions.
Overlaps are resolved independently per page, so a busy stream is distributed across the cluster.
Only the final stage reads a stream sequentially, as each message boundary depends on earlier ones.
Bytes are deduplicated by then, so sequence numbers limit a stream to 4 GiB, read page by page.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    struct,
    substr,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.functions.clock import time_bucket
from namesift.sources.decoders import IpDecoder, decode_frames, extend_schema
from namesift.sources.dns_wire import DNS_PORT, Questions
from namesift.sources.ip_wire import TCP
from namesift.sources.spans import Spans
from namesift.workspace import materialise

SEQUENCE_SPACE = 2**32
SYN_FLAG = 0x02

PAGE_BYTES = 32 << 10

DIRECTION = ["src", "src_port", "dst", "dst_port"]
STREAM = [*DIRECTION, "isn"]
PAGE = [*STREAM, "page_start"]

# The SYN lookup splits each direction into time buckets small enough to fit in one task.
_PERIOD = timedelta(seconds=1)

# Approximate payload chunk size. Limits memory use, as each byte needs several index values.
STEP_BYTES = 2 << 20

_STREAM_SCHEMA = extend_schema(
    pa.schema(map(IpDecoder.schema.field, DIRECTION)), isn=pa.int64()
)
_PAGE_SCHEMA = extend_schema(_STREAM_SCHEMA, page_start=pa.int64(), content=pa.binary())
_MESSAGE_SCHEMA = extend_schema(
    _STREAM_SCHEMA,
    message_no=pa.int32(),
    message_len=pa.int32(),
    dns_qtype=pa.int32(),
    dns_qname=pa.string(),
)


class DnsSegmentDecoder(IpDecoder):
    """Decoder for TCP segments on port 53, including the fields needed for reassembly."""

    schema = extend_schema(
        IpDecoder.schema, sequence=pa.int64(), syn=pa.bool_(), payload=pa.binary()
    )

    def accepted(self) -> np.ndarray:
        """Return a mask selecting DNS segments with a SYN flag or payload, skipping pure ACKs."""
        is_dns = (self.protocol_number == TCP) & self.uses_port(DNS_PORT)
        return is_dns & (self.syn() | self.payloads.has(1))

    def sequence(self) -> np.ndarray:
        """Return the unsigned sequence number."""
        return self.segments.number(4, 4)

    def syn(self) -> np.ndarray:
        """Return whether the SYN flag is set."""
        return self.segments.has(14) & (self.segments.number(13) & SYN_FLAG > 0)

    def payload(self) -> pa.Array:
        """Return the captured payload bytes."""
        return self.payloads.to_arrow()


def reassemble_dns_messages(frames: DataFrame) -> DataFrame:
    """Return each stream's complete messages up to its first gap, with their first question."""
    dedup_cols = [*DIRECTION, "ts", "sequence", "syn", "payload"]
    packet_id_cols = ["file_name", "packet_no"]
    decoded = decode_frames(frames, DnsSegmentDecoder, [*dedup_cols, *packet_id_cols])
    deduplicated = decoded.groupBy(dedup_cols).agg(
        F.min(struct(*packet_id_cols)).alias("first")
    )
    segments = materialise(deduplicated.select(*dedup_cols, "first.*"), "segments")
    return (
        _split_segments_by_page(_with_isn(segments))
        .repartition(*PAGE)
        .sortWithinPartitions(*PAGE, "micros", "file_name", "packet_no", "offset")
        .mapInArrow(_assemble_page_batches, from_arrow_schema(_PAGE_SCHEMA))
        .repartition(*STREAM)
        .sortWithinPartitions(*PAGE)
        .mapInArrow(_extract_message_batches, from_arrow_schema(_MESSAGE_SCHEMA))
    )


def _with_isn(segments: DataFrame) -> DataFrame:
    """Return data segments with ``isn``, the sequence number of their direction's latest SYN."""
    segments = segments.withColumns(
        {
            "period": time_bucket("ts", _PERIOD),
            "opening": when(F.col("syn"), struct("ts", "sequence")),
        }
    )
    prior_periods_window = (
        Window.partitionBy(*DIRECTION)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_syns = segments.groupBy(*DIRECTION, "period").agg(
        F.max(F.max("opening")).over(prior_periods_window).alias("opening")
    )
    running_window = Window.partitionBy(*DIRECTION, "period").orderBy(
        asc_nulls_first("ts")
    )
    forward_filled = segments.unionByName(
        prior_syns, allowMissingColumns=True
    ).withColumn("isn", F.max("opening").over(running_window)["sequence"])
    return forward_filled.where(~F.col("syn") & F.col("isn").isNotNull())


def _split_segments_by_page(segments: DataFrame) -> DataFrame:
    """Split segments by page, keeping the earliest ``payload`` per page, ``offset`` and length."""
    start = pmod(F.col("sequence") - F.col("isn") - 1, lit(SEQUENCE_SPACE))
    end = start + length("payload")
    page_start = F.col("page_start")
    page_starts = F.sequence(start - start % PAGE_BYTES, end - 1, lit(PAGE_BYTES))
    slice_start = greatest(start, page_start)
    slice_end = least(end, page_start + PAGE_BYTES)
    fragment = substr(
        "payload", slice_start - start + 1, slice_end - slice_start
    ).alias("payload")
    transmission = struct(
        unix_micros("ts").alias("micros"), "file_name", "packet_no", fragment
    )
    return (
        segments.withColumn("page_start", explode(page_starts))
        .groupBy(*PAGE, (slice_start - page_start).alias("offset"), slice_end)
        .agg(F.min(transmission).alias("first"))
        .select(*PAGE, "offset", "first.*")
    )


def _assemble_page_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble each page up to its first gap from fragments sorted in transmission order."""
    pending_fragments, last_page = [], []
    for chunk in _split_batches_by_size(batches, "payload"):
        fragments = pa.concat_batches([*pending_fragments, chunk])
        first_rows, page_ids = _find_group_boundaries(fragments, PAGE)
        payloads = Spans.of(fragments["payload"])
        offsets = fragments["offset"].to_numpy()
        sizes = payloads.end - payloads.start

        # A page's contiguous data cannot exceed the total size of its fragments. The last page
        # gets a full-size buffer because the next chunk may contain more of its fragments.
        capacities = np.append(np.add.reduceat(sizes, first_rows)[:-1], PAGE_BYTES)
        starts = np.cumsum(capacities + 1) - (capacities + 1)
        fragment_ids = np.repeat(np.arange(len(fragments)), sizes)
        source_indices = np.arange(len(fragment_ids)) + payloads.start[0]
        page_offsets = source_indices + (offsets - payloads.start)[fragment_ids]
        in_bounds = page_offsets < capacities[page_ids[fragment_ids]]

        # Fragments are in transmission order, so resolve overlaps by the lowest source index.
        gap_sentinel = payloads.end[-1]
        byte_indices = np.full(starts[-1] + PAGE_BYTES + 1, gap_sentinel)
        np.minimum.at(
            byte_indices,
            (starts[page_ids[fragment_ids]] + page_offsets)[in_bounds],
            source_indices[in_bounds],
        )
        gaps = np.flatnonzero(byte_indices == gap_sentinel)
        assembled = payloads.data[np.minimum(byte_indices, gap_sentinel - 1)]
        content = Spans(
            assembled, starts, gaps[np.searchsorted(gaps, starts)]
        ).to_arrow()
        pages = pa.record_batch(
            [*fragments.select(PAGE).take(first_rows), content], schema=_PAGE_SCHEMA
        )

        yield pages[:-1]
        last_page_indices = byte_indices[starts[-1] :]
        pending_fragments = [
            fragments.take(
                np.unique(
                    fragment_ids[
                        last_page_indices[last_page_indices < gap_sentinel]
                        - source_indices[0]
                    ]
                )
            )
        ]
        last_page = [pages[-1:]]
    yield from last_page


def _extract_message_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse messages with a two-byte length prefix from each stream's pages, up to the first gap."""
    pending_pages, messages_read = [], 0
    for chunk in _split_batches_by_size(batches, "content"):
        pages = pa.concat_batches([*pending_pages, chunk.cast(_PAGE_SCHEMA)])
        first_rows, page_stream_ids = _find_group_boundaries(pages, STREAM)
        content = Spans.of(pages["content"])
        page_starts = pages["page_start"].to_numpy()

        base_offsets = np.zeros(len(first_rows), np.int64)
        base_offsets[0] = page_starts[0] if pending_pages else 0
        starts = content.start[first_rows]
        is_contiguous = (
            page_starts - base_offsets[page_stream_ids]
            == content.start - starts[page_stream_ids]
        )
        ends = starts + np.add.reduceat(
            (content.end - content.start) * is_contiguous, first_rows
        )
        messages, stream_ids = _split_messages(Spans(content.data, starts, ends))

        number_offsets = np.where(stream_ids == 0, messages_read, 0) - np.searchsorted(
            stream_ids, stream_ids
        )
        message_numbers = np.arange(1, len(stream_ids) + 1) + number_offsets
        questions = Questions(messages)
        message_cols = [
            message_numbers,
            messages.end - messages.start,
            questions.type(),
            questions.name(),
        ]
        streams = pages.select(STREAM).take(first_rows)
        yield pa.record_batch(
            [*streams.take(stream_ids), *message_cols], schema=_MESSAGE_SCHEMA
        )

        last_stream_message_ends = messages.end[stream_ids == len(first_rows) - 1]
        parsed_end = last_stream_message_ends.max(initial=starts[-1])
        remainder = [
            [base_offsets[-1] + parsed_end - starts[-1]],
            [content.data[parsed_end : ends[-1]].tobytes()],
        ]
        pending_pages = [
            pa.record_batch([*streams[-1:], *remainder], schema=_PAGE_SCHEMA)
        ]
        messages_read = len(last_stream_message_ends) + (
            messages_read if len(first_rows) == 1 else 0
        )


def _split_messages(streams: Spans) -> tuple[Spans, np.ndarray]:
    """Return the complete messages in concatenated streams, and the stream index of each.

    Every byte offset is parsed as a candidate length prefix that points to the next message.
    Pointer jumping then finds the actual message boundaries in a logarithmic number of passes.
    """
    end_sentinel = streams.end[-1]
    offsets = np.arange(end_sentinel + 1)
    data = np.append(streams.data[:end_sentinel], [0, 0])
    stream_ids = np.searchsorted(streams.start, offsets, "right") - 1
    ends = offsets + 2 + (data[:-1] << 8 | data[1:])
    jump_table = np.where(ends < streams.end[stream_ids], ends, end_sentinel)

    starts = streams.start[streams.start < streams.end]
    while len(new_starts := jump_table[starts][jump_table[starts] < end_sentinel]):
        starts = np.concatenate([starts, new_starts])
        jump_table = jump_table[jump_table]
    complete_starts = np.sort(starts[ends[starts] <= streams.end[stream_ids[starts]]])
    return (
        Spans(streams.data, complete_starts + 2, ends[complete_starts]),
        stream_ids[complete_starts],
    )


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = pc.binary_length(batch[column]).to_numpy().cumsum() // STEP_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _find_group_boundaries(
    rows: pa.RecordBatch, key: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's first row index and each row's group ID, for rows sorted by ``key``."""
    changes = [
        pc.not_equal(col[1:], col[:-1]).fill_null(False) for col in rows.select(key)
    ]
    is_group_start = np.append(
        True, np.logical_or.reduce([mask.to_numpy(False) for mask in changes])
    )
    return np.flatnonzero(is_group_start), is_group_start.cumsum() - 1
