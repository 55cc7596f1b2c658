"""Byte spans for vectorized field extraction from a batch of packets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Offsets = np.ndarray | int


class Spans:
    """One ``[start, end)`` byte range per packet over a shared buffer.

    Reading past the end of a span is safe but returns an arbitrary value; use ``has`` to check
    which packets contain a field.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.start, self.end = data, start, end

    @classmethod
    def of(cls, values: pa.Array) -> Spans:
        """Create spans over an Arrow binary array without copying its values."""
        _, offsets, data = values.buffers()
        dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
        bounds = np.frombuffer(offsets, dtype)[values.offset :][
            : len(values) + 1
        ].astype(np.int64)
        return cls(np.frombuffer(data or b"\0", np.uint8), bounds[:-1], bounds[1:])

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, rows: np.ndarray) -> Spans:
        return Spans(self.data, self.start[rows], self.end[rows])

    def has(self, size: Offsets) -> np.ndarray:
        """Return a mask of the spans that are at least ``size`` bytes long."""
        return self.start + size <= self.end

    def number(self, offset: Offsets, size: int = 1) -> np.ndarray:
        """Read an unsigned big-endian integer of ``size`` bytes at ``offset`` in each span."""
        positions = self.start + offset
        value = self.data.take(positions, mode="clip").astype(np.int64)
        for byte_index in range(1, size):
            value = value << 8 | self.data.take(positions + byte_index, mode="clip")
        return value

    def fixed(self, offset: Offsets, size: int) -> np.ndarray:
        """Read ``size`` bytes at ``offset`` into a 2D array with one row per packet."""
        if len(self.data) < size:
            return np.zeros((len(self), size), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(self.data, size)
        return windows[np.minimum(self.start + offset, len(windows) - 1)]

    def skip(self, size: Offsets) -> Spans:
        """Return the spans without their first ``size`` bytes."""
        return Spans(self.data, np.minimum(self.start + size, self.end), self.end)

    def first(self, size: Offsets) -> Spans:
        """Return the spans truncated to at most ``size`` bytes."""
        return Spans(self.data, self.start, np.minimum(self.start + size, self.end))

    def only(self, mask: np.ndarray) -> Spans:
        """Return the spans, with zero length where ``mask`` is false."""
        return Spans(self.data, self.start, np.where(mask, self.end, self.start))

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array. Spans must be in buffer order and must not overlap."""
        if not len(self):
            return pa.array([], pa.binary())
        bounds = np.column_stack([self.start, self.end]).ravel()
        with_gaps = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(self.data)],
        )
        return with_gaps.take(np.arange(0, len(bounds), 2)).cast(pa.binary())
