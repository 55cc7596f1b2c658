"""Helpers for Python tasks: batch slicing, shuffle compression and per-worker object caching."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from namesift.workspace import ship_package


def arrow_function(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Ship the package to the executors and wrap ``func`` as an Arrow UDF."""
    ship_package()
    return arrow_udf(func, return_type)


def iter_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of about ``target_size`` bytes or list elements, without splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def packed(text: Column) -> Column:
    """Compress text with zstd for a shuffle, as the shuffle codec leaves prose about 40% larger."""

    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array([compress(text.as_buffer()) for text in texts], pa.binary())

    return arrow_function(compress_texts, "binary")(text)


def unpack_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Lazily decompress ``packed`` texts, yielding the UTF-8 bytes of each."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(text.as_buffer()) for text in texts)


class WorkerLocal:
    """An object that each Python worker builds from a small broadcast and caches across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], object], source: str
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
