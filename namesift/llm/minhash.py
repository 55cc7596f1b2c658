"""One-permutation MinHash with optimal densification (Shrivastava, 2017) and LSH banding.

Each shingle is hashed once. The hash range is split into bins, and a set's signature is its
minimum hash in each bin. Each empty bin takes the value of the first non-empty bin in its own probe
sequence, which is the same for all sets. The probability that two sets collide in a given bin then
equals their Jaccard similarity.
"""

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.llm.columns import indices, let, words
from namesift.workspace import ship_package

_SKETCH = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


def shingles(text: Column, width: int) -> Column:
    """Return the 64-bit hash of each ``width``-word shingle, lowercasing A-Z and keeping duplicates.

    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
    """

    def hash_shingles(tokens: Column) -> Column:
        count = greatest(size(tokens) - width + 1, least(size(tokens), lit(1)))
        return transform(
            indices(count),
            lambda start: xxhash64(*[get(tokens, start + i) for i in range(width)]),
        )

    return let(words(translate(text, ascii_uppercase, ascii_lowercase)), hash_shingles)


def shingle_set(hashes: pa.ListScalar) -> np.ndarray:
    """Sort and deduplicate one row of ``shingles``."""
    sorted_hashes = np.sort(hashes.values.to_numpy().view(np.uint64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def required_bands(similarity: float, rows: int, miss_rate: float) -> int:
    """Return how many bands of ``rows`` bins cap false negatives at ``miss_rate`` for ``similarity``."""
    collision_prob = similarity**rows
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


class OnePermutationHasher:
    """Computes MinHash signatures with a fixed number of bins."""

    def __init__(self, bins: int):
        self._bins = bins
        self._edges = np.arange(bins, dtype=np.uint64) * np.uint64((2**64 - 1) // bins)
        # probe_ranks[source, bin] is the source's rank in the bin's probe order; the bin itself is first.
        priorities = _splitmix64_finalise(
            np.arange(1, bins * bins + 1, dtype=np.uint64)
        ).reshape(bins, bins)
        np.fill_diagonal(priorities, 0)
        probe_ranks = priorities.argsort(axis=0).argsort(axis=0)
        self._probes = (probe_ranks * bins + np.arange(bins)[:, None]).astype(np.int32)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a sorted, non-empty set of hashes."""
        bin_starts = np.searchsorted(hashes, self._edges)
        non_empty = np.diff(bin_starts, append=len(hashes)) > 0
        source_bins = self._probes[non_empty].min(axis=0) % self._bins
        return hashes[bin_starts[source_bins]]


def sketches(shingled: DataFrame, bands: int, rows: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a ``digest`` of the shingle set, and LSH ``buckets``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(bands * rows)
        bin_salts = _splitmix64_finalise(
            np.arange(1, bands * rows + 1, dtype=np.uint64)
        )

        def compute_buckets(hashes: np.ndarray) -> np.ndarray:
            salted = _splitmix64_finalise(hasher.signature(hashes) ^ bin_salts)
            return salted.reshape(bands, rows).sum(axis=1).view(np.int64)

        for batch in batches:
            sizes, digests, buckets = [], [], []
            for hashes in map(shingle_set, batch["shingles"]):
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
                buckets.append(compute_buckets(hashes) if len(hashes) else [])
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests, buckets], schema=_SKETCH
            )

    ship_package()
    return shingled.select("doc_id", "shingles").mapInArrow(
        sketch_batches, from_arrow_schema(_SKETCH)
    )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
