"""The file format of a token shard: a wavelet matrix (Claude, Navarro and Ordonez, 2015).

Tokens are assigned codes by descending frequency, with one bit plane per code bit, most significant
first. Between planes, tokens are stably sorted by the bit just stored. Accessing or counting a
token traverses the planes top-down with *rank*; locating an occurrence traverses them bottom-up
with *select*. Planes are stored in independently compressed blocks, so a lookup reads only the
directory and one or two blocks per plane rather than the whole file.

Layout: ``MAGIC``, the directory's length as 8 little-endian bytes, the directory as a one-row Arrow
stream, and the blocks.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16

_DIRECTORY_SCHEMA = pa.schema(
    {
        "alphabet": pa.list_(pa.uint32()),  # token id for each code
        "ones": pa.list_(
            pa.int64()
        ),  # per plane: set bits before each block, then the total
        "offsets": pa.list_(
            pa.int64()
        ),  # start offset of each block, then the end of the last
        "doc_ids": pa.list_(pa.int64()),
        "doc_bounds": pa.list_(
            pa.int64()
        ),  # start position of each document, then the token count
    }
)


def write_matrix(
    file: BinaryIO, tokens: np.ndarray, doc_ids: list, doc_bounds: ArrayLike
) -> None:
    """Write a non-empty token array as a wavelet matrix, with its document ids and boundaries."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[tokens]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    starts = np.arange(0, len(tokens), BLOCK_BITS) // 8
    ones, blocks = [], []
    for shift in reversed(range(_count_bit_planes(alphabet))):
        bits = codes & (1 << shift) != 0
        plane = np.packbits(bits)
        ones += [
            0,
            *np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.int64).cumsum(),
        ]
        blocks += map(compress, np.split(plane, starts[1:]))
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

    columns = [alphabet, ones, np.cumsum([0, *map(len, blocks)]), doc_ids, doc_bounds]
    directory = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(directory, _DIRECTORY_SCHEMA, options=options) as stream:
        stream.write(
            pa.record_batch(
                [[list(column)] for column in columns], schema=_DIRECTORY_SCHEMA
            )
        )
    ipc_bytes = directory.getvalue().to_pybytes()
    file.write(
        b"".join([MAGIC, len(ipc_bytes).to_bytes(8, "little"), ipc_bytes, *blocks])
    )


class WaveletMatrix:
    """Queries an open shard file. Positions are zero-based token offsets."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("the file is not a token shard")
        ipc_bytes = file.read(int.from_bytes(file.read(8), "little"))
        directory = pa.ipc.open_stream(ipc_bytes).read_next_batch()
        alphabet, ones, offsets, doc_ids, doc_bounds = (
            col.flatten() for col in directory.columns
        )

        self.doc_ids: pa.Array = doc_ids
        self.doc_bounds: np.ndarray = doc_bounds.to_numpy()
        self._file = file
        self._alphabet = alphabet.to_numpy()
        self._levels = range(_count_bit_planes(self._alphabet))
        self._ones = ones.to_numpy().reshape(len(self._levels), -1)
        self._zeros = len(self) - self._ones[:, -1]
        self._offsets = offsets.to_numpy() + file.tell()
        self._blocks = self._ones.shape[1] - 1
        self._decompress = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return int(self.doc_bounds[-1])

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the tokens at the given positions."""
        indices = _check_bounds(positions, len(self))
        codes = np.zeros(len(indices), np.int64)
        for level in self._levels:
            ranks, next_ranks = self._rank(
                level, np.concatenate([indices, indices + 1])
            ).reshape(2, -1)
            codes = 2 * codes + (next_ranks - ranks)
            indices = np.where(
                next_ranks > ranks, self._zeros[level] + ranks, indices - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count a token's occurrences from ``start`` (inclusive) to ``stop`` (exclusive)."""
        first, end = self._descend(token, [start, len(self) if stop is None else stop])
        return int(end - first)

    def select(self, token: int, occurrences: ArrayLike | None = None) -> np.ndarray:
        """Return the positions of a token's given zero-based occurrences (all by default)."""
        first, end = self._descend(token, [0, len(self)])
        ranks = np.arange(end - first) if occurrences is None else occurrences
        positions = first + _check_bounds(ranks, end - first)
        for level, bit in reversed(self._bits_of(token)):
            positions = self._select(level, bit, positions - bit * self._zeros[level])
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting the sorts from the last plane to the first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet)))
        for shift, level in enumerate(reversed(self._levels)):
            bits = np.concatenate(
                [self._block(level, block) for block in range(self._blocks)]
            )
            zero_codes, one_codes = np.split(codes, [self._zeros[level]])
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = zero_codes
            codes[np.flatnonzero(bits)] = one_codes | (1 << shift)
        return self._alphabet[codes]

    def _bits_of(self, token: int) -> list[tuple[int, int]]:
        """Return a token's (level, bit) pairs, or an empty list if it is not in the shard."""
        return [
            (level, int(code) >> shift & 1)
            for code in np.flatnonzero(self._alphabet == token)
            for level, shift in zip(self._levels, reversed(self._levels))
        ]

    def _descend(self, token: int, positions: ArrayLike) -> np.ndarray:
        indices = _check_bounds(positions, len(self) + 1)
        bits = self._bits_of(token)
        for level, bit in bits:
            ranks = self._rank(level, indices)
            indices = self._zeros[level] + ranks if bit else indices - ranks
        return indices if bits else np.zeros_like(indices)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane."""
        ranks = np.empty_like(positions)
        for block, indices in _group_indices_by_key(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ):
            prefix_sums = np.concatenate([[0], self._block(level, block).cumsum()])
            offsets = positions[indices] - block * BLOCK_BITS
            ranks[indices] = self._ones[level, block] + prefix_sums[offsets]
        return ranks

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in a plane of the occurrences of ``bit`` with the given ranks."""
        ones = self._ones[level, :-1]
        block_ranks = ones if bit else np.arange(self._blocks) * BLOCK_BITS - ones
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_key(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            offsets = np.flatnonzero(self._block(level, block) == bit)
            positions[indices] = (
                block * BLOCK_BITS + offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _block(self, level: int, block: int) -> np.ndarray:
        start, end = self._offsets[level * self._blocks + block :][:2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(self._decompress(self._file.read(end - start)), np.uint8)
        n_bits = min(BLOCK_BITS, len(self) - block * BLOCK_BITS)
        return np.unpackbits(packed, count=n_bits).view(bool)


def _count_bit_planes(alphabet: np.ndarray) -> int:
    return max(1, (len(alphabet) - 1).bit_length())


def _check_bounds(indices: ArrayLike, end: int) -> np.ndarray:
    indices = np.asarray(indices, np.int64)
    if ((indices < 0) | (indices >= end)).any():
        raise IndexError(f"only the numbers from 0 to {end - 1} can be looked up")
    return indices


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
