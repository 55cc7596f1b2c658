"""Tokenize each distinct word once per batch, caching frequent words across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from namesift.llm.tasks import list_offsets, iter_slices

# Fits about a million words. The first words seen are never evicted and include all frequent ones.
MEMO_BYTES = 12 << 20

NEW_WORD_BYTES = 256 << 10

IDS = pa.list_(pa.int32())


def split_at_boundaries(
    texts: pa.Array, left_chars: str, right_chars: str
) -> pa.ListArray:
    """Split texts wherever an ASCII character in ``left_chars`` precedes one in ``right_chars``."""
    encoded = texts.cast(pa.binary()).to_pylist()
    bounds = np.cumsum([0, *map(len, encoded)])
    data = b"".join(encoded)

    def match_chars(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.translate(table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = match_chars(left_chars)[:-1] & match_chars(right_chars)[1:]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, bounds).astype(np.int32), words
    )


class CachedWordEncoder:
    """Encodes texts, caching the token ids that ``encode_words`` returns for each word."""

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], IDS)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of texts that are already split into words."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, texts.flatten()]
        ).dictionary_encode()
        words = dict_array.dictionary
        new_words = dict_array.dictionary[n_cached:]
        encoded = (
            self._encode_words(new_words[s].to_pylist())
            for s in iter_slices(new_words, NEW_WORD_BYTES)
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(chunk, IDS) for chunk in encoded)]
        )

        cache_slice = next(iter_slices(words, MEMO_BYTES))
        self._words, self._ids = words[cache_slice], ids[cache_slice]

        ordered_ids = ids.take(dict_array.indices[n_cached:])
        offsets = list_offsets(ordered_ids)[list_offsets(texts)]
        return pa.ListArray.from_arrays(offsets, ordered_ids.flatten())
