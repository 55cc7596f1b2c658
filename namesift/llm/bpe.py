"""Byte-level BPE encoding and decoding with a tokenization automaton.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). The automaton reads tokens, and its state is the last token read. Without merges, any byte
may follow any other. Each merge ``left + right``, in priority order, then adds a gadget:

- a state for the merged token, initialised as a copy of the state of ``right``;
- in the state of ``left``, an entry that turns the transition on ``right`` into a *reduction*:
  backtrack to the start of the merged token, and retry with that token.

Encoding consumes a word byte by byte, applying reductions until a transition is taken. After each
byte the path is the tokenization of the current prefix, so no search over merges is needed and
runtime is linear in the word's length. Decoding concatenates the transition labels along a path.
"""

import json
import re
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from namesift.llm.tasks import WorkerLocal, arrow_function, list_offsets, iter_slices
from namesift.llm.word_memo import CachedWordEncoder, split_at_boundaries

SLICE_BYTES = 8 << 20
SLICE_TOKENS = 1 << 20

_VISIBLE_ASCII = ascii_letters + digits + punctuation

# Tokenizer options that would change how merges are applied.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class MergeAutomaton:
    """Transition table built from a vocabulary and its merges, highest priority first."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._vocabulary = vocabulary
        self._start = max(vocabulary.values()) + 1
        self._length = [0] * self._start
        for token, token_id in vocabulary.items():
            self._length[token_id] = len(token)

        self._reductions: list[dict[int, int]] = [{} for _ in range(self._start + 1)]
        known_tokens = {token for token in vocabulary if len(token) == 1}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"{left!r} + {right!r} does not make a new token of earlier ones"
                )
            known_tokens.add(left + right)
            self._add_gadget(
                vocabulary[left], vocabulary[right], vocabulary[left + right]
            )

    def _add_gadget(self, left: int, right: int, merged: int) -> None:
        self._reductions[merged] = dict(self._reductions[right])
        # Keep any existing entry: it belongs to a higher-priority merge that consumes ``right`` first.
        self._reductions[left].setdefault(right, merged)

    def run(self, word: str) -> list[int]:
        """Return the token ids of one pre-tokenized word."""
        reductions = self._reductions
        lengths = self._length
        states = [self._start]
        for char in word:
            token_id = self._vocabulary[char]
            while (
                merged := reductions[states[-lengths[token_id]]].get(token_id)
            ) is not None:
                token_id = merged
            states.append(token_id)

        path, position = [], len(word)
        while position:
            path.append(states[position])
            position -= lengths[states[position]]
        return path[::-1]


class ByteCodec:
    """Encodes and decodes Arrow arrays using the JSON config of a byte-level BPE tokenizer."""

    def __init__(self, description: str):
        config = json.loads(description)
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._automaton = MergeAutomaton(vocabulary, pairs)
        self._memo = CachedWordEncoder(
            lambda chunks: [self._encode_chunk(chunk) for chunk in chunks]
        )

        # Regex engines disagree on which recent code points are letters, so split words with the
        # same pre-tokenizer that these vocabularies are trained with.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_decoder = _build_byte_decoder()
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(byte_decoder[char] for char in token)
        self._labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        # Splitting between visible ASCII and following whitespace is safe: no word spans that boundary.
        batches = (
            split_at_boundaries(texts[batch_slice], _VISIBLE_ASCII, " \n")
            for batch_slice in iter_slices(texts, SLICE_BYTES)
        )
        return pa.concat_arrays([self._memo.encode(batch) for batch in batches])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [
                self._spell(ids[batch_slice])
                for batch_slice in iter_slices(ids, SLICE_TOKENS)
            ]
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._at_special.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split(part):
                    ids += self._automaton.run(word)
        return ids

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._labels) - 1
        flat_ids = np.minimum(
            ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        token_bytes = pa.ListArray.from_arrays(
            list_offsets(ids), self._labels.take(flat_ids)
        )
        byte_strings = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


class BytePairEncoding:
    """Column functions that match the output of the ``tokenizers`` library for a tokenizer file.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null text
    encodes to an empty list. Unknown ids and null lists decode to an empty string, and invalid UTF-8
    becomes U+FFFD. No shuffle is needed, and worker memory does not grow with the corpus.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        description = Path(tokenizer_path).read_text(encoding="utf-8")
        _validate_tokenizer_config(json.loads(description))
        self._codec = WorkerLocal(spark, ByteCodec, description)

    def encode(self, text: Column) -> Column:
        """Encode a text column as token ids."""

        def encode(texts: pa.Array) -> pa.Array:
            return self._codec.get().encode(texts)

        return arrow_function(encode, "array<int>")(coalesce(text, lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self._codec.get().decode(id_lists)

        return arrow_function(decode, "string")(ids.cast("array<int>"))


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("the automaton needs a plain byte-level BPE tokenizer")


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters back to bytes.

    Visible Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
