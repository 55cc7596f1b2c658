"""Store a corpus as a single stream of token ids in searchable wavelet-matrix shards.

The output folder holds the shard files and a Parquet table, ``manifest``, with each shard's offset
in the stream. The manifest is written last, so it marks the folder as complete. Shards are named
by partition and written atomically, so a retried task just overwrites its files.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from namesift.llm.columns import or_empty
from namesift.llm.tasks import WorkerLocal, list_offsets, iter_slices
from namesift.llm.wavelet import WaveletMatrix, write_matrix
from namesift.llm.word_memo import CachedWordEncoder, split_at_boundaries
from namesift.operators.skew import get_shuffle_partitions
from namesift.shared_path import SharedPath, fail_if_exists
from namesift.sources import filesystem
from namesift.workspace import materialise, ship_package

SHARD_TOKENS = 4 << 20
SLICE_BYTES = 8 << 20
WORDS_PER_CALL = 200


class TextEncoder:
    """Applies a tokenizer from the ``tokenizers`` library to Arrow arrays.

    If a probe text shows that the tokenizer encodes words independently, each distinct word is
    encoded once. Otherwise, whole texts are encoded.
    """

    _SEPARATOR = "~"

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([" It's  one,\ntwo.three\tand\x0b3\x0c4 !\r", *added_tokens])
        [words] = _words(pa.array([probe])).to_pylist()
        probe_ids, self._separator, *word_ids = self._ids(
            [probe, self._SEPARATOR, *words]
        )
        self._by_word = probe_ids == [token for ids in word_ids for token in ids]
        self._memo = CachedWordEncoder(
            self._encode_words if self._by_word else self._ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        texts = texts.cast(pa.string())
        if self._by_word:
            return self._memo.encode(_words(texts))
        return self._memo.encode(
            pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        )

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words in concatenated batches to amortise the tokenizer's per-text overhead."""
        encoded = []
        for batch in batched(words, WORDS_PER_CALL):
            [ids] = self._ids([f" {self._SEPARATOR} ".join(batch)])
            separators = [i for i, token in enumerate(ids) if token in self._separator]
            if len(separators) == len(batch) - 1:
                encoded += [
                    ids[sep + 1 : end]
                    for sep, end in pairwise([-1, *separators, len(ids)])
                ]
            else:
                encoded += self._ids(batch)
        return encoded


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize texts into a new folder in ascending ``doc_id`` order, appending ``eos_id`` to each.

    A null or empty text produces only ``eos_id``. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text hash. A shard holds whole documents and is closed once it
    reaches ``shard_tokens`` tokens. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    fail_if_exists(spark, folder)
    folder = SharedPath(spark, folder).location()
    filesystem.make_folder(folder)
    encoder = WorkerLocal(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard_index, shard in enumerate(
            _encode_shards(batches, encoder, shard_tokens)
        ):
            ids = shard["ids"]
            bounds = list_offsets(ids)
            tokens = np.insert(ids.flatten().to_numpy(), bounds[1:], eos_id)
            name = f"shard-{partition_id:06d}-{shard_index:04d}.wavelet"
            with filesystem.create_whole(f"{folder}/{name}") as file:
                write_matrix(
                    file,
                    tokens,
                    shard["doc_id"].to_pylist(),
                    bounds + np.arange(len(bounds)),
                )
            entry = {
                "shard": name,
                "part": partition_id,
                "offset": offset,
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += len(tokens)

    ship_package()
    sort_keys = ["doc_id", xxhash64("text")]
    shards = materialise(
        docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "shard string, part long, offset long, n_tokens long"
        ),
        "shards",
    )
    # This global window processes only one row per partition, not one per shard or document.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    base_offsets = totals.select(
        "part", coalesce(F.sum("tokens").over(preceding), lit(0)).alias("base")
    )
    start = (col("base") + col("offset")).alias("start")
    manifest = shards.join(base_offsets, "part").select("shard", start, "n_tokens")
    manifest.write.parquet(f"{folder}/manifest")


class TokenShards:
    """Reads and searches the shards written by ``write_token_shards`` in parallel.

    Positions are zero-based token offsets into the whole stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder).location()
        self.manifest = spark.read.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

        def read_documents(matrix: WaveletMatrix, shard_start: int) -> dict:
            bounds = matrix.doc_bounds
            tokens = matrix.tokens().astype("<u4", copy=False)
            buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(tokens)]
            ids = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
            return {
                "doc_id": matrix.doc_ids,
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids.cast(pa.binary()),
            }

        return self._each(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` for [start, stop), reading only overlapping shards."""

        def read_range(matrix: WaveletMatrix, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(matrix))
            )
            return {
                "position": shard_start + positions,
                "token": matrix.access(positions).astype(np.int64),
            }

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._each(
            self.manifest.filter(overlaps), read_range, "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token``, without decoding any shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(matrix: WaveletMatrix, _: int) -> dict:
            return {
                "token": unique_tokens,
                "n": np.fromiter(map(matrix.count, unique_tokens), np.int64),
            }

        shard_counts = self._each(self.manifest, count_tokens, "token long, n long")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_token(matrix: WaveletMatrix, shard_start: int) -> dict:
            positions = matrix.select(token)
            doc_indices = np.searchsorted(matrix.doc_bounds, positions, "right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": matrix.doc_ids.take(doc_indices),
                "offset": positions - matrix.doc_bounds[doc_indices],
            }

        return self._each(
            self.manifest, find_token, "position long, doc_id long, offset long"
        )

    def _each(
        self,
        shards: DataFrame,
        read_shard: Callable[[WaveletMatrix, int], dict],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with filesystem.open_raw(f"{folder}/{shard['shard']}") as file:
                    yield pa.record_batch(
                        read_shard(WaveletMatrix(file), shard["start"])
                    )

        ship_package()
        repartitioned = shards.repartitionByRange(
            get_shuffle_partitions(shards), "start"
        )
        return repartitioned.mapInArrow(read_partition, schema)


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts on whitespace and before punctuation that follows a letter."""
    clauses = split_at_boundaries(texts, ascii_letters, ".,;:!?")
    words = pc.ascii_split_whitespace(clauses.flatten())
    return pa.ListArray.from_arrays(
        list_offsets(words)[list_offsets(clauses)], words.flatten()
    )


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: WorkerLocal, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, capacity = [], shard_tokens
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            ids = encoder.get().encode(batch["text"][row_slice])
            remaining = pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids}
            )
            while len(remaining):
                token_offsets = list_offsets(remaining["ids"]) + np.arange(
                    len(remaining) + 1
                )
                n_docs = min(
                    int(np.searchsorted(token_offsets, capacity)), len(remaining)
                )
                buffer.append(remaining[:n_docs])
                remaining = remaining[n_docs:]
                capacity = capacity - token_offsets[n_docs]
                if capacity <= 0:
                    shard = pa.concat_batches(buffer)
                    buffer = []
                    capacity = shard_tokens
                    yield shard
    if buffer:
        yield pa.concat_batches(buffer)
