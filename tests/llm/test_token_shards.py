import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from namesift.llm import jobs
from namesift.llm.token_shards import TextEncoder, TokenShards, write_token_shards
from namesift.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "a ~ b~ ~~ ~",
    "ΟΔΟΣ İ é ́x",
    "x<|endoftext|> <|startoftext|>y",
    '" "" 12\x1c3',
]


def serialise_tokens(tokens: np.ndarray) -> io.BytesIO:
    buffer = io.BytesIO()
    write_matrix(buffer, tokens, [1], [0, len(tokens)])
    buffer.seek(0)
    return buffer


@pytest.mark.parametrize("length", [1, 9, BLOCK_BITS, 2 * BLOCK_BITS + 5])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 200_000])
def test_access_count_and_select_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    tokens = rng.integers(0, alphabet, length) + 3
    matrix = WaveletMatrix(serialise_tokens(tokens))
    positions = rng.integers(0, length, 50)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in (tokens[0], tokens[-1], 0):
        token_positions = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(token_positions)
        assert (
            matrix.count(token, length // 3, length)
            == (token_positions >= length // 3).sum()
        )
        assert np.array_equal(matrix.select(token), token_positions)
    assert matrix.select(tokens[0], [0]) == [0]
    with pytest.raises(IndexError):
        matrix.access([length])


def test_shard_is_compact_and_lookup_avoids_full_scan():
    tokens = np.random.default_rng(0).zipf(1.3, 40 * BLOCK_BITS) % 50_000
    content = serialise_tokens(tokens).getvalue()
    read_sizes = []

    class ReadTrackingBuffer(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    assert len(content) < 1.2 * len(tokens)
    assert (
        WaveletMatrix(ReadTrackingBuffer(content)).access([1_234_567])
        == tokens[1_234_567]
    )
    assert sum(read_sizes) < len(content) / 8
    with pytest.raises(ValueError, match="not a token shard"):
        WaveletMatrix(io.BytesIO(content[1:]))


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *(text or "" for _, text in EDGE_CASE_ROWS),
        prose(0, 3000),
    ]
    encoder = TextEncoder(tokenizer.to_str())
    for batch in (texts[::-2], texts):
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            tokenizer.encode(text).ids for text in batch
        ]


def test_shard_directory_supports_read_count_and_search(
    spark, tmp_path, as_on_a_cluster
):
    tokenizer_path = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [
        (None, "first"),
        *((n, prose(n, 40)) for n in range(60)),
        (70, None),
        (71, "end"),
    ]
    write_token_shards(
        documents(spark, rows[::-1]),
        str(tmp_path / "s"),
        tokenizer_path,
        1,
        shard_tokens=300,
    )
    doc_tokens = [[*tokenizer.encode(text or "").ids, 1] for _, text in rows]
    stream = np.concatenate(doc_tokens)
    starts = np.cumsum([0, *map(len, doc_tokens)]).tolist()

    shards = TokenShards(spark, str(tmp_path / "s"))
    assert shards.manifest.count() > 10
    encoded = [np.array(ids, "<u4").tobytes() for ids in doc_tokens]
    assert_same_rows(
        shards.documents(), zip(dict(rows), starts, map(len, doc_tokens), encoded)
    )
    assert_same_rows(shards.tokens(250, 900), enumerate(stream[250:900].tolist(), 250))
    assert_same_rows(shards.counts([1, 49_000]), [(1, len(rows)), (49_000, 0)])
    assert_same_rows(
        shards.occurrences(1),
        [
            (start + len(ids) - 1, row[0], len(ids) - 1)
            for row, start, ids in zip(rows, starts, doc_tokens)
        ],
    )
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, rows), str(tmp_path / "s"), tokenizer_path, 1
        )


@pytest.mark.parametrize("rows", [[], [*EDGE_CASE_ROWS, (5, prose(5, 60_000))]])
def test_job_concatenates_all_documents_in_id_order(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER))
    actual = sorted(
        jobs.token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_tokens = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 1], "<u4"))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual],
        [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in doc_tokens],
    )
    assert [row.doc_id or 0 for row in actual] == sorted(
        doc_id or 0 for doc_id, _ in rows
    )
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.start for row in actual] == offsets[:-1].tolist()
