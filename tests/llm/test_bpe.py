import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from namesift.llm import jobs, word_memo
from namesift.llm.bpe import ByteCodec, BytePairEncoding, MergeAutomaton
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "it's we'll  they'RE   x\n\n\n y \t\n",
    "a  <|endoftext|> b<|endoftext|><|endoftext|",
    "x  y　\n z\x1c \x85 q",
    "a՘b 1꟎2",
    "a" * 30_001,
    " " * 999 + "=" * 4097,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(library) -> ByteCodec:
    return ByteCodec(library.to_str())


def apply_merges_sequentially(word: str, merges: list[list[str]]) -> list[str]:
    tokens = list(word)
    for merge in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == merge:
                tokens[i : i + 2] = ["".join(merge)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choices(vocab[: rng.randint(2, len(vocab))], k=2)
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    automaton = MergeAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randrange(25)))
        assert [
            vocab[token_id] for token_id in automaton.run(word)
        ] == apply_merges_sequentially(word, merges)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t'sab1.é "), max_size=5))
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_decoding_invalid_and_unknown_ids_matches_reference(codec, library):
    sequences = [[127], [64, 50256, 10**6, 172, 253, 64], []]
    decoded = codec.decode(
        pa.array([*sequences, None, [-1, None]], word_memo.IDS)
    ).to_pylist()
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "",
    ]


def test_cache_eviction_does_not_change_results(library, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 100)
    codec = ByteCodec(library.to_str())
    for text in (prose(seed, 200) for seed in range(4)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_rejects_unsupported_tokenizers_and_unordered_merges(spark, library):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding(spark, jobs.get_tokenizer_path(jobs.WORD_TOKENIZER))
    model = json.loads(library.to_str())["model"]
    with pytest.raises(ValueError, match="earlier"):
        MergeAutomaton(model["vocab"], model["merges"][::-1])


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, *enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)])]]
)
def test_job_digests_match_reference_tokenizer(spark, library, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result = jobs.bpe_round_trip(spark, str(tmp_path))
    assert_same_rows(
        result, [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )


def test_encoding_needs_no_shuffle(spark):
    encoding = BytePairEncoding(spark, jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))
    encoded = spark.range(3).select(encoding.encode(col("id").cast("string")))
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
