import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from namesift.llm import jobs
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM, PASSAGE = prose(100, 30), prose(101, 60)

# Synthetic documents: 1 and 2 are clean, and each of the others exercises one stage.
TEXTS = [
    (1, f"{prose(1, 200)}\n{PASSAGE}"),
    (2, f"Home | News | Sport\n{prose(2, 200)}"),
    (3, prose(3, 80).replace(" ", "$$$ ")),
    (4, f"{PASSAGE}\n{prose(4, 40)}"),
    (5, f"{prose(1, 200)}\n{PASSAGE}"),
    (6, prose(2, 200).replace(" ", " well ", 2)),
    (7, f"{prose(7, 50)} {ITEM} {prose(8, 50)}"),
    (8, prose(9, 40_000)),
    (9, prose(10, 30)),
    (9, prose(10, 30)),
    (None, prose(11, 30)),
]


def table(spark, texts):
    return documents(
        spark, [(doc_id, text, None, "web", None) for doc_id, text in texts], SCHEMA
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    table(spark, [*TEXTS, *EDGE_CASE_ROWS]).write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert sorted((row.doc_id or 0, tokenizer.decode(row.ids)) for row in rows) == [
        (0, prose(11, 30)),
        TEXTS[0],
        (2, prose(2, 200)),
        (4, prose(4, 40)),
        TEXTS[7],
        TEXTS[8],
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_raw_edge_case_rows(spark, folder, name, stage, texts):
    result = stage(spark, table(spark, texts), folder)
    expected_count = {"quality_rules": 0, "near_dedup": len(set(texts))}.get(
        name, len(texts)
    )
    assert len(result.collect()) == expected_count
    assert name == "bpe_encoding" or tuple(result.columns) == corpus_pipeline.COLUMNS
