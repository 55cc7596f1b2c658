import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namesift.llm import decontamination
from namesift.llm.decontamination import (
    detect_contamination,
    decontaminate,
    local_alignment,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, perturb_text, prose
from tests.support.compare import assert_same_rows

BENCHMARK_ITEMS = [(n, prose(100 + n, 14 + 3 * n)) for n in range(15)]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "one"),
    (53, BENCHMARK_ITEMS[4][1].upper()),
    BENCHMARK_ITEMS[4],
]


def create_benchmark_df(spark, items=(*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS)):
    return documents(spark, list(items), "item_id long, text string")


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, 45)} {passage}\n{prose(seed + 1000, 45)}"


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_naive_smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    expected = scores.max(), scores.max(axis=0).argmax()
    assert local_alignment(np.array(item), np.array(passage)) == expected


@pytest.mark.parametrize("block_seeds", [150, decontamination.BLOCK_SEEDS])
def test_detects_exact_and_edited_copies_without_false_positives(
    spark, monkeypatch, block_seeds
):
    monkeypatch.setattr(decontamination, "BLOCK_SEEDS", block_seeds)
    words = BENCHMARK_ITEMS[12][1].split()
    leaks = {
        1: (4, BENCHMARK_ITEMS[4][1]),
        2: (4, BENCHMARK_ITEMS[4][1].upper().replace(" ", ",\n")),
        3: (9, perturb_text(BENCHMARK_ITEMS[9][1], 0, 0.2)),
        4: (12, " ".join(words[:10] + ["well", "then"] + words[10:30] + words[33:])),
        5: (12, " ".join(words[25:] + words[:25])),
        6: (1, f"{prose(7, 50_000)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}"),
    }
    rows = [
        *(
            (doc_id, embed_in_prose(doc_id, text))
            for doc_id, (_, text) in leaks.items()
        ),
        (10, embed_in_prose(10, " ".join(words[:6]))),
        (11, embed_in_prose(11, " ".join(sorted(words)))),
        *((n, prose(n, 300)) for n in range(20, 60)),
        *EDGE_CASE_ROWS,
    ]
    result = detect_contamination(
        documents(spark, rows), create_benchmark_df(spark)
    ).collect()
    contaminated = {row.doc_id: row for row in result if row.contaminated}
    assert len(result) == len(rows)
    assert {n: row.item_id for n, row in contaminated.items()} == {
        n: leak[0] for n, leak in leaks.items()
    }
    assert contaminated[1][2:] == (1, 4, 52, 1.0, 45 + 26)
    assert contaminated[4].score == 2 * 47 - 5 and contaminated[6].n_items == 2


def test_detects_item_copied_by_most_documents(spark, as_on_a_cluster):
    leak = perturb_text(BENCHMARK_ITEMS[9][1], 0, 0.2)
    clean_rows = [(1, prose(1, 50)), *EDGE_CASE_ROWS]
    rows = [
        *clean_rows,
        (1, leak),
        (None, leak),
        *((n, embed_in_prose(n, leak)) for n in range(200, 900)),
    ]
    docs = documents(spark, rows)
    result = decontaminate(docs, create_benchmark_df(spark))
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        detect_contamination(documents(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
