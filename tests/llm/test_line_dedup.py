import random

import pytest

from namesift.llm import jobs
from namesift.llm.line_dedup import remove_repeated_runs
from tests.llm.support import EDGE_CASE_ROWS, documents, plain_words, prose
from tests.support.compare import assert_same_rows


def reference_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_lines = [
            (i, tuple(words))
            for i, words in enumerate(map(plain_words, lines))
            if words
        ]
        removed = set()
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + min_lines + 3, len(nonblank_lines)) + 1
            ):
                run = tuple(words for _, words in nonblank_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed.update(
                        range(nonblank_lines[start][0], nonblank_lines[end - 1][0] + 1)
                    )
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result.append((doc_id, cleaned_text, len(removed)))
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 30)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(
    spark, as_on_a_cluster, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        *(prose(n, length) for n, length in enumerate([1, 2, 3, 4, 5, 9, 24, 26, 60])),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(14)))) for n in range(120)
    ]
    rows.append((200, "\n".join(f"line {n % 9000}" for n in range(20_000))))
    result = remove_repeated_runs(documents(spark, rows), min_lines, min_words)
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup(rows, min_lines, min_words),
    )


def test_extends_match_to_both_ends_of_run(spark):
    run = [f"shared {n}" for n in range(9)]
    texts = [
        "\n".join(run),
        "\n".join(["own", *run, "mid", *run[:2]]),
        " \r\n".join(run),
    ]
    rows = list(enumerate(texts))
    result = remove_repeated_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.removed_runs for row in result] == [[], [(1, 9)], [(0, 8)]]
    assert [row.emptied for row in result] == [False, False, True]
    assert result[1].text == "own\nmid\nshared 0\nshared 1"


def test_removes_only_whole_lines_when_duplicate_starts_and_ends_mid_line(spark):
    head, tail = prose(1, 15), prose(2, 15)
    bodies = [prose(3, 41), f"{prose(4, 29)}\n{prose(5, 13)}", prose(6, 20)] * 2
    rows = [(n, f"{n} {head}\n{body}\n{tail} {n}") for n, body in enumerate(bodies)]
    clean_rows = [(n, f"Summary\n{prose(n, 25)}\nThank you.") for n in range(10, 20)]
    result = remove_repeated_runs(documents(spark, rows + clean_rows)).select(
        "doc_id", "text"
    )
    deduplicated_rows = [(n, f"{n} {head}\n{tail} {n}") for n in range(3, 6)]
    assert_same_rows(result, rows[:3] + deduplicated_rows + clean_rows)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [*EDGE_CASE_ROWS, (1, prose(0, 60)), (1, prose(0, 60))]
    cleaned = remove_repeated_runs(documents(spark, rows))
    result = cleaned.select("doc_id", "text", "document", "spans")
    assert_same_rows(
        result, [(doc_id, text or "", "mine", "mine") for doc_id, text in rows]
    )
    assert remove_repeated_runs(documents(spark, [])).collect() == []


def test_deduplicates_passage_across_texts_with_same_id(spark):
    rows = [(1, f"a\n{prose(0, 60)}"), (1, f"b\n{prose(0, 60)}")]
    result = remove_repeated_runs(documents(spark, rows)).collect()
    assert sorted(row.n_removed_lines for row in result) == [0, 1]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = jobs.read(spark, sample_dir, "documents", "doc_id", "text").collect()
    result = jobs.repeated_lines(spark, sample_dir).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(result, reference_line_dedup(rows, 3, 20))
