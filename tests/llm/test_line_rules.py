import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, expr, lit

from namesift.llm import jobs
from namesift.llm.line_rules import STATISTICS, clean_lines, first_line_violation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    prose,
    has_python_operator,
)
from tests.support.compare import assert_same_rows

# Synthetic web page lines mapped to their expected rule violation, or None if valid.
LINES = {
    "A plain sentence.": None,
    'She said, "Really?"': None,
    "It works. Mostly": None,
    "Use a | b for either, as the manual of the shell explains at length.": None,
    "NASA, ESA.": None,
    "これは文です。": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "Copyright 2024. All Rights Reserved.": "boilerplate",
    "BUY NOW AND SAVE A LOT!": "boilerplate",
    "spam spam spam spam eggs.": "boilerplate",
    "cheap flights hotels cars": "punctuation",
    "Win$$$ big*** now### friend.": "punctuation",
}


def reference_statistics(text: str) -> tuple:
    words = plain_words(text)
    lines = [line for line in text.split("\n") if plain_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_random_text(seed: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(["a", "😀#", "<b>"], [6, 2, 1], k=rng.randrange(90))
    return "".join(
        word + rng.choice([" ", " ", "\n", "\r\n", "\x0b"]) for word in words
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *EDGE_CASE_ROWS,
            *((n, generate_random_text(n)) for n in range(150)),
            (200, prose(0, 40_000) * 2),
        ],
    ],
)
def test_statistics_match_reference(spark, rows):
    result = clean_lines(documents(spark, rows)).select(
        "doc_id", *STATISTICS, "base_failed"
    )
    assert_same_rows(
        result, [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    )


def test_reports_first_violation_per_line(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert (
        dict(lines.select("line", first_line_violation(col("line"))).collect()) == LINES
    )


def test_drops_invalid_lines_and_rejects_documents_over_removal_threshold(spark):
    body = prose(0, 60)[:299] + "."
    rows = [
        (1, f"Menu\n{body}\n\n© Us."),
        (2, f"{body}\n{'x' * 200}"),
        (3, f"{body}\n{'x' * 201}"),
    ]
    result = clean_lines(
        documents(spark, [*rows, (4, None)]).withColumn("odd.`name", lit(0))
    )
    assert_same_rows(
        result.select(
            "doc_id",
            "text",
            "kept",
            "n_navigation_lines",
            "n_punctuation_lines",
            "salt",
        ),
        [
            (1, f"{body}\n", True, 1, 0, "mine"),
            (2, body, True, 0, 1, "mine"),
            (3, body, False, 0, 1, "mine"),
            (4, "", False, 0, 0, "mine"),
        ],
    )


def test_predictions_match_sample_labels(spark, sample_dir):
    predictions = jobs.line_quality(spark, sample_dir)
    plan = predictions._jdf.queryExecution().executedPlan().toString()
    assert not has_python_operator(predictions) and "Exchange" not in plan
    labels = jobs.read(spark, sample_dir, "labels", "doc_id", "quality")
    labelled = predictions.filter("NOT base_failed").join(labels, "doc_id")
    assert labelled.agg(avg(expr("int(kept = (quality = 1))"))).first()[0] > 0.98
