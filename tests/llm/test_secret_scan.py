"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from namesift.llm import jobs
from namesift.llm.randomness import ENCODINGS, run_randomness_tests
from namesift.llm.secret_scan import scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, has_python_operator
from tests.support.compare import assert_same_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "Abstract Account Balance Factory Handler Manager Request Service Stream View".split()


def find_expected_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, re.I | re.A, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, flags, group, min_length in [
            *rules,
            ("hex", "[0-9a-f]+", 0, 0, 24),
        ]
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def jumble(seed: int) -> str:
    fragments = "token|PassWord|api_key|APIKEY|toKen|ſecret|=|: |\"|'| |\n|AKIA|ABCD1234|0123abcd|😀|x"
    weights = [1] * 12 + [4, 4, 6, 1, 1]
    return "".join(random.Random(seed).choices(fragments.split("|"), weights, k=120))


FUZZ_TEXTS = [*map(jumble, range(80)), f"é secret={'c0ffee' * 4} " * 3000]


@pytest.mark.parametrize("rows", [[], [*EDGE_CASE_ROWS, *enumerate(FUZZ_TEXTS)]])
def test_known_pattern_spans_match_reference_regexes(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_expected_spans(text)
        counts = Counter(span[0] for span in spans)
        serialised = ",".join("%s:%d:%d" % span for span in spans)
        digest = hashlib.sha256(serialised.encode()).hexdigest()
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialised,
        )

    result = jobs.secret_spans(spark, str(tmp_path))
    assert not has_python_operator(result)
    assert_same_rows(
        [
            (
                *row[:5],
                ",".join(
                    span
                    for span in row.spans.split(",")
                    if not span.startswith("random")
                ),
            )
            for row in result.collect()
        ],
        [build_expected_row(doc_id, text or "") for doc_id, text in rows],
    )


def test_random_key_scores_are_standard_normal(spark):
    rng = random.Random(0)
    keys = [(name, key(rng, name, 300)) for name in ENCODINGS for _ in range(60)]
    df = spark.createDataFrame(keys, "name string, key string")
    results = df.select("name", run_randomness_tests(col("key"))).collect()
    assert all(name == result.encoding for name, result in results)
    for test in ("uniformity", "runs", "serial"):
        scores = [result[test] for _, result in results]
        assert sum(scores) / len(scores) == pytest.approx(0, abs=0.15)
        assert sum(score**2 for score in scores) / len(scores) == pytest.approx(
            1, abs=0.2
        )
    assert sum(result.p < 0.5 for _, result in results) / len(results) == pytest.approx(
        0.5, abs=0.08
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "uniformity": "a1" * 20,
        "runs": "5172839406" * 2 + "cfadbe" * 2,
        "serial": "0123456789abcdef" * 3,
    }
    scores = spark.range(1).select(
        *[run_randomness_tests(lit(token))[test] for test, token in tokens.items()]
    )
    assert min(scores.first()) > 4


def test_reports_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(1)
    keys = [
        key(rng, name, n)
        for name in ("base62", "base64", "base36")
        for n in range(24, 64)
    ]
    identifiers = [
        "get" + "".join(rng.sample(NAME_PARTS, rng.randint(4, 7))) for _ in range(200)
    ]
    non_secrets = [
        "donaudampfschifffahrtsgesellschaft",
        "MAX_CONNECTIONS_PER_HOST",
        "1234567890" * 3,
    ]
    rows = [
        (n, f"Sieh 😀 {token}, bitte.")
        for n, token in enumerate([*keys, *identifiers, *non_secrets])
    ]
    spans_by_id = dict(
        scan_secrets(documents(spark, [*rows, (-1, prose(0, 50_000))])).collect()
    )

    flagged_ids = [n for n, spans in spans_by_id.items() if spans]
    assert sum(0 <= n < len(keys) for n in flagged_ids) >= 0.95 * len(keys)
    assert sum(not 0 <= n < len(keys) for n in flagged_ids) <= 0.02 * len(flagged_ids)
    assert all(
        spans_by_id[n] == [("random", 7, 7 + len(keys[n]))]
        for n in flagged_ids
        if n < len(keys)
    )


def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark):
    rng = random.Random(3)
    a, b, c, d, e = (key(rng, "base62", 32) for _ in range(5))
    cases = {
        "😀 https://hooks.example.com/my-team/{}": [a],
        "/srv/key_store/{}/old-{}-copy": [b, c],
        "example.com/reset/{}/confirm": [f"{d[:11]}-{d[11:22]}_{d[22:]}"],
        "backup-key_{} expires": [f"{e[:22]}/{e[22:27]}+{e[27:]}=="],
        "example.com/my-team/getAbstractAccountBalanceFactoryHandler": [],
        "example.com/blog/how-to-keep-a-long-path_readable": [],
    }
    rows = [
        (n, template.format(*keys)) for n, (template, keys) in enumerate(cases.items())
    ]
    spans_by_id = dict(scan_secrets(documents(spark, rows)).collect())
    detected_keys = [
        [text[span.start : span.end] for span in spans_by_id[n]] for n, text in rows
    ]
    assert detected_keys == list(cases.values())


def test_reports_secret_matching_known_pattern_only_once(spark):
    text = f"api_key = {key(random.Random(2), 'base64', 38)}=="
    assert scan_secrets(documents(spark, [(1, text)])).first().secrets == [
        ("assign", 0, 50)
    ]
