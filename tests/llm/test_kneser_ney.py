import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from namesift.llm import jobs, kneser_ney
from tests.llm.support import EDGE_CASE_ROWS, documents, prose

SCHEMA = "doc_id long, text string, lang string"


class ReferenceModel:
    """Textbook recursive modified Kneser-Ney model, backed by dictionaries of byte n-grams."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.following = defaultdict(dict)
        for ngram_counts in counts.values():
            count_of_counts = Counter(ngram_counts.values())
            for ngram, n in ngram_counts.items():
                self.following[ngram[:-1]][ngram] = n, self.discount(
                    count_of_counts, min(n, 3)
                )

    @staticmethod
    def discount(count_of_counts: Counter, k: int) -> float:
        try:
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
        except ZeroDivisionError:
            return k / 2
        return estimate if 0 < estimate < k else k / 2

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        continuations = self.following.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not continuations:
            return lower_order_prob
        total_count, total_discount = map(sum, zip(*continuations.values()))
        n, discount = continuations.get(ngram, (0, 0))
        return (n - discount + total_discount * lower_order_prob) / total_count

    def perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize("order", [1, 3, 7])
def test_perplexities_match_reference_model(spark, as_on_a_cluster, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "STEP_BYTES", 1000)
    trusted = {
        "xx": [prose(n, 300) for n in range(6)],
        None: [prose(9, 50).upper(), ""],
    }
    reference_models = {
        lang: ReferenceModel(texts, order)
        for lang, texts in {**trusted, "zz": []}.items()
    }
    context = b"Anber ri"[: order - 1]
    probabilities = [
        reference_models["xx"].probability(context + bytes([byte]))
        for byte in range(256)
    ]
    assert sum(probabilities) == pytest.approx(1)

    training_rows = [
        (0, text, lang) for lang, texts in trusted.items() for text in texts
    ]
    model = kneser_ney.train(documents(spark, training_rows, SCHEMA), order)
    texts = [*EDGE_CASE_ROWS, (1, prose(0, 300)), (2, prose(20, 3000))]
    rows = [(doc_id, text, lang) for lang in reference_models for doc_id, text in texts]
    result = kneser_ney.perplexities(
        documents(spark, rows, SCHEMA), model, 5000
    ).collect()

    perplexities = {
        (row.doc_id, row.lang, row.n_bytes): row.perplexity for row in result
    }
    assert len(result) == len(rows)
    for doc_id, text, lang in rows:
        expected = (
            pytest.approx(reference_models[lang].perplexity(text), rel=1e-5)
            if text
            else None
        )
        assert perplexities[doc_id, lang or "", len((text or "").encode())] == expected


def test_thresholds_are_per_language_and_inclusive(spark):
    base_texts = [prose(n, 60) for n in range(21)]
    texts = {"low": base_texts, "up": [text[:150].upper() for text in base_texts]}
    trusted = documents(
        spark, [(0, text, lang) for lang in texts for text in texts[lang]], SCHEMA
    )
    folds = dict(trusted.select("text", pmod(xxhash64("text"), lit(2))).collect())
    medians = {"unknown": 256, "blank": 256}
    for lang, samples in texts.items():
        fold_models = [
            ReferenceModel([text for text in samples if folds[text] != fold], 5)
            for fold in (0, 1)
        ]
        medians[lang] = statistics.median(
            fold_models[folds[text]].perplexity(text) for text in samples
        )

    texts = {lang: [*samples, samples[0].swapcase()] for lang, samples in texts.items()}
    texts |= {"unknown": ["Some text."] * 3, "blank": [None, ""]}
    rows = [
        (n, text, lang)
        for lang, samples in texts.items()
        for n, text in enumerate(samples)
    ]
    model = kneser_ney.train(trusted)
    result = kneser_ney.classify(documents(spark, rows, SCHEMA), model, 0.5).collect()
    assert {row.lang: row.threshold for row in result} == pytest.approx(
        medians, rel=1e-3
    )
    assert Counter(row.lang for row in result if row.kept) == {
        "low": 21,
        "up": 21,
        "unknown": 3,
    }
    assert all(
        row.kept == (row.perplexity <= row.threshold)
        for row in result
        if row.perplexity
    )


def test_rejects_gibberish_even_when_one_third_of_input(spark):
    clean_rows = [(n, prose(n, 60), "xx") for n in range(200)]
    # Generate synthetic gibberish by reversing the text.
    gibberish_rows = [(n, prose(n, 60)[::-1], "xx") for n in range(200, 300)]
    model = kneser_ney.train(documents(spark, clean_rows[:100], SCHEMA))
    result = kneser_ney.classify(
        documents(spark, clean_rows + gibberish_rows, SCHEMA), model
    ).collect()
    kept_counts = Counter(row.doc_id // 100 for row in result if row.kept)
    assert len(result) == 300
    assert kept_counts[0] == 100 and kept_counts[1] >= 95 and kept_counts[2] == 0


def test_trusts_only_reviewed_documents_without_negative_labels(spark):
    reviews = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
    ]
    labels = spark.createDataFrame(
        [*reviews, (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    docs = documents(spark, [(n, "text") for n in (None, *range(7))])
    trusted = kneser_ney.filter_trusted_documents(docs, labels).collect()
    assert sorted(row.doc_id for row in trusted) == [1, 5]


def test_classifies_held_out_documents_by_quality(spark, sample_dir):
    docs = jobs.read(spark, sample_dir, "documents", "doc_id", "text", "lang")
    labels = jobs.read(spark, sample_dir, "labels", "doc_id", "quality", "toxic")
    is_held_out = col("doc_id") % 2 == 1
    model = kneser_ney.train(
        kneser_ney.filter_trusted_documents(docs, labels.filter(~is_held_out))
    )
    predictions = kneser_ney.classify(docs, model).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = documents(spark, [], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.perplexity_filter(spark, str(tmp_path)).collect() == []
