import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from namesift.llm import jobs, near_duplicates
from namesift.llm.minhash import OnePermutationHasher
from namesift.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    plain_words,
    prose,
)
from tests.support.compare import assert_same_rows


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = plain_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingled_docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [doc for doc in shingled_docs if doc[0] is not None and doc[1]], 2
    ):
        overlap = 5 * len(set_a) >= 4 * len(set_b) and len(set_a & set_b)
        if (
            100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingled_docs
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hasher = OnePermutationHasher(343)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left, right = (
            np.sort(subset) for subset in (hashes[size // 5 :], hashes[: -size // 5])
        )
        assert set(hasher.signature(left)) <= set(left)
        estimates.append((hasher.signature(left) == hasher.signature(right)).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)
    assert np.std(estimates) < 0.045


@pytest.mark.parametrize(
    ("width", "tile"), [(2, 700), (5, near_duplicates.TILE_SHINGLES)]
)
def test_groups_match_brute_force(spark, as_on_a_cluster, width, tile):
    base_text = prose(0, 100)
    chain_words = prose(1, 400).split()
    texts = [
        *(perturb_text(base_text, seed, 0.13 / width) for seed in range(80)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)),
        *[prose(2, 30)] * 20,
        *("a b c d e f", "A B  c d\ne", "É", "é", "x y", "X Y", "x"),
        prose(3, 30_000),
        perturb_text(prose(3, 30_000), 0, 0.01),
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = find_near_duplicate_groups(
        documents(spark, rows), width, tile_shingles=tile
    )
    assert_same_rows(result, brute_force_near_duplicates(rows, width))


def test_finds_pairs_dissimilar_to_centre_of_their_only_bucket(spark, monkeypatch):
    original_sketches = near_duplicates.minhash.sketches
    monkeypatch.setattr(
        near_duplicates.minhash,
        "sketches",
        lambda *args: original_sketches(*args).withColumn("buckets", array(lit(7))),
    )
    rows = [
        (0, prose(0, 90)),
        *((n, perturb_text(prose(n % 3 + 1, 90), n, 0.01)) for n in range(1, 13)),
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), 2),
        brute_force_near_duplicates(rows, 2),
    )


def test_dedup_keeps_one_row_per_text_of_each_canonical_document(
    spark, as_on_a_cluster
):
    original = (1, prose(0, 200))
    duplicate = (2, prose(0, 200) + " More.")
    retained_rows = [
        original,
        (3, prose(1, 50)),
        (None, "Another text without an id."),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *retained_rows,
        original,
        duplicate,
        duplicate,
        (4, original[1]),
        (9001, None),
        (None, retained_rows[2][1]),
    ]
    docs = documents(spark, rows).withColumns({"duplicate": lit(7), "rows": lit(8)})
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text", "kept", "duplicate", "rows"),
        [(*row, "mine", 7, 8) for row in set(retained_rows)],
    )


def test_splits_large_candidate_group_into_small_tiles(spark):
    candidates = spark.range(20_000).selectExpr(
        "0L star", "id doc_id", "50L n_shingles", "id root", "id = 0 is_centre"
    )
    tiles = near_duplicates._CandidateVerifier(None, None, 0.8, 10_000)._tiles(
        candidates
    )
    sizes = [row["count"] for row in tiles.groupBy("row", "column").count().collect()]
    assert max(sizes) < 200 and sum(sizes) < 20_000 + len(sizes)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = jobs.read(spark, sample_dir, "documents", "doc_id", "text").collect()
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir), brute_force_near_duplicates(rows, 2)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
