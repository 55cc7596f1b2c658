"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   one proceeds to the next step.
2. MinHash LSH banding hashes similar sets into the same buckets.
3. Each bucket yields a star graph: an edge from its smallest id to every other member. Candidate
   edges are verified on the full shingle sets, and the verified edges form connected components.
4. A star misses edges between members that are not similar to its centre. If a bucket still spans
   several components, each member outside the largest one also becomes the centre of a star.

The components therefore match those of all similar pairs that share a bucket, while a bucket of
true duplicates costs one comparison per member. Stars are verified in tiles of bounded size, and a
tile only emits edges that connect two components. The worst case is a bucket with many mutually
dissimilar documents: to stay exact, each of them is compared with the whole bucket.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    every,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from namesift.llm import minhash
from namesift.llm.columns import indices, or_empty, unique_column_name
from namesift.operators.components import connected_components
from namesift.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    with_group_totals,
)
from namesift.workspace import discard, materialise

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
ROWS_PER_BAND = 7
FALSE_NEGATIVE_RATE = 1e-5

TILE_SHINGLES = 250_000
EDGES_PER_TASK = 1_000_000

# Per-row overhead, measured in shingles. Caps a tile's row count when the shingle sets are tiny.
_ROW_SHINGLES = 50


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    band_rows: int = ROWS_PER_BAND,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    Documents are linked if the Jaccard similarity of their shingles is at least ``similarity``.
    There are no false positives. The number of bands is chosen so that a pair exactly at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    A text with no words is never linked. Rows that share an id are treated as one document with
    the edges of all their texts. Rows with a null id are kept and have a null component.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    shingles = minhash.shingles(col("text"), shingle_words)
    num_bands = minhash.required_bands(similarity, band_rows, miss_rate)
    shingled = texts.withColumn("shingles", shingles)
    sketches = materialise(minhash.sketches(shingled, num_bands, band_rows), "sketches")

    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    duplicates = materialise(_find_exact_duplicates(valid_sketches), "copies")
    deduped = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )
    members = materialise(_find_candidate_buckets(deduped), "bucket-members")
    candidate_ids = materialise(members.select("doc_id").distinct(), "candidates")
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    candidate_texts = materialise(candidate_texts.distinct(), "candidate-texts")
    verifier = _CandidateVerifier(candidate_texts, shingles, similarity, tile_shingles)

    edges = verifier(_build_initial_stars(members))
    extra_edges = verifier(
        _build_cross_component_stars(members, _compute_components(edges))
    )
    discard(members, candidate_ids, candidate_texts)
    roots = _compute_components(
        edges.union(extra_edges).union(duplicates.select("original", "doc_id"))
    )
    min_ids = with_group_totals(roots, ["root"], ["doc_id"], smallest=(F.min, "doc_id"))
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(min_ids, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows are also deduplicated on id and text. Only rows with a repeated id, including a repeated
    null id, are shuffled for that step.
    """
    join_key = unique_column_name(docs, "duplicate")
    id_stats = (
        find_near_duplicate_groups(docs, **kwargs)
        .groupBy(col("doc_id").alias(join_key))
        .agg(every("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicates = materialise(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    duplicates = broadcast_if_small(duplicates)
    same_id = col("doc_id").eqNullSafe(col(join_key))
    unique_rows = docs.join(duplicates.select(join_key), same_id, "left_anti")
    repeated_rows = docs.join(
        duplicates.filter("kept").select(join_key), same_id, "left_semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "digest")
    with_original = with_group_totals(
        digests, ["digest"], ["doc_id"], original=(F.min, "doc_id")
    )
    return with_original.filter(col("doc_id") != col("original"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, and each bucket's ``centre``."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    # Materialise before joining so that AQE can split the skewed partition of a hot bucket.
    buckets = materialise(
        id_ranges.filter(col("centre") < col("last")).drop("last"), "buckets"
    )
    return members.join(buckets, "bucket")


def _build_initial_stars(members: DataFrame) -> DataFrame:
    """Build one star per centre, covering the members of all its buckets."""
    return members.select(
        col("centre").alias("star"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("root"),
        (col("doc_id") == col("centre")).alias("is_centre"),
    ).distinct()


def _build_cross_component_stars(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build stars for multi-component buckets, centred on members outside the largest component."""
    labelled_members = members.join(components, "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", coalesce("root", "doc_id").alias("root")
    )
    labelled_members = materialise(labelled_members, "placed-members")
    component_stats = labelled_members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("doc_id")).alias("roll")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(struct("size", "root"))["root"].alias("largest"),
        bit_xor("roll").alias("roll"),
    )
    # Buckets from different bands often have the same members, so deduplicate by membership hash.
    split_buckets = (
        bucket_stats.filter(col("parts") > 1)
        .groupBy("roll")
        .agg(
            F.min("bucket").alias("bucket"),
            min_by("largest", "bucket").alias("largest"),
        )
    )
    return labelled_members.join(
        materialise(split_buckets.drop("roll"), "divided-buckets"), "bucket"
    ).select(
        col("bucket").alias("star"),
        "doc_id",
        "n_shingles",
        "root",
        (col("root") != col("largest")).alias("is_centre"),
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and component ``root`` for every document in the materialised edges."""
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    roots = connected_components(edges.coalesce(num_partitions))
    return roots.withColumnRenamed("node", "doc_id")


class _CandidateVerifier:
    """Verify candidate stars on the full shingle sets and return the edges, ``a`` to ``b``.

    A star's centres are partitioned into tile rows and its members into tile columns. A text is
    shuffled once per tile, however many edges it has there, and is shingled after the shuffle.
    """

    def __init__(
        self, texts: DataFrame, shingles: Column, similarity: float, tile_shingles: int
    ):
        self._texts, self._shingles = texts, shingles
        self._threshold = Fraction(similarity).limit_denominator(10_000)
        self._tile_shingles = tile_shingles

    def __call__(self, stars: DataFrame) -> DataFrame:
        threshold = self._threshold
        tile_keys = ["star", "row", "column"]

        def verify_tile(members: pa.Table) -> pa.Table:
            return _find_connecting_edges(members, threshold)

        tile_texts = (
            self._tiles(stars).join(self._texts, "doc_id").repartition(*tile_keys)
        )
        shingled = tile_texts.withColumn("shingles", self._shingles).drop("text")
        return materialise(
            shingled.groupBy(*tile_keys).applyInArrow(verify_tile, "a long, b long"),
            "links",
        )

    def _tiles(self, stars: DataFrame) -> DataFrame:
        weight = col("n_shingles") + _ROW_SHINGLES
        is_centre = col("is_centre")
        grid_shapes = stars.groupBy("star").agg(
            ceil(F.sum(when(is_centre, weight)) / self._tile_shingles).alias("rows"),
            ceil(F.sum(weight) / self._tile_shingles).alias("columns"),
        )
        large_stars = materialise(grid_shapes.filter(col("columns") > 1), "large-stars")
        with_shapes = broadcast_or_salted_join(
            stars, large_stars, ["star"], ["doc_id"], "left"
        )
        num_rows, num_columns = (
            coalesce(name, lit(1)).cast("int") for name in ("rows", "columns")
        )
        doc_row, doc_column = (
            pmod(F.hash("doc_id"), count) for count in (num_rows, num_columns)
        )

        def make_tile(row: Column, column: Column) -> Column:
            return struct(row.alias("row"), column.alias("column"))

        member_tiles = transform(
            indices(num_rows), lambda row: make_tile(row, doc_column)
        )
        other_columns = array_remove(indices(when(is_centre, num_columns)), doc_column)
        centre_tiles = transform(
            other_columns, lambda column: make_tile(doc_row, column)
        )
        return with_shapes.select(
            "*", inline(concat(member_tiles, centre_tiles))
        ).select(
            "star",
            "row",
            "column",
            "doc_id",
            "root",
            (is_centre & (col("row") == doc_row)).alias("is_centre"),
        )


def _find_connecting_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each centre with the tile's members and emit one edge per newly matched component."""
    tile = tile.sort_by("doc_id")
    shingle_sets = [minhash.shingle_set(hashes) for hashes in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes.cumsum() - sizes
    encoded = pc.dictionary_encode(np.concatenate(shingle_sets))
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    doc_ids = tile["doc_id"].to_numpy()
    roots = tile["root"].to_numpy().copy()

    src_ids, dst_ids = [], []
    for centre in np.flatnonzero(tile["is_centre"].to_numpy()):
        in_other_component = roots != roots[centre]
        if not in_other_component.any():
            break
        in_centre = np.zeros(len(encoded.dictionary), bool)
        in_centre[shingle_ids[offsets[centre] :][: sizes[centre]]] = True
        intersection = np.add.reduceat(in_centre[shingle_ids], offsets, dtype=np.int64)
        union = sizes + sizes[centre] - intersection
        is_match = in_other_component & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
        matched_roots, first_indices = np.unique(roots[is_match], return_index=True)
        src_ids += [doc_ids[centre]] * len(first_indices)
        dst_ids += doc_ids[is_match][first_indices].tolist()
        roots[np.isin(roots, matched_roots)] = roots[centre]
    return pa.table(
        {"a": pa.array(src_ids, pa.int64()), "b": pa.array(dst_ids, pa.int64())}
    )
