"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each iteration, every node picks the lowest-hashed of itself and its neighbours as its leader,
and edge endpoints are replaced by their leaders. The graph shrinks geometrically regardless of its
shape, so long chains need only a logarithmic number of iterations. Before each iteration, tasks
contract their partition's edges into stars, much like a partial aggregation before a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, struct, xxhash64

from namesift.operators.skew import salted_join, with_group_totals
from namesift.workspace import materialise, ship_package

# Number of Arrow batches of edges that a task merges at a time, to bound memory usage.
BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in columns ``a`` and ``b`` to the ``root`` identifying its component."""
    root_mappings = []
    for seed in count():
        stars = materialise(_contract_to_stars(edges, seed), "stars")
        if root_mappings and stars.isEmpty():
            break
        endpoints = stars.withColumn("node", explode(array("member", "centre")))
        sort_key = struct(_node_sort_key("centre", seed), "centre")
        root_mappings.append(
            endpoints.groupBy("node").agg(F.min(sort_key)["centre"].alias("root"))
        )

        with_leaders = with_group_totals(
            endpoints, ["node"], ["member", "centre"], leader=(F.min, sort_key)
        )
        contracted = with_leaders.groupBy("member", "centre").agg(
            F.min("leader.centre").alias("a"), F.max("leader.centre").alias("b")
        )
        edges = contracted.filter(F.col("a") != F.col("b")).select("a", "b").distinct()

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = salted_join(
            mapping, roots.toDF("root", "final"), ["root"], ["node"], "left"
        )
        roots = joined.select("node", coalesce("final", "root").alias("root"))
    return roots


def _node_sort_key(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    ship_package()
    keyed_edges = edges.select(
        "a", "b", *[_node_sort_key(col, seed).alias(f"{col}_order") for col in "ab"]
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return keyed_edges.mapInArrow(
        _build_local_stars, f"member {node_type}, centre {node_type}"
    )


def _build_local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each node to the lowest-hashed node of its local connected component."""
    for group in batched(batches, BATCHES_PER_MERGE):
        edges = pa.concat_batches(group)
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["a_order"], edges["b_order"]])
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)

        parent = np.arange(len(hash_order))
        while (parent[a] != parent[b]).any():
            min_root = np.minimum(parent[a], parent[b])
            max_root = np.maximum(parent[a], parent[b])
            np.minimum.at(parent, max_root, min_root)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"member": nodes, "centre": nodes.take(parent)})
