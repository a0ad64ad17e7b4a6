"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillwatch.operators.skew import build_hot_key_predicate, salted_join
from tillwatch.sources.tables import materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each non-isolated `node` in the `(node, peer)` edges to its component's `leader`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration hashes the nodes with a new seed and relabels each one with
    the lowest-hash node known to be connected to it. Every component shrinks by at least a constant
    factor, so even a chain of n nodes needs only about log n iterations, each on fewer rows.
    """
    mappings = []
    active_edges = edges.filter(col("node") != col("peer"))
    while edge_count := active_edges.count():
        chunks = active_edges.coalesce(math.ceil(edge_count / edges_per_chunk))
        mappings.append(
            materialize(_find_representatives(chunks, len(mappings), edges_per_chunk))
        )
        if edge_count <= edges_per_chunk:
            break
        active_edges = materialize(_contract_edges(active_edges, mappings[-1]))
    if not mappings:
        return active_edges.toDF("node", "leader")

    components = mappings.pop()
    for leaders in reversed(mappings):
        joined = salted_join(
            leaders, components.toDF("leader", "final"), ["leader"], "left"
        )
        components = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return components


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any one chunk."""

    # The helpers are nested so that they are pickled by value and executors do not need this package.
    def find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("node", "peer") for batch in batches]
        )
        names = endpoints.field("name").dictionary_encode()
        hashes = np.empty(len(names.dictionary), np.int64)
        hashes[names.indices.to_numpy()] = endpoints.field("lot").to_numpy()
        hash_order = np.argsort(hashes)
        pairs = np.argsort(hash_order)[names.indices.to_numpy()].reshape(2, -1)
        root = np.arange(len(hashes))
        while (pairs[0] != pairs[1]).any():
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            pairs = root[pairs]
        nodes = names.dictionary.take(hash_order)
        leaders = hash_order[root]
        return pa.record_batch(
            {
                "node": nodes,
                "lot": hashes[leaders],
                "leader": names.dictionary.take(leaders),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                size += chunk[-1].num_rows
                if size >= edges_per_chunk:
                    yield find_local_components(chunk)
                    chunk, size = [], 0
        if chunk:
            yield find_local_components(chunk)

    def with_hash(side: str) -> Column:
        return struct(col(side).alias("name"), xxhash64(lit(seed), side).alias("lot"))

    node_type = edges.schema["node"].dataType.simpleString()
    return (
        edges.select(with_hash("node").alias("node"), with_hash("peer").alias("peer"))
        .mapInArrow(
            process_partition, f"node {node_type}, lot long, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("lot", "leader"))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabelled = edges
    for side in ("node", "peer"):
        lookup = leaders.toDF(side, f"{side}_leader")
        relabelled = salted_join(
            relabelled, lookup, [side], is_hot=build_hot_key_predicate(edges, [side])
        )
    endpoints = ("node_leader", "peer_leader")
    ordered = relabelled.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("peer")
    )
    return ordered.filter(col("node") != col("peer")).distinct()
