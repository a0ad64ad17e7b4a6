"""Near-duplicate detection: min-max LSH finds candidates and exact Jaccard verifies them.

Identical texts collapse into one node. Each bucket picks a centre node, and buckets with the same
centre form a cell, so a text is shuffled once per cell instead of once per band or candidate pair.
A task compares the full shingle sets in one bounded-size block and returns a spanning forest
instead of all pairs. Almost every cell fits in one block and is resolved in a single pass.

A larger cell is split into blocks. Each is compared with the cell's pivots, which are then removed.
The cell is resolved once its remaining nodes are in one component, so the cost is linear in the
size of a near-duplicate cluster. Texts that only share a passage are pruned by an exact overlap
bound, `reach`: the number of a node's shingles that occur in any other component. Remaining nodes
are compared with more pivots on each pass, so no candidate is ever dropped.
"""

from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.chunks import map_column
from tillwatch.llm.documents import (
    digest,
    pack_documents,
    row_key,
    unpack_documents,
    sanitize_utf8,
)
from tillwatch.llm.minmax import Sketcher
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import (
    build_hot_key_predicate,
    split_by_bloom_filter,
    salted_join,
)
from tillwatch.sources.tables import materialize

# Blocks start small to balance the load, then double in size on each of the next few passes,
# which avoids most of the block-pair comparisons for unresolved cells.
BLOCK_TEXTS, _BLOCK_DOUBLINGS = 128, 3

# A text with more shingles than this counts as multiple texts towards block capacity.
_SHINGLES_PER_TEXT = 1024
_PIVOT_GROWTH = 4


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: Sketcher = Sketcher(),
    block_size: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    There are no false positives; `sketcher.miss_probability` bounds the chance of missing a match.

    Null, empty or blank text matches nothing. Each row is evaluated on its own text, so duplicate
    rows produce duplicate results. Null ids sort last. Other columns are ignored.
    """
    sketch = map_column(
        sketcher.sketch, sanitize_utf8(), "size long, buckets array<long>"
    )
    sketched = docs.select(
        row_key(), digest("text").alias("content"), sketch.alias("sketch")
    )
    sketches = materialize(sketched.select("row_key", "content", "sketch.*"))
    has_words = col("size") > 0
    nodes = materialize(
        sketches.filter(has_words)
        .groupBy(
            "content", "size", "buckets", col("row_key.text_hash").alias("text_hash")
        )
        .agg(F.min("row_key.doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = _assign_cells(nodes)
    texts = _fetch_node_texts(docs, nodes.join(members, "node", "left_semi"))
    leaders = _find_components(
        members, texts, Fraction(str(threshold)), sketcher, block_size
    )

    labelled = _with_component(nodes.select("node", "content", "doc_id"), leaders)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    is_hot = build_hot_key_predicate(
        leaders.withColumnRenamed("leader", "component"), ["component"]
    )
    by_content = salted_join(labelled, component_ids, ["component"], is_hot=is_hot)
    doc_sizes = sketches.drop("buckets")
    non_empty_docs = salted_join(
        doc_sizes.filter(has_words),
        by_content.select("content", "component_id"),
        ["content"],
    )
    empty_docs = doc_sizes.filter(~has_words).withColumn(
        "component_id", col("row_key.doc_id")
    )
    return non_empty_docs.unionByName(empty_docs).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        col("row_key.doc_id").eqNullSafe(col("component_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Keep one unmodified row per `near_duplicate_groups` group, choosing the smallest id."""
    key_counts = (
        near_duplicate_groups(docs, threshold, sketcher)
        .groupBy("row_key", "kept")
        .count()
    )
    duplicates = materialize(key_counts.filter("not kept or count > 1"))
    candidates, unaffected = split_by_bloom_filter(
        pack_documents(docs), "row_key", duplicates
    )
    retained = candidates.join(duplicates.filter("not kept"), "row_key", "left_anti")
    return unpack_documents(unaffected.union(retained.dropDuplicates(["row_key"])))


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """List nodes that share a bucket, once per `cell`. A bucket's centre has the most `copies`."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node", "size", "copies")
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            max_by("node", col("copies") + _node_hash_fraction(0)).alias("cell"),
            F.count("*").alias("nodes"),
        )
        .filter(col("nodes") > 1)
    )
    candidates, _ = split_by_bloom_filter(
        entries.drop("copies"), "bucket", shared_buckets
    )
    joined = salted_join(candidates, shared_buckets, ["bucket"])
    return materialize(joined.select("cell", "node", "size").distinct())


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    keys = materialize(
        nodes.select("node", struct("doc_id", "text_hash").alias("row_key"))
    )
    candidates, _ = split_by_bloom_filter(
        docs.select(row_key(), sanitize_utf8()), "row_key", keys
    )
    matched = candidates.dropDuplicates(["row_key"]).join(keys, "row_key")
    return materialize(matched.drop("row_key"))


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    sketcher: Sketcher,
    block_size: int,
) -> DataFrame:
    """Return the component `leader` for each `node` that has a verified match."""

    def find_edges(block: pa.Table) -> pa.Table:
        children, roots = sketcher.spanning_forest(
            block["text"].combine_chunks(), threshold
        )
        return pa.table(
            {"node": block["node"].take(children), "peer": block["node"].take(roots)}
        )

    members = members.withColumns({"reach": col("size"), "component": col("node")})
    leaders = texts.select("node", col("node").alias("leader")).limit(0)
    for pass_idx in count():
        assignments = _assign_block_pairs(members, threshold, block_size, pass_idx)
        if pass_idx == 1 and not assignments.filter("stays").isEmpty():
            assignments = _assign_block_pairs(
                _tighten_overlap_bound(assignments, texts, sketcher),
                threshold,
                block_size,
                pass_idx,
            )
        if assignments.isEmpty():
            return leaders
        exploded = assignments.select(
            "node", "cell", explode("meetings").alias("meeting")
        )
        block_pairs = salted_join(exploded, texts, ["node"]).groupBy("cell", "meeting")
        edges = materialize(
            block_pairs.applyInArrow(find_edges, "node long, peer long")
        )
        leaders = connected_components(edges.union(leaders))
        if assignments.filter("stays").isEmpty():
            return leaders
        members = _with_component(assignments.filter("stays"), leaders)


def _assign_block_pairs(
    members: DataFrame, threshold: Fraction, block_size: int, pass_idx: int
) -> DataFrame:
    """Assign the members of unresolved cells to block pairs (`meetings`) for pass `pass_idx`.

    Each pair is one block of a cell's members and one block of its pivots. One pivot is the most
    likely original: the member with the fewest unshared shingles. From the second pass on, more
    are sampled from outside the cell's largest component. `stays` carries a member over to the
    next pass unless this pass compares it with all members of the other components.
    """
    load, centre = col("load"), col("centre")
    capacity = block_size * _SHINGLES_PER_TEXT << min(pass_idx, _BLOCK_DOUBLINGS)
    weight = least(greatest("size", lit(_SHINGLES_PER_TEXT)), lit(capacity // 2))
    num_unshared = col("size") - col("reach")
    component_stats = members.groupBy("cell", "component").agg(
        (F.sum(weight) / capacity).alias("load"),
        F.min(struct(num_unshared, col("node") != col("cell"), "node")).alias("centre"),
        F.min("size").alias("smallest"),
    )
    cell_stats = component_stats.groupBy("cell").agg(
        ceil(F.sum(load)).alias("block_count"),
        (F.sum(load) - F.max(load)).alias("outside"),
        F.max(struct(load, "component"))["component"].alias("main"),
        F.min(centre)["node"].alias("centre"),
        F.min("smallest").alias("smallest"),
    )

    pivot_budget = lit(float(pass_idx and _PIVOT_GROWTH ** (pass_idx - 1)))
    block_count = col("block_count")
    outside_load = col("outside")
    is_sampled = (col("component") != col("main")) & (
        _node_hash_fraction(pass_idx) * outside_load < pivot_budget
    )
    is_pivot = is_sampled | (col("node") == centre)

    pivot_block_count = greatest(ceil(least(outside_load, pivot_budget)), lit(1))
    block = pmod(xxhash64(lit(f"block {pass_idx}"), "node"), block_count)
    pivot_block = pmod(
        xxhash64(lit(f"pivot block {pass_idx}"), "node"), pivot_block_count
    )
    member_pairs = sequence(
        block * pivot_block_count, (block + 1) * pivot_block_count - 1
    )
    pivot_pairs = sequence(
        pivot_block, block_count * pivot_block_count - 1, pivot_block_count
    )
    block_pairs = when(is_pivot, array_union(member_pairs, pivot_pairs)).otherwise(
        member_pairs
    )

    min_union_size = col("size") + greatest(col("smallest") - col("reach"), lit(0))
    can_match = (
        col("reach") * threshold.denominator >= min_union_size * threshold.numerator
    )
    unresolved = salted_join(
        members, cell_stats.filter(outside_load > 0), ["cell"]
    ).filter(can_match)
    return materialize(
        unresolved.select(
            *("cell", "node", "size", "reach", "component"),
            block_pairs.alias("meetings"),
            ((block_count > 1) & ~is_pivot & (outside_load > pivot_budget)).alias(
                "stays"
            ),
        )
    )


def _node_hash_fraction(seed: int) -> Column:
    """Hash each node to a deterministic value in [0, 1)."""
    return pmod(xxhash64(lit(seed), "node"), lit(1 << 40)) / (1 << 40)


def _with_component(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    labelled = nodes.join(leaders, "node", "left")
    return labelled.withColumn("component", nvl("leader", "node")).drop("leader")


def _tighten_overlap_bound(
    members: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Tighten the `reach` bound. Hash collisions can only increase it, so no match is pruned."""
    hashes = map_column(sketcher.shingle_hashes, col("text"), "array<long>").alias(
        "hashes"
    )
    unresolved = members.select("node", "component").distinct()
    shingle_sets = materialize(
        texts.join(unresolved, "node").select("node", "component", hashes)
    )
    shingles = shingle_sets.select(
        "node", "component", explode("hashes").alias("shingle")
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared = shingles.groupBy("shingle").agg(is_shared).filter("is_shared")
    max_overlap = (
        salted_join(shingles, shared, ["shingle"], "left_semi").groupBy("node").count()
    )
    return members.drop("reach").join(
        materialize(max_overlap.toDF("node", "reach")), "node"
    )
