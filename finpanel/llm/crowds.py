"""Exact similarity join for documents in LSH buckets too large for all-pairs comparison.

Uses positional prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With shingles sorted by ascending frequency, two matching documents must share
a shingle in their prefixes, and the position of the first shared shingle bounds their overlap.

Documents in the same connected component do not need to be compared. Each document is first
compared with one central document, then components are compared using one representative pair
each. Only components that remain disconnected are compared member by member. A large cluster of
near duplicates therefore costs about one comparison per member, without missing any connection
between components.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from finpanel.llm.pairs import SIDES
from finpanel.llm.similarity import Similarity
from finpanel.operators.components import connected_components
from finpanel.operators.joins import lookup_join
from finpanel.session import Store, materialize_with_aggregate

_SIZE_CLASSES_PER_LOG_UNIT = 16


def link_hot_bucket_nodes(
    nodes: DataFrame,
    similarity: Similarity,
    verify_pairs: Callable[[DataFrame], DataFrame],
    store: Store,
) -> DataFrame:
    """Return enough edges to connect all near duplicates among rows with ``node`` and ``size``.

    ``verify_pairs`` filters candidate (``left``, ``right``) node pairs to those that match.
    """
    prefix_index, entry_count = materialize_with_aggregate(
        _build_prefix_index(nodes, similarity), store=store
    )
    edges = store(verify_pairs(_pair_with_centres(prefix_index)))
    components = star_clusters = edges.selectExpr("left AS node", "right AS parent")
    while True:
        members = _add_equivalence_classes(prefix_index, components)
        pair_count_sql = "coalesce(sum(double(left_count) * right_count), 0)"
        class_pairs, pair_count = materialize_with_aggregate(
            _find_candidate_class_pairs(members), pair_count_sql, store
        )
        if pair_count <= entry_count:
            break
        # Skip comparisons on the first pass: star clusters may already be connected through
        # their centres, which connected components detects without comparing documents.
        if components is not star_clusters:
            new_edges, new_edge_count = materialize_with_aggregate(
                verify_pairs(_select_best_pairs(class_pairs)), store=store
            )
            if not new_edge_count:
                break
            edges = edges.unionByName(new_edges)
        directed_edges = edges.selectExpr(
            "greatest(left, right) AS node", "least(left, right) AS parent"
        )
        components = connected_components(directed_edges, store)
    return edges.unionByName(
        verify_pairs(_expand_to_member_pairs(class_pairs, members))
    )


def _build_prefix_index(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Index the prefix shingles of each ``node``: those that could be its first shared with a match.

    ``reach`` is the maximum size of such a match. ``centrality`` is the number of other documents
    containing a shingle, averaged over the node's shingles.
    """
    shingles = nodes.select("node", "size", "text").mapInArrow(
        similarity.list_shingles, "node long, size long, shingle long"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("count(*) - 1 AS others"))
        .where("others > 0")
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(desc("others"), "shingle")
    numerator, denominator = similarity.ratio
    return (
        lookup_join(shingles, shared_shingles, ["shingle"])
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .withColumn("centrality", F.sum("others").over(node_window) / col("size"))
        .where(f"overlap * {denominator} >= size * {numerator}")
        .withColumn(
            "reach", expr(f"overlap * {numerator + denominator} DIV {numerator} - size")
        )
        .select("shingle", "node", "size", "reach", "centrality")
    )


def _pair_with_centres(prefix_index: DataFrame) -> DataFrame:
    """Pair each document (``left``) with its highest-centrality candidate match (``right``).

    The candidates for a shingle are its most central document overall and in each size class.
    """
    size_class_sql = (
        f"explode(array(-1L, floor(ln(size) * {_SIZE_CLASSES_PER_LOG_UNIT})))"
    )
    with_size_class = prefix_index.withColumn("size_class", expr(size_class_sql))
    centres = (
        with_size_class.where("size <= reach")
        .groupBy("shingle", "size_class")
        .agg(expr("max(struct(centrality, node, size, reach)) AS centre"))
    )
    return (
        lookup_join(with_size_class, centres, ["shingle", "size_class"])
        .where("centre.size <= reach AND size <= centre.reach")
        .groupBy(col("node").alias("left"))
        .agg(expr("max(centre).node AS right"))
        .where("left != right")
    )


def _add_equivalence_classes(
    prefix_index: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``kind``, the equivalence class of documents with the same component and size."""
    class_key = expr("struct(coalesce(parent, node) AS root, size)")
    return prefix_index.join(components, "node", "left").withColumn("kind", class_key)


def _find_candidate_class_pairs(members: DataFrame) -> DataFrame:
    """For each shingle, pair the classes from different components that could contain a match.

    The class with the smaller document size is on the ``right``.
    """
    classes = members.groupBy("shingle", "kind").agg(
        expr("max(struct(reach, centrality, node)) AS best"), expr("count(*) AS count")
    )
    left, right = (
        _prefix_columns(classes, side, "kind", "best", "count") for side in SIDES
    )
    return left.join(
        right.where("right_kind.size <= right_best.reach"), "shingle"
    ).where(
        """left_kind.root != right_kind.root AND left_kind.size <= right_best.reach
           AND right_kind.size <= least(left_kind.size, left_best.reach)"""
    )


def _select_best_pairs(class_pairs: DataFrame) -> DataFrame:
    """For each component pair, return the node pair that passes the filter by the widest margin."""
    margin = (
        "least(left_best.reach - right_kind.size, right_best.reach - left_kind.size)"
    )
    best_pair = f"max(struct({margin}, left_best.node AS left, right_best.node AS right)) AS pair"
    roots = expr("sort_array(array(left_kind.root, right_kind.root))")
    return (
        class_pairs.groupBy(roots)
        .agg(expr(best_pair))
        .select("pair.left", "pair.right")
    )


def _expand_to_member_pairs(class_pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = class_pairs.select("shingle", "left_kind", "right_kind")
    for side in SIDES:
        side_members = _prefix_columns(members, side, "kind", "node", "reach")
        pairs = pairs.join(side_members, ["shingle", f"{side}_kind"])
    return (
        pairs.where("left_kind.size <= right_reach AND right_kind.size <= left_reach")
        .selectExpr("greatest(left_node, right_node)", "least(left_node, right_node)")
        .toDF(*SIDES)
        .distinct()
    )


def _prefix_columns(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.selectExpr("shingle", *(f"{name} AS {side}_{name}" for name in columns))
