"""Cluster near duplicates using SetSketch LSH, joint likelihood estimates and exact verification.

1. Every text is sketched, and identical texts are collapsed into one node.
2. Nodes that match on a band of registers share a bucket. Small buckets emit all candidate pairs.
   Nodes in hot buckets go to the exact search in ``crowds``, so no candidates are dropped.
3. Each pair's similarity is estimated from its sketches, and only plausible pairs are joined to
   their texts for verification. Texts that appear in many pairs are replicated across tasks.
4. The verified edges are grouped into connected components.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    unhex,
)

from finpanel.llm.crowds import link_hot_bucket_nodes
from finpanel.llm.documents import (
    join_document_results,
    deduplicate_documents,
    document_key,
    drop_rejected,
)
from finpanel.llm.pairs import find_hot_nodes, join_pair_attributes
from finpanel.llm.set_sketch import REGISTER_DTYPE
from finpanel.llm.similarity import Similarity
from finpanel.llm.texts import map_texts
from finpanel.operators.components import connected_components
from finpanel.operators.joins import broadcast_if_small
from finpanel.session import (
    Store,
    pin_as_table,
    materialize_with_aggregate,
    scratch_tables,
)

_MAX_PAIRWISE_BUCKET_SIZE = 4


def mark_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` columns, overwriting any that exist.

    ``component_id`` is the lowest ``doc_id`` (nulls last) in the connected component, and only that
    document is kept. Texts are compared in full. A text that is null or has no words has no
    shingles and no edges. Rows with the same ID and text are collapsed into one. Different texts
    that share an ID are separate documents. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_documents(docs)
    return join_document_results(docs, _compute_dedup_results(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as kept, with the input schema."""
    docs = deduplicate_documents(docs)
    return drop_rejected(docs, _compute_dedup_results(docs, similarity))


def _compute_dedup_results(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(document_key(docs), col("text").alias("text"))
    hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            map_texts(hashed_texts, similarity.sketch, "size long, registers binary")
        )
        nodes = store(
            sketches.where("size > 0")
            .groupBy("digest", "size", "registers")
            .agg(F.min("doc").alias("doc"))
            .withColumn("node", monotonically_increasing_id())
        )
        edges = _find_duplicate_edges(nodes, texts, similarity, store).selectExpr(
            "greatest(left_doc, right_doc) AS node",
            "least(left_doc, right_doc) AS parent",
        )
        roots = (
            nodes.selectExpr("digest", "doc AS node")
            .join(connected_components(edges, store), "node", "left")
            .selectExpr("digest", "coalesce(parent, node) AS root")
        )
        results = (
            sketches.join(roots, "digest", "left")
            .withColumn("root", coalesce("root", "doc"))
            .selectExpr(
                "doc",
                "size AS n_shingles",
                "root.doc_id AS component_id",
                "doc = root AS kept",
            )
        )
        return pin_as_table(results)


def _find_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return enough verified edges to put every matching pair in the same component."""
    bands = _hash_lsh_bands(nodes, similarity)
    buckets = store(_find_candidate_buckets(bands))
    candidates, num_hot_bucket_nodes = materialize_with_aggregate(
        _find_candidate_nodes(buckets, bands, nodes, store), "count_if(crowded)", store
    )
    candidate_lookup = broadcast_if_small(candidates.drop("registers"), store=store)
    texts = store(texts.join(candidate_lookup, "doc"))
    verify_pairs = partial(_confirm, candidates, texts, similarity, store)
    pairs = (
        buckets.where("NOT crowded")
        .selectExpr("explode(members) AS left", "members")
        .selectExpr("left", "explode(filter(members, other -> other < left)) AS right")
    )
    edges = verify_pairs(pairs.distinct(), within_crowd=False)
    if num_hot_bucket_nodes:
        edges = edges.unionByName(
            link_hot_bucket_nodes(
                texts.where("crowded"), similarity, verify_pairs, store
            )
        )
    return edges


def _hash_lsh_bands(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    last_band = similarity.registers // similarity.band_registers - 1
    return nodes.withColumn(
        "band", expr(f"explode(sequence(0, {last_band}))")
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )


def _find_candidate_buckets(bands: DataFrame) -> DataFrame:
    """Collect the ``members`` of each multi-node bucket and flag hot buckets as ``crowded``.

    Member lists are truncated just above the pairwise limit. The rank filter also runs before the
    shuffle, so even a very large bucket shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
    return (
        bands.withColumn("place", row_number)
        .where(f"place <= {_MAX_PAIRWISE_BUCKET_SIZE + 1}")
        .groupBy("bucket")
        .agg(collect_list("node").alias("members"))
        .where("size(members) > 1")
        .withColumn("crowded", size("members") > _MAX_PAIRWISE_BUCKET_SIZE)
    )


def _find_candidate_nodes(
    buckets: DataFrame, bands: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    """Return the nodes that share a bucket, flagging those in any hot bucket as ``crowded``."""
    hot_buckets = broadcast_if_small(
        buckets.where("crowded").select("bucket", "crowded"), store=store
    )
    small_bucket_nodes = buckets.where("NOT crowded").selectExpr(
        "explode(members) AS node", "crowded"
    )
    return (
        small_bucket_nodes.unionByName(bands.join(hot_buckets, "bucket").drop("bucket"))
        .groupBy("node")
        .agg(bool_or("crowded").alias("crowded"))
        .join(nodes.drop("digest"), "node")
    )


def _confirm(
    suspects: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    store: Store,
    pairs: DataFrame,
    within_crowd: bool = True,
) -> DataFrame:
    """Return the candidate pairs that are verified as near duplicates.

    If ``within_crowd`` is true, check only pairs with both nodes in hot buckets. Otherwise, check
    only the remaining pairs.
    """
    pairs = store(pairs)
    hot_nodes = find_hot_nodes(pairs)
    plausible_pairs = (
        join_pair_attributes(
            pairs, suspects.select("node", "crowded", "size", "registers"), hot_nodes
        )
        .where(f"(left_crowded AND right_crowded) = {within_crowd}")
        .mapInArrow(similarity.keep_plausible, "left long, right long")
    )
    text_pairs = join_pair_attributes(
        plausible_pairs, texts.select("node", "doc", "text"), hot_nodes
    )
    return text_pairs.mapInArrow(
        similarity.keep_linked, text_pairs.drop("left_text", "right_text").schema
    )
