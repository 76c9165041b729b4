"""Exact text deduplication using the Karp-Miller-Rosenberg (1972) doubling algorithm.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
ID. Adjacent IDs are then paired and assigned new IDs in the same way, until each text has a single
ID. Contents are compared in full at every level, so different texts can never collide, and no sort
key is longer than a block. The text is shuffled once; later levels shuffle only IDs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    xxhash64,
)

from finpanel.llm.documents import (
    join_document_results,
    deduplicate_documents,
    document_key,
    drop_rejected,
)
from finpanel.operators.joins import lookup_join
from finpanel.operators.skew import (
    find_hot_keys,
    get_sample_fraction,
    get_shuffle_partitions,
)
from finpanel.session import (
    Store,
    pin_as_table,
    materialize_with_aggregate,
    scratch_tables,
)

_WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    filled = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), _WHITESPACE, filled)


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns, overwriting any that exist.

    Texts of any length are duplicates if they match ignoring ASCII whitespace; null is treated as
    empty. Each group keeps the text with the most code points, breaking ties by lowest ``doc_id``
    (nulls last). Rows with the same ID and text are collapsed into one. Different texts that share
    an ID are separate documents. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_documents(docs)
    return join_document_results(docs, _compute_dedup_results(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with the input schema."""
    docs = deduplicate_documents(docs)
    return drop_rejected(docs, _compute_dedup_results(docs, block_bytes))


def _compute_dedup_results(docs: DataFrame, block_bytes: int) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        content_ids = _compute_content_ids(docs, block_bytes, store)
        groups = content_ids.groupBy("level", "name").agg(
            expr("min(struct(-code_points, doc)).doc AS keeper"),
            expr("count(*) AS group_size"),
        )
        results = lookup_join(content_ids, groups, ["level", "name"]).selectExpr(
            "doc", "keeper.doc_id AS keep_id", "group_size", "doc = keeper AS kept"
        )
        return pin_as_table(results)


def _compute_content_ids(docs: DataFrame, block_bytes: int, store: Store) -> DataFrame:
    """Reduce each document to a single unit and return its ``level`` and ID (``name``)."""
    units = _mark_hot_blocks(
        _blocks(docs, block_bytes), _find_hot_blocks(docs, block_bytes)
    )
    level_results = []
    while True:
        unit_ids, max_width = _assign_unit_ids(units, store)
        completed = unit_ids.where("width = 1").withColumn(
            "level", lit(len(level_results))
        )
        level_results.append(completed.select("doc", "code_points", "level", "name"))
        if max_width <= 1:
            return store(reduce(DataFrame.union, level_results))
        units = _merge_adjacent_units(unit_ids.where("width > 1"))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks. An empty text produces one empty block."""
    blocks_expr = f"transform(sequence(0, width - 1), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))"
    return (
        docs.select(
            document_key(docs),
            coalesce(length("text"), lit(0)).alias("code_points"),
            remove_whitespace(col("text")).cast("binary").alias("bytes"),
        )
        .withColumn(
            "width",
            expr(
                f"int(greatest(1, (length(bytes) + {block_bytes - 1}L) DIV {block_bytes}))"
            ),
        )
        .selectExpr(
            "doc",
            "code_points",
            "width",
            f"posexplode({blocks_expr}) AS (position, content)",
        )
    )


def _find_hot_blocks(docs: DataFrame, block_bytes: int) -> DataFrame | None:
    """Detect skewed blocks from a sample. This affects only load balancing, not correctness."""
    fraction = get_sample_fraction(docs.sparkSession)
    sampled_blocks = _blocks(
        docs.select("doc_id", "text").sample(fraction, seed=0), block_bytes
    )
    grouped = sampled_blocks.groupBy(xxhash64("content").alias("block"))
    return find_hot_keys(grouped.agg(expr(f"count(*) / {fraction}D AS size")))


def _mark_hot_blocks(blocks: DataFrame, hot_blocks: DataFrame | None) -> DataFrame:
    if hot_blocks is None:
        return blocks.withColumn("hot", lit(False))
    joined = blocks.join(hot_blocks, xxhash64("content") == col("block"), "left")
    return joined.select(*blocks.columns, col("block").isNotNull().alias("hot"))


def _assign_unit_ids(units: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Assign an ID to each distinct ``content`` and return the units and their maximum ``width``.

    The ID is the row ID of the first occurrence after sorting. Hot values are salted across
    partitions, and their per-salt IDs are merged afterwards.
    """
    salt = f"IF(hot, pmod(xxhash64(doc, position), {get_shuffle_partitions(units.sparkSession)}), 0)"
    unit_ids = (
        units.withColumn("lane", expr(f"xxhash64(content, {salt})"))
        .repartition("lane")
        .sortWithinPartitions("lane", "content")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("name", F.min("place").over(Window.partitionBy("lane", "content")))
        .withColumn("content", expr("IF(hot AND place = name, content, NULL)"))
        .drop("lane", "place")
    )
    stats_expr = "struct(coalesce(max(width), 0) AS widest, count(content) AS dealt)"
    unit_ids, (max_width, num_salted_ids) = materialize_with_aggregate(
        unit_ids, stats_expr, store
    )
    if num_salted_ids:
        canonical_id = F.min("name").over(Window.partitionBy("content")).alias("merged")
        id_mapping = unit_ids.where("content IS NOT NULL").select("name", canonical_id)
        unit_ids = unit_ids.drop("content").join(store(id_mapping), "name", "left")
        unit_ids = unit_ids.withColumn("name", coalesce("merged", "name"))
    return unit_ids.drop("content", "merged"), max_width


def _merge_adjacent_units(unit_ids: DataFrame) -> DataFrame:
    """Merge adjacent units into pairs, halving the unit count of each text.

    A pair is at most as frequent as its rarer unit, so it is ``hot`` only if both units are.
    """
    side_exprs = (
        f"coalesce(max(IF(side = {side}, name, NULL)), -1)" for side in (0, 1)
    )
    return (
        unit_ids.withColumn("side", expr("position % 2"))
        .withColumns(
            {"position": expr("position DIV 2"), "width": expr("(width + 1) DIV 2")}
        )
        .groupBy("doc", "code_points", "width", "position")
        .agg(
            expr(f"struct({', '.join(side_exprs)}) AS content"),
            expr("bool_and(hot) AS hot"),
        )
    )
