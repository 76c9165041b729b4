"""Join node attributes onto pairs, using salting to handle skewed nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from finpanel.operators.skew import find_hot_keys, estimate_key_counts

SIDES = ("left", "right")


def find_hot_nodes(pairs: DataFrame) -> DataFrame | None:
    """Return the nodes that occur in too many of the materialized ``pairs`` for a single task."""
    return find_hot_keys(
        estimate_key_counts(
            pairs.selectExpr("explode(array(left, right)) AS hub"), ["hub"]
        )
    )


def join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, hot_nodes: DataFrame | None
) -> DataFrame:
    """Join the attributes of each ``node`` to both sides, as ``left_<name>`` and ``right_<name>``.

    Pairs that contain a hot node are salted, and the node's row is replicated for each salt.
    """
    attribute_columns = nodes.drop("node").columns
    all_salts = expr("explode(sequence(0L, pieces - 1))")
    replicated_nodes = _add_salt_counts(nodes, "node", hot_nodes).withColumn(
        "salt", all_salts
    )
    for side in SIDES:
        salted_pairs = _add_salt_counts(pairs, side, hot_nodes).selectExpr(
            *pairs.columns, "pmod(xxhash64(left, right), pieces) AS salt"
        )
        aliases = (f"{name} AS {side}_{name}" for name in attribute_columns)
        side_nodes = replicated_nodes.selectExpr(f"node AS {side}", "salt", *aliases)
        # Force a sort-merge join: near-duplicates compress so well that their size on disk could
        # trigger an oversized broadcast.
        pairs = salted_pairs.join(side_nodes.hint("merge"), [side, "salt"]).drop("salt")
    return pairs


def _add_salt_counts(
    df: DataFrame, join_key: str, hot_nodes: DataFrame | None
) -> DataFrame:
    if hot_nodes is None:
        return df.withColumn("pieces", lit(1).cast("long"))
    salt_counts = hot_nodes.selectExpr(f"hub AS {join_key}", "pieces")
    return df.join(salt_counts, join_key, "left").fillna({"pieces": 1})
