"""Tests for joining node attributes onto pairs without partition skew from hot nodes."""

import pytest
from pyspark.sql.functions import spark_partition_id

from finpanel.llm.pairs import SIDES, find_hot_nodes, join_pair_attributes
from tests.support import settings, collect_tuples

COUNT = 9000


@pytest.mark.parametrize(("hot_side", "other_side"), [SIDES, SIDES[::-1]])
def test_join_spreads_hot_node_across_partitions_and_preserves_pairs(
    spark, hot_side, other_side
):
    pairs_df = spark.range(1, COUNT).selectExpr(
        f"IF(id % 10 = 0, id - 1, 0) AS {hot_side}", f"id AS {other_side}"
    )
    nodes_df = spark.range(COUNT).selectExpr("id AS node", "string(id) AS text")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hot_nodes_df = find_hot_nodes(pairs_df)
        joined = join_pair_attributes(pairs_df, nodes_df, hot_nodes_df).withColumn(
            "task", spark_partition_id()
        )
        joined = joined.toArrow()

    assert collect_tuples(hot_nodes_df.select("hub")) == [(0,)]
    assert sorted(
        collect_tuples(joined.select([*SIDES, "left_text", "right_text"]))
    ) == sorted(
        (left, right, str(left), str(right))
        for left, right in collect_tuples(pairs_df.select(*SIDES))
    )
    assert joined["task"].to_pandas().value_counts().max() < COUNT / 3


def test_evenly_distributed_pairs_have_no_hot_nodes(spark):
    pairs_df = spark.range(COUNT).selectExpr("id + 1 AS left", "id AS right")
    assert find_hot_nodes(pairs_df) is None
