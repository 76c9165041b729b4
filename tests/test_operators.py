"""Tests that skew-safe operators match their single-task reference implementations."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile, spark_partition_id

from finpanel.operators import ordered
from finpanel.operators.clipping import compute_sigma_clipped_means
from finpanel.operators.components import connected_components, link_by_shared_key
from finpanel.operators.copies import count_copies
from finpanel.operators.joins import (
    broadcast_if_small,
    lookup_join,
    skew_safe_outer_join,
)
from finpanel.operators.kd_tree import KdTreePartitioner
from finpanel.operators.kpis import add_growth
from finpanel.operators.neighbours import nearest_neighbours
from finpanel.operators.newest import TASK_BYTES_SETTING, get_latest_records
from finpanel.operators.ordered import OrderedGroups
from finpanel.operators.ranking import (
    compute_percentiles,
    add_quantile_buckets,
    add_group_rank,
)
from finpanel.operators.reshape import create_literal_df, union_by_name, pivot_wider
from finpanel.operators.slicing import SLICE_COLUMN, assign_range_slices
from tests.support import assert_same_rows, get_physical_plan, settings, collect_tuples

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key, a null key, many ties and long runs of nulls."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"]),
            rng.choice([None, Decimal(0), Decimal(rng.randint(-30000, 30000)) / 10000]),
            None if 200 < row_id < 600 else rng.choice([None, row_id]),
        )
        for row_id in range(900)
    ]
    return create_literal_df(
        spark, rows, "id long, grp string, kpi decimal(8,4), amount long"
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_sliced_scans_match_window_functions(skewed, by):
    groups = OrderedGroups.of(skewed, by, ["id"])
    assert groups.sliced
    actual = groups.scan(
        before=ordered.previous_value("amount"),
        after=ordered.next_value("amount"),
        so_far=ordered.running_total("amount"),
        total=ordered.group_total("amount"),
        place=ordered.row_position(),
    )
    partition_clause = "PARTITION BY grp" if by else ""
    window = f"{partition_clause} ORDER BY id ROWS BETWEEN"
    expected_df = skewed.selectExpr(
        "*",
        f"last(amount, true) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(amount, true) OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"sum(amount) OVER ({partition_clause} ORDER BY id)",
        f"sum(amount) OVER ({partition_clause})",
        f"row_number() OVER ({partition_clause} ORDER BY id)",
    )
    assert_same_rows(collect_tuples(actual.rows), collect_tuples(expected_df))


def test_slicing_uses_whole_stage_codegen_with_literal_boundaries(spark):
    df = spark.range(500).selectExpr("id % 2 AS grp", "id")
    groups = OrderedGroups.split(df, ["grp"], ["id"])
    plan = get_physical_plan(groups.frame)
    assert "json" not in plan.lower()
    assert all("*(1)" in operator for operator in plan.splitlines())


def test_unskewed_groups_are_not_sliced(skewed):
    assert not OrderedGroups.of(skewed, ["id"], ["kpi"]).sliced


def test_duplicates_get_consecutive_row_numbers_and_expand_across_partitions(spark):
    df = spark.range(2000).selectExpr(
        "IF(id BETWEEN 100 AND 1899, 100, id DIV 2) AS value"
    )
    numbered_df = ordered.add_row_number(count_copies(df), ["value"], "place")
    actual = sorted(
        collect_tuples(numbered_df.select("place", "value", spark_partition_id()))
    )
    values = sorted(value for (value,) in collect_tuples(df))
    assert [row[:2] for row in actual] == list(enumerate(values, 1))
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 500


@pytest.mark.parametrize(
    ("by", "buckets", "nulls"), [([], 4, "LAST"), (["grp"], 7, "FIRST")]
)
def test_quantile_buckets_match_ntile(skewed, by, buckets, nulls):
    actual_df = add_quantile_buckets(
        skewed,
        ["kpi", "amount"],
        ["id"],
        by=by,
        buckets=buckets,
        nulls_first=nulls == "FIRST",
    )
    partition_clause = "PARTITION BY grp" if by else ""
    ntile_exprs = (
        f"ntile({buckets}) OVER ({partition_clause} ORDER BY {metric} NULLS {nulls}, id)"
        for metric in ("kpi", "amount")
    )
    assert_same_rows(
        collect_tuples(actual_df), collect_tuples(skewed.selectExpr("*", *ntile_exprs))
    )


def test_group_rank_matches_window_function(skewed):
    expected_df = skewed.selectExpr(
        "*",
        "rank() OVER (PARTITION BY grp ORDER BY kpi DESC NULLS LAST)",
        "sum(kpi) OVER (PARTITION BY grp)",
        "count(kpi) OVER (PARTITION BY grp)",
    )
    assert_same_rows(
        collect_tuples(add_group_rank(skewed, ["grp"], "kpi")),
        collect_tuples(expected_df),
    )


def test_percentiles_interpolate_exactly(skewed):
    actual_df = compute_percentiles(skewed, ["grp"], "kpi", {"low": 0.1, "top": 1})
    grouped = skewed.dropna(subset="kpi").groupBy("grp")
    assert_same_rows(
        collect_tuples(
            actual_df.selectExpr("grp", "value_count", "double(low)", "double(top)")
        ),
        collect_tuples(
            grouped.agg(F.count("kpi"), percentile("kpi", 0.1), percentile("kpi", 1.0))
        ),
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_joins_match_unsalted_joins(spark, how):
    key_counts = [
        {"left_heavy": 90, "right_heavy": 2, "both": 12, "copies": 1, "a": 1},
        {"left_heavy": 2, "right_heavy": 90, "both": 12, "right_only": 150, "b": 2},
        {"copies": 150, "both": 1, "a": 1},
    ]
    dfs = [
        create_literal_df(
            spark,
            [
                (key, 0 if key == "copies" else n)
                for key in counts
                for n in range(counts[key])
            ],
            f"key string, value{index} int",
        )
        for index, counts in enumerate(key_counts)
    ]
    actual_df = skew_safe_outer_join(dfs, ["key"], how)
    assert "_salt" in get_physical_plan(actual_df)
    expected_df = dfs[0].join(dfs[1], "key", how).join(dfs[2], "key", how)
    assert Counter(collect_tuples(actual_df)) == Counter(collect_tuples(expected_df))


def test_join_redistributes_duplicates_from_single_partition(spark):
    duplicates_df = spark.range(4000, numPartitions=1).selectExpr(
        "'same' AS key", "1 AS left_value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        right_df = create_literal_df(
            spark, [("same", 2)], "key string, right_value int"
        )
        joined_df = skew_safe_outer_join([duplicates_df, right_df], ["key"], "full")
        partition_sizes = Counter(
            collect_tuples(joined_df.select(spark_partition_id()))
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1500


def test_lookup_join_on_aggregate_allows_aqe_skew_handling(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key", "id"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | low_threshold_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(collect_tuples(joined_df)) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_tables_within_row_limit(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        for size, expected in [(10, True), (11, False)]:
            joined_df = spark.range(50).join(
                broadcast_if_small(spark.range(size), max_rows=10), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is expected


@pytest.mark.parametrize(
    ("fill_forward", "expected"),
    [(True, [None, 0, 0.5, -2]), (False, [None, None, None, -2])],
)
def test_growth_handles_null_values(spark, fill_forward, expected):
    rows = [("A", row_id, v, v, v) for row_id, v in enumerate([100, None, 150, -150])]
    schema = "symbol string, id int, revenue int, net_income int, eps int"
    periods_df = create_literal_df(spark, rows, schema)
    growth_df = add_growth(
        OrderedGroups(periods_df, ["symbol"], ["id"]), fill_forward=fill_forward
    )
    assert [
        rate for (rate,) in collect_tuples(growth_df.orderBy("id").select("eps_growth"))
    ] == expected


def test_union_aligns_by_name_and_pivot_preserves_exact_column_names(spark):
    first_df = create_literal_df(
        spark, [(1, "a.b", 5)], "id int, name string, value int"
    )
    second_df = create_literal_df(spark, [("A.B", 2)], "name string, id int")
    wide_df = pivot_wider(
        union_by_name([first_df, second_df]), ["id"], "name", "value", ["A.B", "a.b"]
    )
    assert wide_df.columns == ["id", "A.B", "a.b"]
    assert sorted(collect_tuples(wide_df)) == [(1, None, 5), (2, None, None)]


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(5).sample(range(1000, 1200), 200)
    rows = [(f"link{i}", node) for i in range(199) for node in chain[i : i + 2]]
    rows += [("star", node) for node in range(500)] * 2 + [("alone", 5000)]
    members_df = create_literal_df(spark, rows, "key string, member int")
    edges_df = link_by_shared_key(members_df, "member", ["key"])
    assert edges_df.count() == 199 + 499
    expected = dict.fromkeys(range(1, 500), 0) | dict.fromkeys(range(1001, 1200), 1000)
    assert sorted(collect_tuples(connected_components(edges_df))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("count", [1, 4, 3000])
def test_nearest_neighbours_match_brute_force(spark, count):
    rng = np.random.default_rng(count)
    points = rng.standard_t(2, (count, 3))
    points[: count // 3] = 0.25
    points[count // 3 : count // 2] = points[count // 3 : count // 2].round()
    rows = [(str(index), *point) for index, point in enumerate(points.tolist())]
    df = create_literal_df(spark, rows, "name string, x double, y double, z double")
    matches_by_point = {index: [] for index in range(count)}
    for name, rank, neighbour, distance in collect_tuples(
        nearest_neighbours(df, "name", "xyz", 5)
    ):
        matches_by_point[int(name)].append((rank, int(neighbour), distance))
    for index, matches in matches_by_point.items():
        all_distances = np.linalg.norm(points - points[index], axis=1)
        expected = np.sort(np.delete(all_distances, index))[:5]
        ranks, neighbours, distances = (
            zip(*sorted(matches), strict=True) if matches else ((), (), ())
        )
        assert ranks == tuple(range(1, len(expected) + 1))
        assert len(set(neighbours) - {index}) == len(expected)
        assert np.allclose(distances, expected) and np.allclose(
            distances, all_distances[list(neighbours)]
        )


def test_rows_with_identical_timestamps_are_split_into_small_slices(spark):
    ts_literal = "TIMESTAMP_NTZ '2026-02-01 10:00:00.123456'"
    df = spark.range(20_000).selectExpr(
        f"{ts_literal} AS naive", f"timestamp({ts_literal}) AS zoned", "id"
    )
    sliced_df, _ = assign_range_slices(df, ["naive", "zoned", "id"])
    assert (
        max(size for _, size in collect_tuples(sliced_df.groupBy(SLICE_COLUMN).count()))
        < 2000
    )


def test_kd_tree_cells_stay_small_with_many_ties_on_widest_axis():
    points = np.random.default_rng(0).normal(0, [0.3, 0.05, 0.05, 0.05], (200_000, 4))
    points[::3, 0] = -1
    cell_ids = KdTreePartitioner(points[: 16 * 2**9], depth=9).locate(points)
    assert np.bincount(cell_ids).max() < 8 * len(points) / 2**9


def test_sigma_clipping_matches_reference_implementation(spark):
    def compute_expected_stats(values):
        retained, iterations = values, 0
        while len(retained) > 1:
            mean, variance = statistics.mean(retained), statistics.variance(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        return len(values), len(retained), iterations, float(statistics.mean(retained))

    groups = {
        "layered": [*range(-20, 20), 300, -2000, 9999],
        "exactly three deviations": [0] * 17 + [-3, 3],
        "constant": [2] * 5,
        None: [7],
    }
    rows = [
        (name, Decimal(value)) for name, values in groups.items() for value in values
    ]
    df = create_literal_df(spark, rows, "grp string, kpi decimal(8,4)")
    assert_same_rows(
        collect_tuples(compute_sigma_clipped_means(df, ["grp"], "kpi")),
        [
            (name, *compute_expected_stats(list(map(Fraction, values))))
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("together", [(), ("grp",)])
@pytest.mark.parametrize("task_bytes", [1000, 30_000, 1_000_000])
def test_latest_records_are_independent_of_partitioning(
    spark, skewed, task_bytes, together
):
    input_df = skewed.union(skewed).selectExpr("grp", "id % 3 AS third", "id", "amount")
    sorted_rows = sorted(collect_tuples(input_df), key=lambda row: row[2])
    expected = {(group, bucket): amount for group, bucket, _, amount in sorted_rows}
    with settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}):
        latest_df = get_latest_records(
            input_df, ["grp", "third"], ["id"], ["amount"], together=together
        )
    assert_same_rows(
        collect_tuples(latest_df), [(*key, amount) for key, amount in expected.items()]
    )
