"""Exact ranks, percentiles and quantile buckets without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from finpanel.functions.ordering import nulls_last, sort_key_sql
from finpanel.operators.joins import broadcast_if_small, lookup_join
from finpanel.operators.ordered import (
    OrderedGroups,
    WindowScan,
    group_total,
    running_total,
)
from finpanel.session import pin, materialize_with_aggregate


def value_counts(
    rows: DataFrame, by: Sequence[str], kpi: str, **scans: WindowScan
) -> DataFrame:
    """Count each distinct value of a four-decimal KPI per group, ordering nulls first.

    Adds ``ties`` (rows with the value), ``at_or_below``, ``group_size`` and any extra ``scans``.
    Only the counts are shuffled. They are summed in slices keyed by ``floor(kpi)``, each of which
    holds at most 10,000 distinct values.
    """
    counts = pin(rows.groupBy(*by, kpi).agg(expr("count(*) AS ties")))
    groups = OrderedGroups.split_by(counts, by, [kpi], f"floor({kpi})")
    scans.update(at_or_below=running_total("ties"), group_size=group_total("ties"))
    return groups.scan(**scans).rows


def add_group_rank(rows: DataFrame, by: Sequence[str], kpi: str) -> DataFrame:
    """Add a four-decimal KPI's descending ``rank`` per group; ties share a rank, nulls rank last.

    Also adds ``peer_sum`` and ``peer_count`` from the same counts, for computing the group mean.
    """
    peer_scans = {
        "peer_sum": group_total(f"{kpi} * ties"),
        "peer_count": group_total(f"IF({kpi} IS NULL, 0, ties)"),
    }
    ranks = value_counts(rows, by, kpi, **peer_scans).selectExpr(
        *by, kpi, "group_size - at_or_below + 1 AS rank", *peer_scans
    )
    return lookup_join(rows, broadcast_if_small(ranks), [*by, kpi])


def compute_percentiles(
    rows: DataFrame, by: Sequence[str], kpi: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and exact, linearly interpolated percentiles of a KPI per group.

    The percentile at fractional position p is the mean of the sorted values over the interval
    [p, p + 1], so each distinct value is weighted by its overlap with that interval.
    """

    def percentile_expr(fraction: float) -> Column:
        start = f"{fraction}BD * (group_size - 1)"
        overlap = (
            f"least(at_or_below, {start} + 1) - greatest(at_or_below - ties, {start})"
        )
        return expr(f"sum({kpi} * ({overlap})) FILTER (WHERE {overlap} > 0)")

    return (
        value_counts(rows.where(f"{kpi} IS NOT NULL"), by, kpi)
        .groupBy(*by)
        .agg(
            expr("sum(ties) AS value_count"),
            *(
                percentile_expr(fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )


def add_quantile_buckets(
    rows: DataFrame,
    metrics: Sequence[str],
    tiebreakers: Sequence[str],
    *,
    by: Sequence[str] = (),
    buckets: int = 4,
    nulls_first: bool = False,
) -> DataFrame:
    """Add ``<metric>_bucket``, equal to ``ntile(buckets)`` by ascending metric and ``tiebreakers``.

    To avoid a global sort, counting passes locate the last row of each bucket, and every row is
    then compared with these boundaries. ``tiebreakers`` must be unique within a group.
    """

    def sort_order(value: str) -> list[str]:
        return (
            [value, *tiebreakers]
            if nulls_first
            else [*nulls_last([value]), *tiebreakers]
        )

    rows, row_count = materialize_with_aggregate(rows)
    long_df = rows.unpivot([*by, *tiebreakers], list(metrics), "_metric", "_value")
    bucket_ends = (
        f"transform(sequence(1, {buckets}), "
        f"b -> b * (group_size DIV {buckets}) + least(b, group_size % {buckets}))"
    )
    boundaries = (
        OrderedGroups.split(
            long_df,
            [*by, "_metric"],
            sort_order("_value"),
            row_count=row_count * len(metrics),
        )
        .rows_at(f"slice({bucket_ends}, 1, {buckets - 1})")
        .selectExpr(*by, "_metric", f"{sort_key_sql(sort_order('_value'))} AS _edge")
        .groupBy(*by)
        .agg(
            *(
                expr(
                    f"collect_list(_edge) FILTER (WHERE _metric = '{name}') AS _edges_{name}"
                )
                for name in metrics
            )
        )
    )
    common_type = dict(long_df.dtypes)["_value"]

    def bucket_sql(name: str) -> str:
        sort_key = sort_key_sql(sort_order(f"CAST({name} AS {common_type})"))
        indicators = (
            f"IF(get(_edges_{name}, {i}) < {sort_key}, 1, 0)"
            for i in range(buckets - 1)
        )
        return f"{' + '.join(['1', *indicators])} AS {name}_bucket"

    joined_df = lookup_join(
        rows, broadcast_if_small(boundaries) if by else boundaries, by
    )
    return joined_df.selectExpr(*rows.columns, *map(bucket_sql, metrics))


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep each group's first ``k`` rows. Spark prunes to ``k`` per map task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") <= k).drop("_place")
    )
