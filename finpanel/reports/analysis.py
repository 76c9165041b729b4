"""Analytical reports on profitability, revenue growth and risk."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from finpanel.errors import MissingColumnsError
from finpanel.functions.rounding import (
    BILLION,
    to_percent,
    to_billions,
    rounded_mean,
    rounded_quotient,
    safe_ratio,
    round_to_two_places,
    unrounded_mean,
    widen_to_decimal_sql,
)
from finpanel.functions.scoring import risk_tier, weighted_score
from finpanel.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregate,
)
from finpanel.operators.ordered import OrderedGroups, previous_value, running_total
from finpanel.operators.periods import PERIOD_ORDER
from finpanel.operators.ranking import (
    add_quantile_buckets,
    add_group_rank,
    top_k_per_group,
)
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS, KPIS
from finpanel.session import pin

ROW_LABELS = ("id", "symbol", "name", "sector", "year")

_TIEBREAK_COLUMNS = ("symbol", *PERIOD_ORDER)


def latest_snapshot(
    warehouse: Warehouse, key: Sequence[str] = ("id", "symbol")
) -> DataFrame:
    """Return key metrics for each company's latest year, ordered by revenue descending."""
    return warehouse.latest.orderBy(desc_nulls_first("revenue"), "id").select(
        *key,
        "name",
        "sector",
        "year",
        to_billions("revenue").alias("revenue_b"),
        to_percent("net_margin").alias("net_margin_pct"),
        to_percent("roe").alias("roe_pct"),
        round_to_two_places("current_ratio").alias("current_ratio"),
        round_to_two_places("debt_to_equity").alias("debt_to_equity"),
        to_percent("revenue_growth").alias("revenue_growth_pct"),
    )


def sector_profitability_rank(warehouse: Warehouse) -> DataFrame:
    """Rank companies by latest net margin within each sector and include the sector mean."""
    latest = pin(warehouse.latest.select(*ROW_LABELS, "net_margin"))
    return (
        add_group_rank(latest, ["sector"], "net_margin")
        .select(
            *("id", "symbol", "sector", "name", "year"),
            to_percent("net_margin").alias("net_margin_pct"),
            col("rank").alias("sector_rank"),
            rounded_quotient("peer_sum * 100", "peer_count").alias(
                "sector_avg_margin_pct"
            ),
        )
        .orderBy(asc_nulls_last("sector"), "sector_rank", "id")
    )


def revenue_trend(warehouse: Warehouse) -> DataFrame:
    """Return revenue per company and period, with growth, running total and previous value."""
    groups = OrderedGroups.of(
        warehouse.periods, ["symbol"], PERIOD_ORDER, even=warehouse.even
    )
    trend = groups.scan(
        cumulative=running_total(widen_to_decimal_sql("revenue")),
        prior=previous_value("struct(revenue)"),
    )
    return trend.rows.orderBy(
        asc_nulls_last("name"), "year", *_TIEBREAK_COLUMNS
    ).select(
        *("id", "symbol", "name", "year"),
        to_billions("revenue").alias("revenue_b"),
        to_percent("revenue_growth").alias("yoy_growth_pct"),
        to_billions("cumulative").alias("cumulative_revenue_b"),
        to_billions("prior.revenue").alias("prior_year_revenue_b"),
    )


def with_health_score(
    df: DataFrame, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Add ``health_score``, computed from each row's exact quartile for every weighted KPI.

    Quartiles are assigned in ascending order with nulls last, so a null KPI scores highest.
    """
    bucketed = add_quantile_buckets(df, list(weights), _TIEBREAK_COLUMNS)
    return bucketed.withColumn("health_score", weighted_score(weights).cast("double"))


def health_score(
    warehouse: Warehouse, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Score each company's latest year from 25 to 100, highest score first."""
    if unknown_kpis := weights.keys() - set(KPIS):
        raise MissingColumnsError(
            f"there is no KPI {' or '.join(sorted(unknown_kpis))} to weight"
        )
    kpis = dict.fromkeys(("net_margin", "current_ratio", "revenue_growth", *weights))
    return (
        with_health_score(
            warehouse.latest.select(*ROW_LABELS, "fiscal_year", *kpis), weights
        )
        .select(
            *ROW_LABELS,
            to_percent("net_margin").alias("net_margin_pct"),
            round_to_two_places("current_ratio").alias("current_ratio"),
            to_percent("revenue_growth").alias("revenue_growth_pct"),
            "health_score",
        )
        .orderBy(desc("health_score"), "id")
    )


def sector_benchmarks(warehouse: Warehouse) -> DataFrame:
    """Compute the company count and unweighted means of six metrics per sector and year."""
    mean_revenue_billions = rounded_quotient(
        f"sum({widen_to_decimal_sql('revenue')})", f"count(revenue) * {BILLION}BD"
    )
    return (
        warehouse.periods.groupBy("sector", "year")
        .agg(
            count_distinct("symbol").alias("company_count"),
            mean_revenue_billions.alias("avg_revenue_b"),
            rounded_mean("net_margin", times=100).alias("avg_net_margin_pct"),
            rounded_mean("roe", times=100).alias("avg_roe_pct"),
            rounded_mean("current_ratio").alias("avg_current_ratio"),
            rounded_mean("debt_to_equity").alias("avg_debt_to_equity"),
            rounded_mean("revenue_growth", times=100).alias("avg_revenue_growth_pct"),
        )
        .orderBy(asc_nulls_last("sector"), "year")
    )


def top_margin_by_year(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows by net margin for each year, across all sectors."""
    sort_order = [desc_nulls_last("net_margin"), *_TIEBREAK_COLUMNS]
    return (
        top_k_per_group(warehouse.periods, ["year"], sort_order, k)
        .orderBy("year", desc_nulls_first("net_margin"), *_TIEBREAK_COLUMNS)
        .select(*ROW_LABELS, to_percent("net_margin").alias("net_margin_pct"))
    )


def with_debt_flag(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``debt_flag`` by comparing leverage with the sector and year mean over ``periods``.

    The mean is attached as ``peer_sum`` and ``peer_count``. Rows with a null sector have no peers.
    """
    peer_stats = periods.groupBy("sector", "year").agg(
        F.sum("debt_to_equity").alias("peer_sum"),
        count("debt_to_equity").alias("peer_count"),
    )
    peer_stats = broadcast_if_small(peer_stats.where("sector IS NOT NULL"))
    joined_df = lookup_join(df, peer_stats, ["sector", "year"], "left")
    return joined_df.withColumn(
        "debt_flag", risk_tier("debt_to_equity", "peer_sum", "peer_count")
    )


def ratio_vs_peers() -> Column:
    """Return leverage as a multiple of the unrounded peer mean from ``with_debt_flag``."""
    return rounded_quotient("debt_to_equity * peer_count", "peer_sum")


def debt_risk(warehouse: Warehouse) -> DataFrame:
    """Flag companies whose latest debt-to-equity is high relative to that year's sector mean."""
    warehouse = warehouse.joined_once("debt_to_equity")
    return (
        with_debt_flag(warehouse.latest.where("sector IS NOT NULL"), warehouse.periods)
        .select(
            *ROW_LABELS,
            round_to_two_places("debt_to_equity").alias("debt_to_equity"),
            rounded_quotient("peer_sum", "peer_count").alias("sector_avg_dte"),
            ratio_vs_peers().alias("ratio_vs_sector"),
            "debt_flag",
        )
        .orderBy(desc_nulls_last("ratio_vs_sector"), "id")
    )


def leverage_vs_sector(warehouse: Warehouse) -> DataFrame:
    """Compare every period's debt-to-equity with its sector's mean over all years."""
    sector_mean = unrounded_mean("debt_to_equity").alias("sector_mean")
    return with_group_aggregate(
        warehouse.periods, ["sector"], sector_mean, few_groups=True
    ).select(
        *("id", "symbol", "sector", "year"),
        col("debt_to_equity").cast("double"),
        "sector_mean",
        safe_ratio("debt_to_equity", "sector_mean").alias("ratio_vs_sector"),
    )


def company_history(warehouse: Warehouse, symbol: str) -> DataFrame:
    """Return one company's revenue and net margin by year.

    The symbol filter is pushed down to both table scans.
    """
    matches = col("symbol") == symbol
    df = Warehouse(
        warehouse.financials.where(matches), warehouse.companies.where(matches)
    ).periods
    return df.orderBy(*PERIOD_ORDER).select(
        "id", "name", "year", "revenue", "net_margin"
    )


REPORTS = {
    "latest_snapshot": latest_snapshot,
    "sector_profitability_rank": sector_profitability_rank,
    "revenue_trend": revenue_trend,
    "health_score": health_score,
    "sector_benchmarks": sector_benchmarks,
    "top_margin_by_year": top_margin_by_year,
    "debt_risk": debt_risk,
}
