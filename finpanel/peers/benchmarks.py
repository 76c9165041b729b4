"""Peer benchmarks beyond the sector mean: rollups, robust statistics and size-based peers."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from finpanel.functions.rounding import safe_ratio, widen_to_decimal_sql
from finpanel.operators.clipping import compute_sigma_clipped_means
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.kpis import add_ratios, with_kpis
from finpanel.operators.ordered import OrderedGroups, running_total
from finpanel.operators.periods import filter_valid_periods, get_latest_period
from finpanel.operators.ranking import compute_percentiles, value_counts
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.session import pin

BENCHMARK_KPIS = (
    "net_margin",
    "roe",
    "current_ratio",
    "debt_to_equity",
    "revenue_growth",
)
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def benchmark_rollup(warehouse: Warehouse) -> DataFrame:
    """Compute yearly totals and margins at the market, sector and industry levels.

    Each company has one sector and industry, so industry-level sums and company counts are
    additive. Only these few pre-aggregated rows are expanded into grouping sets.
    """
    non_null_filter = "FILTER (WHERE revenue IS NOT NULL AND net_income IS NOT NULL)"
    industry_totals = warehouse.periods.groupBy("year", "sector", "industry").agg(
        F.expr("count(DISTINCT symbol) AS companies"),
        F.expr(f"sum({widen_to_decimal_sql('revenue')}) AS revenue"),
        F.expr("sum(net_margin) AS margin_sum"),
        F.expr("count(net_margin) AS margin_count"),
        F.expr(
            f"sum({widen_to_decimal_sql('net_income')}) {non_null_filter} AS matched_income"
        ),
        F.expr(
            f"sum({widen_to_decimal_sql('revenue')}) {non_null_filter} AS matched_revenue"
        ),
    )
    grouping_sets = [["year"], ["year", "sector"], ["year", "sector", "industry"]]
    level_sql = """CASE WHEN grouping(sector) = 1 THEN 'market'
                    WHEN grouping(industry) = 1 THEN 'sector' ELSE 'industry' END"""
    aggregates = {
        "company_count": F.sum("companies"),
        "total_revenue": F.sum("revenue").cast("decimal(38,0)"),
        "avg_net_margin": safe_ratio("sum(margin_sum)", "sum(margin_count)"),
        "weighted_net_margin": safe_ratio(
            "sum(matched_income)", "sum(matched_revenue)"
        ),
    }
    return (
        industry_totals.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.expr(level_sql).alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("year", "level", "sector", "industry", *aggregates)
    )


def sector_percentiles(warehouse: Warehouse) -> DataFrame:
    """Compute exact KPI quartiles per sector and year as a benchmark that is robust to outliers."""
    kpi_values = warehouse.periods.unpivot(
        ["sector", "year"], list(BENCHMARK_KPIS), "kpi", "value"
    )
    quartiles = compute_percentiles(
        kpi_values, ["sector", "year", "kpi"], "value", QUARTILES
    )
    return quartiles.withColumns(
        {name: col(name).cast("decimal(10,6)") for name in QUARTILES}
    )


def clipped_sector_margins(warehouse: Warehouse, sigmas: int = 3) -> DataFrame:
    """Compute the mean net margin per sector and year after iterative sigma clipping."""
    return compute_sigma_clipped_means(
        warehouse.periods, ["sector", "year"], "net_margin", sigmas
    )


def size_peer_benchmark(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each company's latest net margin with sector peers of half to twice its revenue.

    To avoid a range self-join, running totals are computed per sector in revenue order. The
    difference between the totals at a company's two bounds covers its peers and itself.
    """
    latest_periods = add_ratios(
        get_latest_period(filter_valid_periods(history), ["revenue", "net_income"]),
        ["net_margin"],
    )
    company_columns = ["symbol", "sector", "revenue", "net_margin"]
    eligible_companies = pin(
        latest_periods.join(companies, "symbol")
        .where("revenue > 0 AND sector IS NOT NULL")
        .select(company_columns)
    )
    # Bounds are inclusive: side -1 sorts before companies with the same revenue, side 1 after them.
    range_markers = eligible_companies.selectExpr(
        "*",
        f"""stack(3, -1, revenue - revenue DIV 2,
                      0, revenue,
                      1, coalesce(try_multiply(revenue, 2), {2**63 - 1})) AS (side, mark)""",
    )
    running_totals = OrderedGroups.split(
        range_markers, ["sector"], ["mark", "side", "symbol"]
    ).scan(
        companies=running_total("int(side = 0)"),
        margins=running_total("int(side = 0 AND net_margin IS NOT NULL)"),
        margin_sum=running_total("IF(side = 0, net_margin, 0BD)"),
    )
    peer_margin = safe_ratio(
        "sum(side * margin_sum) - coalesce(net_margin, 0)",
        "sum(side * margins) - int(net_margin IS NOT NULL)",
    )
    return (
        running_totals.rows.where("side != 0")
        .groupBy(company_columns)
        .agg(
            F.expr("sum(side * companies) - 1").alias("peer_count"),
            peer_margin.alias("peer_net_margin"),
        )
        .withColumn("net_margin", col("net_margin").cast("double"))
    )


def kpi_correlations(history: DataFrame) -> DataFrame:
    """Compute Spearman correlations among the five health-score KPIs, for periods with all five.

    Ranks are computed per distinct value and joined back, which avoids sorting the periods.
    """
    kpis = sorted(HEALTH_WEIGHTS)
    periods = pin(with_kpis(history).select(kpis).dropna())
    counts = value_counts(periods.unpivot([], kpis, "kpi", "value"), ["kpi"], "value")
    centred_rank_sql = "double(2 * at_or_below - ties - group_size) AS rank"
    ranks = broadcast_if_small(counts.selectExpr("kpi", "value", centred_rank_sql))
    for kpi in kpis:
        columns = [f"value AS {kpi}", f"rank AS {kpi}_rank"]
        kpi_ranks = ranks.where(col("kpi") == kpi).selectExpr(*columns)
        periods = periods.join(kpi_ranks, kpi)
    correlations_sql = ", ".join(
        f"""struct('{a}' AS kpi_a, '{b}' AS kpi_b, count(*) AS row_count, try_divide(
            sum({a}_rank * {b}_rank), sqrt(sum({a}_rank * {a}_rank) * sum({b}_rank * {b}_rank))
        ) AS correlation)""" for a, b in combinations(kpis, 2)
    )
    return periods.selectExpr(f"array({correlations_sql}) AS pairs").selectExpr(
        "inline(pairs)"
    )
