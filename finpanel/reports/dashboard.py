"""Datasets for the dashboard's executive, profitability and risk pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    stddev_samp,
)

from finpanel.functions.rounding import (
    to_percent,
    to_billions,
    rounded_mean,
    rounded_quotient,
    round_to_two_places,
    unrounded_mean,
    widen_to_decimal_sql,
)
from finpanel.functions.scoring import ELEVATED, HIGH_RISK
from finpanel.operators.joins import lookup_join
from finpanel.reports.analysis import (
    ROW_LABELS,
    health_score,
    latest_snapshot,
    ratio_vs_peers,
    with_debt_flag,
    with_health_score,
)
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.session import pin

_TOTAL_REVENUE = f"sum({widen_to_decimal_sql('revenue')})"


def executive_summary(warehouse: Warehouse) -> DataFrame:
    """Compute the KPI cards: total revenue, mean net margin, mean ROE and high-risk count."""
    warehouse = warehouse.joined_once("revenue", "net_margin", "roe", "debt_to_equity")
    return with_debt_flag(warehouse.latest, warehouse.periods).agg(
        to_billions(_TOTAL_REVENUE).alias("total_revenue_b"),
        rounded_mean("net_margin", times=100).alias("avg_net_margin_pct"),
        rounded_mean("roe", times=100).alias("avg_roe_pct"),
        count_if(col("debt_flag") == HIGH_RISK).alias("high_risk_count"),
    )


def revenue_by_company(warehouse: Warehouse) -> DataFrame:
    """Return each company's latest-year revenue in descending order."""
    return (
        warehouse.latest.groupBy("symbol", "name", "sector", "year")
        .agg(to_billions(_TOTAL_REVENUE).alias("revenue_b"))
        .orderBy(desc_nulls_last("revenue_b"), "symbol")
    )


def sector_revenue_share(warehouse: Warehouse) -> DataFrame:
    """Compute each sector's latest revenue and its share of the total."""
    sectors = pin(
        warehouse.latest.groupBy("sector").agg(expr(_TOTAL_REVENUE).alias("revenue"))
    )
    market_total = sectors.selectExpr("sum(revenue) AS market_revenue")
    return lookup_join(sectors, market_total, []).select(
        "sector",
        to_billions("revenue").alias("revenue_b"),
        rounded_quotient("revenue * 100", "market_revenue").alias("share_pct"),
    )


def revenue_by_year(warehouse: Warehouse) -> DataFrame:
    """Compute total revenue and the number of reporting companies per year."""
    return (
        warehouse.periods.groupBy("year")
        .agg(
            count_distinct("symbol").alias("company_count"),
            to_billions(_TOTAL_REVENUE).alias("total_revenue_b"),
        )
        .orderBy("year")
    )


def margin_comparison(warehouse: Warehouse) -> DataFrame:
    """Unpivot the latest gross, net and free-cash-flow margins for a grouped chart."""
    id_columns = ["id", "symbol", "name", "year"]
    margin_columns = ["gross_margin", "net_margin", "fcf_margin"]
    return warehouse.latest.unpivot(
        id_columns, margin_columns, "margin", "value"
    ).select(*id_columns, "margin", to_percent("value").alias("margin_pct"))


def sector_margin_vs_overall(warehouse: Warehouse) -> DataFrame:
    """Compare each sector's latest mean net margin with the mean over all companies."""
    sectors = pin(
        warehouse.latest.groupBy("sector").agg(
            F.sum("net_margin").alias("margin_sum"),
            count("net_margin").alias("margin_count"),
        )
    )
    overall_margin = sectors.select(
        rounded_quotient("sum(margin_sum) * 100", "sum(margin_count)").alias(
            "overall_margin_pct"
        )
    )
    return lookup_join(sectors, overall_margin, []).select(
        "sector",
        "margin_count",
        rounded_quotient("margin_sum * 100", "margin_count").alias("sector_margin_pct"),
        "overall_margin_pct",
    )


def revenue_vs_margin(warehouse: Warehouse) -> DataFrame:
    """Return the latest revenue and net margin for a scatter plot."""
    return warehouse.latest.where("net_margin IS NOT NULL").select(
        *ROW_LABELS,
        to_billions("revenue").alias("revenue_b"),
        to_percent("net_margin").alias("net_margin_pct"),
    )


def sector_growth_trend(warehouse: Warehouse) -> DataFrame:
    """Compute mean revenue growth per sector and year."""
    return warehouse.periods.groupBy("sector", "year").agg(
        count("revenue_growth").alias("growth_count"),
        rounded_mean("revenue_growth", times=100).alias("avg_revenue_growth_pct"),
    )


def leverage_bands(warehouse: Warehouse) -> DataFrame:
    """Return the latest debt-to-equity with its risk tier mapped to a red, amber or green band."""
    warehouse = warehouse.joined_once("debt_to_equity")
    band_sql = (
        f"CASE debt_flag WHEN '{HIGH_RISK}' THEN 'red' WHEN '{ELEVATED}' THEN 'amber' "
    )
    return with_debt_flag(
        warehouse.latest.where("sector IS NOT NULL"), warehouse.periods
    ).select(
        *ROW_LABELS,
        round_to_two_places("debt_to_equity").alias("debt_to_equity"),
        expr(f"{band_sql} ELSE 'green' END").alias("band"),
    )


def liquidity_vs_leverage(warehouse: Warehouse) -> DataFrame:
    """Return the latest current ratio and debt-to-equity for a scatter plot."""
    points = warehouse.latest.where(
        "current_ratio IS NOT NULL AND debt_to_equity IS NOT NULL"
    )
    return points.select(
        *ROW_LABELS,
        round_to_two_places("current_ratio").alias("current_ratio"),
        round_to_two_places("debt_to_equity").alias("debt_to_equity"),
    )


def risk_summary(warehouse: Warehouse) -> DataFrame:
    """Return each company's leverage, risk tier, liquidity and health score.

    Companies without a sector have no tier and are excluded, but still count toward the quartiles.
    """
    latest = warehouse.latest.select(
        *ROW_LABELS, "fiscal_year", "debt_to_equity", *HEALTH_WEIGHTS
    )
    scored = with_health_score(latest).where("sector IS NOT NULL")
    return with_debt_flag(scored, warehouse.periods).select(
        *ROW_LABELS,
        round_to_two_places("debt_to_equity").alias("debt_to_equity"),
        ratio_vs_peers().alias("ratio_vs_sector"),
        "debt_flag",
        round_to_two_places("current_ratio").alias("current_ratio"),
        "health_score",
    )


def growth_consistency(warehouse: Warehouse) -> DataFrame:
    """Compute the mean and standard deviation of revenue growth per sector over all years.

    Sectors are ordered from least to most volatile.
    """
    return (
        warehouse.periods.groupBy("sector")
        .agg(
            count("revenue_growth").alias("growth_count"),
            unrounded_mean("revenue_growth").alias("mean_growth"),
            stddev_samp("revenue_growth").alias("growth_spread"),
        )
        .orderBy(asc_nulls_last("growth_spread"), "sector")
    )


PAGES = {
    1: {
        "executive_summary": executive_summary,
        "revenue_by_company": revenue_by_company,
        "sector_revenue_share": sector_revenue_share,
        "revenue_by_year": revenue_by_year,
        "latest_snapshot": latest_snapshot,
    },
    2: {
        "margin_comparison": margin_comparison,
        "sector_margin_vs_overall": sector_margin_vs_overall,
        "revenue_vs_margin": revenue_vs_margin,
        "sector_growth_trend": sector_growth_trend,
    },
    3: {
        "leverage_bands": leverage_bands,
        "health_score": health_score,
        "liquidity_vs_leverage": liquidity_vs_leverage,
        "risk_summary": risk_summary,
    },
}
