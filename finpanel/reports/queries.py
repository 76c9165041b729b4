"""Report and dashboard queries over a directory of input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from finpanel.reports import analysis, currency, dashboard
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.sources.tables import read_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics for each company's latest year."""
    return analysis.latest_snapshot(Warehouse.from_folder(spark, data_dir))


def sector_profitability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by latest net margin within each sector."""
    return analysis.sector_profitability_rank(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per company and period, with growth, running total and previous value."""
    return analysis.revenue_trend(Warehouse.from_folder(spark, data_dir))


def health_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Score each company from 25 to 100 using its exact quartiles for the weighted KPIs."""
    return analysis.health_score(Warehouse.from_folder(spark, data_dir), weights)


def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company count and means of six metrics per sector and year."""
    return analysis.sector_benchmarks(Warehouse.from_folder(spark, data_dir))


def top_margin_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows by net margin for each year."""
    return analysis.top_margin_by_year(
        Warehouse.from_folder(spark, data_dir, growth=False), k
    )


def debt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies whose latest debt-to-equity is high relative to that year's sector mean."""
    return analysis.debt_risk(Warehouse.from_folder(spark, data_dir, growth=False))


def leverage_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every period's debt-to-equity with its sector's mean over all years."""
    return analysis.leverage_vs_sector(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def company_history(
    spark: SparkSession, data_dir: str, symbol: str = "ZENQOR"
) -> DataFrame:
    """Return one company's revenue and net margin by year."""
    return analysis.company_history(
        Warehouse.from_folder(spark, data_dir, growth=False), symbol
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four KPI cards."""
    return dashboard.executive_summary(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def revenue_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest-year revenue in descending order."""
    return dashboard.revenue_by_company(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def sector_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of total latest-year revenue."""
    return dashboard.sector_revenue_share(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per year."""
    return dashboard.revenue_by_year(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def converted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue in USD per year and sector, converting each period at its mean exchange rate."""
    tables = ("financial_history", "company_master", "exchange_rates")
    return currency.converted_revenue(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def margin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest gross, net and free-cash-flow margins in long format."""
    return dashboard.margin_comparison(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def sector_margin_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's latest mean net margin with the mean over all companies."""
    return dashboard.sector_margin_vs_overall(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def revenue_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revenue and net margin for a scatter plot."""
    return dashboard.revenue_vs_margin(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def sector_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue growth per sector and year."""
    return dashboard.sector_growth_trend(Warehouse.from_folder(spark, data_dir))


def leverage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest debt-to-equity with its red, amber or green band."""
    return dashboard.leverage_bands(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def liquidity_vs_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest current ratio and debt-to-equity for a scatter plot."""
    return dashboard.liquidity_vs_leverage(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's leverage, risk tier, liquidity and health score."""
    return dashboard.risk_summary(Warehouse.from_folder(spark, data_dir))


def growth_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue growth mean and standard deviation per sector, least volatile first."""
    return dashboard.growth_consistency(Warehouse.from_folder(spark, data_dir))
