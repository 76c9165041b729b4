"""Trend queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.reports.warehouse import Warehouse
from finpanel.sources.tables import read_table
from finpanel.trends import causes, growth, standing


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth over the previous calendar year, without filling missing values or years."""
    return growth.year_over_year_growth(
        read_table(spark, data_dir, "financial_history")
    )


def revenue_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate of revenue over each company's last four years."""
    return growth.revenue_cagr(read_table(spark, data_dir, "financial_history"))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's longest and current streak of revenue increases."""
    return growth.growth_streaks(read_table(spark, data_dir, "financial_history"))


def rolling_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net margin over a trailing three-year window."""
    return growth.rolling_margins(read_table(spark, data_dir, "financial_history"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each company's revenue trend one year ahead."""
    return growth.revenue_forecast(read_table(spark, data_dir, "financial_history"))


def health_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's yearly health score and its year-over-year change."""
    return standing.health_score_history(Warehouse.from_folder(spark, data_dir))


def health_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next year's loss rate, median margin and median growth per score quartile."""
    return standing.health_score_backtest(Warehouse.from_folder(spark, data_dir))


def risk_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between debt-risk tiers per sector."""
    return standing.risk_tier_transitions(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's change in total revenue into like-for-like growth and coverage changes."""
    return causes.revenue_bridge(Warehouse.from_folder(spark, data_dir, growth=False))


def roe_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose return on equity and its yearly change into margin, turnover and leverage."""
    return causes.roe_breakdown(read_table(spark, data_dir, "financial_history"))
