"""Merge and KPI queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.kpis import add_growth, add_ratios, company_periods
from finpanel.panel import statements
from finpanel.schemas import GROWTH_RATES, HEADERS, KEYS, RATIOS, RAW_DATASETS
from finpanel.sources.tables import read_table, read_tables


def merge_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three raw statements on company and period end."""
    merged_df, _ = statements.merge_statements(read_tables(spark, data_dir, HEADERS))
    return merged_df


def rejected_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset, keys and rejection reason of each raw row excluded from the merge."""
    rejected_df = statements.get_rejected_rows(read_tables(spark, data_dir, HEADERS))
    return rejected_df.select("dataset", *KEYS, "reason")


def kpi_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12 profitability, liquidity, leverage and cash-quality ratios per stored period."""
    history = read_table(spark, data_dir, "financial_history")
    return add_ratios(history).select("id", *KEYS, *RATIOS)


def kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, net income and EPS growth against each company's previous stored period."""
    periods = company_periods(read_table(spark, data_dir, "financial_history"))
    return add_growth(periods).select("id", *KEYS, *GROWTH_RATES)
