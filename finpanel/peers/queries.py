"""Peer-comparison queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.peers import benchmarks, groups
from finpanel.reports.warehouse import Warehouse
from finpanel.sources.tables import read_table


def benchmark_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly benchmarks at the market, sector and industry levels."""
    return benchmarks.benchmark_rollup(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def sector_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact medians and quartiles of five KPIs per sector and year."""
    return benchmarks.sector_percentiles(Warehouse.from_folder(spark, data_dir))


def clipped_sector_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean net margin per sector and year, excluding outliers."""
    return benchmarks.clipped_sector_margins(
        Warehouse.from_folder(spark, data_dir, growth=False)
    )


def size_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's net margin with that of sector peers of similar revenue."""
    return benchmarks.size_peer_benchmark(
        read_table(spark, data_dir, "financial_history"),
        read_table(spark, data_dir, "company_master"),
    )


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Spearman rank correlations among the five health-score KPIs."""
    return benchmarks.kpi_correlations(read_table(spark, data_dir, "financial_history"))


def same_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that belong to the same business."""
    return groups.same_business_groups(read_table(spark, data_dir, "financial_history"))


def business_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per year, deduplicating share classes and relistings."""
    return groups.business_revenue_by_year(
        read_table(spark, data_dir, "financial_history"),
        read_table(spark, data_dir, "company_master"),
    )


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five most similar companies across all sectors."""
    return groups.nearest_peers(read_table(spark, data_dir, "financial_history"))
