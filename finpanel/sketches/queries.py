"""Sketch-based queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.reports.warehouse import Warehouse
from finpanel.session import new_scratch_location
from finpanel.sketches import coverage, quartiles
from finpanel.sources.tables import read_table


def approx_kpi_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly quartiles of all fifteen KPIs."""
    return quartiles.approx_kpi_quartiles(
        read_table(spark, data_dir, "financial_history")
    )


def approx_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health scores using approximate quartiles."""
    return quartiles.approx_health_score(Warehouse.from_folder(spark, data_dir))


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per metric, by month and overall, from saved monthly sketches."""
    cells = read_table(spark, data_dir, "statement_cells")
    release = coverage.save_monthly_sketches(
        cells, new_scratch_location(spark, "sketches")
    )
    return coverage.estimate_company_counts(release.read(coverage.SKETCHES_DATASET))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for roughly 1% or more of the feed's rows."""
    return coverage.find_frequent_symbols(
        read_table(spark, data_dir, "statement_cells")
    )
