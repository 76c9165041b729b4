"""Query wrappers that run each batch job in a scratch location and return its published output."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.reshape import union_with_label
from finpanel.plans import (
    analysis,
    collect,
    refresh,
    sql_file,
    update,
    upsert,
)
from finpanel.plans.file_import import run_file_import
from finpanel.reports.analysis import latest_snapshot
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEADERS, KEYS, RAW_DATASETS
from finpanel.session import pin_as_table, new_scratch_location
from finpanel.sources.deliveries import Deliveries
from finpanel.sources.files import Folder
from finpanel.sources.headed_csv import write_csv
from finpanel.sources.tables import read_table, read_tables

_LOSS_REVIEW_SCRIPT = """
CREATE OR REPLACE VIEW losses AS SELECT * FROM financials WHERE net_income < 0;
/* that's set; reports follow */
SELECT id, name, fiscal_year_int AS year, 'loss; --review' AS note
FROM losses JOIN companies USING (symbol);;
SELECT id, name, year, sector AS note FROM v_latest_snapshot
"""


def collect_raw_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect job and summarize the four CSV datasets that it wrote."""
    release = collect.run_collect(
        spark, data_dir, new_scratch_location(spark, "collect")
    )
    return collect.describe_raw_datasets(release)


def import_raw_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import job on the delivered files and summarize the four datasets that it wrote."""
    deliveries = Deliveries.from_table(read_table(spark, data_dir, "csv_files"))
    release = run_file_import(deliveries, new_scratch_location(spark, "import"))
    return collect.describe_raw_datasets(release)


def run_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL file that lists the losses and the latest sectors, and return its saved results."""
    scratch_dir = new_scratch_location(spark, "sql")
    Folder(spark, scratch_dir).write_text("loss_review.sql", _LOSS_REVIEW_SCRIPT)
    release = sql_file.run_sql_file(
        spark, f"{scratch_dir}/loss_review.sql", data_dir, f"{scratch_dir}/out"
    )
    return union_with_label(sql_file.read_results(release), "statement_number")


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and summarize the seven reports that it saved."""
    release = analysis.run_analysis(
        spark, data_dir, new_scratch_location(spark, "analysis")
    )
    return analysis.describe_reports(release)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and summarize the thirteen datasets that it published."""
    release = analysis.refresh_dashboard(
        spark, data_dir, new_scratch_location(spark, "dashboard")
    )
    return analysis.describe_dashboard(release)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages from the landed payloads and return the company snapshot."""
    releases = refresh.run_refresh(
        spark, data_dir, new_scratch_location(spark, "refresh"), "ad-hoc"
    )
    return latest_snapshot(Warehouse.from_release(releases["load"]), key=KEYS)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update job and return each company's previous and current score and risk flag."""
    output = new_scratch_location(spark, "update")
    return update.run_update(spark, data_dir, data_dir, output).read(
        update.SCORE_CHANGES_DATASET
    )


def upsert_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw statements into a copy of the stored history and return it."""
    release = upsert.upsert_financials(
        read_tables(spark, data_dir, HEADERS),
        new_scratch_location(spark, "history"),
        read_table(spark, data_dir, "financial_history"),
    )
    return upsert.read_with_merge_actions(release, upsert.HISTORY_TABLE)


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw profiles into a copy of the stored company dimension and return it."""
    release = upsert.upsert_companies(
        read_table(spark, data_dir, "company_info"),
        new_scratch_location(spark, "companies"),
        read_table(spark, data_dir, "company_master"),
    )
    return upsert.read_with_merge_actions(release, upsert.COMPANIES_TABLE)
