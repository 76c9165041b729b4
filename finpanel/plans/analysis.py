"""Analysis and dashboard jobs: build a consistent set of reports from the stored tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.ordered import add_row_number
from finpanel.operators.reshape import union_with_label
from finpanel.plans.upsert import COMPANIES_TABLE, HISTORY_TABLE
from finpanel.reports.analysis import REPORTS, company_history, latest_snapshot
from finpanel.reports.dashboard import PAGES
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import KEYS
from finpanel.session import map_concurrently, scratch_tables
from finpanel.sources.releases import (
    DraftRelease,
    Release,
    find_latest_release,
    publish,
)

Reports = Mapping[str, Callable[..., DataFrame]]

NAMED_REPORTS = {
    **REPORTS,
    "company_history": company_history,
    **{name: builder for page in PAGES.values() for name, builder in page.items()},
}

# The column summed as each report's control total, for quick comparison between runs.
_CONTROL_COLUMNS = {
    "latest_snapshot": "revenue_b",
    "sector_profitability_rank": "sector_rank",
    "revenue_trend": "cumulative_revenue_b",
    "health_score": "health_score",
    "sector_benchmarks": "company_count",
    "top_margin_by_year": "net_margin_pct",
    "debt_risk": "ratio_vs_sector",
}


def open_warehouse(
    spark: SparkSession, location: str, year: int | None = None
) -> Warehouse:
    """Open the output of the load job or of both upsert jobs, or a folder of input tables."""
    release = find_latest_release(spark, location)
    if release is None:
        return Warehouse.from_folder(spark, location, year=year)
    if HISTORY_TABLE in release.datasets:
        return build_warehouse_from_upserts(release, year)
    return Warehouse.from_release(release, year)


def build_warehouse_from_upserts(
    release: Release, year: int | None = None
) -> Warehouse:
    """Assign row IDs to the upserted history and derive its KPIs."""
    history = add_row_number(release.read(HISTORY_TABLE), KEYS, "id")
    return Warehouse.from_history(history, release.read(COMPANIES_TABLE), year=year)


def register_views(warehouse: Warehouse) -> None:
    """Register ``companies``, ``financials`` and ``v_latest_snapshot`` as temporary views."""
    warehouse.companies.createOrReplaceTempView("companies")
    warehouse.financials.createOrReplaceTempView("financials")
    latest_snapshot(warehouse).createOrReplaceTempView("v_latest_snapshot")


def run_analysis(
    spark: SparkSession,
    tables_location: str,
    output: str,
    tags: Mapping[str, object] | None = None,
) -> Release:
    """Register the SQL views and publish the seven reports, each sorted across its part files."""
    warehouse = open_warehouse(spark, tables_location)
    register_views(warehouse)
    return _publish_reports(warehouse, REPORTS, output, tags)


def run_report(
    spark: SparkSession,
    tables_location: str,
    name: str,
    output: str,
    **parameters: object,
) -> Release:
    """Publish one of ``NAMED_REPORTS``, passing through ``symbol``, ``weights`` or ``k``."""
    report_df = NAMED_REPORTS[name](
        open_warehouse(spark, tables_location), **parameters
    )
    with publish(spark, output, parameters) as release:
        release.write(name, report_df)
    return release


def refresh_dashboard(
    spark: SparkSession, tables_location: str, output: str, year: int | None = None
) -> Release:
    """Publish the thirteen dashboard datasets together, for ``year`` or each company's latest."""
    warehouse = open_warehouse(spark, tables_location, year)
    builders = {
        name: builder for page in PAGES.values() for name, builder in page.items()
    }
    return _publish_reports(warehouse, builders, output, {"year": year})


def describe_reports(release: Release) -> DataFrame:
    """Return the row count, year range and control total of each published report."""
    summaries = {
        report: release.read(report).selectExpr(
            "count(*) AS row_count",
            "min(year) AS first_year",
            "max(year) AS last_year",
            f"double(sum(CAST({column} AS DECIMAL(28, 2)))) AS control_total",
        )
        for report, column in _CONTROL_COLUMNS.items()
    }
    return union_with_label(summaries, "report")


def describe_dashboard(release: Release) -> DataFrame:
    """Return the page and row count of each published dashboard dataset."""
    counts = {
        dataset: release.read(dataset).selectExpr(
            f"{page} AS page", "count(*) AS row_count"
        )
        for page, datasets in PAGES.items()
        for dataset in datasets
    }
    return union_with_label(counts, "dataset")


def write_reports(
    release: DraftRelease, warehouse: Warehouse, reports: Reports
) -> None:
    """Build and write reports concurrently."""
    spark = release.spark
    map_concurrently(
        spark, lambda name: release.write(name, reports[name](warehouse)), reports
    )


def _publish_reports(
    warehouse: Warehouse,
    reports: Reports,
    output: str,
    tags: Mapping[str, object] | None,
) -> Release:
    spark = warehouse.financials.sparkSession
    with scratch_tables(spark) as materialize, publish(spark, output, tags) as release:
        write_reports(release, warehouse.materialized(materialize), reports)
    return release
