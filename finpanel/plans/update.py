"""Update job: upsert a new collection into the stored tables and refresh the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from finpanel.operators.periods import get_latest_period
from finpanel.plans import upsert
from finpanel.plans.analysis import build_warehouse_from_upserts, write_reports
from finpanel.plans.clean import read_collection
from finpanel.reports.analysis import REPORTS, with_debt_flag, with_health_score
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import PROFILE_DATASET
from finpanel.session import scratch_tables
from finpanel.sources.releases import Release, publish
from finpanel.sources.tables import read_table

SCORE_CHANGES_DATASET = "score_moves"

_SCORE_SNAPSHOT_COLUMNS = ("fiscal_year", "health_score", "debt_flag")


def run_update(
    spark: SparkSession,
    collection_location: str,
    tables_location: str,
    output: str,
    *,
    multi_line: bool = False,
) -> Release:
    """Publish the merged tables, their KPIs, the seven reports and score changes as one release.

    The tables at ``output`` are seeded from ``tables_location``. ``SCORE_CHANGES_DATASET`` holds
    each company's latest score and risk flag before and after the merge. Quartiles and sector means
    depend on all companies, so reports are fully recomputed, but only if a stored value changed.
    """
    raw_datasets, overlong_lines = read_collection(
        spark, collection_location, multi_line=multi_line
    )
    history = read_table(spark, tables_location, upsert.HISTORY_TABLE)
    companies = read_table(spark, tables_location, upsert.COMPANIES_TABLE)
    with publish(spark, output) as release, scratch_tables(spark) as materialize:
        has_changes = upsert.merge_financials(release, raw_datasets, history)
        has_changes |= upsert.merge_companies(
            release, raw_datasets[PROFILE_DATASET], companies
        )
        release.write("overlong_lines", overlong_lines)
        if has_changes or SCORE_CHANGES_DATASET not in release.datasets:
            if SCORE_CHANGES_DATASET in release.datasets:
                previous_scores = release.read(SCORE_CHANGES_DATASET)
            else:
                previous_scores = _get_latest_scores(
                    Warehouse.from_history(history, companies).materialized(materialize)
                )
            merged_warehouse = build_warehouse_from_upserts(release)
            release.write("financials", merged_warehouse.financials)
            updated_warehouse = Warehouse(
                release.read("financials"),
                merged_warehouse.companies,
                even=merged_warehouse.even,
            )
            updated_warehouse = updated_warehouse.materialized(materialize)
            write_reports(
                release,
                updated_warehouse,
                REPORTS
                | {
                    SCORE_CHANGES_DATASET: lambda warehouse: _compute_score_changes(
                        warehouse, previous_scores
                    )
                },
            )
    return release


def _get_latest_scores(warehouse: Warehouse) -> DataFrame:
    """Return each company's latest period, health score and debt flag (null without a sector)."""
    scored_periods = with_debt_flag(
        with_health_score(warehouse.latest), warehouse.periods
    )
    scored_periods = scored_periods.withColumn(
        "debt_flag", expr("IF(sector IS NULL, NULL, debt_flag)")
    )
    return get_latest_period(scored_periods, _SCORE_SNAPSHOT_COLUMNS)


def _compute_score_changes(
    warehouse: Warehouse, previous_scores: DataFrame
) -> DataFrame:
    prefixed_scores = previous_scores.selectExpr(
        "symbol", *(f"{name} AS previous_{name}" for name in _SCORE_SNAPSHOT_COLUMNS)
    )
    return _get_latest_scores(warehouse).join(prefixed_scores, "symbol", "left")
