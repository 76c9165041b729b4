"""Tests for hand-calculated report results, row ordering and physical plans."""

import math
from datetime import date

import pytest

from finpanel.catalog import all_queries
from finpanel.reports import analysis
from finpanel.reports.warehouse import Warehouse
from tests import made_up_tables
from tests.support import get_physical_plan, collect_tuples

BILLION = 10**9


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a single-sector warehouse from ``(symbol, year, measures)`` periods."""

    def build_warehouse(*periods):
        history = [
            {
                "id": row_id,
                "symbol": symbol,
                "fiscal_year": date(year, 12, 31),
                **measures,
            }
            for row_id, (symbol, year, measures) in enumerate(periods)
        ]
        companies = [
            {"symbol": s, "name": s, "sector": "Mills"} for s in {p[0] for p in periods}
        ]
        tables = {"financial_history": history, "company_master": companies}
        return Warehouse.from_folder(
            spark, made_up_tables.write_tables(tmp_path, tables)
        )

    return build_warehouse


def test_sector_rank_uses_latest_year_per_company_and_ranks_ties_equally(warehouse):
    report_df = analysis.sector_profitability_rank(
        warehouse(
            ("A", 2021, {"revenue": 10, "net_income": 9}),
            ("A", 2022, {"revenue": 10, "net_income": 3}),
            ("B", 2023, {"revenue": 10, "net_income": 3}),
            ("B", 2023, {"revenue": 10, "net_income": 1}),
            ("C", 2023, {"revenue": 0, "net_income": 5}),
        )
    )
    assert collect_tuples(
        report_df.select("symbol", "year", "sector_rank", "sector_avg_margin_pct")
    ) == [
        ("A", 2022, 1, 23.33),
        ("B", 2023, 1, 23.33),
        ("B", 2023, 3, 23.33),
        ("C", 2023, 4, 23.33),
    ]


def test_running_totals_skip_nulls_and_prior_values_preserve_them(warehouse):
    revenues = [None, 10 * BILLION, None, 5 * BILLION]
    report_df = analysis.revenue_trend(
        warehouse(
            *(
                ("A", 2020 + n, {"revenue": revenue})
                for n, revenue in enumerate(revenues)
            )
        )
    )
    columns = ["yoy_growth_pct", "cumulative_revenue_b", "prior_year_revenue_b"]
    assert collect_tuples(report_df.select(columns)) == [
        (None, None, None),
        (None, 10.0, None),
        (0.0, 10.0, 10.0),
        (-50.0, 15.0, None),
    ]


def test_health_score_accepts_custom_weights_and_scores_null_kpi_highest(warehouse):
    incomes = dict(zip("ABCDEF", [1, 2, 3, 4, 5, None], strict=True))
    source = warehouse(
        *((s, 2023, {"revenue": 10, "net_income": n}) for s, n in incomes.items())
    )
    scores_df = analysis.health_score(source, {"net_margin": 1.0}).select(
        "symbol", "health_score"
    )
    assert dict(collect_tuples(scores_df)) == {
        "A": 25,
        "B": 25,
        "C": 50,
        "D": 50,
        "E": 75,
        "F": 100,
    }


def test_top_margin_ties_are_broken_by_ascending_symbol(warehouse):
    source = warehouse(
        *((symbol, 2023, {"revenue": 10, "net_income": 1}) for symbol in "bFEDCBA")
    )
    assert collect_tuples(
        analysis.top_margin_by_year(source, k=2).select("symbol")
    ) == [("A",), ("B",)]


def ascending_sort_key(value):
    return value is None, value or ""


def descending_sort_key(value, null_value=-math.inf):
    return -(null_value if value is None else value)


def test_symbol_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_physical_plan(all_queries()["company_history"](spark, sample_dir, "NA"))
    assert plan.count("EqualTo(symbol,NA)") == 2


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(all_queries()["revenue_by_year"](spark, sample_dir))
    assert "ReadSchema: struct<symbol:string,fiscal_year:date,revenue:bigint>" in plan


def test_top_margin_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(all_queries()["top_margin_by_year"](spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize("name", ["kpi_growth", "latest_snapshot", "revenue_trend"])
def test_windows_over_unskewed_data_share_one_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
