"""Hand-calculated test cases for queries otherwise validated only against reference SQL.

All companies and financial data are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from finpanel.catalog import all_queries
from finpanel.schemas import MEASURES
from tests import made_up_tables
from tests.support import QueryResults, assert_same_rows, collect_tuples

BILLION = 10**9
END = date(2023, 12, 31)


def history(*periods):
    """Build history rows from ``(symbol, year or date, measures)`` tuples, with IDs from 0."""
    return [
        {
            "id": n,
            "symbol": symbol,
            "fiscal_year": date(period, 12, 31) if isinstance(period, int) else period,
        }
        | measures
        for n, (symbol, period, measures) in enumerate(periods)
    ]


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def scale_by_billion(**amounts):
    return {measure: amount * BILLION for measure, amount in amounts.items()}


MARKET_TABLES = {
    "company_master": rows(
        "symbol name sector industry",
        ("A", "a", "Mills", "Saws"),
        ("B", "b", "Mills", "Pulp"),
        ("C", "c", None, None),
    ),
    "financial_history": history(
        (
            "A",
            2021,
            scale_by_billion(revenue=10, net_income=-1, long_term_debt=1, equity=1),
        ),
        (
            "A",
            2022,
            scale_by_billion(revenue=20, net_income=2, long_term_debt=1, equity=1),
        ),
        (
            "A",
            2023,
            scale_by_billion(
                revenue=40, net_income=8, gross_profit=20, long_term_debt=48, equity=16
            )
            | scale_by_billion(current_assets=3, current_liabilities=2),
        ),
        ("B", 2018, scale_by_billion(revenue=25, net_income=5)),
        (
            "B",
            2023,
            scale_by_billion(revenue=20, net_income=2, long_term_debt=20, equity=20),
        ),
        ("C", 2022, scale_by_billion(revenue=20, net_income=12)),
    ),
}
# Expected rows for each query when run on ``MARKET_TABLES``.
EXPECTED_MARKET_RESULTS = {
    "year_over_year_growth": [
        ("A", 2021, None, None, None),
        ("A", 2022, 1.0, -3.0, None),
        ("A", 2023, 1.0, 3.0, None),
        *(
            (s, year, None, None, None)
            for s, year in (("B", 2018), ("B", 2023), ("C", 2022))
        ),
    ],
    "revenue_cagr": [("A", 2021, 2023, 10 * BILLION, 40 * BILLION, 1.0)],
    "growth_streaks": [("A", 2, 2023, 2), ("B", 0, None, 0), ("C", 0, None, 0)],
    "rolling_margins": [
        *(("A", 2021, 1, -0.1), ("A", 2022, 2, 1 / 30), ("A", 2023, 3, 9 / 70)),
        *(("B", 2018, 1, 0.2), ("B", 2023, 1, 0.1), ("C", 2022, 1, 0.6)),
    ],
    "revenue_forecast": [("A", 3, 2.0, 2024, 80.0 * BILLION)],
    "risk_tier_transitions": [
        ("Mills", "Normal", "Normal", 1, 0.5),
        ("Mills", "Normal", "Elevated", 1, 0.5),
    ],
    "health_score_history": [
        *(("B", 2018, 25.0, None), ("A", 2021, 25.0, None)),
        *(("A", 2022, 35.0, 10.0), ("C", 2022, 40.0, None)),
        *(("A", 2023, 47.5, 12.5), ("B", 2023, 27.5, None)),
    ],
    "health_score_backtest": [
        *((2021, 1, 1, 1, 0.0, 0.1, 1.0), (2022, 1, 1, 1, 0.0, 0.2, 1.0)),
        *(
            (*key, 1, 0, None, None, None)
            for key in ((2018, 1), (2022, 2), (2023, 1), (2023, 2))
        ),
    ],
    "revenue_bridge": [
        (
            year,
            *(Decimal(amount * BILLION) for amount in amounts),
            growth,
            company_count,
        )
        for year, *amounts, growth, company_count in (
            (2018, 0, 0, 25, 0, 25, None, 1),
            (2019, 25, 0, 0, -25, 0, None, 0),
            (2021, 0, 0, 10, 0, 10, None, 1),
            (2022, 10, 10, 20, 0, 40, 1.0, 2),
            (2023, 40, 20, 20, -20, 60, 1.0, 2),
        )
    ],
    "reporting_gaps": [("B", 2019, 2022, 4)],
    "size_peer_benchmark": [
        ("A", "Mills", 40 * BILLION, 0.2, 1, 0.1),
        ("B", "Mills", 20 * BILLION, 0.1, 1, 0.2),
    ],
    "executive_summary": [(80.0, 30.0, 30.0, 0)],
    "revenue_by_company": [
        ("A", "a", "Mills", 2023, 40.0),
        ("B", "b", "Mills", 2023, 20.0),
        ("C", "c", None, 2022, 20.0),
    ],
    "sector_revenue_share": [("Mills", 60.0, 75.0), (None, 20.0, 25.0)],
    "revenue_by_year": [
        (2018, 1, 25.0),
        (2021, 1, 10.0),
        (2022, 2, 40.0),
        (2023, 2, 60.0),
    ],
    "margin_comparison": [
        (*row, f"{margin_type}_margin", percent)
        for row, percents in (
            ((2, "A", "a", 2023), (50.0, 20.0, None)),
            ((4, "B", "b", 2023), (None, 10.0, None)),
            ((5, "C", "c", 2022), (None, 60.0, None)),
        )
        for margin_type, percent in zip(("gross", "net", "fcf"), percents, strict=True)
    ],
    "sector_margin_vs_overall": [("Mills", 2, 15.0, 30.0), (None, 1, 60.0, 30.0)],
    "revenue_vs_margin": [
        (2, "A", "a", "Mills", 2023, 40.0, 20.0),
        (4, "B", "b", "Mills", 2023, 20.0, 10.0),
        (5, "C", "c", None, 2022, 20.0, 60.0),
    ],
    "sector_growth_trend": [
        *(("Mills", 2018, 0, None), ("Mills", 2021, 0, None), (None, 2022, 0, None)),
        *(("Mills", 2022, 1, 100.0), ("Mills", 2023, 2, 40.0)),
    ],
    "leverage_bands": [
        (2, "A", "a", "Mills", 2023, 3.0, "amber"),
        (4, "B", "b", "Mills", 2023, 1.0, "green"),
    ],
    "liquidity_vs_leverage": [(2, "A", "a", "Mills", 2023, 1.5, 3.0)],
    "risk_summary": [
        (2, "A", "a", "Mills", 2023, 3.0, 1.5, "Elevated", 1.5, 42.5),
        (4, "B", "b", "Mills", 2023, 1.0, 0.5, "Normal", None, 32.5),
    ],
    "growth_consistency": [("Mills", 3, 0.6, 0.48**0.5), (None, 0, None, None)],
    "run_sql_file": [
        (2, 0, "a", 2021, "loss; --review"),
        *(
            (3, 2, "a", 2023, "Mills"),
            (3, 4, "b", 2023, "Mills"),
            (3, 5, "c", 2022, None),
        ),
    ],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    data_dir = made_up_tables.write_tables(
        tmp_path_factory.mktemp("market"), MARKET_TABLES
    )
    return QueryResults(spark, data_dir, [*EXPECTED_MARKET_RESULTS, "benchmark_rollup"])


@pytest.mark.parametrize("name", EXPECTED_MARKET_RESULTS)
def test_query_matches_expected_market_results(market, name):
    assert_same_rows(collect_tuples(market[name]), EXPECTED_MARKET_RESULTS[name])


def test_rollup_distinguishes_null_sector_from_total(market):
    assert_same_rows(
        [
            row[1:]
            for row in collect_tuples(market["benchmark_rollup"])
            if row[0] == 2022
        ],
        [
            ("market", None, None, 2, Decimal(40 * BILLION), 0.35, 0.35),
            ("sector", "Mills", None, 1, Decimal(20 * BILLION), 0.1, 0.1),
            ("sector", None, None, 1, Decimal(20 * BILLION), 0.6, 0.6),
            ("industry", "Mills", "Saws", 1, Decimal(20 * BILLION), 0.1, 0.1),
            ("industry", None, None, 1, Decimal(20 * BILLION), 0.6, 0.6),
        ],
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_tuples(
            all_queries()[name](spark, made_up_tables.write_tables(tmp_path, tables))
        )

    return run_query


def test_kpi_ratios_use_correct_operands(run):
    amounts = [200, 20, 30, 80, None, 50, 400, 240, 160, 90, 60, 120, 15, 44, 14, -30]
    period = ("A", 2023, dict(zip(MEASURES, amounts, strict=True)))
    expected = "0.4 0.15 0.1 0.25 0.125 0.05 1.5 0.25 0.75 0.6 0.07 2.2".split()
    assert run("kpi_ratios", financial_history=history(period)) == [
        (0, "A", END, *map(Decimal, expected))
    ]


def test_roe_change_is_attributed_equally_when_margin_and_turnover_double(run):
    base_measures = {"total_assets": 100, "equity": 50}
    periods = history(
        ("A", 2022, base_measures | {"revenue": 100, "net_income": 10}),
        ("A", 2023, base_measures | {"revenue": 200, "net_income": 40}),
    )
    assert_same_rows(
        run("roe_breakdown", financial_history=periods),
        [
            ("A", 2022, 0.1, 1.0, 2.0, 0.2, None, None, None, None),
            ("A", 2023, 0.2, 2.0, 2.0, 0.8, 0.6, 0.3, 0.3, 0.0),
        ],
    )


def test_accounting_violations_flag_only_discrepancies_above_tolerance(run):
    periods = history(
        ("A", 2023, {"total_assets": 100, "total_liabilities": 60, "equity": 35}),
        ("B", 2023, {"total_assets": 100, "total_liabilities": 60, "equity": 34}),
        ("C", 2023, {"cash": 30, "current_assets": 20, "gross_profit": 5}),
    )
    assert sorted(run("accounting_violations", financial_history=periods)) == [
        (1, "B", END, "balance_sheet_balances", 100, 94),
        (2, "C", END, "cash_within_current_assets", 30, 20),
    ]


def test_rank_correlations_use_average_rank_for_ties(run):
    base_measures = {"revenue": 100, "current_liabilities": 10, "equity": 10}
    columns = ("net_income", "current_assets", "free_cashflow")
    values_by_year = {
        2020: (0, 0, 0),
        2021: (1, 90, 5),
        2022: (2, 20, 5),
        2023: (50, 10, 6),
    }
    periods = [
        ("A", y, base_measures | dict(zip(columns, v, strict=True)))
        for y, v in values_by_year.items()
    ]
    actual = run("kpi_correlations", financial_history=history(*periods))
    correlations = {row[:2]: row[2:] for row in actual}
    assert correlations["net_margin", "roe"] == (3, pytest.approx(1))
    assert correlations["current_ratio", "net_margin"] == (3, pytest.approx(-1))
    assert correlations["fcf_margin", "roe"] == (3, pytest.approx(0.75**0.5))
    assert correlations["revenue_growth", "roe"] == (3, None)


def payloads(*responses):
    """Build one payload row per ``(symbol, kind, text)``, on consecutive days from 1 February."""
    return rows(
        "payload_id fetched_at landed_at symbol kind payload",
        *(
            (n, datetime(2026, 2, n), datetime(2026, 2, n), *r)
            for n, r in enumerate(responses, 1)
        ),
    )


def test_metric_catalog_counts_dated_entries_and_maps_by_statement_type(run):
    payload_rows = payloads(
        ("A", "income", '{"EBITDA":{"2022-12-31":1,"2023-12-31":"n/m","TTM":3}}'),
        ("B", "income", '{"EBITDA":{"2023-12-31":" 2 "}}'),
        ("B", "balance", '{"EBITDA":{"2023-12-31":null}}'),
    )
    assert sorted(run("metric_catalog", payloads=payload_rows * 2)) == [
        ("balance", "EBITDA", None, 1, 0, 1, END, END),
        ("income", "EBITDA", "ebitda", 3, 2, 2, date(2022, 12, 31), END),
    ]


def test_profile_history_adds_version_only_when_tracked_attribute_changes(run):
    texts = ['{"sector":"Mills"}', '{"sector":"Mills","marketCap":5}', "oops", "{}"]
    versions = run(
        "profile_history", payloads=payloads(*(("A", "info", text) for text in texts))
    )
    assert sorted(versions) == [
        (
            "A",
            1,
            "Mills",
            "Unknown",
            "Unknown",
            "USD",
            datetime(2026, 2, 1),
            datetime(2026, 2, 4),
        ),
        ("A", 2, "Unknown", "Unknown", "Unknown", "USD", datetime(2026, 2, 4), None),
    ]


def test_transpose_uses_latest_cell_even_if_unparseable(run):
    metric_values = [
        ("Total Revenue", "1"),
        ("Total Revenue", "2"),
        ("EBITDA", "3"),
        ("EBITDA", "x"),
    ]
    cells = rows(
        "cell_id symbol kind fiscal_year fetched_at metric amount",
        *(
            (n, "A", "income", "2023-12-31", datetime(2024, 1, 1), *pair)
            for n, pair in enumerate(metric_values)
        ),
    )
    assert run("transpose_statements", statement_cells=cells) == [
        ("A", END, 2.0, *[None] * 15)
    ]


RAW_TABLES = {
    "income_statements": rows(
        "symbol fiscal_year total_revenue net_income",
        ("A", "2023-12-31", "90", "-5"),
        ("A", "2023-12-31 00:00", "110", "n/m"),
        ("a", "TTM", "", "n/m"),
        ("", "2023-12-31", None, "(4)"),
    ),
    "balance_sheets": rows(
        "symbol fiscal_year", ("A", "2023-12-29"), ("A", "2024-01-02")
    ),
    "cash_flows": rows("symbol fiscal_year", ("A", "2024-01-08")),
    "company_info": rows("symbol", ("A",)),
    "company_master": rows("symbol sector", ("A", "Mills")),
    "financial_history": history(("A", 2023, {"revenue": 100, "net_income": -10})),
}


def test_revenue_conversion_uses_365_day_average_of_corrected_rates(run):
    quotes = [
        (date(2022, 12, 31), 99),
        (date(2023, 1, 1), 1),
        (END, 200),
        (END, 2),
        (END, -1),
    ]
    converted = run(
        "converted_revenue",
        exchange_rates=rows(
            "rate_id currency rate_date usd_per_unit",
            *(
                (n, "EUR", rate_date, Decimal(rate))
                for n, (rate_date, rate) in enumerate(quotes)
            ),
        ),
        company_master=rows(
            "symbol currency", ("A", "EUR"), ("B", "USD"), ("C", "eur")
        ),
        financial_history=history(
            *((symbol, 2023, {"revenue": 10}) for symbol in "ABC"),
            ("A", 2020, {"revenue": 10}),
        ),
    )
    assert converted == [(2020, None, None, 0, 1), (2023, None, 25.0, 2, 1)]


def test_business_is_deduplicated_per_year_when_linked_by_unknown_symbol(run):
    fy2022, fy2023 = (
        scale_by_billion(revenue=n, net_income=1, total_assets=9) for n in (3, 4)
    )
    periods = history(
        *(
            ("A", 2022, fy2022),
            ("LINK", 2022, fy2022),
            ("LINK", 2023, fy2023),
            ("B", 2023, fy2023),
        ),
        *(
            ("A", date(2023, 6, 30), scale_by_billion(revenue=7)),
            ("A", 2023, {}),
            ("C", 2023, {}),
        ),
    )
    companies = rows("symbol", ("A",), ("B",), ("C",))
    totals = run(
        "business_revenue_by_year", financial_history=periods, company_master=companies
    )
    assert totals == [(2022, 1, 1, 3.0, 0.0), (2023, 2, 3, 4.0, 7.0)]
