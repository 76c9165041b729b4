"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from math import ceil, inf

import pytest

from finpanel import definitions
from finpanel.schemas import HEALTH_WEIGHTS, KPIS
from finpanel.sketches import coverage
from finpanel.sources.tables import read_table
from tests.support import QueryResults, run_sql, collect_tuples

SKETCH_QUERIES = [
    "approx_kpi_quartiles",
    "approx_health_score",
    "approx_company_counts",
    "approx_busiest_symbols",
]


@pytest.fixture(scope="module")
def results(spark, any_dir):
    return QueryResults(spark, any_dir, SKETCH_QUERIES)


def test_approx_quartiles_are_observed_values_within_rank_error(results):
    groups = {}
    for period in run_sql(results.data_dir, definitions.sql("kpi_periods")).to_pylist():
        for kpi in KPIS:
            if period[kpi] is not None:
                groups.setdefault((period["year"], kpi), []).append(float(period[kpi]))
    estimates = collect_tuples(results["approx_kpi_quartiles"])
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for year, kpi, count, *quartiles in estimates:
        values = sorted(groups[year, kpi])
        assert count == len(values) and quartiles == sorted(quartiles)
        for fraction, quartile in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            assert quartile in values
            assert bisect_left(values, quartile) <= (fraction + 0.005) * count
            assert bisect_right(values, quartile) >= (fraction - 0.005) * count


def test_approx_buckets_are_monotonic_and_close_to_exact_quartiles(results):
    latest_periods = run_sql(
        results.data_dir, definitions.sql("latest_periods")
    ).to_pylist()
    scores_by_id = {
        row[0]: row[3:] for row in collect_tuples(results["approx_health_score"])
    }
    assert sorted(scores_by_id) == sorted(period["id"] for period in latest_periods)
    for index, kpi in enumerate(HEALTH_WEIGHTS):
        pairs = sorted(
            (inf if p[kpi] is None else p[kpi], scores_by_id[p["id"]][index])
            for p in latest_periods
        )
        values, buckets = [value for value, _ in pairs], [bucket for _, bucket in pairs]
        assert buckets == sorted(buckets) and len(set(pairs)) == len(set(values))
        for value, bucket in pairs:
            assert bisect_left(values, value) / len(values) <= bucket / 4 + 0.01
            assert bisect_right(values, value) / len(values) >= (bucket - 1) / 4 - 0.01
    for *buckets, score in scores_by_id.values():
        expected = 25 * sum(
            b * w for b, w in zip(buckets, HEALTH_WEIGHTS.values(), strict=True)
        )
        assert score == round(expected + 1e-9, 1)


def test_company_counts_are_within_five_percent(results):
    exact_counts = run_sql(
        results.data_dir,
        """SELECT metric, date_trunc('month', fetched_at)::DATE AS m,
               count(*), count(DISTINCT symbol)
           FROM statement_cells GROUP BY metric, ROLLUP (m)""",
    )
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(results["approx_company_counts"])
    }
    assert len(estimates) == exact_counts.num_rows
    for metric, month, row_count, company_count in collect_tuples(exact_counts):
        assert estimates[metric, month] == (
            row_count,
            pytest.approx(company_count, rel=0.05),
        )


def test_saved_sketches_merge_over_date_range(spark, awkward_dir, tmp_path):
    cells_df = read_table(spark, awkward_dir, "statement_cells")
    sketches_df = coverage.save_monthly_sketches(cells_df, str(tmp_path)).read(
        coverage.SKETCHES_DATASET
    )
    estimates_df = coverage.estimate_company_counts_between(
        sketches_df, date(2023, 3, 1), date(2023, 4, 1)
    )
    exact_sql = """SELECT metric, count(*), count(DISTINCT symbol) FROM statement_cells
               WHERE year(fetched_at) = 2023 GROUP BY metric"""
    assert sorted(collect_tuples(estimates_df)) == sorted(
        collect_tuples(run_sql(awkward_dir, exact_sql))
    )


def assert_frequent_symbols(estimates, exact_counts):
    total = sum(exact_counts.values())
    required_symbols = {
        symbol for symbol, count in exact_counts.items() if count >= total / 100
    }
    assert required_symbols <= {row[0] for row in estimates}
    for symbol, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[symbol] >= total / 200
        assert abs(estimate - exact_counts[symbol]) <= ceil(total / 1000)


def test_finds_all_frequent_symbols(results):
    exact_counts = run_sql(
        results.data_dir, "SELECT symbol, count(*) FROM statement_cells GROUP BY ALL"
    )
    assert_frequent_symbols(
        collect_tuples(results["approx_busiest_symbols"]),
        dict(collect_tuples(exact_counts)),
    )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 250 = 1 THEN 'quiet' ELSE string(id) END"
    cells_df = spark.range(200_000).selectExpr(f"{symbol_expr} AS symbol")
    exact_counts = dict(collect_tuples(cells_df.groupBy("symbol").count()))
    assert_frequent_symbols(
        collect_tuples(coverage.find_frequent_symbols(cells_df)), exact_counts
    )
