"""Test batch job guarantees: side outputs, error handling, idempotency and failure recovery."""

import json
import logging
from contextlib import closing
from datetime import date, datetime

import pytest

from finpanel import definitions
from finpanel.errors import SqlStatementError
from finpanel.plans import (
    analysis,
    collect,
    refresh,
    sql_file,
    update,
    upsert,
)
from finpanel.plans.queries import full_refresh
from finpanel.reports.analysis import REPORTS, latest_snapshot
from finpanel.schemas import HEADERS
from finpanel.sources.releases import DraftRelease, require_latest_release
from finpanel.sources.tables import read_table, read_tables
from tests import made_up_tables
from tests.support import assert_same_rows, run_sql, collect_tuples

# Synthetic raw files: no EBITDA column, an invalid date, a mostly null period, a fractional amount,
# a symbol over the length limit and a symbol with a trailing space.
RAW_FILES = {
    "income_statements": """\
Net Income,fiscal_year,symbol,Total Revenue,Operating Income,Gross Profit,Basic EPS,Unmapped
10,2022-12-31,NA,100,1,1,1,x
30,2023-12-31,NA,150,1.5,1,1,x
,2019-12-31,NA,50,1,,,x
1,TTM,NA,1,1,1,1,x
1,2023-12-31,ELEVENCHARS,-1,1,1,1,x
1,2023-12-31,NA ,7,1,1,1,x
""",
    "balance_sheets": f"symbol,fiscal_year,{','.join(HEADERS['balance_sheets'])}\n",
    "cash_flows": f"symbol,fiscal_year,{','.join(HEADERS['cash_flows'])}\n",
    "company_info": """\
symbol,name,sector,industry,country,market_cap,currency
NA,"Ø ""North"", Ltd",Mills,Saws,Ø,12,USD
NA ,Spaced,Mills,Saws,Ø,5,USD
ELEVENCHARS,Long,Mills,Saws,Ø,5,USD
""",
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("raw")
    for dataset, text in RAW_FILES.items():
        (directory / f"{dataset}.csv").write_text(text, encoding="utf-8")
    return str(directory)


def inject_failure_after_write(monkeypatch, dataset):
    """Make jobs fail immediately after writing ``dataset``, before the release is published."""
    original_write = DraftRelease.write

    def write_then_fail(self, name, *args, **kwargs):
        original_write(self, name, *args, **kwargs)
        if name == dataset:
            raise InterruptedError

    monkeypatch.setattr(DraftRelease, "write", write_then_fail)


def test_collect_writes_every_metric_and_warns_about_bad_payloads(
    spark, tmp_path, caplog
):
    def make_payload(payload_id, kind, text):
        now = datetime(2026, 2, 1)
        return dict(
            payload_id=payload_id,
            symbol="NA",
            kind=kind,
            fetched_at=now,
            landed_at=now,
            payload=text,
        )

    gains = {"2023-12-31": 1, "2023-12-31T00:00": 2}
    income = {"Misc. Gains, Net": gains, "Ø": {"2022-12-31": None}}
    tables = {
        "universe": [{"symbol": "NA", "name": 'A "B", C'}],
        "payloads": [
            make_payload(1, "income", json.dumps(income | {"Undated": {"TTM": 1}})),
            make_payload(2, "balance", '{"Total Assets":{"2023-12-31":5}}'),
            make_payload(3, "balance", None),
        ],
    }
    data_dir = made_up_tables.write_tables(tmp_path, tables)
    release = collect.run_collect(spark, data_dir, str(tmp_path / "raw"))
    income_df = release.read("income_statements")
    assert income_df.columns == ["symbol", "fiscal_year", "Misc. Gains, Net", "Ø"]
    assert sorted(collect_tuples(income_df)) == [
        ("NA", "2022-12-31", None, None),
        ("NA", "2023-12-31", "2.0", None),
    ]
    assert release.read("balance_sheets").isEmpty()
    assert collect_tuples(release.read("company_info")) == [
        ("NA", 'A "B", C', *[None] * 5)
    ]
    rejected_df = release.read("rejected_payloads")
    assert collect_tuples(rejected_df.select("payload_id", "reason")) == [(3, "failed")]
    assert "skipped 1 failed payloads" in caplog.text


def test_refresh_handles_payload_with_ten_thousand_metrics(spark, tmp_path):
    revenue = {"Total Revenue": {"2023-12-31": 5}}
    now = datetime(2026, 2, 1)
    metrics = {f"Metric {number}": {"2023-12-31": number} for number in range(10_000)}
    metadata = dict(kind="income", fetched_at=now, landed_at=now)
    tables = {
        "universe": [{"symbol": symbol, "name": symbol} for symbol in "AB"],
        "payloads": [
            dict(
                payload_id=1,
                symbol="A",
                payload=json.dumps(metrics | revenue),
                **metadata,
            ),
            dict(payload_id=2, symbol="B", payload=json.dumps(revenue), **metadata),
            dict(payload_id=3, symbol="B", payload="{}", **metadata | {"kind": "info"}),
        ],
    }
    data_dir = made_up_tables.write_tables(tmp_path, tables)
    releases = refresh.run_refresh(spark, data_dir, str(tmp_path / "out"), "wide")
    income_df = releases["collect"].read("income_statements")
    assert len(income_df.columns) == 2 + 10_001
    assert sorted(collect_tuples(income_df.select("symbol", "Metric 9999"))) == [
        ("A", "9999.0"),
        ("B", None),
    ]
    assert collect_tuples(
        releases["load"].read("financials").select("symbol", "revenue")
    ) == [("B", 5)]


def indexed_columns(database, table):
    indexes = {}
    with closing(database._connect()) as connection:
        result_set = connection.getMetaData().getIndexInfo(
            None, None, table, False, True
        )
        while result_set.next():
            name, column = result_set.getString("INDEX_NAME"), result_set.getString(
                "COLUMN_NAME"
            )
            indexes.setdefault(name, []).append(column)
    return sorted(indexes.values())


def test_resumed_refresh_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run(run_id, stage=None):
        releases = refresh.run_refresh(spark, awkward_dir, str(tmp_path), run_id, stage)
        return {stage: release.name for stage, release in releases.items()}

    with pytest.raises(FileNotFoundError):
        run("monday", "clean")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "financials")
        run("monday")
    completed = {
        s: require_latest_release(spark, f"{tmp_path}/{s}").name
        for s in ("collect", "clean")
    }
    resumed = run("monday")
    assert list(resumed) == list(refresh.STAGES)
    assert completed.items() < resumed.items()
    assert run("monday") == resumed
    snapshot_df = (
        require_latest_release(spark, f"{tmp_path}/analysis")
        .read("latest_snapshot")
        .drop("id")
    )
    expected = collect_tuples(full_refresh(spark, awkward_dir).drop("fiscal_year"))
    assert len(expected) > 20
    assert_same_rows(collect_tuples(snapshot_df), expected)
    assert run("tuesday", "collect")["collect"] != resumed["collect"]


def test_analysis_registers_views_and_writes_sorted_reports(
    spark, awkward_dir, tmp_path
):
    release = analysis.run_analysis(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, definitions.sql("latest_snapshot"))
    assert_same_rows(
        collect_tuples(spark.table("v_latest_snapshot")), collect_tuples(expected)
    )
    join_sql = "SELECT id, fiscal_year_int, eps_growth FROM financials JOIN companies USING (symbol)"
    expected = run_sql(awkward_dir, definitions.sql("company_periods"))
    expected = expected.select(["id", "year", "eps_growth"])
    assert_same_rows(collect_tuples(spark.sql(join_sql)), collect_tuples(expected))
    scores_sql = (
        f"SELECT health_score FROM '{release.folders('health_score')[0]}/*.parquet'"
    )
    scores = collect_tuples(run_sql(awkward_dir, scores_sql))
    assert scores == sorted(scores, reverse=True)


def test_dashboard_filters_by_year_with_consistent_risk_counts(
    spark, awkward_dir, tmp_path
):
    release = analysis.refresh_dashboard(spark, awkward_dir, str(tmp_path), year=2019)
    assert collect_tuples(
        release.read("latest_snapshot").select("year").distinct()
    ) == [(2019,)]
    red_band_count = release.read("leverage_bands").where("band = 'red'").count()
    assert (
        release.read("executive_summary").first().high_risk_count == red_band_count > 0
    )


@pytest.mark.parametrize("table", [upsert.HISTORY_TABLE, upsert.COMPANIES_TABLE])
def test_upserts_are_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, table
):
    def run_upsert():
        initial_df = read_table(spark, awkward_dir, table)
        if table == upsert.HISTORY_TABLE:
            statement_dfs = read_tables(spark, awkward_dir, HEADERS)
            return upsert.upsert_financials(statement_dfs, str(tmp_path), initial_df)
        profiles_df = read_table(spark, awkward_dir, "company_info")
        return upsert.upsert_companies(profiles_df, str(tmp_path), initial_df)

    first = run_upsert()
    assert not first.read(f"{table}_quarantine").isEmpty()
    assert (
        not upsert.read_with_merge_actions(first, table)
        .where("action = 'updated'")
        .isEmpty()
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, f"{table}_changes")
        run_upsert()
    assert require_latest_release(spark, str(tmp_path)).name == first.name
    second = run_upsert()
    assert collect_tuples(
        upsert.read_with_merge_actions(second, table).select("action").distinct()
    ) == [("kept",)]
    assert second.folders(table) == first.folders(table)


def test_single_restatement_rewrites_one_history_partition(
    spark, awkward_dir, tmp_path
):
    def upsert_revenue(revenue):
        update_df = spark.sql(
            f"SELECT 'NA' symbol, '2023-12-31' fiscal_year, '{revenue}' total_revenue"
        )
        initial_df = read_table(spark, awkward_dir, upsert.HISTORY_TABLE)
        return upsert.upsert_financials(
            dict.fromkeys(HEADERS, update_df), str(tmp_path), initial_df
        )

    first = upsert_revenue(100)
    second = upsert_revenue(200)
    before, after = (
        set(release.folders(upsert.HISTORY_TABLE)) for release in (first, second)
    )
    assert len(after) == len(before) > 20 and len(after - before) == 1
    changed_df = second.read(upsert.HISTORY_TABLE).exceptAll(
        first.read(upsert.HISTORY_TABLE)
    )
    assert collect_tuples(changed_df.select("symbol", "revenue")) == [("NA", 200)]


def expected_latest_scores(data_dir):
    sql = f"""
        SELECT symbol, fiscal_year, health_score, debt_flag
        FROM ({definitions.sql("health_score")}) JOIN financial_history USING (id, symbol)
        LEFT JOIN ({definitions.sql("debt_risk")}) USING (id, symbol)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year DESC, id DESC) = 1"""
    return {
        symbol: values for symbol, *values in collect_tuples(run_sql(data_dir, sql))
    }


def test_update_matches_reference_and_recovers_from_failure(
    spark, any_dir, tmp_path, monkeypatch
):
    def run():
        return update.run_update(spark, any_dir, any_dir, str(tmp_path / "out"))

    history_sql = f"SELECT row_number() OVER () AS id, * FROM ({definitions.sql('upsert_financials')})"
    merged_tables = {
        upsert.HISTORY_TABLE: run_sql(any_dir, history_sql).to_pylist(),
        upsert.COMPANIES_TABLE: run_sql(
            any_dir, definitions.sql("upsert_companies")
        ).to_pylist(),
    }
    before = expected_latest_scores(any_dir)
    after = expected_latest_scores(made_up_tables.write_tables(tmp_path, merged_tables))
    expected = [
        (symbol, *current, *before.get(symbol, [None] * 3))
        for symbol, current in after.items()
    ]
    first = run()
    assert_same_rows(collect_tuples(first.read(update.SCORE_CHANGES_DATASET)), expected)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "overlong_lines")
        run()
    assert require_latest_release(spark, first.location).name == first.name
    second = run()
    for dataset in (
        upsert.HISTORY_TABLE,
        upsert.COMPANIES_TABLE,
        "financials",
        update.SCORE_CHANGES_DATASET,
        *REPORTS,
    ):
        assert second.folders(dataset) == first.folders(dataset)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """;SELECT 'a;''b', "c\\";" AS `d;` -- it's; so
        FROM t /* one; /* nested; */ it's */;; -- nothing
        ; SELECT /*+ COALESCE(1) */ 2"""
    assert [
        " ".join(statement.split()) for statement in sql_file.split_statements(script)
    ] == [
        """SELECT 'a;''b', "c\\";" AS `d;` FROM t""",
        "SELECT /*+ COALESCE(1) */ 2",
    ]


def test_sql_file_publishes_atomically_and_preserves_row_order(
    spark, awkward_dir, tmp_path
):
    def run(script):
        (tmp_path / "job.sql").write_text(script)
        return sql_file.run_sql_file(
            spark, f"{tmp_path}/job.sql", awkward_dir, f"{tmp_path}/out"
        )

    script = """CREATE VIEW facts AS SELECT * FROM financials;
        SELECT id FROM facts ORDER BY id DESC;
        SELECT 1 AS a, 2 AS A, NULL, '' AS `b. c`, make_interval(1) AS span, count(*) FROM facts"""
    run(script)
    release = run(script)
    ids = collect_tuples(
        run_sql(awkward_dir, f"FROM '{release.folders('statement_2')[0]}/*.parquet'")
    )
    assert len(ids) > 300 and ids == sorted(ids, reverse=True)
    assert collect_tuples(sql_file.read_results(release)[3]) == [
        (1, 2, None, "", "1 years", len(ids))
    ]
    with pytest.raises(SqlStatementError, match="statement 2 failed"):
        run("SELECT 1; SELECT 1 / (id - id) FROM financials")
    assert require_latest_release(spark, release.location).name == release.name
