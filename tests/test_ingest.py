"""Test ingestion, merging and versioning with hand-computed cases. All payloads are synthetic."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql.functions import spark_partition_id

from finpanel.ingest import collection
from finpanel.operators.newest import TASK_BYTES_SETTING
from finpanel.operators.reshape import create_literal_df
from finpanel.panel.statements import merge_statements
from finpanel.restatements.changes import restatement_history
from finpanel.restatements.point_in_time import point_in_time_margins, quarter_ends
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import pin_as_table
from tests.support import get_physical_plan, settings, collect_tuples

YEAR_END = date(2023, 12, 31)


def make_payloads_df(spark, *responses):
    """Build one payload row per ``(symbol, kind, text)``, each a day later than the previous."""
    rows = [
        (day, symbol, kind, datetime(2026, 2, day), datetime(2026, 2, day), text)
        for day, (symbol, kind, text) in enumerate(responses, 1)
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["payloads"])


def make_universe_df(spark, symbols):
    return create_literal_df(
        spark, [(s, s.lower()) for s in symbols], TABLE_SCHEMAS["universe"]
    )


def make_string_df(spark, columns, *rows):
    schema = ", ".join(f"c{position} string" for position in range(len(columns)))
    return create_literal_df(spark, rows, schema).toDF(*columns)


def test_rejects_malformed_latest_payload_without_fallback(spark):
    valid_json = '{"Total Revenue":{"2023-12-31":" 12 ","2023-12-31T00:00":5,"TTM":99}}'
    payloads_df = make_payloads_df(
        spark,
        ("A", "income", valid_json),
        ("A", "income", valid_json[:-1]),
        ("B", "income", valid_json),
    )
    latest_df = collection.get_universe_payloads(
        make_universe_df(spark, "AB"), payloads_df
    )
    statements_df, rejected_df = collection.ingest_statements(latest_df)
    assert collect_tuples(statements_df) == [
        ("B", "income", YEAR_END, "Total Revenue", 12.0)
    ]
    assert collect_tuples(rejected_df) == [
        ("A", "income", 2, valid_json[:-1], "malformed")
    ]


def test_deduplicates_within_payload_without_aggregation(spark):
    json_with_duplicates = """{"M": {"2023-12-31": 9, "2022-12-31": "n/m", "2023-12-31 x": null, "TTM": 99},
                  "m": {"2023-12-31": -5, "2023-12-31T00:00": "junk", "2023-12-31": -2},
                  "none": {},
                  "M": {"2023-12-31T00:00": "10", "2022-12-31": null}}"""
    payloads_df = make_payloads_df(
        spark,
        ("A", "income", json_with_duplicates),
        ("B", "income", '{"M": {"2023-12-31": 1}}'),
    )
    statements_df, _ = collection.ingest_statements(payloads_df)
    assert sorted(collect_tuples(statements_df)) == [
        ("A", "income", date(2022, 12, 31), "M", None),
        ("A", "income", YEAR_END, "M", 10.0),
        ("A", "income", YEAR_END, "m", -2.0),
        ("B", "income", YEAR_END, "M", 1.0),
    ]
    assert "Aggregate" not in get_physical_plan(statements_df)


def test_partition_size_stays_bounded_as_payload_count_grows(spark):
    def get_max_partition_rows(num_companies):
        payloads_df = spark.range(2 * num_companies).selectExpr(
            "id AS payload_id",
            "lpad(string(id DIV 2), 5, '0') AS symbol",
            "'income' AS kind",
            "timestamp_ntz '2026-02-01' AS fetched_at",
            "'{}' AS payload",
        )
        with settings(
            spark, {TASK_BYTES_SETTING: "20000", "spark.sql.shuffle.partitions": "2"}
        ):
            latest_df = collection.get_latest_payloads(pin_as_table(payloads_df))
            rows = collect_tuples(latest_df.select("payload_id", spark_partition_id()))
        assert sorted(payload_id for payload_id, _ in rows) == list(
            range(1, 2 * num_companies, 2)
        )
        return max(Counter(partition_id for _, partition_id in rows).values())

    assert get_max_partition_rows(10_000) < 2 * get_max_partition_rows(1000)


def test_defaults_apply_only_to_missing_profile_fields(spark):
    payloads_df = make_payloads_df(
        spark,
        ("A", "info", "{}"),
        (
            "B",
            "info",
            '{"sector":null,"industry":7,"country":"\\u00d8","marketCap":12.0}',
        ),
        ("C", "info", "[]"),
    )
    latest_df = collection.get_latest_payloads(payloads_df)
    assert sorted(
        collect_tuples(
            collection.ingest_profiles(make_universe_df(spark, "ABCD"), latest_df)
        )
    ) == [
        ("A", "a", "Unknown", "Unknown", "Unknown", None, "USD"),
        ("B", "b", None, None, "Ø", 12, "USD"),
        ("C", "c", None, None, None, None, None),
        ("D", "d", None, None, None, None, None),
    ]


def test_merge_accepts_custom_header_mapping_and_returns_rejected_rows(spark):
    join_keys = ["symbol", "fiscal_year"]
    raw_dfs = {
        "sales": make_string_df(
            spark,
            [*join_keys, "Turnover"],
            *[("A", "2023-12-31", "1")] * 2,
            ("", "2023-12-31", "9"),
        ),
        "stock": make_string_df(
            spark,
            [*join_keys, "Goods"],
            ("A", "2023-12-31 00:00", "n/m"),
            ("A", "2023-12-30", "3"),
        ),
    }
    headers = {
        "sales": {"Turnover": "revenue", "Absent": "other"},
        "stock": {"Goods": "goods"},
    }
    merged_df, rejected_df = merge_statements(raw_dfs, headers)
    assert merged_df.columns == [*join_keys, "revenue", "other", "goods"]
    assert collect_tuples(merged_df.orderBy("fiscal_year")) == [
        ("A", date(2023, 12, 30), None, None, 3.0),
        *[("A", YEAR_END, 1.0, None, None)] * 2,
    ]
    assert collect_tuples(rejected_df.select("dataset", "revenue", "reason")) == [
        ("sales", "9", "no_symbol")
    ]


def make_cells_df(spark, *observations):
    rows = [
        (cell_id, "A", "income", metric, "2023-12-31", amount, datetime(2024, month, 1))
        for cell_id, month, metric, amount in observations
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["statement_cells"])


def test_reverting_to_earlier_amount_creates_new_version(spark):
    amounts = [(1, "1000"), (2, "1e3"), (2, "1e3"), (3, "n/m"), (4, "900"), (5, "1000")]
    cells_df = make_cells_df(
        spark, *((n, n, "EBITDA", amount) for n, amount in amounts)
    )
    versions_df = restatement_history(cells_df).selectExpr(
        "version", "amount", "month(valid_from)", "month(valid_to)", "cell_count"
    )
    expected = [(1, 1000, 1, 4, 2), (2, 900, 4, 5, 1), (3, 1000, 5, None, 1)]
    assert sorted(collect_tuples(versions_df)) == expected


def test_point_in_time_margins_ignore_later_restatements(spark):
    cells_df = make_cells_df(
        spark,
        (1, 2, "Total Revenue", "100"),
        (2, 5, "Net Income", "10"),
        (3, 8, "Net Income", "5"),
    )
    margins_df = point_in_time_margins(
        cells_df, quarter_ends(date(2024, 1, 1), date(2024, 9, 30))
    )
    assert sorted(collect_tuples(margins_df.select("as_of", "net_margin"))) == [
        (date(2024, 6, 30), 0.1),
        (date(2024, 9, 30), 0.05),
    ]
