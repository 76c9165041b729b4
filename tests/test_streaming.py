"""Tests that streams match their reference SQL regardless of batching, arrival order or restarts."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from finpanel import definitions
from finpanel.operators.newest import TASK_BYTES_SETTING
from finpanel.sources.releases import require_latest_release
from finpanel.sources.tables import read_table, stream_table
from finpanel.streaming import figures, payloads, sink
from tests import made_up_tables
from tests.support import assert_same_rows, run_sql, settings, collect_tuples


def dataset(name):
    """Return a reader that loads a dataset directly from Parquet, as an external tool would."""
    return lambda release: release.spark.read.parquet(*release.folders(name))


STREAMS = {
    "stream_collect_statements": (
        payloads.start_collect_statements,
        dataset(payloads.STATEMENT_ROWS_DATASET),
        "payloads",
    ),
    "stream_fetch_health": (
        payloads.start_fetch_health,
        dataset(payloads.FETCH_HEALTH_DATASET),
        "payloads",
    ),
    "stream_statement_sets": (
        payloads.start_statement_sets,
        dataset(payloads.STATEMENT_SETS.name),
        "payloads",
    ),
    "stream_latest_figures": (
        figures.start_latest_figures,
        dataset(figures.LATEST_FIGURES.name),
        "statement_cells",
    ),
    "stream_restatement_alerts": (
        figures.start_restatement_alerts,
        dataset(figures.OPEN_ALERTS.name),
        "statement_cells",
    ),
    "stream_sector_revenue": (
        figures.start_sector_revenue,
        dataset(figures.SECTOR_REVENUE_DATASET),
        "statement_cells",
        "company_master",
    ),
}

EXPECTED_QUARANTINE_SQL = {
    "stream_collect_statements": f"""
        SELECT payload_id FROM ({definitions.sql("checked_payloads")})
        WHERE problem IS NOT NULL AND kind IN ('income', 'balance', 'cashflow')""",
    "stream_latest_figures": f"""
        SELECT cell_id FROM statement_cells
        ANTI JOIN ({definitions.sql("dated_cells")}) USING (cell_id)""",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir):
    """Simulate a crash between publishing a batch and committing it to the checkpoint."""
    commits_dir = output_dir / "_progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("finpanel.sources.releases.FOLDERS_PER_MERGE", 2)
    start_query, read_output, source_table, *static_tables = STREAMS[name]
    tables = made_up_tables.awkward()
    rows = tables[source_table]
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    data_dir = made_up_tables.write_tables(
        input_dir, {**tables, source_table: rows[0::4]}, files=1
    )

    def process_available_data():
        stream_df = stream_table(spark, data_dir, source_table, files_per_batch=1)
        static_dfs = [read_table(spark, data_dir, table) for table in static_tables]
        start_query(stream_df, *static_dfs, str(output_dir)).awaitTermination()
        return require_latest_release(spark, str(output_dir))

    process_available_data()
    delete_last_commit(output_dir)
    for part in (1, 2, 3):
        made_up_tables.write_part_file(input_dir, source_table, rows[part::4], part)
    release = process_available_data()

    assert release.tags[sink.BATCH_ID] == 3
    assert_same_rows(
        collect_tuples(read_output(release)),
        collect_tuples(run_sql(data_dir, definitions.sql(name))),
    )
    if name in EXPECTED_QUARANTINE_SQL:
        expected = run_sql(data_dir, EXPECTED_QUARANTINE_SQL[name])
        quarantined_df = release.read("quarantine").select(expected.column_names)
        assert_same_rows(collect_tuples(quarantined_df), collect_tuples(expected))


def test_alert_opens_and_closes_and_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    template = made_up_tables.awkward()["statement_cells"][0]
    base_cell = template | {"metric": "Net Income", "fiscal_year": "2023-12-31"}
    output_dir = str(tmp_path / "out")

    def ingest_and_get_open_alerts(cell_id, amount):
        cell = base_cell | {"cell_id": cell_id, "amount": amount}
        made_up_tables.write_part_file(tmp_path, "statement_cells", [cell], cell_id)
        stream_df = stream_table(spark, str(tmp_path), "statement_cells")
        figures.start_restatement_alerts(stream_df, output_dir).awaitTermination()
        alerts_df = require_latest_release(spark, output_dir).read(
            figures.OPEN_ALERTS.name
        )
        return collect_tuples(alerts_df.select("first_amount", "latest_amount"))

    assert ingest_and_get_open_alerts(1, "1000") == []
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("finpanel.sources.files.Folder.write_text", None)
        ingest_and_get_open_alerts(2, "1011")
    assert ingest_and_get_open_alerts(2, "1011") == [(1000.0, 1011.0)]
    assert ingest_and_get_open_alerts(3, "1010") == []


def test_restatement_rewrites_only_affected_partition(spark, tmp_path):
    cells = made_up_tables.awkward()["statement_cells"]
    base_cell = cells[0] | {
        "fiscal_year": "2023-12-31",
        "fetched_at": datetime(2030, 1, 1),
    }

    def ingest_and_get_output_dirs(part, rows):
        made_up_tables.write_part_file(tmp_path, "statement_cells", rows, part)
        stream_df = stream_table(spark, str(tmp_path), "statement_cells")
        figures.start_latest_figures(
            stream_df, str(tmp_path / "out")
        ).awaitTermination()
        return set(
            require_latest_release(spark, str(tmp_path / "out")).folders(
                "latest_figures"
            )
        )

    dirs_before = ingest_and_get_output_dirs(
        0, [*cells, base_cell | {"cell_id": 9000, "amount": "100"}]
    )
    dirs_after = ingest_and_get_output_dirs(
        1, [base_cell | {"cell_id": 9001, "amount": "200"}]
    )
    assert (
        len(dirs_after) == len(dirs_before) > 20 and len(dirs_after - dirs_before) == 1
    )
    restated_df = spark.read.parquet(*dirs_after).where("cell_id >= 9000")
    assert collect_tuples(restated_df.select("amount")) == [(200.0,)]


def test_partition_size_stays_bounded_as_batch_size_grows(spark, tmp_path, monkeypatch):
    max_partition_sizes = []
    original_upsert = sink.KeyedTable.upsert

    def upsert_spy(table, release, changes):
        max_partition_sizes.append(
            max(Counter(collect_tuples(changes.select(spark_partition_id()))).values())
        )
        return original_upsert(table, release, changes)

    monkeypatch.setattr(sink.KeyedTable, "upsert", upsert_spy)
    # Synthetic cells: each key appears twice, and one company has a third of the keys.
    for start_id, key_count in [(0, 1000), (100_000, 10_000)]:
        key_expr = f"id % {key_count}"
        cells_df = spark.range(start_id, start_id + 2 * key_count).selectExpr(
            "id AS cell_id",
            f"IF({key_expr} % 3 = 0, 'busy', string({key_expr} DIV 5)) AS symbol",
            "'income' AS kind",
            f"string({key_expr}) AS metric",
            "'2023-12-31' AS fiscal_year",
            "string(id) AS amount",
            "timestamp_ntz '2026-02-01' AS fetched_at",
        )
        cells_df.write.mode("append").parquet(str(tmp_path / "statement_cells.parquet"))
        with settings(spark, {TASK_BYTES_SETTING: "40000"}):
            stream_df = stream_table(spark, str(tmp_path), "statement_cells")
            figures.start_latest_figures(
                stream_df, str(tmp_path / "out")
            ).awaitTermination()

    latest_df = figures.LATEST_FIGURES.read(
        require_latest_release(spark, str(tmp_path / "out"))
    )
    expected = [(cell_id, float(cell_id)) for cell_id in range(110_000, 120_000)]
    assert sorted(collect_tuples(latest_df.select("cell_id", "amount"))) == expected
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]
