"""Tests for releases, CSV datasets, file ingestion and the shared directory."""

from collections import Counter
from types import SimpleNamespace

import pytest

from finpanel.ingest.files import (
    absent_columns,
    read_profile_files,
    read_statement_files,
    rejected_lines,
)
from finpanel.operators.reshape import create_literal_df
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import scratch_tables, get_shared_dir
from finpanel.sources.deliveries import Deliveries
from finpanel.sources.files import Folder
from finpanel.sources.headed_csv import read_csv, write_csv
from finpanel.sources.releases import (
    require_latest_release,
    find_latest_release,
    publish,
)
from finpanel.sources.tables import read_table
from tests.support import settings, collect_tuples


def test_release_replaces_previous_release_only_on_commit(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert find_latest_release(spark, output_dir) is None
    with pytest.raises(FileNotFoundError):
        require_latest_release(spark, output_dir)
    with publish(spark, output_dir, {"note": "first"}) as first_release:
        first_release.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), publish(
        spark, output_dir
    ) as aborted_release:
        aborted_release.write("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert require_latest_release(spark, output_dir).tags == {"note": "first"}
    with publish(spark, output_dir) as second_release:
        second_release.write("numbers", spark.range(3))
        assert require_latest_release(spark, output_dir).read("numbers").count() == 1
    assert require_latest_release(spark, output_dir).read("numbers").count() == 3
    assert first_release.read("numbers").count() == 1


def test_manifest_stays_compact_and_readers_avoid_directory_listing(
    spark, tmp_path, monkeypatch
):
    for number in range(50):
        with publish(spark, str(tmp_path)) as release:
            release.append("numbers", spark.range(number, number + 1, numPartitions=1))
        monkeypatch.setattr(Folder, "names", None)
        assert len(release.folders("numbers")) <= 12
    numbers_df = require_latest_release(spark, str(tmp_path)).read("numbers")
    assert sorted(collect_tuples(numbers_df)) == [(number,) for number in range(50)]


def test_scratch_tables_are_cleaned_up_on_error(spark):
    shared_dir = Folder(spark, get_shared_dir(spark))
    with pytest.raises(KeyboardInterrupt), scratch_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert any(name.startswith("scratch-") for name in shared_dir.names())
        raise KeyboardInterrupt
    assert not any(name.startswith("scratch-") for name in shared_dir.names())


@pytest.mark.parametrize(
    "header", [["symbol", 'Misc. "A", (Ø)'], ["EBITDA", "ebitda"], ["a\nb", ""]]
)
def test_csv_round_trip_preserves_special_characters_and_headers(
    spark, tmp_path, header
):
    texts = [
        "NA",
        " pad ",
        'say "hi", \\',
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "\U0001f3ed",
        None,
    ]
    rows = [(text, str(index)) for index, text in enumerate(texts)]
    write_csv(
        create_literal_df(spark, rows, "a string, b string").toDF(*header),
        str(tmp_path / "csv"),
    )
    actual_df, _ = read_csv(spark, str(tmp_path / "csv"), multi_line=True)
    assert actual_df.columns == header
    assert Counter(collect_tuples(actual_df)) == Counter(rows)


def test_read_csv_fails_on_mismatched_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path))[0].collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_rejects_extra_fields_and_allows_missing_fields(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text(
        'symbol,x,y\nA,1,250,000,10\nB,"1,2"\nC,3,4\nD,5,6,\n'
    )
    valid_df, rejected_df = read_csv(
        spark, str(tmp_path / "a.csv"), multi_line=multi_line
    )
    assert (
        collect_tuples(valid_df.select("x")) == [("1,2",), ("3",)]
        and valid_df.count() == 2
    )
    assert collect_tuples(rejected_df) == [("A,1,250,000,10",), ("D,5,6,",)]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,m\n" + "".join(f"{n},x\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df, _ = read_csv(spark, str(tmp_path / "a.csv"))
        counts_df = (
            df.selectExpr("n", "spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [size for _, size in collect_tuples(counts_df)]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 1000


@pytest.mark.parametrize(
    "read", [read_statement_files, read_profile_files, rejected_lines, absent_columns]
)
def test_directory_and_large_file_reads_match_table_reads(
    spark, awkward_dir, tmp_path, read
):
    repeated_header_file = (
        99,
        "company_info",
        "99.csv",
        "symbol,name\nA,a\nsymbol,name\nsymbol,name\n",
    )
    files_df = create_literal_df(
        spark, [repeated_header_file], TABLE_SCHEMAS["csv_files"]
    )
    files_df = files_df.union(read_table(spark, awkward_dir, "csv_files"))
    for file_id, dataset, _, text in collect_tuples(files_df):
        (tmp_path / f"batch {file_id}").mkdir()
        (tmp_path / f"batch {file_id}" / f"{dataset}.csv").write_bytes(
            (text or "").encode()
        )

    def collect_row_counts(deliveries):
        # A directory source can detect an unknown dataset but cannot recover its name.
        return Counter(
            collect_tuples(
                read(deliveries).drop("file_id", "file_name").replace("other", None)
            )
        )

    expected = collect_row_counts(Deliveries.from_table(files_df))
    assert expected
    assert (
        collect_row_counts(Deliveries.from_table(files_df, large_bytes=500)) == expected
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        assert (
            collect_row_counts(Deliveries.from_folder(spark, str(tmp_path))) == expected
        )


def test_rejected_lines_include_file_name_and_reason(spark):
    lines = ["1,2023-12-31,NA", "2,TTM,A", "3,2023-12-31", "4,2023-12-31,A,"]
    file = (
        7,
        "income_statements",
        "a.csv",
        "\r\nEBITDA,fiscal_year,symbol\r\n" + "\n".join(lines),
    )
    files_df = create_literal_df(spark, [file], TABLE_SCHEMAS["csv_files"])
    deliveries = Deliveries.from_table(files_df)
    valid_df = read_statement_files(deliveries)
    rejected_df = rejected_lines(deliveries)
    assert collect_tuples(valid_df.select("symbol", "ebitda", "revenue")) == [
        ("NA", 1.0, None)
    ]
    assert sorted(
        collect_tuples(rejected_df.select("file_name", "line", "reason"))
    ) == [
        ("a.csv", "2,TTM,A", "unreadable_date"),
        ("a.csv", "3,2023-12-31", "no_symbol"),
        ("a.csv", "4,2023-12-31,A,", "too_many_fields"),
    ]


def test_shared_dir_must_be_configured_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert get_shared_dir(configured_session) == "/shared"
