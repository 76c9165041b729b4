"""Collect job: convert landed payloads into the four raw CSV datasets."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finpanel.ingest.collection import get_universe_payloads, ingest_profiles
from finpanel.operators.reshape import union_with_label, pivot_wider
from finpanel.schemas import KEYS, PROFILE_DATASET, RAW_DATASETS, STATEMENT_DATASETS
from finpanel.session import pin
from finpanel.sources.payloads import (
    parse_and_validate_payloads,
    explode_statement_entries,
    get_rejected_payloads,
)
from finpanel.sources.releases import Release, publish
from finpanel.sources.tables import read_table

log = logging.getLogger(__name__)


def run_collect(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tags: Mapping[str, object] | None = None,
) -> Release:
    """Publish the raw statements and profiles for ``universe`` from the latest ``payloads``.

    Statements are pivoted to one column per metric found. Invalid payloads are logged and written
    to the ``rejected_payloads`` dataset; they never fail the run.
    """
    universe = read_table(spark, data_dir, "universe")
    latest_payloads = get_universe_payloads(
        universe, read_table(spark, data_dir, "payloads")
    )
    parsed_payloads = pin(parse_and_validate_payloads(latest_payloads))
    entries = explode_statement_entries(parsed_payloads, ["symbol", "kind"])
    datasets = {
        STATEMENT_DATASETS[kind]: pivot_wider(
            entries.where(col("kind") == kind), KEYS, "metric", "amount", metrics
        )
        for kind, metrics in _collect_metrics_by_kind(entries).items()
    }
    datasets[PROFILE_DATASET] = ingest_profiles(universe, parsed_payloads)
    datasets["rejected_payloads"] = get_rejected_payloads(parsed_payloads)
    with publish(spark, output, tags) as release:
        release.write_all(datasets, csv=RAW_DATASETS)
    for reason, count in (
        release.read("rejected_payloads").groupBy("reason").count().collect()
    ):
        log.warning("skipped %d %s payloads", count, reason)
    return release


def describe_raw_datasets(release: Release) -> DataFrame:
    """Count the rows, companies, columns and non-null values in each raw CSV dataset."""

    def describe_dataset(dataset: str) -> DataFrame:
        df = release.read(dataset)
        columns = [f"_{position}" for position in range(len(df.columns))]
        value_columns = columns[1 if dataset == PROFILE_DATASET else len(KEYS) :]
        return df.toDF(*columns).selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT coalesce(_0, '')) AS company_count",
            f"{len(columns)} AS column_count",
            f"coalesce(sum(size(array_compact(array({', '.join(value_columns)})))), 0) AS value_count",
        )

    return union_with_label(
        {dataset: describe_dataset(dataset) for dataset in RAW_DATASETS}, "dataset"
    )


def _collect_metrics_by_kind(entries: DataFrame) -> dict[str, list[str]]:
    metric_rows = entries.select("kind", "metric").distinct().collect()
    return {
        kind: sorted(row.metric for row in metric_rows if row.kind == kind)
        for kind in STATEMENT_DATASETS
    }
