"""Streaming queries over the provider's feed of statement cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    max_by,
    min_by,
    struct,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from finpanel.functions.parsing import to_number
from finpanel.schemas import KEYS
from finpanel.sources.cells import (
    CELL_ORDER,
    FIGURE_KEYS,
    dated_cells,
    get_latest_cells,
    filter_numeric_cells,
    filter_undated_cells,
)
from finpanel.sources.releases import DraftRelease
from finpanel.streaming.sink import KeyedTable, publish_batches

LATEST_FIGURES = KeyedTable("latest_figures", FIGURE_KEYS, "fiscal_year", CELL_ORDER)
OPEN_ALERTS = KeyedTable(
    "open_alerts",
    FIGURE_KEYS,
    "fiscal_year",
    live="100 * abs(latest_amount - first_amount) > abs(first_amount)",
)
SECTOR_REVENUE_DATASET = "sector_revenue"

WATCHED_METRICS = ("Total Revenue", "Net Income", "Stockholders Equity")

_PERIOD_REVENUE = KeyedTable("period_revenue", KEYS, "fiscal_year", CELL_ORDER)
_PARTITION_TOTALS_DATASET = "sector_revenue_by_part"


def start_latest_figures(
    cells: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each figure's latest cell into ``LATEST_FIGURES``.

    Late-arriving older cells never overwrite newer ones. Cells without a valid date go to the
    ``quarantine`` dataset.
    """

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        latest_df = get_latest_cells(dated_cells(batch_df), FIGURE_KEYS)
        LATEST_FIGURES.upsert(
            release, latest_df.withColumn("amount", to_number("amount"))
        )
        release.append("quarantine", filter_undated_cells(batch_df))

    return publish_batches(cells, location, write_batch, interval)


def start_restatement_alerts(
    cells: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``OPEN_ALERTS`` for restatements of ``WATCHED_METRICS``.

    An alert opens when a figure's latest amount differs from its first by more than 1%, and closes
    when it is back within that threshold.
    """
    sort_key = struct(*CELL_ORDER)
    figures = (
        filter_numeric_cells(cells.where(col("metric").isin(*WATCHED_METRICS)))
        .groupBy(*FIGURE_KEYS)
        .agg(
            min_by("amount", sort_key).alias("first_amount"),
            max_by("amount", sort_key).alias("latest_amount"),
            F.max("fetched_at").alias("latest_at"),
        )
    )

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        OPEN_ALERTS.upsert(release, batch_df)

    return publish_batches(figures, location, write_batch, interval)


def start_sector_revenue(
    cells: DataFrame, companies: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains revenue per sector and year in ``SECTOR_REVENUE_DATASET``.

    Restatements replace earlier figures. Subtotals are stored per partition and recomputed when a
    batch affects that partition. Adding and subtracting deltas instead would accumulate
    floating-point error that depends on batch boundaries.
    """
    revenues = filter_numeric_cells(
        cells.where("kind = 'income' AND metric = 'Total Revenue'")
    )

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        latest_df = get_latest_cells(batch_df, KEYS)
        updates_df = latest_df.join(companies.select("symbol", "sector"), "symbol")
        affected_partitions = _PERIOD_REVENUE.upsert(release, updates_df)
        partition_col = expr(_PERIOD_REVENUE.part_rule(release)).alias("part")
        totals_df = (
            release.read_parts(_PERIOD_REVENUE.name, affected_partitions)
            .groupBy(partition_col, "sector", year("fiscal_year").alias("year"))
            .agg(
                count_distinct("symbol").alias("companies"),
                F.sum("amount").alias("revenue"),
            )
        )
        if release.previous:
            totals_df = totals_df.union(
                release.previous.read(_PARTITION_TOTALS_DATASET).where(
                    ~col("part").isin(affected_partitions)
                )
            )
        release.write(_PARTITION_TOTALS_DATASET, totals_df.hint("rebalance"))
        agg_cols = F.sum("companies").alias("company_count"), F.sum("revenue").alias(
            "total_revenue"
        )
        partition_totals_df = release.read(_PARTITION_TOTALS_DATASET)
        release.write(
            SECTOR_REVENUE_DATASET,
            partition_totals_df.groupBy("sector", "year").agg(*agg_cols),
        )

    return publish_batches(revenues, location, write_batch, interval)
