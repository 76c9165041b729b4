"""Streaming queries over the provider's incoming payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date
from pyspark.sql.streaming import StreamingQuery

from finpanel.functions.parsing import is_json_object
from finpanel.operators.reshape import union_by_name
from finpanel.schemas import STATEMENT_DATASETS
from finpanel.sources.payloads import (
    parse_and_validate_payloads,
    extract_deduplicated_entries,
    filter_statement_payloads,
    get_rejected_payloads,
)
from finpanel.sources.releases import DraftRelease
from finpanel.streaming.sink import (
    KeyedTable,
    ProcessedIdStore,
    cached,
    publish_batches,
)

STATEMENT_ROWS_DATASET = "statement_rows"
FETCH_HEALTH_DATASET = "fetch_health"
STATEMENT_SETS = KeyedTable("statement_sets", ("symbol", "fetch_day"), "fetch_day")

LATE_AFTER_SECONDS = 3600

_PROCESSED_PAYLOAD_IDS = ProcessedIdStore("seen_payloads", "payload_id")


def start_collect_statements(
    payloads: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends statement metric rows to ``STATEMENT_ROWS_DATASET``.

    Each payload is processed exactly once. Invalid payloads go to the ``quarantine`` dataset.
    """

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        with cached(
            parse_and_validate_payloads(
                _PROCESSED_PAYLOAD_IDS.unseen(release, batch_df)
            )
        ) as parsed_df:
            passthrough_cols = ["payload_id", "symbol", "kind", "fetched_at"]
            release.append(
                STATEMENT_ROWS_DATASET,
                extract_deduplicated_entries(parsed_df, passthrough_cols),
            )
            release.append("quarantine", get_rejected_payloads(parsed_df))
            _PROCESSED_PAYLOAD_IDS.record(release, parsed_df)

    return publish_batches(
        filter_statement_payloads(payloads), location, write_batch, interval
    )


def start_fetch_health(
    payloads: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``FETCH_HEALTH_DATASET``.

    The dataset contains total, failed and late payload counts per fetch day and kind.
    """
    outcomes = payloads.select(
        "payload_id",
        to_date("fetched_at").alias("fetch_day"),
        "kind",
        (~is_json_object("payload")).alias("failed"),
        expr(f"landed_at > fetched_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS").alias(
            "late"
        ),
    )
    counter_conditions = {
        "payload_count": "true",
        "failed_count": "failed",
        "late_count": "late",
    }

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        with cached(_PROCESSED_PAYLOAD_IDS.unseen(release, batch_df)) as unprocessed_df:
            increments = (
                f"bigint({flag}) AS {name}" for name, flag in counter_conditions.items()
            )
            previous_totals = (
                [release.previous.read(FETCH_HEALTH_DATASET)]
                if release.previous
                else []
            )
            totals_df = (
                union_by_name(
                    [
                        unprocessed_df.selectExpr("fetch_day", "kind", *increments),
                        *previous_totals,
                    ]
                )
                .groupBy("fetch_day", "kind")
                .agg(*(F.sum(name).alias(name) for name in counter_conditions))
                .withColumn("failure_share", expr("failed_count / payload_count"))
            )
            release.write(FETCH_HEALTH_DATASET, totals_df)
            _PROCESSED_PAYLOAD_IDS.record(release, unprocessed_df)

    return publish_batches(outcomes, location, write_batch, interval)


def start_statement_sets(
    payloads: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts complete statement sets into ``STATEMENT_SETS``.

    A set is complete when all three of a company's statements were fetched on the same day. The
    streaming aggregation stores one small state row per company and day, whereas a three-way
    stream-stream join would retain every payload and fan out on refetches.
    """
    latest_id_cols = (
        expr(
            f"max_by(payload_id, struct(fetched_at, payload_id)) FILTER (WHERE kind = '{kind}')"
        ).alias(f"{kind}_id")
        for kind in STATEMENT_DATASETS
    )
    first_arrival_exprs = (
        f"min(landed_at) FILTER (WHERE kind = '{kind}')" for kind in STATEMENT_DATASETS
    )
    statement_sets = (
        parse_and_validate_payloads(filter_statement_payloads(payloads))
        .where("problem IS NULL")
        .groupBy("symbol", to_date("fetched_at").alias("fetch_day"))
        .agg(
            *latest_id_cols,
            expr(f"greatest({', '.join(first_arrival_exprs)}) AS complete_at"),
        )
    )

    def write_batch(batch_df: DataFrame, release: DraftRelease) -> None:
        STATEMENT_SETS.upsert(release, batch_df.dropna())

    return publish_batches(statement_sets, location, write_batch, interval)
