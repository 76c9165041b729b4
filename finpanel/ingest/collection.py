"""Ingest statements and profiles from the latest payloads of the companies in the universe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from finpanel.operators.newest import get_latest_records
from finpanel.schemas import HEADERS, PROFILE_KIND, PROFILE_TYPES, STATEMENT_DATASETS
from finpanel.sources.payloads import (
    PAYLOAD_ORDER,
    parse_and_validate_payloads,
    extract_profile_attributes,
    filter_profile_payloads,
    explode_statement_entries,
    extract_deduplicated_entries,
    filter_statement_payloads,
    get_rejected_payloads,
)

_FETCH_KEYS = ["symbol", "kind"]


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest payload for each symbol and kind, whether or not it is valid."""
    return get_latest_records(
        payloads, _FETCH_KEYS, PAYLOAD_ORDER, ["payload_id", "payload"]
    )


def get_universe_payloads(universe: DataFrame, payloads: DataFrame) -> DataFrame:
    """Filter the result of ``get_latest_payloads`` to the companies in ``universe``."""
    return get_latest_payloads(payloads).join(
        _wanted(universe), _FETCH_KEYS, "left_semi"
    )


def ingest_statements(latest_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``get_universe_payloads`` output into dated metric rows and rejected statements."""
    parsed = parse_and_validate_payloads(filter_statement_payloads(latest_payloads))
    entries = extract_deduplicated_entries(parsed, ["symbol", "kind"])
    metric_rows = entries.select("symbol", "kind", "fiscal_year", "metric", "amount")
    return metric_rows, get_rejected_payloads(parsed)


def ingest_profiles(universe: DataFrame, latest_payloads: DataFrame) -> DataFrame:
    """Return one profile per company in ``universe``; failed fetches have only symbol and name."""
    attributes = extract_profile_attributes(
        filter_profile_payloads(latest_payloads), ["symbol"]
    )
    return universe.join(attributes, "symbol", "left").select(*PROFILE_TYPES)


def find_fetch_failures(universe: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each symbol and kind that needs a retry, with the failure reason and attempt count."""
    attempts = payloads.groupBy(_FETCH_KEYS).agg(
        expr("count(DISTINCT payload_id) AS attempts")
    )
    return (
        _wanted(universe)
        .join(
            parse_and_validate_payloads(get_latest_payloads(payloads)),
            _FETCH_KEYS,
            "left",
        )
        .withColumn("reason", expr("IF(payload_id IS NULL, 'missing', problem)"))
        .where("reason IS NOT NULL")
        .join(attempts, _FETCH_KEYS, "left")
        .selectExpr(
            *_FETCH_KEYS, "reason", "payload_id", "coalesce(attempts, 0) AS attempts"
        )
    )


def measure_name() -> Column:
    """Map the ``kind`` and ``metric`` columns to a measure name; null for an unmapped metric."""
    cases = " ".join(
        f"WHEN metric = '{header}' AND kind = '{kind}' THEN '{measure}'"
        for kind, dataset in STATEMENT_DATASETS.items()
        for header, measure in HEADERS[dataset].items()
    )
    return expr(f"CASE {cases} END")


def metric_catalog(payloads: DataFrame) -> DataFrame:
    """Summarize the mapping, entry counts and coverage of every metric in the valid payloads."""
    parsed = parse_and_validate_payloads(
        filter_statement_payloads(payloads).dropDuplicates(["payload_id"])
    )
    return (
        explode_statement_entries(parsed, ["symbol", "kind"])
        .groupBy("kind", "metric", measure_name().alias("measure"))
        .agg(
            count("*").alias("entry_count"),
            count("amount").alias("number_count"),
            count_distinct("symbol").alias("company_count"),
            F.min("fiscal_year").alias("first_period"),
            F.max("fiscal_year").alias("last_period"),
        )
    )


def _wanted(universe: DataFrame) -> DataFrame:
    """Return one row per expected fetch. Joining on both keys reuses the payloads' shuffle."""
    kinds = explode(lit([*STATEMENT_DATASETS, PROFILE_KIND]))
    return universe.select("symbol", kinds.alias("kind"))
