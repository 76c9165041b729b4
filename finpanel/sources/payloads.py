"""Parse and validate the provider's JSON responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from finpanel.functions.parsing import (
    is_json_object,
    number_sql,
    period_end_sql,
    to_json_object,
    to_number,
    to_period_end,
    to_long,
)
from finpanel.operators.reshape import with_columns_evaluated_once
from finpanel.schemas import PROFILE_KIND, STATEMENT_DATASETS

PAYLOAD_ORDER = ("fetched_at", "payload_id")

# Maps each string attribute to its JSON field in a profile and the default if that field is absent.
PROFILE_FIELDS = {
    "sector": ("sector", "Unknown"),
    "industry": ("industry", "Unknown"),
    "country": ("country", "Unknown"),
    "currency": ("financialCurrency", "USD"),
}


def filter_statement_payloads(payloads: DataFrame) -> DataFrame:
    """Return the income, balance and cash-flow payloads."""
    return payloads.where(col("kind").isin(*STATEMENT_DATASETS))


def filter_profile_payloads(payloads: DataFrame) -> DataFrame:
    """Return the company profile payloads."""
    return payloads.where(col("kind") == PROFILE_KIND)


def parse_and_validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse statements into ``body`` and record each payload's validation error in ``problem``.

    ``body`` maps metric to period label to value. ``problem`` is ``failed`` for a missing response,
    ``malformed`` if it is not a JSON object (of objects, for a statement), ``empty`` for a
    statement without entries, and null for a valid payload. The raw ``payload`` of a valid
    statement is set to null, since ``body`` replaces it.
    """
    body = to_json_object(
        f"IF(kind = '{PROFILE_KIND}', NULL, payload)",
        "map<string, map<string, string>>",
    )
    validation_error = (
        when(expr("payload IS NULL"), "failed")
        .when(
            col("kind") == PROFILE_KIND, when(~is_json_object("payload"), "malformed")
        )
        .when(
            expr("body IS NULL OR exists(map_values(body), m -> m IS NULL)"),
            "malformed",
        )
        .when(expr("forall(map_values(body), m -> size(m) = 0)"), "empty")
    )
    parsed_df = with_columns_evaluated_once(payloads, body=body).withColumn(
        "problem", validation_error
    )
    is_valid_statement = "body IS NOT NULL AND problem IS NULL"
    return parsed_df.withColumn(
        "payload", expr(f"IF({is_valid_statement}, NULL, payload)")
    )


def explode_statement_entries(
    parsed_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode valid statements into ``metric``, ``fiscal_year`` and ``amount`` rows.

    ``passthrough_cols`` are retained. Entries whose period label is not a valid date are dropped,
    and non-numeric values become null amounts.
    """
    entries = (
        parsed_df.where("problem IS NULL")
        .selectExpr(*passthrough_cols, "explode(body) AS (metric, periods)")
        .selectExpr(*passthrough_cols, "metric", "explode(periods) AS (label, value)")
    )
    valid_df = with_columns_evaluated_once(
        entries, fiscal_year=to_period_end("label")
    ).dropna(subset="fiscal_year")
    return valid_df.select(
        *passthrough_cols, "metric", "fiscal_year", to_number("value").alias("amount")
    )


def extract_deduplicated_entries(
    parsed_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Like ``explode_statement_entries``, but keep only the maximum amount per metric and date.

    Entries are deduplicated within each payload, so a task holds one payload's entries at a time.
    """
    entry_sql = f"""struct(m.key AS metric, {period_end_sql("p.key")} AS fiscal_year,
                       {number_sql("p.value")} AS amount)"""
    entries_sql = f"transform(map_entries(body), m -> transform(map_entries(m.value), p -> {entry_sql}))"
    sorted_entries = expr(f"sort_array(flatten({entries_sql}), false)")
    previous_entry = "get(_entries, i - 1)"
    is_duplicate = f"e.fiscal_year <=> {previous_entry}.fiscal_year AND e.metric <=> {previous_entry}.metric"
    deduplicated_sql = f"filter(_entries, (e, i) -> e.fiscal_year IS NOT NULL AND NOT ({is_duplicate}))"
    valid_df = with_columns_evaluated_once(
        parsed_df.where("problem IS NULL"), _entries=sorted_entries
    )
    return valid_df.selectExpr(*passthrough_cols, f"inline({deduplicated_sql})")


def get_rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the raw payloads that failed validation, with the error in ``reason``."""
    rejected_df = parsed_df.where("problem IS NOT NULL")
    return rejected_df.drop("body").withColumnRenamed("problem", "reason")


def extract_profile_attributes(
    payloads: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract the four string attributes and ``market_cap`` from well-formed profiles.

    ``passthrough_cols`` are retained. Attribute defaults apply only to absent JSON fields; null or
    non-string values yield null.
    """
    json_fields = [*(field for field, _ in PROFILE_FIELDS.values()), "marketCap"]
    body = to_json_object(
        "payload", f"struct<{', '.join(f'{field}: variant' for field in json_fields)}>"
    )
    attribute_cols = (
        expr(f"""CASE WHEN body.{field} IS NULL THEN '{default}'
                     WHEN schema_of_variant(body.{field}) = 'STRING' THEN string(body.{field})
                END AS {attribute}""")
        for attribute, (field, default) in PROFILE_FIELDS.items()
    )
    market_cap = to_long("string(body.marketCap)").alias("market_cap")
    profiles = with_columns_evaluated_once(payloads, body=body).where(
        "body IS NOT NULL"
    )
    return profiles.select(*passthrough_cols, *attribute_cols, market_cap)
