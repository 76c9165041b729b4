"""Track financial restatements and company profile changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from finpanel.functions.rounding import safe_ratio
from finpanel.operators.periods import deduplicate_by_date
from finpanel.operators.skew import find_hot_keys, estimate_key_counts
from finpanel.operators.versions import build_version_history
from finpanel.panel.statements import (
    RawDatasets,
    aggregate_max_per_period,
    union_statements,
)
from finpanel.schemas import KEYS, MEASURES
from finpanel.session import pin
from finpanel.sources.cells import CELL_ORDER, FIGURE_KEYS, filter_numeric_cells
from finpanel.sources.payloads import (
    PAYLOAD_ORDER,
    PROFILE_FIELDS,
    extract_profile_attributes,
    filter_profile_payloads,
)


def restatement_diff(history: DataFrame, statements: RawDatasets) -> DataFrame:
    """List measures present in both the history and the new statements whose values differ."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        casts_sql = ", ".join(f"double({measure})" for measure in MEASURES)
        return df.selectExpr(*KEYS, f"array({casts_sql}) AS {alias}")

    stored_df = pack_measures(deduplicate_by_date(history, MEASURES), "stored_value")
    new_df = pack_measures(
        aggregate_max_per_period(union_statements(statements)), "new_value"
    )
    return (
        stored_df.join(new_df, list(KEYS))
        .withColumn("measure", lit(list(MEASURES)))
        .selectExpr(*KEYS, "inline(arrays_zip(measure, stored_value, new_value))")
        .where("stored_value != new_value")
        .withColumn(
            "relative_change",
            safe_ratio("new_value - stored_value", "abs(stored_value)"),
        )
    )


def restatement_history(cells: DataFrame) -> DataFrame:
    """Build each reported value's history, with when and how often each version was polled."""
    # Estimate skew without the period column so that this pass needs no parsing.
    hot_keys = find_hot_keys(estimate_key_counts(cells, ["symbol", "metric"]))
    versions = build_version_history(
        filter_numeric_cells(cells), FIGURE_KEYS, ["amount"], CELL_ORDER, hot_keys
    )
    return versions.withColumnRenamed("observation_count", "cell_count")


def profile_history(payloads: DataFrame) -> DataFrame:
    """Version each company's sector, industry, country and currency from its profile payloads."""
    profiles = extract_profile_attributes(
        filter_profile_payloads(payloads), ["symbol", *PAYLOAD_ORDER]
    )
    # Materialize the parsed attributes: they are reused and much smaller than the payloads.
    parsed = pin(profiles.drop("market_cap"))
    hot_keys = find_hot_keys(estimate_key_counts(parsed, ["symbol"]))
    versions = build_version_history(
        parsed, ["symbol"], [*PROFILE_FIELDS], PAYLOAD_ORDER, hot_keys
    )
    return versions.drop("observation_count")
