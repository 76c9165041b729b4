"""Upsert jobs: merge a new collection into stored tables without losing existing data.

Run both with the same location to produce input for the analysis and dashboard jobs. Tables are
partitioned by symbol, and the history also by year. A merge reads only the partitions that the
incoming keys map to, and rewrites only those that changed.
"""

from pyspark.sql import DataFrame

from finpanel.functions.ordering import nulls_last
from finpanel.functions.parsing import blank_to_null, to_long
from finpanel.functions.rounding import round_to_four_places
from finpanel.functions.stored_types import as_stored
from finpanel.operators.periods import deduplicate_by_date
from finpanel.operators.reshape import first_row_per_key
from finpanel.operators.versions import upsert
from finpanel.panel.statements import (
    RawDatasets,
    aggregate_max_per_period,
    union_statements,
)
from finpanel.panel.tables import STORABLE_SYMBOL
from finpanel.schemas import ATTRIBUTES, COMPANY_TYPES, KEYS, MEASURES, TEXT_LIMITS
from finpanel.session import materialize_with_aggregate, scratch_tables
from finpanel.sources.releases import (
    DraftRelease,
    Release,
    publish,
    symbol_partition_sql,
)

HISTORY_TABLE = "financial_history"
COMPANIES_TABLE = "company_master"

_MERGE_KEYS = {HISTORY_TABLE: KEYS, COMPANIES_TABLE: ("symbol",)}


def upsert_financials(
    statements: RawDatasets, location: str, initial_df: DataFrame
) -> Release:
    """Run ``merge_financials`` and publish the result at ``location``."""
    with publish(initial_df.sparkSession, location) as release:
        merge_financials(release, statements, initial_df)
    return release


def upsert_companies(
    profiles: DataFrame, location: str, initial_df: DataFrame
) -> Release:
    """Run ``merge_companies`` and publish the result at ``location``."""
    with publish(initial_df.sparkSession, location) as release:
        merge_companies(release, profiles, initial_df)
    return release


def read_with_merge_actions(release: Release, table: str) -> DataFrame:
    """Read a table with each row's action from the last merge: inserted, updated or kept."""
    changes_df = release.read(f"{table}_changes")
    return (
        release.read(table)
        .join(changes_df, list(_MERGE_KEYS[table]), "left")
        .fillna({"action": "kept"})
    )


def merge_financials(
    release: DraftRelease, statements: RawDatasets, initial_df: DataFrame
) -> bool:
    """Merge raw statements into the history, seeded from ``initial_df``; return whether it changed.

    New periods are inserted and restated values updated. Missing or out-of-range values never
    overwrite stored ones, and the merge is idempotent.
    """
    cleaned_df = (
        union_statements(statements)
        .withColumns({measure: round_to_four_places(measure) for measure in MEASURES})
        .withColumns({measure: as_stored(measure) for measure in MEASURES})
    )
    periods = aggregate_max_per_period(cleaned_df).dropna(
        how="all", subset=list(MEASURES)
    )
    incoming_df = periods.where(STORABLE_SYMBOL)
    quarantine_df = periods.where(f"NOT {STORABLE_SYMBOL}")
    return _upsert_table(
        release,
        HISTORY_TABLE,
        deduplicate_by_date(initial_df, MEASURES),
        incoming_df,
        quarantine_df,
    )


def merge_companies(
    release: DraftRelease, profiles: DataFrame, initial_df: DataFrame
) -> bool:
    """Merge raw profiles into the dimension, seeded from ``initial_df``; return whether it changed.

    Blank, overlong and missing values never overwrite stored ones, so a failed fetch loses no data.
    """
    text_columns = [name for name in ATTRIBUTES if name in TEXT_LIMITS]
    missing_column_exprs = (
        f"string(NULL) AS {name}" for name in ATTRIBUTES if name not in profiles.columns
    )
    cleaned_df = (
        profiles.selectExpr("*", *missing_column_exprs)
        .where(STORABLE_SYMBOL)
        .withColumn("market_cap", to_long("string(market_cap)"))
        .withColumns({name: blank_to_null(name) for name in text_columns})
        .withColumns({name: as_stored(name) for name in text_columns})
    )
    incoming_df = first_row_per_key(
        cleaned_df, ["symbol"], nulls_last(ATTRIBUTES), ATTRIBUTES
    )
    quarantine_df = profiles.where(f"NOT {STORABLE_SYMBOL}")
    return _upsert_table(
        release,
        COMPANIES_TABLE,
        initial_df.select(*COMPANY_TYPES),
        incoming_df,
        quarantine_df,
    )


def _upsert_table(
    release: DraftRelease,
    table: str,
    initial_df: DataFrame,
    incoming_df: DataFrame,
    quarantine_df: DataFrame,
) -> bool:
    release.inherit()
    merge_keys = _MERGE_KEYS[table]
    is_initial_load = table not in release.datasets
    partition_sql = release.part_rule(
        table, symbol_partition_sql(release.spark, *merge_keys[1:])
    )
    with scratch_tables(release.spark) as materialize:
        incoming_df, incoming_partitions = materialize_with_aggregate(
            incoming_df, f"collect_set({partition_sql})", materialize
        )
        existing_df = (
            initial_df
            if is_initial_load
            else release.read_parts(table, incoming_partitions)
        )
        changed_partitions_sql = f"collect_set(IF({is_initial_load} OR action != 'kept', {partition_sql}, NULL))"
        merged_df, changed_partitions = materialize_with_aggregate(
            upsert(existing_df, incoming_df, merge_keys),
            changed_partitions_sql,
            materialize,
        )
        release.replace_parts(
            table, merged_df.drop("action"), partition_sql, changed_partitions
        )
        changes_df = merged_df.where("action != 'kept'").select(*merge_keys, "action")
        release.write_all(
            {f"{table}_changes": changes_df, f"{table}_quarantine": quarantine_df}
        )
    return is_initial_load or bool(changed_partitions)
