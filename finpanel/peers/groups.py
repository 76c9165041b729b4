"""Group symbols that belong to the same business, and find similar companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from finpanel.functions.rounding import to_billions, widen_to_decimal_sql
from finpanel.models.features import (
    PROFILE_KPIS,
    build_company_profiles,
    fit_scaling,
    standardize,
)
from finpanel.operators.components import connected_components, link_by_shared_key
from finpanel.operators.joins import lookup_join
from finpanel.operators.neighbours import nearest_neighbours
from finpanel.operators.periods import filter_valid_periods

_FINGERPRINT_COLUMNS = ["fiscal_year", "revenue", "net_income", "total_assets"]


def same_business_groups(history: DataFrame) -> DataFrame:
    """Group share classes and relistings by transitively linking symbols with identical periods."""
    eligible_periods = history.dropna(subset=["symbol", *_FINGERPRINT_COLUMNS]).where(
        "revenue > 0"
    )
    components = connected_components(
        link_by_shared_key(eligible_periods, "symbol", _FINGERPRINT_COLUMNS)
    )
    group_sizes = components.groupBy(col("parent").alias("group_symbol")).agg(
        count("*").alias("others")
    )
    symbol_groups = (
        history.select("symbol")
        .dropna()
        .distinct()
        .join(components.withColumnRenamed("node", "symbol"), "symbol", "left")
        .selectExpr("symbol", "coalesce(parent, symbol) AS group_symbol")
    )
    return lookup_join(symbol_groups, group_sizes, ["group_symbol"], "left").selectExpr(
        "symbol", "group_symbol", "coalesce(others, 0) + 1 AS group_size"
    )


def business_revenue_by_year(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Sum revenue per year, deduplicating businesses that report under multiple symbols.

    Keeps one row per business and year, preferring non-null revenue, then the latest period, then
    the last row loaded. ``excluded_revenue_b`` is the revenue removed by deduplication.
    """
    businesses = same_business_groups(history).join(
        companies.select("symbol"), "symbol"
    )
    company_years = (
        filter_valid_periods(history)
        .groupBy("symbol", "year")
        .agg(
            expr("max(struct(revenue IS NOT NULL, fiscal_year, id, revenue)) AS best"),
            expr(f"sum({widen_to_decimal_sql('revenue')}) AS reported"),
        )
    )
    business_years = (
        company_years.join(businesses, "symbol")
        .groupBy("year", "group_symbol")
        .agg(
            expr(f"{widen_to_decimal_sql('max(best).revenue')} AS counted"),
            expr("sum(reported) AS reported"),
            expr("count(*) AS symbols"),
        )
    )
    return (
        business_years.groupBy("year")
        .agg(
            expr("count(*) AS business_count"),
            expr("sum(symbols) AS company_count"),
            to_billions("sum(counted)").alias("total_revenue_b"),
            to_billions("coalesce(sum(reported - counted), 0)").alias(
                "excluded_revenue_b"
            ),
        )
        .orderBy("year")
    )


def nearest_peers(history: DataFrame, k: int = 5) -> DataFrame:
    """Find each company's ``k`` nearest neighbours by standardized financial profile."""
    profiles = build_company_profiles(history)
    scaled_profiles = standardize(profiles, fit_scaling(profiles))
    peers = nearest_neighbours(scaled_profiles, "symbol", PROFILE_KPIS, k)
    return peers.withColumnsRenamed({"rank": "peer_rank", "neighbour": "peer_symbol"})
