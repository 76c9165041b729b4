"""Attribution of year-over-year changes in total revenue and company return on equity (ROE)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from finpanel.functions.rounding import safe_ratio, widen_to_decimal_sql
from finpanel.operators.periods import (
    filter_valid_periods,
    deduplicate_by_year,
    previous_year_sql,
)
from finpanel.reports.warehouse import Warehouse

_ROE_FACTORS = {
    "net_margin": "net_income / revenue",
    "asset_turnover": "revenue / total_assets",
    "equity_multiplier": "total_assets / equity",
}


def revenue_bridge(warehouse: Warehouse) -> DataFrame:
    """Split each year's change in total revenue into like-for-like growth and coverage changes.

    The dashboard's trend line also moves when companies start or stop reporting. Here
    ``opening + continuing_change + joined + departed`` is exactly the year's ``closing`` total.
    """
    company_years = (
        warehouse.periods.where("revenue IS NOT NULL")
        .groupBy("symbol", "year")
        .agg(expr(f"sum({widen_to_decimal_sql('revenue')}) AS revenue"))
        .selectExpr("year", "revenue", f"{previous_year_sql('revenue')} AS before")
    )
    # A year's revenue is counted in that year, and again as the opening amount of the next.
    bridge_entries = company_years.selectExpr(
        "stack(2, year, NULL, revenue, before, year + 1, revenue, NULL, NULL) "
        "AS (year, opening, closing, before)"
    )
    bridge_components = {
        "opening": "opening",
        "continuing_change": "closing - before",
        "joined": "IF(before IS NULL, closing, NULL)",
        "departed": "coalesce(before, -opening)",
        "closing": "closing",
    }
    return (
        bridge_entries.groupBy("year")
        .agg(
            *(
                expr(
                    f"CAST(coalesce(sum({amount_sql}), 0) AS DECIMAL(38, 0)) AS {name}"
                )
                for name, amount_sql in bridge_components.items()
            ),
            safe_ratio("sum(closing - before)", "sum(before)").alias(
                "like_for_like_growth"
            ),
            count("closing").alias("company_count"),
        )
        # Drop only the extra trailing year; a gap year with no reports still shows its departures.
        .withColumn("is_last", expr("lead(year) OVER (ORDER BY year) IS NULL"))
        .where("NOT is_last")
        .drop("is_last")
        .orderBy("year")
    )


def roe_breakdown(history: DataFrame) -> DataFrame:
    """Decompose ROE into margin, turnover and leverage (DuPont) and attribute its yearly change.

    Each factor's effect is its Shapley value, averaged over all orderings of the three factors, so
    the effects sum to ``roe_change``. Only years with positive revenue, assets and equity are used.
    """
    yearly_factors = (
        deduplicate_by_year(
            filter_valid_periods(history),
            ["revenue", "net_income", "total_assets", "equity"],
        )
        .where(
            "net_income IS NOT NULL AND revenue > 0 AND total_assets > 0 AND equity > 0"
        )
        .selectExpr(
            "symbol",
            "year",
            *(f"{ratio_sql} AS {factor}" for factor, ratio_sql in _ROE_FACTORS.items()),
            "net_income / equity AS roe",
        )
        .withColumn(
            "old", expr(previous_year_sql(f"struct({', '.join(_ROE_FACTORS)}, roe)"))
        )
    )

    def factor_effect_sql(factor: str) -> str:
        a, b = (other for other in _ROE_FACTORS if other != factor)
        weight_sql = (
            f"({a} * {b} + old.{a} * old.{b}) / 3 + ({a} * old.{b} + old.{a} * {b}) / 6"
        )
        return f"({factor} - old.{factor}) * ({weight_sql}) AS {factor}_effect"

    change_exprs = [
        "roe - old.roe AS roe_change",
        *map(factor_effect_sql, _ROE_FACTORS),
    ]
    return yearly_factors.selectExpr("*", *change_exprs).drop("old")
