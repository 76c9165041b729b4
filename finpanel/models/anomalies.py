"""Rank stored periods by anomaly score to prioritize manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from finpanel.operators.joins import lookup_join
from finpanel.operators.ordered import add_row_number
from finpanel.operators.periods import filter_valid_periods, deduplicate_by_year
from finpanel.session import pin


def _signed_log_sql(value: str) -> str:
    """Return SQL for a signed log, linear near zero, so that a tiny denominator cannot dominate."""
    return f"signum({value}) * log1p(abs(double({value})))"


def _signed_log_ratio_sql(numerator: str, denominator: str) -> str:
    return _signed_log_sql(f"try_divide({numerator}, abs(double({denominator})))")


# Sizes detect unit or sign errors, ratios detect individual bad values, and the two gaps are
# residuals of accounting identities, expected near zero. Each of the sixteen measures has a signal.
SIGNALS = {
    "revenue_size": _signed_log_sql("revenue"),
    "asset_size": _signed_log_sql("total_assets"),
    "gross_margin": _signed_log_ratio_sql("gross_profit", "revenue"),
    "operating_margin": _signed_log_ratio_sql("operating_income", "revenue"),
    "net_margin": _signed_log_ratio_sql("net_income", "revenue"),
    "ebitda_margin": _signed_log_ratio_sql("ebitda", "revenue"),
    "implied_share_count": _signed_log_sql("try_divide(net_income, double(eps))"),
    "cash_flow_margin": _signed_log_ratio_sql("operating_cashflow", "revenue"),
    "free_cash_flow_margin": _signed_log_ratio_sql("free_cashflow", "revenue"),
    "capex_share": _signed_log_ratio_sql("capex", "revenue"),
    "equity_share": _signed_log_ratio_sql("equity", "total_assets"),
    "current_asset_share": _signed_log_ratio_sql("current_assets", "total_assets"),
    "current_liability_share": _signed_log_ratio_sql(
        "current_liabilities", "total_assets"
    ),
    "debt_to_assets": _signed_log_ratio_sql("total_liabilities", "total_assets"),
    "long_term_debt_share": _signed_log_ratio_sql("long_term_debt", "total_assets"),
    "cash_share": _signed_log_ratio_sql("cash", "total_assets"),
    "current_ratio": _signed_log_ratio_sql("current_assets", "current_liabilities"),
    "balance_gap": _signed_log_ratio_sql(
        "double(total_assets) - total_liabilities - equity", "total_assets"
    ),
    "cash_flow_gap": _signed_log_ratio_sql(
        "double(free_cashflow) - operating_cashflow - capex", "revenue"
    ),
}

MIN_HISTORY_YEARS = 3

_USUAL_SHARE = 0.9
_MIN_TOLERANCE = 0.02


def statement_anomalies(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Return an ``anomaly_score``, ``review_rank`` and ``main_signal`` for every dated period.

    A signal's baseline is the company's own median, or its sector's if its history is short. The
    tolerance for deviations from each kind of baseline is estimated from all periods. The score is
    the largest deviation as a multiple of its tolerance, so 1 is normal and 20 warrants review.
    """
    signals = filter_valid_periods(history).selectExpr(
        *("id", "symbol", "fiscal_year", "year"),
        *(f"{formula} AS {name}" for name, formula in SIGNALS.items()),
    )
    deviations = pin(
        lookup_join(
            signals, _compute_expected_signals(signals, companies), ["symbol"]
        ).selectExpr(
            *("id", "symbol", "fiscal_year", "compared_with"),
            *(f"abs({name} - expected.{name}) AS {name}" for name in SIGNALS),
        )
    )
    tolerances_sql = ", ".join(
        f"greatest(percentile_approx({name}, {_USUAL_SHARE}), {_MIN_TOLERANCE}) AS {name}"
        for name in SIGNALS
    )
    # One row for company baselines and one for sector baselines.
    tolerances = deviations.groupBy("compared_with").agg(
        expr(f"struct({tolerances_sql}) AS usual")
    )
    scores_sql = ", ".join(
        f"struct({n} / usual.{n} AS score, '{n}' AS signal)" for n in SIGNALS
    )
    scored = pin(
        deviations.join(broadcast(tolerances), "compared_with")
        .withColumn("worst", expr(f"greatest({scores_sql})"))
        .selectExpr(
            *("id", "symbol", "fiscal_year"),
            "coalesce(round(worst.score, 4), 0) AS anomaly_score",
            "IF(worst.score > 0, worst.signal, NULL) AS main_signal",
            "compared_with",
        )
    )
    return add_row_number(scored, ["-anomaly_score", "id"], "review_rank")


def _compute_expected_signals(signals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ``expected`` signals per symbol. Exact medians use at most one row per year."""
    company_medians = pin(
        deduplicate_by_year(signals, list(SIGNALS))
        .groupBy("symbol")
        .agg(count("*").alias("years"), *(expr(f"median({n}) AS {n}") for n in SIGNALS))
        .join(companies.select("symbol", "sector"), "symbol", "left")
    )
    medians_sql = ", ".join(
        f"percentile_approx({name}, 0.5) AS {name}" for name in SIGNALS
    )
    sector_medians = company_medians.groupBy("sector").agg(
        expr(f"struct({medians_sql}) AS peers")
    )
    has_enough_history = f"years >= {MIN_HISTORY_YEARS}"
    return lookup_join(company_medians, sector_medians, ["sector"]).selectExpr(
        "symbol",
        f"IF({has_enough_history}, 'own_history', 'sector') AS compared_with",
        f"IF({has_enough_history}, struct({', '.join(SIGNALS)}), peers) AS expected",
    )
