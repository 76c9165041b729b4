"""Validate stored periods against accounting identities and constraints."""

import re

from pyspark.sql import DataFrame

from finpanel.schemas import KEYS

# Rule name -> (reported column, comparison operator, expression to compare against).
_RULES = {
    "balance_sheet_balances": (
        "total_assets",
        "=",
        "double(total_liabilities) + equity",
    ),
    "free_cash_flow_adds_up": (
        "free_cashflow",
        "=",
        "double(operating_cashflow) + capex",
    ),
    "gross_profit_within_revenue": ("gross_profit", "<=", "revenue"),
    "cash_within_current_assets": ("cash", "<=", "current_assets"),
    "current_within_total_assets": ("current_assets", "<=", "total_assets"),
    "current_within_total_liabilities": (
        "current_liabilities",
        "<=",
        "total_liabilities",
    ),
}
_TOLERANCE = 0.05


def accounting_violations(
    history: DataFrame, tolerance: float = _TOLERANCE
) -> DataFrame:
    """Return the rules each period violates by more than ``tolerance`` times the larger magnitude.

    The tolerance allows for rounding and minority interests. Null values never violate a rule.
    """
    checks_sql = ", ".join(
        f"'{rule}', double({left}), double({right}), {_rule_violation_sql(left, operator, right, tolerance)}"
        for rule, (left, operator, right) in _RULES.items()
    )
    stack_sql = (
        f"stack({len(_RULES)}, {checks_sql}) AS (rule, reported, compared_with, broken)"
    )
    return history.selectExpr("id", *KEYS, stack_sql).where("broken").drop("broken")


def measure_violation_sql(measure: str) -> str:
    """Return a SQL predicate that is true if a period violates any rule involving ``measure``."""
    rules = (
        rule for rule in _RULES.values() if re.search(rf"\b{measure}\b", " ".join(rule))
    )
    return " OR ".join(
        ["false", *(_rule_violation_sql(*rule, _TOLERANCE) for rule in rules)]
    )


def _rule_violation_sql(left: str, operator: str, right: str, tolerance: float) -> str:
    left = f"double({left})"
    right = f"double({right})"
    difference_sql = (
        f"abs({left} - {right})" if operator == "=" else f"{left} - {right}"
    )
    return f"coalesce({difference_sql} > {tolerance}D * greatest(abs({left}), abs({right})), false)"
