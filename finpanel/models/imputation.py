"""Impute missing measures so that they do not distort ratios and scores.

Reported values are never changed. A missing value is imputed by the first applicable method:

``identity``   from the same row: assets = liabilities + equity, FCF = operating cash flow + capex
``same_year``  a balance from the company's other rows of that year, which merges split statements
``own_years``  its ratio to a base measure, interpolated between the company's nearest years
``peers``      the sector's median ratio to that base measure

Three constraints apply. A flow, such as revenue, is not imputed if another row already reports it
for the period, which avoids double counting. An inapplicable item, such as a lender's current
assets, stays null. An estimate that violates an accounting rule is clamped to the rule's bound,
or else discarded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.rounding import safe_ratio
from finpanel.operators.joins import broadcast_if_small, lookup_join
from finpanel.operators.periods import SYMBOL_YEAR_WINDOW
from finpanel.quality.accounting import measure_violation_sql
from finpanel.schemas import HEADERS, KEYS, MEASURE_TYPES, MEASURES
from finpanel.session import pin_as_table

_ACCOUNTING_IDENTITIES = {
    "total_assets": ("total_liabilities", "+", "equity"),
    "total_liabilities": ("total_assets", "-", "equity"),
    "equity": ("total_assets", "-", "total_liabilities"),
    "operating_cashflow": ("free_cashflow", "-", "capex"),
    "free_cashflow": ("operating_cashflow", "+", "capex"),
    "capex": ("free_cashflow", "-", "operating_cashflow"),
}
# Maps each component measure to the parent measure that it cannot exceed.
_PARENT_MEASURES = {
    "gross_profit": "revenue",
    "current_assets": "total_assets",
    "current_liabilities": "total_liabilities",
    "cash": "current_assets",
}
_STATEMENT_BY_MEASURE = {
    measure: statement
    for statement, headers in HEADERS.items()
    for measure in headers.values()
}
_FLOW_MEASURES = [
    measure
    for measure in MEASURES
    if _STATEMENT_BY_MEASURE[measure] != "balance_sheets"
]

_DATE_TOLERANCE_DAYS = 7
_MIN_FILINGS_FOR_PATTERN = 2

# The denominator of each measure's ratio. The two size measures use each other as their base.
_SIZE_MEASURES = ("revenue", "total_assets")
_BASE_MEASURES = {
    **dict.fromkeys(MEASURES, "revenue"),
    **dict.fromkeys(HEADERS["balance_sheets"].values(), "total_assets"),
    "revenue": "total_assets",
    "total_assets": "revenue",
    "eps": "net_income",
}
# Share counts vary arbitrarily between companies, so EPS cannot be imputed from peers.
_COMPARABLE_MEASURES = [measure for measure in MEASURES if measure != "eps"]


def fill_missing_measures(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Impute missing measures and list each as ``measure:method`` in an ``estimated`` column.

    The history's columns and types are preserved, so reports can use the result in its place.
    """
    flow_count = " + ".join(f"int({measure} IS NOT NULL)" for measure in _FLOW_MEASURES)
    df = history.selectExpr(
        "*", "year(fiscal_year) AS year", f"{flow_count} AS flow_count"
    )
    sector_labels = companies.select("symbol", "sector")
    company_years = pin_as_table(
        _build_company_years(df).join(sector_labels, "symbol", "left")
    )
    has_nulls = F.expr(" OR ".join(f"{measure} IS NULL" for measure in MEASURES))
    incomplete = lookup_join(
        df.where(has_nulls), company_years, ["symbol", "year"], "left"
    )
    incomplete = lookup_join(incomplete, _find_misaligned_dates(df), KEYS, "left")
    incomplete = lookup_join(
        incomplete,
        broadcast_if_small(_compute_sector_median_ratios(company_years)),
        ["sector"],
        "left",
    )
    can_impute_flows = (
        "id = main_id AND (flow_count > 0 OR is_split_off IS NULL) AS takes_flows"
    )

    # Impute base and parent measures first, since the other measures depend on them.
    order = [
        *_SIZE_MEASURES,
        *(m for m in _COMPARABLE_MEASURES if m not in _SIZE_MEASURES),
        "eps",
    ]
    imputation_exprs = (
        expr
        for i, measure in enumerate(order)
        for expr in _imputation_sql(measure, order[:i])
    )
    imputed = incomplete.selectExpr(
        "*", can_impute_flows, *imputation_exprs
    ).withColumns(
        {
            measure: F.expr(
                f"coalesce({measure}, try_cast(best_{measure} AS {data_type}))"
            )
            for measure, data_type in MEASURE_TYPES.items()
        }
    )
    validated = imputed.withColumns(
        {
            m: F.expr(
                f"IF(method_{m} IS NOT NULL AND ({measure_violation_sql(m)}), NULL, {m})"
            )
            for m in MEASURES
        }
    )
    method_tags = ", ".join(
        f"IF({m} IS NULL, NULL, '{m}:' || method_{m})" for m in MEASURES
    )
    estimated = validated.selectExpr(
        *history.columns, f"array_compact(array({method_tags})) AS estimated"
    )
    return estimated.union(history.where(~has_nulls).selectExpr("*", "array()"))


def _find_misaligned_dates(df: DataFrame) -> DataFrame:
    """Find balance sheets whose flows are dated within a few days, possibly in another year."""
    nearby_days = f"explode(sequence(fiscal_year - {_DATE_TOLERANCE_DAYS}, fiscal_year + {_DATE_TOLERANCE_DAYS})) AS day"
    balance_only = (
        df.where("flow_count = 0")
        .select(*KEYS)
        .distinct()
        .selectExpr(*KEYS, nearby_days)
    )
    flow_dates = (
        df.where("flow_count > 0").selectExpr("symbol", "fiscal_year AS day").distinct()
    )
    matched = balance_only.join(flow_dates, ["symbol", "day"])
    return matched.selectExpr(*KEYS, "true AS is_split_off").distinct()


def _build_company_years(df: DataFrame) -> DataFrame:
    """Aggregate measures and ratios per company and year, and interpolate from the nearest years.

    ``main_id`` identifies the only row of the year that is eligible for imputed flows.
    """
    measure_exprs = {
        m: (
            f"coalesce({m}, {_accounting_identity_sql(m, [])})"
            if m in _ACCOUNTING_IDENTITIES
            else m
        )
        for m in MEASURES
    }
    filed_conditions = {
        statement: " OR ".join(
            f"year_{measure} IS NOT NULL" for measure in headers.values()
        )
        for statement, headers in HEADERS.items()
    }
    company_years = (
        df.dropna(subset=list(KEYS))
        .groupBy("symbol", "year")
        .agg(
            F.expr("max(struct(flow_count, fiscal_year, id)).id AS main_id"),
            *(
                F.expr(f"avg(double({expr})) AS year_{m}")
                for m, expr in measure_exprs.items()
            ),
        )
        .withColumns(
            {
                f"share_{m}": safe_ratio(f"year_{m}", f"year_{_BASE_MEASURES[m]}")
                for m in MEASURES
            }
        )
        .withColumns(
            {
                f"filed_{statement}": F.expr(condition)
                for statement, condition in filed_conditions.items()
            }
        )
        .selectExpr(
            "*",
            *(
                f"count_if(filed_{statement}) OVER (PARTITION BY symbol) AS filings_{statement}"
                for statement in filed_conditions
            ),
        )
    )
    ratio_columns = {f"own_share_{measure}": f"share_{measure}" for measure in MEASURES}
    level_columns = {
        f"own_level_{measure}": f"year_{measure}" for measure in _SIZE_MEASURES
    }
    return _interpolate(company_years, ratio_columns | level_columns)


def _compute_sector_median_ratios(company_years: DataFrame) -> DataFrame:
    """Compute each sector's median ratios for the measures present in most of its statements."""
    medians = ", ".join(
        f"""IF(2 * count(year_{m}) > count_if(filed_{_STATEMENT_BY_MEASURE[m]}),
               percentile_approx(share_{m}, 0.5), NULL) AS {m}"""
        for m in _COMPARABLE_MEASURES
    )
    return company_years.groupBy("sector").agg(
        F.expr(f"struct({medians}) AS sector_share")
    )


def _interpolate(company_years: DataFrame, source_columns: dict[str, str]) -> DataFrame:
    """Linearly interpolate each source column between its previous and next non-null values.

    If only one of the two exists, use that value.
    """
    point_exprs, interpolated_exprs = [], []
    for target, source in source_columns.items():
        point = f"IF({source} IS NULL, NULL, struct(year AS x, {source} AS y))"
        before = f"{target}_before"
        after = f"{target}_after"
        point_exprs.append(
            f"lag({point}) IGNORE NULLS OVER ({SYMBOL_YEAR_WINDOW}) AS {before}"
        )
        point_exprs.append(
            f"lead({point}) IGNORE NULLS OVER ({SYMBOL_YEAR_WINDOW}) AS {after}"
        )
        interpolated = f"{before}.y + ({after}.y - {before}.y) * (year - {before}.x) / ({after}.x - {before}.x)"
        interpolated_exprs.append(
            f"coalesce({interpolated}, {before}.y, {after}.y) AS {target}"
        )
    return company_years.selectExpr("*", *point_exprs).selectExpr(
        *company_years.columns, *interpolated_exprs
    )


def _accounting_identity_sql(measure: str, resolved_measures: list[str]) -> str:
    left, operator, right = (
        f"best_{token}" if token in resolved_measures else token
        for token in _ACCOUNTING_IDENTITIES[measure]
    )
    return f"double({left}) {operator} {right}"


def _imputation_sql(measure: str, resolved_measures: list[str]) -> tuple[str, str]:
    """Build SQL for a measure's imputation method and value, given those already resolved."""
    base = _BASE_MEASURES[measure]
    base = f"coalesce({base if measure in _SIZE_MEASURES else f'best_{base}'}, year_{base})"
    ratio_estimate = f"own_share_{measure} * {base}"
    methods = (
        {"identity": _accounting_identity_sql(measure, resolved_measures)}
        if measure in _ACCOUNTING_IDENTITIES
        else {}
    )
    if measure not in _FLOW_MEASURES:
        methods["same_year"] = f"year_{measure}"
    methods["own_years"] = (
        f"coalesce({ratio_estimate}, own_level_{measure})"
        if measure in _SIZE_MEASURES
        else ratio_estimate
    )
    if measure in _COMPARABLE_MEASURES:
        has_few_filings = (
            f"filings_{_STATEMENT_BY_MEASURE[measure]} < {_MIN_FILINGS_FOR_PATTERN}"
        )
        methods["peers"] = (
            f"IF({has_few_filings}, sector_share.{measure} * {base}, NULL)"
        )

    should_impute = f"{measure} IS NULL"
    if measure in _FLOW_MEASURES:
        implied = (
            _accounting_identity_sql(measure, [])
            if measure in _ACCOUNTING_IDENTITIES
            else "NULL"
        )
        should_impute += (
            f" AND takes_flows AND (year_{measure} IS NULL OR {implied} IS NOT NULL)"
        )
    when_clauses = " ".join(
        f"WHEN {value} IS NOT NULL THEN '{name}'" for name, value in methods.items()
    )
    value = f"coalesce({', '.join(methods.values())})"
    for component, parent in _PARENT_MEASURES.items():
        if measure == component:
            value = f"least({value}, best_{parent})"
        elif measure == parent:
            value = f"greatest({value}, {component})"
    value = value if measure == "eps" else f"rint({value})"
    return (
        f"IF({should_impute}, CASE {when_clauses} END, NULL) AS method_{measure}",
        f"IF(method_{measure} IS NULL, double({measure}), {value}) AS best_{measure}",
    )
