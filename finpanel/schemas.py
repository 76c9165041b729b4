"""Names and schemas of the datasets that the jobs read and write."""

KEYS = ("symbol", "fiscal_year")

# Maps each provider statement kind to its raw dataset.
STATEMENT_DATASETS = {
    "income": "income_statements",
    "balance": "balance_sheets",
    "cashflow": "cash_flows",
}
PROFILE_KIND = "info"
PROFILE_DATASET = "company_info"
RAW_DATASETS = (*STATEMENT_DATASETS.values(), PROFILE_DATASET)

# Maps provider headers to measure names for the metrics selected from each dataset.
HEADERS = {
    "income_statements": {
        "Total Revenue": "revenue",
        "Net Income": "net_income",
        "Operating Income": "operating_income",
        "Gross Profit": "gross_profit",
        "Basic EPS": "eps",
        "EBITDA": "ebitda",
    },
    "balance_sheets": {
        "Total Assets": "total_assets",
        "Total Liabilities Net Minority Interest": "total_liabilities",
        "Stockholders Equity": "equity",
        "Current Assets": "current_assets",
        "Current Liabilities": "current_liabilities",
        "Long Term Debt": "long_term_debt",
        "Cash And Cash Equivalents": "cash",
    },
    "cash_flows": {
        "Operating Cash Flow": "operating_cashflow",
        "Free Cash Flow": "free_cashflow",
        "Capital Expenditure": "capex",
    },
}
MEASURES = tuple(
    measure for headers in HEADERS.values() for measure in headers.values()
)
ATTRIBUTES = ("name", "sector", "industry", "country", "market_cap", "currency")

# Each ratio KPI as (numerator, denominator), both from the same period.
RATIOS = {
    "gross_margin": ("gross_profit", "revenue"),
    "operating_margin": ("operating_income", "revenue"),
    "net_margin": ("net_income", "revenue"),
    "ebitda_margin": ("ebitda", "revenue"),
    "roe": ("net_income", "equity"),
    "roa": ("net_income", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "cash_ratio": ("cash", "current_liabilities"),
    "debt_to_equity": ("long_term_debt", "equity"),
    "debt_to_assets": ("total_liabilities", "total_assets"),
    "fcf_margin": ("free_cashflow", "revenue"),
    "cash_conversion": ("operating_cashflow", "net_income"),
}
GROWTH_RATES = {
    f"{measure}_growth": measure for measure in ("revenue", "net_income", "eps")
}
KPIS = (*RATIOS, *GROWTH_RATES)

# Default KPI weights for the health score.
HEALTH_WEIGHTS = {
    "net_margin": 0.30,
    "current_ratio": 0.20,
    "revenue_growth": 0.25,
    "roe": 0.15,
    "fcf_margin": 0.10,
}

# Maximum length of each warehouse string column, in Unicode characters.
TEXT_LIMITS = {
    "symbol": 10,
    "name": 100,
    "sector": 100,
    "industry": 150,
    "country": 50,
    "currency": 10,
}

PROFILE_TYPES = {
    column: "bigint" if column == "market_cap" else "string"
    for column in ("symbol", *ATTRIBUTES)
}
PANEL_TYPES = {
    "symbol": "string",
    "fiscal_year": "date",
    **dict.fromkeys(MEASURES, "double"),
    **{
        column: "double" if column == "market_cap" else "string"
        for column in ATTRIBUTES
    },
    "fiscal_year_int": "int",
    **dict.fromkeys(KPIS, "double"),
}
COMPANY_TYPES = {**dict.fromkeys(TEXT_LIMITS, "string"), "market_cap": "bigint"}
MEASURE_TYPES = {
    name: "decimal(12,4)" if name == "eps" else "bigint" for name in MEASURES
}
FINANCIAL_TYPES = {
    "id": "bigint",
    "symbol": "string",
    "fiscal_year": "date",
    "fiscal_year_int": "smallint",
    **MEASURE_TYPES,
    **dict.fromkeys(KPIS, "decimal(8,4)"),
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )


# The raw statement tables are omitted because their metric columns are not fixed.
TABLE_SCHEMAS = {
    "universe": "symbol string, name string",
    "payloads": (
        "payload_id bigint, symbol string, kind string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, payload string"
    ),
    "statement_cells": (
        "cell_id bigint, symbol string, kind string, metric string, fiscal_year string, "
        "amount string, fetched_at timestamp_ntz"
    ),
    "csv_files": "file_id bigint, dataset string, file_name string, csv_text string",
    "company_info": to_ddl(PROFILE_TYPES),
    "company_master": to_ddl(COMPANY_TYPES),
    "financial_history": f"id bigint, symbol string, fiscal_year date, {to_ddl(MEASURE_TYPES)}",
    "exchange_rates": "rate_id bigint, currency string, rate_date date, usd_per_unit decimal(18,8)",
}
