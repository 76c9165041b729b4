"""Small input tables covering edge cases. All companies, figures and error pages are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from finpanel.schemas import (
    ATTRIBUTES,
    HEADERS,
    KEYS,
    MEASURES,
    STATEMENT_DATASETS,
    TABLE_SCHEMAS,
)

HOT_SYMBOL = "ZENQOR"
SYMBOLS = [
    *("NA", "ab", "AB", "AB ", " AB", 'A,"B', "Ａ", "\U0001f600" * 10, "TOOLONGSYMBOL"),
    *(f"S{number:02d}" for number in range(30)),
]
NAMES = [
    "Acme",
    "Acme",
    'Q "R", S & Ø',
    " pad ",
    "NA",
    "x" * 100,
    "x" * 101,
    "\U0001f3ed" * 100,
]
SECTORS = [
    "Mills",
    "Mills",
    "Mills",
    "Docks",
    "Docks",
    "MILLS",
    "Mills ",
    "Unknown",
    "",
    None,
]
CURRENCIES = ["EUR", "EUR", "JPY", "eur", "USD", None]
INVALID_NUMBERS = [
    "n/m",
    "NaN",
    "inf",
    "1,000",
    "(4)",
    "12d",
    "",
    " ",
    "1e999",
    "0x10",
    None,
]
EDGE_CASE_NUMBERS = [
    " 12 ",
    "1e3",
    "-0",
    "0",
    ".5",
    "7.",
    "+3",
    "0.00015",
    "1e19",
    "9223372036854775807",
]
INVALID_PERIOD_LABELS = ["TTM", "2023-02-30", "2023-1-1", ""]
EDGE_CASE_PERIOD_LABELS = [
    "2022-12-31 00:00:00",
    "2022-12-28",
    "2023-01-03",
    *INVALID_PERIOD_LABELS,
]
PERIOD_LABELS = [
    f"{year}-12-31" for year in range(2019, 2024)
] * 3 + EDGE_CASE_PERIOD_LABELS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(18,8)": pa.decimal128(18, 8),
}


def raw_columns(dataset):
    return [header.lower().replace(" ", "_") for header in HEADERS[dataset]]


_UNMAPPED_COLUMNS = {
    "income_statements": ["cost_of_revenue", "tax_charge", "research_spending"],
    "balance_sheets": ["inventory"],
    "cash_flows": ["dividends_paid"],
}


def arrow_schema(table_name):
    if table_name in HEADERS:
        return pa.schema(
            (c, pa.string())
            for c in [*KEYS, *raw_columns(table_name), *_UNMAPPED_COLUMNS[table_name]]
        )
    fields = (field.split(" ") for field in TABLE_SCHEMAS[table_name].split(", "))
    return pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in fields)


def write_tables(data_dir, tables, files=3):
    """Write all input tables from lists of dicts. Missing tables are empty; missing keys are null."""
    for table_name in [*TABLE_SCHEMAS, *HEADERS]:
        rows = tables.get(table_name, [])
        for part_index in range(files if rows else 1):
            write_part_file(data_dir, table_name, rows[part_index::files], part_index)
    return str(data_dir)


def write_part_file(data_dir, table_name, rows, part_index):
    """Write one Parquet part file to a table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table_name)),
        table_dir / f"{part_index}.parquet",
    )


def awkward(seed=7):
    """Generate tables with ties, duplicates, nulls, and malformed and extreme values.

    The data is skewed: one hot symbol accounts for a third of the rows.
    """
    rng = random.Random(seed)
    tables = {
        "universe": [
            {"symbol": s, "name": rng.choice(NAMES)}
            for s in [HOT_SYMBOL, *SYMBOLS[:-3]]
        ],
        "payloads": _add_duplicates(
            rng, [_random_payload(rng, payload_id) for payload_id in range(450)]
        ),
        "statement_cells": _add_duplicates(
            rng, [_random_cell(rng, cell_id) for cell_id in range(1500)]
        ),
        "csv_files": [_random_csv_file(rng, file_id) for file_id in range(40)],
        "company_info": _add_duplicates(
            rng, [_random_profile(rng) for _ in range(45)], flood=6
        ),
        "company_master": [
            _random_company(rng, symbol) for symbol in [HOT_SYMBOL, "", *SYMBOLS[:-3]]
        ],
        "financial_history": _random_history(rng),
        **{dataset: _random_statement_rows(rng, dataset) for dataset in HEADERS},
        "exchange_rates": [_random_fx_quote(rng, rate_id) for rate_id in range(300)],
    }
    for company in tables["company_master"]:
        company["currency"] = rng.choice([company["currency"], *CURRENCIES])
    return tables


def _random_fx_quote(rng, rate_id):
    year = rng.randint(2018, 2022)
    return {
        "rate_id": rate_id,
        "currency": rng.choice(CURRENCIES),
        "rate_date": rng.choice(
            [date(year, 12, 31), date(year, 1, 1), date(year, 1, 2), None]
        ),
        "usd_per_unit": rng.choice([Decimal(rng.randint(-20, 300)) / 100] * 5 + [None]),
    }


def _random_symbol(rng):
    return HOT_SYMBOL if rng.random() < 1 / 3 else rng.choice(SYMBOLS)


def _add_duplicates(rng, rows, flood=80):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * flood
    return rng.sample(rows, len(rows))


def _random_amount_text(rng):
    return rng.choice(
        rng.choice(
            [
                INVALID_NUMBERS,
                EDGE_CASE_NUMBERS,
                *[[str(rng.randint(-3, 12) * 100)]] * 5,
            ]
        )
    )


def _random_timestamp(rng):
    day = rng.choice(
        [date(2023, 3, 31), date(2023, 4, 1), date(2025, 6, 30), date(2026, 4, 1)]
    )
    return datetime(day.year, day.month, day.day) + timedelta(
        seconds=rng.choice([0, 1, 86399])
    )


def _random_payload(rng, payload_id):
    kind = rng.choice([*STATEMENT_DATASETS, "info"] * 5 + ["Income"])
    if kind == "info":
        fields = {
            "sector": rng.choice([*SECTORS, 5, ["Mills"]]),
            "industry": rng.choice(["Line\nbreak", "Saws", None]),
            "country": rng.choice(["Ø", "c" * 51]),
            "Country": "ignored",
            "marketCap": rng.choice(
                [7, 12.0, "12", " 1e3 ", 1.5, "n/m", 2**63 - 1, 2**63, None]
            ),
            "financialCurrency": rng.choice(["EUR", None]),
        }
        body = {key: value for key, value in fields.items() if rng.random() < 0.8}
    else:
        metrics = [
            *HEADERS[STATEMENT_DATASETS[kind.lower()]],
            "Misc. (A), `b`",
            "ebitda",
            "symbol",
        ]
        body = {
            metric: {
                label: rng.choice(
                    [_random_amount_text(rng), rng.randint(1, 9) * 1e8, 250, True]
                )
                for label in rng.sample(PERIOD_LABELS, 6)
            }
            for metric in metrics
            if rng.random() < 0.9
        }
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    invalid_payloads = [
        None,
        "",
        "{}",
        "[]",
        "null",
        text[:-1],
        f"{text} x",
        '{"a":{}}',
        '{"a":null}',
        "<p>",
    ]
    fetched_at = _random_timestamp(rng)
    return {
        "payload_id": payload_id,
        "symbol": _random_symbol(rng),
        "kind": kind,
        "fetched_at": fetched_at,
        "landed_at": fetched_at
        + timedelta(seconds=rng.choice([5, 3600, 3600.000001, 90000])),
        "payload": rng.choice(invalid_payloads) if rng.random() < 0.15 else text,
    }


def _random_cell(rng, cell_id):
    kind, dataset = rng.choice(list(STATEMENT_DATASETS.items()))
    cell = {
        "symbol": rng.choice([HOT_SYMBOL, *SYMBOLS[:6], SYMBOLS[-1]]),
        "kind": kind,
        "metric": rng.choice(
            [*HEADERS[dataset], "Total Revenue", "Net Income", "net income"]
        ),
        "fiscal_year": rng.choice([*PERIOD_LABELS, None]),
        "amount": _random_amount_text(rng),
    }
    if rng.random() < 1 / 3:
        cell.update(symbol=HOT_SYMBOL, kind="income", metric="Total Revenue")
        cell.update(
            fiscal_year="2022-12-31", amount=rng.choice(["1e3", "1000", "1010", "n/m"])
        )
    return {"cell_id": cell_id, **cell, "fetched_at": _random_timestamp(rng)}


def _random_statement_rows(rng, dataset):
    def make_row(symbol, period_label):
        amounts = {
            c: _random_amount_text(rng)
            for c in [*raw_columns(dataset), *_UNMAPPED_COLUMNS[dataset]]
        }
        return {"symbol": symbol, "fiscal_year": period_label, **amounts}

    rows = [
        make_row(rng.choice([*SYMBOLS, "", None]), rng.choice([*PERIOD_LABELS, None]))
        for _ in range(200)
    ]
    repeats = 60 if dataset == "balance_sheets" else 1
    hot_key_rows = [make_row(HOT_SYMBOL, "2022-12-31") for _ in range(repeats)]
    return _add_duplicates(
        rng,
        rows
        + hot_key_rows
        + hot_key_rows[:1] * repeats
        + [make_row(HOT_SYMBOL, "2023-12-31")],
        0,
    )


def _random_profile(rng):
    return {
        "symbol": rng.choice([HOT_SYMBOL, *SYMBOLS, "", None]),
        "name": rng.choice([*NAMES, "", None]),
        "sector": rng.choice(SECTORS),
        "industry": rng.choice(["Saws", "None", "i" * 151, None]),
        "country": rng.choice(["Ø", "c" * 51, None]),
        "market_cap": rng.choice([7, 2**53 + 1, 2**63 - 1, -(2**63), None]),
        "currency": rng.choice(["USD", "", None]),
    }


def _random_company(rng, symbol):
    profile = {**_random_profile(rng), "symbol": symbol, "country": "Ø"}
    profile.update(
        name=rng.choice([*NAMES[:5], None]), industry=rng.choice(["Saws", None])
    )
    return profile


def _random_csv_file(rng, file_id):
    dataset = rng.choice([*HEADERS, "company_info", "company_info", "other"])
    if dataset in HEADERS:
        columns = [
            *KEYS,
            *HEADERS[dataset],
            "Misc, Net",
            "Total Assets ",
            "Free Cash Flow",
        ]
        rows = [
            {column: _random_amount_text(rng) for column in columns}
            | {
                "symbol": rng.choice([*SYMBOLS, ""]),
                "fiscal_year": rng.choice(PERIOD_LABELS),
            }
            for _ in range(rng.randint(0, 12))
        ]
    else:
        columns = ["symbol", *ATTRIBUTES]
        market_caps = ["12.0", " 1e3 ", "1.5", "NaN", str(2**63 - 1), str(2**63)]
        rows = [
            _random_profile(rng) | {"market_cap": rng.choice(market_caps)}
            for _ in range(rng.randint(0, 12))
        ]
    columns = list(dict.fromkeys(columns))
    header = rng.sample(columns, len(columns) - rng.choice([0, 0, 1]))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for row in rows:
        fields = [row[column] for column in header]
        writer.writerow(rng.choice([fields] * 6 + [fields[:-2], [*fields, ""]]))
    csv_text = buffer.getvalue()
    content = rng.choice([csv_text] * 6 + ["\r\n" + csv_text.rstrip("\r\n"), "", None])
    return dict(
        file_id=file_id, dataset=dataset, file_name=f"{file_id}.csv", csv_text=content
    )


def _random_history(rng):
    def random_amount():
        typical_amount = rng.randint(-2, 9) * 335_000_000
        return rng.choice(
            [typical_amount] * 12
            + [None, None, 0, 1, 2**63 - 1, rng.randint(1, 10**10)]
        )

    def random_period_row():
        year = rng.randint(2016, 2023)
        period_ends = [date(year, 12, 31)] * 8 + [
            date(year, 12, 30),
            date(year, 1, 1),
            None,
        ]
        return {
            "symbol": rng.choice([_random_symbol(rng)] * 30 + ["", None]),
            "fiscal_year": rng.choice(period_ends),
            **{measure: random_amount() for measure in MEASURES},
            "eps": rng.choice(
                [Decimal(rng.randint(-300, 900)) / 100, Decimal(0), None]
            ),
        }

    rows = [random_period_row() for _ in range(380)]
    cross_symbol_duplicates = [
        row | {"symbol": rng.choice(SYMBOLS)} for row in rng.sample(rows, 40)
    ]
    hot_key_rows = [
        row for row in rows if row["symbol"] == HOT_SYMBOL and row["fiscal_year"]
    ]
    rows = _add_duplicates(
        rng,
        rows
        + cross_symbol_duplicates
        + [max(hot_key_rows, key=lambda r: r["fiscal_year"])] * 60,
        0,
    )
    return [{"id": 3 * index - 50, **row} for index, row in enumerate(rows)]
