"""Test column expressions against hand-computed values and Python reference implementations."""

import json
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from finpanel.functions.parsing import is_json_object, to_number, to_period_end, to_long
from finpanel.functions.rounding import (
    round_to_four_places,
    to_billions,
    rounded_quotient,
    stored_kpi,
)
from finpanel.functions.scoring import risk_tier, weighted_score
from finpanel.operators.reshape import create_literal_df
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.sources.payloads import (
    parse_and_validate_payloads,
    extract_profile_attributes,
)
from tests.support import collect_tuples


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in collect_tuples(
            create_literal_df(spark, rows, schema).select(expression)
        )
    ]


def assert_maps(spark, expression, cases, schema="x string"):
    results = evaluate(spark, expression, [(value,) for value in cases], schema)
    assert dict(zip(cases, results, strict=True)) == cases


def test_to_number_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {" 12 ": 12.0, "1e3": 1000.0, "1.2E+07": 1.2e7, "-.5": -0.5, "+7.": 7.0}
    invalid = ["1,000", "12d", "NaN", "inf", "1e999", "(4)", "", None]
    invalid += ["\t1", "1\n", "0x1p3", "−4", "١"]
    assert_maps(spark, to_number("x"), valid | dict.fromkeys(invalid))


def test_to_long_preserves_64_bit_precision(spark):
    valid = {"12.0": 12, " 1.2e1 ": 12, "-0.0": 0, "0e999": 0, "1200e-2": 12}
    boundaries = {str(n): n for n in (2**63 - 1, -(2**63), 2**53 + 1)}
    invalid = [str(2**63), "1e99999", "n/m", "", None]
    invalid += ["1.5", "1.000000000000000000001", "1e-999999999"]
    assert_maps(spark, to_long("x"), valid | boundaries | dict.fromkeys(invalid))


def test_to_period_end_requires_valid_date_prefix(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T10:00", "2024-02-29 x"], date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "2023-1-1",
        " 2023-12-31",
        "2023-12",
        "0000-01-01",
        "TTM",
        "",
        None,
    ]
    assert_maps(spark, to_period_end("x"), valid | dict.fromkeys(invalid))


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_corrupted_documents(document, count):
    """Yield copies of a document with a random truncation, deletion, insertion or substitution."""
    rng = random.Random(1)
    tokens = [*"{}[]\",:'\\ \n0e", "NaN", "null", "{}", ",{}"]
    for _ in range(count):
        offset = rng.randint(0, len(document))
        suffix = rng.choice(
            [document[offset:], document[offset + 1 :], document[offset + 3 :], ""]
        )
        yield document[:offset] + rng.choice([*tokens, ""]) + suffix


def test_json_object_validation_matches_strict_parser(spark):
    profile = '{"sector":"Mills","marketCap":12.5,"x":[1,{"y":null}]}'
    texts = [*generate_corrupted_documents(profile, 3000), "{}{}", "[{}]"]
    # Inputs crafted to close the JSON array that the parser wraps around each payload.
    texts += ["{},null]} junk", '{},null],"x":[1', '{}],"items":[{}']
    expected = {text: isinstance(parse_strict_json(text), dict) for text in texts}
    assert_maps(spark, is_json_object("x"), expected)
    payloads_df = create_literal_df(
        spark, [(text,) for text in expected], "payload string"
    )
    accepted = {
        row[0]
        for row in collect_tuples(extract_profile_attributes(payloads_df, ["payload"]))
    }
    assert accepted == {text for text, is_object in expected.items() if is_object}


def test_statement_validation_matches_strict_parser(spark):
    def get_reject_reason(text):
        parsed = parse_strict_json(text)
        if not isinstance(parsed, dict) or not all(
            isinstance(m, dict) for m in parsed.values()
        ):
            return "malformed"
        return None if any(parsed.values()) else "empty"

    texts = {
        *generate_corrupted_documents('{"A":{"2023-12-31":1.5,"x":"y"},"B":{}}', 3000),
        "{}",
        '{"A":null}',
    }
    rows = [(text, "income", text) for text in texts]
    payloads_df = create_literal_df(
        spark, rows, "text string, kind string, payload string"
    )
    validated_df = parse_and_validate_payloads(payloads_df)
    assert dict(collect_tuples(validated_df.select("text", "problem"))) == {
        t: get_reject_reason(t) for t in texts
    }


def test_kpis_round_half_to_even_in_floating_point(spark):
    midpoints = [(2 * n + 1) / 20000 for n in range(-2000, 2000)]
    rounded = dict(zip(midpoints, np.round(midpoints, 4).tolist(), strict=True))
    large_integers = {value: value for value in (1e300, 2.0**53 - 1)}
    assert_maps(spark, round_to_four_places("x"), rounded | large_integers, "x double")
    decimals = {value: Decimal(f"{result:.4f}") for value, result in rounded.items()}
    out_of_range = dict.fromkeys([9999.99996, -1e4, 1e30, math.inf])
    assert_maps(spark, stored_kpi("x"), decimals | out_of_range, "x double")


def test_billions_round_half_away_from_zero(spark):
    cases = {1_005_000_000: 1.01, -1_005_000_000: -1.01, 1_004_999_999: 1.0, None: None}
    assert_maps(spark, to_billions("x"), cases | {2**63 - 1: 9223372036.85}, "x bigint")


LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-400, 400)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(LONGS, LONGS), min_size=100, max_size=100))
def test_rounded_quotient_is_exact_without_double_rounding(spark, pairs):
    def compute_expected(numerator, denominator):
        if denominator == 0:
            return None
        quotient = Fraction(numerator, denominator)
        return math.copysign(
            math.floor(abs(quotient) * 100 + Fraction(1, 2)) / 100, quotient
        )

    pairs = [*pairs, (1, 8), (-1, 8), (5 * 10**15 - 1, 10**18)]
    results = evaluate(spark, rounded_quotient("a", "b"), pairs, "a bigint, b bigint")
    assert results == [compute_expected(*pair) for pair in pairs]


def test_risk_tier_thresholds_are_exclusive_and_use_exact_mean(spark):
    cases = {
        (4, 6, 3): "Elevated",
        (7, 9, 3): "High Risk",
        (5, 12, 3): "Normal",
        (None, 9, 3): "Normal",
        (1, 0, 2): "High Risk",
        (1, -4, 2): "High Risk",
        (-5, -4, 2): "Normal",
    }
    tiers = evaluate(
        spark, risk_tier("x", "total", "n"), cases, "x int, total int, n int"
    )
    assert tiers == list(cases.values())


def test_scores_range_from_25_to_100_and_round_half_up(spark):
    buckets = [(1, 1, 1, 1, 1), (4, 4, 4, 4, 4), (1, 1, 2, 1, 1)]
    schema = ", ".join(f"{kpi}_bucket int" for kpi in HEALTH_WEIGHTS)
    scores = evaluate(spark, weighted_score(HEALTH_WEIGHTS), buckets, schema)
    assert scores == [25, 100, Decimal("31.3")]
