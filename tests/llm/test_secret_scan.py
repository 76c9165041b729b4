"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest

from finpanel.llm import queries
from finpanel.llm.randomness import randomness_tests_sql
from finpanel.llm.secret_scan import find_secrets
from finpanel.operators.reshape import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    words,
)
from tests.support import run_sql, collect_tuples

# Secret type -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
ALPHABETS = {
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": ascii_lowercase + digits,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "-_",
}


def plain_spans(text):
    matches = (
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secret_spans(spark, texts):
    rows = sorted(find_secrets(corpus(spark, texts).repartition(2)).collect())
    return [[tuple(span) for span in row.spans] for row in rows]


def test_known_pattern_spans_match_python_regex(spark):
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "apikey",
            "ſecret",
            "=",
            " : ",
            '"',
            "'",
            " ",
            "\n",
        ),
        *("AKIA", "QQQQ7777", "abcdef01", "0123", "x.y/z+", "\U0001f3ed", "token="),
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += [
        "token=token: abcdefghijklmnop",
        LONG_TEXT + " " + "0123456789abcdef " * 3000,
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert pattern_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(
        SECRET_PATTERNS
    )


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding):
    rng = random.Random(4)
    tokens = [("".join(rng.choices(ALPHABETS[encoding], k=48)),) for _ in range(600)]
    result_df = create_literal_df(spark, tokens, "token string").selectExpr(
        f"{randomness_tests_sql('token')} AS t"
    )
    encodings, p_values = zip(*collect_tuples(result_df.select("t.*")), strict=True)
    assert Counter(encodings).most_common(1)[0][0] == encoding
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.08
    )


def test_flags_random_tokens_but_not_structured_tokens(spark):
    rng = random.Random(6)
    secrets = [
        "".join(rng.choices(alphabet, k=rng.choice([20, 32, 64])))
        for alphabet in ALPHABETS.values()
        for _ in range(60)
    ]
    non_secrets = [
        *("".join(words(8, n)).replace("ä", "a").replace("é", "e") for n in range(200)),
        *(
            "AbstractSingletonProxyFactoryBean",
            "usr/local/share/applications",
            "-" * 40,
        ),
        *(
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
            "Aa1" * 10,
            "state-of-the-art-results",
            "Z" * 5000,
        ),
    ]
    spans_per_doc = collect_secret_spans(
        spark, [f"é {token}." for token in (*secrets, *non_secrets)]
    )
    detected = [
        spans == [("random", 2, 2 + len(token))]
        for token, spans in zip(secrets, spans_per_doc, strict=False)
    ]
    assert np.mean(detected) >= 0.97
    assert not any(spans_per_doc[len(secrets) :])


def test_random_token_inside_known_pattern_is_reported_once(spark):
    text = "secret: q7Zp2LmX9vRt4KbN8sWc3JhY"
    assert collect_secret_spans(spark, [text]) == [[("assign", 0, len(text))]]


def test_handles_edge_case_rows_and_empty_input(spark):
    span_counts_df = find_secrets(make_edge_case_corpus(spark)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert Counter(collect_tuples(span_counts_df)) == Counter(
        (row[0], 0) for row in EDGE_CASE_ROWS
    )
    assert find_secrets(corpus(spark, [])).isEmpty()


def test_query_counts_and_hashes_pattern_matches_per_document(spark, sample_dir):
    texts = dict(
        collect_tuples(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    result_rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
