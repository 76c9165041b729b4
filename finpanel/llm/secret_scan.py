"""Detect secrets using known patterns and randomness tests, entirely in Spark SQL.

Every long token is run through the tests in ``randomness``. The Benjamini-Hochberg procedure then
identifies the significantly non-random tokens across the corpus, and the rest are reported. It is
stratified by encoding and length bucket, because the tests gain power with length and the
proportion of ordinary words varies: a single threshold would be too strict for some strata and too
lax for others. Texts are read once and never shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from finpanel.llm.randomness import TOKEN_CHARACTERS, randomness_tests_sql
from finpanel.session import pin_as_table

_BINS_PER_LOG_UNIT = 20
_MAX_BIN = 1000


class _SecretPattern(NamedTuple):
    """A regex whose matches count only if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


_KNOWN_PATTERNS = (
    _SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    _SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    _SecretPattern("hex", "[0-9a-f]{16,}"),
)
KNOWN_KINDS = tuple(secret_pattern.kind for secret_pattern in _KNOWN_PATTERNS)


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of every row, each with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then kind.
    ``assign`` is a keyword with its value, ``access`` an access key id and ``hex`` a long run of
    hex digits. ``random`` is a token of at least ``min_length`` characters that is not contained in
    any of these and is not significantly non-random. Of the tokens discarded as non-random, at most
    about ``false_discovery_rate`` are actually random.

    Texts are scanned in full. Null or empty text has no spans. Duplicate rows and null ids are
    preserved, and empty input gives empty output.
    """
    scanned = pin_as_table(_scan(docs, max(min_length, 2)))
    is_random = "token.step < coalesce(try_element_at(first_dismissed, token.stratum), 2147483647)"
    in_known_span = (
        "exists(known, span -> span.start <= token.start AND token.end <= span.end)"
    )
    random_spans = f"""transform(filter(tokens, token -> {is_random} AND NOT {in_known_span}),
        token -> struct(token.start AS start, {len(KNOWN_KINDS)} AS kind, token.end AS end))"""
    kinds = ", ".join(f"'{kind}'" for kind in (*KNOWN_KINDS, "random"))
    spans = f"""transform(sort_array(concat(known, {random_spans})),
        span -> struct(array({kinds})[span.kind] AS kind, span.start AS start, span.end AS end))"""
    cutoffs = _compute_fdr_cutoffs(scanned, false_discovery_rate).scalar()
    with_cutoffs = scanned.withColumn("first_dismissed", cutoffs)
    return with_cutoffs.selectExpr("doc_id", f"{spans} AS spans")


def _scan(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each row's ``known`` pattern spans, and its long ``tokens`` with their test results.

    Each p-value is stored as a log-scale bin index, ``step``. Higher bins mean smaller p-values.
    """
    df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    token_pattern = _SecretPattern(
        "token", f"(?<![{TOKEN_CHARACTERS}])[{TOKEN_CHARACTERS}]{{{min_length},}}"
    )
    for secret_pattern in (*_KNOWN_PATTERNS, token_pattern):
        df = _locate_matches(df, secret_pattern)
    known_spans = ", ".join(
        f"transform({kind}, hit -> struct(hit.start AS start, {index} AS kind, hit.end AS end))"
        for index, kind in enumerate(KNOWN_KINDS)
    )
    tokens = f"""zip_with(token, transform(token, hit -> {randomness_tests_sql("hit.found")}),
        (hit, tested) -> struct(
            hit.start AS start,
            hit.end AS end,
            concat(tested.encoding, '/', int(2 * log2(hit.end - hit.start))) AS stratum,
            int(least(-ln(tested.p_value) * {_BINS_PER_LOG_UNIT}, {_MAX_BIN})) AS step))"""
    return df.selectExpr(
        "doc_id", f"concat({known_spans}) AS known", f"{tokens} AS tokens"
    )


def _locate_matches(df: DataFrame, secret_pattern: _SecretPattern) -> DataFrame:
    """Add a column of matches (``start``, ``end``, ``found``) named after the pattern's kind.

    Spark returns matches but not their offsets, so these are computed as prefix sums of the gap
    and match lengths, by recursive doubling in O(n log n).
    """
    regex = f"r'{secret_pattern.pattern}'"
    segment_lengths = f"""zip_with(slice(split(text, {regex}), 1, size(matches)), matches,
        (gap, found) -> length(gap) + length(found))"""
    end_offsets = f"""aggregate(sequence(0, int(log2(size(matches)))), {segment_lengths}, (sums, level) ->
        transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, level)), 0)))"""
    spans = f"""zip_with(matches, {end_offsets},
        (found, last) -> struct(last - length(found) AS start, last AS end, found AS found))"""
    if secret_pattern.min_length:
        captured = f"regexp_extract(hit.found, {regex}, {secret_pattern.group})"
        spans = (
            f"filter({spans}, hit -> length({captured}) >= {secret_pattern.min_length})"
        )
    return (
        df.withColumn("matches", expr(f"regexp_extract_all(text, {regex}, 0)"))
        .withColumn(
            secret_pattern.kind, expr(f"IF(size(matches) = 0, array(), {spans})")
        )
        .drop("matches")
    )


def _compute_fdr_cutoffs(scanned: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Map each stratum to the bin of the largest p-value that Benjamini-Hochberg rejects.

    This operates on counts per bin, so its size depends on the number of bins, not on the corpus.
    """
    return (
        scanned.selectExpr("inline(tokens)")
        .groupBy("stratum", "step")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY stratum ORDER BY step DESC) AS place",
            "sum(count) OVER (PARTITION BY stratum) AS tested",
        )
        .where(
            f"exp(-step / {_BINS_PER_LOG_UNIT}) <= {false_discovery_rate}D * place / tested"
        )
        .groupBy("stratum")
        .agg(F.min("step").alias("step"))
        .selectExpr("map_from_entries(collect_list(struct(stratum, step)))")
    )
