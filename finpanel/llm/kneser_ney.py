"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, with a shared backoff.

For class c, with n the bigram counts and m the continuation counts (distinct predecessors)::

    P_c(w | v) = own(n_c(v, w)) / n_c(v) + rest_c(v) * P_c(w)
    P_c(w)     = own(m_c(w)) / m_c       + rest_c    * P_shared(w)

``own`` is the discounted count for a discriminative n-gram, and zero otherwise. ``rest`` is the
backoff weight (the remaining probability mass), and ``P_shared`` pools the leftover counts of both
classes. Sampling noise therefore cancels out in the likelihood ratio instead of dominating it.

A bigram has a class-specific count only if its second token is also discriminative. Duplicate
texts inflate bigram counts but not continuation counts, so this prevents benign phrases in a
heavily duplicated text from being scored as toxic. Column names end in 0 for the non-toxic class
and 1 for the toxic class.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, log, shiftright

from finpanel.llm.texts import hash_strings, slice_batches, split_words, mark_run_starts
from finpanel.operators.joins import BROADCAST_ROWS
from finpanel.session import Store, pin_as_table, materialize_with_aggregate

DISCOUNT = 0.75
TOKEN_BITS = 31
TOKEN_MASK = (1 << TOKEN_BITS) - 1

_ENTRY_KINDS = ("bigram", "context", "token")
_START_OF_TEXT = 0
_TOKEN_PATTERN = re.compile(r"\w{1,5}|\n")


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram bit-packed into one integer, along with its row index.

    Tokens are hashed subwords of lowercased words, so inflected forms share a stem token.
    """
    words = split_words(texts)
    vocab_text = "\n".join(
        [*words.vocabulary.to_numpy(zero_copy_only=False), ""]
    ).lower()
    subwords = pa.array(
        _TOKEN_PATTERN.findall(vocab_text), pa.string()
    ).dictionary_encode()
    is_separator = pc.equal(subwords, "\n").to_numpy(zero_copy_only=False)
    hashes = hash_strings(subwords.dictionary).astype(np.int64) & TOKEN_MASK
    word_ends = np.cumsum(~is_separator)[is_separator]
    word_tokens = pa.ListArray.from_arrays(
        np.append(0, word_ends).astype(np.int32),
        hashes[subwords.indices.to_numpy()[~is_separator]],
    ).take(words.ids)
    tokens = word_tokens.flatten().to_numpy()
    row_indices = np.repeat(words.rows, word_tokens.value_lengths().to_numpy())
    prev_tokens = np.where(
        mark_run_starts(row_indices), _START_OF_TEXT, np.roll(tokens, 1)
    )
    return prev_tokens << TOKEN_BITS | tokens, row_indices


@dataclass(frozen=True)
class ClassModels:
    """In-memory log-probability ratios (toxic over non-toxic), in backoff form.

    A known bigram uses its own log ratio. Any other backs off to the sum of its first token's
    context log ratio and its second token's unigram log ratio. The latter defaults to ``shared``
    for tokens with no class-specific count.
    """

    of_bigram: pd.Series
    of_context: pd.Series
    of_token: pd.Series
    shared: float

    def mean_log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-token log-likelihood ratio (toxic over non-toxic).

        A text with no tokens is treated like one with no discriminative n-grams.
        """
        bigrams, row_indices = extract_bigrams(texts)
        backoff = _look_up(self.of_context, bigrams >> TOKEN_BITS, 0.0)
        backoff += _look_up(self.of_token, bigrams & TOKEN_MASK, self.shared)
        totals = np.bincount(
            row_indices, _look_up(self.of_bigram, bigrams, backoff), len(texts)
        )
        lengths = np.bincount(row_indices, minlength=len(texts))
        return np.where(lengths > 0, totals / np.maximum(lengths, 1), self.shared)


@dataclass(frozen=True)
class StoredClassModels:
    """Table-backed ``ClassModels``, with columns ``kind``, ``key`` and ``figure`` (log ratio)."""

    figures: DataFrame
    shared: float

    def mean_log_ratios(self, texts: DataFrame) -> DataFrame:
        """Return the mean ``log_ratio`` of each ``text`` with tokens, by its unique ``row`` ID."""
        bigrams = texts.mapInArrow(
            _collect_bigram_occurrences, "pair long, rows array<long>"
        )
        join_keys = ("pair", f"shiftright(pair, {TOKEN_BITS})", f"pair & {TOKEN_MASK}")
        for kind, key in zip(_ENTRY_KINDS, join_keys, strict=True):
            lookup = self.figures.where(f"kind = '{kind}'").selectExpr(
                "key", f"figure AS {kind}"
            )
            bigrams = bigrams.join(lookup, expr(f"({key}) = key"), "left").drop("key")
        log_ratio = (
            f"coalesce(bigram, zeroifnull(context) + coalesce(token, {self.shared}D))"
        )
        occurrences = bigrams.selectExpr(
            "explode(rows) AS row", f"{log_ratio} AS figure"
        )
        return occurrences.groupBy("row").agg(avg("figure").alias("log_ratio"))


def fit_kneser_ney(
    bigrams: DataFrame, tokens: DataFrame, type_counts: tuple[int, int], store: Store
) -> ClassModels | StoredClassModels:
    """Fit both class models from the counts of the discriminative ``bigrams``.

    ``tokens`` holds each token's ``context`` and ``continuation`` counts, and a ``telling`` flag
    for discriminative tokens. ``type_counts`` is the number of distinct bigrams per class. The log
    ratios are collected to the driver if small enough to broadcast, and otherwise kept as a table.
    """
    if not all(type_counts):
        empty = pd.Series([], pd.Index([], np.int64), float)
        return ClassModels(empty, empty, empty, 0.0)
    tokens = store(tokens)
    unigrams, default_log_ratio = _compute_unigram_probabilities(
        tokens.where("telling"), type_counts
    )
    bigrams = bigrams.select(
        "pair",
        shiftright("pair", TOKEN_BITS).alias("first"),
        col("pair").bitwiseAND(TOKEN_MASK).alias("second"),
        *_discounted_counts("count"),
    ).join(unigrams, "second")
    contexts = (
        bigrams.groupBy("first")
        .agg(*_per_class_columns("sum(own_{c}) AS kept_{c}"))
        .join(tokens.withColumnRenamed("token", "first"), "first")
        .select(
            "first",
            *_per_class_columns("kept_{c}"),
            *_per_class_columns("greatest(context_{c}, 1) AS seen_{c}"),
        )
        .select("*", *_per_class_columns("1 - kept_{c} / seen_{c} AS rest_{c}"))
    )
    prob_expr = "own_{c} / seen_{c} + rest_{c} * unigram_{c}"
    log_ratios = (
        _compute_log_ratios(
            bigrams.join(contexts, "first"), "bigram", "pair", prob_expr
        )
        .union(_compute_log_ratios(contexts, "context", "first", "rest_{c}"))
        .union(_compute_log_ratios(unigrams, "token", "second", "unigram_{c}"))
    )
    log_ratios, num_entries = materialize_with_aggregate(log_ratios, store=store)
    if num_entries > BROADCAST_ROWS:
        return StoredClassModels(pin_as_table(log_ratios), default_log_ratio)
    entries = log_ratios.toArrow().to_pandas().set_index("key").sort_index()
    return ClassModels(
        *(entries.loc[entries["kind"] == kind, "figure"] for kind in _ENTRY_KINDS),
        default_log_ratio,
    )


def _compute_unigram_probabilities(
    tokens: DataFrame, type_counts: tuple[int, int]
) -> tuple[DataFrame, float]:
    """Return per-class probabilities of the discriminative tokens, and the default log ratio."""
    tokens = tokens.select("*", *_discounted_counts("continuation"))
    discounted_totals = tokens.select(
        *_per_class_columns("zeroifnull(sum(own_{c}))")
    ).first()
    backoff_weights = [
        1 - discounted / total
        for discounted, total in zip(discounted_totals, type_counts, strict=True)
    ]
    shared_prob = expr("continuation_0 - own_0 + continuation_1 - own_1") / (
        sum(type_counts) - sum(discounted_totals)
    )
    prob_cols = {
        f"unigram_{c}": col(f"own_{c}") / type_counts[c]
        + backoff_weights[c] * shared_prob
        for c in (0, 1)
    }
    unigrams = tokens.withColumns(prob_cols).selectExpr("token AS second", *prob_cols)
    return unigrams, math.log(backoff_weights[1] / backoff_weights[0])


def _per_class_columns(expr_template: str) -> list[Column]:
    return [expr(expr_template.format(c=c)) for c in (0, 1)]


def _discounted_counts(prefix: str) -> list[Column]:
    return _per_class_columns(f"greatest({prefix}_{{c}} - {DISCOUNT}D, 0) AS own_{{c}}")


def _compute_log_ratios(
    df: DataFrame, kind: str, key_col: str, prob_expr: str
) -> DataFrame:
    non_toxic, toxic = _per_class_columns(prob_expr)
    return df.select(lit(kind), key_col, log(toxic / non_toxic)).toDF(
        "kind", "key", "figure"
    )


def _collect_bigram_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group row IDs by bigram within each batch slice, so frequent bigrams do not skew joins."""
    for batch in slice_batches(batches):
        bigrams, row_indices = extract_bigrams(batch["text"].fill_null(""))
        order = np.argsort(bigrams, kind="stable")
        starts = np.flatnonzero(mark_run_starts(bigrams[order]))
        offsets = np.append(starts, len(order)).astype(np.int32)
        row_ids = pa.ListArray.from_arrays(
            offsets, batch["row"].take(row_indices[order])
        )
        yield pa.record_batch({"pair": bigrams[order[starts]], "rows": row_ids})


def _look_up(
    table: pd.Series, keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    indices = table.index.get_indexer(keys)
    return np.where(indices >= 0, np.append(table.to_numpy(), 0.0)[indices], default)
