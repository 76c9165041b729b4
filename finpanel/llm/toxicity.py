"""Score toxicity by the likelihood ratio of a toxic and a non-toxic language model.

Spark counts the bigrams of all labelled texts. Every discriminative n-gram gets its own estimate,
however rare it is in the corpus; the rest use the shared backoff. A small model is broadcast, and
a larger one is joined with the bigrams of the texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    zeroifnull,
)

from finpanel.llm.kneser_ney import (
    TOKEN_BITS,
    TOKEN_MASK,
    ClassModels,
    StoredClassModels,
    extract_bigrams,
    fit_kneser_ney,
)
from finpanel.llm.logistic import fit_log_odds
from finpanel.llm.texts import (
    distinct_per_row,
    configure_arrow_batch_size,
    slice_batches,
)
from finpanel.operators.joins import BROADCAST_ROWS
from finpanel.session import (
    Store,
    pin_as_table,
    materialize_with_aggregate,
    scratch_tables,
)

_CLASSES = (0, 1)
_MIN_G_STATISTIC = 20.0
_MIN_FREQUENCY_RATIO = 4.0
_LOG_RATIO_UNIT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the calibration that maps their log ratio to log-odds."""

    classes: ClassModels | StoredClassModels
    slope: float
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on every document whose ``doc_id`` has a ``label`` of 1 (toxic) or 0.

    Other labels and null ids are ignored, and rows are not deduplicated. If either class has no
    examples, every text scores close to the fraction of toxic labels, or 0.5 with no labels.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as store:
        examples = _join_labels(docs, labels, store)
        class_models = _fit_class_models(store(_count_bigrams(examples)), store)
        return ToxicityModel(class_models, *_calibrate(examples, class_models, store))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the per-token ``log_ratio`` and a ``score`` from 0 to 1 for every row.

    Texts are not truncated. A null or empty text scores like one with no discriminative n-grams.
    """
    with_ratios = _add_log_ratio(docs.select("doc_id", "text"), model.classes)
    score = _score(model, col("log_ratio")).alias("score")
    return with_ratios.select("document.doc_id", "log_ratio", score)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns unchanged."""
    with_ratios = _add_log_ratio(docs, model.classes)
    return with_ratios.where(_score(model, col("log_ratio")) < threshold).select(
        "document.*"
    )


def _join_labels(docs: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """Return the labelled texts. They are read twice, so a shuffle join is materialized."""
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").where(
        "label IN (0, 1)"
    )
    valid_labels, n_labels = materialize_with_aggregate(valid_labels, store=store)
    texts = docs.select("doc_id", "text")
    if n_labels <= BROADCAST_ROWS:
        return texts.join(F.broadcast(valid_labels), "doc_id").drop("doc_id")
    return store(texts.join(valid_labels, "doc_id").drop("doc_id"))


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each bigram's document frequency per class, so that no single text can inflate it."""

    def count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bigrams, rows = distinct_per_row(
                *extract_bigrams(batch["text"].fill_null(""))
            )
            packed = bigrams << 1 | batch["label"].to_numpy()[rows]
            packed, counts = np.unique(packed, return_counts=True)
            yield pa.record_batch(
                {"pair": packed >> 1, "label": packed & 1, "count": counts}
            )

    partial_counts = examples.mapInArrow(
        count_slices, "pair long, label long, count long"
    )
    sums = (expr(f"sum(IF(label = {c}, count, 0)) AS count_{c}") for c in _CLASSES)
    return partial_counts.groupBy("pair").agg(*sums)


def _fit_class_models(
    bigram_counts: DataFrame, store: Store
) -> ClassModels | StoredClassModels:
    totals = bigram_counts.selectExpr(
        *(f"coalesce(sum(count_{c}), 0)" for c in _CLASSES),
        *(f"count_if(count_{c} > 0)" for c in _CLASSES),
    ).first()
    class_totals, type_counts = totals[:2], totals[2:]
    unpivot_sql = (
        f"stack(2, true, shiftright(pair, {TOKEN_BITS}), false, pair & {TOKEN_MASK})"
    )
    agg_templates = (
        "sum(count_{0}) AS count_{0}",
        "sum(IF(leads, count_{0}, 0)) AS context_{0}",
        "count_if(NOT leads AND count_{0} > 0) AS continuation_{0}",
    )
    token_stats = (
        bigram_counts.selectExpr(
            f"{unpivot_sql} AS (leads, token)", "count_0", "count_1"
        )
        .groupBy("token")
        .agg(
            *(expr(template.format(c)) for template in agg_templates for c in _CLASSES)
        )
        .withColumn("telling", _is_discriminative("continuation", type_counts))
    )
    return fit_kneser_ney(
        bigram_counts.where(_is_discriminative("count", class_totals)),
        token_stats,
        type_counts,
        store,
    )


def _is_discriminative(column_prefix: str, totals: Sequence[int]) -> Column:
    """Return whether the class frequencies differ by a large ratio and pass the G-test."""
    counts = [col(f"{column_prefix}_{c}") for c in _CLASSES]
    freqs = [counts[c] / max(totals[c], 1) for c in _CLASSES]
    pooled_freq = (counts[0] + counts[1]) / max(sum(totals), 1)
    terms = (
        zeroifnull(counts[c] * log(try_divide(freqs[c], pooled_freq))) for c in _CLASSES
    )
    meets_min_ratio = greatest(*freqs) >= _MIN_FREQUENCY_RATIO * least(*freqs)
    return meets_min_ratio & (2 * sum(terms) >= _MIN_G_STATISTIC)


def _add_log_ratio(
    docs: DataFrame,
    class_models: ClassModels | StoredClassModels,
    store: Store = pin_as_table,
) -> DataFrame:
    """Return each row as a ``document`` struct, alongside the ``log_ratio`` of its text."""
    configure_arrow_batch_size(docs.sparkSession)
    document = struct("*").alias("document")
    if isinstance(class_models, ClassModels):
        return docs.select(document, _log_ratio(docs, class_models))
    # Ids may be null or duplicated, so add a surrogate key, materialized to match on both reads.
    keyed_docs = store(
        docs.select(document, monotonically_increasing_id().alias("row"))
    )
    ratios = class_models.mean_log_ratios(keyed_docs.select("row", "document.text"))
    log_ratio = coalesce("log_ratio", lit(class_models.shared)).alias("log_ratio")
    return keyed_docs.join(ratios, "row", "left").select("document", log_ratio)


def _log_ratio(docs: DataFrame, class_models: ClassModels) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast(vars(class_models))

    @arrow_udf("double")
    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        models = ClassModels(**broadcast.value)
        batch = pa.record_batch({"text": texts.fill_null("")})
        ratios = (
            models.mean_log_ratio(chunk["text"]) for chunk in slice_batches([batch])
        )
        return pa.array(np.concatenate([np.empty(0), *ratios]))

    return compute_log_ratios("text").alias("log_ratio")


def _dampen_log_ratio(log_ratio: Column) -> Column:
    """Compress the extreme ratios of very short texts so they cannot dominate the calibration."""
    return asinh(log_ratio / _LOG_RATIO_UNIT)


def _calibrate(
    examples: DataFrame, class_models: ClassModels | StoredClassModels, store: Store
) -> tuple[float, float]:
    """Fit the log-odds slope and intercept on a histogram of at most a few thousand bins."""
    with_ratios = _add_log_ratio(examples, class_models, store)
    evidence = F.round(_dampen_log_ratio(col("log_ratio")), 2).alias("evidence")
    counts = expr("count_if(label = 1)"), expr("count_if(label = 0)")
    bins = (
        with_ratios.select("document.label", evidence).groupBy("evidence").agg(*counts)
    )
    return fit_log_odds(*np.array(sorted(bins.collect()), float).reshape(-1, 3).T)


def _score(model: ToxicityModel, log_ratio: Column) -> Column:
    return 1 / (
        1 + exp(-(model.slope * _dampen_log_ratio(log_ratio) + model.intercept))
    )
