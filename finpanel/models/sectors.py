"""Predict sectors from financial ratios, so unlabelled companies can be assigned to peer groups."""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from finpanel.operators.joins import lookup_join
from finpanel.operators.reshape import union_by_name
from finpanel.session import map_concurrently, pin, materialize_with_aggregate
from finpanel.sources.releases import Release, publish

log = logging.getLogger(__name__)

SUGGESTIONS, QUALITY = "suggestions", "quality"

_SECTORS_PER_PASS = 10_000
_COVARIANCE_REGULARIZATION = 1e-4

# Cost structure, capital intensity and financing distinguish sectors better than size does.
_FEATURE_RATIOS = (
    ("gross_profit", "revenue"),
    ("operating_income", "revenue"),
    ("double(ebitda) - operating_income", "revenue"),
    ("capex", "revenue"),
    ("revenue", "total_assets"),
    ("total_liabilities", "total_assets"),
    ("current_assets", "total_assets"),
    ("cash", "total_assets"),
)


def suggest_sectors(
    history: DataFrame, companies: DataFrame, location: str, num_folds: int = 4
) -> Release:
    """Publish a predicted sector for every company with history, and the accuracy on known labels.

    Uses k-fold cross-validation with linear discriminant analysis (LDA): each fold is predicted
    by a model trained on the others, which prevents label leakage. The model is one row of
    aggregates per label, so it scales to any number of labels.
    """
    spark = history.sparkSession
    examples = pin(_build_company_features(history, companies))
    with_folds = _assign_folds(examples, num_folds)
    predictions = map_concurrently(
        spark, lambda fold: _predict_fold(with_folds, fold), range(num_folds)
    )
    with publish(spark, location) as release:
        release.write(SUGGESTIONS, union_by_name(predictions))
        release.write(QUALITY, compute_held_out_accuracy(release.read(SUGGESTIONS)))
    if log.isEnabledFor(logging.INFO):
        log.info("sector suggestions: %s", release.read(QUALITY).first().asDict())
    return release


def compute_held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on labelled companies, along with a majority-class baseline."""
    return (
        suggestions.where("known_sector IS NOT NULL")
        .groupBy("known_sector")
        .agg(
            count("*").alias("size"),
            expr("count_if(predicted_sector = known_sector)").alias("hits"),
        )
        .selectExpr(
            "coalesce(sum(size), 0) AS graded_companies",
            "sum(hits) / sum(size) AS accuracy",
            "max(size) / sum(size) AS baseline_accuracy",
        )
    )


def _build_company_features(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Average each tanh-scaled ratio over a company's periods and add missing-value indicators."""
    means = [
        f"avg(tanh(try_divide(double({numerator}), double({denominator}))))"
        for numerator, denominator in _FEATURE_RATIOS
    ]
    features_sql = ", ".join(
        f"coalesce({mean}, 0), double({mean} IS NULL)" for mean in means
    )
    labels = companies.selectExpr("symbol", "nullif(sector, 'Unknown') AS known_sector")
    features = history.groupBy("symbol").agg(expr(f"array({features_sql}) AS traits"))
    return features.join(labels, "symbol")


def _assign_folds(examples: DataFrame, num_folds: int) -> DataFrame:
    """Assign companies to folds by symbol hash.

    Two labelled companies are forced into different folds, so every fold has training data.
    """
    min_symbol, max_symbol = (
        examples.dropna().agg(F.min("symbol"), F.max("symbol")).first()
    )
    symbol = col("symbol")
    hash_fold = pmod(xxhash64(symbol), lit(num_folds))
    fold = (
        when(symbol == min_symbol, 0).when(symbol == max_symbol, 1).otherwise(hash_fold)
    )
    return examples.withColumn("fold", fold)


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    in_fold = col("fold") == fold
    train_df = examples.where(~in_fold).dropna()
    test_df = examples.where(in_fold)
    centroid_sql = ", ".join(
        f"avg(traits[{i}])" for i in range(2 * len(_FEATURE_RATIOS))
    )
    centroids, num_sectors = materialize_with_aggregate(
        train_df.groupBy("known_sector").agg(
            expr("count(*) AS size"), expr(f"array({centroid_sql}) AS traits")
        )
    )
    if not num_sectors:
        return test_df.selectExpr(
            "symbol", "known_sector", "string(NULL) AS predicted_sector"
        )
    discriminants = _fit_discriminants(train_df, centroids)
    scored = test_df.withColumn("best", lit(None))
    num_batches = math.ceil(num_sectors / _SECTORS_PER_PASS)
    for batch_index in range(num_batches):
        batch = discriminants.where(
            f"pmod(xxhash64(sector), {num_batches}) = {batch_index}"
        )
        batch = batch.selectExpr("collect_list(struct(*)) AS rules")
        scores = f"transform(rules, r -> struct({_dot_product_sql('traits', 'r.weights')} + r.bias, r.sector))"
        best = expr(f"greatest(best, array_max({scores}))")
        scored = lookup_join(scored, batch, []).withColumn("best", best).drop("rules")
    return scored.selectExpr(
        "symbol", "known_sector", "best.sector AS predicted_sector"
    )


def _fit_discriminants(train_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each sector's LDA ``weights`` and ``bias`` using a pooled covariance matrix."""
    covariance = _second_moment_matrix(train_df, lit(1)) - _second_moment_matrix(
        centroids, col("size")
    )
    precision = np.linalg.inv(
        covariance + _COVARIANCE_REGULARIZATION * np.eye(len(covariance))
    )
    weights = expr(
        f"transform(precision, line -> {_dot_product_sql('line', 'traits')})"
    )
    bias = f"ln(size) - {_dot_product_sql('traits', 'weights')} / 2 AS bias"
    return (
        centroids.withColumn("precision", array(*map(lit, precision)))
        .withColumn("weights", weights)
        .selectExpr("known_sector AS sector", "weights", bias)
    )


def _second_moment_matrix(rows: DataFrame, weight: Column) -> np.ndarray:
    """Return the weighted mean of the product of each pair of features."""
    exploded = rows.select(weight.alias("weight"), "traits", posexplode("traits"))
    means = (
        f"sum(weight * col * traits[{i}]) / sum(weight)"
        for i in range(2 * len(_FEATURE_RATIOS))
    )
    return np.array(sorted(exploded.groupBy("pos").agg(*map(expr, means)).collect()))[
        :, 1:
    ]


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (a, b) -> a + b)"
