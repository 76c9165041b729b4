"""Predict next year's loss and net margin: train on early years, score and evaluate later ones.

Each job publishes its ``model``, the ``scores`` of that saved model and their ``quality`` metrics.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, expr, lit

from finpanel.functions.rounding import clip_to_range, stored_kpi
from finpanel.models.features import PROFILE_KPIS, build_yearly_profiles
from finpanel.operators.joins import lookup_join
from finpanel.operators.periods import SYMBOL_YEAR_WINDOW, next_year_sql
from finpanel.session import pin
from finpanel.sources.releases import DraftRelease, Release, publish

log = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2019
SCORES, QUALITY = "scores", "quality"

# tanh preserves resolution around break-even, where most companies are, and dampens outliers.
_LOSS_FEATURES = (
    *PROFILE_KPIS,
    "tanh(10 * net_margin)",
    "tanh(10 * roa)",
    "tanh(10 * fcf_margin)",
)
# Margins revert to a company's typical level, and do so faster after a large one-off deviation.
_MARGIN_FEATURES = (
    *PROFILE_KPIS,
    "usual_margin",
    "tanh(10 * (net_margin - usual_margin))",
    "tanh(4 * net_margin)",
)


def predict_losses(
    history: DataFrame, location: str, last_training_year: int = LAST_TRAINING_YEAR
) -> Release:
    """Predict each company's probability of a loss next year using logistic regression."""
    labelled = build_yearly_profiles(history).withColumn(
        "next_year_loss", expr(f"{next_year_sql('net_income')} < 0")
    )
    train_df, test_df = _train_test_split(
        labelled, _LOSS_FEATURES, "double(next_year_loss)", last_training_year
    )
    with publish(history.sparkSession, location) as release:
        augmented_df = _add_prior_examples(
            train_df, len(_LOSS_FEATURES), labels=[0.0, 1.0]
        )
        model = _fit_and_reload(
            LogisticRegression(regParam=0.001, tol=1e-4), augmented_df, release
        )
        probability = vector_to_array("probability")[1].alias("loss_probability")
        scores = model.transform(test_df).select(
            "symbol", "year", "next_year_loss", probability
        )
        release.write(SCORES, scores)
        _log_metrics(release, evaluate_loss_predictions(release.read(SCORES), train_df))
    return release


def forecast_margins(
    history: DataFrame, location: str, last_training_year: int = LAST_TRAINING_YEAR
) -> Release:
    """Predict each company's next net margin using ridge regression on its yearly change."""
    trailing_window = f"{SYMBOL_YEAR_WINDOW} RANGE BETWEEN 5 PRECEDING AND CURRENT ROW"
    labelled = build_yearly_profiles(history).selectExpr(
        *("symbol", "year", *PROFILE_KPIS),
        f"{next_year_sql('net_margin')} AS next_margin",
        f"percentile(net_margin, 0.5) OVER ({trailing_window}) AS usual_margin",
    )
    margin_change = "next_margin - net_margin"
    train_df, test_df = _train_test_split(
        labelled, _MARGIN_FEATURES, margin_change, last_training_year
    )
    with publish(history.sparkSession, location) as release:
        augmented_df = _add_prior_examples(
            train_df, len(_MARGIN_FEATURES), labels=[-0.01, 0.01]
        )
        model = _fit_and_reload(
            LinearRegression(regParam=0.0001), augmented_df, release
        )
        predicted_margin = clip_to_range("net_margin + prediction").alias(
            "predicted_margin"
        )
        output_columns = ("symbol", "year", "net_margin", "next_margin")
        release.write(
            SCORES, model.transform(test_df).select(*output_columns, predicted_margin)
        )
        _log_metrics(release, evaluate_margin_forecasts(release.read(SCORES)))
    return release


def model_path(release: Release) -> str:
    """Return the path of a forecast job's saved model, for use with MLlib's ``load``."""
    return f"{release.location}/{release.name}/model"


def evaluate_loss_predictions(scores: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC of the predicted loss probabilities.

    The baseline Brier score uses the training set's loss rate as a constant prediction. AUC is
    computed on probabilities rounded to four decimal places, so at most 10,001 bins are collected.
    """
    labelled_scores = lookup_join(
        scores.selectExpr(
            "loss_probability", "double(next_year_loss) AS loss"
        ).dropna(),
        train_df.selectExpr("avg(label) AS loss_rate"),
        [],
    )
    probability_bins = labelled_scores.groupBy(
        stored_kpi("loss_probability").alias("level")
    ).agg(
        expr("sum(loss) AS losses"),
        expr("sum(1 - loss) AS profits"),
        expr("sum(power(loss - loss_probability, 2)) AS model_error"),
        expr("sum(power(loss - loss_rate, 2)) AS baseline_error"),
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(level, losses, profits))),
        struct(0D AS below, 0D AS pairs),
        (seen, at) -> struct(seen.below + at.profits AS below,
                             seen.pairs + at.losses * (seen.below + at.profits / 2) AS pairs)
    ).pairs"""
    return probability_bins.selectExpr(
        "bigint(coalesce(sum(losses + profits), 0)) AS graded_rows",
        "sum(model_error) / sum(losses + profits) AS squared_error",
        "sum(baseline_error) / sum(losses + profits) AS baseline_squared_error",
        f"try_divide({concordant_pairs}, sum(losses) * sum(profits)) AS area_under_roc",
    )


def evaluate_margin_forecasts(scores: DataFrame) -> DataFrame:
    """Compute the mean squared error of the predicted margins and of a no-change baseline."""
    return scores.selectExpr(
        "count(next_margin) AS graded_rows",
        "avg(power(next_margin - predicted_margin, 2)) AS squared_error",
        "avg(power(next_margin - net_margin, 2)) AS baseline_squared_error",
    )


def _train_test_split(
    profiles: DataFrame, features: Sequence[str], label: str, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    """Add feature vectors and split by year into labelled training rows and all later rows."""
    examples = pin(profiles.dropna(subset=list(PROFILE_KPIS))).withColumns(
        {
            "features": array_to_vector(expr(f"array({', '.join(features)})")),
            "label": expr(label),
        }
    )
    is_training_year = col("year") <= last_training_year
    return examples.where(is_training_year).dropna(subset="label"), examples.where(
        ~is_training_year
    )


def _add_prior_examples(
    train_df: DataFrame, feature_count: int, labels: list[float]
) -> DataFrame:
    """Add a zero-vector example per label, so fitting works on empty or single-label data."""
    prior_examples = train_df.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), feature_count)), explode(lit(labels))
    )
    return train_df.select("features", "label").union(prior_examples)


def _fit_and_reload(
    estimator: Estimator, train_df: DataFrame, release: DraftRelease
) -> Model:
    model = estimator.fit(train_df)
    model.save(model_path(release))
    return type(model).load(model_path(release))


def _log_metrics(release: DraftRelease, metrics: DataFrame) -> None:
    release.write(QUALITY, metrics)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "quality on the later years: %s", release.read(QUALITY).first().asDict()
        )
