"""Run the models as queries over a directory of input tables, saving outputs to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from finpanel.models import (
    anomalies,
    clusters,
    decomposition,
    forecasts,
    imputation,
    sectors,
)
from finpanel.session import new_scratch_location
from finpanel.sources.tables import read_table


def loss_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's probability of a loss next year, from 2020 onwards."""
    release = forecasts.predict_losses(
        _read_history(spark, data_dir), new_scratch_location(spark, "losses")
    )
    return release.read(forecasts.SCORES)


def margin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's net margin for the next year, from 2020 onwards."""
    location = new_scratch_location(spark, "margins")
    return forecasts.forecast_margins(_read_history(spark, data_dir), location).read(
        forecasts.SCORES
    )


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its financial ratios alone."""
    release = sectors.suggest_sectors(
        _read_history(spark, data_dir),
        _companies(spark, data_dir),
        new_scratch_location(spark, "sectors"),
    )
    return release.read(sectors.SUGGESTIONS)


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five financial profiles."""
    location = new_scratch_location(spark, "clusters")
    return clusters.cluster_companies(_read_history(spark, data_dir), location).read(
        clusters.MEMBERS
    )


def health_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five health-score KPIs."""
    return decomposition.health_factors(_read_history(spark, data_dir))


def company_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose net margins into company effects and year effects."""
    return decomposition.company_year_effects(_read_history(spark, data_dir))


def statement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored periods for review; rank 1 is the most anomalous."""
    return anomalies.statement_anomalies(
        _read_history(spark, data_dir), _companies(spark, data_dir)
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history with missing measures imputed."""
    return imputation.fill_missing_measures(
        _read_history(spark, data_dir), _companies(spark, data_dir)
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "financial_history")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_master")
