"""Year-over-year changes in company health scores and debt-risk tiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from finpanel.functions.scoring import weighted_score
from finpanel.operators.periods import (
    deduplicate_by_year,
    next_year_sql,
    previous_year_sql,
)
from finpanel.operators.ranking import compute_percentiles, add_quantile_buckets
from finpanel.reports.analysis import with_debt_flag
from finpanel.reports.warehouse import Warehouse
from finpanel.schemas import HEALTH_WEIGHTS
from finpanel.session import pin


def health_score_history(
    warehouse: Warehouse, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Score each company against its peers in the same year, ranking null KPIs lowest."""
    return _compute_yearly_scores(warehouse, weights).selectExpr(
        "symbol",
        "year",
        "double(score) AS health_score",
        f"double(score - {previous_year_sql('score')}) AS score_change",
    )


def health_score_backtest(
    warehouse: Warehouse, weights: Mapping[str, float] = HEALTH_WEIGHTS
) -> DataFrame:
    """Summarize next-year outcomes by year and score quartile to assess predictive power.

    A company that does not report in the next calendar year has no outcome.
    """
    kpis = ["net_margin", "revenue_growth"]
    group_keys = ["year", "score_quartile"]
    outcome_sql = next_year_sql(f"struct(net_income, {', '.join(kpis)})")
    scored_df = _compute_yearly_scores(
        warehouse, weights, ["net_income", *kpis]
    ).selectExpr("symbol", "year", "score", f"{outcome_sql} AS outcome")
    bucketed_df = pin(
        add_quantile_buckets(scored_df, ["score"], ["symbol"], by=["year"]).selectExpr(
            "year",
            "score_bucket AS score_quartile",
            "outcome IS NOT NULL AS followed",
            "outcome.*",
        )
    )
    counts = bucketed_df.groupBy(*group_keys).agg(
        expr("count(*) AS company_count"),
        expr("count_if(followed) AS outcome_count"),
        expr("avg(int(net_income < 0)) AS loss_rate"),
    )
    kpi_values = bucketed_df.unpivot(group_keys, kpis, "kpi", "value")
    medians = (
        compute_percentiles(kpi_values, [*group_keys, "kpi"], "value", {"median": 0.5})
        .groupBy(*group_keys)
        .agg(
            *(
                expr(f"double(max(IF(kpi = '{k}', median, NULL))) AS median_{k}")
                for k in kpis
            )
        )
    )
    return counts.join(medians, group_keys, "left").orderBy(*group_keys)


def risk_tier_transitions(warehouse: Warehouse) -> DataFrame:
    """Count year-over-year transitions between debt-risk tiers per sector."""
    periods = warehouse.periods.where("sector IS NOT NULL")
    share_sql = "move_count / sum(move_count) OVER (PARTITION BY sector, from_flag)"
    return (
        deduplicate_by_year(with_debt_flag(periods, periods), ["sector", "debt_flag"])
        .selectExpr(
            "sector",
            f"{previous_year_sql('debt_flag')} AS from_flag",
            "debt_flag AS to_flag",
        )
        .where("from_flag IS NOT NULL")
        .groupBy("sector", "from_flag", "to_flag")
        .agg(count("*").alias("move_count"))
        .withColumn("share", expr(share_sql))
    )


def _compute_yearly_scores(
    warehouse: Warehouse,
    weights: Mapping[str, float],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    yearly_df = deduplicate_by_year(
        warehouse.periods, list(dict.fromkeys([*weights, *extra_columns]))
    )
    bucketed_df = add_quantile_buckets(
        yearly_df, list(weights), ["symbol"], by=["year"], nulls_first=True
    )
    return bucketed_df.withColumn("score", weighted_score(weights))
