"""Test models against brute-force implementations, held-out years and injected anomalies."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from finpanel import definitions
from finpanel.models import clusters, forecasts, sectors
from finpanel.models import queries as models
from finpanel.models.features import PROFILE_KPIS
from finpanel.operators.reshape import create_literal_df
from finpanel.quality.accounting import accounting_violations
from finpanel.schemas import HEALTH_WEIGHTS, MEASURES
from finpanel.sources.tables import read_table
from tests import made_up_tables
from tests.support import QueryResults, run_sql, collect_tuples

MODEL_QUERIES = [
    *("loss_prediction", "margin_forecast", "sector_imputation", "company_clusters"),
    *("health_factors", "company_year_effects", "nearest_peers"),
    *("statement_anomalies", "fill_missing_measures"),
]
FEATURES = list(PROFILE_KPIS)


@pytest.fixture(scope="module")
def results(spark, any_dir):
    return QueryResults(spark, any_dir, MODEL_QUERIES)


def periods(data_dir, query_name):
    pdf = run_sql(data_dir, definitions.sql(query_name)).to_pandas()
    return pdf.astype(dict.fromkeys([*FEATURES, *HEALTH_WEIGHTS, "net_income"], float))


def load_train_test_split(data_dir):
    yearly = periods(data_dir, "yearly_periods")
    yearly[FEATURES] = yearly[FEATURES].clip(-1, 1)
    next_year = yearly.assign(year=yearly.year - 1)[
        ["symbol", "year", "net_income", "net_margin"]
    ]
    labelled = yearly.merge(
        next_year, "left", ["symbol", "year"], suffixes=("", "_next")
    )
    labelled = labelled.dropna(subset=FEATURES).sort_values(["symbol", "year"])
    return labelled[labelled.year <= 2019], labelled[labelled.year > 2019]


def load_scaled_profiles(data_dir):
    latest = (
        periods(data_dir, "yearly_periods")
        .sort_values("year")
        .groupby("symbol")
        .tail(1)
    )
    points = latest.set_index("symbol")[FEATURES].clip(-1, 1).dropna()
    return ((points - points.mean()) / points.std(ddof=0)).fillna(0)


def area_under_roc(labels, scores):
    labels = np.asarray(labels, bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(np.asarray(scores)).rank()[labels]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_loss_prediction_beats_base_rate(results):
    train, test = load_train_test_split(results.data_dir)
    scores = results["loss_prediction"].to_pandas().sort_values(["symbol", "year"])
    assert (
        scores[["symbol", "year"]].values.tolist()
        == test[["symbol", "year"]].values.tolist()
    )
    labels = [
        None if np.isnan(income) else income < 0 for income in test.net_income_next
    ]
    assert scores.next_year_loss.tolist() == labels
    assert scores.loss_probability.between(0, 1).all()
    if min(labels.count(True), labels.count(False)) >= 100:
        has_label = test.net_income_next.notna().to_numpy()
        y_true = test.net_income_next.values[has_label] < 0
        y_prob = scores.loss_probability[has_label]
        base_rate = (train.net_income_next.dropna() < 0).mean()
        assert np.mean((y_true - y_prob) ** 2) < np.mean((y_true - base_rate) ** 2)
        baseline_auc = area_under_roc(y_true, -test.net_margin[has_label])
        assert area_under_roc(y_true, y_prob) >= baseline_auc - 0.05


def test_margin_forecast_beats_naive_baseline(results):
    _, test = load_train_test_split(results.data_dir)
    scores = results["margin_forecast"].to_pandas().sort_values(["symbol", "year"])
    assert scores.symbol.tolist() == test.symbol.tolist()
    np.testing.assert_allclose(
        scores[["year", "net_margin", "next_margin"]],
        test[["year", "net_margin", "net_margin_next"]],
    )
    assert scores.predicted_margin.between(-1, 1).all()
    if scores.next_margin.count() >= 500:
        mse = ((scores.next_margin - scores.predicted_margin) ** 2).mean()
        assert mse < ((scores.next_margin - scores.net_margin) ** 2).mean()


def test_evaluation_metrics_match_saved_predictions(spark, sample_dir, tmp_path):
    history_df = read_table(spark, sample_dir, "financial_history")
    release = forecasts.predict_losses(history_df, str(tmp_path))
    scores = release.read(forecasts.SCORES).dropna().toArrow().to_pandas()
    metrics = release.read(forecasts.QUALITY).first()
    assert metrics.graded_rows == len(scores)
    squared_errors = (scores.next_year_loss - scores.loss_probability) ** 2
    assert metrics.squared_error == pytest.approx(squared_errors.mean())
    expected_auc = area_under_roc(scores.next_year_loss, scores.loss_probability)
    assert metrics.area_under_roc == pytest.approx(expected_auc, abs=1e-3)


def test_sector_imputation_covers_all_companies_and_beats_majority_baseline(results):
    expected = run_sql(
        results.data_dir,
        """SELECT symbol, nullif(sector, 'Unknown') FROM company_master
           SEMI JOIN financial_history USING (symbol)""",
    )
    rows = collect_tuples(results["sector_imputation"])
    assert Counter(row[:2] for row in rows) == Counter(collect_tuples(expected))
    label_counts = Counter(label for _, label, _ in rows if label is not None)
    assert {predicted for *_, predicted in rows} <= label_counts.keys()
    if label_counts.total() >= 300:
        error_count = sum(
            label not in (None, predicted) for _, label, predicted in rows
        )
        assert error_count <= 0.5 * (label_counts.total() - max(label_counts.values()))


def test_sector_prediction_has_no_label_leakage(spark, tmp_path):
    labels = {"A": "Mills", "B": "Docks", "C": "Unknown"}
    tables = {
        "financial_history": [
            {"id": ord(symbol), "symbol": symbol} for symbol in labels
        ],
        "company_master": [
            {"symbol": symbol, "sector": labels[symbol]} for symbol in labels
        ],
    }
    data_dir = made_up_tables.write_tables(tmp_path, tables)
    input_dfs = (read_table(spark, data_dir, table) for table in tables)
    release = sectors.suggest_sectors(*input_dfs, str(tmp_path / "out"))
    predicted = dict(
        collect_tuples(release.read(sectors.SUGGESTIONS).drop("known_sector"))
    )
    assert (predicted["A"], predicted["B"]) == ("Docks", "Mills")
    assert predicted["C"] in ("Docks", "Mills")
    assert collect_tuples(release.read(sectors.QUALITY)) == [(2, 0.0, 0.5)]


def test_sector_prediction_handles_high_cardinality_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sectors, "_SECTORS_PER_PASS", 100)
    companies_df = spark.range(2500).selectExpr(
        "string(id) AS symbol", "string(id % 250) AS sector"
    )
    exprs = {"gross_profit": "int(sector) % 16 * 5", "cash": "int(sector) DIV 16 * 5"}
    history_df = companies_df.selectExpr(
        "symbol", *(f"{exprs.get(m, 100)} AS {m}" for m in MEASURES)
    )
    release = sectors.suggest_sectors(history_df, companies_df, str(tmp_path))
    assert collect_tuples(release.read(sectors.QUALITY)) == [(2500, 1.0, 1 / 250)]


def test_empty_clusters_are_reinitialized(spark):
    rows = [(str(x), float(x), 0.0, 0.0, 0.0) for x in (0, 1, 10, 11, 30)]
    feature_schema = ", ".join(f"{kpi} double" for kpi in PROFILE_KPIS)
    points_df = create_literal_df(spark, rows, f"symbol string, {feature_schema}")
    _, centroids = clusters._refine_centroids(
        points_df, [(x, 0.0, 0.0, 0.0) for x in (5.0, 900.0, 901.0)]
    )
    assert sorted(centroid[0] for centroid in centroids) == [0.5, 10.5, 30]


def best_k_means_cost(points, k, restarts=150):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_compact_with_correct_centroid_distances(results):
    points = load_scaled_profiles(results.data_dir)
    assignments = results["company_clusters"].to_pandas().set_index("symbol")
    assert sorted(assignments.index) == sorted(points.index)
    if len(points):
        assignments = assignments.loc[points.index]
        assert set(assignments.cluster) == {1, 2, 3, 4, 5}
        centroids = points.groupby(assignments.cluster).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(points)), assignments.cluster - 1]
        np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
        assert (assigned_distances**2).sum() <= 1.25 * best_k_means_cost(
            points.to_numpy(), 5
        )


def test_assigns_new_companies_to_saved_clusters(spark, tmp_path):
    def make_history_df(name, incomes):
        defaults = {measure: 100 for measure in MEASURES if measure != "net_income"}
        rows = [
            {
                "id": n,
                "symbol": s,
                "fiscal_year": date(2023, 12, 31),
                "net_income": i,
                **defaults,
            }
            for n, (s, i) in enumerate(incomes.items())
        ]
        data_dir = made_up_tables.write_tables(
            tmp_path / name, {"financial_history": rows}
        )
        return read_table(spark, data_dir, "financial_history")

    train_df = make_history_df("known", {"POOR": -50, "TWIN": -50, "RICH": 50})
    release = clusters.cluster_companies(train_df, str(tmp_path / "out"))
    assignments = dict(collect_tuples(release.read(clusters.MEMBERS).drop("distance")))
    assert assignments["POOR"] == assignments["TWIN"] != assignments["RICH"]
    assigned_df = clusters.assign_clusters(make_history_df("new", {"NEW": 30}), release)
    assert collect_tuples(assigned_df.drop("distance")) == [
        ("NEW", assignments["RICH"])
    ]


def test_nearest_peers_match_brute_force_search(results):
    points = load_scaled_profiles(results.data_dir)
    peers = results["nearest_peers"].to_pandas().sort_values("peer_rank")
    assert set(peers.symbol) == set(points.index)
    for symbol, actual in peers.groupby("symbol"):
        distances = np.sqrt(((points - points.loc[symbol]) ** 2).sum(axis=1)).drop(
            symbol
        )
        np.testing.assert_allclose(actual.distance, distances.nsmallest(5), atol=1e-9)
        np.testing.assert_allclose(
            actual.distance, distances[actual.peer_symbol], atol=1e-9
        )


def test_health_factors_are_correlation_matrix_eigenvectors(results):
    kpis = periods(results.data_dir, "kpi_periods")[list(HEALTH_WEIGHTS)].dropna()
    factors = results["health_factors"].to_pandas()
    assert len(factors) == (25 if len(kpis) else 0)
    correlations = (
        kpis.clip(-1, 1).assign(current_ratio=kpis.current_ratio.clip(0, 5)).corr()
    )
    assert factors.sort_values("component").variance_share.is_monotonic_decreasing
    for _, component in factors.groupby("component"):
        vector = component.set_index("kpi").loading[correlations.index]
        variance = 5 * component.variance_share.iloc[0]
        np.testing.assert_allclose(correlations @ vector, variance * vector, atol=1e-9)
        assert (
            np.linalg.norm(vector) == pytest.approx(1)
            and vector.max() == vector.abs().max()
        )


def test_ridge_gradient_is_zero_at_fitted_effects(results):
    rows = periods(results.data_dir, "kpi_periods").dropna(subset="net_margin")
    effects = results["company_year_effects"].to_pandas()
    levels = {"company": rows.symbol, "year": rows.year.astype(str)}
    fitted = {
        factor: effects[effects.factor == factor].set_index("member")
        for factor in levels
    }
    margins = rows.net_margin.clip(-1, 1)
    residuals = (
        margins - margins.mean() - sum(levels[f].map(fitted[f].effect) for f in levels)
    )
    for factor, keys in levels.items():
        stats = residuals.groupby(keys).agg(["sum", "count"])
        assert fitted[factor].row_count.to_dict() == stats["count"].to_dict()
        np.testing.assert_allclose(
            fitted[factor].effect[stats.index], stats["sum"], atol=1e-8
        )


def test_ranks_all_dated_periods_by_anomaly_score(results):
    ranked = results["statement_anomalies"].to_pandas().sort_values("review_rank")
    assert sorted(ranked.id) == sorted(periods(results.data_dir, "kpi_periods").id)
    assert ranked.review_rank.tolist() == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing


def test_imputation_preserves_reported_values_and_flags_estimates(results):
    original = run_sql(results.data_dir, "FROM financial_history ORDER BY id")
    imputed = results["fill_missing_measures"].sort_by("id")
    assert imputed.schema.types[:-1] == original.schema.types
    for before, after in zip(original.to_pylist(), imputed.to_pylist(), strict=True):
        changed_columns = {
            column for column, value in before.items() if after[column] != value
        }
        assert all(before[column] is None for column in changed_columns)
        assert {
            flag.partition(":")[0] for flag in after["estimated"]
        } == changed_columns


def test_imputation_adds_no_accounting_violations(spark, results):
    def collect_violations(history_df):
        return set(collect_tuples(accounting_violations(history_df)))

    imputed_df = spark.createDataFrame(
        results["fill_missing_measures"].drop_columns("estimated")
    )
    original_df = read_table(spark, results.data_dir, "financial_history")
    assert collect_violations(imputed_df) == collect_violations(original_df)


def test_imputation_skips_split_period_revenue_and_lender_current_assets(
    spark, tmp_path
):
    income = {"revenue": 100}
    balance = {"total_assets": 400}
    rows = [
        ("SPLIT", date(2022, 12, 31), income),
        ("SPLIT", date(2022, 12, 30), balance | {"current_assets": 80}),
        ("SPLIT", date(2024, 1, 1), income),
        ("SPLIT", date(2023, 12, 31), balance | {"current_assets": 80}),
        ("MILL", date(2022, 12, 31), income | balance | {"current_assets": 80}),
        ("MILL", date(2023, 12, 31), balance | {"current_assets": 80}),
        ("NEW MILL", date(2023, 12, 31), income | balance),
        ("LENDER", date(2022, 12, 31), income | balance),
        ("LENDER", date(2023, 12, 31), income | balance),
        ("NEW BANK", date(2023, 12, 31), income | balance),
    ]
    tables = {
        "financial_history": [
            {"id": n, "symbol": symbol, "fiscal_year": period_end, **measures}
            for n, (symbol, period_end, measures) in enumerate(rows)
        ],
        "company_master": [{"symbol": "NEW BANK", "sector": "Banks"}],
    }
    imputed = models.fill_missing_measures(
        spark, made_up_tables.write_tables(tmp_path, tables)
    )
    imputed = imputed.orderBy("id").toArrow()
    assert imputed["revenue"].to_pylist() == [100, None, 100, None, *[100] * 6]
    assert imputed["current_assets"].to_pylist() == [*[80] * 7, None, None, None]


def inject_anomalies(sample_dir, output_dir, mutate_row, count):
    """Mutate a random sample of complete rows; return the data directory and the mutated IDs."""
    tables = {
        name: run_sql(sample_dir, f"FROM {name} ORDER BY ALL").to_pylist()
        for name in ("financial_history", "company_master")
    }
    rng = random.Random(11)
    sampled = rng.sample(
        [row for row in tables["financial_history"] if all(row.values())], count
    )
    for row in sampled:
        mutate_row(row, rng)
    return made_up_tables.write_tables(output_dir, tables), {
        row["id"] for row in sampled
    }


def test_injected_unit_and_sign_errors_rank_as_top_anomalies(
    spark, sample_dir, tmp_path
):
    def inject_error(row, rng):
        measure = rng.choice(
            ["revenue", "gross_profit", "total_assets", "total_liabilities"]
        )
        row[measure] *= rng.choice([1000, -1])

    data_dir, anomaly_ids = inject_anomalies(
        sample_dir, tmp_path, inject_error, count=40
    )
    ranks = dict(
        collect_tuples(
            models.statement_anomalies(spark, data_dir).select("id", "review_rank")
        )
    )
    assert (
        np.mean([ranks[row_id] <= 0.05 * len(ranks) for row_id in anomaly_ids]) >= 0.9
    )


@pytest.mark.parametrize(
    "measures", [MEASURES[start::4] for start in range(4)], ids="+".join
)
def test_unit_errors_in_any_measure_rank_as_top_anomalies(
    spark, sample_dir, tmp_path, measures
):
    anomaly_ids = {measure: [] for measure in measures}

    def inject_error(row, _):
        measure = min(anomaly_ids, key=lambda name: len(anomaly_ids[name]))
        row[measure] *= 1000
        anomaly_ids[measure].append(row["id"])

    data_dir, _ = inject_anomalies(
        sample_dir, tmp_path, inject_error, count=15 * len(measures)
    )
    ranks = dict(
        collect_tuples(
            models.statement_anomalies(spark, data_dir).select("id", "review_rank")
        )
    )
    recalls = {
        m: np.mean([ranks[n] <= 0.05 * len(ranks) for n in anomaly_ids[m]])
        for m in measures
    }
    assert min(recalls.values()) >= 0.85, recalls


def test_masked_values_are_imputed_accurately(spark, sample_dir, tmp_path):
    ground_truth = {}

    def mask_measures(row, rng):
        for measure in rng.sample(MEASURES, 4):
            ground_truth[row["id"], measure], row[measure] = row[measure], None

    data_dir, _ = inject_anomalies(sample_dir, tmp_path, mask_measures, count=300)
    imputed = {
        row.id: row for row in models.fill_missing_measures(spark, data_dir).collect()
    }
    errors = [
        float(abs((imputed[i][m] or 0) / expected - 1))
        for (i, m), expected in ground_truth.items()
    ]
    assert np.median(errors) < 0.1
    assert np.quantile(errors, 0.75) < 0.3
