"""Tests for approximate and ML queries, compared with brute-force results or with baselines on a holdout set."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from scoretape.operators.neighbours import (
    PeerSearchConfig,
    StalledSearchError,
    find_most_correlated,
)
from scoretape.plans.market import comparison, volume
from scoretape.plans.students import models, rankings, statistics
from scoretape.plans.students.columns import LABEL_COLS, EDUCATION_LEVEL_COL, SCORE_COLS
from scoretape.sources.datasets import read_dataset
from tests.helpers import make_dataset_df, rows, run_sql

HOLDOUT_START_DATE = date(2024, 5, 1)
LATEST_BARS_SQL = """(
    FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)"""
VALID_BARS_SQL = (
    f"(FROM {LATEST_BARS_SQL} WHERE isfinite(close_price) AND close_price > 0)"
)

parametrize_samples = pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
parametrize_samples_and_edge_cases = pytest.mark.parametrize(
    "data", ["sf0.001", "sf0.01", "awkward"]
)


def records(data_dir):
    """Return the deduplicated exam records as a pandas DataFrame, with invalid scores set to NaN."""
    pdf = (
        run_sql(data_dir, "SELECT DISTINCT * FROM student_results")
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    scores = pdf[list(SCORE_COLS)]
    pdf[list(SCORE_COLS)] = scores.where((scores >= 0) & (scores <= 100))
    pdf[list(LABEL_COLS)] = pdf[list(LABEL_COLS)].fillna("<null>")
    return pdf.assign(is_later=pdf.uploaded_at >= pd.Timestamp(HOLDOUT_START_DATE))


@pytest.mark.parametrize(
    "query",
    [
        statistics.approx_distinct_students,
        rankings.school_adjusted_scores,
        rankings.student_score_clusters,
        models.math_score_model,
        models.high_scorer_model,
        comparison.approx_correlated_peers,
        volume.approx_turnover_quantiles,
        volume.market_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_approx_distinct_students_within_five_percent(spark, data_dirs, data):
    exact_counts = run_sql(
        data_dirs[data],
        f"""SELECT voivodeship, period, count(*) AS n, count(DISTINCT student_id) AS students
        FROM (SELECT *, unnest([strftime(exam_date, '%Y-%m'), 'all']) AS period FROM student_results)
        JOIN parent_demographics USING ({EDUCATION_LEVEL_COL})
        WHERE student_id IS NOT NULL AND exam_date IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    expected = [
        (*list(row.values())[:3], pytest.approx(row["students"], rel=0.05, abs=2))
        for row in exact_counts
    ]
    assert rows(statistics.approx_distinct_students(spark, data_dirs[data])) == expected


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_approx_turnover_quantiles_are_observed_values_within_rank_error(
    spark, data_dirs, data
):
    monthly_turnovers = run_sql(
        data_dirs[data],
        f"""SELECT date_trunc('month', trade_date)::DATE AS month, list_sort(list(close_price * volume)) AS turnovers
        FROM {VALID_BARS_SQL} WHERE volume >= 0 GROUP BY month ORDER BY month""",
    ).to_pylist()
    estimates = rows(volume.approx_turnover_quantiles(spark, data_dirs[data]))
    for (month, count, *quantiles), exact in zip(
        estimates, monthly_turnovers, strict=True
    ):
        assert (month, count) == (exact["month"], len(exact["turnovers"]))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(exact["turnovers"]) == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def assert_peers_near_optimal(peers, series):
    """Assert that correlations are exact and at least 90% are within 0.1 of the best. ``series`` has one column per key."""
    correlations = series.corr().mask(np.eye(series.shape[1], dtype=bool))
    assert sorted(row[0] for row in peers) == sorted(series.columns)
    assert [row[2] for row in peers] == pytest.approx(
        [correlations.at[key, peer] for key, peer, _ in peers], abs=1e-12
    )
    assert (
        np.mean(
            [
                correlation >= correlations[key].max() - 0.1
                for key, _, correlation in peers
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.1", "awkward"])
def test_approx_correlated_peers_are_near_optimal(spark, data_dirs, data):
    returns = run_sql(
        data_dirs[data],
        f"""SELECT ticker, trade_date,
            close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS change
        FROM {VALID_BARS_SQL} QUALIFY change IS NOT NULL""",
    ).to_pandas()
    series = (
        returns.pivot(index="trade_date", columns="ticker", values="change")
        .dropna(axis=1, thresh=60)
        .fillna(0)
    )
    assert_peers_near_optimal(
        rows(comparison.approx_correlated_peers(spark, data_dirs[data])),
        series.loc[:, series.std() > 0],
    )


def make_long_df(spark, series):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(len(series))]
    return spark.createDataFrame(series.assign(day=days).melt("day", var_name="key"))


def test_peer_search_handles_weak_correlations_and_many_duplicates(spark):
    rng = np.random.default_rng(11)
    weak_pairs = np.repeat(rng.normal(size=(120, 300)), 2, axis=1) + rng.normal(
        size=(120, 600)
    )
    duplicates = np.repeat(rng.normal(size=(120, 1)), 300, axis=1)
    series = pd.DataFrame(np.hstack([weak_pairs, duplicates])).add_prefix("series ")
    config = PeerSearchConfig(audit_size=200, cell_size=25)
    assert_peers_near_optimal(
        rows(
            find_most_correlated(
                make_long_df(spark, series), "key", "day", "value", 60, config
            )
        ),
        series,
    )


def test_highly_correlated_peers_are_found_in_one_small_pass(spark, caplog):
    rng = np.random.default_rng(5)
    sectors = (
        np.repeat(rng.normal(size=(60, 40)), 20, axis=1)
        + rng.normal(size=(60, 800)) / 4
    )
    series = pd.DataFrame(sectors).add_prefix("series ")
    config = PeerSearchConfig(cell_size=25, tables_per_pass=2)
    with caplog.at_level("INFO", "scoretape.operators.neighbours"):
        assert_peers_near_optimal(
            rows(
                find_most_correlated(
                    make_long_df(spark, series), "key", "day", "value", 60, config
                )
            ),
            series,
        )
    assert [message.split()[0] for message in caplog.messages] == ["2"]


def test_recall_audit_does_not_correct_results_and_stalled_search_raises(spark):
    series_df = make_long_df(
        spark,
        pd.DataFrame(np.random.default_rng(3).normal(size=(60, 150))).add_prefix(
            "series "
        ),
    )
    peers = rows(
        find_most_correlated(
            series_df, "key", "day", "value", 60, PeerSearchConfig(recall=0)
        )
    )
    correlations = (
        series_df.toPandas().pivot(index="day", columns="key", values="value").corr()
    )
    assert any(
        correlation < correlations[key].drop(key).max() - 0.01
        for key, _, correlation in peers
    )
    with pytest.raises(StalledSearchError, match="recall stays at 0.00"):
        find_most_correlated(
            series_df, "key", "day", "value", 60, PeerSearchConfig(slack=-1)
        )


def test_single_varying_series_has_no_peer_and_anticorrelated_series_are_paired(spark):
    series = pd.DataFrame({"up": [1.0, 2.0, 3.0], "flat": [0.1, 0.1, 0.1]})
    assert (
        rows(
            find_most_correlated(make_long_df(spark, series), "key", "day", "value", 3)
        )
        == []
    )
    peers = rows(
        find_most_correlated(
            make_long_df(spark, series.assign(down=-series.up)),
            "key",
            "day",
            "value",
            3,
        )
    )
    assert peers == [
        ("down", "up", pytest.approx(-1)),
        ("up", "down", pytest.approx(-1)),
    ]


@parametrize_samples_and_edge_cases
def test_adjusted_school_means_match_ridge_regression_solution(spark, data_dirs, data):
    valid_pdf = records(data_dirs[data]).dropna(subset=["school_id", "math_score"])
    schools = pd.get_dummies(valid_pdf.school_id, dtype=float)
    levels = pd.get_dummies(valid_pdf[EDUCATION_LEVEL_COL], dtype=float)
    design = np.hstack([schools, levels])
    penalty = np.diag([10.0] * schools.shape[1] + [0.0] * levels.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ valid_pdf.math_score
    )[: schools.shape[1]]
    expected = valid_pdf.groupby("school_id").math_score.agg(["size", "mean"])
    expected["adjusted"] = valid_pdf.math_score.mean() + effects

    actual = rows(rankings.school_adjusted_scores(spark, data_dirs[data]))
    assert actual == [
        pytest.approx(tuple(row), abs=1e-8) for row in expected.itertuples()
    ]


def assert_kmeans_converged(clustered_pdf):
    points = clustered_pdf[list(SCORE_COLS)]
    centroids = points.groupby(clustered_pdf.profile).mean()
    assert list(centroids.index) == list(
        range(1, min(4, len(points.drop_duplicates())) + 1)
    )
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert clustered_pdf.groupby(list(SCORE_COLS)).profile.nunique().max() == 1

    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), clustered_pdf.profile - 1
    ]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.99
    bands = np.digitize(points.sum(axis=1), [150, 200, 250])
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.groupby(bands).transform("mean")) ** 2).to_numpy().sum()
        + 1e-9
    )


@parametrize_samples_and_edge_cases
def test_score_clusters_converge(spark, data_dirs, data):
    clustered_pdf = (
        rankings.student_score_clusters(spark, data_dirs[data])
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    expected = records(data_dirs[data])[list(SCORE_COLS)].dropna()
    pd.testing.assert_frame_equal(
        clustered_pdf[list(SCORE_COLS)], expected, check_dtype=False
    )
    assert_kmeans_converged(clustered_pdf)


@pytest.mark.parametrize("distinct_points", [1, 3, 4, 9])
def test_all_clusters_are_used_when_all_totals_start_in_one_band(
    spark, distinct_points
):
    points = [(i % distinct_points, 20 - i % distinct_points, 30) for i in range(30)]
    results = [
        dict(zip(SCORE_COLS, point), record_id=i) for i, point in enumerate(points)
    ]
    assert_kmeans_converged(
        rankings.cluster_score_profiles(
            make_dataset_df(spark, "student_results", results)
        ).toPandas()
    )


@parametrize_samples
def test_math_model_beats_linear_baseline_on_reading_and_writing_scores(
    spark, data_dirs, data
):
    records_pdf = records(data_dirs[data])
    evaluation = models.predict_math_scores(
        read_dataset(spark, data_dirs[data], "student_results"), HOLDOUT_START_DATE
    )
    predictions_pdf = (
        evaluation.predictions.toPandas().set_index("record_id").sort_index()
    )
    assert predictions_pdf.actual_math.equals(
        records_pdf.math_score[records_pdf.is_later]
    )
    residuals = predictions_pdf.predicted_math - predictions_pdf.actual_math
    assert evaluation.errors["rmse"] == pytest.approx(np.sqrt((residuals**2).mean()))

    complete_pdf = records_pdf.dropna(subset=list(SCORE_COLS)).assign(one=1.0)
    train = complete_pdf[~complete_pdf.is_later]
    holdout = complete_pdf[complete_pdf.is_later]
    feature_cols = ["reading_score", "writing_score", "one"]
    baseline_residuals = (
        holdout[feature_cols]
        @ np.linalg.lstsq(train[feature_cols], train.math_score)[0]
        - holdout.math_score
    )
    assert (residuals[holdout.index] ** 2).mean() <= (baseline_residuals**2).mean()


@parametrize_samples
def test_high_scorer_model_beats_overall_and_per_group_base_rates(
    spark, data_dirs, data
):
    labelled_pdf = (
        records(data_dirs[data])
        .dropna(subset="math_score")
        .assign(label=lambda pdf: pdf.math_score > 80)
    )
    train = labelled_pdf[~labelled_pdf.is_later]
    holdout = labelled_pdf[labelled_pdf.is_later]
    group_rates = holdout.join(
        train.groupby(list(LABEL_COLS)).label.mean().rename("share"),
        on=list(LABEL_COLS),
    ).share

    evaluation = models.predict_high_scorers(
        read_dataset(spark, data_dirs[data], "student_results"), HOLDOUT_START_DATE
    )
    probability = evaluation.predictions.toPandas().set_index("record_id").probability
    predictions = (
        probability[holdout.index],
        train.label.mean(),
        group_rates.fillna(train.label.mean()),
    )
    brier, *baselines = (
        ((prediction - holdout.label) ** 2).mean() for prediction in predictions
    )
    assert evaluation.errors["brier"] == pytest.approx(brier)
    assert brier <= min(baselines)


@pytest.mark.parametrize(
    ("predict", "highest"),
    [(models.predict_math_scores, 100), (models.predict_high_scorers, 1)],
)
class TestStudentModels:
    def test_predicts_every_holdout_record_without_target_leakage(
        self, spark, data_dirs, predict, highest
    ):
        results_df = read_dataset(spark, data_dirs["awkward"], "student_results")
        masked_score = when(
            col("uploaded_at") < lit(HOLDOUT_START_DATE), col("math_score")
        ).otherwise(0)
        predictions = rows(predict(results_df, HOLDOUT_START_DATE).predictions)
        masked_predictions = rows(
            predict(
                results_df.withColumn("math_score", masked_score), HOLDOUT_START_DATE
            ).predictions
        )
        assert [row[0] for row in predictions] == list(
            records(data_dirs["awkward"]).query("is_later").index
        )
        assert all(0 <= row[2] <= highest for row in predictions)
        assert [row[2] for row in masked_predictions] == pytest.approx(
            [row[2] for row in predictions]
        )

    @pytest.mark.parametrize("training_size", [0, 1, 50])
    def test_predicts_with_empty_small_or_constant_training_set(
        self, spark, predict, highest, training_size
    ):
        train_record = {
            "uploaded_at": datetime(2024, 1, 1),
            "gender": "male",
            "math_score": 90,
            "reading_score": 70,
        }
        results = [train_record | {"record_id": i} for i in range(training_size)]
        results.append(
            {"record_id": -1, "uploaded_at": datetime(2024, 6, 1), "gender": "unseen"}
        )
        [(_, _, prediction)] = rows(
            predict(
                make_dataset_df(spark, "student_results", results), HOLDOUT_START_DATE
            ).predictions
        )
        assert 0 <= prediction <= highest


@parametrize_samples
def test_volume_forecast_beats_previous_day_and_five_day_mean_baselines(
    spark, data_dirs, data
):
    expected = run_sql(
        data_dirs[data],
        f"""SELECT ticker, trade_date, ln(volume) AS log_volume, lag(log_volume) OVER history AS previous,
            avg(log_volume) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS week_mean
        FROM {LATEST_BARS_SQL} WHERE volume > 0
        WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
        QUALIFY row_number() OVER history > 5 AND trade_date >= DATE '2024-05-01' ORDER BY ALL""",
    ).to_pandas()
    evaluation = volume.forecast_volumes(
        read_dataset(spark, data_dirs[data], "market_bars"), HOLDOUT_START_DATE
    )
    actual = rows(evaluation.predictions)
    assert [row[:3] for row in actual] == [
        pytest.approx(row[:3]) for row in expected.itertuples(index=False)
    ]
    forecasts = ([row[3] for row in actual], expected.previous, expected.week_mean)
    errors = [(expected.log_volume - forecast).abs().mean() for forecast in forecasts]
    assert list(evaluation.errors.values()) == pytest.approx(errors)
    assert errors[0] <= min(errors[1:])


def test_volume_forecast_has_no_lookahead_bias(spark, data_dirs):
    bars_df = read_dataset(spark, data_dirs["awkward"], "market_bars")
    change_date = date(2024, 5, 20)
    modified_df = bars_df.withColumn(
        "volume",
        col("volume") * when(col("trade_date") >= change_date, 50).otherwise(1),
    )
    before, after = (
        rows(
            volume.forecast_volumes(df, HOLDOUT_START_DATE).predictions.where(
                col("trade_date") <= change_date
            )
        )
        for df in (bars_df, modified_df)
    )
    assert any(row[1] == change_date for row in before)
    assert [row[3] for row in after] == pytest.approx([row[3] for row in before])
