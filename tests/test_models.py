"""Validate the models against holdout data, closed-form solutions and mathematical invariants."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    shown,
    to_sorted_tuples,
    stay,
)
from wardbook.models import forecasts, peer_groups, predictions, raking
from wardbook.models import queries as models
from wardbook.models.queries import FORECAST_ORIGIN, TRAINING_END
from wardbook.schema import LABEL_COLUMNS
from wardbook.sources.inputs import read_stays

PREDICTORS = [
    predictions.LENGTH_OF_STAY,
    predictions.MISSED_FOLLOWUP,
    predictions.BILLING_AMOUNT,
]
ONE_YEAR = timedelta(weeks=52)


def to_pandas(df):
    return df.toArrow().to_pandas()


def load_stays_pdf(data_dir):
    label_exprs = ", ".join(map(shown, LABEL_COLUMNS))
    query = f"SELECT * REPLACE ({label_exprs}), discharge_date - admit_date AS days FROM stays"
    return run_sql(query, data_dir).to_pandas()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_length_of_stay_model_beats_median_baseline(spark, larger_dir):
    stays = load_stays_pdf(larger_dir)
    median = stays.days[
        (stays.days >= 0) & (stays.discharge_date < TRAINING_END)
    ].median()
    scored = to_pandas(models.predict_length_of_stay(spark, larger_dir))
    assert sorted(scored.patient_id) == sorted(
        stays.patient_id[stays.admit_date >= TRAINING_END]
    )
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.8 * (scored.actual_days - median).abs().mean()


def test_missed_followup_model_meets_auc_and_calibration_thresholds(spark, larger_dir):
    scored = to_pandas(models.predict_missed_followup(spark, larger_dir))
    labeled = scored[scored.discharge_date < date(2025, 1, 1)]
    n_missed = labeled.missed.sum()
    n_attended = (~labeled.missed).sum()
    concordant_pairs = (
        labeled.risk.rank()[labeled.missed].sum() - n_missed * (n_missed + 1) / 2
    )
    assert concordant_pairs / (n_missed * n_attended) >= 0.66
    assert abs(labeled.risk.mean() - labeled.missed.mean()) <= 0.08


def test_billing_model_median_relative_error_is_within_tolerance(spark, larger_dir):
    billed = to_pandas(models.predict_billing_amount(spark, larger_dir)).query(
        "billing_amount > 0"
    )
    assert (billed.predicted_amount / billed.billing_amount - 1).abs().median() <= 0.25


@pytest.mark.parametrize(
    "predictor", PREDICTORS, ids=lambda predictor: predictor.column
)
@pytest.mark.parametrize(
    "history_ends", [TRAINING_END, date(1900, 1, 1)], ids=["odd", "none"]
)
def test_every_stay_is_scored_with_messy_or_empty_training_data(
    spark, awkward_dir, predictor, history_ends
):
    stays = read_stays(spark, awkward_dir)
    unseen_df = create_df(
        spark, "stays", [stay(1), stay(2, diagnosis="New", doctor="New")]
    )
    model = predictor.fit(stays, history_ends)
    predicted = to_pandas(predictor.score(model, stays.union(unseen_df)))[
        predictor.column
    ]
    assert len(predicted) == stays.count() + 2
    assert (np.isfinite(predicted) & (predicted >= 0)).all()


def test_reloaded_model_scores_identically_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    stays = read_stays(spark, awkward_dir)
    predictor = predictions.MISSED_FOLLOWUP
    model = predictor.fit(stays, TRAINING_END)
    model.save(str(tmp_path / "model"))
    reloaded_model = PipelineModel.load(str(tmp_path / "model"))
    scored_without_target = predictor.score(reloaded_model, stays.drop("followup_date"))
    assert_same_rows(
        scored_without_target, predictor.score(model, stays).drop("followup_date")
    )


def test_admission_forecast_beats_seasonal_naive_baseline(spark, larger_dir):
    stays = load_stays_pdf(larger_dir)
    counts = stays.groupby(["bed_occupancy", "admit_date"]).size().to_dict()
    result = to_pandas(models.forecast_admissions(spark, larger_dir))
    keys = list(zip(result.bed_occupancy, result.forecast_date))
    assert (
        len(set(keys))
        == 84 * stays.bed_occupancy[stays.admit_date < FORECAST_ORIGIN].nunique()
    )
    assert list(result.actual_admissions) == [counts.get(key, 0) for key in keys]
    baseline = [counts.get((bed, day - ONE_YEAR), 0) for bed, day in keys]
    assert root_mean_square(
        result.actual_admissions - result.forecast
    ) < root_mean_square(result.actual_admissions - baseline)


def test_lab_forecast_beats_seasonal_naive_baseline_and_stock_covers_demand(
    spark, larger_dir
):
    weekly_sql = """
        SELECT strip_accents(lower(test)), date_trunc('week', admit_date)::DATE, count(*)
        FROM stays GROUP BY ALL
    """
    counts = {
        (test, week): n
        for test, week, n in to_sorted_tuples(run_sql(weekly_sql, larger_dir))
    }
    result = to_pandas(models.forecast_lab_demand(spark, larger_dir))
    keys = list(zip(result.test.str.lower(), result.week_start))
    assert len(set(keys)) == len(result) == 60
    assert list(result.actual_tests) == [counts.get(key, 0) for key in keys]
    baseline = [counts.get((test, week - ONE_YEAR), 0) for test, week in keys]
    assert root_mean_square(result.actual_tests - result.forecast) < root_mean_square(
        result.actual_tests - baseline
    )
    assert (result.stock_level >= result.actual_tests).mean() >= 0.8
    max_stock = 2 + 1.25 * result.forecast + 3 * np.sqrt(result.forecast)
    assert result.stock_level.between(result.forecast, max_stock).all()


def test_forecasts_have_no_lookahead_bias(spark, sample_dir):
    stays = read_stays(spark, sample_dir)
    history_df = stays.where(col("admit_date") < FORECAST_ORIGIN)
    with_future, without_future = (
        forecasts.forecast_lab_demand(df, FORECAST_ORIGIN).drop("actual_tests")
        for df in (stays, history_df)
    )
    assert_same_rows(with_future, without_future)


def test_short_constant_history_yields_constant_forecast(spark):
    days = (FORECAST_ORIGIN - timedelta(offset) for offset in range(1, 29))
    stays = create_df(
        spark, "stays", (stay(1, admit_date=day, bed_occupancy="ICU") for day in days)
    )
    result = to_pandas(forecasts.forecast_admissions(stays, FORECAST_ORIGIN, days=7))
    assert list(result.forecast) == pytest.approx([1] * 7)


def test_fourth_year_of_history_affects_seasonality(spark):
    days = [FORECAST_ORIGIN - timedelta(offset) for offset in range(1, 5 * 364)]

    def forecast_first_day(admit_dates):
        rows = (stay(1, admit_date=day, bed_occupancy="ICU") for day in admit_dates)
        forecast_df = forecasts.forecast_admissions(
            create_df(spark, "stays", rows), FORECAST_ORIGIN, 1
        )
        return forecast_df.first().forecast

    peak_week = [
        FORECAST_ORIGIN - 4 * ONE_YEAR + timedelta(day) for day in range(7)
    ] * 10
    assert forecast_first_day(days) == pytest.approx(1, abs=0.01)
    assert forecast_first_day(days + peak_week) == pytest.approx(
        1 + 10 * 77 / 196 / 4, abs=0.02
    )


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(predictions, "MOST_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        predictions.LENGTH_OF_STAY.fit(read_stays(spark, awkward_dir), TRAINING_END)


def test_forecasts_are_finite_and_non_negative(spark, any_dir):
    lab_demand = to_pandas(models.forecast_lab_demand(spark, any_dir))
    values = np.append(
        lab_demand.forecast,
        to_pandas(models.forecast_admissions(spark, any_dir)).forecast,
    )
    assert len(lab_demand) == 60
    assert (np.isfinite(values) & (values >= 0)).all()


def test_rating_effects_match_closed_form_ridge_solution(spark, any_dir):
    rated = (
        load_stays_pdf(any_dir)
        .dropna(subset=["doctor", "diagnosis"])
        .query("1 <= feedback <= 5")
    )
    ratings = rated.feedback.astype(float)
    doctor_dummies = pd.get_dummies(rated.doctor, dtype=float)
    design = np.hstack([doctor_dummies, pd.get_dummies(rated.diagnosis, dtype=float)])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratings - ratings.mean()),
    )
    result = to_pandas(models.doctor_rating_effects(spark, any_dir)).sort_values(
        "doctor"
    )
    assert list(result.doctor) == list(doctor_dummies.columns)
    assert list(result.ratings) == list(doctor_dummies.sum())
    assert list(result.mean_rating) == pytest.approx(
        list(ratings.groupby(rated.doctor).mean())
    )
    expected_adjusted = ratings.mean() + effects[: len(result)]
    assert list(result.adjusted_rating) == pytest.approx(expected_adjusted, abs=1e-9)


def test_raking_weights_are_multiplicative_and_match_both_margins(spark, any_dir):
    rated_cells_sql = f"""
        SELECT Years, bed_occupancy, count(*) AS patients, count(feedback) AS rated
        FROM (SELECT year(admit_date) AS Years, {shown("bed_occupancy")}, feedback FROM stays)
        GROUP BY ALL HAVING rated > 0
    """
    weights = models.feedback_raking_weights(spark, any_dir)
    assert_same_rows(weights.drop("weight"), run_sql(rated_cells_sql, any_dir))

    cells = to_pandas(weights)
    indicators = np.hstack(
        [
            pd.get_dummies(cells[name].map(repr), dtype=float)
            for name in weights.columns[:2]
        ]
    )
    assert indicators.T @ (cells.weight * cells.rated) == pytest.approx(
        indicators.T @ cells.patients
    )
    log_factors = np.linalg.lstsq(indicators, np.log(cells.weight))[0]
    assert np.exp(indicators @ log_factors) == pytest.approx(cells.weight.to_numpy())


def test_raking_converges_when_bed_types_barely_overlap_across_years(spark):
    # The cells form a chain, so the margins force each cell's weight to be patients / rated.
    cells = [
        (2021, "a", 900, 100),
        (2021, "b", 7, 1),
        (2022, "b", 800, 800),
        (2023, "c", 2, 1),
    ]
    rows = [
        stay(
            1,
            admit_date=date(year, 1, 1),
            bed_occupancy=bed,
            feedback=4 if i < rated else None,
        )
        for year, bed, patients, rated in cells
        for i in range(patients)
    ]
    weights = to_sorted_tuples(
        raking.feedback_raking_weights(create_df(spark, "stays", rows))
    )
    assert [row[-1] for row in weights] == pytest.approx([9, 7, 1, 2], rel=1e-8)


def assert_clusters_converged(assignments, stays, n_clusters):
    counts = pd.crosstab(stays.doctor, stays.diagnosis)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = assignments.set_index("doctor").sort_index()
    assert assignments.patients.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.peer_group) == set(
        range(min(n_clusters, len(profiles.drop_duplicates())))
    )
    centroids = profiles.groupby(assignments.peer_group).mean()
    for doctor, profile in profiles.iterrows():
        distances = np.linalg.norm(centroids - profile, axis=1)
        assigned_distance = distances[assignments.peer_group[doctor]]
        assert abs(assigned_distance - assignments.distance[doctor]) <= 0.001
        assert assigned_distance <= distances.min() + 0.001


def test_every_doctor_is_assigned_to_nearest_centroid(spark, any_dir):
    assignments = models.doctor_peer_groups(spark, any_dir)
    assert_clusters_converged(to_pandas(assignments), load_stays_pdf(any_dir), 12)


def test_peer_groups_do_not_depend_on_partitioning(spark, sample_dir):
    stays = read_stays(spark, sample_dir)
    original, repartitioned = (
        peer_groups.doctor_peer_groups(df) for df in (stays, stays.repartition(7))
    )
    assert to_sorted_tuples(original) == to_sorted_tuples(repartitioned)


def test_empty_cluster_is_reinitialized(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        peer_groups, "_spread_out", lambda profiles, groups: [0] * groups
    )
    assignments = peer_groups.doctor_peer_groups(
        read_stays(spark, sample_dir), groups=4
    )
    assert_clusters_converged(to_pandas(assignments), load_stays_pdf(sample_dir), 4)


def test_identical_profiles_share_a_cluster(spark):
    cases = {"A": "xy" * 10, "B": "xy" * 15, "C": "x" * 20}
    rows = [
        stay(1, doctor=doctor, diagnosis=case)
        for doctor in cases
        for case in cases[doctor]
    ]
    a, b, c = to_sorted_tuples(
        peer_groups.doctor_peer_groups(create_df(spark, "stays", rows))
    )
    assert a[2] == b[2] == 1 - c[2]
