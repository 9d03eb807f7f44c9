"""Tests that validate the models against brute-force reference fits and held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rollbook.models import course_effects, segments
from rollbook.models.completion import completion_days_forecast
from rollbook.models.course_effects import course_difficulty_effects
from rollbook.models.dropout import dropout_risk_model
from rollbook.models.features import TERM_START
from rollbook.models.segments import student_engagement_segments
from tests.expected import assert_scalable_plan, run_sql
from tests.rows import cleaned, collect_sorted_tuples, write_tables

EARLIER = date(2023, 2, 1)
LATER = date(2023, 10, 1)
PERCENTAGES = ["attendance_rate", "quiz_average_score", "assignment_average_score"]
AVERAGES = {
    "average_hours": "time_spent_on_course_hrs",
    "average_posts": "forum_posts",
    "average_messages": "messages_sent",
}


def read_enrolment_facts(tables_dir: str, condition: str = "true") -> pd.DataFrame:
    return run_sql(
        f"SELECT * FROM fact_enrolment WHERE {condition}", tables_dir
    ).to_pandas()


def area_under_curve(scores, is_positive) -> float:
    ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(is_positive)]
    positives = is_positive.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    design = np.c_[np.ones(len(features)), features]
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (labels - probs)
        )
    return weights[1:]


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_dropout_holdout_auc_meets_logistic_regression_baseline(spark, request, size):
    tables_dir = request.getfixturevalue(size)
    has_outcome = "status IN ('Dropped', 'Completed')"
    train_pdf = read_enrolment_facts(
        tables_dir, f"{has_outcome} AND enrollment_date < '{TERM_START}'"
    )
    weights = fit_reference_logistic_regression(
        train_pdf[PERCENTAGES].to_numpy(), (train_pdf.status == "Dropped").to_numpy()
    )

    risks_pdf = (
        dropout_risk_model(spark, tables_dir).drop("status").toArrow().to_pandas()
    )

    holdout_pdf = read_enrolment_facts(tables_dir, has_outcome).merge(risks_pdf)
    is_dropout = holdout_pdf.status == "Dropped"
    baseline_auc = area_under_curve(
        holdout_pdf[PERCENTAGES].to_numpy() @ weights, is_dropout
    )
    assert area_under_curve(holdout_pdf.dropout_risk, is_dropout) >= max(
        baseline_auc - 0.01, 0.7
    )


def test_dropout_model_scores_every_holdout_enrolment(spark, tables_dir):
    result_df = dropout_risk_model(spark, tables_dir)
    assert_scalable_plan(result_df)
    holdout_pdf = read_enrolment_facts(tables_dir, f"enrollment_date >= '{TERM_START}'")
    rows = collect_sorted_tuples(result_df)
    assert [row[:3] for row in rows] == sorted(
        zip(
            holdout_pdf.student_id,
            holdout_pdf.course_id,
            holdout_pdf.status,
            strict=True,
        )
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_holdout_labels_do_not_leak_into_models(spark, tmp_path):
    train_rows = [
        cleaned(
            f"S{n}",
            status="Dropped" if n < 4 else "Completed",
            attendance_rate=10.0 * n,
            enrollment_date=EARLIER,
        )
        for n in range(10)
    ]

    def get_predictions(name, **outcome):
        holdout_rows = [
            cleaned(
                f"S{n}",
                "C2",
                enrollment_date=LATER,
                attendance_rate=n * 90.0,
                **outcome,
            )
            for n in (0.1, 1)
        ]
        tables_dir = write_tables(
            tmp_path / name, fact_enrolment=train_rows + holdout_rows
        )
        risks = collect_sorted_tuples(
            dropout_risk_model(spark, tables_dir), "student_id", "dropout_risk"
        )
        forecasts = collect_sorted_tuples(
            completion_days_forecast(spark, tables_dir), "student_id", "predicted_days"
        )
        return [value for _, value in risks + forecasts]

    completed_predictions = get_predictions(
        "finished", status="Completed", completion_time_days=900
    )
    assert completed_predictions == pytest.approx(
        get_predictions("dropped", status="Dropped", completion_time_days=None)
    )
    assert completed_predictions[0] > 0.5 > completed_predictions[1]


def test_rare_category_affects_predictions(spark, tmp_path):
    train_date = date(2023, 2, 1)
    students = [
        cleaned(f"S{n}", gender="Other" if n < 8 else "Female") for n in range(1000)
    ]
    facts = [
        cleaned(
            f"S{n}",
            enrollment_date=train_date,
            status="Dropped" if n < 8 or n > 950 else "Completed",
        )
        for n in range(1000)
    ]
    facts += [
        cleaned(f"S{n}", "C2", enrollment_date=train_date, completion_time_days=200)
        for n in range(4)
    ]
    facts += [
        cleaned(f"S{n}", "C2", enrollment_date=train_date) for n in range(100, 200)
    ]
    facts += [
        cleaned(student_id, "C3", enrollment_date=TERM_START)
        for student_id in ("S0", "S500")
    ]
    tables_dir = write_tables(tmp_path, fact_enrolment=facts, dim_student=students)

    for job, prediction_column in (
        (dropout_risk_model, "dropout_risk"),
        (completion_days_forecast, "predicted_days"),
    ):
        (_, rare_prediction), (_, common_prediction) = collect_sorted_tuples(
            job(spark, tables_dir), "student_id", prediction_column
        )
        assert rare_prediction > 1.1 * common_prediction


def test_models_handle_high_cardinality_features_after_observed_metrics(
    spark, tmp_path
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    students = [cleaned(f"S{n}", gender=f"spelling {n}") for n in range(5000)]
    outcomes = [
        {"status": "Dropped", "attendance_rate": 30.0},
        {"status": "Completed", "attendance_rate": 90.0},
    ]
    facts = [
        cleaned(f"S{n}", enrollment_date=EARLIER, **outcomes[n % 2])
        for n in range(5000)
    ]
    facts += [
        cleaned(f"S{n}", "C2", enrollment_date=LATER, **outcomes[n]) for n in range(2)
    ]
    tables_dir = write_tables(tmp_path, fact_enrolment=facts, dim_student=students)

    (_, low_attendance_risk), (_, high_attendance_risk) = collect_sorted_tuples(
        dropout_risk_model(spark, tables_dir), "student_id", "dropout_risk"
    )
    assert 0 < high_attendance_risk < 0.5 < low_attendance_risk < 1
    assert (
        completion_days_forecast(spark, tables_dir).where("predicted_days >= 0").count()
        == 2
    )


def test_segmentation_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="settle"):
        student_engagement_segments(spark, small_dir)


def test_dropout_only_training_data_yields_smoothed_rate_and_null_forecast(
    spark, tmp_path
):
    facts = [
        cleaned("S1", status="Dropped", enrollment_date=EARLIER),
        cleaned("S2", enrollment_date=LATER),
    ]
    tables_dir = write_tables(tmp_path, fact_enrolment=facts)
    assert collect_sorted_tuples(dropout_risk_model(spark, tables_dir)) == [
        ("S2", "C1", "Completed", pytest.approx(2 / 3))
    ]
    assert collect_sorted_tuples(completion_days_forecast(spark, tables_dir)) == [
        ("S2", "C1", 40, None)
    ]


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_forecast_outperforms_course_mean_baseline(spark, request, size):
    tables_dir = request.getfixturevalue(size)
    is_completed = "status = 'Completed' AND completion_time_days IS NOT NULL"
    train_days = read_enrolment_facts(
        tables_dir, f"{is_completed} AND enrollment_date < '{TERM_START}'"
    ).set_index("course_id")
    train_days = train_days.completion_time_days

    scored_pdf = (
        completion_days_forecast(spark, tables_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="actual_days")
    )

    course_means = scored_pdf.course_id.map(
        train_days.groupby("course_id").mean()
    ).fillna(train_days.mean())
    forecast_mse = ((scored_pdf.predicted_days - scored_pdf.actual_days) ** 2).mean()
    assert forecast_mse < ((course_means - scored_pdf.actual_days) ** 2).mean()


def test_forecast_covers_every_holdout_enrolment(spark, tables_dir):
    rows = collect_sorted_tuples(completion_days_forecast(spark, tables_dir))
    holdout_pdf = read_enrolment_facts(tables_dir, f"enrollment_date >= '{TERM_START}'")
    assert [row[:2] for row in rows] == sorted(
        zip(holdout_pdf.student_id, holdout_pdf.course_id, strict=True)
    )
    assert all(0 <= row[3] < math.inf for row in rows)


def fit_reference_ridge_regression(facts_pdf: pd.DataFrame) -> dict[str, float]:
    student_dummies = pd.get_dummies(facts_pdf.student_id, dtype=float)
    course_dummies = pd.get_dummies(facts_pdf.course_id, dtype=float)
    design = np.c_[course_dummies, student_dummies]
    mean = facts_pdf.performance_score.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (facts_pdf.performance_score - mean),
    )
    return dict(
        zip(
            course_dummies.columns,
            mean + effects[: course_dummies.shape[1]],
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("source", "facts_per_window"),
    [("small_dir", 1000), ("awkward_dir", 1000), ("awkward_dir", 2), ("empty_dir", 2)],
)
def test_course_effects_match_exact_ridge_solution(
    spark, request, monkeypatch, source, facts_per_window
):
    monkeypatch.setattr(course_effects, "MAX_FACTS_PER_WINDOW", facts_per_window)
    tables_dir = request.getfixturevalue(source)
    facts_pdf = read_enrolment_facts(
        tables_dir, "status = 'Completed' AND isfinite(performance_score)"
    )

    effects_df = course_difficulty_effects(spark, tables_dir)

    assert (
        dict(collect_sorted_tuples(effects_df, "course_id", "enrolments"))
        == facts_pdf.course_id.value_counts().to_dict()
    )
    assert dict(
        collect_sorted_tuples(effects_df, "course_id", "adjusted_score")
    ) == pytest.approx(fit_reference_ridge_regression(facts_pdf), abs=1e-6)


def within_cluster_sum_of_squares(points: pd.DataFrame, cluster_labels) -> float:
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2).sum().sum()
    )


@pytest.mark.parametrize("source", ["medium_dir", "awkward_dir"])
def test_students_are_assigned_to_nearest_centroid(spark, request, source):
    tables_dir = request.getfixturevalue(source)
    students_pdf = student_engagement_segments(spark, tables_dir).toArrow().to_pandas()
    students_pdf = students_pdf.sort_values(
        ["average_hours", "student_id"], ignore_index=True
    )

    expected_means = (
        read_enrolment_facts(tables_dir)
        .groupby("student_id")[list(AVERAGES.values())]
        .mean()
    )
    assert students_pdf[list(AVERAGES)].to_numpy() == pytest.approx(
        expected_means.loc[students_pdf.student_id].to_numpy()
    )
    points = np.log1p(students_pdf[list(AVERAGES)].clip(lower=0))
    centroids = points.groupby(students_pdf.segment).mean()
    nearest_segments = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (nearest_segments == students_pdf.segment).mean() >= 0.98
    assert within_cluster_sum_of_squares(
        points, students_pdf.segment
    ) <= within_cluster_sum_of_squares(
        points, students_pdf.index * 4 // len(students_pdf)
    )


@pytest.mark.parametrize(
    "hours",
    [[], [5.0, 5.0], [1.0, 9.0, math.inf, -1.0], [*[3.0] * 300, 0.0, 9.0, 9.001]],
)
def test_segment_count_matches_distinct_point_count(spark, tmp_path, hours):
    facts = [
        cleaned(f"S{n}", time_spent_on_course_hrs=value)
        for n, value in enumerate(hours)
    ]
    segment_rows = collect_sorted_tuples(
        student_engagement_segments(spark, write_tables(tmp_path, fact_enrolment=facts))
    )
    assignments = {
        (row[1] if 0 < row[1] < math.inf else 0, row[4]) for row in segment_rows
    }
    assert len(segment_rows) == len(hours)
    assert (
        len(assignments)
        == len({point for point, _ in assignments})
        == len({segment for _, segment in assignments})
    )
