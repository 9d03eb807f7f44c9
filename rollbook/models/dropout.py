"""Logistic regression model of enrolment dropout risk."""

from datetime import date
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.enrolment import KEY_COLUMNS
from rollbook.models.features import (
    TERM_START,
    ATTRIBUTE_PRIOR_ROWS,
    fit_and_predict,
    percentage_features,
    percentage_means,
)
from rollbook.plans.gold_model import read_student_star

_PERCENTAGE_COLUMNS = (
    "attendance_rate",
    "quiz_average_score",
    "assignment_average_score",
)

# Maximum number of features supported by Spark's normal equation solver.
_MAX_NEWTON_FEATURES = 4096


def dropout_risk_model(
    spark: SparkSession, tables_dir: str, term_start: date = TERM_START
) -> DataFrame:
    """Return a ``dropout_risk`` between 0 and 1 for each enrolment on or after ``term_start``.

    Trains a logistic regression on the attendance, scores and student attributes of earlier enrolments that were
    dropped or completed. If the training set lacks either class, every row gets the same smoothed dropout rate.
    """
    star = read_student_star(spark, tables_dir)
    enrolment_date = F.col("enrollment_date")
    is_dropped = F.col("status") == "Dropped"
    is_training = (enrolment_date < term_start) & F.col("status").isin(
        "Dropped", "Completed"
    )
    stats_df = star.fact.where(is_training).agg(
        F.count("*"), F.count_if(is_dropped), *percentage_means(_PERCENTAGE_COLUMNS)
    )
    training_count, dropout_count, *means = stats_df.first()

    joined_df = star.joined()
    scoring_df = joined_df.where(enrolment_date >= term_start)
    if 0 < dropout_count < training_count:
        numeric_features = percentage_features(
            dict(zip(_PERCENTAGE_COLUMNS, means, strict=True))
        )
        estimator_factory = partial(
            _build_logistic_regression, ATTRIBUTE_PRIOR_ROWS / training_count
        )
        scoring_df = fit_and_predict(
            estimator_factory,
            joined_df.where(is_training),
            scoring_df,
            numeric_features,
            is_dropped,
        )
        risk = (
            vector_to_array("probability")[1]
            if "probability" in scoring_df.columns
            else F.col("prediction")
        )
    else:
        risk = F.lit((dropout_count + 1) / (training_count + 2))
    return scoring_df.select(*KEY_COLUMNS, "status", risk.alias("dropout_risk"))


def _build_logistic_regression(penalty: float, features: int) -> Estimator:
    """Build an estimator using Newton's method (about six passes), or L-BFGS (dozens) above Newton's feature limit."""
    if features <= _MAX_NEWTON_FEATURES:
        return GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3
        )
    return LogisticRegression(regParam=penalty, standardization=False)
