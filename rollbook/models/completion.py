"""Linear regression forecast of enrolment completion time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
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
from rollbook.sources.scratch import materialise

# Weight of the prior, in rows, that shrinks each course mean towards the global mean.
_COURSE_PRIOR_ROWS = 1.0


def completion_days_forecast(
    spark: SparkSession, tables_dir: str, term_start: date = TERM_START
) -> DataFrame:
    """Return ``predicted_days`` for each enrolment on or after ``term_start``, with ``actual_days`` if completed.

    The prediction is the course's smoothed mean completion time in earlier terms, plus a linear correction for
    attendance and student attributes. Unseen courses fall back to the global mean. The prediction is null if there
    are no earlier completed enrolments to train on.
    """
    star = read_student_star(spark, tables_dir)
    enrolment_date = F.col("enrollment_date")
    actual_days = F.when(F.col("status") == "Completed", F.col("completion_time_days"))
    is_training = (enrolment_date < term_start) & actual_days.isNotNull()
    training_df = star.fact.where(is_training)
    stats_df = training_df.agg(
        F.count("*"), F.avg(actual_days), *percentage_means(["attendance_rate"])
    )
    training_count, mean_days, mean_attendance = stats_df.first()

    if training_count:
        course_mean = (F.sum(actual_days) + _COURSE_PRIOR_ROWS * mean_days) / (
            F.count("*") + _COURSE_PRIOR_ROWS
        )
        course_means_df = materialise(
            training_df.groupBy("course_id").agg(course_mean.alias("usual_days")),
            "course-days",
        )
        baseline_days = F.coalesce("usual_days", F.lit(mean_days))
        df = star.joined().join(course_means_df, "course_id", "left")
        numeric_features = percentage_features({"attendance_rate": mean_attendance})
        estimator = LinearRegression(
            regParam=ATTRIBUTE_PRIOR_ROWS / training_count, standardization=False
        )
        df = fit_and_predict(
            lambda _: estimator,
            df.where(is_training),
            df,
            numeric_features,
            actual_days - baseline_days,
        )
        predicted_days = F.greatest(baseline_days + F.col("prediction"), F.lit(0.0))
    else:
        df = star.fact
        predicted_days = F.lit(None).cast("double")
    return df.where(enrolment_date >= term_start).select(
        *KEY_COLUMNS,
        actual_days.alias("actual_days"),
        predicted_days.alias("predicted_days")
    )
