"""Course difficulty estimates, adjusted for student ability.

A score is modelled as the global mean plus a student effect plus a course effect, fitted by ridge regression. Given
the course effects, the optimal student effect is a regularised mean over that student's fact rows. Substituting it
leaves one linear equation per course, which the conjugate gradient method solves in a few passes over the fact table.
The course-by-course matrix is never built, and neither set of effects is collected to the driver.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.enrolment import FACT, KEY_COLUMNS
from rollbook.functions.metrics import is_finite
from rollbook.operators.frames import union_all
from rollbook.operators.merge import semi_join_on_keys, anti_join_on_keys
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import Scratch, materialise

# Students with more fact rows than this are treated as skewed keys and never shuffled into a single task.
MAX_FACTS_PER_WINDOW = 1_000

_MAX_PASSES = 1_000

# One pass over the fact table. Takes one row per course and named expressions to evaluate on each fact row, subtracts
# the student effect from each value, and returns the courses with the summed residuals under the same names.
FactPass = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def course_difficulty_effects(
    spark: SparkSession, tables_dir: str, penalty: float = 1.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return each course's raw and adjusted average score over its completed enrolments.

    ``adjusted_score`` is the expected score for a student of average ability, and is within ``tolerance`` of the
    exact solution. ``penalty`` is the L2 regularisation strength, relative to the sum of squared errors.
    """
    score = F.col("performance_score")
    fact_df = Lakehouse(spark, tables_dir).read(FACT)
    scores_df = fact_df.where(
        (F.col("status") == "Completed") & is_finite(score)
    ).select(*KEY_COLUMNS, score)
    course_aggs = [
        F.count("*").alias("enrolments"),
        F.avg(score).alias("average_score"),
    ]
    with Scratch(spark, "course-effects") as scratch, _prepare_fact_passes(
        scores_df, penalty, scratch
    ) as fact_pass:
        course_stats_df = scratch.materialise(
            scores_df.groupBy("course_id").agg(*course_aggs)
        )
        mean_score = F.lit(
            course_stats_df.selectExpr(
                "sum(enrolments * average_score) / sum(enrolments)"
            ).first()[0]
        )
        equations_df = fact_pass(
            course_stats_df, {"residual": score - mean_score, "row_sum": F.lit(1.0)}
        )
        effects_df = _solve_course_effects(
            equations_df, fact_pass, penalty, tolerance, scratch
        )
        adjusted_score = (mean_score + F.col("effect")).alias("adjusted_score")
        return materialise(
            effects_df.select(*course_stats_df.columns, adjusted_score),
            "course-effects",
        )


@contextmanager
def _prepare_fact_passes(
    facts: DataFrame, penalty: float, scratch: Scratch
) -> Iterator[FactPass]:
    """Yield a ``FactPass``, partitioning the facts by student once to avoid reshuffles when courses can be broadcast."""
    counts_df = facts.groupBy("student_id").count()
    skewed_keys_df = scratch.materialise(
        counts_df.where(F.col("count") > MAX_FACTS_PER_WINDOW).select("student_id")
    )
    skewed_df = (
        None
        if skewed_keys_df.isEmpty()
        else semi_join_on_keys(facts, skewed_keys_df, ["student_id"])
    )
    # Spark would reuse the partitioning of a plain equi-join, leaving all rows of a skewed key in one task.
    non_skewed_df = anti_join_on_keys(
        facts, skewed_keys_df, ["student_id"], null_keys_match=True
    )
    non_skewed_df = (
        non_skewed_df.repartition("student_id")
        .sortWithinPartitions("student_id")
        .persist()
    )

    def compute_residuals_by_window(
        df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        student_window = Window.partitionBy("student_id")
        regularised_count = F.count("*").over(student_window) + penalty
        residuals = [
            (expr - F.sum(expr).over(student_window) / regularised_count).alias(name)
            for name, expr in exprs.items()
        ]
        return df.select("course_id", *residuals)

    def compute_residuals_by_join(
        df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        regularised_means = [
            (F.sum(expr) / (F.count("*") + penalty)).alias(name)
            for name, expr in exprs.items()
        ]
        student_effects_df = scratch.materialise(
            df.groupBy("student_id").agg(*regularised_means)
        )
        residuals = [(expr - F.col(name)).alias(name) for name, expr in exprs.items()]
        return df.join(student_effects_df, "student_id").select("course_id", *residuals)

    def run_fact_pass(courses_df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        dfs = [
            courses_df,
            compute_residuals_by_window(
                non_skewed_df.join(courses_df, "course_id"), exprs
            ),
        ]
        if skewed_df is not None:
            dfs.append(
                compute_residuals_by_join(
                    skewed_df.join(courses_df, "course_id"), exprs
                )
            )
        passthrough_aggs = [
            F.max(name).alias(name)
            for name in courses_df.columns
            if name != "course_id"
        ]
        return (
            union_all(dfs)
            .groupBy("course_id")
            .agg(*passthrough_aggs, *(F.sum(name).alias(name) for name in exprs))
        )

    try:
        yield run_fact_pass
    finally:
        non_skewed_df.unpersist()


def _solve_course_effects(
    equations_df: DataFrame,
    fact_pass: FactPass,
    penalty: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Solve for each course's ``effect``, given its equation's right-hand side in ``residual`` and its ``row_sum``.

    Uses the Chronopoulos and Gear (1989) variant of the preconditioned conjugate gradient method. It only needs the
    inner products at the end of each pass, so the solver state is written once per pass.
    """
    residual = F.col("residual")
    preconditioned_residual = residual / (F.col("enrolments") + penalty)
    matvec = F.col("total") + penalty * preconditioned_residual
    # All off-diagonal coefficients are non-positive, so this bounds the error of every effect regardless of course size.
    error_bound = F.max(F.abs(residual) / (F.col("row_sum") + penalty)).alias("error")
    metrics = (
        F.sum(residual * preconditioned_residual).alias("size"),
        F.sum(matvec * preconditioned_residual).alias("curvature"),
        error_bound,
    )
    initial_values = {
        name: F.lit(0.0) for name in ("effect", "direction", "direction_image")
    }
    state_df = scratch.materialise(equations_df.withColumns(initial_values))
    previous_squared_norm = float("inf")
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        observation = Observation()
        state_df = scratch.materialise(
            fact_pass(state_df, {"total": preconditioned_residual}).observe(
                observation, *metrics
            )
        )
        squared_norm, curvature, error = (
            observation.get[name] for name in ("size", "curvature", "error")
        )
        if error is None or error <= tolerance:
            return state_df
        beta = squared_norm / previous_squared_norm
        previous_squared_norm = squared_norm
        step_size = squared_norm / (curvature - beta * squared_norm / step_size)
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("total")
    raise ArithmeticError(
        f"the course effects did not settle within {_MAX_PASSES} passes"
    )
