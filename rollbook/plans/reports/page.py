"""Jobs that compute the five KPIs, charts and slicers of the one-page performance report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import breakdown
from rollbook.operators.frames import union_all
from rollbook.operators.measures import (
    Measure,
    Selection,
    Slice,
    get_slicer_values,
    evaluate_measures,
    cube_slices,
    summarise,
)
from rollbook.operators.ranking import rank_groups
from rollbook.operators.star import StarSchema
from rollbook.plans.gold_model import (
    AVERAGE_COMPLETION_DAYS,
    AVERAGES,
    ENROLMENTS,
    HEADLINE_MEASURES,
    TIMED_ENROLMENTS,
    TOTAL_COURSES,
    TOTAL_HOURS,
    TOTAL_STUDENTS,
    read_star,
    read_student_star,
)
from rollbook.sources.lakehouse import Lakehouse

SLICERS = ("status", "final_grade", "language_proficiency")
TREE_LEVELS = ("preferred_learning_style", "parent_involvement")

# The report's initial state and the selections saved by its users.
OPEN_NODE = {"preferred_learning_style": ["Visual"]}
SLICER_SELECTION = {"status": ["Dropped"], "language_proficiency": ["Basic"]}
SAVED_SELECTIONS = {
    "slicers": {
        "status": ["Completed"],
        "final_grade": ["A", "B"],
        "language_proficiency": ["Intermediate", "Advanced"],
    },
    "cross_visual": {"age": [16], "preferred_learning_style": ["Visual"]},
    "course_level": {"grade_level": ["Grade 12"], "status": ["Dropped"]},
    "unused_value": {"status": ["Suspended"]},
}


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single row with the five headline measures over the whole fact table."""
    return summarise(read_star(Lakehouse(spark, tables_dir), []), HEADLINE_MEASURES)


def students_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct students per status, ranked descending. A student is counted under every status they have."""
    return _count_students_by(spark, tables_dir, "status")


def students_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct students per final grade, ranked descending. A student is counted under every grade they have."""
    return _count_students_by(spark, tables_dir, "final_grade")


def _count_students_by(
    spark: SparkSession, tables_dir: str, category: str
) -> DataFrame:
    counts = summarise(
        read_star(Lakehouse(spark, tables_dir), []), [TOTAL_STUDENTS], by=[category]
    )
    share = F.col("total_students") / F.sum("total_students").over(Window.partitionBy())
    return rank_groups(
        counts.withColumn("slice_share", share),
        [F.desc("total_students"), F.asc(category)],
    )


def hours_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum course hours by student age, ranked descending. Fact rows with no matching student get a null age."""
    totals = summarise(read_student_star(spark, tables_dir), [TOTAL_HOURS], by=["age"])
    # Round before ranking so that floating-point summation order does not affect the ranks.
    return rank_groups(
        totals, [F.round("total_hours", 2).desc(), F.asc_nulls_last("age")]
    )


def completion_drilldown(
    spark: SparkSession, tables_dir: str, levels: Sequence[str] = TREE_LEVELS
) -> DataFrame:
    """Compute average completion days overall and for each node of the breakdown tree."""
    measures = [ENROLMENTS, TIMED_ENROLMENTS, AVERAGE_COMPLETION_DAYS]
    return breakdown.drilldown(read_student_star(spark, tables_dir), measures, levels)


def top_children(
    spark: SparkSession,
    tables_dir: str,
    levels: Sequence[str] = TREE_LEVELS,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` children with the highest average completion days for each parent in the breakdown tree."""
    nodes = breakdown.drilldown(
        read_student_star(spark, tables_dir), [AVERAGE_COMPLETION_DAYS], levels
    )
    return breakdown.get_top_k_children(nodes, levels, AVERAGE_COMPLETION_DAYS.name, k)


def lowest_split(
    spark: SparkSession,
    tables_dir: str,
    node: Selection = OPEN_NODE,
    candidates: Sequence[str] = TREE_LEVELS[1:],
    measure: Measure = AVERAGE_COMPLETION_DAYS,
) -> DataFrame:
    """Find the candidate attribute value that minimises ``measure`` within a node of the breakdown tree."""
    return breakdown.find_lowest_split(
        read_student_star(spark, tables_dir),
        measure,
        TIMED_ENROLMENTS,
        node,
        candidates,
    )


def slicer_values(
    spark: SparkSession, tables_dir: str, selection: Selection = SLICER_SELECTION
) -> DataFrame:
    """List each slicer's values, flagging those that still match fact rows under the other slicers' filters."""
    return get_slicer_values(read_student_star(spark, tables_dir), SLICERS, selection)


def sliced_measures(
    spark: SparkSession,
    tables_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute the five headline measures for each named selection, which may filter any fact or dimension column."""
    slices = [Slice(name, where=selection) for name, selection in selections.items()]
    aggregates = evaluate_measures(
        read_star(Lakehouse(spark, tables_dir)), HEADLINE_MEASURES, slices
    )
    return aggregates.withColumnRenamed("slice_name", "selection_name")


def slicer_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the five headline measures over a cube of the slicer columns."""
    aggregates = evaluate_measures(
        read_student_star(spark, tables_dir), HEADLINE_MEASURES, cube_slices(SLICERS)
    )
    return aggregates.withColumnRenamed("slice_name", "sliced_by")


def report_page_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unfiltered page's metrics and slicer values as ``visual``, ``label``, ``sublabel`` and ``amount``.

    All visuals read the same Gold snapshot, even if a load commits during the refresh. Visuals that need the same
    columns share a scan of the fact table.
    """
    star = read_student_star(spark, tables_dir)
    visuals = [
        _build_kpi_cards(star),
        _build_student_count_visuals(star),
        _build_attribute_visuals(star),
    ]
    return union_all(visuals).select("visual", "label", "sublabel", "amount")


def _build_kpi_cards(star: StarSchema) -> DataFrame:
    totals = summarise(star, [TOTAL_COURSES, *AVERAGES])
    return totals.unpivot([], totals.columns, "label", "amount").withColumn(
        "visual", F.lit("kpi")
    )


def _build_student_count_visuals(star: StarSchema) -> DataFrame:
    slices = [
        Slice("kpi"),
        Slice("status", ["status"]),
        Slice("grade", ["final_grade"]),
    ]
    counts = evaluate_measures(star, [TOTAL_STUDENTS], slices).withColumnRenamed(
        "slice_name", "visual"
    )
    visual = F.col("visual")
    value = F.coalesce("status", "final_grade")
    # Each category in the status and grade charts is also emitted as a value of the corresponding slicer.
    slicer = F.when(visual == "status", "status").when(visual == "grade", "final_grade")
    is_slicer = F.col("is_slicer")
    return counts.withColumn(
        "is_slicer",
        F.explode(F.array_distinct(F.array(F.lit(False), slicer.isNotNull()))),
    ).select(
        F.when(is_slicer, "slicer").otherwise(visual).alias("visual"),
        F.when(is_slicer, slicer)
        .when(visual == "kpi", TOTAL_STUDENTS.name)
        .otherwise(value)
        .alias("label"),
        F.when(is_slicer, value).alias("sublabel"),
        F.when(~is_slicer, F.col(TOTAL_STUDENTS.name)).alias("amount"),
    )


def _build_attribute_visuals(star: StarSchema) -> DataFrame:
    slicer_col, (style_col, involvement_col) = "language_proficiency", TREE_LEVELS
    slices = [
        Slice("hours", ["age"]),
        Slice("style", [style_col]),
        Slice("style_parent", [style_col, involvement_col]),
    ]
    aggregates = evaluate_measures(
        star,
        [TOTAL_HOURS, AVERAGE_COMPLETION_DAYS],
        [*slices, Slice("slicer", [slicer_col])],
    )
    visual = F.col("slice_name")
    label = F.when(visual == "slicer", slicer_col).otherwise(
        F.coalesce(F.col("age").cast("string"), style_col)
    )
    amount = F.when(visual == "hours", F.col(TOTAL_HOURS.name)).otherwise(
        F.col(AVERAGE_COMPLETION_DAYS.name)
    )
    return aggregates.select(
        visual.alias("visual"),
        label.alias("label"),
        F.coalesce(involvement_col, slicer_col).alias("sublabel"),
        F.when(visual != "slicer", amount).alias("amount"),
    )
