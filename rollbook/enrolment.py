"""Extract schema, cleaning rules and table specs for the enrolment feed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rollbook.table_spec import TableSpec

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_DATE = DateType()

# Extract fields in file order: name, type, and the default that replaces nulls from Silver onward.
_EXTRACT_LAYOUT = (
    ("student_id", _TEXT, None),
    ("name", _TEXT, None),
    ("age", _INT, 0),
    ("gender", _TEXT, "Unknown"),
    ("grade_level", _TEXT, None),
    ("course_id", _TEXT, None),
    ("course_name", _TEXT, None),
    ("enrollment_date", _TEXT, None),
    ("completion_date", _TEXT, None),
    ("status", _TEXT, "In-progress"),
    ("final_grade", _TEXT, "N/A"),
    ("attendance_rate", _DOUBLE, 0.0),
    ("time_spent_on_course_hrs", _DOUBLE, 0.0),
    ("assignments_completed", _INT, 0),
    ("quizzes_completed", _INT, 0),
    ("forum_posts", _INT, 0),
    ("messages_sent", _INT, 0),
    ("quiz_average_score", _DOUBLE, 0.0),
    ("assignment_scores", _TEXT, None),
    ("assignment_average_score", _DOUBLE, 0.0),
    ("project_score", _DOUBLE, 0.0),
    ("extra_credit", _DOUBLE, 0.0),
    ("overall_performance", _DOUBLE, 0.0),
    ("feedback_score", _DOUBLE, 0.0),
    ("parent_involvement", _TEXT, "Unknown"),
    ("demographic_group", _TEXT, "Unknown"),
    ("internet_access", _TEXT, "Unknown"),
    ("learning_disabilities", _TEXT, "Unknown"),
    ("preferred_learning_style", _TEXT, "Unknown"),
    ("language_proficiency", _TEXT, "Unknown"),
    ("participation_rate", _TEXT, "Unknown"),
    ("completion_time_days", _INT, None),
    ("performance_score", _DOUBLE, None),
    ("course_completion_rate", _DOUBLE, None),
)

KEY_COLUMNS = ("student_id", "course_id")
REQUIRED_COLUMNS = (*KEY_COLUMNS, "enrollment_date")
DEFAULTS = {
    name: default for name, _, default in _EXTRACT_LAYOUT if default is not None
}

# Weight of each component of the performance score. The weights sum to 0.5, so the maximum score is 50.
SCORE_WEIGHTS = {
    "quiz_average_score": 0.2,
    "assignment_average_score": 0.2,
    "project_score": 0.1,
}


@dataclass(frozen=True)
class CleaningRules:
    """Business rules for transforming Bronze rows into Silver rows."""

    defaults: Mapping[str, str | int | float] = field(default_factory=DEFAULTS.copy)
    date_format: str = "M/d/yyyy"
    score_weights: Mapping[str, float] = field(default_factory=SCORE_WEIGHTS.copy)
    on_time_days: int = 90


STANDARD_RULES = CleaningRules()

EXTRACT_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _EXTRACT_LAYOUT]
)
EXTRACT_COLUMNS = EXTRACT_SCHEMA.fieldNames()

_RAW_SCHEMA = StructType([*EXTRACT_SCHEMA, StructField("processing_date", _DATE)])
_SILVER_TYPES = {
    "enrollment_date": _DATE,
    "completion_date": _DATE,
    "course_completion_rate": _TEXT,
}
_SILVER_NOT_NULL = {*DEFAULTS, "performance_score", "course_completion_rate"}
_SILVER_SCHEMA = StructType(
    [
        StructField(
            column.name,
            _SILVER_TYPES.get(column.name, column.dataType),
            column.name not in _SILVER_NOT_NULL,
        )
        for column in _RAW_SCHEMA
    ]
)


def _build_dimension_spec(
    name: str, key: str, attributes: Sequence[str], bucketed: bool = False
) -> TableSpec:
    fields = [
        StructField(column, _SILVER_SCHEMA[column].dataType)
        for column in (key, *attributes)
    ]
    return TableSpec(name, StructType(fields), (key,), bucketed=bucketed)


def _build_enrolment_spec(name: str, schema: StructType) -> TableSpec:
    # Use the same bucket key as the student dimension, so a student's rows are in the same bucket in every layer.
    return TableSpec(
        name,
        schema,
        KEY_COLUMNS,
        bucketed=True,
        sorted_by=("processing_date",),
        bucketed_on=("student_id",),
    )


# Columns that reports and models use to group students.
STUDENT_ATTRIBUTES = (
    "age",
    "gender",
    "demographic_group",
    "internet_access",
    "learning_disabilities",
    "preferred_learning_style",
    "language_proficiency",
    "parent_involvement",
)

LANDING = TableSpec("landing_rows", _RAW_SCHEMA)
BRONZE = _build_enrolment_spec("bronze_data", _RAW_SCHEMA)
SILVER = _build_enrolment_spec("silver_data", _SILVER_SCHEMA)
DIM_STUDENT = _build_dimension_spec(
    "dim_student", "student_id", ("name", *STUDENT_ATTRIBUTES), bucketed=True
)
DIM_COURSE = _build_dimension_spec(
    "dim_course", "course_id", ("course_name", "grade_level")
)

_FACT_EXCLUDED_COLUMNS = {
    *DIM_STUDENT.attributes,
    *DIM_COURSE.attributes,
    "participation_rate",
}
_FACT_SCHEMA = StructType(
    [column for column in _SILVER_SCHEMA if column.name not in _FACT_EXCLUDED_COLUMNS]
)
FACT = _build_enrolment_spec("fact_enrolment", _FACT_SCHEMA)

# Both tuples are in load order: a fact is never published before the dimension rows it references.
GOLD_TABLES = (DIM_STUDENT, DIM_COURSE, FACT)
LOADED_TABLES = (BRONZE, SILVER, *GOLD_TABLES)
