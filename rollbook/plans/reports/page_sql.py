"""DuckDB reference queries for the jobs in ``page``, using their default arguments."""

from rollbook.plans.shared_sql import MEASURES, STAR, format_each

HEADLINE_MEASURES = f"SELECT {MEASURES} FROM fact_enrolment"

_STUDENTS_PER = """
SELECT *, total_students / sum(total_students) OVER () AS slice_share,
       (row_number() OVER (ORDER BY total_students DESC, {0}))::INTEGER AS sort_rank
FROM (SELECT {0}, count(DISTINCT student_id) AS total_students FROM fact_enrolment GROUP BY {0})
"""
STUDENTS_PER_STATUS = _STUDENTS_PER.format("status")
STUDENTS_PER_GRADE = _STUDENTS_PER.format("final_grade")

HOURS_PER_AGE = f"""
SELECT *, (row_number() OVER (ORDER BY round(total_hours, 2) DESC, age NULLS LAST))::INTEGER AS sort_rank
FROM (SELECT age, sum(time_spent_on_course_hrs) AS total_hours FROM {STAR} GROUP BY age)
"""

COMPLETION_TREE = f"""
SELECT (2 - grouping(preferred_learning_style) - grouping(parent_involvement))::INTEGER AS tree_level,
       preferred_learning_style, parent_involvement, count(*) AS enrolments,
       count(completion_time_days) AS timed_enrolments, avg(completion_time_days) AS average_completion_days
FROM {STAR}
GROUP BY ROLLUP (preferred_learning_style, parent_involvement)
"""

SLOWEST_CHILDREN = f"""
SELECT tree_level, preferred_learning_style, parent_involvement, average_completion_days,
       (row_number() OVER (
           PARTITION BY tree_level, if(tree_level = 2, preferred_learning_style, NULL)
           ORDER BY average_completion_days DESC NULLS LAST,
                    if(tree_level = 2, parent_involvement, preferred_learning_style) NULLS LAST
       ))::INTEGER AS sort_rank
FROM ({COMPLETION_TREE}) WHERE tree_level > 0
QUALIFY sort_rank <= 5
"""

FASTEST_SPLIT_OF_VISUAL_LEARNERS = f"""
SELECT 'parent_involvement' AS attribute_name, parent_involvement AS attribute_value,
       avg(completion_time_days) AS average_completion_days, count(*) AS timed_enrolments
FROM {STAR} WHERE preferred_learning_style = 'Visual' AND completion_time_days IS NOT NULL
GROUP BY parent_involvement ORDER BY average_completion_days, attribute_value LIMIT 1
"""

_SLICER_VALUES_TEMPLATE = f"""
SELECT '{{0}}' AS slicer_name, {{0}} AS slicer_value, count(*) FILTER ({{1}}) > 0 AS is_available
FROM {STAR} GROUP BY {{0}}
"""
SLICER_AVAILABILITY = "UNION ALL".join(
    [
        _SLICER_VALUES_TEMPLATE.format("status", "language_proficiency = 'Basic'"),
        _SLICER_VALUES_TEMPLATE.format(
            "final_grade", "status = 'Dropped' AND language_proficiency = 'Basic'"
        ),
        _SLICER_VALUES_TEMPLATE.format("language_proficiency", "status = 'Dropped'"),
    ]
)

MEASURES_PER_SELECTION = f"""
SELECT 'slicers' AS selection_name, {MEASURES} FROM {STAR}
WHERE status = 'Completed' AND final_grade IN ('A', 'B') AND language_proficiency IN ('Intermediate', 'Advanced')
UNION ALL SELECT 'cross_visual', {MEASURES} FROM {STAR} WHERE age = 16 AND preferred_learning_style = 'Visual'
UNION ALL SELECT 'course_level', {MEASURES} FROM {STAR} WHERE grade_level = 'Grade 12' AND status = 'Dropped'
UNION ALL SELECT 'unused_value', {MEASURES} FROM {STAR} WHERE status = 'Suspended'
"""

_SLICERS = ["status", "final_grade", "language_proficiency"]
MEASURES_PER_SLICER_SETTING = f"""
SELECT coalesce(nullif(concat_ws(',', {format_each("if(grouping({0}) = 0, '{0}', NULL)", _SLICERS)}), ''), 'all')
           AS sliced_by,
       status, final_grade, language_proficiency, {MEASURES}
FROM {STAR}
GROUP BY CUBE (status, final_grade, language_proficiency)
"""

_KPIS = [
    "total_students",
    "total_courses",
    "average_score",
    "average_completion_days",
    "average_quiz_score",
]
PAGE_METRICS = f"""
WITH star AS {STAR}, kpis AS ({HEADLINE_MEASURES})
SELECT 'style_parent' AS visual, preferred_learning_style AS label, parent_involvement AS sublabel,
       avg(completion_time_days) AS amount
FROM star GROUP BY ALL
UNION ALL SELECT 'style', preferred_learning_style, NULL, avg(completion_time_days) FROM star GROUP BY ALL
UNION ALL SELECT 'hours', age::VARCHAR, NULL, sum(time_spent_on_course_hrs) FROM star GROUP BY ALL
UNION ALL SELECT 'status', status, NULL, count(DISTINCT student_id) FROM star GROUP BY ALL
UNION ALL SELECT 'grade', final_grade, NULL, count(DISTINCT student_id) FROM star GROUP BY ALL
{format_each("UNION ALL SELECT 'kpi', '{0}', NULL, {0} FROM kpis", _KPIS, " ")}
{format_each("UNION ALL SELECT DISTINCT 'slicer', '{0}', {0}, NULL FROM star", _SLICERS, " ")}
"""
