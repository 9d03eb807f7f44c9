"""DuckDB reference queries for the jobs in ``explore``, using their default arguments."""

_SAME_COURSE = "WHERE course_id IS NOT DISTINCT FROM c.course_id"
COURSE_ROWS_PER_LAYER = f"""
SELECT course_id,
       (SELECT course_name FROM dim_course WHERE course_id = c.course_id) AS course_name,
       (SELECT count(*) FROM landing_rows {_SAME_COURSE}) AS landing_count,
       (SELECT count(*) FROM bronze_data {_SAME_COURSE}) AS bronze_count,
       (SELECT count(*) FROM silver_data {_SAME_COURSE}) AS silver_count,
       (SELECT count(*) FROM fact_enrolment {_SAME_COURSE}) AS fact_count,
       (SELECT max(processing_date) FROM landing_rows {_SAME_COURSE}) AS last_landed,
       (SELECT max(processing_date) FROM fact_enrolment {_SAME_COURSE}) AS last_in_gold
FROM (
    SELECT course_id FROM landing_rows UNION SELECT course_id FROM bronze_data
    UNION SELECT course_id FROM silver_data UNION SELECT course_id FROM fact_enrolment
) c
"""

FIRST_FACTS = "SELECT * FROM fact_enrolment ORDER BY student_id, course_id LIMIT 1000"
