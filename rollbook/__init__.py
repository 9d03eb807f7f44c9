"""PySpark jobs that turn daily CSV extracts of course enrolments into a star schema and its reports."""
