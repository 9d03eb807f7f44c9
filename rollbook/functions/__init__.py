"""Column expressions: parsing, comparison and the derived enrolment metrics."""
