"""Enrolment batch jobs built from the operators: loads, audits and reports."""
