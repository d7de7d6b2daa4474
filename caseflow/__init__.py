"""caseflow: cohort and case-management reporting on Spark.

From exports of a client-management system (people, program and service
enrolments, funding lines, sessions, assessments, referrals, legal cases and
community reports) it builds date-window cohorts and enrolment stints, runs
data-quality audits, computes enrolment, outcome and funder metrics, classifies
service engagement and produces multi-period reports -- all as lazy Spark
DataFrame plans.
"""

from .context import Context, Settings

__all__ = ["Context", "Settings"]
