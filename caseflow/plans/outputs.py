"""The columns of queries whose builders carry more than they report.

Other plans need the extra columns; jobs, reports and stored tables show these only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

COHORT_LINES = ("participant_id", "program_id", "program_type", "service_id", "service_type", "grant_id", "grant_type")

OUTPUT_COLUMNS = {
    "core_program_cohort": COHORT_LINES,
    "program_linked_cases": (
        "mycase_id", "participant_id", "case_start", "case_end", "case_outcome", "case_outcome_date",
        "sentence", "class_type", "fel_reduction"),
    "diversion_cohort": COHORT_LINES,
    "service_roster": (
        "participant_id", "program_id", "service_id", "program_type", "service_type", "service_start",
        "service_end", "stint_num", "stint_status", "program_status", "service_status", "program_closed",
        "service_closed"),
    "service_engagement_table": (
        "service_id", "participant_id", "program_id", "program_type", "service_type", "service_start",
        "service_end", "stint_status", "program_status", "service_status", "final_status", "service_received"),
    "grant_cohort": (
        "participant_id", "program_id", "program_type", "service_id", "service_type", "grant_id", "grant_start",
        "grant_end", "new_client", "discharged_client"),
}


def reported(name: str, df: DataFrame) -> DataFrame:
    """``df`` with the columns that query ``name`` reports."""
    return df.select(*OUTPUT_COLUMNS[name]) if name in OUTPUT_COLUMNS else df
