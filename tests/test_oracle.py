"""Compare queries with reference SQL run by DuckDB over the same Parquet files."""

import datetime as dt
import inspect
import os

import duckdb
import pytest

import tempfile

import caseflow.jobs as jobs
from caseflow.plans import (assessments, audits, cohorts, demographics, engagement, enrollment, funders, incidents,
                            legal, linkages, referrals, reports, service_plans, sessions)
from caseflow.sources import clean
from caseflow.sources.tables import TABLE_NAMES, WORKSHEETS
from caseflow.streaming import contacts

CASES = [
    ("window_cohort", jobs.window_cohort, cohorts.WINDOW_COHORT_SQL),
    ("core_program_cohort", jobs.core_program_cohort, cohorts.CORE_PROGRAM_COHORT_SQL),
    ("grant_cohort", jobs.grant_cohort, cohorts.GRANT_COHORT_SQL),
    ("diversion_cohort", jobs.diversion_cohort, cohorts.DIVERSION_COHORT_SQL),
    ("funding_intervals", jobs.funding_intervals, cohorts.FUNDING_INTERVALS_SQL),
    ("case_management_summary", jobs.case_management_summary, cohorts.CASE_MANAGEMENT_SUMMARY_SQL),
    ("stint_count", jobs.stint_count, cohorts.STINT_COUNT_SQL),
    ("enrollment_stints", jobs.enrollment_stints, cohorts.ENROLLMENT_STINTS_SQL),
    ("enrollment_counts", jobs.enrollment_counts, enrollment.ENROLLMENT_COUNTS_SQL),
    ("enrollment_bundles", jobs.enrollment_bundles, enrollment.ENROLLMENT_BUNDLES_SQL),
    ("program_exclusivity", jobs.program_exclusivity, enrollment.PROGRAM_EXCLUSIVITY_SQL),
    ("staff_caseloads", jobs.staff_caseloads, enrollment.STAFF_CASELOADS_SQL),
    ("incident_tally", jobs.incident_tally, incidents.INCIDENT_TALLY_SQL),
    ("incident_type_tally", jobs.incident_type_tally, incidents.INCIDENT_TYPE_TALLY_SQL),
    ("incidents_by_source", jobs.incidents_by_source, incidents.INCIDENTS_BY_SOURCE_SQL),
    ("fatal_incident_people", jobs.fatal_incident_people, incidents.FATAL_INCIDENT_PEOPLE_SQL),
    ("mediation_outcomes", jobs.mediation_outcomes, incidents.MEDIATION_OUTCOMES_SQL),
    ("legal_tally", jobs.legal_tally, legal.LEGAL_TALLY_SQL),
    ("attorney_caseloads", jobs.attorney_caseloads, legal.ATTORNEY_CASELOADS_SQL),
    ("race_gender_counts", jobs.race_gender_counts, demographics.RACE_GENDER_COUNTS_SQL),
    ("session_tally", jobs.session_tally, sessions.SESSION_TALLY_SQL),
    ("cm_closures", jobs.cm_closures, service_plans.CM_CLOSURES_SQL),
    ("risk_factor_assessments", jobs.risk_factor_assessments, assessments.RISK_FACTOR_ASSESSMENTS_SQL),
    ("assessment_tracker", jobs.assessment_tracker, assessments.ASSESSMENT_TRACKER_SQL),
    ("assessment_score_change", jobs.assessment_score_change, assessments.ASSESSMENT_SCORE_CHANGE_SQL),
    ("active_missing_intake", jobs.active_missing_intake, audits.ACTIVE_MISSING_INTAKE_SQL),
    ("program_lacks_services", jobs.program_lacks_services, audits.PROGRAM_LACKS_SERVICES_SQL),
    ("service_lacks_grant", jobs.service_lacks_grant, audits.SERVICE_LACKS_GRANT_SQL),
    ("service_lacks_staff", jobs.service_lacks_staff, audits.SERVICE_LACKS_STAFF_SQL),
    ("staff_lacks_service", jobs.staff_lacks_service, audits.STAFF_LACKS_SERVICE_SQL),
    ("missing_address_info", jobs.missing_address_info, audits.MISSING_ADDRESS_INFO_SQL),
    ("active_session_tally", jobs.active_session_tally, audits.ACTIVE_SESSION_TALLY_SQL),
    ("cm_plan_status", jobs.cm_plan_status, audits.CM_PLAN_STATUS_SQL),
    ("cm_linkage_totals", jobs.cm_linkage_totals, audits.CM_LINKAGE_TOTALS_SQL),
    ("cm_linkages_in_window", jobs.cm_linkages_in_window, audits.CM_LINKAGES_IN_WINDOW_SQL),
    ("plan_goal_tracker", jobs.plan_goal_tracker, service_plans.PLAN_GOAL_TRACKER_SQL),
    ("discharged_plan_completion", jobs.discharged_plan_completion, service_plans.DISCHARGED_PLAN_COMPLETION_SQL),
    ("rearrest_counts", jobs.rearrest_counts, legal.REARREST_COUNTS_SQL),
    ("rjcc_outcomes", jobs.rjcc_outcomes, legal.RJCC_OUTCOMES_SQL),
    ("legal_case_metrics", jobs.legal_case_metrics, legal.LEGAL_CASE_METRICS_SQL),
    ("education_completions", jobs.education_completions, linkages.EDUCATION_COMPLETIONS_SQL),
    ("new_edu_employ_linkages", jobs.new_edu_employ_linkages, linkages.NEW_EDU_EMPLOY_LINKAGES_SQL),
    ("linkage_total", jobs.linkage_total, linkages.LINKAGE_TOTAL_SQL),
    ("incident_details", jobs.incident_details, incidents.INCIDENT_DETAILS_SQL),
    ("mediation_details", jobs.mediation_details, incidents.MEDIATION_DETAILS_SQL),
    ("incident_response", jobs.incident_response, incidents.INCIDENT_RESPONSE_SQL),
    ("grant_enrollment", jobs.grant_enrollment, funders.GRANT_ENROLLMENT_SQL),
    ("grant_demographics", jobs.grant_demographics, funders.GRANT_DEMOGRAPHICS_SQL),
    ("grant_age_bands", jobs.grant_age_bands, funders.GRANT_AGE_BANDS_SQL),
    ("cvi_demographics", jobs.cvi_demographics, funders.CVI_DEMOGRAPHICS_SQL),
    ("grant_linkages", jobs.grant_linkages, funders.GRANT_LINKAGES_SQL),
    ("mental_health_linkages", jobs.mental_health_linkages, funders.MENTAL_HEALTH_LINKAGES_SQL),
    ("new_client_schooling_gender", jobs.new_client_schooling_gender, funders.NEW_CLIENT_SCHOOLING_GENDER_SQL),
    ("partner_linkages", jobs.partner_linkages, funders.PARTNER_LINKAGES_SQL),
    ("session_frequency", jobs.session_frequency, sessions.SESSION_FREQUENCY_SQL),
    ("session_time_per_topic", jobs.session_time_per_topic, sessions.SESSION_TIME_PER_TOPIC_SQL),
    ("victim_services_topics", jobs.victim_services_topics, sessions.VICTIM_SERVICES_TOPICS_SQL),
    ("screening_answers", jobs.screening_answers, sessions.SCREENING_ANSWERS_SQL),
    ("curriculum_completion", jobs.curriculum_completion, sessions.CURRICULUM_COMPLETION_SQL),
    ("age_bands", jobs.age_bands, demographics.AGE_BANDS_SQL),
    ("address_demographics", jobs.address_demographics, demographics.ADDRESS_DEMOGRAPHICS_SQL),
    ("custody_status_summary", jobs.custody_status_summary, demographics.CUSTODY_STATUS_SUMMARY_SQL),
    ("enrollment_flow", jobs.enrollment_flow, enrollment.ENROLLMENT_FLOW_SQL),
    ("enrollment_monthly", jobs.enrollment_monthly, enrollment.ENROLLMENT_MONTHLY_SQL),
    ("outreach_tracker", jobs.outreach_tracker, cohorts.OUTREACH_TRACKER_SQL),
    ("program_linked_cases", jobs.program_linked_cases, cohorts.PROGRAM_LINKED_CASES_SQL),
    ("client_teams", jobs.client_teams, cohorts.CLIENT_TEAMS_SQL),
    ("missing_plan", jobs.missing_plan, service_plans.MISSING_PLAN_SQL),
    ("stale_contacts_30_days", jobs.stale_contacts_30_days, service_plans.STALE_CONTACTS_30_DAYS_SQL),
    ("outreach_missing_assessments", jobs.outreach_missing_assessments, audits.OUTREACH_MISSING_ASSESSMENTS_SQL),
    ("cm_missing_clinical_assessment", jobs.cm_missing_clinical_assessment,
     audits.CM_MISSING_CLINICAL_ASSESSMENT_SQL),
    ("outreach_missing_eligibility", jobs.outreach_missing_eligibility, audits.OUTREACH_MISSING_ELIGIBILITY_SQL),
    ("missing_edu_employ", jobs.missing_edu_employ, audits.MISSING_EDU_EMPLOY_SQL),
    ("assessment_tracker_summary", jobs.assessment_tracker_summary, assessments.ASSESSMENT_TRACKER_SUMMARY_SQL),
    ("outreach_assessment_completion", jobs.outreach_assessment_completion,
     assessments.OUTREACH_ASSESSMENT_COMPLETION_SQL),
    ("highest_charges", jobs.highest_charges, legal.HIGHEST_CHARGES_SQL),
    ("service_roster", jobs.service_roster, engagement.SERVICE_ROSTER_SQL),
    ("intake_closure_info", jobs.intake_closure_info, engagement.INTAKE_CLOSURE_INFO_SQL),
    ("other_service_engagement", jobs.other_service_engagement, engagement.OTHER_SERVICE_ENGAGEMENT_SQL),
    ("cm_engagement", jobs.cm_engagement, engagement.CM_ENGAGEMENT_SQL),
    ("outreach_engagement", jobs.outreach_engagement, engagement.OUTREACH_ENGAGEMENT_SQL),
    ("rearrest_details", jobs.rearrest_details, legal.REARREST_DETAILS_SQL),
    ("linkage_timing", jobs.linkage_timing, linkages.LINKAGE_TIMING_SQL),
    ("high_pcl_linkages", jobs.high_pcl_linkages, linkages.HIGH_PCL_LINKAGES_SQL),
    ("linkage_tally", jobs.linkage_tally, linkages.LINKAGE_TALLY_SQL),
    ("custody_status_roster", jobs.custody_status_roster, demographics.CUSTODY_STATUS_ROSTER_SQL),
    ("plan_assessment_tracker", jobs.plan_assessment_tracker, service_plans.PLAN_ASSESSMENT_TRACKER_SQL),
    ("monthly_stint_flow", jobs.monthly_stint_flow, enrollment.MONTHLY_STINT_FLOW_SQL),
    ("assm_domain_scores", jobs.assm_domain_scores, assessments.ASSM_DOMAIN_SCORES_SQL),
    ("assm_improvement", jobs.assm_improvement, assessments.ASSM_IMPROVEMENT_SQL),
    ("screening_factors", jobs.screening_factors, sessions.SCREENING_FACTORS_SQL),
    ("neighborhood_audit", jobs.neighborhood_audit, funders.NEIGHBORHOOD_AUDIT_SQL),
    ("new_client_age_gender", jobs.new_client_age_gender, funders.NEW_CLIENT_AGE_GENDER_SQL),
    ("access_to_justice_intake", jobs.access_to_justice_intake, funders.ACCESS_TO_JUSTICE_INTAKE_SQL),
    ("linkage_share", jobs.linkage_share, linkages.LINKAGE_SHARE_SQL),
    ("edu_employ_status", jobs.edu_employ_status, demographics.EDU_EMPLOY_STATUS_SQL),
    ("referral_review", jobs.referral_review, referrals.REFERRAL_REVIEW_SQL),
    ("legal_case_audit", jobs.legal_case_audit, audits.LEGAL_CASE_AUDIT_SQL),
    ("access_to_justice_import", jobs.access_to_justice_import, funders.ACCESS_TO_JUSTICE_IMPORT_SQL),
    ("load_source_tables", jobs.load_source_tables, clean.LOAD_SOURCE_TABLES_SQL),
    ("refresh_derived_tables", jobs.refresh_derived_tables, reports.REFRESH_DERIVED_TABLES_SQL),
    ("client_top_outcomes", jobs.client_top_outcomes, legal.CLIENT_TOP_OUTCOMES_SQL),
    ("plan_goal_improvement", jobs.plan_goal_improvement, assessments.PLAN_GOAL_IMPROVEMENT_SQL),
    ("service_roster_pathway", jobs.service_roster_pathway, engagement.SERVICE_ROSTER_PATHWAY_SQL),
    ("rearrest_crosstab", jobs.rearrest_crosstab, legal.REARREST_CROSSTAB_SQL),
    ("rearrest_free_share", jobs.rearrest_free_share, legal.REARREST_FREE_SHARE_SQL),
    ("grant_staff_time", jobs.grant_staff_time, funders.GRANT_STAFF_TIME_SQL),
    ("contact_feed", jobs.contact_feed, contacts.CONTACT_FEED_SQL),
    ("report_periods", jobs.report_periods, reports.GRANT_PERIODS_SQL),
]


def _norm(v):
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    con = duckdb.connect()
    for t in (*TABLE_NAMES, *WORKSHEETS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    if "output_root" in inspect.signature(job).parameters:
        got_df = job(spark, folder, output_root=tempfile.mkdtemp(prefix="oracle-", dir="/tmp"))
    else:
        got_df = job(spark, folder)
    got = _rows(got_df.collect())
    assert len(want) > 0, f"{name}: reference returned no rows"
    assert got == want


SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "date": "DATE",
                   "boolean": "BOOLEAN"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reference_sql_has_the_same_columns_and_types(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in (*TABLE_NAMES, *WORKSHEETS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = [(r[0], r[1]) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    if "output_root" in inspect.signature(job).parameters:
        df = job(spark, folder, output_root=tempfile.mkdtemp(prefix="oracle-", dir="/tmp"))
    else:
        df = job(spark, folder)
    got = [(f.name, SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in df.schema.fields]
    assert got == want
