"""Runnable jobs: one function per query, each taking a Spark session and the
folder holding the source tables.

Every job reads the tables under ``data_dir`` (``<data_dir>/<table>.parquet``),
builds a :class:`~caseflow.context.Context` for the window (default the
calendar year 2025, ``as_of`` 2026-01-15) and returns the query's lazy
DataFrame.  Keyword arguments override the window and the query's parameters.
Jobs that write tables put them under ``output_root`` (default
:func:`caseflow.sources.store.default_output_root`).
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from .context import DEFAULT_AS_OF, DEFAULT_T1, DEFAULT_T2, Context, as_date
from .plans import (assessments, audits, cohorts, demographics, engagement, enrollment, funders, incidents, legal,
                    linkages, periods, referrals, reports, service_plans, sessions)
from .plans.outputs import reported
from .sources import clean, store
from .sources.tables import read_export
from .streaming import contacts


def _ctx(spark: SparkSession, data_dir: str, t1=DEFAULT_T1, t2=DEFAULT_T2, as_of=DEFAULT_AS_OF,
         population: Optional[str] = None) -> Context:
    return Context.from_path(spark, data_dir, t1, t2, as_of, population=population)


def _window(kw: dict) -> dict:
    return {k: kw.pop(k) for k in ("t1", "t2", "as_of", "population") if k in kw}


# ---------------------------------------------------------------- cohorts

def _stored(ctx: Context, name: str, df: DataFrame, output_root: Optional[str]) -> DataFrame:
    """``df`` from the table ``name`` under the output root, written unless it is already
    there for this window and these source files.  ``store.read_versioned`` reads it again."""
    root = (output_root or store.default_output_root(ctx.spark)) + "/tables"
    key = store.params_key(t1=ctx.t1, t2=ctx.t2, as_of=ctx.as_of, sources=store.files_key(ctx.spark, ctx.tables.root))
    return ctx.spark.read.parquet(store.write_versioned(ctx.spark, df, root, name, key)[0])


def window_cohort(spark: SparkSession, data_dir: str, output_root: Optional[str] = None, **kw) -> DataFrame:
    """The cohort table, written for the window."""
    ctx = _ctx(spark, data_dir, **_window(kw))
    return _stored(ctx, "window_cohort", cohorts.window_cohort(ctx), output_root)

def core_program_cohort(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reported("core_program_cohort", cohorts.core_program_cohort(_ctx(spark, data_dir, **_window(kw)), **kw))

def client_teams(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.client_teams(_ctx(spark, data_dir, **_window(kw)), **kw)

def case_management_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.case_management_summary(_ctx(spark, data_dir, **_window(kw)), **kw)

def outreach_tracker(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.outreach_tracker(_ctx(spark, data_dir, **_window(kw)), **kw)

def funding_intervals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.funding_intervals(_ctx(spark, data_dir, **_window(kw)), **kw)

def stint_count(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.stint_count(_ctx(spark, data_dir, **_window(kw)), **kw)

def enrollment_stints(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cohorts.enrollment_stints(_ctx(spark, data_dir, **_window(kw)), **kw)

def rearrest_crosstab(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.rearrest_crosstab(_ctx(spark, data_dir, **_window(kw)), **kw)

def rearrest_free_share(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.rearrest_free_share(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_staff_time(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_staff_time(_ctx(spark, data_dir, **_window(kw)), **kw)

def program_linked_cases(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reported("program_linked_cases", cohorts.program_linked_cases(_ctx(spark, data_dir, **_window(kw)), **kw))

def diversion_cohort(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reported("diversion_cohort", cohorts.diversion_cohort(_ctx(spark, data_dir, **_window(kw)), **kw))

# ---------------------------------------------------------------- audits

def active_missing_intake(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.active_missing_intake(_ctx(spark, data_dir, **_window(kw)), **kw)

def program_lacks_services(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.program_lacks_services(_ctx(spark, data_dir, **_window(kw)), **kw)

def service_lacks_grant(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.service_lacks_grant(_ctx(spark, data_dir, **_window(kw)), **kw)

def service_lacks_staff(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.service_lacks_staff(_ctx(spark, data_dir, **_window(kw)), **kw)

def staff_lacks_service(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.staff_lacks_service(_ctx(spark, data_dir, **_window(kw)), **kw)

def legal_case_audit(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.legal_case_audit(_ctx(spark, data_dir, **_window(kw)), **kw)

def missing_address_info(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.missing_address_info(_ctx(spark, data_dir, **_window(kw)), **kw)

def missing_edu_employ(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.missing_edu_employ(_ctx(spark, data_dir, **_window(kw)), **kw)

def active_session_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.active_session_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_plan_status(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.cm_plan_status(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_missing_clinical_assessment(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.cm_missing_clinical_assessment(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_linkage_totals(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.cm_linkage_totals(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_linkages_in_window(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.cm_linkages_in_window(_ctx(spark, data_dir, **_window(kw)), **kw)

def outreach_missing_eligibility(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.outreach_missing_eligibility(_ctx(spark, data_dir, **_window(kw)), **kw)

def outreach_missing_assessments(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return audits.outreach_missing_assessments(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- assessments

def assm_domain_scores(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.assm_domain_scores(_ctx(spark, data_dir, **_window(kw)), **kw)

def assm_improvement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.assm_improvement(_ctx(spark, data_dir, **_window(kw)), **kw)

def plan_goal_improvement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.plan_goal_improvement(_ctx(spark, data_dir, **_window(kw)), **kw)

def outreach_assessment_completion(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.outreach_assessment_completion(_ctx(spark, data_dir, **_window(kw)), **kw)

def assessment_tracker(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.assessment_tracker(_ctx(spark, data_dir, **_window(kw)), **kw)

def assessment_tracker_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.assessment_tracker_summary(_ctx(spark, data_dir, **_window(kw)), **kw)

def assessment_score_change(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.assessment_score_change(_ctx(spark, data_dir, **_window(kw)), **kw)

def risk_factor_assessments(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return assessments.risk_factor_assessments(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- demographics

def custody_status_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.custody_status_summary(_ctx(spark, data_dir, **_window(kw)), **kw)

def custody_status_roster(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.custody_status_roster(_ctx(spark, data_dir, **_window(kw)), **kw)

def address_demographics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.address_demographics(_ctx(spark, data_dir, **_window(kw)), **kw)

def age_bands(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.age_bands(_ctx(spark, data_dir, **_window(kw)), **kw)

def race_gender_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.race_gender_counts(_ctx(spark, data_dir, **_window(kw)), **kw)

def edu_employ_status(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return demographics.edu_employ_status(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- enrollment

def enrollment_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.enrollment_counts(_ctx(spark, data_dir, **_window(kw)), **kw)

def enrollment_bundles(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.enrollment_bundles(_ctx(spark, data_dir, **_window(kw)), **kw)

def program_exclusivity(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.program_exclusivity(_ctx(spark, data_dir, **_window(kw)), **kw)

def staff_caseloads(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.staff_caseloads(_ctx(spark, data_dir, **_window(kw)), **kw)

def enrollment_flow(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.enrollment_flow(_ctx(spark, data_dir, **_window(kw)), **kw)

def enrollment_monthly(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.enrollment_monthly(_ctx(spark, data_dir, **_window(kw)), **kw)

def monthly_stint_flow(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrollment.monthly_stint_flow(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- incidents

def incident_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.incident_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def incident_type_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.incident_type_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def incidents_by_source(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.incidents_by_source(_ctx(spark, data_dir, **_window(kw)), **kw)

def incident_response(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.incident_response(_ctx(spark, data_dir, **_window(kw)), **kw)

def incident_details(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.incident_details(_ctx(spark, data_dir, **_window(kw)), **kw)

def fatal_incident_people(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.fatal_incident_people(_ctx(spark, data_dir, **_window(kw)), **kw)

def mediation_details(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.mediation_details(_ctx(spark, data_dir, **_window(kw)), **kw)

def mediation_outcomes(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.mediation_outcomes(_ctx(spark, data_dir, **_window(kw)), **kw)

def canvassing_hours(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return incidents.canvassing_hours(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- service plans

def plan_goal_tracker(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.plan_goal_tracker(_ctx(spark, data_dir, **_window(kw)), **kw)

def plan_assessment_tracker(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.plan_assessment_tracker(_ctx(spark, data_dir, **_window(kw)), **kw)

def discharged_plan_completion(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.discharged_plan_completion(_ctx(spark, data_dir, **_window(kw)), **kw)

def missing_plan(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.missing_plan(_ctx(spark, data_dir, **_window(kw)), **kw)

def stale_contacts_30_days(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.stale_contacts_30_days(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_closures(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return service_plans.cm_closures(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- legal

def legal_case_metrics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.legal_case_metrics(_ctx(spark, data_dir, **_window(kw)), **kw)

def client_top_outcomes(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.client_top_outcomes(_ctx(spark, data_dir, **_window(kw)), **kw)

def stint_case_outcomes(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.stint_case_outcomes(_ctx(spark, data_dir, **_window(kw)), **kw)


def stint_outcome_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.stint_outcome_counts(_ctx(spark, data_dir, **_window(kw)), **kw)

def legal_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.legal_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def rearrest_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.rearrest_counts(_ctx(spark, data_dir, **_window(kw)), **kw)

def rearrest_details(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.rearrest_details(_ctx(spark, data_dir, **_window(kw)), **kw)

def rjcc_outcomes(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.rjcc_outcomes(_ctx(spark, data_dir, **_window(kw)), **kw)

def highest_charges(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.highest_charges(_ctx(spark, data_dir, **_window(kw)), **kw)

def attorney_caseloads(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return legal.attorney_caseloads(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- linkages

def education_completions(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.education_completions(_ctx(spark, data_dir, **_window(kw)), **kw)

def edu_employ_linkage_status(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.edu_employ_linkage_status(_ctx(spark, data_dir, **_window(kw)), **kw)

def new_edu_employ_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.new_edu_employ_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

def plan_goal_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.plan_goal_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

def linkage_timing(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.linkage_timing(_ctx(spark, data_dir, **_window(kw)), **kw)

def high_pcl_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.high_pcl_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

def linkage_share(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.linkage_share(_ctx(spark, data_dir, **_window(kw)), **kw)

def linkage_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.linkage_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def linkage_total(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return linkages.linkage_total(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- sessions

def screening_answers(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.screening_answers(_ctx(spark, data_dir, **_window(kw)), **kw)

def screening_factors(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.screening_factors(_ctx(spark, data_dir, **_window(kw)), **kw)

def session_tally(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.session_tally(_ctx(spark, data_dir, **_window(kw)), **kw)

def session_minutes_per_client(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.session_minutes_per_client(_ctx(spark, data_dir, **_window(kw)), **kw)

def session_frequency(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.session_frequency(_ctx(spark, data_dir, **_window(kw)), **kw)

def session_time_per_topic(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.session_time_per_topic(_ctx(spark, data_dir, **_window(kw)), **kw)

def victim_services_topics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.victim_services_topics(_ctx(spark, data_dir, **_window(kw)), **kw)

def curriculum_completion(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.curriculum_completion(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- funders

def neighborhood_audit(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.neighborhood_audit(_ctx(spark, data_dir, **_window(kw)), **kw)

def access_to_justice_intake(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.access_to_justice_intake(_ctx(spark, data_dir, **_window(kw)), **kw)

def access_to_justice_import(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.access_to_justice_import(_ctx(spark, data_dir, **_window(kw)), **kw)

def cvi_demographics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.cvi_demographics(_ctx(spark, data_dir, **_window(kw)), **kw)

def mental_health_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.mental_health_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_enrollment(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_enrollment(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_demographics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_demographics(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_age_bands(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_age_bands(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

def grant_linkages_detailed(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.grant_linkages_detailed(_ctx(spark, data_dir, **_window(kw)), **kw)

def new_client_schooling_gender(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.new_client_schooling_gender(_ctx(spark, data_dir, **_window(kw)), **kw)

def new_client_age_gender(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.new_client_age_gender(_ctx(spark, data_dir, **_window(kw)), **kw)

def partner_linkages(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return funders.partner_linkages(_ctx(spark, data_dir, **_window(kw)), **kw)

# ---------------------------------------------------------------- engagement

def service_roster(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reported("service_roster", engagement.service_roster(_ctx(spark, data_dir, **_window(kw)), **kw))

def service_roster_pathway(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.service_roster_pathway(_ctx(spark, data_dir, **_window(kw)), **kw)

def intake_closure_info(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.intake_closure_info(_ctx(spark, data_dir, **_window(kw)), **kw)

def cm_engagement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.cm_engagement(_ctx(spark, data_dir, **_window(kw)), **kw)

def outreach_engagement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.outreach_engagement(_ctx(spark, data_dir, **_window(kw)), **kw)

def legal_engagement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.legal_engagement(_ctx(spark, data_dir, **_window(kw)), **kw)

def other_service_engagement(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.other_service_engagement(_ctx(spark, data_dir, **_window(kw)), **kw)

def service_engagement_table(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reported("service_engagement_table", engagement.service_engagement_table(_ctx(spark, data_dir, **_window(kw)), **kw))

def program_closure_outcomes(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return engagement.program_closure_outcomes(_ctx(spark, data_dir, **_window(kw)), **kw)


# ---------------------------------------------------------------- parameterised cohorts and sinks

def grant_cohort(spark: SparkSession, data_dir: str, grant_type: str = funders.DEFAULT_GRANT, **kw) -> DataFrame:
    return reported("grant_cohort", cohorts.grant_cohort(_ctx(spark, data_dir, **_window(kw)), grant_type))
def load_source_tables(spark: SparkSession, data_dir: str, output_root: Optional[str] = None,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return clean.load_source_tables(spark, data_dir, root + "/sources", as_of)


def refresh_derived_tables(spark: SparkSession, data_dir: str, output_root: Optional[str] = None, **kw) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.refresh_derived_tables(_ctx(spark, data_dir, **_window(kw)), root + "/derived")


def service_audit_export(spark: SparkSession, data_dir: str, label: str = "2025", output_root: Optional[str] = None,
                         allowed=None, thresholds=None, **kw) -> DataFrame:
    """Received services with demographics and closure outcomes, written to
    ``<output_root>/<label>_filtered``."""
    root = output_root or store.default_output_root(spark)
    ctx = _ctx(spark, data_dir, **_window(kw))
    # The engagement table feeds both the received services and the closure
    # outcomes: checkpoint it once (to the cluster's checkpoint folder) and
    # build both from it, which also cuts the lineage of the long rule chains.
    store.checkpoint_dir(spark)
    table = engagement.engagement_with_intake(ctx, allowed, thresholds).checkpoint()
    df = engagement.service_audit(ctx, allowed, thresholds, table)
    path = f"{root}/{label}_filtered"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def referral_review(spark: SparkSession, data_dir: str, output_root: Optional[str] = None, **kw) -> DataFrame:
    """The review; the clients that unmatched referrals may belong to are written to table ``referral_candidates``."""
    ctx = _ctx(spark, data_dir, **_window(kw))
    ctx.tables.use("referrals", read_export(spark, ctx.tables.path("referrals"), "referrals", "parquet"))
    _stored(ctx, "referral_candidates", referrals.referral_candidates(ctx), output_root)
    return referrals.referral_review(ctx)


def referral_candidates(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return referrals.referral_candidates(_ctx(spark, data_dir, **_window(kw)))


def contact_feed(spark: SparkSession, data_dir: str, output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each source folder has a feed of its own, which goes on where the last call ended."""
    key = store.params_key(source=data_dir, as_of=as_of)
    return contacts.take_in(spark, f"{data_dir}/contact_sessions.parquet",
                            f"{output_root or store.default_output_root(spark)}/contact_feed/{key}", as_date(as_of))


# ---------------------------------------------------------------- reports

DEFAULT_REPORT_SPECS = (
    ("enrollment", "clients by program", "enrollment_counts"),
    ("enrollment", "client flow", "enrollment_flow"),
    ("sessions", "cm sessions", "session_tally"),
    ("community", "incidents", "incident_tally"),
)


def periodic_report(spark: SparkSession, data_dir: str, specs=DEFAULT_REPORT_SPECS, start=DEFAULT_T1,
                    end=DEFAULT_T2, interval: Optional[str] = "month", grant: Optional[str] = None,
                    output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.periodic_report(_ctx(spark, data_dir, start, end, as_of), specs, start, end, interval, grant,
                                   output=root + "/periodic_report")


def quarters_side_by_side(spark: SparkSession, data_dir: str, specs=DEFAULT_REPORT_SPECS, start=DEFAULT_T1, end=DEFAULT_T2,
                          interval: str = "quarter", grant: Optional[str] = None, output_root: Optional[str] = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report's metrics, written in long form and read with one value column per period."""
    root = output_root or store.default_output_root(spark)
    rows = reports.periodic_report(_ctx(spark, data_dir, start, end, as_of), specs, start, end, interval, grant,
                                   output=root + "/quarterly_report")
    return reports.side_by_side(rows, [p[0] for p in reports.report_periods(start, end, interval)])


def report_resume(spark: SparkSession, data_dir: str, specs=DEFAULT_REPORT_SPECS, start=DEFAULT_T1,
                  end=DEFAULT_T2, interval: Optional[str] = "month", grant: Optional[str] = None,
                  output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.report_resume(_ctx(spark, data_dir, start, end, as_of), specs, start, end,
                                 root + "/periodic_report", interval, grant)


def grant_projection(spark: SparkSession, data_dir: str, grant_type: str = funders.DEFAULT_GRANT,
                     grant_start=DEFAULT_T1, grant_end=DEFAULT_T2, as_of=DEFAULT_AS_OF,
                     specs=reports.DEFAULT_PROJECTION_METRICS) -> DataFrame:
    return reports.grant_projection(_ctx(spark, data_dir, grant_start, grant_end, as_of), grant_type, grant_start,
                                    grant_end, as_of, specs)


def grant_calendar_projections(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    return reports.calendar_projections(_ctx(spark, data_dir, as_of=as_of), **kw)


def template_resume(spark: SparkSession, data_dir: str, output_root: Optional[str] = None, **kw) -> DataFrame:
    """Results are kept apart by window and by the state of the source files."""
    ctx = _ctx(spark, data_dir, **_window(kw))
    key = store.params_key(t1=ctx.t1, t2=ctx.t2, as_of=ctx.as_of, sources=store.files_key(spark, data_dir))
    return reports.template_resume(ctx, f"{output_root or store.default_output_root(spark)}/template_report/{key}")


def funder_quarterly_report(spark: SparkSession, data_dir: str, grant_type: str = funders.DEFAULT_GRANT,
                            t1="2025-10-01", t2="2025-12-31", grant_start=DEFAULT_T1, neighborhoods=(),
                            output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.funder_quarterly_report(_ctx(spark, data_dir, t1, t2, as_of), grant_type, grant_start,
                                           neighborhoods, output=root + "/funder_quarterly_report")


def referral_meeting_report(spark: SparkSession, data_dir: str, t1="2025-12-01", t2="2025-12-31",
                            output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.referral_meeting_report(_ctx(spark, data_dir, t1, t2, as_of),
                                           output=root + "/referral_meeting_report")


def data_digest(spark: SparkSession, data_dir: str, t1="2025-12-01", t2="2025-12-31",
                output_root: Optional[str] = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = output_root or store.default_output_root(spark)
    return reports.data_digest(_ctx(spark, data_dir, t1, t2, as_of), output=root + "/data_digest")


def report_periods(spark: SparkSession, data_dir: str, interval: str = "month") -> DataFrame:
    return reports.grant_periods(_ctx(spark, data_dir), interval)


def cohort_comparison(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return reports.cohort_comparison(_ctx(spark, data_dir, **_window(kw)), **kw)


def late_entry_restatement(spark: SparkSession, data_dir: str, start=DEFAULT_T1, end=DEFAULT_T2, grace: int = 10,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    return periods.late_entry_restatement(_ctx(spark, data_dir, start, end, as_of),
                                          reports.report_periods(start, end, "month"), grace)
