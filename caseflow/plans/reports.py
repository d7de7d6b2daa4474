"""Multi-period reports, projections, report bundles and templates.

Every metric result is turned into one long table
``(grant, sheet, metric, period, row_key, measure, value)``: each numeric
column that is not an id becomes a measure, the other columns become the row
key.  A report is the union of its metrics' long rows over all periods and is
written once, partitioned by grant and sheet.

Periods are computed from the report parameters on the driver (a handful of
dates); the data work per period is the same lazy plan with another window.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
import logging
import uuid
from dataclasses import dataclass, replace
from functools import reduce
from typing import Callable, Iterable, Iterator, Mapping, Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..context import Context, as_date
from ..functions.columns import norm
from ..sources import store
from . import (assessments, audits, cohorts, demographics, engagement, enrollment, funders, incidents, legal,
               linkages, referrals, service_plans, sessions)
from .outputs import reported

log = logging.getLogger(__name__)

# Query name -> function of (context, **params).  Reports look metrics up here.
METRICS: dict[str, Callable[..., DataFrame]] = {
    "window_cohort": cohorts.window_cohort,
    "core_program_cohort": cohorts.core_program_cohort,
    "client_teams": cohorts.client_teams,
    "case_management_summary": cohorts.case_management_summary,
    "outreach_tracker": cohorts.outreach_tracker,
    "funding_intervals": cohorts.funding_intervals,
    "stint_count": cohorts.stint_count,
    "enrollment_stints": cohorts.enrollment_stints,
    "grant_cohort": funders.named_grant_cohort,
    "referral_review": referrals.referral_review,
    "referral_candidates": referrals.referral_candidates,
    "program_linked_cases": cohorts.program_linked_cases,
    "diversion_cohort": cohorts.diversion_cohort,
    "active_missing_intake": audits.active_missing_intake,
    "program_lacks_services": audits.program_lacks_services,
    "service_lacks_grant": audits.service_lacks_grant,
    "service_lacks_staff": audits.service_lacks_staff,
    "staff_lacks_service": audits.staff_lacks_service,
    "legal_case_audit": audits.legal_case_audit,
    "missing_address_info": audits.missing_address_info,
    "missing_edu_employ": audits.missing_edu_employ,
    "active_session_tally": audits.active_session_tally,
    "cm_plan_status": audits.cm_plan_status,
    "cm_missing_clinical_assessment": audits.cm_missing_clinical_assessment,
    "cm_linkage_totals": audits.cm_linkage_totals,
    "cm_linkages_in_window": audits.cm_linkages_in_window,
    "outreach_missing_eligibility": audits.outreach_missing_eligibility,
    "outreach_missing_assessments": audits.outreach_missing_assessments,
    "assm_domain_scores": assessments.assm_domain_scores,
    "assm_improvement": assessments.assm_improvement,
    "plan_goal_improvement": assessments.plan_goal_improvement,
    "outreach_assessment_completion": assessments.outreach_assessment_completion,
    "assessment_tracker": assessments.assessment_tracker,
    "assessment_tracker_summary": assessments.assessment_tracker_summary,
    "assessment_score_change": assessments.assessment_score_change,
    "risk_factor_assessments": assessments.risk_factor_assessments,
    "custody_status_summary": demographics.custody_status_summary,
    "custody_status_roster": demographics.custody_status_roster,
    "address_demographics": demographics.address_demographics,
    "age_bands": demographics.age_bands,
    "race_gender_counts": demographics.race_gender_counts,
    "edu_employ_status": demographics.edu_employ_status,
    "enrollment_counts": enrollment.enrollment_counts,
    "enrollment_bundles": enrollment.enrollment_bundles,
    "program_exclusivity": enrollment.program_exclusivity,
    "staff_caseloads": enrollment.staff_caseloads,
    "enrollment_flow": enrollment.enrollment_flow,
    "enrollment_monthly": enrollment.enrollment_monthly,
    "monthly_stint_flow": enrollment.monthly_stint_flow,
    "incident_tally": incidents.incident_tally,
    "incident_type_tally": incidents.incident_type_tally,
    "incidents_by_source": incidents.incidents_by_source,
    "incident_response": incidents.incident_response,
    "incident_details": incidents.incident_details,
    "fatal_incident_people": incidents.fatal_incident_people,
    "mediation_details": incidents.mediation_details,
    "mediation_outcomes": incidents.mediation_outcomes,
    "canvassing_hours": incidents.canvassing_hours,
    "plan_goal_tracker": service_plans.plan_goal_tracker,
    "plan_assessment_tracker": service_plans.plan_assessment_tracker,
    "discharged_plan_completion": service_plans.discharged_plan_completion,
    "missing_plan": service_plans.missing_plan,
    "stale_contacts_30_days": service_plans.stale_contacts_30_days,
    "cm_closures": service_plans.cm_closures,
    "legal_case_metrics": legal.legal_case_metrics,
    "client_top_outcomes": legal.client_top_outcomes,
    "stint_case_outcomes": legal.stint_case_outcomes,
    "stint_outcome_counts": legal.stint_outcome_counts,
    "legal_tally": legal.legal_tally,
    "rearrest_counts": legal.rearrest_counts,
    "rearrest_details": legal.rearrest_details,
    "rearrest_crosstab": legal.rearrest_crosstab,
    "rearrest_free_share": legal.rearrest_free_share,
    "rjcc_outcomes": legal.rjcc_outcomes,
    "highest_charges": legal.highest_charges,
    "attorney_caseloads": legal.attorney_caseloads,
    "education_completions": linkages.education_completions,
    "edu_employ_linkage_status": linkages.edu_employ_linkage_status,
    "new_edu_employ_linkages": linkages.new_edu_employ_linkages,
    "plan_goal_linkages": linkages.plan_goal_linkages,
    "linkage_timing": linkages.linkage_timing,
    "high_pcl_linkages": linkages.high_pcl_linkages,
    "linkage_share": linkages.linkage_share,
    "linkage_tally": linkages.linkage_tally,
    "linkage_total": linkages.linkage_total,
    "screening_answers": sessions.screening_answers,
    "screening_factors": sessions.screening_factors,
    "session_tally": sessions.session_tally,
    "session_minutes_per_client": sessions.session_minutes_per_client,
    "session_frequency": sessions.session_frequency,
    "session_time_per_topic": sessions.session_time_per_topic,
    "victim_services_topics": sessions.victim_services_topics,
    "curriculum_completion": sessions.curriculum_completion,
    "neighborhood_audit": funders.neighborhood_audit,
    "access_to_justice_intake": funders.access_to_justice_intake,
    "access_to_justice_import": funders.access_to_justice_import,
    "cvi_demographics": funders.cvi_demographics,
    "mental_health_linkages": funders.mental_health_linkages,
    "grant_enrollment": funders.grant_enrollment,
    "grant_demographics": funders.grant_demographics,
    "grant_age_bands": funders.grant_age_bands,
    "grant_linkages": funders.grant_linkages,
    "grant_linkages_detailed": funders.grant_linkages_detailed,
    "new_client_schooling_gender": funders.new_client_schooling_gender,
    "new_client_age_gender": funders.new_client_age_gender,
    "partner_linkages": funders.partner_linkages,
    "grant_staff_time": funders.grant_staff_time,
    "service_roster": engagement.service_roster,
    "service_roster_pathway": engagement.service_roster_pathway,
    "intake_closure_info": engagement.intake_closure_info,
    "cm_engagement": engagement.cm_engagement,
    "outreach_engagement": engagement.outreach_engagement,
    "legal_engagement": engagement.legal_engagement,
    "other_service_engagement": engagement.other_service_engagement,
    "service_engagement_table": engagement.service_engagement_table,
    "program_closure_outcomes": engagement.program_closure_outcomes,
}

LONG_SCHEMA = ("grant string, sheet string, metric string, period string, row_key string, measure string, "
               "value double")
LONG_COLUMNS = ["grant", "sheet", "metric", "period", "row_key", "measure", "value"]


@dataclass(frozen=True)
class MetricSpec:
    """One report line: which query to run, under which sheet and title."""

    sheet: str
    metric: str
    query: str
    params: Mapping = None

    def run(self, ctx: Context) -> DataFrame:
        if self.query not in METRICS:
            raise KeyError(f"unknown query {self.query!r}")
        return reported(self.query, METRICS[self.query](ctx, **dict(self.params or {})))


def as_specs(entries: Iterable) -> list[MetricSpec]:
    out = []
    for e in entries:
        spec = e if isinstance(e, MetricSpec) else MetricSpec(*e)
        if spec.query not in METRICS:
            raise KeyError(f"unknown query {spec.query!r}")
        out.append(spec)
    return out


# ---------------------------------------------------------------- periods

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
           "November", "December")


def window_label(t1: dt.date, t2: dt.date) -> str:
    """``2025`` for a calendar year, ``CYQ3 2025`` for a calendar quarter,
    ``March 2025`` for a month, otherwise ``Timeframe``."""
    nxt = t2 + dt.timedelta(days=1)
    if t1.day == 1 and nxt.day == 1:
        months = (nxt.year - t1.year) * 12 + nxt.month - t1.month
        if months == 12 and t1.month == 1:
            return str(t1.year)
        if months == 3 and t1.month in (1, 4, 7, 10):
            return f"CYQ{(t1.month - 1) // 3 + 1} {t1.year}"
        if months == 1:
            return f"{_MONTHS[t1.month - 1]} {t1.year}"
    return "Timeframe"


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def report_periods(start, end, interval: Optional[str] = "month") -> list[tuple[str, dt.date, dt.date]]:
    """Cut [start, end] into calendar months, quarters or years, clipped to the
    range (inclusive ends).  ``None`` gives the whole range as one period."""
    start, end = as_date(start), as_date(end)
    if end < start:
        raise ValueError("report end before start")
    if interval is None:
        return [(window_label(start, end).removeprefix("CY"), start, end)]
    step = {"month": 1, "quarter": 3, "year": 12}[interval]
    if interval == "month":
        first = dt.date(start.year, start.month, 1)
    elif interval == "quarter":
        first = dt.date(start.year, (start.month - 1) // 3 * 3 + 1, 1)
    else:
        first = dt.date(start.year, 1, 1)
    out = []
    p = first
    while p <= end:
        nxt = _add_months(p, step)
        a, b = max(p, start), min(nxt - dt.timedelta(days=1), end)
        if interval == "month":
            lab = f"{_MONTHS[p.month - 1]} {p.year}"
        elif interval == "quarter":
            lab = f"Q{(p.month - 1) // 3 + 1} {p.year}"
        else:
            lab = str(p.year)
        out.append((lab, a, b))
        p = nxt
    return out


def grant_periods(ctx: Context, interval: str = "month") -> DataFrame:
    """The term of every grant in the calendar cut into labelled months, quarters
    or years, by the rules of :func:`report_periods`.  Grants without both
    dates, or that end before they start, have none."""
    months = {"month": 1, "quarter": 3, "year": 12}[interval]
    start, end, p = F.col("grant_start"), F.col("grant_end"), F.col("p")
    step = F.make_ym_interval(F.lit(0), F.lit(months))
    firsts = F.when(start <= end, F.sequence(F.trunc(start, interval), F.greatest(F.trunc(start, interval), end), step))
    last = F.date_sub(F.add_months(p, months), 1)
    labels = {"month": F.date_format(p, "MMMM yyyy"), "year": F.year(p).cast("string"),
              "quarter": F.concat(F.lit("Q"), F.quarter(p), F.lit(" "), F.year(p))}
    return ctx.grant_calendar.select("calendar_id", start, end, F.explode(firsts).alias("p")).select(
        "calendar_id", labels[interval].alias("period"), F.greatest(p, start).alias("period_start"),
        F.least(last, end).alias("period_end"))


# ---------------------------------------------------------------- long form

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
# Measures that are ratios or scores, not counts or sums: a projection does not
# scale them.
_RATIO_PREFIXES = ("pct", "avg", "mean", "share", "completion", "custody_share", "stage_score")


def is_ratio(measure) -> F.Column:
    """Whether a ``measure`` column names a ratio rather than a count or sum."""
    m = F.col(measure) if isinstance(measure, str) else measure
    out = F.lit(False)
    for prefix in _RATIO_PREFIXES:
        out = out | m.startswith(prefix)
    return out


def to_long(df: DataFrame, grant: Optional[str], sheet: str, metric: str, period: Optional[str]) -> DataFrame:
    """One row per (result row, measure): numeric non-id columns are measures,
    the other columns form ``row_key`` as ``column=value`` pairs joined by ``|``.

    With ``period`` None the result already has a ``period`` column (a
    multi-period plan), which is kept out of the row key.
    """
    fields = [f for f in df.schema.fields if not (period is None and f.name in ("period", "p1", "p2"))]
    measures = [f.name for f in fields if isinstance(f.dataType, _NUMERIC) and not f.name.endswith("_id")]
    keys = [f.name for f in fields if f.name not in measures]
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(f"`{k}`").cast("string"), F.lit(""))) for k in keys]
    row_key = F.concat_ws("|", *parts) if parts else F.lit("")
    if measures:
        pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("value"))
                                    for m in measures]))
    else:
        pairs = F.explode(F.array(F.struct(F.lit("rows").alias("measure"), F.lit(1.0).alias("value"))))
    period_col = F.col("period") if period is None else F.lit(period)
    return df.select(period_col.alias("_period"), row_key.alias("row_key"), pairs.alias("p")).select(
        F.lit(grant).cast("string").alias("grant"), F.lit(sheet).alias("sheet"), F.lit(metric).alias("metric"),
        F.col("_period").alias("period"), "row_key", F.col("p.measure").alias("measure"),
        F.col("p.value").alias("value"))


def _period_context(ctx: Context, t1, t2, grant: Optional[str]) -> Context:
    """A context for one period that keeps its derived tables; its caller releases them."""
    c = ctx.with_window(t1, t2, grant=grant)
    c.persist = True
    return c


def report_parts(ctx: Context, specs: Sequence[MetricSpec], periods, grant: Optional[str] = None,
                 skip: Optional[set] = None, contexts: Optional[list] = None) -> Iterator[DataFrame]:
    """Long rows of every spec over every period, one lazy DataFrame after another.

    Metrics with a multi-period form run once over all periods; the others
    run once per period on that period's cohort, which is built once and
    persisted for them.  ``skip`` holds (sheet, metric, period) groups that
    are already done.  The contexts created are appended to ``contexts`` so a
    caller can release their cached tables once the rows are written.
    """
    from .periods import MULTI_PERIOD
    # The shared plans are built on the window or a grant cohort.
    multi = MULTI_PERIOD if ctx.population is None else {}
    made = contexts if contexts is not None else []
    shared = _period_context(ctx, ctx.t1, ctx.t2, None)
    made.append(shared)
    def has_multi(spec):
        if spec.query not in multi:
            return False
        accepted = inspect.signature(multi[spec.query]).parameters
        return all(k in accepted for k in (spec.params or {}))

    for spec in specs:
        if not has_multi(spec):
            continue
        todo = [p for p in periods if not (skip and (spec.sheet, spec.metric, p[0]) in skip)]
        if todo:
            df = multi[spec.query](shared, todo, grant, **dict(spec.params or {}))
            yield to_long(df, grant, spec.sheet, spec.metric, None)
    for label, t1, t2 in periods:
        pctx = None
        for spec in specs:
            if has_multi(spec) or (skip and (spec.sheet, spec.metric, label) in skip):
                continue
            if pctx is None:
                pctx = _period_context(ctx, t1, t2, grant)
                made.append(pctx)
            yield to_long(spec.run(pctx), grant, spec.sheet, spec.metric, label)


def report_rows(ctx: Context, specs: Sequence[MetricSpec], periods, grant: Optional[str] = None) -> DataFrame:
    """:func:`report_parts` as one lazy union."""
    return reduce(DataFrame.unionByName, report_parts(ctx, specs, periods, grant), ctx.spark.createDataFrame([], LONG_SCHEMA))


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).partitionBy("grant", "sheet").parquet(path)


def read_report(spark, path: str) -> DataFrame:
    """A stored report with its declared column types (partition values such
    as an absent grant or a numeric-looking sheet name are not re-typed)."""
    return spark.read.schema(LONG_SCHEMA).parquet(path).select(*LONG_COLUMNS)


def periodic_report(ctx: Context, specs, start, end, interval: Optional[str] = "month", grant: Optional[str] = None,
                    output: Optional[str] = None) -> DataFrame:
    """Every listed metric for every period of [start, end], in long form.

    An unknown query name fails before anything runs.  With ``output`` the
    rows are written there at once, partitioned by grant and sheet, when every
    metric has been computed, and the written table is returned.
    """
    specs, periods = as_specs(specs), report_periods(start, end, interval)
    if output is None:
        return report_rows(ctx, specs, periods, grant)
    contexts: list = []
    try:
        write_report(store.one_by_one(ctx.spark, report_parts(ctx, specs, periods, grant, contexts=contexts), LONG_SCHEMA), output)
    finally:
        for c in contexts:
            c.release()
    return read_report(ctx.spark, output)


def report_resume(ctx: Context, specs, start, end, output: str, interval: Optional[str] = "month",
                  grant: Optional[str] = None) -> DataFrame:
    """Append the (sheet, metric, period) groups missing from a stored report.

    Groups with at least one stored row are done.  The done list is a few
    keys per metric and period, so it is fetched to plan the rest.
    """
    specs = as_specs(specs)
    periods = report_periods(start, end, interval)
    done: set = set()
    if store.exists(ctx.spark, output):
        stored = read_report(ctx.spark, output)
        if grant is not None:
            stored = stored.filter(F.col("grant") == grant)
        done = {(r["sheet"], r["metric"], r["period"]) for r in
                stored.select("sheet", "metric", "period").distinct().collect()}
    contexts: list = []
    missing = report_parts(ctx, specs, periods, grant, skip=done, contexts=contexts)
    if any((s.sheet, s.metric, p[0]) not in done for s in specs for p in periods):
        try:
            write_report(store.one_by_one(ctx.spark, missing, LONG_SCHEMA), output, mode="append")
        finally:
            for c in contexts:
                c.release()
    return read_report(ctx.spark, output)


def side_by_side(rows: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Put periods side by side: one row per (grant, sheet, metric, row_key,
    measure) with a value column per period label; absent cells stay NULL.

    The period labels are listed so the pivot needs no extra pass to find them.
    """
    return rows.groupBy("grant", "sheet", "metric", "row_key", "measure").pivot("period", list(periods)).agg(
        F.first("value"))


DEFAULT_COMPARISON = tuple((q, q) for q in (
    "enrollment_counts", "race_gender_counts", "enrollment_flow", "legal_case_metrics", "linkage_tally", "session_tally"))
POPULATIONS = {"window": None, "core": "core_program", "diversion": "diversion"}


def cohort_comparison(ctx: Context, cohorts: Sequence[str] = tuple(POPULATIONS), metrics=DEFAULT_COMPARISON) -> DataFrame:
    """Long rows of the same ``(metric, query, params)`` lines on several cohorts:
    ``window``, ``core``, ``diversion`` or ``grant:`` and a grant type.  The
    lines run one after another, those of one cohort on one build of it."""
    specs = as_specs([("", *m) for m in metrics])
    grants: dict = {}
    for name in dict.fromkeys(c.strip().lower() for c in cohorts):
        grants[name] = name.removeprefix("grant:").strip() if name.startswith("grant:") else None
        if not grants[name] and name not in POPULATIONS:
            raise ValueError(f"unknown cohort {name!r}")
    if not (grants and specs):
        raise ValueError("name at least one cohort and one metric")

    def figures() -> Iterator[DataFrame]:
        for name, grant in grants.items():
            own = replace(ctx, grant=grant, population=POPULATIONS.get(name), persist=True, _cache={})
            try:
                for s in specs:
                    yield to_long(s.run(own), grant, "", s.metric, "").select(
                        F.lit(name).alias("cohort"), "metric", "row_key", "measure", "value")
            finally:
                own.release()

    return store.one_by_one(ctx.spark, figures(), "cohort string, metric string, row_key string, measure string, value double")


# ---------------------------------------------------------------- projections

def projection_phases(as_of, grant_start) -> list[tuple[str, dt.date, dt.date]]:
    """Last full month before ``as_of``, its calendar quarter to date, and the
    grant from its start to that month's end."""
    as_of, grant_start = as_date(as_of), as_date(grant_start)
    month_start = _add_months(dt.date(as_of.year, as_of.month, 1), -1)
    month_end = dt.date(as_of.year, as_of.month, 1) - dt.timedelta(days=1)
    q_start = dt.date(month_start.year, (month_start.month - 1) // 3 * 3 + 1, 1)
    return [("month", month_start, month_end), ("quarter", q_start, month_end), ("grant", grant_start, month_end)]


DEFAULT_PROJECTION_METRICS = (
    ("projection", "unique participants", "grant_enrollment"),
    ("projection", "demographics", "grant_demographics"),
    ("projection", "linkages", "grant_linkages"),
)


def _side_by_side_phases(rows: DataFrame, keys: Sequence[str], month_end: dt.date) -> DataFrame:
    """Long rows of the phases in ``period`` put side by side, with the grant's value projected to its end.

    ``rows`` also has the grant's grant_start and grant_end.  Ratios are not projected.
    """
    phases = rows.groupBy(*keys, "metric", "row_key", "measure", "grant_start", "grant_end").pivot(
        "period", ["month", "quarter", "grant"]).agg(F.sum("value"))
    value = lambda phase: F.coalesce(F.col(phase), F.lit(0.0))
    end = F.lit(month_end)
    elapsed, total = F.datediff(end, "grant_start"), F.datediff("grant_end", "grant_start")
    projected = (F.when(is_ratio("measure") | F.col("grant_end").isNull() | (elapsed <= 0), F.lit(None))
                 .when(end > F.col("grant_end"), value("grant")).otherwise(value("grant") * total / elapsed))
    return phases.select(
        *keys, "metric", "row_key", "measure", value("month").alias("month_value"), value("quarter").alias("quarter_value"),
        value("grant").alias("grant_value"), F.bround(projected, 0).cast("bigint").alias("projection"))


def _phase_rows(ctx: Context, grant_type: str, grant_start, as_of, specs: Sequence[MetricSpec]) -> Iterator[DataFrame]:
    """Long rows of each metric on one grant's cohort for each phase that does not end before it starts."""
    for phase, t1, t2 in projection_phases(as_of, grant_start):
        if t1 > t2:
            continue
        own = _period_context(ctx, t1, t2, grant_type)
        try:
            for spec in specs:
                yield to_long(spec.run(own), grant_type, spec.sheet, spec.metric, phase)
        finally:
            own.release()


def grant_projection(ctx: Context, grant_type: str, grant_start, grant_end, as_of=None,
                     specs=DEFAULT_PROJECTION_METRICS) -> DataFrame:
    """Each metric for last month, this quarter and the grant so far, side by
    side, with the whole-grant value projected to the grant's end.  The metrics
    run one after another."""
    as_of = as_date(as_of) if as_of is not None else ctx.as_of
    rows = store.one_by_one(ctx.spark, _phase_rows(ctx, grant_type, grant_start, as_of, as_specs(specs)), LONG_SCHEMA)
    term = rows.withColumn("grant_start", F.lit(as_date(grant_start))).withColumn(
        "grant_end", F.lit(None if grant_end is None else as_date(grant_end)).cast("date"))
    return _side_by_side_phases(term, [], as_of.replace(day=1) - dt.timedelta(days=1))


CALENDAR_METRICS = tuple((q, q) for q in ("enrollment_counts", "race_gender_counts", "linkage_tally", "session_tally"))


def calendar_projections(ctx: Context, metrics=CALENDAR_METRICS) -> DataFrame:
    """:func:`grant_projection` of every grant in the calendar at once.

    ``metrics`` lists (metric, query, params).  Each row of the sources carries the terms
    of the grants that pay for it, so one plan a metric serves all grants.  Queries
    without such a form run once per grant and phase; the calendar is a worksheet of a
    few lines.  A grant without a start gives no rows.
    """
    from .periods import BY_TERM, MULTI_PERIOD, grant_terms
    specs = as_specs([("", *m) for m in metrics])
    (_, month, end), (_, quarter, _), _ = projection_phases(ctx.as_of, ctx.as_of)
    phase = lambda name, start: F.struct(F.lit(name).alias("phase"), F.lit(start).cast("date").alias("p1"), F.lit(end).alias("p2"))
    shared = [s for s in specs if s.query in BY_TERM and "grant_type" not in (s.params or {})]
    single = [s for s in specs if s not in shared]
    grants = ctx.grant_calendar.filter(F.col("grant_start").isNotNull()).collect() if single else []
    if not (shared or grants):
        raise ValueError("name at least one metric")

    def figures() -> Iterator[DataFrame]:
        own = replace(ctx, persist=True, _cache={})
        terms = grant_terms(own, F.array(phase("month", month), phase("quarter", quarter), phase("grant", None)))
        try:
            for s in shared:
                yield to_long(MULTI_PERIOD[s.query](own, terms, None, **dict(s.params or {})), None, "", s.metric, None)
        finally:
            own.release()
        for r in grants:
            for rows in _phase_rows(ctx, r.grant_type, r.grant_start, ctx.as_of, single):
                yield rows.withColumn("period", F.concat(F.lit(f"{r.calendar_id} "), "period"))

    rows = store.one_by_one(ctx.spark, figures(), LONG_SCHEMA).withColumn("calendar_id", F.substring_index("period", " ", 1).cast("bigint"))
    calendar = ctx.grant_calendar.select("calendar_id", "grant_type", "grant_start", "grant_end")
    return _side_by_side_phases(rows.withColumn("period", F.substring_index("period", " ", -1)).join(calendar, "calendar_id"),
                                ["calendar_id", "grant_type"], end)


# ---------------------------------------------------------------- report bundles

def funder_quarterly_specs(neighborhoods: Sequence[str] = ()) -> list[MetricSpec]:
    return as_specs([
        ("cvi", "unique participants", "grant_enrollment"),
        ("cvi", "participant ages", "grant_age_bands", {"band_set": "state"}),
        ("cvi", "demographics", "grant_demographics"),
        ("cvi", "detail-level services", "grant_linkages", {"group_by": "linkage_type"}),
        ("cvi", "internal, external linkages", "grant_linkages", {"group_by": "internal_external"}),
        ("cvi", "cpic incidents", "incident_type_tally", {"cpic_only": True}),
        ("cvi", "incidents by source", "incidents_by_source"),
        ("ppr", "unique participants", "grant_enrollment"),
        ("ppr", "demographics", "grant_demographics"),
        ("ppr", "participant ages", "grant_age_bands", {"band_set": "state"}),
        ("ppr", "outreach eligibility", "screening_answers", {"outreach_only": True}),
        ("ppr", "linkages", "grant_linkages", {"group_by": "linkage_type"}),
        ("ppr", "discharged case plans", "discharged_plan_completion"),
        ("ppr", "incidents", "incident_tally"),
        ("ppr", "incident responses", "incident_response"),
    ])


def funder_quarterly_report(ctx: Context, grant_type: str = funders.DEFAULT_GRANT, grant_start=None,
                            neighborhoods: Sequence[str] = (), output: Optional[str] = None) -> DataFrame:
    """A funder's quarterly report on its grant cohort, on two sheets."""
    specs = funder_quarterly_specs(neighborhoods)
    if grant_start is not None:
        specs = [MetricSpec(s.sheet, s.metric, s.query, dict(s.params or {}, grant_start=grant_start))
                 if s.query == "grant_age_bands" else s for s in specs]
    return periodic_report(ctx, specs, ctx.t1, ctx.t2, None, grant=grant_type, output=output)


REFERRAL_MEETING_SPECS = (
    ("monthly metrics", "highest cases by team", "highest_charges"),
    ("monthly metrics", "cm closures", "cm_closures"),
    ("monthly metrics", "neighborhoods", "address_demographics", {"group_by": "community"}),
    ("monthly metrics", "custody statuses", "custody_status_summary"),
    ("ongoing flags", "clients missing staff", "service_lacks_staff"),
    ("ongoing flags", "clients missing plan", "missing_plan"),
    ("ongoing flags", "missing outreach assessments", "outreach_missing_assessments"),
    ("ongoing flags", "no contact last month", "stale_contacts_30_days", {"successful_sessions": True}),
    ("ongoing flags", "cpic notifications", "incident_details"),
)


def referral_meeting_report(ctx: Context, output: Optional[str] = None) -> DataFrame:
    """Monthly referral-meeting pack: charges by team, closures, neighbourhoods
    and custody, plus ongoing data-quality flags."""
    return periodic_report(ctx, REFERRAL_MEETING_SPECS, ctx.t1, ctx.t2, None, output=output)


DIGEST_SPECS = (
    ("digest", "client programs", "enrollment_bundles"),
    ("digest", "service enrollment", "enrollment_counts", {"dimensions": ("service_type",)}),
    ("digest", "client flow", "enrollment_flow"),
    ("digest", "felony cases", "legal_case_metrics", {"scope": "live", "ranking": "none", "group_col": "case_type"}),
    ("digest", "violent cases", "legal_case_metrics", {"scope": "live", "ranking": "none", "group_col": "violent"}),
    ("digest", "cm sessions", "session_tally", {"session_type": "Case Management"}),
    ("digest", "cm session frequency", "session_frequency", {"session_type": "Case Management"}),
    ("digest", "outreach sessions", "session_tally", {"session_type": "Outreach"}),
    ("digest", "outreach session frequency", "session_frequency", {"session_type": "Outreach"}),
    ("digest", "client linkage statuses", "linkage_timing"),
    ("digest", "linkage totals", "linkage_tally"),
    ("digest", "isp tracker", "plan_assessment_tracker"),
    ("digest", "isp goal status", "plan_goal_tracker"),
    ("digest", "assm scores", "assm_domain_scores", {"cutoff": 2, "pick": "min"}),
    ("digest", "case outcomes", "legal_case_metrics", {"scope": "ended", "ranking": "none", "group_col": "case_outcome"}),
    ("digest", "new cases", "rearrest_counts"),
)


def data_digest(ctx: Context, output: Optional[str] = None) -> DataFrame:
    """Monthly digest of enrolment, case, session, linkage, plan and assessment
    metrics on the whole cohort."""
    return periodic_report(ctx, DIGEST_SPECS, ctx.t1, ctx.t2, None, output=output)


# ---------------------------------------------------------------- templates

#: The grant name of template lines that no grant limits.
EVERYONE = "All"


def _with_grant_types(ctx: Context, sheet: DataFrame) -> DataFrame:
    """``sheet`` with each grant_name, typed as a grant type or any alias, replaced by the grant type.
    Column ``grant_type`` has the same, but NULL for a name that the calendar does not know."""
    names = F.concat(F.array("grant_type"), F.coalesce("aliases", F.array().cast("array<string>")))
    known = ctx.grant_calendar.select("grant_type", F.explode(names).alias("alias")).groupBy(norm("alias").alias("alias")).agg(
        F.min("grant_type").alias("known"))
    typed = F.coalesce(norm("grant_name"), F.lit(""))
    return sheet.join(known, typed == F.col("alias"), "left").withColumn(
        "grant_type", F.when(typed.isin("", EVERYONE.lower()), EVERYONE).otherwise(F.col("known"))).withColumn(
        "grant_name", F.coalesce("grant_type", F.trim("grant_name"))).drop("alias", "known")


def _parameters() -> F.Column:
    """The parameters of a template line as a JSON object; numbers and truth values lose their quotes."""
    text = lambda p: F.regexp_replace(F.to_json(F.struct(p["value"].alias("v"))), r'^[{]"v":|[}]$', "")
    plain = lambda p: F.lower(F.trim(p["value"])).rlike(r"^(true|false|-?(0|[1-9][0-9]*)([.][0-9]+)?)$")
    pair = lambda p: F.concat(F.lit('"'), p["name"], F.lit('":'), F.when(plain(p), F.lower(F.trim(p["value"]))).otherwise(text(p)))
    return F.coalesce(F.concat(F.lit("{"), F.array_join(F.transform("parameters", pair), ","), F.lit("}")), F.lit("{}"))


def worksheet_template(ctx: Context) -> DataFrame:
    """The worksheet ``report_template`` in the form :func:`template_report`
    takes, with one row per line and tab, besides template_id and narrative_number."""
    tab = F.explode(F.array_distinct(F.transform(F.split("where_used", ","), lambda t: F.lower(F.trim(t)))))
    return _with_grant_types(ctx, ctx.report_template).select(
        "template_id", "grant_name", tab.alias("tab"), F.trim("metric").alias("metric"), F.trim("query").alias("query"),
        _parameters().alias("params"), "report_row", "narrative_number")


def _each_template(template: DataFrame, run: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """The results of all templates, a handful of workbooks, with their template_id."""
    ids = sorted(r[0] for r in template.select("template_id").distinct().collect())
    return reduce(DataFrame.unionByName, (run(template.where(F.col("template_id") == i), i).withColumn("template_id", F.lit(i)) for i in ids))


def worksheet_report(ctx: Context) -> DataFrame:
    """The template report of every template in the worksheet ``report_template``."""
    return _each_template(worksheet_template(ctx), lambda t, i: template_report(ctx, t.drop("template_id", "narrative_number")))


def worksheet_evidence(ctx: Context) -> DataFrame:
    """The narrative evidence for every question in the worksheet ``narrative_key``."""
    questions = _with_grant_types(ctx, ctx.narrative_key)

    def run(template: DataFrame, i: int) -> DataFrame:
        lines = template.where("narrative_number IS NOT NULL")
        asked = questions.where(F.col("template_id") == i).select("grant_name", "narrative_number", "narrative_question")
        report = template_report(ctx, lines.drop("template_id", "narrative_number"), include_tabs=["narrative"])
        return narrative_evidence(ctx, report.drop("report_rows", "first_row"), lines.select("grant_name", "metric", "narrative_number"), asked)

    return _each_template(worksheet_template(ctx), run)


def template_report(ctx: Context, template: DataFrame, aliases: Optional[DataFrame] = None,
                    include_grants: Optional[Sequence[str]] = None, include_tabs: Optional[Sequence[str]] = None
                    ) -> DataFrame:
    """Run a funder report laid out by a template table.

    ``template`` has columns grant_name, tab, metric, query, params (a JSON
    object as text) and report_row (a number, a list such as ``3, 5`` or a
    range such as ``20-22``).  ``aliases`` maps grant_name to the grant type
    (alias, grant_type); a name with no alias is the grant type itself, and
    ``All`` stands for every client.  A line whose query is unknown gives one
    row without a measure, so that the gap shows in the report.  Each
    template line runs its query on its grant's cohort for the context's
    window; the result rows keep their tab and every report row the line
    feeds, ordered by the first report row.

    The template is a handful of lines, so its rows are read to plan the
    metric runs; the metric results stay distributed.  The lines run one after
    another, those of one grant on one build of its cohort.
    """
    t = template
    if aliases is not None:
        t = t.join(aliases.withColumnRenamed("alias", "grant_name"), "grant_name", "left").withColumn(
            "grant_type", F.coalesce("grant_type", "grant_name"))
    else:
        t = t.withColumn("grant_type", F.col("grant_name"))
    if include_grants:
        t = t.filter(F.lower(F.trim("grant_name")).isin(*[g.strip().lower() for g in include_grants]))
    if include_tabs:
        t = t.filter(F.lower(F.trim("tab")).isin(*[x.strip().lower() for x in include_tabs]))
    rows = _expand_report_rows(t)
    tabs: dict = {}  # a metric that several tabs show runs once
    for ln in t.select("grant_name", "grant_type", "metric", "query", "params", "tab").distinct().collect():
        tabs.setdefault(tuple(ln)[:5], []).append(ln["tab"])
    grants: dict = {}
    for (grant_name, grant_type, *line), shown in tabs.items():
        grants.setdefault(grant_type, []).append((grant_name, *line, shown))
    period = window_label(ctx.t1, ctx.t2)

    def figures() -> Iterator[DataFrame]:
        for grant_type, lines in grants.items():
            own = _period_context(ctx, ctx.t1, ctx.t2, None if grant_type == EVERYONE else grant_type)
            try:
                for grant_name, metric, query, params, shown in lines:
                    if query in METRICS:
                        spec = MetricSpec(shown[0], metric, query, json.loads(params or "{}"))
                        part = to_long(spec.run(own), grant_type, shown[0], metric, period)
                    else:
                        part = ctx.spark.createDataFrame([(grant_type, shown[0], metric, period, None, None, None)], LONG_SCHEMA)
                    yield part.withColumn("sheet", F.explode(F.array(*map(F.lit, shown)))).withColumn("grant_name", F.lit(grant_name))
            finally:
                own.release()

    out = store.one_by_one(ctx.spark, figures(), LONG_SCHEMA + ", grant_name string")
    out = out.join(rows.withColumnRenamed("tab", "sheet"), ["grant_name", "sheet", "metric"], "left").drop("grant_name")
    return out.select(*LONG_COLUMNS, "report_rows", "first_row")


def _expand_report_rows(t: DataFrame) -> DataFrame:
    """Report rows of each template line: lists and ranges expanded."""
    item = F.explode(F.transform(F.split(F.coalesce(F.col("report_row"), F.lit("")), ","), lambda x: F.trim(x)))
    parts = t.select("grant_name", "tab", "metric", item.alias("r")).filter(F.col("r") != "")
    lo = F.split("r", "-").getItem(0).try_cast("int")
    hi = F.coalesce(F.try_element_at(F.split("r", "-"), F.lit(2)).try_cast("int"), lo)
    nums = parts.select("grant_name", "tab", "metric",
                        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array(lo))).alias("n"))
    return nums.groupBy("grant_name", "tab", "metric").agg(
        F.array_join(F.array_sort(F.collect_set("n")), ", ").alias("report_rows"), F.min("n").alias("first_row")).filter(F.col("first_row").isNotNull())


LINE_SCHEMA = "line_id long, grant_type string, line_number int, metric string, row_key string, measure string, value double"


def template_lines(ctx: Context) -> DataFrame:
    """The lines of the worksheet ``report_template``, numbered within each template and grant.

    ``problem`` says why a line cannot run: its grant or query is unknown, or its query
    reports on a grant and the line names none.
    """
    known = F.col("query").isin(*METRICS)
    takes_grant = F.col("query").isin(*(q for q, f in METRICS.items() if "grant_type" in inspect.signature(f).parameters))
    problem = (F.when(F.col("grant_type").isNull(), "unknown grant").when(~known, "unknown query")
               .when(takes_grant & (F.col("grant_type") == EVERYONE), "no grant"))
    place = Window.partitionBy("template_id", "grant_type").orderBy("line_id")
    return _with_grant_types(ctx, ctx.report_template).withColumn("query", F.trim("query")).select(
        "line_id", "grant_type", F.row_number().over(place).alias("line_number"), F.trim("metric").alias("metric"), "query",
        _parameters().alias("params"), problem.alias("problem"))


def template_resume(ctx: Context, output: str) -> DataFrame:
    """Finish the template report stored in ``output``: run the lines that it lacks, and append them.

    Every line that ran leaves a row without a measure, so one whose query gave no rows
    counts as done too.  All missing lines are written at once; a run that stops leaves none
    of them.  Lines that cannot run give no rows, and a warning names them.
    """
    lines = template_lines(ctx)
    for line in lines.filter("problem IS NOT NULL").orderBy("line_id").collect():
        log.warning("template line %s (%s) left out: %s", line.line_id, line.metric, line.problem)
    missing = lines.filter("problem IS NULL").drop("problem")
    if store.exists(ctx.spark, output):
        missing = missing.join(ctx.spark.read.schema(LINE_SCHEMA).parquet(output).select("line_id").distinct(), "line_id", "left_anti")
    runs: dict = {}  # lines that ask for the same figures share one run
    for line in missing.collect():
        runs.setdefault((line.grant_type, line.query, line.params), []).append(line)
    contexts: dict = {}

    def parts() -> Iterator[DataFrame]:
        for (grant, query, params), asking in runs.items():
            if grant not in contexts:
                contexts[grant] = _period_context(ctx, ctx.t1, ctx.t2, None if grant == EVERYONE else grant)
            figures = to_long(MetricSpec("", "", query, json.loads(params)).run(contexts[grant]), grant, "", "", "")
            labels = F.array(*(F.struct(F.lit(x.line_id).alias("line_id"), F.lit("all" if grant == EVERYONE else grant).alias("grant_type"),
                                        F.lit(x.line_number).alias("line_number"), F.lit(x.metric).alias("metric")) for x in asking))
            done = ctx.spark.range(1).select(*(F.lit(None).cast(t).alias(n) for n, t in [("row_key", "string"), ("measure", "string"), ("value", "double")]))
            yield figures.select("row_key", "measure", "value").unionByName(done).select(F.inline(labels), "*")

    if runs:
        try:
            store.one_by_one(ctx.spark, parts(), LINE_SCHEMA).write.mode("append").parquet(output)
        finally:
            for c in contexts.values():
                c.release()
    elif not store.exists(ctx.spark, output):
        return ctx.spark.createDataFrame([], LINE_SCHEMA)
    return ctx.spark.read.schema(LINE_SCHEMA).parquet(output).filter("measure IS NOT NULL")


def narrative_evidence(ctx: Context, report: DataFrame, template: DataFrame, narrative_key: DataFrame,
                       aliases: Optional[DataFrame] = None) -> DataFrame:
    """Attach each computed metric to every narrative question it supports.

    ``template`` lists per (grant_name, metric) the narrative question numbers
    it supports (``narrative_number``: a list or ranges); ``narrative_key``
    holds (grant_name, narrative_number, narrative_question).  ``aliases`` maps
    grant names to the grant types of the report, as in the template report.
    The result is one row per (question, report row) of the same grant, and one
    row without figures for a question whose metrics gave none.
    """
    item = F.explode(F.transform(F.split(F.coalesce(F.col("narrative_number"), F.lit("")), ","), lambda x: F.trim(x)))
    parts = template.select("grant_name", "metric", item.alias("r")).filter(F.col("r") != "")
    lo = F.split("r", "-").getItem(0).try_cast("int")
    hi = F.coalesce(F.try_element_at(F.split("r", "-"), F.lit(2)).try_cast("int"), lo)
    links = parts.select("grant_name", "metric", F.explode(
        F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array(lo))).alias("narrative_number")).distinct()
    asked = narrative_key.select("grant_name", F.col("narrative_number").cast("int"), "narrative_question").distinct()
    q = links.join(asked, ["grant_name", "narrative_number"])
    if aliases is None:
        q = q.withColumn("grant_type", F.col("grant_name"))
    else:
        q = q.join(aliases.withColumnRenamed("alias", "grant_name"), "grant_name", "left").withColumn(
            "grant_type", F.coalesce("grant_type", "grant_name"))
    same = (q["metric"] == report["metric"]) & norm(q["grant_type"]).eqNullSafe(norm(report["grant"]))
    found = q.join(report, same).drop(q["metric"]).select(*asked.columns, *LONG_COLUMNS)
    return asked.join(found, asked.columns, "left")


# ---------------------------------------------------------------- derived tables

DERIVED_TABLES = (
    "window_cohort", "core_program_cohort", "client_teams", "case_management_summary", "outreach_tracker",
    "funding_intervals", "stint_count", "enrollment_stints", "program_linked_cases",
)

_DERIVED_BUILDERS = {
    "window_cohort": cohorts.window_cohort,
    "core_program_cohort": cohorts.core_program_cohort,
    "client_teams": cohorts.client_teams,
    "case_management_summary": cohorts.case_management_summary,
    "outreach_tracker": cohorts.outreach_tracker,
    "funding_intervals": cohorts.funding_intervals,
    "stint_count": cohorts.stint_count,
    "enrollment_stints": cohorts.enrollment_stints,
    "program_linked_cases": cohorts.program_linked_cases,
}


def refresh_derived_tables(ctx: Context, output_root: str) -> DataFrame:
    """Rebuild the shared derived tables for the window and switch each to its
    new version only once it is completely written.  A rerun after a stop
    skips tables already built for this window from the same source files."""
    root = ctx.tables.root
    key = store.params_key(t1=ctx.t1, t2=ctx.t2, as_of=ctx.as_of, sources=store.files_key(ctx.spark, root) if root else uuid.uuid4())
    rows = []
    for name in DERIVED_TABLES:
        path, _ = store.write_versioned(ctx.spark, reported(name, _DERIVED_BUILDERS[name](ctx)), output_root, name, key)
        n = ctx.spark.read.parquet(path).count()
        rows.append((name, n))
    return ctx.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the row counts refresh_derived_tables reports for the
# default window, from the reference SQL of each derived table.

REFRESH_DERIVED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [
        ("window_cohort", cohorts.WINDOW_COHORT_SQL),
        ("core_program_cohort", cohorts.CORE_PROGRAM_COHORT_SQL),
        ("client_teams", cohorts.CLIENT_TEAMS_SQL),
        ("case_management_summary", cohorts.CASE_MANAGEMENT_SUMMARY_SQL),
        ("outreach_tracker", cohorts.OUTREACH_TRACKER_SQL),
        ("funding_intervals", cohorts.FUNDING_INTERVALS_SQL),
        ("stint_count", cohorts.STINT_COUNT_SQL),
        ("enrollment_stints", cohorts.ENROLLMENT_STINTS_SQL),
        ("program_linked_cases", cohorts.PROGRAM_LINKED_CASES_SQL),
    ])

GRANT_PERIODS_SQL = """
SELECT calendar_id, strftime(p, '%B %Y') AS period, greatest(CAST(p AS DATE), grant_start) AS period_start,
       least(last_day(p), grant_end) AS period_end
FROM (SELECT *, unnest(range(date_trunc('month', grant_start), grant_end + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS p
      FROM grant_calendar WHERE grant_start <= grant_end)
"""
