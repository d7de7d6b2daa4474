"""Top outcomes, goal improvement, referral pathways, cohort comparison and late entries on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import d, make_ctx, person

from caseflow.plans import assessments, engagement, legal, periods, reports


def enrolled(spark, clients=(1, 2), service="Outreach", kind="CHD", **tables):
    return make_ctx(spark, **({
        "participants": [person(i, birth_date=d("2000-01-01")) for i in clients],
        "programs": [dict(program_id=i, participant_id=i, program_type=kind, program_start=d("2025-02-01")) for i in clients],
        "services": [dict(service_id=i, program_id=i, participant_id=i, service_type=service, service_start=d("2025-02-01"))
                     for i in clients]} | tables))


def test_each_client_counts_under_the_top_outcome(spark):
    def case(i, client, outcome, sentence=None, **kw):
        return dict(mycase_id=i, participant_id=client, case_outcome=outcome, sentence=sentence, stages=[],
                    case_outcome_date=d("2025-05-01"), **kw)

    def rank(kind, label, n):
        return dict(rank_kind=kind, label=label, ranking=n)

    ctx = enrolled(
        spark, legal_cases=[
            case(1, 1, "Dismissed", violent="No"), case(2, 1, " found guilty", "Probation", violent="Yes"),
            case(3, 1, "Found Guilty", "Fine"), case(5, 2, "Unheard of"), case(4, 2, "Also unheard of", violent="no "),
            case(6, 2, None)],
        outcome_ranks=[rank("outcome", "Found Guilty ", 8), rank("Outcome", "found guilty", 2), rank("outcome", "Dismissed", 4),
                       rank("sentence", "Probation", 5), rank("outcome", "Unheard of", None)])
    got = {tuple(r) for r in legal.client_top_outcomes(ctx).collect()}
    assert got == {(None, None, "found guilty", "probation", "missing", 1, 1, 0),
                   (None, None, "also unheard of", "missing", "missing", 1, 0, 1)}
    assert [tuple(r)[5:] for r in legal.client_top_outcomes(ctx, group_by=()).collect()] == [(2, 1, 1)]
    with pytest.raises(ValueError):
        legal.client_top_outcomes(ctx, group_by=("attorney",))


def test_improvement_counts_in_the_goal_domain(spark):
    def form(i, day, housing, food):
        scores = {"housing": housing, "food": food, "sum": housing + food}
        fields = [scores.get(n) for n in (*assessments.ASSM_DOMAINS, "sum")]
        return dict(assessment_id=i, participant_id=1, assessment_type="ASSM", assessment_date=d(day), assm=tuple(fields))

    def goal(i, domain, start="2025-03-01"):
        return dict(goal_id=i, participant_id=1, goal_domain=domain, isp_start=d(start))

    ctx = enrolled(spark, assessments=[form(1, "2025-03-01", 2, 3), form(2, "2025-06-01", 4, 3)],
                   service_plans=[goal(1, "Housing"), goal(2, "housing "), goal(3, "Food"), goal(4, "Legal", "2025-01-01")])
    got = {tuple(r) for r in assessments.plan_goal_improvement(ctx).collect()}
    assert got == {("housing", 1, 1), ("food", 1, 0), ("any domain", 1, 1)}
    assert [tuple(r) for r in assessments.plan_goal_improvement(enrolled(spark)).collect()] == [("any domain", 0, 0)]


def test_a_referral_form_comes_before_program_and_service(spark):
    form = dict(submission_id=1, first_name="ana", last_name="Test ", decision="Declined", decision_date=d("2025-02-01"))
    ctx = enrolled(spark, clients=(1,), kind="Community Navigation", referrals=[dict(form, birth_date=d("2000-01-01"))])
    pathway = lambda ctx: [r.referral_pathway for r in engagement.service_roster_pathway(ctx).collect()]
    assert pathway(ctx) == ["Jotform Referral"]
    assert pathway(enrolled(spark, clients=(1,), kind="Community Navigation", referrals=[form])) == ["SCaN Referral"]
    assert pathway(enrolled(spark, clients=(1,))) == [None]


def test_contacts_entered_late_change_the_figures(spark):
    def contact(i, entered, client=1, ok="Yes"):
        return dict(session_id=i, participant_id=client, service_type="outreach ", session_date=d("2025-03-30"),
                    successful_contact=ok, entered_at=entered and dt.datetime.fromisoformat(entered + "+00:00"))

    ctx = enrolled(spark, contact_sessions=[
        contact(1, "2025-04-10T23:59:59"), contact(1, "2025-04-10T23:59:59"), contact(2, "2025-04-11T00:00:00", ok="No"),
        contact(3, "2025-05-01T00:00:00", client=2), contact(4, "2026-01-16T00:00:00"), contact(5, None), contact(6, "2025-04-01T00:00:00", client=3)])
    months = reports.report_periods("2025-01-01", "2025-12-31")
    rows = periods.late_entry_restatement(ctx, months).collect()
    assert len(rows) == 12 * 6 * 4
    got = {tuple(r)[2:] for r in rows if r.period == "March 2025" and r.session_type == "outreach"}
    assert got == {("clients_attempted", 1, 2, 1), ("clients_successful", 1, 2, 1), ("sessions_attempted", 1, 3, 2),
                   ("sessions_successful", 1, 2, 1)}
    assert sum(r.current for r in rows) == 9


def test_cohorts_side_by_side(spark):
    ctx = enrolled(spark, kind="Other")
    metrics = [("clients", "enrollment_counts", {"dimensions": ()})]
    got = {(r.cohort, r.value) for r in reports.cohort_comparison(ctx, ("Window ", "window", "core", "grant:A2J"), metrics).collect()}
    assert got == {("window", 2.0), ("core", 0.0), ("grant:a2j", 0.0)}
    with pytest.raises(ValueError):
        reports.cohort_comparison(ctx, ("everyone",), metrics)
    with pytest.raises(KeyError):
        reports.cohort_comparison(ctx, metrics=[("clients", "no_such_query")])


def test_grant_terms_are_cut_into_periods(spark):
    ctx = make_ctx(spark, grant_calendar=[
        dict(calendar_id=1, grant_start=d("2025-02-15"), grant_end=d("2025-07-31")), dict(calendar_id=2, grant_start=d("2025-02-15")),
        dict(calendar_id=3, grant_start=d("2025-02-15"), grant_end=d("2025-02-14"))])
    for interval in ("month", "quarter", "year"):
        got = [tuple(r)[1:] for r in reports.grant_periods(ctx, interval).orderBy("period_start").collect()]
        assert got == reports.report_periods("2025-02-15", "2025-07-31", interval)


def test_a_projection_leaves_no_cached_tables(spark):
    spark.catalog.clearCache()
    ctx = enrolled(spark)
    reports.grant_projection(ctx, "State VP", "2025-01-01", "2025-12-31").collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
