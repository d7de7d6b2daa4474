"""Options of the linkage and court-case metrics on hand-worked cases."""

from __future__ import annotations

import pytest
from helpers import d, make_ctx, person

from caseflow.plans import funders, incidents, legal, linkages, sessions


def enrolled(spark, clients=(1, 2), ends={}, **tables):
    """Case-management clients since February 2025, born in 2000."""
    return make_ctx(spark, **({
        "participants": [person(i, birth_date=d("2000-01-01")) for i in clients],
        "programs": [dict(program_id=i, participant_id=i, program_type="CHD", program_start=d("2025-02-01"),
                          program_end=d(ends.get(i))) for i in clients],
        "services": [dict(service_id=i, program_id=i, participant_id=i, service_type="Case Management",
                          service_start=d("2025-02-01")) for i in clients]} | tables))


def link(i, client, kind, linked, started=None, ended=None, **kw):
    return dict(linkage_id=i, participant_id=client, linkage_type=kind, client_initiated="Agency Staff",
                linked_date=d(linked), start_date=d(started), end_date=d(ended), **kw)


def test_school_and_work_linkages(spark):
    def intake(client, school, work):
        return dict(assessment_id=client, participant_id=client, assessment_type="Intake", assessment_date=d("2025-01-20"),
                    intake=(None, school, None, work))

    ctx = enrolled(
        spark, clients=(1, 2, 3, 4), assessments=[intake(1, "Yes", "No"), intake(2, "no", None)],
        linkages=[link(1, 1, "Education - GED", "2025-03-01", "2025-03-05"),          # began enrolled
                  link(2, 1, "employment ", "2025-10-01", "2025-10-02", "2025-11-01"),  # late, and over by the end
                  link(3, 2, "Workforce Development", "2025-03-01", "2025-03-05"),
                  link(3, 2, "Workforce Development", "2025-03-01", "2025-03-05"),    # the same row twice
                  link(4, 3, "Employment", "2025-03-01"),                              # never started
                  link(5, 4, "Education - GED", "2025-01-31", "2025-03-01")])          # made before the program

    def counts(**options):
        row, = linkages.edu_employ_linkage_status(ctx, **options).collect()
        return tuple(row)[:3], tuple(row)[3:]

    group = ("18 and over", "continuing", "not in custody")
    #                                                clients, full term | school: began, linked, newly | work | either
    assert counts() == (group, (4, 4, 1, 1, 0, 0, 2, 2, 1, 2, 1))
    assert counts(first_n_months=6) == (group, (4, 4, 1, 1, 0, 0, 1, 1, 1, 2, 1))
    assert counts(ongoing=True) == (group, (4, 4, 1, 1, 0, 0, 1, 1, 1, 2, 1))
    assert counts(include_workforce=False) == (group, (4, 4, 1, 1, 0, 0, 1, 1, 1, 1, 0))
    assert counts(first_n_months=12) == (("18 and over", "new", "not in custody"), (4, 0, 1, 1, 0, 0, 2, 2, 1, 2, 1))


def test_share_of_clients_linked_in_their_first_months(spark):
    ctx = enrolled(spark, linkages=[link(1, 1, "Housing", "2025-04-03"), link(2, 2, "Housing", "2025-04-04")])
    share = lambda n: [r.linked_clients for r in linkages.linkage_share(ctx, first_n_months=n).collect()]
    assert (share(None), share(2), share(3)) == ([2], [1], [2])


def test_goals_met_by_linkages(spark):
    goal = lambda i, client, domain, ids=(): dict(goal_id=i, participant_id=client, goal_domain=domain, isp_start=d("2025-03-01"),
                                                  linkage_ids=list(ids), review_dates=[])
    ctx = enrolled(
        spark, clients=(1, 2), ends={2: "2025-06-30"},
        service_plans=[goal(1, 1, "Employment"), goal(2, 1, "Housing", [4]), goal(3, 2, "Housing"), goal(4, 2, "Food")],
        linkages=[link(1, 1, "Education - GED", "2025-03-01", "2025-03-02"),
                  link(2, 2, "Housing", "2025-03-01", "2025-03-02", "2025-06-27"),
                  link(4, 1, "Other", "2024-12-30")])

    def goals(**options):
        return {r.domain: (r.goals, r.with_linkage, r.with_started, r.with_active)
                for r in linkages.plan_goal_linkages(ctx, **options).collect()}

    assert goals() == {"employment": (1, 0, 0, 0), "housing": (2, 2, 1, 0), "food": (1, 0, 0, 0), "ANY DOMAIN": (4, 2, 1, 0)}
    assert goals(school_for_work=True)["employment"] == (1, 1, 1, 1)
    assert goals(timeframe=True)["housing"] == (2, 1, 1, 0)
    assert goals(discharged_only=True) == {"housing": (1, 1, 1, 1), "food": (1, 0, 0, 0), "ANY DOMAIN": (2, 1, 1, 1)}


def case(i, client, start, outcome=None, sentence=None, probation=None, charge="Felony 2", done="2025-11-01", **kw):
    return dict(mycase_id=i, participant_id=client, mycase_name="x", case_start=d(start), case_outcome=outcome, sentence=sentence,
                probation_type=probation, class_prior_to_trial_plea=charge, case_outcome_date=d(outcome and done), stages=[], **kw)


def test_cases_by_several_labels(spark):
    ctx = enrolled(spark, legal_cases=[case(1, 1, "2025-03-01", violent="Yes", case_type="Gun"), case(2, 1, "2025-03-01", violent="yes ", case_type="gun"),
                                       case(3, 2, "2025-03-01", case_type="Gun")])
    got = {tuple(r) for r in legal.legal_case_metrics(ctx, group_col=("case_type", "violent")).collect()}
    assert got == {("gun", "yes", 2, 1), ("gun", "missing", 1, 1)}
    assert [tuple(r) for r in legal.legal_case_metrics(ctx, group_col=()).collect()] == [(3, 2)]


def test_stint_outcomes(spark):
    rank = lambda kind, label, n: dict(rank_kind=kind, label=label, ranking=n)
    ctx = enrolled(
        spark, legal_cases=[
            case(1, 1, "2025-02-01", "Dismissed", charge="Felony X"),
            case(2, 1, "2025-03-04", "Plea Deal", "Probation", "Intensive"), case(3, 1, "2025-03-05", "Plea Deal", "IDOC"),
            case(4, 2, "2025-02-01"), case(5, 2, "2024-01-01", "Dismissed")],
        outcome_ranks=[rank("outcome", "plea deal ", 6), rank("outcome", "Dismissed", 3), rank("sentence", "Probation", 5)])
    rows = {r.mycase_id: r for r in legal.stint_case_outcomes(ctx, scope="concluded_ever", ranking=None).collect()}
    assert {i: (r.result, r.outcome_result, r.rearrest_band) for i, r in rows.items()} == {
        1: ("Dismissed", "Dismissed", None), 2: ("Intensive", "Plea Deal - Intensive", "31 days"),
        3: ("IDOC", "Plea Deal - IDOC", "93 days")}
    picks = lambda **kw: {r.mycase_id for r in legal.stint_case_outcomes(ctx, **kw).collect()}
    assert picks() == {1, 4} and picks(ranking="outcome") == {2, 4} and picks(rearrest="rearrest") == {3}
    count = lambda **kw: {tuple(r) for r in legal.stint_outcome_counts(ctx, **kw).collect()}
    assert count() == {("convicted", "intensive", 1, 1)}
    assert count(ranking=None, group_by=("outcome_group",)) == {("dismissed", 1, 1), ("convicted", 2, 1)}
    assert count(scope="timeframe", ranking=None, group_by=()) == {(4, 2)}
    for wrong in ({"group_by": ("attorney",)}, {"ranking": "best"}, {"rearrest": "some"}):
        with pytest.raises(ValueError):
            legal.stint_outcome_counts(ctx, **wrong)


def test_session_minutes(spark):
    import datetime as dt
    contact = lambda i, client, minutes, day="2025-03-01": dict(
        session_id=i, participant_id=client, service_type="case management ", record_kind="contact", session_date=d(day),
        total_minutes=minutes, successful_contact="Yes", entered_at=dt.datetime(2025, 4, 1))
    ctx = enrolled(spark, clients=(1, 2, 3), contact_sessions=[contact(1, 1, 30), contact(1, 1, 30), contact(2, 1, 15), contact(3, 2, None),
                                                               contact(4, 2, 60, "2024-12-31"), contact(5, 9, 60)])
    assert tuple(sessions.session_minutes_per_client(ctx).collect()[0]) == (45, 3, 2, 15.0, 22.5)


def test_canvassing_hours(spark):
    outing = lambda i, hours, staff, kind="Canvassing": dict(report_id=i, report_kind=kind, report_date=d("2025-03-01"), hours=hours,
                                                             staff_present=staff)
    ctx = make_ctx(spark, community_reports=[outing(1, 2.0, "Ann Lee, Bo Park"), outing(2, 1.5, None), outing(3, None, "Ann Lee"),
                                             outing(4, 9.0, "Ann Lee", "mediation")])
    assert tuple(incidents.canvassing_hours(ctx).collect()[0]) == (3, 3.5, 4.0)


def test_grant_clients_by_other_funding_activity_and_topics(spark):
    import datetime as dt
    fund = lambda i, client, kind, start: dict(grant_id=i, service_id=client, grant_type=kind, grant_start=d(start))
    contact = lambda i, client, topics, ok="Yes": dict(
        session_id=i, participant_id=client, service_type="Case Management", record_kind="contact", session_date=d("2025-03-01"),
        focus_contact=topics, successful_contact=ok, entered_at=dt.datetime(2025, 4, 1))
    ctx = enrolled(
        spark, clients=(1, 2, 3),
        fundings=[fund(1, 1, "State VP", "2025-02-01"), fund(2, 1, "City ", "2025-02-01"), fund(3, 2, "state vp", "2024-02-01"),
                  fund(4, 3, "City", "2025-02-01")],
        service_plans=[dict(goal_id=1, participant_id=2, latest_update=d("2025-05-01"), linkage_ids=[], review_dates=[])],
        contact_sessions=[contact(1, 1, "Housing, housing"), contact(2, 2, "Legal", ok="No"), contact(3, 3, "Food")])
    got = {tuple(r) for r in funders.grant_linkages_detailed(ctx, "State VP").collect()}
    # section, label, new clients, continuing clients
    assert got == {("other funding", "city", 1, 0), ("activity", "plan updated", 0, 1), ("activity", "assessed", 0, 0),
                   ("activity", "successful session", 1, 0), ("activity", "any activity", 1, 1), ("session topics", "housing", 1, 0)}
