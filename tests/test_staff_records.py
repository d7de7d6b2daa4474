"""Rearrests, staff time and referrals with staff corrections, on hand-worked cases made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from caseflow.plans import funders, legal, referrals
from helpers import d, make_ctx, person


def program(i, who, start, end=None, kind="CHD"):
    return {"program_id": i, "participant_id": who, "program_type": kind, "program_start": d(start), "program_end": d(end)}


def case(i, who, start, charge, violent):
    return {"mycase_id": i, "participant_id": who, "case_start": d(start), "class_prior_to_trial_plea": charge, "violent": violent,
            "stages": []}


@pytest.fixture
def rearrested(spark):
    cases = [case(1, 1, "2025-02-01", "Felony 2", "Yes"), case(2, 1, "2025-03-01", "felony x ", "yes"), case(3, 1, "2025-04-01", None, None),
             case(4, 2, "2025-05-01", "Misdemeanor A", "No"), case(5, 2, "2025-05-01", "Felony 2", "No"),
             case(6, 2, "2024-12-01", "Felony 2", "No"), case(7, 3, "2025-05-01", "Felony 2", "No")]
    return make_ctx(spark, participants=[person(1), person(2)], legal_cases=cases,
                    programs=[program(1, 1, "2024-06-01"), program(2, 2, "2024-06-01")])


def cells(df):
    return {(r.row_label, r.column_label): (r.cases, r.clients) for r in df.collect()}


def test_crosstab_totals_and_picks(rearrested):
    every = cells(legal.rearrest_crosstab(rearrested))
    assert every == {
        ("felony 2", "yes"): (1, 1), ("felony x", "yes"): (1, 1), ("missing", "missing"): (1, 1), ("misdemeanor a", "no"): (1, 1),
        ("felony 2", "no"): (1, 1), ("felony 2", "TOTAL"): (2, 2), ("felony x", "TOTAL"): (1, 1), ("missing", "TOTAL"): (1, 1),
        ("misdemeanor a", "TOTAL"): (1, 1), ("TOTAL", "yes"): (2, 1), ("TOTAL", "no"): (2, 1), ("TOTAL", "missing"): (1, 1),
        ("TOTAL", "TOTAL"): (5, 2)}
    assert cells(legal.rearrest_crosstab(rearrested, in_window=False))["TOTAL", "TOTAL"] == (6, 2)
    picked = {pick: {k for k in cells(legal.rearrest_crosstab(rearrested, pick=pick)) if "TOTAL" not in k}
              for pick in ("earliest", "latest", "severe")}
    assert picked == {"earliest": {("felony 2", "yes"), ("felony 2", "no")}, "latest": {("missing", "missing"), ("felony 2", "no")},
                      "severe": {("felony x", "yes"), ("felony 2", "no")}}
    with pytest.raises(ValueError):
        legal.rearrest_crosstab(rearrested, rows="violent", columns="violent")


def test_crosstab_of_nothing_has_a_grand_total(spark):
    assert cells(legal.rearrest_crosstab(make_ctx(spark))) == {("TOTAL", "TOTAL"): (0, 0)}


def test_clients_count_while_they_are_observed(spark):
    start = {1: "2026-01-01", 2: "2025-12-01", 3: "2025-12-26", 4: "2025-12-06", 5: "2026-02-01"}
    ctx = make_ctx(spark, programs=[program(i, i, s, kind=" chd" if i % 2 else "CHD") for i, s in start.items()],
                   legal_cases=[case(1, 1, "2026-01-11", None, None), case(2, 2, "2025-12-31", None, None),
                                case(3, 3, "2025-12-26", None, None), case(4, 4, "2026-01-20", None, None)])
    got = {(r.group_label, r.days): (r.at_risk, r.rearrested, r.free_share) for r in legal.rearrest_free_share(ctx).collect()}
    assert got == {(g, k): v for g in ("ALL", "chd") for k, v in {10: (4, 1, 0.75), 30: (2, 1, 0.375)}.items()}


def test_grants_share_a_session(spark):
    lines = [{"grant_id": i, "service_id": 1, "grant_type": g, "grant_start": d(a), "grant_end": d(b)} for i, (g, a, b) in enumerate([
        ("State VP", "2025-01-01", "2025-03-31"), ("state vp ", None, None), ("A2J", "2025-03-01", None)])]
    sessions = [{"session_id": i, "participant_id": who, "service_type": "Outreach ", "session_date": d(day), "total_minutes": m}
                for i, who, day, m in [(1, 1, "2025-03-05", 60), (1, 1, "2025-03-05", 60), (2, 1, "2025-03-05", 30),
                                       (3, 1, "2025-02-01", 60), (4, 9, "2025-02-01", 15), (5, 1, "2024-02-01", 60), (6, 1, "2025-02-01", None)]]
    ctx = make_ctx(spark, programs=[program(1, 1, "2025-01-01")], fundings=lines, contact_sessions=sessions,
                   services=[{"service_id": 1, "program_id": 1, "participant_id": 1, "service_type": "outreach"}])
    got = {tuple(r) for r in funders.grant_staff_time(ctx).collect()}
    assert got == {("state vp", "outreach", 1.75, 3, 1), ("a2j", "outreach", 0.75, 2, 1), ("no_grant", "outreach", 0.25, 1, 1)}


def test_staff_matches_and_corrections_take_precedence(spark):
    born = d("1990-01-01")
    people = [person(i, first_name=n, last_name="Test", birth_date=born) for i, n in enumerate(["Ana", "Ben", "Cem", "Dee", "Eve"], 1)]
    forms = [{"submission_id": i, "submitted_at": dt.datetime(2025, 5, 1), "client_name": n, "first_name": n, "last_name": "test",
              "birth_date": born, "decision": "Accepted", "decision_date": d("2025-05-01")}
             for i, n in [(11, "ANA"), (12, "Ben"), (13, "Nobody"), (14, "Cem"), (15, "Eve")]]
    ctx = make_ctx(spark, participants=people, referrals=forms, programs=[
        program(1, 1, "2025-05-02"), program(2, 2, "2020-01-01", "2021-01-01"), program(3, 3, "2025-06-01"),
        program(4, 4, "2020-01-01"), program(5, 5, "2026-03-01")])
    matches = spark.createDataFrame([(12, None), (13, 3), (99, 4)], "submission_id long, participant_id long")
    corrections = spark.createDataFrame([(3, "Diversion"), (4, "not reenrolled "), (None, "CHD")], "participant_id long, program_entered string")
    got = {(r.submission_id, r.participant_id): (r.decision, r.client_source, r.program_entered, r.first_enrolled)
           for r in referrals.referral_reconciliation(ctx, matches, corrections).collect()}
    assert got == {
        (11, 1): ("Accepted", "automatic", None, "New Client"),
        (12, None): ("Accepted", "none", None, "Never Enrolled"),
        (13, 3): ("Accepted", "manual", "Diversion", "New Client"),
        (14, 3): ("Accepted", "automatic", "Diversion", "New Client"),
        (None, 4): ("Internal Referral", "correction", "not reenrolled ", "Never Reenrolled")}
