"""Multi-period plans give, for every period, the rows of a one-window run."""

import os

import pytest

from caseflow.context import Context
from caseflow.plans import reports
from caseflow.plans.periods import BY_TERM, MULTI_PERIOD
from helpers import d, make_ctx, person

PARAMS = {
    "enrollment_counts": [{}, {"dimensions": ("service_type", "grant_type")}],
    "enrollment_flow": [{}],
    "session_tally": [{}, {"session_type": "Outreach"}],
    "incident_tally": [{}],
    "incident_type_tally": [{"cpic_only": True}],
    "legal_tally": [{}],
    "incidents_by_source": [{}],
    "fatal_incident_people": [{}],
    "mediation_outcomes": [{}, {"timeframe": False}],
    "incident_response": [{}, {"cpic_distinguish": False}],
    "race_gender_counts": [{}, {"new_clients": True}],
    "enrollment_bundles": [{}, {"level": "service"}],
    "program_exclusivity": [{}],
    "linkage_total": [{}, {"just_cm": True, "link_started": True}],
    "linkage_tally": [{}, {"group_by": "linkage_org", "timeframe": False, "link_started": True}],
    "grant_enrollment": [{}, {"grant_type": "County CVI"}],
    "grant_demographics": [{}],
    "legal_case_metrics": [{}, {"ranking": "none", "group_col": ("case_type", "violent")}, {"scope": "ended", "ranking": "none", "group_col": "case_outcome"},
                           {"scope": "started"}, {"scope": "live", "wide_col": "violent"}],
    "attorney_caseloads": [{}],
    "cm_closures": [{}],
    "grant_age_bands": [{}, {"band_set": "youth"}, {"band_set": "reentry", "grant_start": "2025-01-01"}],
    "grant_linkages": [{}, {"group_by": "internal_external", "cm_only": False}],
    "screening_answers": [{}, {"new_clients": True}, {"outreach_only": False}],
    "discharged_plan_completion": [{}],
}


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("grant", [None, "State VP"])
@pytest.mark.parametrize("query", sorted(MULTI_PERIOD))
def test_multi_period_equals_single_windows(spark, data_dir, query, grant):
    if grant and query.startswith(("incident", "legal_tally", "fatal", "mediation", "cm_closures")):
        pytest.skip("not a cohort metric")
    ctx = Context.from_path(spark, os.path.join(data_dir, "sf0.01"))
    periods = reports.report_periods("2025-02-10", "2025-07-31", "quarter")
    for params in PARAMS[query]:
        specs = [("s", "m", query, params)]
        multi = reports.report_rows(ctx, reports.as_specs(specs), periods, grant)
        single = None
        for label, t1, t2 in periods:
            pctx = ctx.with_window(t1, t2, grant=grant)
            part = reports.to_long(reports.METRICS[query](pctx, **params), grant, "s", "m", label)
            single = part if single is None else single.unionByName(part)
        assert _sorted(multi) == _sorted(single)


def test_all_grants_at_once_equal_single_projections(spark, data_dir):
    ctx = Context.from_path(spark, os.path.join(data_dir, "sf0.01"), as_of="2026-01-15")
    metrics = [(q, q) for q in BY_TERM] + [("started", "linkage_tally", {"link_started": True}), ("by hand", "grant_linkages")]
    got = {}
    for r in reports.calendar_projections(ctx, metrics).collect():
        got.setdefault(r.calendar_id, []).append(tuple(r)[2:])
    grants = ctx.grant_calendar.filter("calendar_id IN (9100001, 9100002, 9100004)").collect()
    assert len(grants) == 3
    for g in grants:
        alone = reports.grant_projection(ctx, g.grant_type, g.grant_start, g.grant_end, specs=[("", *m) for m in metrics])
        assert sorted(got[g.calendar_id], key=repr) == _sorted(alone)


def test_terms_without_dates(spark):
    grants = [(1, "A2J", "2025-01-01", None), (2, "A2J", None, "2025-12-31"), (3, "A2J", "2026-02-01", "2026-12-31")]
    ctx = make_ctx(spark, participants=[person(1, race="x", gender="y")],
                   programs=[{"program_id": 1, "participant_id": 1, "program_type": "CHD"}],
                   services=[{"service_id": 1, "program_id": 1, "participant_id": 1, "service_type": "Legal"}],
                   fundings=[{"grant_id": 1, "service_id": 1, "grant_type": "a2j "}],
                   grant_calendar=[{"calendar_id": i, "grant_type": g, "aliases": [], "grant_start": d(a), "grant_end": d(b)}
                                   for i, g, a, b in grants])
    got = {(r.calendar_id, r.month_value, r.grant_value, r.projection)
           for r in reports.calendar_projections(ctx, [("clients", "enrollment_counts")]).collect()}
    assert got == {(1, 1.0, 1.0, None), (3, 1.0, 0.0, None)}
    with pytest.raises(KeyError):
        reports.calendar_projections(ctx, [("clients", "no_such_query")])
