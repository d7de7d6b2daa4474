"""Legal engagement, closure outcomes and the service audit on hand-worked cases."""

from __future__ import annotations

import pytest
from helpers import d, make_ctx, person

from caseflow.context import Context
from caseflow.plans import engagement

# Court stages that are open in the window unless an end is given, by client.
STAGES = {1: [("Trial", None), ("Pretrial", None)], 2: [("Probation", None)], 3: [("Case Closed - Served", None)],
          5: [("Trial", "2024-08-01")], 8: [("Trial", None), ("Pretrial", None)], 9: [("Trial", None), ("Pretrial", None)]}
SIX_DAYS = [f"2025-03-0{i}" for i in range(1, 7)]
# Days with legal notes; a repeated day counts once.
NOTES = {1: SIX_DAYS, 2: ["2025-03-01", "2025-03-01"], 3: ["2025-03-01"], 5: ["2024-07-01"], 7: ["2025-01-15"], 8: SIX_DAYS, 9: SIX_DAYS}
CLOSED = {8: "2025-11-30", 9: "2025-11-30"}


@pytest.fixture(scope="module")
def ctx(spark):
    clients = range(1, 10)
    start = {i: d("2024-06-01" if i == 5 else "2025-02-01") for i in clients}
    services = [dict(service_id=i, program_id=i, participant_id=i, service_type=" Legal", service_start=start[i],
                     close_reason="Non-Responsive" if i == 6 else None) for i in clients]
    services.append(dict(service_id=90, program_id=9, participant_id=9, service_type="Therapy", service_start=start[9]))
    return make_ctx(
        spark, participants=[person(i, gender="Female") for i in clients], services=services,
        programs=[dict(program_id=i, participant_id=i, program_type="CHD", program_start=start[i], program_end=d(CLOSED.get(i)))
                  for i in clients],
        contact_sessions=[dict(participant_id=i, service_type="Legal", record_kind="Note", session_date=d(day))
                          for i, days in NOTES.items() for day in days]
        + [dict(participant_id=4, service_type="Legal", record_kind="Session", session_date=d("2025-03-01"))],
        legal_cases=[dict(mycase_id=i, participant_id=i, stages=[
            dict(stage=name, stage_start=d("2024-06-10"), stage_end=d(end)) for name, end in stages]) for i, stages in STAGES.items()])


def test_legal_status_follows_entries_and_open_stages(ctx):
    got = {r.service_id: (r.entries, r.entries_in_window, r.stage_score, r.status) for r in engagement.legal_engagement(ctx).collect()}
    assert got == {
        1: (6, 6, 2.0, "Enrolled"),
        2: (1, 1, 0.25, "Aftercare"),
        3: (1, 1, 0.0, "Only Closed Cases"),
        4: (0, 0, -2.0, "Declined"),
        5: (1, 0, -1.0, "Inactive"),
        6: (0, 0, -2.0, "Non-Responsive"),
        7: (0, 0, -2.0, "Declined"),
        8: (6, 6, 2.0, "Enrolled"),
        9: (6, 6, 2.0, "Enrolled"),
    }


def test_closure_outcome_weighs_all_services_of_a_program(ctx):
    got = {tuple(r) for r in engagement.program_closure_outcomes(ctx).collect()}
    assert got == {(8, 8, 7, 7, 7.0, "Fully Successfully Completed", "Fully Successfully Completed"),
                   (9, 9, 1, 7, 4.0, "Partially Completed", "Partially Completed")}


def test_audit_lists_received_services_only(ctx):
    got = {(r.service_id, r.final_status, r.closure_outcome, r.gender) for r in engagement.service_audit(ctx).collect()}
    assert got == {(1, "Enrolled", None, "Female"), (2, "Aftercare", None, "Female"),
                   (8, "Enrolled", "Fully Successfully Completed", "Female"), (9, "Enrolled", "Partially Completed", "Female")}


def test_contacts_are_read_once(spark, data_dir):
    table = engagement.engagement_with_intake(Context.from_path(spark, f"{data_dir}/sf0.001"))
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).output().toString() for i in range(leaves.size())]
    assert sum("session_date" in columns for columns in read) == 1
