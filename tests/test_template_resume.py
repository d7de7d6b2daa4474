"""A template report that goes on after a stop, on lines and clients made up for the tests."""

from __future__ import annotations

import pytest

from caseflow.plans import reports
from helpers import d, make_ctx, person

LINES = [
    (1, " vp", "enrollment_counts", []), (2, "State VP", "grant_enrollment", []), (3, None, "enrollment_counts", []),
    (4, "all", "legal_tally", []), (5, "ALL ", "enrollment_bundles", [("level", "service")]), (6, "Nobody", "enrollment_counts", []),
    (7, "VP", "no_such_query", []), (8, "", "grant_enrollment", []), (9, "VP", "cm_closures", []), (10, None, "enrollment_counts", []),
]


@pytest.fixture
def ctx(spark):
    enrolled = [{"program_id": i, "participant_id": i, "program_type": "CHD", "program_start": d("2025-02-01")} for i in (1, 2, 3)]
    return make_ctx(
        spark, participants=[person(i) for i in (1, 2, 3)], programs=enrolled,
        services=[{"service_id": i, "program_id": i, "participant_id": i, "service_type": "Legal"} for i in (1, 2)],
        fundings=[{"grant_id": 1, "service_id": 1, "grant_type": "state vp"}],
        grant_calendar=[{"calendar_id": 1, "grant_type": "State VP", "aliases": ["VP "]}],
        report_template=[{"line_id": i, "template_id": 1, "grant_name": g, "where_used": "CVI", "metric": f"m{i}", "query": q,
                          "parameters": [{"name": n, "value": v} for n, v in p]} for i, g, q, p in LINES])


def test_lines_run_once_and_deleted_ones_come_back(spark, ctx, tmp_path, caplog):
    out = f"{tmp_path}/report"
    first = sorted(map(tuple, reports.template_resume(ctx, out).collect()), key=repr)
    chd = "program_type=CHD|service_type=|grant_type=".replace("CHD", "chd")
    assert {r[:6]: r[6] for r in first if r[3] in ("m1", "m3", "m5", "m10")} == {
        (1, "State VP", 1, "m1", chd, "clients"): 1.0, (3, "all", 1, "m3", chd, "clients"): 3.0,
        (5, "all", 3, "m5", "bundle=legal", "clients"): 2.0, (10, "all", 5, "m10", chd, "clients"): 3.0}
    assert {r[3] for r in first} == {"m1", "m2", "m3", "m4", "m5", "m10"}
    assert [(r.args[0], r.args[2]) for r in caplog.records if r.name == reports.__name__] == [
        (6, "unknown grant"), (7, "unknown query"), (8, "no grant")]

    files = set(spark.read.parquet(out).inputFiles())
    assert sorted(map(tuple, reports.template_resume(ctx, out).collect()), key=repr) == first
    assert set(spark.read.parquet(out).inputFiles()) == files  # also line 9, whose query gives no rows, is done

    stopped = f"{tmp_path}/stopped"
    spark.read.parquet(out).filter("line_id NOT IN (2, 9, 10)").write.parquet(stopped)
    assert sorted(map(tuple, reports.template_resume(ctx, stopped).collect()), key=repr) == first
