"""Report periods, labels, long form and projections."""

import pytest

from caseflow.functions.columns import whole_months, whole_years
from caseflow.plans import reports
from helpers import d, make_ctx, person


def test_quarters_are_clipped_to_the_range():
    got = reports.report_periods("2025-01-01", "2025-08-31", "quarter")
    assert got == [("Q1 2025", d("2025-01-01"), d("2025-03-31")), ("Q2 2025", d("2025-04-01"), d("2025-06-30")),
                   ("Q3 2025", d("2025-07-01"), d("2025-08-31"))]


def test_mid_month_start_keeps_leading_partial_month():
    got = reports.report_periods("2025-01-15", "2025-03-10", "month")
    assert [(a, str(b), str(c)) for a, b, c in got] == [
        ("January 2025", "2025-01-15", "2025-01-31"), ("February 2025", "2025-02-01", "2025-02-28"),
        ("March 2025", "2025-03-01", "2025-03-10")]


def test_window_labels():
    assert reports.window_label(d("2025-01-01"), d("2025-12-31")) == "2025"
    assert reports.window_label(d("2025-07-01"), d("2025-09-30")) == "CYQ3 2025"
    assert reports.window_label(d("2025-03-01"), d("2025-03-31")) == "March 2025"
    assert reports.window_label(d("2025-03-02"), d("2025-03-31")) == "Timeframe"


def test_projection_phases():
    phases = reports.projection_phases("2025-07-15", "2025-01-01")
    assert phases == [("month", d("2025-06-01"), d("2025-06-30")), ("quarter", d("2025-04-01"), d("2025-06-30")),
                      ("grant", d("2025-01-01"), d("2025-06-30"))]
    # whole-grant count 90 over 364 grant days, 180 elapsed
    assert round(90 * (d("2025-12-31") - d("2025-01-01")).days / (d("2025-06-30") - d("2025-01-01")).days) == 182


def test_whole_months_truncate(spark):
    df = spark.createDataFrame([(d("2024-01-31"), d("2024-02-29")), (d("2024-01-31"), d("2024-03-31")),
                                (d("2007-07-02"), d("2025-07-01")), (d("2025-03-10"), d("2025-01-20"))],
                               "a date, b date")
    got = [(r.m, r.y) for r in df.select(whole_months("a", "b").alias("m"), whole_years("a", "b").alias("y")).collect()]
    assert got == [(0, 0), (2, 0), (215, 17), (-1, 0)]


def test_long_form(spark):
    df = spark.createDataFrame([("a", 1, 0.5, 7), (None, 2, None, 8)], "label string, clients bigint, pct double, "
                                                                      "participant_id bigint")
    got = sorted(tuple(r) for r in reports.to_long(df, None, "s", "m", "p").collect())
    assert got == sorted([
        (None, "s", "m", "p", "label=a|participant_id=7", "clients", 1.0),
        (None, "s", "m", "p", "label=a|participant_id=7", "pct", 0.5),
        (None, "s", "m", "p", "label=|participant_id=8", "clients", 2.0),
        (None, "s", "m", "p", "label=|participant_id=8", "pct", None)])


def test_unknown_metric_fails_before_running():
    with pytest.raises(KeyError):
        reports.as_specs([("s", "m", "no_such_query")])


def test_side_by_side(spark):
    rows = spark.createDataFrame(
        [("g", "s", "m", "January 2025", "k=1", "clients", 3.0), ("g", "s", "m", "March 2025", "k=1", "clients", 4.0)],
        reports.LONG_SCHEMA)
    got = reports.side_by_side(rows, ["January 2025", "February 2025", "March 2025"]).collect()
    assert [tuple(r) for r in got] == [("g", "s", "m", "k=1", "clients", 3.0, None, 4.0)]


def test_report_round_trip_keeps_types(spark, data_dir, tmp_path):
    import os
    from caseflow.context import Context
    ctx = Context.from_path(spark, os.path.join(data_dir, "sf0.001"))
    specs = [("2025", "incidents", "incident_tally", {})]
    out = str(tmp_path / "report")
    written = reports.periodic_report(ctx, specs, "2025-01-01", "2025-03-31", "month", output=out)
    assert written.schema.simpleString() == (
        "struct<grant:string,sheet:string,metric:string,period:string,row_key:string,measure:string,value:double>")
    assert written.count() == 9
    again = reports.report_resume(ctx, specs, "2025-01-01", "2025-03-31", out, "month")
    assert again.count() == 9


def test_resume_appends_only_missing_groups(spark, data_dir, tmp_path):
    import os
    from caseflow.context import Context
    ctx = Context.from_path(spark, os.path.join(data_dir, "sf0.01"))
    specs = [("s", "clients", "enrollment_counts", {}), ("s", "flow", "enrollment_flow", {})]
    full = reports.periodic_report(ctx, specs, "2025-01-01", "2025-03-31", "month", output=str(tmp_path / "full"))
    part = str(tmp_path / "part")
    reports.periodic_report(ctx, specs, "2025-01-01", "2025-02-28", "month", output=part)
    resumed = reports.report_resume(ctx, specs, "2025-01-01", "2025-03-31", part, "month")
    rows = sorted(tuple(r) for r in resumed.collect())
    assert rows == sorted(tuple(r) for r in full.collect())
    again = reports.report_resume(ctx, specs, "2025-01-01", "2025-03-31", part, "month")
    assert again.count() == len(rows)


def test_projection_scales_counts_not_ratios(spark, data_dir):
    import os
    from caseflow.context import Context
    ctx = Context.from_path(spark, os.path.join(data_dir, "sf0.01"))
    specs = [("p", "enrolment", "grant_enrollment", {}), ("p", "response", "incident_response", {})]
    got = reports.grant_projection(ctx, "State VP", "2025-01-01", "2025-12-31", "2025-07-15", specs).collect()
    # June ends 180 days into a 364-day grant
    for r in got:
        if r.measure.startswith("pct"):
            assert r.projection is None
        else:
            assert r.projection == round(r.grant_value * 364 / 180)
    assert any(r.metric == "enrolment" and r.grant_value > 0 for r in got)


def test_worksheets_drive_the_report(spark):
    # No such query is known: each line gives one row without a measure.
    line = dict(template_id=1, where_used="ppr , Narrative", metric="Hours", query="volunteer_hours", parameters=[])
    ctx = make_ctx(
        spark,
        grant_calendar=[dict(calendar_id=1, grant_type="State VP", aliases=["State - VP", "vp"])],
        report_template=[dict(line, line_id=1, grant_name=" VP", report_row="2-3, 11", narrative_number="2, 1"),
                         dict(line, line_id=2, grant_name=None, metric="Visits", report_row="see notes",
                              parameters=[("only", "True"), ("type", 'a "b"')], narrative_number="1")],
        narrative_key=[dict(narrative_id=n, template_id=1, grant_name=g, narrative_number=n, narrative_question=q)
                       for g, n, q in (("State - VP", 1, "Who?"), ("State VP", 3, "Why?"), ("all ", 1, "Where?"))])
    params = {r.metric: r.params for r in reports.worksheet_template(ctx).collect()}
    assert params == {"Hours": "{}", "Visits": '{"only":true,"type":"a \\"b\\""}'}
    rows = {(r.grant, r.sheet, r.metric, r.report_rows) for r in reports.worksheet_report(ctx).collect()}
    assert rows == {(*r[:1], tab, *r[1:]) for r in (("State VP", "Hours", "2, 3, 11"), ("All", "Visits", None)) for tab in ("ppr", "narrative")}
    found = {(r.narrative_question, r.metric) for r in reports.worksheet_evidence(ctx).collect()}
    assert found == {("Who?", "Hours"), ("Why?", None), ("Where?", "Visits")}


def test_metrics_of_a_report_run_one_after_another_with_small_broadcasts(spark, tmp_path, monkeypatch):
    ctx = make_ctx(spark, programs=[])
    stored, plans = f"{tmp_path}/report", []

    def pairs(c, rows=300_000):
        # About 5 MB of rows: more than a report broadcasts, less than Spark would by itself.
        left, right = (spark.range(rows).selectExpr("id AS k", f"id AS {n}") for n in ("a", "b"))
        found = left.join(right, "k").groupBy().count()
        found.collect()
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setitem(reports.METRICS, "pairs", pairs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    report = reports.periodic_report(ctx, [("s", "first", "pairs"), ("s", "second", "pairs")], "2025-01-01", "2025-01-31", output=stored)
    template = spark.createDataFrame([("All", "t", m, "pairs", "{}", "1") for m in ("first", "second")],
                                     "grant_name string, tab string, metric string, query string, params string, report_row string")
    from_template = reports.template_report(ctx, template)
    assert {(r.metric, r.value) for r in report.collect()} == {("first", 300_000.0), ("second", 300_000.0)}
    assert {(r.metric, r.value, r.report_rows) for r in from_template.collect()} == {("first", 300_000.0, "1"), ("second", 300_000.0, "1")}
    assert len(plans) == 4 and not any("BroadcastHashJoin" in p for p in plans)
    assert "Range" not in from_template._jdf.queryExecution().optimizedPlan().toString()  # figures are stored, not planned again
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_comparisons_and_projections_store_each_metric(spark, monkeypatch):
    term = dict(grant_type="State VP", grant_start=d("2025-01-01"), grant_end=d("2025-12-31"))
    ctx = make_ctx(spark, programs=[], grant_calendar=[dict(term, calendar_id=1)])
    monkeypatch.setitem(reports.METRICS, "numbers", lambda c: spark.range(7).groupBy().count())
    lines = [("first", "numbers"), ("second", "numbers")]
    compared = reports.cohort_comparison(ctx, ["window"], lines)
    one = reports.grant_projection(ctx, *term.values(), specs=[("s", *m) for m in lines])
    every = reports.calendar_projections(ctx, lines)
    for found, figure in ((compared, "value"), (one, "grant_value"), (every, "grant_value")):
        assert sorted((r.metric, r[figure]) for r in found.collect()) == [("first", 7.0), ("second", 7.0)]
        assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()  # figures are stored, not planned again
