"""Reports on parts of the cohort, and results that depend on labels and grants."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import d, make_ctx, person

from caseflow.plans import cohorts, enrollment, funders, reports, sessions
from caseflow.sources import store


def enrolled(spark, **kw):
    """Client 1 in CHD, 2 in RJCC with a diverted case, 3 in a program outside both; 1 and 3 paid by State VP."""
    kinds = {1: "CHD ", 2: "RJCC", 3: "Other"}
    tables = {
        "participants": [person(i) for i in kinds],
        "programs": [dict(program_id=i, participant_id=i, program_type=k, program_start=d("2025-02-01")) for i, k in kinds.items()],
        "services": [dict(service_id=i, program_id=i, participant_id=i, service_type="Legal", service_start=d("2025-02-01")) for i in kinds],
        "fundings": [dict(grant_id=i, service_id=i, grant_type="State VP", grant_start=d("2025-02-01")) for i in (1, 3)],
        "legal_cases": [dict(mycase_id=9, participant_id=2, case_outcome="Diverted", stages=[])],
    }
    return make_ctx(spark, **(tables | kw))


def test_metrics_follow_the_chosen_cohort(spark):
    ctx = enrolled(spark)
    clients = lambda: sorted(r.participant_id for r in cohorts.cohort_clients(ctx).collect())
    assert clients() == [1, 2, 3]
    ctx.population = "core_program"
    assert clients() == [1]
    assert [tuple(r) for r in enrollment.enrollment_counts(ctx, ()).collect()] == [(None, None, None, 1)]
    ctx.population = "diversion"
    assert clients() == [2]
    ctx.grant = "State VP"
    assert clients() == []
    ctx.population = None
    assert clients() == [1, 3]
    assert [r.participant_id for r in cohorts.core_program_cohort(ctx).collect()] == [1]
    ctx.population = "nobody"
    with pytest.raises(ValueError):
        clients()


def test_one_row_for_an_empty_cohort(spark):
    ctx = make_ctx(spark)
    assert [r.clients for r in enrollment.enrollment_counts(ctx, ()).collect()] == [0]
    assert enrollment.enrollment_counts(ctx, ("program_type",)).count() == 0


def test_unlabelled_linkages_are_not_external(spark):
    link = dict(participant_id=1, linkage_type="Housing", client_initiated="Agency Staff", linked_date=d("2025-03-01"))
    ctx = enrolled(spark, linkages=[dict(link, linkage_id=1)])
    assert [r.clients_referred for r in funders.partner_linkages(ctx, "State VP").collect()] == [0]
    ctx = enrolled(spark, linkages=[dict(link, linkage_id=1, internal_external="External ")])
    assert [r.clients_referred for r in funders.partner_linkages(ctx, "State VP").collect()] == [1]


def test_report_shows_the_columns_of_the_query(spark):
    for start, periods in (("2025-01-01", 12), ("2025-12-01", 1)):
        rows = reports.periodic_report(enrolled(spark), [("s", "core", "core_program_cohort")], start, "2025-12-31").collect()
        assert {r.measure for r in rows} == {"rows"} and len({r.period for r in rows}) == min(periods, 11)
        assert all(r.row_key.startswith("participant_id=1|program_id=1|program_type=CHD |service_id=1") for r in rows)


def test_narratives_get_the_figures_of_their_own_grant(spark):
    ctx = make_ctx(spark)
    report = spark.createDataFrame([(g, "tab", "clients", "2025", "", "clients", v) for g, v in (("A", 1.0), ("State B", 2.0))], reports.LONG_SCHEMA)
    template = spark.createDataFrame([("A", "clients", "1"), ("B", "clients", "1")], "grant_name string, metric string, narrative_number string")
    key = spark.createDataFrame([("A", 1, "a?"), ("B", 1, "b?")], "grant_name string, narrative_number int, narrative_question string")
    aliases = spark.createDataFrame([("B", "State B")], "alias string, grant_type string")
    got = reports.narrative_evidence(ctx, report, template, key, aliases).collect()
    assert sorted((r.narrative_question, r.value) for r in got) == [("a?", 1.0), ("b?", 2.0)]


def test_versions_switch_only_when_complete(spark, tmp_path):
    root, frame = str(tmp_path), lambda n: spark.range(n)
    first, written = store.write_versioned(spark, frame(3), root, "t", "k1")
    assert written and store.read_versioned(spark, root, "t").count() == 3
    assert store.write_versioned(spark, frame(9), root, "t", "k1") == (first, False)
    broken = spark.range(5).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        store.write_versioned(spark, broken, root, "t", "k2")
    assert store.read_versioned(spark, root, "t").count() == 3
    assert store.write_versioned(spark, frame(5), root, "t", "k2")[1]
    assert store.read_versioned(spark, root, "t").count() == 5


def test_refresh_follows_changed_sources(spark, tmp_path):
    from caseflow.context import Context
    from caseflow.sources.tables import SCHEMAS, schema_of
    ctx = enrolled(spark)
    for name in SCHEMAS:
        ctx.tables.get(name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    refresh = lambda: {r.table_name: r.row_count for r in reports.refresh_derived_tables(
        Context.from_path(spark, f"{tmp_path}/in"), f"{tmp_path}/out").collect()}
    assert refresh()["window_cohort"] == 3 == refresh()["window_cohort"]
    extra = spark.createDataFrame([(7, 1, "CHD", dt.date(2025, 5, 1))], "program_id long, participant_id long, program_type string, program_start date")
    extra = extra.selectExpr(*(f.name if f.name in extra.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema_of("programs")))
    extra.write.mode("append").parquet(f"{tmp_path}/in/programs.parquet")
    assert refresh()["window_cohort"] == 4


def test_attendance_is_counted_before_it_meets_the_clients(spark):
    plan = sessions.curriculum_completion(make_ctx(spark))._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("LeftSemi")]
    assert "count(distinct" not in above and "count(session_id" not in above
