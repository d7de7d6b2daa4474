"""Properties that hold on any data: coverage, additivity, partitioning."""

import os

from caseflow.context import Context
from caseflow.plans import cohorts, enrollment, funders, legal
from caseflow.sources.tables import TABLE_NAMES, SourceTables


def _ctx(spark, data_dir, name="odd"):
    return Context.from_path(spark, os.path.join(data_dir, name))


def test_stints_cover_every_dated_program_once(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    dated = ctx.programs.filter("program_start IS NOT NULL").count()
    covered = cohorts.enrollment_stints(ctx).agg({"n_programs": "sum"}).collect()[0][0]
    assert covered == dated
    running = cohorts.enrollment_stints(ctx, "running").agg({"n_programs": "sum"}).collect()[0][0]
    assert running == dated


def test_new_plus_continuing_is_every_grant_client(spark, data_dir):
    ctx = _ctx(spark, data_dir, "sf0.01")
    total = [r for r in funders.grant_enrollment(ctx, "State VP").collect() if r.service_type == "TOTAL"][0]
    clients = cohorts.grant_cohort(ctx, "State VP").select("participant_id").distinct().count()
    assert total.new_clients + total.continuing_clients == clients


def test_group_sums_cover_the_overall_count(spark, data_dir):
    ctx = _ctx(spark, data_dir)
    overall = enrollment.enrollment_counts(ctx, ()).collect()[0].clients
    by_type = sum(r.clients for r in enrollment.enrollment_counts(ctx).collect())
    assert by_type >= overall


def _repartitioned(spark, root, n):
    base = SourceTables(spark, root)
    return SourceTables.from_frames(spark, {t: base.get(t).repartition(n) for t in TABLE_NAMES})


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    results = []
    for n in (1, 7):
        ctx = Context(spark, _repartitioned(spark, root, n))
        got = []
        for df in (enrollment.enrollment_flow(ctx), legal.highest_charges(ctx), cohorts.client_teams(ctx)):
            got.append(sorted((tuple(r) for r in df.collect()), key=repr))
        results.append(got)
    assert results[0] == results[1]
