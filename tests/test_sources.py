"""Reading and cleaning source exports."""

import datetime as dt
import os

from helpers import make_ctx, rows

import caseflow.jobs as jobs
from caseflow.sources import clean, store
from caseflow.sources.tables import read_export, schema_of


def test_csv_export_round_trip_drops_rows_without_names(spark, tmp_path):
    # made-up referral form rows for the test
    records = [
        {"submission_id": 1, "submitted_at": dt.datetime(2025, 3, 1, 9, 30), "client_name": "Ana Test",
         "first_name": "Ana", "last_name": "Test", "birth_date": dt.date(2001, 2, 3), "decision": "Accepted",
         "decision_reason": "line one, with a comma\nline two"},
        {"submission_id": 2, "submitted_at": dt.datetime(2025, 3, 2, 10, 0), "client_name": None,
         "first_name": None, "last_name": None},
    ]
    df = rows(spark, "referrals", records)
    path = str(tmp_path / "referrals_csv")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_export(spark, path, "referrals", required=("client_name",))
    assert back.schema == schema_of("referrals")
    got = back.collect()
    assert [r.submission_id for r in got] == [1]
    assert got[0].decision_reason == "line one, with a comma\nline two"
    assert got[0].birth_date == dt.date(2001, 2, 3)


def test_bad_rows_are_flagged_with_a_reason(spark):
    ctx = make_ctx(spark, programs=[
        {"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": dt.date(2025, 1, 1),
         "program_end": dt.date(2024, 1, 1)},
        {"program_id": 2, "participant_id": 1, "program_type": "CHD", "program_start": dt.date(2060, 1, 1)},
        {"program_id": 3, "participant_id": 1, "program_type": "CHD", "program_start": dt.date(2025, 1, 1)},
    ])
    df = ctx.programs
    got = {r.program_id: r.reason for r in df.select("program_id", clean.bad_reason(df, "programs",
                                                                                     dt.date(2026, 1, 15))
                                                     .alias("reason")).collect()}
    assert got == {1: "program_end before program_start", 2: "program_start more than a year after as_of", 3: None}


def test_jobs_store_the_cohort_and_the_referrals_to_review(spark, data_dir, tmp_path):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    cohort = jobs.window_cohort(spark, folder, output_root=root)
    assert store.read_versioned(spark, root + "/tables", "window_cohort").count() == cohort.count() > 0
    assert jobs.window_cohort(spark, folder, output_root=root).inputFiles() == cohort.inputFiles()
    jobs.referral_review(spark, folder, output_root=root)
    assert "client_last_name" in store.read_versioned(spark, root + "/tables", "referral_candidates").columns
