"""Enrolment stints (gaps and islands) and the stint count."""

from helpers import d, make_ctx

from caseflow.plans import cohorts


def _programs(*spans, pid=1):
    return [{"program_id": i + 1, "participant_id": pid, "program_type": "CHD", "program_start": d(a),
             "program_end": d(b)} for i, (a, b) in enumerate(spans)]


def _stints(spark, spans, mode="previous"):
    ctx = make_ctx(spark, programs=_programs(*spans))
    return [(r.stint_num, str(r.stint_start), str(r.stint_end), r.n_programs)
            for r in cohorts.enrollment_stints(ctx, mode).orderBy("stint_num").collect()]


def test_touching_programs_merge(spark):
    got = _stints(spark, [("2025-01-01", "2025-01-31"), ("2025-01-31", "2025-02-10"), ("2025-02-11", "2025-03-01")])
    assert got == [(1, "2025-01-01", "2025-02-10", 2), (2, "2025-02-11", "2025-03-01", 1)]


def test_previous_mode_compares_only_the_previous_program(spark):
    spans = [("2025-01-01", "2025-12-31"), ("2025-02-01", "2025-02-28"), ("2025-04-01", "2025-04-30")]
    assert len(_stints(spark, spans)) == 2
    assert len(_stints(spark, spans, "running")) == 1


def test_open_program_keeps_stint_open(spark):
    got = _stints(spark, [("2025-01-01", None), ("2025-03-01", "2025-03-31")])
    assert got == [(1, "2025-01-01", "None", 2)]


def test_stint_count_equals_highest_stint(spark):
    spans = [("2024-01-01", "2024-02-01"), ("2024-03-01", None), ("2024-04-01", "2024-05-01"),
             ("2024-06-01", "2024-06-30"), (None, "2024-01-01")]
    ctx = make_ctx(spark, programs=_programs(*spans))
    count = cohorts.stint_count(ctx).collect()
    top = cohorts.enrollment_stints(ctx).agg({"stint_num": "max"}).collect()[0][0]
    assert [(r.participant_id, r.stints) for r in count] == [(1, top)]
