"""Hand-worked examples for individual metrics, built from small made-up rows."""

import datetime as dt

from helpers import d, make_ctx, person

from caseflow.plans import engagement, funders, legal, service_plans, sessions


def _cm_program(pid, service_id, start="2024-01-01", end=None, program_end=None):
    return ({"program_id": service_id, "participant_id": pid, "program_type": "CHD", "program_start": d(start),
             "program_end": d(program_end)},
            {"service_id": service_id, "program_id": service_id, "participant_id": pid,
             "service_type": "Case Management", "service_start": d(start), "service_end": d(end)})


def test_discharged_plan_bands(spark):
    progs, svcs, plans = [], [], []
    done_counts = [(0, 4), (1, 4), (2, 4), (4, 4), (0, 0), None]
    for i, dc in enumerate(done_counts):
        p, s = _cm_program(i + 1, 10 + i, end="2025-06-30")
        progs.append(p)
        svcs.append(s)
        if dc is None:
            continue
        done, total = dc
        if total == 0:
            # a plan row whose only goal is never counted is impossible; model "no goals" as no plan rows
            continue
        for g in range(total):
            plans.append({"goal_id": i * 10 + g, "isp_id": 100 + i, "participant_id": i + 1,
                          "isp_start": d("2024-02-01"), "goal_domain": "Housing", "review_dates": [],
                          "linkage_ids": [], "latest_status": "Completed" if g < done else "In Progress"})
    ctx = make_ctx(spark, programs=progs, services=svcs, service_plans=plans)
    got = {r.band: r.clients for r in service_plans.discharged_plan_completion(ctx).collect()}
    assert got == {"Missing": 2, "0%": 1, "0-50%": 1, "50-100%": 1, "100%": 1}


def test_most_severe_charge_keeps_ties(spark):
    p, s = _cm_program(1, 10)
    cases = [{"mycase_id": i, "participant_id": 1, "mycase_name": "x", "case_type": "x", "stages": [],
              "case_start": d("2025-02-01"), "class_prior_to_trial_plea": c}
             for i, c in enumerate(["Felony X", "felony x", "Felony 2"])]
    ctx = make_ctx(spark, programs=[p], services=[s], legal_cases=cases, participants=[person(1)])
    got = legal.legal_case_metrics(ctx).collect()
    assert [(r.group_value, r.cases, r.clients) for r in got] == [("felony x", 2, 1)]


def test_session_frequency_bands(spark):
    progs, svcs, sess = [], [], []
    sid = 0
    for i, n in enumerate([10, 5, 3, 2, 1, 0]):
        p, s = _cm_program(i + 1, 10 + i, start="2025-10-22")
        progs.append(p)
        svcs.append(s)
        for k in range(n):
            sid += 1
            sess.append({"session_id": sid, "participant_id": i + 1, "service_type": "Case Management",
                         "record_kind": "contact", "session_date": d("2025-11-01") + dt.timedelta(days=k),
                         "successful_contact": "Yes", "entered_at": dt.datetime(2025, 12, 1)})
    ctx = make_ctx(spark, programs=progs, services=svcs, contact_sessions=sess)
    got = {r.band: r.services for r in sessions.session_frequency(ctx).collect()}
    assert got == {"weekly": 1, "every two weeks": 1, "monthly": 1, "every two months": 1,
                   "less than every two months": 1, "no sessions recorded": 1}


def test_topic_hours_credit_full_session(spark):
    progs, svcs = [], []
    for pid in (1, 2):
        p, s = _cm_program(pid, 10 + pid)
        progs.append(p)
        svcs.append(s)
    base = {"service_type": "Case Management", "record_kind": "contact", "session_date": d("2025-03-01"),
            "successful_contact": "yes", "entered_at": dt.datetime(2025, 3, 2)}
    sess = [dict(base, session_id=1, participant_id=1, focus_contact="Housing, Legal", total_minutes=60),
            dict(base, session_id=1, participant_id=1, focus_contact="Housing, Legal", total_minutes=60),
            dict(base, session_id=2, participant_id=2, focus_contact="housing , ", total_minutes=30)]
    ctx = make_ctx(spark, programs=progs, services=svcs, contact_sessions=sess)
    got = {r.topic: (r.clients, r.hours) for r in sessions.session_time_per_topic(ctx).collect()}
    assert got == {"housing": (2, 1.5), "legal": (1, 1.0)}


def test_grant_age_bands_at_grant_start(spark):
    progs, svcs, funds, people = [], [], [], []
    for pid, birth in ((1, "2007-07-02"), (2, "2007-07-01")):
        p, s = _cm_program(pid, 10 + pid)
        progs.append(p)
        svcs.append(s)
        funds.append({"grant_id": 100 + pid, "service_id": 10 + pid, "grant_type": "State VP",
                      "grant_start": d("2025-07-01")})
        people.append(person(pid, birth_date=d(birth)))
    ctx = make_ctx(spark, programs=progs, services=svcs, fundings=funds, participants=people)
    got = {r.band: r.new_clients for r in
           funders.grant_age_bands(ctx, "State VP", grant_start="2025-07-01", band_set="state_cvi").collect()}
    assert got == {"11-13": 0, "14-17": 1, "18-24": 1, "25+": 0, "MISSING": 0}


def test_curriculum_credit(spark):
    p = {"program_id": 1, "participant_id": 1, "program_type": "Violence Prevention", "program_start": d("2025-01-01")}
    s = {"service_id": 10, "program_id": 1, "participant_id": 1, "service_type": "Civic Engagement ",
         "service_start": d("2025-01-01")}
    base = {"participant_id": 1, "service_type": "Civic Engagement", "record_kind": "attendance",
            "session_date": d("2025-02-01"), "entered_at": dt.datetime(2025, 2, 2)}
    att = [dict(base, session_id=1, unit_number="Unit 1"), dict(base, session_id=2, unit_number="U1 - Review"),
           dict(base, session_id=3, unit_number="unit 2"), dict(base, session_id=4, unit_number="Module")]
    ctx = make_ctx(spark, programs=[p], services=[s], contact_sessions=att)
    r = sessions.curriculum_completion(ctx).collect()[0]
    assert (r.completion, r.complete_units, r.partial_units, r.missing_units) == (0.25, "1", "2", "3, 4, 5, 6")


def test_other_service_engagement(spark):
    progs, svcs, sess = [], [], []
    sid = 0
    plans = {1: [], 2: ["2024-03-01", "2024-04-01"], 3: ["2024-03-01", "2024-04-01", "2024-05-01"],
             4: ["2024-03-01", "2024-04-01", "2025-05-01"]}
    for pid, dates in plans.items():
        progs.append({"program_id": pid, "participant_id": pid, "program_type": "CHD",
                      "program_start": d("2024-01-01")})
        svcs.append({"service_id": 10 + pid, "program_id": pid, "participant_id": pid, "service_type": "Therapy",
                     "service_start": d("2024-01-01")})
        for x in dates:
            sid += 1
            sess.append({"session_id": sid, "participant_id": pid, "service_type": "Therapy", "record_kind": "note",
                         "session_date": d(x), "entered_at": dt.datetime(2025, 6, 1)})
    ctx = make_ctx(spark, programs=progs, services=svcs, contact_sessions=sess)
    got = {r.participant_id: r.status for r in engagement.other_service_engagement(ctx).collect()}
    assert got == {1: "Declined", 2: "Non-Responsive", 3: "Inactive", 4: "Enrolled"}


def test_closure_outcome_rule(spark):
    from pyspark.sql import functions as F
    cases = [((7, 6), False, False, "Fully Successfully Completed"), ((1, 1), False, False, "Declined"),
             ((7, 2), False, True, "Successfully Completed"), ((7, 2), False, False, "Partially Completed"),
             ((2, 2), True, False, "Non-Responsive")]
    df = spark.createDataFrame([(min(s), max(s), sum(s) / len(s), i, o, want) for s, i, o, want in cases],
                               "mn int, mx int, mean double, intake boolean, only boolean, want string")
    got = df.select(engagement._outcome(F.col("mn"), F.col("mx"), F.col("mean"), F.col("intake"), F.col("only"))
                    .alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_outreach_custody_share(spark):
    p = {"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2025-01-01"),
         "program_end": d("2025-04-11")}
    s = {"service_id": 10, "program_id": 1, "participant_id": 1, "service_type": "Outreach",
         "service_start": d("2025-01-01"), "service_end": d("2025-04-11")}
    history = [{"custody_status_id": 1, "custody_status": "In Custody", "custody_status_date": d("2025-01-21")},
               {"custody_status_id": 2, "custody_status": "In Community", "custody_status_date": d("2025-03-22")}]
    base = {"participant_id": 1, "service_type": "Outreach", "record_kind": "contact", "successful_contact": "No",
            "entered_at": dt.datetime(2025, 5, 1)}
    sess = [dict(base, session_id=i, session_date=d(f"2025-02-0{i}")) for i in range(1, 6)]
    ctx = make_ctx(spark, programs=[p], services=[s], contact_sessions=sess,
                   participants=[person(1, custody_history=history)])
    r = engagement.outreach_engagement(ctx).collect()[0]
    assert (r.days, r.custody_share, r.status) == (100, 0.6, "Enrolled Enough (Incarcerated)")


def test_wide_split_and_attorney_grouping(spark):
    p, s = _cm_program(1, 10)
    cases = [{"mycase_id": i, "participant_id": 1, "mycase_name": "x", "case_type": "x", "stages": [],
              "case_start": d("2025-02-01"), "class_prior_to_trial_plea": a, "class_after_trial_plea": b,
              "attorney": att}
             for i, (a, b, att) in enumerate([("Felony 2", "Felony 4", "Ann Lee"), ("Felony 2", "Felony 2", "ann lee "),
                                               ("Felony 2", None, "Bo Park")])]
    ctx = make_ctx(spark, programs=[p], services=[s], legal_cases=cases, participants=[person(1)])
    r = legal.legal_case_metrics(ctx, wide_col="fel_reduction").collect()
    assert [(x.group_value, x.fel_reduction, x.not_fel_reduction, x.missing) for x in r] == [("felony 2", 1, 1, 1)]
    by_att = {x.team: x.felony_2_4 for x in legal.highest_charges(ctx, by="attorney").collect()}
    assert by_att == {"ann lee": 1, "bo park": 1, "TOTAL": 1}


def test_context_sql_binds_parameters(spark):
    p, s = _cm_program(1, 10)
    ctx = make_ctx(spark, programs=[p], services=[s])
    got = ctx.sql("SELECT count(*) AS n FROM programs WHERE program_start >= :t1", t1=d("2024-01-01")).collect()
    assert got[0].n == 1
