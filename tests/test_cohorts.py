"""Window cohort, grant cohort and program-linked cases."""

from helpers import d, make_ctx, person

from caseflow.plans import cohorts


def test_window_overlap_and_grant_masking(spark):
    programs = [
        {"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2024-01-01"),
         "program_end": d("2024-12-31")},
        {"program_id": 2, "participant_id": 1, "program_type": "CHD", "program_start": d("2024-01-01"),
         "program_end": d("2025-01-01")},
        {"program_id": 3, "participant_id": 1, "program_type": "CHD", "program_start": d("2025-12-31")},
        {"program_id": 4, "participant_id": 1, "program_type": "CHD"},
    ]
    services = [{"service_id": 10, "program_id": 2, "participant_id": 1, "service_type": "Legal",
                 "service_start": d("2024-01-01")}]
    fundings = [{"grant_id": 100, "service_id": 10, "grant_type": "A2J", "grant_start": d("2024-01-01"),
                 "grant_end": d("2024-12-31")}]
    ctx = make_ctx(spark, programs=programs, services=services, fundings=fundings, participants=[person(1)])
    got = {r.program_id: r for r in cohorts.window_cohort(ctx).collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].grant_id == 100 and got[2].grant_type is None and got[2].grant_start is None
    assert got[3].service_id is None


def test_program_whose_services_all_miss_the_window_is_dropped(spark):
    programs = [{"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2024-01-01")}]
    services = [{"service_id": 10, "program_id": 1, "participant_id": 1, "service_type": "Legal",
                 "service_start": d("2024-01-01"), "service_end": d("2024-06-01")}]
    ctx = make_ctx(spark, programs=programs, services=services)
    assert cohorts.window_cohort(ctx).count() == 0


def _grant_case(spark, second_end):
    programs = [{"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2024-01-01")}]
    services = [
        {"service_id": 10, "program_id": 1, "participant_id": 1, "service_type": "Legal",
         "service_start": d("2024-01-01"), "service_end": d("2025-05-01")},
        {"service_id": 11, "program_id": 1, "participant_id": 1, "service_type": "Therapy",
         "service_start": d("2024-01-01"), "service_end": d(second_end) if second_end else None},
    ]
    fundings = [{"grant_id": 100 + i, "service_id": s, "grant_type": "State VP ", "grant_start": d("2024-01-01")}
                for i, s in enumerate((10, 11))]
    ctx = make_ctx(spark, programs=programs, services=services, fundings=fundings, participants=[person(1)])
    return {r.service_id: (r.new_client, r.discharged_client)
            for r in cohorts.grant_cohort(ctx, "state vp").collect()}


def test_grant_cohort_discharge_levels(spark):
    assert _grant_case(spark, None) == {10: ("continuing", "service"), 11: ("continuing", None)}
    assert _grant_case(spark, "2025-06-01") == {10: ("continuing", "program"), 11: ("continuing", "program")}


def test_linked_case_window_is_sixty_days(spark):
    # a client with two stints, so the stint shortcut does not apply
    programs = [
        {"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2022-01-01"),
         "program_end": d("2023-01-01")},
        {"program_id": 2, "participant_id": 1, "program_type": "CHD", "program_start": d("2025-03-01")},
    ]
    cases = [
        {"mycase_id": 1, "participant_id": 1, "case_id": "25CR1", "mycase_name": "People v. Test",
         "case_start": d("2025-01-01"), "case_type": "Felony", "stages": []},
        {"mycase_id": 2, "participant_id": 1, "case_id": "24CR2", "mycase_name": "People v. Test",
         "case_start": d("2024-12-31"), "case_type": "Felony", "stages": []},
        {"mycase_id": 3, "participant_id": 1, "case_id": "24TR3", "mycase_name": "People v. Test",
         "case_start": d("2025-04-01"), "case_type": "Traffic", "stages": []},
    ]
    ctx = make_ctx(spark, programs=programs, legal_cases=cases)
    assert [r.mycase_id for r in cohorts.program_linked_cases(ctx).collect()] == [1]


def test_charge_reduction(spark):
    cases = [
        {"mycase_id": i, "participant_id": 1, "mycase_name": "x", "case_type": "x", "stages": [],
         "class_prior_to_trial_plea": a, "class_after_trial_plea": b}
        for i, (a, b) in enumerate([("Felony 2", "Felony 4"), ("felony 4 ", "Felony 2"), ("Felony X", "Felony X"),
                                    ("Felony 1", None), (None, "Felony 1")])
    ]
    programs = [{"program_id": 1, "participant_id": 1, "program_type": "CHD", "program_start": d("2025-01-01")}]
    ctx = make_ctx(spark, programs=programs, legal_cases=cases)
    got = {r.mycase_id: (r.fel_reduction, r.class_type) for r in cohorts.program_linked_cases(ctx).collect()}
    assert got == {0: ("reduced", "Felony"), 1: ("increased", "Felony"), 2: ("remained", "Felony"),
                   3: ("missing post", "Felony"), 4: ("missing", "Missing")}
