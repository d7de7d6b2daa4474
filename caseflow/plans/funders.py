"""Funder reports on a grant cohort: enrolment, demographics, age bands,
linkages and the monthly legal-services uploads.

Every band table is a small literal; counts are left-joined onto it so empty
bands show zeros.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context, as_date
from ..functions.columns import (blank, contains, dlit, in_window, is_, is_yes, label, label_null_only, norm,
                                 overlaps, starts_with, whole_years)
from ..operators.bands import band_of, zero_fill
from .audits import best_address
from .cohorts import (FUNDING_INTERVALS_SQL, GRANT_COHORT_CTE, LINKED_CASES_CTE, funding_intervals, grant_cohort,
                      program_linked_cases, staff_linkages)

DEFAULT_GRANT = "State VP"


def _grant(ctx: Context, grant_type: Optional[str]) -> str:
    return grant_type or ctx.grant or DEFAULT_GRANT


def named_grant_cohort(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """Cohort rows of the named grant, else of the context's grant."""
    return grant_cohort(ctx, _grant(ctx, grant_type))


def _grant_start(ctx: Context, grant_start) -> F.Column:
    return dlit(as_date(grant_start) if grant_start is not None else ctx.t1)


def grant_clients(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """Per grant client: new or continuing, and discharged at program level."""
    g = grant_cohort(ctx, _grant(ctx, grant_type))
    return g.groupBy("participant_id").agg(
        F.max(F.col("new_client") == "new").alias("is_new"),
        F.max(F.coalesce(F.col("discharged_client") == "program", F.lit(False))).alias("discharged"))


def neighborhood_audit(ctx: Context, grant_type: Optional[str] = None, neighborhoods: Sequence[str] = ()) -> DataFrame:
    """Grant clients whose best address is outside the grant's neighbourhoods
    or has no community."""
    clients = grant_clients(ctx, grant_type).select("participant_id")
    addr = best_address(ctx.participants.join(clients, "participant_id", "left_semi"))
    com = F.col("address.community")
    inside = norm(com).isin(*[n.strip().lower() for n in neighborhoods]) if neighborhoods else F.lit(False)
    return addr.filter(F.col("address").isNull() | com.isNull() | ~F.coalesce(inside, F.lit(False))).select(
        "participant_id", com.alias("community"))


def _recoded(cases: DataFrame, ctx: Context) -> DataFrame:
    people = best_address(ctx.participants, "gender", "race", "ethnicity")
    c = cases.join(people, "participant_id", "left")
    case_type = (F.when(contains("juvenile_adult", "adult"), "Criminal-Adult")
                 .when(contains("juvenile_adult", "juv"), "Criminal-Juvenile").otherwise(F.col("juvenile_adult")))
    race = (F.when(starts_with("race", "black"), "Black/African American")
            .when(contains("race", "indian"), "American Indian/AK Native")
            .when(starts_with("race", "multiple"), "Multiple Races").otherwise("other"))
    hispanic = F.when(starts_with("ethnicity", "not"), "No").otherwise("Yes")
    return c.withColumn("_case_type", case_type).withColumn("_race", race).withColumn("_hisp", hispanic).withColumn(
        "_zip", F.col("address.zip"))


def _month_name(ctx: Context):
    return F.date_format(dlit(ctx.t1), "MMMM")


def access_to_justice_intake(ctx: Context) -> DataFrame:
    """Monthly legal-services intake upload: program-linked cases started in the window.

    The last three columns carry helper ids (case id, legal id, case name);
    the upload shows them under unrelated headers.
    """
    cases = program_linked_cases(ctx).filter(in_window("case_start", ctx.t1, ctx.t2))
    c = _recoded(cases, ctx)
    return c.select(
        F.lit("LS Intake").alias("import_type"), _month_name(ctx).alias("reporting_month"), "participant_id",
        F.lit(None).cast("string").alias("assessment_location"), F.col("case_start").alias("intake_date"),
        F.col("_case_type").alias("case_type"), F.col("case_type").alias("case_subtype"), "gender",
        F.col("_race").alias("race"), F.col("_hisp").alias("hispanic_latino"), F.col("_zip").alias("zip"),
        "mycase_id", "legal_id", "mycase_name").distinct()


def access_to_justice_import(ctx: Context) -> DataFrame:
    """Monthly case import: cases concluded in the window, plus a support row on
    the newest open case of each client linked by staff in the window."""
    t1, t2 = ctx.t1, ctx.t2
    linked = program_linked_cases(ctx)
    concluded = linked.filter(in_window("case_outcome_date", t1, t2)).select(
        "*", F.lit("Case").alias("import_type"), F.col("case_start").alias("start_date"),
        F.col("case_outcome_date").alias("closing_date"), F.col("case_outcome").alias("service_provided"),
        F.col("sentence").alias("outcome_general"))
    recent = staff_linkages(ctx).filter(in_window("linked_date", t1, t2)).groupBy("participant_id").agg(
        F.max("linked_date").alias("start_date"))
    newest_open = linked.filter(F.col("case_end").isNull()).groupBy("participant_id").agg(
        F.max("mycase_id").alias("mycase_id"))
    support = linked.join(newest_open, ["participant_id", "mycase_id"], "left_semi").join(recent, "participant_id").select(
        "*", F.lit("Additional Support Services").alias("import_type"),
        F.lit(None).cast("date").alias("closing_date"), F.lit(None).cast("string").alias("service_provided"),
        F.lit(None).cast("string").alias("outcome_general"))
    both = concluded.unionByName(support)
    c = _recoded(both, ctx)
    return c.select(
        "import_type", _month_name(ctx).alias("reporting_month"), "mycase_id", "start_date",
        F.col("case_start").alias("date_filed"), "closing_date", F.col("_case_type").alias("case_type"),
        F.col("case_type").alias("case_subtype"), "service_provided", "outcome_general", "gender",
        F.col("_race").alias("race"), F.col("_hisp").alias("hispanic_latino"), F.col("_zip").alias("zip"),
        F.lit("yes").alias("in_jurisdiction"), F.lit(None).cast("string").alias("notes")).distinct()


def _grant_people(ctx: Context, grant_type, cols) -> DataFrame:
    return grant_clients(ctx, grant_type).join(ctx.participants.select("participant_id", *cols), "participant_id", "left")


CVI_AGE_BANDS = [("0-5", 0, 5), ("6-11", 6, 11), ("12-14", 12, 14), ("15-17", 15, 17), ("18-25", 18, 25),
                 ("26+", 26, None)]


def cvi_demographics(ctx: Context, grant_type: Optional[str] = None, grant_start=None) -> DataFrame:
    """Grant clients continuing, new and discharged, by race, gender and age band."""
    p = _grant_people(ctx, grant_type, ["race", "gender", "birth_date"])
    age = whole_years(F.col("birth_date"), _grant_start(ctx, grant_start))
    band = F.when(F.col("birth_date").isNull(), "MISSING").otherwise(band_of(age, CVI_AGE_BANDS))
    long = p.select("participant_id", "is_new", "discharged", F.explode(F.array(
        F.struct(F.lit("race").alias("dimension"), label_null_only("race").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), label_null_only("gender").alias("value")),
        F.struct(F.lit("age").alias("dimension"), band.alias("value")),
    )).alias("r")).select("participant_id", "is_new", "discharged", "r.dimension", "r.value").filter(
        F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("participant_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("participant_id"))).alias("continuing_clients"),
        F.count_distinct(F.when(F.col("discharged"), F.col("participant_id"))).alias("discharged_clients"))
    labels = [b[0] for b in CVI_AGE_BANDS] + ["MISSING"]
    ages = zero_fill(ctx.spark, counts.filter(F.col("dimension") == "age").drop("dimension"), "value", labels,
                     ["new_clients", "continuing_clients", "discharged_clients"]).select(F.lit("age").alias("dimension"), "*")
    return counts.filter(F.col("dimension") != "age").unionByName(ages)


def mental_health_linkages(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """Grant clients with a therapy or mental-health linkage made by staff, or started, in the window."""
    t1, t2 = ctx.t1, ctx.t2
    clients = grant_clients(ctx, grant_type).select("participant_id")
    mh = ctx.linkages.filter(contains("linkage_type", "therapy", "mental health")
                             | contains("internal_program", "therapy", "mental health"))
    made = is_("client_initiated", ctx.settings.staff_label) & in_window("linked_date", t1, t2)
    started = in_window("start_date", t1, t2)
    per = mh.join(clients, "participant_id", "left_semi").groupBy("participant_id").agg(
        F.max(made.cast("int")).alias("m"), F.max(started.cast("int")).alias("s"))
    return per.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("made_by_staff"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("started"),
        F.count_if((F.col("m") == 1) | (F.col("s") == 1)).cast("bigint").alias("either"))


def grant_enrollment(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """New, continuing and discharged grant clients overall and per service type."""
    g = grant_cohort(ctx, _grant(ctx, grant_type))
    total = grant_clients(ctx, grant_type).agg(
        F.count_if("is_new").alias("new_clients"), F.count_if(~F.col("is_new")).alias("continuing_clients"),
        F.count_if("discharged").alias("discharged_clients")).select(F.lit("TOTAL").alias("service_type"), "*")
    per = g.groupBy(label_null_only("service_type").alias("service_type"), "participant_id").agg(
        F.max((F.col("new_client") == "new") | in_window("grant_start", ctx.t1, ctx.t2)).alias("is_new"),
        F.max(F.col("discharged_client").isNotNull()).alias("discharged"))
    by_service = per.groupBy("service_type").agg(
        F.count_if("is_new").alias("new_clients"), F.count_if(~F.col("is_new")).alias("continuing_clients"),
        F.count_if("discharged").alias("discharged_clients"))
    out = total.unionByName(by_service)
    return out.select("service_type", *[F.col(c).cast("bigint").alias(c)
                                        for c in ("new_clients", "continuing_clients", "discharged_clients")])


def grant_demographics(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """New and continuing grant clients by race, gender and primary language."""
    p = _grant_people(ctx, grant_type, ["race", "gender", "language_primary"])
    long = p.select("participant_id", "is_new", F.explode(F.array(
        F.struct(F.lit("race").alias("dimension"), label("race").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), label("gender").alias("value")),
        F.struct(F.lit("language").alias("dimension"), label("language_primary").alias("value")),
    )).alias("r")).select("participant_id", "is_new", "r.dimension", "r.value")
    return long.groupBy("dimension", "value").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("participant_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("participant_id"))).alias("continuing_clients"))


# Age band sets used by funders: (label, low, high), bounds inclusive.
GRANT_BAND_SETS = {
    "state": [("under 18", None, 17), ("18-24", 18, 24), ("25+", 25, None)],
    "state_cvi": [("11-13", 11, 13), ("14-17", 14, 17), ("18-24", 18, 24), ("25+", 25, None)],
    "reentry": [("6-11", 6, 11), ("12-14", 12, 14), ("15-17", 15, 17), ("18-25", 18, 25), ("26+", 26, None)],
    "youth": [("0-10", 0, 10), ("11-13", 11, 13), ("14-17", 14, 17), ("18-21", 18, 21), ("22+", 22, None)],
}


def grant_age_bands(ctx: Context, grant_type: Optional[str] = None, grant_start=None, band_set: str = "state") -> DataFrame:
    """New and continuing grant clients by age at the grant start, in one band set."""
    bands = GRANT_BAND_SETS[band_set]
    p = _grant_people(ctx, grant_type, ["birth_date"])
    if band_set == "youth":
        p = p.filter(F.col("is_new"))
    age = whole_years(F.col("birth_date"), _grant_start(ctx, grant_start))
    band = F.when(F.col("birth_date").isNull(), "MISSING").otherwise(band_of(age, bands))
    counts = p.select("participant_id", "is_new", band.alias("band")).filter(F.col("band").isNotNull()).groupBy(
        "band").agg(F.count_if("is_new").alias("new_clients"), F.count_if(~F.col("is_new")).alias("continuing_clients"))
    return zero_fill(ctx.spark, counts, "band", [b[0] for b in bands] + ["MISSING"], ["new_clients", "continuing_clients"])


def grant_linkages(ctx: Context, grant_type: Optional[str] = None, group_by: str = "linkage_type",
                   cm_only: bool = True) -> DataFrame:
    """Staff-initiated linkages in the window for new and continuing grant clients."""
    if group_by not in ("linkage_type", "internal_external"):
        raise ValueError(f"unknown group_by {group_by!r}")
    g = _grant(ctx, grant_type)
    clients = grant_clients(ctx, g)
    if cm_only:
        cm = grant_cohort(ctx, g).filter(is_("service_type", "case management")).select("participant_id")
        clients = clients.join(cm, "participant_id", "left_semi")
    links = staff_linkages(ctx).filter(in_window("linked_date", ctx.t1, ctx.t2)).join(clients, "participant_id")
    return links.groupBy(label_null_only(group_by).alias("group_value")).agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("linkage_id"))).alias("new_linkages"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("linkage_id"))).alias("continuing_linkages"))


def _gender4(c: str = "gender") -> F.Column:
    x = norm(c)
    return (F.when(blank(c), "missing").when(x == "male", "male").when(x == "female", "female").otherwise("other"))


def new_client_schooling_gender(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """New grant clients by gender and whether they are in school at the window end."""
    t2 = dlit(ctx.t2)
    p = _grant_people(ctx, grant_type, ["gender"]).filter(F.col("is_new"))
    school = ctx.linkages.filter(contains("linkage_type", "education") & (F.col("start_date") <= t2)
                                 & F.col("end_status").isNull() & (F.col("end_date").isNull() | (F.col("end_date") > t2))
                                 ).select("participant_id").distinct().withColumn("_s", F.lit(True))
    per = p.join(school, "participant_id", "left").select(_gender4().alias("gender"),
                                                          F.coalesce("_s", F.lit(False)).alias("s"))
    counts = per.groupBy("gender").agg(F.count_if("s").alias("in_school"), F.count_if(~F.col("s")).alias("not_in_school"))
    return zero_fill(ctx.spark, counts, "gender", ["male", "female", "other", "missing"], ["in_school", "not_in_school"])


NEW_CLIENT_AGE_BANDS = [("13 and under", None, 13), ("14-15", 14, 15), ("16-17", 16, 17), ("18-20", 18, 20),
                        ("21-24", 21, 24), ("25+", 25, None)]


def new_client_age_gender(ctx: Context, grant_type: Optional[str] = None, grant_start=None) -> DataFrame:
    """New grant clients by age band at the grant start and by gender."""
    p = _grant_people(ctx, grant_type, ["gender", "birth_date"]).filter(F.col("is_new"))
    age = whole_years(F.col("birth_date"), _grant_start(ctx, grant_start))
    band = F.when(F.col("birth_date").isNull(), "MISSING").otherwise(band_of(age, NEW_CLIENT_AGE_BANDS))
    per = p.select(band.alias("band"), _gender4().alias("g"))
    counts = per.groupBy("band").agg(*[F.count_if(F.col("g") == k).alias(k) for k in ("male", "female", "other", "missing")])
    return zero_fill(ctx.spark, counts, "band", [b[0] for b in NEW_CLIENT_AGE_BANDS] + ["MISSING"],
                     ["male", "female", "other", "missing"])


def partner_linkages(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """Per linkage type active in the window: grant clients served internally,
    clients referred out by staff, and the partner list."""
    t1, t2 = ctx.t1, ctx.t2
    clients = grant_clients(ctx, grant_type).select("participant_id")
    links = ctx.linkages.filter((F.col("linked_date") <= dlit(t2)) & (F.col("end_date").isNull()
                                                                      | (F.col("end_date") >= dlit(t1)))).join(
        clients, "participant_id", "left_semi")
    internal = is_("internal_external", "internal")
    provided = internal & F.col("start_date").isNotNull()
    referred = is_("internal_external", "external") & is_("client_initiated", ctx.settings.staff_label) & in_window("linked_date", t1, t2)
    return links.groupBy(norm("linkage_type").alias("linkage_type")).agg(
        F.count_distinct(F.when(provided, F.col("participant_id"))).alias("clients_provided"),
        F.count_distinct(F.when(referred, F.col("participant_id"))).alias("clients_referred"),
        F.nullif(F.array_join(F.array_sort(F.collect_set(F.trim("linkage_org"))), ", "), F.lit("")).alias("partners"))


def grant_linkages_detailed(ctx: Context, grant_type: Optional[str] = None) -> DataFrame:
    """Three-section funder table for new and continuing grant clients.

    Sections: ``other funding`` -- clients whose services in the window are
    also paid by another grant, per grant type; ``activity`` -- clients with a
    plan update, an assessment and a successful session in the window (the
    four labels always present); ``session topics`` -- focus topics of the
    case-management clients' successful sessions in the window.
    """
    from ..plans.cohorts import window_cohort
    from .sessions import _topics
    t1, t2 = ctx.t1, ctx.t2
    g = _grant(ctx, grant_type)
    clients = grant_clients(ctx, g).select("participant_id", "is_new")
    other = window_cohort(ctx).join(clients, "participant_id").filter(
        F.col("grant_type").isNotNull() & ~is_("grant_type", g)).select(
        F.lit("other funding").alias("section"), norm("grant_type").alias("label"), "participant_id", "is_new")
    plans = ctx.service_plans.filter(in_window("latest_update", t1, t2)).select(
        F.lit("plan updated").alias("label"), "participant_id")
    assessed = ctx.assessments.filter(in_window("assessment_date", t1, t2)).select(
        F.lit("assessed").alias("label"), "participant_id")
    sessions = ctx.contact_sessions.filter(is_yes("successful_contact") & in_window("session_date", t1, t2)).select(
        F.lit("successful session").alias("label"), "participant_id")
    active = plans.unionByName(assessed).unionByName(sessions).distinct()
    activity = active.select(F.explode(F.array("label", F.lit("any activity"))).alias("label"), "participant_id").join(
        clients, "participant_id").select(F.lit("activity").alias("section"), "label", "participant_id", "is_new")
    cm = grant_cohort(ctx, g).filter(is_("service_type", "case management")).select("participant_id").distinct()
    topics = ctx.contact_sessions.filter(is_("service_type", "case management") & is_yes("successful_contact")
                                         & in_window("session_date", t1, t2)).join(cm, "participant_id", "left_semi").select(
        "participant_id", F.explode(_topics()).alias("label")).join(clients, "participant_id").select(
        F.lit("session topics").alias("section"), "label", "participant_id", "is_new")
    rows = other.unionByName(activity).unionByName(topics)
    counts = rows.groupBy("section", "label").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("participant_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("participant_id"))).alias("continuing_clients"))
    fixed = ctx.spark.createDataFrame(
        [("activity", x) for x in ("plan updated", "assessed", "successful session", "any activity")],
        "section string, label string")
    filled = fixed.join(counts, ["section", "label"], "left").fillna(0, subset=["new_clients", "continuing_clients"])
    return counts.filter(F.col("section") != "activity").unionByName(filled)



def grant_staff_time(ctx: Context) -> DataFrame:
    """Hours, sessions and clients that each grant pays for in the window.

    A session's minutes are shared equally among the grants that fund the
    client's service of that type on that day; without any they go to
    ``no_grant``.  All sessions of one client, service type and day have the same
    grants, so they are summed before they meet the funding lines.
    """
    days = ctx.contact_sessions.filter(in_window("session_date", ctx.t1, ctx.t2) & (F.col("total_minutes") > 0)).select(
        "session_id", "participant_id", norm("service_type").alias("service_type"), "session_date", "total_minutes"
    ).dropDuplicates(["session_id"]).groupBy("participant_id", "service_type", "session_date").agg(
        F.sum("total_minutes").alias("minutes"), F.count(F.lit(1)).alias("sessions"))
    lines = funding_intervals(ctx).filter(F.col("grant_id").isNotNull()).select(
        "participant_id", norm("service_type").alias("service_type"), label_null_only("grant_type").alias("grant_type"),
        "grant_start", "grant_end").distinct()
    paid = overlaps("grant_start", "grant_end", F.col("session_date"), F.col("session_date"))
    funded = days.join(lines, ["participant_id", "service_type"]).filter(paid).groupBy(
        "participant_id", "service_type", "session_date").agg(F.collect_set("grant_type").alias("grants"))
    shared = days.join(funded, ["participant_id", "service_type", "session_date"], "left").withColumn(
        "grants", F.coalesce("grants", F.array(F.lit("no_grant"))))
    return shared.select("*", F.explode("grants").alias("grant_type")).groupBy("grant_type", "service_type").agg(
        (F.sum(F.col("minutes") / F.size("grants")) / 60).alias("hours"), F.sum("sessions").alias("sessions"),
        F.count_distinct("participant_id").alias("clients"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31, grant type State VP
# starting 2025-01-01, and default parameters.

_AGE = """CAST(trunc((((year(DATE '2025-01-01') - year(birth_date)) * 12 + month(DATE '2025-01-01')
               - month(birth_date)
               - CASE WHEN DATE '2025-01-01' >= birth_date AND day(DATE '2025-01-01') < day(birth_date) THEN 1
                      ELSE 0 END
               + CASE WHEN DATE '2025-01-01' < birth_date AND day(DATE '2025-01-01') > day(birth_date) THEN 1
                      ELSE 0 END) / 12.0)) AS INTEGER)"""

GRANT_ENROLLMENT_SQL = f"""
WITH {GRANT_COHORT_CTE},
per_service AS (
  SELECT coalesce(lower(trim(service_type)), 'missing') AS service_type, participant_id,
         bool_or(new_client = 'new' OR coalesce(grant_start BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false))
           AS is_new,
         bool_or(discharged_client IS NOT NULL) AS discharged
  FROM gcohort GROUP BY 1, 2
)
SELECT 'TOTAL' AS service_type, count(*) FILTER (WHERE is_new) AS new_clients,
       count(*) FILTER (WHERE NOT is_new) AS continuing_clients, count(*) FILTER (WHERE discharged) AS discharged_clients
FROM gclients
UNION ALL
SELECT service_type, count(*) FILTER (WHERE is_new), count(*) FILTER (WHERE NOT is_new),
       count(*) FILTER (WHERE discharged)
FROM per_service GROUP BY service_type
"""

GRANT_DEMOGRAPHICS_SQL = f"""
WITH {GRANT_COHORT_CTE},
p AS (SELECT c.participant_id, c.is_new, pe.race, pe.gender, pe.language_primary
      FROM gclients c LEFT JOIN participants pe ON pe.participant_id = c.participant_id),
long AS (
  SELECT participant_id, is_new, 'race' AS dimension, race AS v FROM p
  UNION ALL SELECT participant_id, is_new, 'gender', gender FROM p
  UNION ALL SELECT participant_id, is_new, 'language', language_primary FROM p
)
SELECT dimension, CASE WHEN v IS NULL OR trim(v) = '' THEN 'missing' ELSE lower(trim(v)) END AS value,
       count(DISTINCT participant_id) FILTER (WHERE is_new) AS new_clients,
       count(DISTINCT participant_id) FILTER (WHERE NOT is_new) AS continuing_clients
FROM long GROUP BY 1, 2
"""

GRANT_AGE_BANDS_SQL = f"""
WITH {GRANT_COHORT_CTE},
p AS (
  SELECT c.is_new,
         CASE WHEN pe.birth_date IS NULL THEN 'MISSING'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 17 THEN 'under 18'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 24 THEN '18-24'
              ELSE '25+' END AS band
  FROM gclients c LEFT JOIN participants pe ON pe.participant_id = c.participant_id
),
bands AS (SELECT * FROM (VALUES ('under 18'), ('18-24'), ('25+'), ('MISSING')) t(band))
SELECT b.band, count(p.band) FILTER (WHERE p.is_new) AS new_clients,
       count(p.band) FILTER (WHERE NOT p.is_new) AS continuing_clients
FROM bands b LEFT JOIN p ON p.band = b.band GROUP BY b.band
"""

CVI_DEMOGRAPHICS_SQL = f"""
WITH {GRANT_COHORT_CTE},
p AS (SELECT c.participant_id, c.is_new, c.discharged, pe.race, pe.gender, pe.birth_date
      FROM gclients c LEFT JOIN participants pe ON pe.participant_id = c.participant_id),
aged AS (
  SELECT *, CASE WHEN birth_date IS NULL THEN 'MISSING'
                 WHEN {_AGE} BETWEEN 0 AND 5 THEN '0-5' WHEN {_AGE} BETWEEN 6 AND 11 THEN '6-11'
                 WHEN {_AGE} BETWEEN 12 AND 14 THEN '12-14' WHEN {_AGE} BETWEEN 15 AND 17 THEN '15-17'
                 WHEN {_AGE} BETWEEN 18 AND 25 THEN '18-25' WHEN {_AGE} >= 26 THEN '26+' END AS band
  FROM p
),
long AS (
  SELECT participant_id, is_new, discharged, 'race' AS dimension, coalesce(lower(trim(race)), 'missing') AS value
  FROM aged
  UNION ALL SELECT participant_id, is_new, discharged, 'gender', coalesce(lower(trim(gender)), 'missing') FROM aged
),
counts AS (
  SELECT dimension, value, count(DISTINCT participant_id) FILTER (WHERE is_new) AS new_clients,
         count(DISTINCT participant_id) FILTER (WHERE NOT is_new) AS continuing_clients,
         count(DISTINCT participant_id) FILTER (WHERE discharged) AS discharged_clients
  FROM long GROUP BY 1, 2
),
bands AS (SELECT * FROM (VALUES ('0-5'), ('6-11'), ('12-14'), ('15-17'), ('18-25'), ('26+'), ('MISSING')) t(band)),
ages AS (
  SELECT 'age' AS dimension, b.band AS value,
         count(DISTINCT a.participant_id) FILTER (WHERE a.is_new) AS new_clients,
         count(DISTINCT a.participant_id) FILTER (WHERE NOT a.is_new) AS continuing_clients,
         count(DISTINCT a.participant_id) FILTER (WHERE a.discharged) AS discharged_clients
  FROM bands b LEFT JOIN aged a ON a.band = b.band GROUP BY b.band
)
SELECT * FROM counts UNION ALL SELECT * FROM ages
"""

GRANT_LINKAGES_SQL = f"""
WITH {GRANT_COHORT_CTE},
clients AS (SELECT * FROM gclients WHERE participant_id IN
            (SELECT participant_id FROM gcohort WHERE lower(trim(service_type)) = 'case management')),
l AS (SELECT l.*, c.is_new FROM linkages l JOIN clients c ON c.participant_id = l.participant_id
      WHERE lower(trim(l.client_initiated)) = 'agency staff'
        AND l.linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
SELECT coalesce(lower(trim(linkage_type)), 'missing') AS group_value,
       count(DISTINCT linkage_id) FILTER (WHERE is_new) AS new_linkages,
       count(DISTINCT linkage_id) FILTER (WHERE NOT is_new) AS continuing_linkages
FROM l GROUP BY 1
"""

MENTAL_HEALTH_LINKAGES_SQL = f"""
WITH {GRANT_COHORT_CTE},
per AS (
  SELECT participant_id,
         bool_or(lower(trim(client_initiated)) = 'agency staff'
                 AND linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS m,
         bool_or(start_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS s
  FROM linkages
  WHERE (coalesce(lower(linkage_type) LIKE '%therapy%', false) OR coalesce(lower(linkage_type) LIKE '%mental health%', false)
         OR coalesce(lower(internal_program) LIKE '%therapy%', false)
         OR coalesce(lower(internal_program) LIKE '%mental health%', false))
    AND participant_id IN (SELECT participant_id FROM gclients)
  GROUP BY participant_id
)
SELECT count(*) FILTER (WHERE m) AS made_by_staff, count(*) FILTER (WHERE s) AS started,
       count(*) FILTER (WHERE m OR s) AS either
FROM per
"""

NEW_CLIENT_SCHOOLING_GENDER_SQL = f"""
WITH {GRANT_COHORT_CTE},
school AS (
  SELECT DISTINCT participant_id FROM linkages
  WHERE lower(linkage_type) LIKE '%education%' AND start_date <= DATE '2025-12-31' AND end_status IS NULL
    AND (end_date IS NULL OR end_date > DATE '2025-12-31')
),
p AS (
  SELECT CASE WHEN pe.gender IS NULL OR trim(pe.gender) = '' THEN 'missing'
              WHEN lower(trim(pe.gender)) = 'male' THEN 'male' WHEN lower(trim(pe.gender)) = 'female' THEN 'female'
              ELSE 'other' END AS gender,
         c.participant_id IN (SELECT participant_id FROM school) AS s
  FROM gclients c LEFT JOIN participants pe ON pe.participant_id = c.participant_id WHERE c.is_new
),
genders AS (SELECT * FROM (VALUES ('male'), ('female'), ('other'), ('missing')) t(gender))
SELECT x.gender, count(p.gender) FILTER (WHERE p.s) AS in_school, count(p.gender) FILTER (WHERE NOT p.s) AS not_in_school
FROM genders x LEFT JOIN p ON p.gender = x.gender GROUP BY x.gender
"""

PARTNER_LINKAGES_SQL = f"""
WITH {GRANT_COHORT_CTE},
l AS (SELECT * FROM linkages WHERE linked_date <= DATE '2025-12-31'
        AND (end_date IS NULL OR end_date >= DATE '2025-01-01')
        AND participant_id IN (SELECT participant_id FROM gclients))
SELECT lower(trim(linkage_type)) AS linkage_type,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(internal_external)) = 'internal'
                                               AND start_date IS NOT NULL) AS clients_provided,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(internal_external)) = 'external'
                                               AND lower(trim(client_initiated)) = 'agency staff'
                                               AND linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
         AS clients_referred,
       nullif(string_agg(DISTINCT trim(linkage_org), ', ' ORDER BY trim(linkage_org)), '') AS partners
FROM l GROUP BY 1
"""

NEIGHBORHOOD_AUDIT_SQL = f"""
WITH {GRANT_COHORT_CTE},
clients AS (SELECT participant_id FROM participants WHERE participant_id IN (SELECT participant_id FROM gclients)),
addr AS (SELECT participant_id, unnest(addresses) AS a FROM participants
         WHERE participant_id IN (SELECT participant_id FROM clients)),
ranked AS (
  SELECT participant_id, a, row_number() OVER (
    PARTITION BY participant_id
    ORDER BY coalesce(a.primary_address = 1, false) DESC, a.address_id DESC NULLS LAST,
             a.legacy_address_id DESC NULLS LAST) AS rn
  FROM addr
)
SELECT c.participant_id, r.a.community AS community
FROM clients c LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.participant_id = c.participant_id
"""

NEW_CLIENT_AGE_GENDER_SQL = f"""
WITH {GRANT_COHORT_CTE},
p AS (
  SELECT CASE WHEN pe.birth_date IS NULL THEN 'MISSING'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 13 THEN '13 and under'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 15 THEN '14-15'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 17 THEN '16-17'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 20 THEN '18-20'
              WHEN {_AGE.replace('birth_date', 'pe.birth_date')} <= 24 THEN '21-24' ELSE '25+' END AS band,
         CASE WHEN pe.gender IS NULL OR trim(pe.gender) = '' THEN 'missing'
              WHEN lower(trim(pe.gender)) = 'male' THEN 'male' WHEN lower(trim(pe.gender)) = 'female' THEN 'female'
              ELSE 'other' END AS g
  FROM gclients c LEFT JOIN participants pe ON pe.participant_id = c.participant_id WHERE c.is_new
),
bands AS (SELECT * FROM (VALUES ('13 and under'), ('14-15'), ('16-17'), ('18-20'), ('21-24'), ('25+'), ('MISSING'))
          t(band))
SELECT b.band, count(p.band) FILTER (WHERE p.g = 'male') AS male, count(p.band) FILTER (WHERE p.g = 'female') AS female,
       count(p.band) FILTER (WHERE p.g = 'other') AS other, count(p.band) FILTER (WHERE p.g = 'missing') AS missing
FROM bands b LEFT JOIN p ON p.band = b.band GROUP BY b.band
"""

ACCESS_TO_JUSTICE_INTAKE_SQL = f"""
WITH {LINKED_CASES_CTE},
addr AS (SELECT participant_id, unnest(addresses) AS a FROM participants),
best AS (
  SELECT participant_id, a.zip AS zip FROM (
    SELECT participant_id, a, row_number() OVER (
      PARTITION BY participant_id
      ORDER BY coalesce(a.primary_address = 1, false) DESC, a.address_id DESC NULLS LAST,
               a.legacy_address_id DESC NULLS LAST) AS rn
    FROM addr
  ) WHERE rn = 1
)
SELECT DISTINCT 'LS Intake' AS import_type, 'January' AS reporting_month, c.participant_id,
       CAST(NULL AS VARCHAR) AS assessment_location, c.case_start AS intake_date,
       CASE WHEN lower(c.juvenile_adult) LIKE '%adult%' THEN 'Criminal-Adult'
            WHEN lower(c.juvenile_adult) LIKE '%juv%' THEN 'Criminal-Juvenile' ELSE c.juvenile_adult END AS case_type,
       c.case_type AS case_subtype, pe.gender,
       CASE WHEN lower(trim(pe.race)) LIKE 'black%' THEN 'Black/African American'
            WHEN lower(pe.race) LIKE '%indian%' THEN 'American Indian/AK Native'
            WHEN lower(trim(pe.race)) LIKE 'multiple%' THEN 'Multiple Races' ELSE 'other' END AS race,
       CASE WHEN lower(trim(pe.ethnicity)) LIKE 'not%' THEN 'No' ELSE 'Yes' END AS hispanic_latino,
       b.zip, c.mycase_id, c.legal_id, c.mycase_name
FROM linked_cases c LEFT JOIN participants pe ON pe.participant_id = c.participant_id
LEFT JOIN best b ON b.participant_id = c.participant_id
WHERE c.case_start BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

ACCESS_TO_JUSTICE_IMPORT_SQL = f"""
WITH {LINKED_CASES_CTE},
addr AS (SELECT participant_id, unnest(addresses) AS a FROM participants),
best AS (
  SELECT participant_id, a.zip AS zip FROM (
    SELECT participant_id, a, row_number() OVER (
      PARTITION BY participant_id
      ORDER BY coalesce(a.primary_address = 1, false) DESC, a.address_id DESC NULLS LAST,
               a.legacy_address_id DESC NULLS LAST) AS rn
    FROM addr
  ) WHERE rn = 1
),
recent AS (
  SELECT participant_id, max(linked_date) AS start_date FROM linkages
  WHERE lower(trim(client_initiated)) = 'agency staff' AND linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY participant_id
),
newest_open AS (SELECT participant_id, max(mycase_id) AS mycase_id FROM linked_cases WHERE case_end IS NULL
                GROUP BY participant_id),
rows AS (
  SELECT 'Case' AS import_type, c.*, c.case_start AS start_date, c.case_outcome_date AS closing_date,
         c.case_outcome AS service_provided, c.sentence AS outcome_general
  FROM linked_cases c WHERE c.case_outcome_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  UNION ALL
  SELECT 'Additional Support Services', c.*, r.start_date, CAST(NULL AS DATE), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR)
  FROM linked_cases c JOIN newest_open o ON o.participant_id = c.participant_id AND o.mycase_id = c.mycase_id
  JOIN recent r ON r.participant_id = c.participant_id
)
SELECT DISTINCT x.import_type, 'January' AS reporting_month, x.mycase_id, x.start_date, x.case_start AS date_filed,
       x.closing_date,
       CASE WHEN lower(x.juvenile_adult) LIKE '%adult%' THEN 'Criminal-Adult'
            WHEN lower(x.juvenile_adult) LIKE '%juv%' THEN 'Criminal-Juvenile' ELSE x.juvenile_adult END AS case_type,
       x.case_type AS case_subtype, x.service_provided, x.outcome_general, pe.gender,
       CASE WHEN lower(trim(pe.race)) LIKE 'black%' THEN 'Black/African American'
            WHEN lower(pe.race) LIKE '%indian%' THEN 'American Indian/AK Native'
            WHEN lower(trim(pe.race)) LIKE 'multiple%' THEN 'Multiple Races' ELSE 'other' END AS race,
       CASE WHEN lower(trim(pe.ethnicity)) LIKE 'not%' THEN 'No' ELSE 'Yes' END AS hispanic_latino,
       b.zip, 'yes' AS in_jurisdiction, CAST(NULL AS VARCHAR) AS notes
FROM rows x LEFT JOIN participants pe ON pe.participant_id = x.participant_id
LEFT JOIN best b ON b.participant_id = x.participant_id
"""

GRANT_STAFF_TIME_SQL = f"""
WITH lines AS ({FUNDING_INTERVALS_SQL}),
s AS (SELECT DISTINCT session_id, participant_id, lower(trim(service_type)) AS service_type, session_date, total_minutes
      FROM contact_sessions WHERE session_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND total_minutes > 0),
paid AS (
  SELECT DISTINCT s.*, coalesce(lower(trim(l.grant_type)), CASE WHEN l.grant_id IS NULL THEN 'no_grant' ELSE 'missing' END) AS g
  FROM s LEFT JOIN lines l ON l.grant_id IS NOT NULL AND l.participant_id = s.participant_id
    AND lower(trim(l.service_type)) = s.service_type AND coalesce(l.grant_start <= s.session_date, true)
    AND coalesce(l.grant_end >= s.session_date, true)
),
shares AS (SELECT *, total_minutes / count(*) OVER (PARTITION BY session_id) AS share FROM paid)
SELECT g AS grant_type, service_type, sum(share) / 60 AS hours, count(DISTINCT session_id) AS sessions,
       count(DISTINCT participant_id) AS clients
FROM shares GROUP BY g, service_type
"""
