"""Demographics of the cohort: custody, address, age, race and gender,
education and employment status.

Per-client picks from nested lists (best address, current custody status) are
evaluated inside each participant row, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import contains, dlit, in_window, label, norm, whole_years
from ..operators.bands import band_of
from .audits import best_address, latest_intake
from .cohorts import WINDOW_COHORT_CTE, cohort, cohort_clients, stint_count


def _cohort_starts(ctx: Context) -> DataFrame:
    return cohort(ctx).groupBy("participant_id").agg(F.min("program_start").alias("program_start"))


def custody_status(ctx: Context) -> DataFrame:
    """Each cohort client's current custody status.

    Taken from the entry with the largest id among those dated on or after the
    client's earliest cohort program start minus 90 days (all entries for a
    client with exactly one stint); ``missing`` when there is none.
    """

    def build():
        starts = _cohort_starts(ctx).join(stint_count(ctx), "participant_id", "left")
        people = ctx.participants.select("participant_id", "custody_history", "case_managers", "outreach_workers",
                                         "attorneys")
        base = starts.join(people, "participant_id", "left")
        cutoff = F.date_sub("program_start", 90)
        cand = F.filter("custody_history", lambda h: F.coalesce(F.col("stints") == 1, F.lit(False))
                        | F.coalesce(h["custody_status_date"] >= cutoff, F.lit(False)))
        top = F.array_max(F.transform(cand, lambda h: F.struct(h["custody_status_id"].alias("id"), h.alias("h"))))
        status = F.coalesce(norm(top["h"]["custody_status"]), F.lit("missing"))
        return base.select("participant_id", status.alias("custody_status"), "case_managers", "outreach_workers",
                           "attorneys")

    return ctx.derived("custody_status", build)


def custody_status_summary(ctx: Context) -> DataFrame:
    """Cohort clients by current custody status."""
    return custody_status(ctx).groupBy("custody_status").agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


def custody_status_roster(ctx: Context, status: str = "in custody") -> DataFrame:
    """Cohort clients whose current custody status is ``status``, with their staff."""
    return custody_status(ctx).filter(F.col("custody_status") == status.strip().lower()).select(
        "participant_id", "custody_status", "case_managers", "outreach_workers", "attorneys")


def _new_clients(ctx: Context) -> DataFrame:
    return cohort(ctx).filter(in_window("program_start", ctx.t1, ctx.t2)).select("participant_id").distinct()


def address_demographics(ctx: Context, group_by: str = "region", focus_communities=None,
                         new_clients: bool = False) -> DataFrame:
    """Cohort clients counted by the zip, community or region of their best address."""
    if group_by not in ("zip", "community", "region"):
        raise ValueError(f"group_by must be zip, community or region, not {group_by!r}")
    focus = tuple(focus_communities if focus_communities is not None else ctx.settings.focus_communities)
    clients = _new_clients(ctx) if new_clients else cohort_clients(ctx)
    addr = best_address(ctx.participants.join(clients, "participant_id", "left_semi"))
    value = F.trim(F.col(f"address.{group_by}"))
    if group_by == "region" and focus:
        com = F.col("address.community")
        value = F.when(norm(com).isin(*[f.strip().lower() for f in focus]), F.trim(com)).otherwise(value)
    value = F.when(value.isNull() | (value == ""), F.lit("missing")).otherwise(value)
    return addr.groupBy(value.alias("group_value")).agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


AGE_BASES = ("current", "at_enrollment", "at_start")


def age_bands(ctx: Context, age: int = 18) -> DataFrame:
    """Cohort clients per age band for age today, at enrolment and at the window start."""
    bands = [(f"under {age}", None, age - 1), (f"{age}-25", age, 25), ("over 25", 26, None)]
    labels = [b[0] for b in bands] + ["missing"]
    people = ctx.participants.select("participant_id", "birth_date")
    base = _cohort_starts(ctx).join(people, "participant_id", "left")
    b = F.col("birth_date")
    ages = {
        "current": whole_years(b, dlit(ctx.as_of)),
        "at_enrollment": F.floor(F.datediff("program_start", b) / 365),
        "at_start": F.floor(F.datediff(dlit(ctx.t1), b) / 365),
    }
    # A birth date with no enrolment start still has an age today; a NULL
    # start with a known birth date cannot be banded and counts as missing.
    long = base.select("participant_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("age_basis"), band_of(v, bands, missing="missing", otherwise="missing").alias("band"))
        for k, v in ages.items()])).alias("r")).select("participant_id", "r.age_basis", "r.band")
    counts = long.groupBy("age_basis", "band").agg(F.count_distinct("participant_id").alias("clients"))
    grid = ctx.spark.createDataFrame([(a, lab) for a in AGE_BASES for lab in labels], "age_basis string, band string")
    return grid.join(counts, ["age_basis", "band"], "left").select(
        "age_basis", "band", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))


def race_gender_counts(ctx: Context, new_clients: bool = False) -> DataFrame:
    """Cohort clients counted by race and by gender (labels ignore case)."""
    clients = _new_clients(ctx) if new_clients else cohort_clients(ctx)
    people = ctx.participants.select("participant_id", "race", "gender").join(clients, "participant_id", "left_semi")
    long = people.select("participant_id", F.explode(F.array(
        F.struct(F.lit("race").alias("dimension"), label("race").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), label("gender").alias("value")),
    )).alias("r")).select("participant_id", "r.dimension", "r.value")
    return long.groupBy("dimension", "value").agg(F.count_distinct("participant_id").alias("clients"))


def edu_employ_status(ctx: Context) -> DataFrame:
    """Per cohort client, employment and school status at the window end:
    from a started linkage when there is one, else from the latest intake."""
    t2 = dlit(ctx.t2)
    links = ctx.linkages.filter(F.col("start_date") <= t2).select(
        "participant_id", "linkage_id", "end_date",
        contains("linkage_type", "employment").alias("job"), contains("linkage_type", "education").alias("school"))
    open_at = F.col("end_date").isNull() | (F.col("end_date") > t2)
    choice = F.struct(open_at.alias("open"), F.col("end_date"), F.col("linkage_id"))
    per = links.groupBy("participant_id").agg(
        F.max(F.when(F.col("job"), choice)).alias("job"), F.max(F.when(F.col("school"), choice)).alias("school"))
    intake = latest_intake(ctx, on_or_before=ctx.t2).select("participant_id", "intake")
    base = cohort_clients(ctx).join(per, "participant_id", "left").join(intake, "participant_id", "left")

    def status(kind, answer):
        return F.when(F.col(kind).isNull(), norm(f"intake.{answer}")).when(F.col(f"{kind}.open"), "yes").otherwise("no")

    return base.select(
        "participant_id", status("job", "currently_employed").alias("employed"),
        status("school", "currently_enrolled").alias("enrolled"),
        norm("intake.have_diploma_ged").alias("have_diploma_ged"),
        norm("intake.last_grade_completed").alias("last_grade_completed"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

RACE_GENDER_COUNTS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
people AS (SELECT * FROM participants WHERE participant_id IN (SELECT participant_id FROM cohort))
SELECT 'race' AS dimension,
       CASE WHEN race IS NULL OR trim(race) = '' THEN 'missing' ELSE lower(trim(race)) END AS value,
       count(DISTINCT participant_id) AS clients
FROM people GROUP BY 2
UNION ALL
SELECT 'gender',
       CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'missing' ELSE lower(trim(gender)) END,
       count(DISTINCT participant_id)
FROM people GROUP BY 2
"""

AGE_BANDS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
starts AS (SELECT participant_id, min(program_start) AS program_start FROM cohort GROUP BY participant_id),
base AS (SELECT s.participant_id, s.program_start, pe.birth_date FROM starts s
         LEFT JOIN participants pe ON pe.participant_id = s.participant_id),
ages AS (
  SELECT participant_id,
         CAST(trunc((((year(DATE '2026-01-15') - year(birth_date)) * 12 + month(DATE '2026-01-15') - month(birth_date)
               - CASE WHEN DATE '2026-01-15' >= birth_date AND day(DATE '2026-01-15') < day(birth_date) THEN 1 ELSE 0 END
               + CASE WHEN DATE '2026-01-15' < birth_date AND day(DATE '2026-01-15') > day(birth_date) THEN 1 ELSE 0 END)
               / 12.0)) AS INTEGER) AS current,
         floor(datediff('day', birth_date, program_start) / 365) AS at_enrollment,
         floor(datediff('day', birth_date, DATE '2025-01-01') / 365) AS at_start
  FROM base
),
long AS (
  SELECT participant_id, 'current' AS age_basis, current AS age FROM ages
  UNION ALL SELECT participant_id, 'at_enrollment', at_enrollment FROM ages
  UNION ALL SELECT participant_id, 'at_start', at_start FROM ages
),
banded AS (
  SELECT participant_id, age_basis,
         CASE WHEN age IS NULL THEN 'missing' WHEN age <= 17 THEN 'under 18' WHEN age <= 25 THEN '18-25'
              ELSE 'over 25' END AS band
  FROM long
),
grid AS (
  SELECT * FROM (VALUES ('current'), ('at_enrollment'), ('at_start')) a(age_basis),
                (VALUES ('under 18'), ('18-25'), ('over 25'), ('missing')) b(band)
)
SELECT g.age_basis, g.band, count(DISTINCT x.participant_id) AS clients
FROM grid g LEFT JOIN banded x ON x.age_basis = g.age_basis AND x.band = g.band
GROUP BY g.age_basis, g.band
"""

ADDRESS_DEMOGRAPHICS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT participant_id FROM participants WHERE participant_id IN (SELECT participant_id FROM cohort)),
addr AS (SELECT participant_id, unnest(addresses) AS a FROM participants
         WHERE participant_id IN (SELECT participant_id FROM clients)),
ranked AS (
  SELECT participant_id, a, row_number() OVER (
    PARTITION BY participant_id
    ORDER BY coalesce(a.primary_address = 1, false) DESC, a.address_id DESC NULLS LAST,
             a.legacy_address_id DESC NULLS LAST) AS rn
  FROM addr
),
best AS (SELECT participant_id, trim(a.region) AS v FROM ranked WHERE rn = 1)
SELECT CASE WHEN b.v IS NULL OR b.v = '' THEN 'missing' ELSE b.v END AS group_value, count(*) AS clients
FROM clients c LEFT JOIN best b ON b.participant_id = c.participant_id GROUP BY 1
"""

CUSTODY_STATUS_SUMMARY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
starts AS (SELECT participant_id, min(program_start) AS program_start FROM cohort GROUP BY participant_id),
ordered AS (
  SELECT participant_id, program_start, program_end,
         lag(program_end) OVER (PARTITION BY participant_id ORDER BY program_start, program_id) AS prev_end
  FROM programs WHERE program_start IS NOT NULL
),
stints AS (
  SELECT participant_id, 1 + count(*) FILTER (WHERE prev_end IS NOT NULL AND program_start > prev_end) AS n
  FROM ordered GROUP BY participant_id
),
entries AS (SELECT participant_id, unnest(custody_history) AS h FROM participants),
cand AS (
  SELECT e.participant_id, e.h.custody_status_id AS id, e.h.custody_status AS st
  FROM entries e JOIN starts s ON s.participant_id = e.participant_id
  LEFT JOIN stints n ON n.participant_id = e.participant_id
  WHERE coalesce(n.n = 1, false)
     OR coalesce(e.h.custody_status_date >= CAST(s.program_start - INTERVAL 90 DAY AS DATE), false)
),
top AS (
  SELECT participant_id, st FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY id DESC NULLS LAST) AS rn FROM cand
  ) WHERE rn = 1
)
SELECT coalesce(lower(trim(t.st)), 'missing') AS custody_status, count(*) AS clients
FROM starts s LEFT JOIN top t ON t.participant_id = s.participant_id GROUP BY 1
"""

CUSTODY_STATUS_ROSTER_SQL = CUSTODY_STATUS_SUMMARY_SQL.replace(
    """SELECT coalesce(lower(trim(t.st)), 'missing') AS custody_status, count(*) AS clients
FROM starts s LEFT JOIN top t ON t.participant_id = s.participant_id GROUP BY 1""",
    """SELECT s.participant_id, coalesce(lower(trim(t.st)), 'missing') AS custody_status, pe.case_managers,
       pe.outreach_workers, pe.attorneys
FROM starts s LEFT JOIN top t ON t.participant_id = s.participant_id
LEFT JOIN participants pe ON pe.participant_id = s.participant_id
WHERE coalesce(lower(trim(t.st)), 'missing') = 'in custody'""")

EDU_EMPLOY_STATUS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort),
links AS (
  SELECT participant_id,
         bool_or(lower(linkage_type) LIKE '%employment%') AS has_job,
         bool_or(lower(linkage_type) LIKE '%employment%' AND (end_date IS NULL OR end_date > DATE '2025-12-31')) AS job_open,
         bool_or(lower(linkage_type) LIKE '%education%') AS has_school,
         bool_or(lower(linkage_type) LIKE '%education%' AND (end_date IS NULL OR end_date > DATE '2025-12-31'))
           AS school_open
  FROM linkages WHERE start_date <= DATE '2025-12-31' GROUP BY participant_id
),
intake AS (
  SELECT participant_id, intake FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY assessment_date DESC, assessment_id DESC) AS rn
    FROM assessments
    WHERE lower(trim(assessment_type)) = 'intake' AND assessment_date IS NOT NULL
      AND assessment_date <= DATE '2025-12-31'
  ) WHERE rn = 1
)
SELECT c.participant_id,
       CASE WHEN coalesce(l.has_job, false) THEN CASE WHEN l.job_open THEN 'yes' ELSE 'no' END
            ELSE lower(trim(i.intake.currently_employed)) END AS employed,
       CASE WHEN coalesce(l.has_school, false) THEN CASE WHEN l.school_open THEN 'yes' ELSE 'no' END
            ELSE lower(trim(i.intake.currently_enrolled)) END AS enrolled,
       lower(trim(i.intake.have_diploma_ged)) AS have_diploma_ged,
       lower(trim(i.intake.last_grade_completed)) AS last_grade_completed
FROM clients c LEFT JOIN links l ON l.participant_id = c.participant_id
LEFT JOIN intake i ON i.participant_id = c.participant_id
"""
