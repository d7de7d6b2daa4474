"""Individual service plans and case-management follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import contains, dlit, in_window, is_, norm, ratio
from ..operators.bands import zero_fill
from ..operators.picks import top_one
from .cohorts import CM_SUMMARY_CTE, WINDOW_COHORT_CTE, case_management_summary, latest_plan, service_rows

GOAL_STATUSES = {"in progress": "in_progress", "completed": "completed", "discontinued": "discontinued",
                 "not yet started": "not_started"}


def plan_goal_tracker(ctx: Context) -> DataFrame:
    """Plan goals of case-management clients per domain, counted by status."""
    clients = service_rows(ctx, "case management").select("participant_id").distinct()
    goals = ctx.service_plans.join(clients, "participant_id", "left_semi").select(
        "goal_id", norm("goal_domain").alias("goal_domain"), norm("latest_status").alias("s"))
    return goals.groupBy("goal_domain").agg(
        *[F.count_distinct(F.when(F.col("s") == k, F.col("goal_id"))).alias(v) for k, v in GOAL_STATUSES.items()])


def _latest_custody(ctx: Context) -> DataFrame:
    top = F.expr("array_max(transform(custody_history, h -> named_struct('id', h.custody_status_id, 'h', h))).h")
    return ctx.participants.select(
        "participant_id", F.coalesce(norm(top["custody_status"]), F.lit("missing")).alias("custody_status"))


def plan_assessment_tracker(ctx: Context, cutoff_days: int = 45) -> DataFrame:
    """Per case-management client: days in service, latest assessment, custody
    and plan, and whether plan and assessment are required and done."""
    svc = top_one(service_rows(ctx, "case management"), "participant_id",
                  [F.col("service_start").desc(), F.col("service_id").desc()])
    assm = ctx.assessments.filter(is_("assessment_type", "assm") & (F.col("assessment_date") <= dlit(ctx.t2))).groupBy(
        "participant_id").agg(F.max("assessment_date").alias("latest_assm"))
    plans = ctx.service_plans.groupBy("participant_id").agg(F.max("isp_start").alias("isp_start"))
    out = svc.join(assm, "participant_id", "left").join(_latest_custody(ctx), "participant_id", "left").join(
        plans, "participant_id", "left")
    days = F.datediff(F.coalesce("service_end", dlit(ctx.t2)), F.col("service_start"))
    custody = F.coalesce("custody_status", F.lit("missing"))
    requirement = F.when((custody == "in custody") | F.coalesce(days <= cutoff_days, F.lit(False)), "optional").otherwise(
        "required")
    a, i = F.col("latest_assm").isNotNull(), F.col("isp_start").isNotNull()
    completion = F.when(a & i, "both").when(a, "assm only").when(i, "isp only").otherwise("neither")
    return out.select("participant_id", "service_id", days.alias("days_in_service"), "latest_assm",
                      custody.alias("custody_status"), "isp_start", requirement.alias("requirement"),
                      completion.alias("completion"))


PLAN_BANDS = ("Missing", "0%", "0-50%", "50-100%", "100%")


def discharged_plan_completion(ctx: Context) -> DataFrame:
    """Case-management clients discharged in the window, by share of plan goals completed."""
    t1, t2 = ctx.t1, ctx.t2
    clients = service_rows(ctx, "case management").filter(
        in_window("service_end", t1, t2) | in_window("program_end", t1, t2)).select("participant_id").distinct()
    plan = latest_plan(ctx).select("participant_id", "isp_id")
    goals = ctx.service_plans.groupBy("isp_id").agg(
        F.count_distinct("goal_id").alias("n"),
        F.count_distinct(F.when(is_("latest_status", "completed"), F.col("goal_id"))).alias("done"))
    share = ratio("done", "n")
    band = (F.when(share.isNull(), "Missing").when(share == 0, "0%").when(share < 0.5, "0-50%")
            .when(share < 1, "50-100%").otherwise("100%"))
    per = clients.join(plan, "participant_id", "left").join(goals, "isp_id", "left").select(band.alias("band"))
    counts = per.groupBy("band").agg(F.count(F.lit(1)).alias("clients"))
    return zero_fill(ctx.spark, counts, "band", PLAN_BANDS, ["clients"])


def missing_plan(ctx: Context) -> DataFrame:
    """Open case-management services whose client has no service plan."""
    return case_management_summary(ctx).filter(F.col("isp_start").isNull()).select(
        "participant_id", "service_id", "linkages_count", "sessions_count")


def stale_contacts_30_days(ctx: Context, successful_sessions: bool = True) -> DataFrame:
    """Open case-management services with no linkage, plan update or session in
    the 31 days before the window start."""
    s = case_management_summary(ctx)
    contact = "latest_session" if successful_sessions else "latest_attempt"
    cutoff = F.date_sub(dlit(ctx.t1), 31)

    def stale(c):
        return F.col(c).isNull() | (F.col(c) < cutoff)

    return s.filter(stale("latest_linkage") & stale("latest_isp_update") & stale(contact)).select(
        "participant_id", "service_id", "latest_linkage", "latest_isp_update", F.col(contact).alias("latest_contact"))


def cm_closures(ctx: Context) -> DataFrame:
    """Clients whose case-management service closed in the window, per case
    manager ever assigned to them."""
    closed = ctx.services.filter(is_("service_type", "case management") & in_window("service_end", ctx.t1, ctx.t2)).select(
        "participant_id").distinct()
    managers = ctx.staff_assignments.filter(contains("staff_type", "case manager") & F.col("full_name").isNotNull()).select(
        "participant_id", "full_name").distinct()
    return closed.join(managers, "participant_id", "left").groupBy("full_name").agg(
        F.count_distinct("participant_id").alias("clients"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31.

CM_CLOSURES_SQL = """
WITH closed AS (
  SELECT DISTINCT participant_id FROM services
  WHERE lower(trim(service_type)) = 'case management' AND service_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
managers AS (
  SELECT DISTINCT participant_id, full_name FROM staff_assignments
  WHERE lower(staff_type) LIKE '%case manager%' AND full_name IS NOT NULL
)
SELECT m.full_name, count(DISTINCT c.participant_id) AS clients
FROM closed c LEFT JOIN managers m ON m.participant_id = c.participant_id
GROUP BY m.full_name
"""

_CM_ANY = """
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'case management')"""

PLAN_GOAL_TRACKER_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CM_ANY},
g AS (SELECT goal_id, lower(trim(goal_domain)) AS d, lower(trim(latest_status)) AS s FROM service_plans
      WHERE participant_id IN (SELECT participant_id FROM clients))
SELECT d AS goal_domain,
       count(DISTINCT goal_id) FILTER (WHERE s = 'in progress') AS in_progress,
       count(DISTINCT goal_id) FILTER (WHERE s = 'completed') AS completed,
       count(DISTINCT goal_id) FILTER (WHERE s = 'discontinued') AS discontinued,
       count(DISTINCT goal_id) FILTER (WHERE s = 'not yet started') AS not_started
FROM g GROUP BY d
"""

DISCHARGED_PLAN_COMPLETION_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (
  SELECT DISTINCT participant_id FROM cohort
  WHERE lower(trim(service_type)) = 'case management'
    AND (service_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
         OR program_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
),
plan AS (
  SELECT participant_id, isp_id FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY isp_start DESC NULLS LAST, isp_id DESC) AS rn
    FROM (SELECT DISTINCT participant_id, isp_id, isp_start FROM service_plans)
  ) WHERE rn = 1
),
goals AS (
  SELECT isp_id, count(DISTINCT goal_id) AS n,
         count(DISTINCT goal_id) FILTER (WHERE lower(trim(latest_status)) = 'completed') AS done
  FROM service_plans GROUP BY isp_id
),
per AS (
  SELECT CASE WHEN g.n IS NULL OR g.n = 0 THEN 'Missing' WHEN g.done = 0 THEN '0%'
              WHEN g.done * 1.0 / g.n < 0.5 THEN '0-50%' WHEN g.done * 1.0 / g.n < 1 THEN '50-100%'
              ELSE '100%' END AS band
  FROM clients c LEFT JOIN plan p ON p.participant_id = c.participant_id LEFT JOIN goals g ON g.isp_id = p.isp_id
),
bands AS (SELECT * FROM (VALUES ('Missing'), ('0%'), ('0-50%'), ('50-100%'), ('100%')) t(band))
SELECT b.band, count(per.band) AS clients FROM bands b LEFT JOIN per ON per.band = b.band GROUP BY b.band
"""

MISSING_PLAN_SQL = f"""
WITH {CM_SUMMARY_CTE}
SELECT participant_id, service_id, linkages_count, sessions_count FROM cm_summary WHERE isp_start IS NULL
"""

STALE_CONTACTS_30_DAYS_SQL = f"""
WITH {CM_SUMMARY_CTE}
SELECT participant_id, service_id, latest_linkage, latest_isp_update, latest_session AS latest_contact
FROM cm_summary
WHERE (latest_linkage IS NULL OR latest_linkage < DATE '2024-12-01')
  AND (latest_isp_update IS NULL OR latest_isp_update < DATE '2024-12-01')
  AND (latest_session IS NULL OR latest_session < DATE '2024-12-01')
"""

PLAN_ASSESSMENT_TRACKER_SQL = f"""
WITH {WINDOW_COHORT_CTE},
svc AS (
  SELECT participant_id, service_id, service_start, service_end FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY service_start DESC NULLS LAST, service_id DESC)
             AS rn
    FROM (SELECT DISTINCT participant_id, service_id, service_start, service_end FROM cohort
          WHERE lower(trim(service_type)) = 'case management')
  ) WHERE rn = 1
),
assm AS (SELECT participant_id, max(assessment_date) AS latest_assm FROM assessments
         WHERE lower(trim(assessment_type)) = 'assm' AND assessment_date <= DATE '2025-12-31' GROUP BY participant_id),
entries AS (SELECT participant_id, h.custody_status_id AS id, h.custody_status AS st
            FROM (SELECT participant_id, unnest(custody_history) AS h FROM participants)),
custody AS (
  SELECT participant_id, st FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY id DESC NULLS LAST) AS rn FROM entries
  ) WHERE rn = 1
),
plans AS (SELECT participant_id, max(isp_start) AS isp_start FROM service_plans GROUP BY participant_id),
f AS (
  SELECT s.participant_id, s.service_id,
         datediff('day', s.service_start, coalesce(s.service_end, DATE '2025-12-31')) AS days,
         a.latest_assm, coalesce(lower(trim(c.st)), 'missing') AS custody_status, p.isp_start
  FROM svc s LEFT JOIN assm a ON a.participant_id = s.participant_id
  LEFT JOIN custody c ON c.participant_id = s.participant_id LEFT JOIN plans p ON p.participant_id = s.participant_id
)
SELECT participant_id, service_id, CAST(days AS INTEGER) AS days_in_service, latest_assm, custody_status, isp_start,
       CASE WHEN custody_status = 'in custody' OR coalesce(days <= 45, false) THEN 'optional' ELSE 'required' END
         AS requirement,
       CASE WHEN latest_assm IS NOT NULL AND isp_start IS NOT NULL THEN 'both' WHEN latest_assm IS NOT NULL THEN 'assm only'
            WHEN isp_start IS NOT NULL THEN 'isp only' ELSE 'neither' END AS completion
FROM f
"""
