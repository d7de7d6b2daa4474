"""Enrolment metrics: counts, bundles, caseloads, flow and monthly series.

Monthly series never join rows to a month table: each row computes the
contiguous range of months it is live in and explodes only those, so the work
is one pass over the rows plus a grouped distinct count.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import dlit, in_window, label_null_only, norm, overlaps, sorted_list
from .cohorts import STINTS_CTE, WINDOW_COHORT_CTE, cohort, cohort_clients, enrollment_stints, funding_intervals

DIMENSIONS = ("program_type", "service_type", "grant_type")
_LEVEL_DATES = {
    "program_type": ("program_start", "program_end"),
    "service_type": ("service_start", "service_end"),
    "grant_type": ("grant_start", "grant_end"),
}


def _dims(dimensions) -> tuple[str, ...]:
    if isinstance(dimensions, str):
        dimensions = (dimensions,)
    dims = tuple(dimensions or ())
    for d in dims:
        if d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}")
    return dims


def enrollment_counts(ctx: Context, dimensions: Sequence[str] = ("program_type",)) -> DataFrame:
    """Distinct clients in the cohort, overall or by any mix of program,
    service and grant type."""
    dims = _dims(dimensions)
    counts = cohort(ctx).groupBy(*(label_null_only(d).alias(d) for d in dims)).agg(
        F.count_distinct("participant_id").alias("clients"))
    return counts.select(*(F.col(d) if d in dims else F.lit(None).cast("string").alias(d) for d in DIMENSIONS), "clients")


def enrollment_bundles(ctx: Context, level: str = "program") -> DataFrame:
    """Clients per combination of program (service, grant) types held together
    among rows not ended before the window."""
    if level not in ("program", "service", "grant"):
        raise ValueError(f"unknown level {level!r}")
    end = F.col(f"{level}_end")
    rows = cohort(ctx).filter(end.isNull() | (end >= dlit(ctx.t1))).select(
        "participant_id", norm(f"{level}_type").alias("t")).filter(F.col("t").isNotNull())
    per_client = rows.groupBy("participant_id").agg(sorted_list(F.collect_set("t")).alias("bundle"))
    return per_client.filter(F.col("bundle").isNotNull()).groupBy("bundle").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"))


def program_exclusivity(ctx: Context) -> DataFrame:
    """Per program type, clients enrolled only in it versus also in others."""
    end = F.col("program_end")
    rows = cohort(ctx).filter(end.isNull() | (end >= dlit(ctx.t1))).select(
        "participant_id", norm("program_type").alias("program_type")).filter(F.col("program_type").isNotNull()).distinct()
    n = rows.groupBy("participant_id").agg(F.count(F.lit(1)).alias("_n"))
    return rows.join(n, "participant_id").groupBy("program_type").agg(
        F.count_if(F.col("_n") == 1).cast("bigint").alias("only_this"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("with_others"))


def staff_caseloads(ctx: Context) -> DataFrame:
    """Cohort clients per service type and staff member assigned during the window."""
    svc = cohort(ctx).filter(F.col("service_id").isNotNull()).select(
        "participant_id", "service_id", norm("service_type").alias("service_type")).distinct()
    staff = ctx.staff_assignments.filter(
        F.col("full_name").isNotNull() & overlaps("staff_start_date", "staff_end_date", ctx.t1, ctx.t2)).select(
        "participant_id", "service_id", "full_name")
    return svc.join(staff, ["participant_id", "service_id"]).groupBy("service_type", "full_name").agg(
        F.count_distinct("participant_id").alias("clients"))


def enrollment_flow(ctx: Context) -> DataFrame:
    """Cohort clients who started, ended, did both or continued in the window,
    and leavers counted by their close reasons."""
    t1, t2 = ctx.t1, ctx.t2
    progs = cohort(ctx).select("participant_id", "program_id", "program_type", "program_start", "program_end").distinct()
    reasons = ctx.programs.select("program_id", "close_reason")
    progs = progs.join(reasons, "program_id", "left")
    ended = in_window("program_end", t1, t2)
    per = progs.groupBy("participant_id").agg(
        F.count_distinct(norm("program_type")).alias("n_types"),
        F.count_if(in_window("program_start", t1, t2)).alias("n_started"),
        F.count_if(ended).alias("n_ended"),
        F.collect_set(F.when(ended, F.trim("close_reason"))).alias("_reasons"),
    )
    n = F.col("n_types")
    status = (F.when((F.col("n_started") == n) & (F.col("n_ended") == n), "started_ended")
              .when(F.col("n_started") == n, "started").when(F.col("n_ended") == n, "ended").otherwise("continuing"))
    per = per.select("participant_id", status.alias("status"), "_reasons")
    by_status = per.groupBy(F.col("status").alias("category")).agg(F.count(F.lit(1)).alias("clients"))
    total = per.agg(F.count(F.lit(1)).alias("clients")).select(F.lit("TOTAL").alias("category"), "clients")
    leavers = per.filter(F.col("status").isin("ended", "started_ended")).select(
        F.concat(F.lit("reason: "), F.coalesce(sorted_list(F.col("_reasons"), "/"), F.lit("missing"))).alias("category"))
    by_reason = leavers.groupBy("category").agg(F.count(F.lit(1)).alias("clients"))
    out = by_status.unionByName(total).unionByName(by_reason)
    return out.select("category", F.col("clients").cast("bigint").alias("clients"))


def month_range(start: Column, end: Column, t1, t2) -> tuple[Column, Column, Column]:
    """(live, first_month, last_month) of an interval within the window.

    NULL bounds are open.  ``live`` is false when the interval misses the
    window; otherwise the interval touches exactly the months from
    ``first_month`` to ``last_month`` (an empty range when first > last).
    """
    s = F.coalesce(start, dlit(t1))
    e = F.coalesce(end, dlit(t2))
    live = overlaps(start, end, t1, t2)
    first = F.trunc(F.greatest(s, dlit(t1)), "month")
    last = F.trunc(F.least(e, dlit(t2)), "month")
    return live, first, last


def explode_months(df: DataFrame, first: Column, last: Column, t1) -> DataFrame:
    """One row per month from ``first`` to ``last``; ``month`` is the first day
    of the month clipped to the window start."""
    seq = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))
    return df.withColumn("_m", F.explode(seq)).withColumn("month", F.greatest(F.col("_m"), dlit(t1))).drop("_m")


def enrollment_monthly(ctx: Context, dimensions: Sequence[str] = ("program_type",)) -> DataFrame:
    """Distinct clients enrolled in each month of the window, by program,
    service or grant type, from the dated funding intervals (all clients)."""
    dims = _dims(dimensions)
    if not dims:
        raise ValueError("enrollment_monthly needs at least one dimension")
    rows = funding_intervals(ctx)
    live, firsts, lasts = F.lit(True), [], []
    for d in dims:
        s, e = _LEVEL_DATES[d]
        lv, f, la = month_range(F.col(s), F.col(e), ctx.t1, ctx.t2)
        live = live & lv
        firsts.append(f)
        lasts.append(la)
    first = F.greatest(*firsts) if len(firsts) > 1 else firsts[0]
    last = F.least(*lasts) if len(lasts) > 1 else lasts[0]
    keyed = rows.filter(live).select(
        "participant_id", *[norm(d).alias(d) if d in dims else F.lit(None).cast("string").alias(d) for d in DIMENSIONS],
        first.alias("_first"), last.alias("_last"))
    months = explode_months(keyed, F.col("_first"), F.col("_last"), ctx.t1)
    return months.groupBy("month", *DIMENSIONS).agg(F.count_distinct("participant_id").alias("clients"))


STINT_STATUSES = ("started", "ended", "started_ended", "continuing", "TOTAL", "TOTAL AT START")


def window_months(ctx: Context) -> DataFrame:
    """The calendar months meeting the window, each as its clipped first day."""
    one = ctx.spark.range(1)
    first, last = F.trunc(dlit(ctx.t1), "month"), F.trunc(dlit(ctx.t2), "month")
    return explode_months(one, first, last, ctx.t1).select("month")


def monthly_stint_flow(ctx: Context) -> DataFrame:
    """Per month of the window, cohort clients whose stints started, ended,
    did both or continued, with totals."""
    t1, t2 = ctx.t1, ctx.t2
    stints = enrollment_stints(ctx).join(cohort_clients(ctx), "participant_id", "left_semi")
    live, first, last = month_range(F.col("stint_start"), F.col("stint_end"), t1, t2)
    per_month = explode_months(stints.filter(live), first, last, t1)
    m_end = F.least(F.last_day("month"), dlit(t2))
    started = F.coalesce(F.col("stint_start").between(F.col("month"), m_end), F.lit(False))
    ended = F.coalesce(F.col("stint_end").between(F.col("month"), m_end), F.lit(False))
    status = (F.when(started & ended, "started_ended").when(started, "started").when(ended, "ended")
              .otherwise("continuing"))
    tagged = per_month.select("participant_id", "month", status.alias("status"))
    per = tagged.groupBy("month", "participant_id").agg(
        *[F.max((F.col("status") == s).cast("int")).alias(s) for s in STINT_STATUSES[:4]])
    counts = per.groupBy("month").agg(
        *[F.sum(s).alias(s) for s in STINT_STATUSES[:4]], F.count(F.lit(1)).alias("TOTAL"))
    counts = counts.withColumn("TOTAL AT START", F.col("continuing") + F.col("ended"))
    long = counts.select("month", F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(f"`{s}`").cast("bigint").alias("clients")) for s in STINT_STATUSES
    ])).alias("r")).select("month", "r.status", "r.clients")
    grid = window_months(ctx).select("month", F.explode(F.array(*[F.lit(s) for s in STINT_STATUSES])).alias("status"))
    return grid.join(long, ["month", "status"], "left").select(
        "month", "status", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

ENROLLMENT_COUNTS_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT coalesce(lower(trim(program_type)), 'missing') AS program_type, CAST(NULL AS VARCHAR) AS service_type,
       CAST(NULL AS VARCHAR) AS grant_type, count(DISTINCT participant_id) AS clients
FROM cohort GROUP BY 1
"""

ENROLLMENT_BUNDLES_SQL = f"""
WITH {WINDOW_COHORT_CTE},
labels AS (
  SELECT DISTINCT participant_id, lower(trim(program_type)) AS t FROM cohort
  WHERE (program_end IS NULL OR program_end >= DATE '2025-01-01') AND program_type IS NOT NULL
),
bundles AS (SELECT participant_id, string_agg(t, ', ' ORDER BY t) AS bundle FROM labels GROUP BY participant_id)
SELECT bundle, count(*) AS clients FROM bundles GROUP BY bundle
"""

PROGRAM_EXCLUSIVITY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
types AS (
  SELECT DISTINCT participant_id, lower(trim(program_type)) AS t FROM cohort
  WHERE (program_end IS NULL OR program_end >= DATE '2025-01-01') AND program_type IS NOT NULL
),
n AS (SELECT participant_id, count(*) AS n FROM types GROUP BY participant_id)
SELECT t AS program_type, count(*) FILTER (WHERE n = 1) AS only_this, count(*) FILTER (WHERE n > 1) AS with_others
FROM types JOIN n USING (participant_id) GROUP BY t
"""

STAFF_CASELOADS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
svc AS (SELECT DISTINCT participant_id, service_id, lower(trim(service_type)) AS service_type FROM cohort
        WHERE service_id IS NOT NULL)
SELECT svc.service_type, a.full_name, count(DISTINCT svc.participant_id) AS clients
FROM svc JOIN staff_assignments a ON a.participant_id = svc.participant_id AND a.service_id = svc.service_id
WHERE a.full_name IS NOT NULL
  AND (a.staff_start_date IS NULL OR a.staff_start_date <= DATE '2025-12-31')
  AND (a.staff_end_date IS NULL OR a.staff_end_date >= DATE '2025-01-01')
GROUP BY 1, 2
"""

ENROLLMENT_FLOW_SQL = f"""
WITH {WINDOW_COHORT_CTE},
progs AS (
  SELECT DISTINCT c.participant_id, c.program_id, c.program_type, c.program_start, c.program_end, p.close_reason
  FROM cohort c LEFT JOIN programs p ON p.program_id = c.program_id
),
per AS (
  SELECT participant_id, count(DISTINCT lower(trim(program_type))) AS n_types,
         count(*) FILTER (WHERE program_start BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS n_started,
         count(*) FILTER (WHERE program_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS n_ended,
         string_agg(DISTINCT trim(close_reason), '/' ORDER BY trim(close_reason))
           FILTER (WHERE program_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS reasons
  FROM progs GROUP BY participant_id
),
st AS (
  SELECT *, CASE WHEN n_started = n_types AND n_ended = n_types THEN 'started_ended'
                 WHEN n_started = n_types THEN 'started' WHEN n_ended = n_types THEN 'ended'
                 ELSE 'continuing' END AS status
  FROM per
)
SELECT status AS category, count(*) AS clients FROM st GROUP BY status
UNION ALL SELECT 'TOTAL', count(*) FROM st
UNION ALL
SELECT 'reason: ' || coalesce(nullif(reasons, ''), 'missing'), count(*) FROM st
WHERE status IN ('ended', 'started_ended') GROUP BY 1
"""

ENROLLMENT_MONTHLY_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
),
clipped AS (SELECT greatest(m, DATE '2025-01-01') AS m1, least(last_day(m), DATE '2025-12-31') AS m2 FROM months),
rows AS (SELECT participant_id, program_id, program_type, program_start, program_end FROM programs)
SELECT c.m1 AS month, lower(trim(r.program_type)) AS program_type, CAST(NULL AS VARCHAR) AS service_type,
       CAST(NULL AS VARCHAR) AS grant_type, count(DISTINCT r.participant_id) AS clients
FROM rows r JOIN clipped c
  ON (r.program_start IS NULL OR r.program_start <= c.m2) AND (r.program_end IS NULL OR r.program_end >= c.m1)
GROUP BY 1, 2
"""

MONTHLY_STINT_FLOW_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {STINTS_CTE},
months AS (
  SELECT greatest(CAST(m AS DATE), DATE '2025-01-01') AS m1, least(last_day(CAST(m AS DATE)), DATE '2025-12-31') AS m2
  FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
),
s AS (SELECT * FROM stints WHERE participant_id IN (SELECT participant_id FROM cohort)),
tagged AS (
  SELECT mo.m1 AS month, s.participant_id,
         coalesce(s.stint_start BETWEEN mo.m1 AND mo.m2, false) AS started,
         coalesce(s.stint_end BETWEEN mo.m1 AND mo.m2, false) AS ended
  FROM s JOIN months mo ON s.stint_start <= mo.m2 AND (s.stint_end IS NULL OR s.stint_end >= mo.m1)
),
st AS (
  SELECT month, participant_id,
         CASE WHEN started AND ended THEN 'started_ended' WHEN started THEN 'started' WHEN ended THEN 'ended'
              ELSE 'continuing' END AS status
  FROM tagged
),
counts AS (
  SELECT month, count(DISTINCT participant_id) FILTER (WHERE status = 'started') AS started,
         count(DISTINCT participant_id) FILTER (WHERE status = 'ended') AS ended,
         count(DISTINCT participant_id) FILTER (WHERE status = 'started_ended') AS started_ended,
         count(DISTINCT participant_id) FILTER (WHERE status = 'continuing') AS continuing,
         count(DISTINCT participant_id) AS total
  FROM st GROUP BY month
),
long AS (
  SELECT month, 'started' AS status, started AS clients FROM counts
  UNION ALL SELECT month, 'ended', ended FROM counts
  UNION ALL SELECT month, 'started_ended', started_ended FROM counts
  UNION ALL SELECT month, 'continuing', continuing FROM counts
  UNION ALL SELECT month, 'TOTAL', total FROM counts
  UNION ALL SELECT month, 'TOTAL AT START', continuing + ended FROM counts
),
grid AS (SELECT m1 AS month, x.status FROM months,
         (VALUES ('started'), ('ended'), ('started_ended'), ('continuing'), ('TOTAL'), ('TOTAL AT START')) x(status))
SELECT g.month, g.status, CAST(coalesce(l.clients, 0) AS BIGINT) AS clients
FROM grid g LEFT JOIN long l ON l.month = g.month AND l.status = g.status
"""
