"""Assessment metrics: domain scores, improvement, completion and trackers.

Distinct client counts are computed as per-client flags first (one shuffle on
the client key, with map-side partial aggregation), then summed per category,
rather than as many ``count(DISTINCT CASE ...)`` columns that would copy every
row once per distinct expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import contains, dlit, in_window, is_, norm, ratio
from ..operators.bands import zero_fill
from ..operators.picks import top_ties
from ..sources.tables import ASSM_DOMAINS
from .cohorts import WINDOW_COHORT_CTE, cohort, cohort_clients, service_rows

# Thirteen reported domains: the two education scores merge into one.
REPORT_DOMAINS = ("education",) + tuple(d for d in ASSM_DOMAINS if d not in ("edu_adult", "edu_juv"))


def _assm_forms(ctx: Context) -> DataFrame:
    return ctx.assessments.filter(is_("assessment_type", "assm") & F.col("assessment_date").isNotNull()).select(
        "participant_id", "assessment_id", "assessment_date", "assm")


def assm_domain_scores(ctx: Context, cutoff: int = 2, pick: str = "min") -> DataFrame:
    """Share of CHD and navigation clients scoring 1..cutoff in each domain on
    their first (or latest) 14-domain assessment since enrolment."""
    starts = cohort(ctx).filter(contains("program_type", "chd", "community navigation")).groupBy(
        "participant_id").agg(F.min("program_start").alias("program_start"))
    forms = _assm_forms(ctx).join(starts, "participant_id").filter(F.col("assessment_date") >= F.col("program_start"))
    order = F.col("assessment_date").asc() if pick == "min" else F.col("assessment_date").desc()
    picked = top_ties(forms, "participant_id", [order])
    scores = [F.struct(F.lit("education").alias("domain"),
                       F.coalesce("assm.edu_adult", "assm.edu_juv").alias("score"))]
    scores += [F.struct(F.lit(d).alias("domain"), F.col(f"assm.{d}").alias("score")) for d in REPORT_DOMAINS[1:]]
    long = picked.select("participant_id", F.explode(F.array(*scores)).alias("s")).select(
        "participant_id", "s.domain", "s.score")
    per_client = long.groupBy("domain", "participant_id").agg(
        F.max(F.col("score").between(1, cutoff).cast("int")).alias("low"),
        F.max(F.col("score").isNotNull().cast("int")).alias("scored"))
    counts = per_client.groupBy("domain").agg(
        F.sum("low").alias("clients_low"), F.sum("scored").alias("clients_scored"))
    out = zero_fill(ctx.spark, counts, "domain", REPORT_DOMAINS, ["clients_low", "clients_scored"])
    return out.select("domain", "clients_low", "clients_scored", ratio("clients_low", "clients_scored").alias("pct_low"))


def _assm_change(ctx: Context) -> DataFrame:
    """Per client, the number of 14-domain forms since enrolment (``n``), the
    ``first`` form's scores and the highest score of each domain (``max_*``)."""
    starts = cohort(ctx).filter(~is_("program_type", "rjcc")).groupBy("participant_id").agg(
        F.min("program_start").alias("program_start"))
    forms = _assm_forms(ctx).join(starts, "participant_id").filter(
        (F.col("assessment_date") >= F.col("program_start")) & (F.col("assm.sum") > 0))
    return forms.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("program_start").alias("program_start"),
        F.min_by("assm", F.struct("assessment_date", "assessment_id")).alias("first"),
        *[F.max(f"assm.{d}").alias(f"max_{d}") for d in (*ASSM_DOMAINS, "sum")],
    )


def assm_improvement(ctx: Context) -> DataFrame:
    """Clients reassessed on the 14-domain form and how many improved per domain.

    A domain improved when the client's highest score on any form exceeds the
    first form's score.
    """
    domains = [*ASSM_DOMAINS, "sum"]
    per_client = _assm_change(ctx)
    rows = F.array(*[F.struct(F.lit(d).alias("domain"), F.col(f"first.{d}").alias("base"),
                              F.col(f"max_{d}").alias("top")) for d in domains])
    long = per_client.filter(F.col("n") >= 2).select("participant_id", F.explode(rows).alias("r"))
    counts = long.filter(F.col("r.base").isNotNull()).groupBy(F.col("r.domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("clients_reassessed"),
        F.count_if(F.col("r.top") > F.col("r.base")).alias("clients_improved"))
    by_domain = zero_fill(ctx.spark, counts, "domain", domains, ["clients_reassessed", "clients_improved"])
    totals = per_client.agg(
        F.count_if(F.col("n") == 1).alias("one"), F.count_if(F.col("n") >= 2).alias("several"))
    extra = totals.select(F.explode(F.array(
        F.struct(F.lit("one assessment").alias("domain"), F.col("one").cast("bigint").alias("clients_reassessed")),
        F.struct(F.lit("several assessments").alias("domain"), F.col("several").cast("bigint").alias("clients_reassessed")),
    )).alias("r")).select("r.domain", "r.clients_reassessed", F.lit(None).cast("bigint").alias("clients_improved"))
    return by_domain.select("domain", "clients_reassessed", "clients_improved").unionByName(extra)


# Plan goal domains that the assessment names differently.
GOAL_SCORES = {"education (adult)": "edu_adult", "education (juvenile)": "edu_juv"}


def plan_goal_improvement(ctx: Context) -> DataFrame:
    """Reassessed clients with a plan goal in each domain, and how many of them
    improved their score in that domain; one more row covers any domain."""
    clients = _assm_change(ctx).filter(F.col("n") >= 2).select("participant_id", "program_start", F.array_compact(F.array(*[
        F.when(F.col(f"max_{d}") > F.col(f"first.{d}"), F.lit(d)) for d in ASSM_DOMAINS])).alias("improved"))
    domain = norm("goal_domain")
    score = F.replace(domain, F.lit(" "), F.lit("_"))
    for goal, name in GOAL_SCORES.items():
        score = F.when(domain == goal, name).otherwise(score)
    goals = ctx.service_plans.filter(F.col("goal_domain").isNotNull()).select(
        "participant_id", "isp_start", domain.alias("goal_domain"), score.alias("score"))
    per_goal = goals.join(clients, "participant_id").filter(F.col("isp_start") >= F.col("program_start")).groupBy(
        "goal_domain", "participant_id").agg(F.max(F.array_contains("improved", F.col("score"))).alias("better"))
    counts = [F.count(F.lit(1)).alias("clients"), F.count_if("better").alias("clients_improved")]
    anywhere = per_goal.groupBy("participant_id").agg(F.max("better").alias("better")).agg(*counts)
    return per_goal.groupBy("goal_domain").agg(*counts).unionByName(
        anywhere.select(F.lit("any domain").alias("goal_domain"), "*"))


OUTREACH_TYPES = ("Eligibility Screening", "Safety Assessment", "Safety Intervention")


def outreach_assessment_completion(ctx: Context) -> DataFrame:
    """Share of outreach clients assessed, and assessed within 31 days of their
    service start, per form type and by number of types."""
    clients = service_rows(ctx, "outreach").groupBy("participant_id").agg(F.min("service_start").alias("service_start"))
    t = norm("assessment_type")
    forms = ctx.assessments.filter(F.col("assessment_date").isNotNull() & t.isin(*[x.lower() for x in OUTREACH_TYPES])
                                   ).select("participant_id", t.alias("form"), "assessment_date")
    per_type = clients.join(forms, "participant_id").groupBy("participant_id", "form").agg(
        F.max(F.coalesce(F.abs(F.datediff("assessment_date", "service_start")) <= 31, F.lit(False)).cast("int")).alias("timely"))
    per_client = clients.join(
        per_type.groupBy("participant_id").agg(
            F.count(F.lit(1)).alias("n_assessed"), F.sum("timely").alias("n_timely"),
            *[F.max(F.when(F.col("form") == x.lower(), 1)).alias(f"a{i}") for i, x in enumerate(OUTREACH_TYPES)],
            *[F.max(F.when(F.col("form") == x.lower(), F.col("timely"))).alias(f"t{i}") for i, x in enumerate(OUTREACH_TYPES)],
        ), "participant_id", "left").fillna(0, subset=["n_assessed", "n_timely", "a0", "a1", "a2", "t0", "t1", "t2"])
    cats = []
    for i, x in enumerate(OUTREACH_TYPES):
        cats.append((x, F.col(f"a{i}") == 1, F.col(f"t{i}") == 1))
    cats.append(("any type", F.col("n_assessed") > 0, F.col("n_timely") > 0))
    for k in range(4):
        cats.append((f"{k} types", F.col("n_assessed") == k, F.col("n_timely") == k))
    agg = per_client.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(a).alias(f"ca{j}") for j, (_, a, _) in enumerate(cats)],
        *[F.count_if(tm).alias(f"ct{j}") for j, (_, _, tm) in enumerate(cats)],
    )
    rows = F.array(*[F.struct(F.lit(name).alias("category"), F.col(f"ca{j}").alias("a"), F.col(f"ct{j}").alias("t"))
                     for j, (name, _, _) in enumerate(cats)])
    return agg.select("total", F.explode(rows).alias("r")).select(
        F.col("r.category").alias("category"), F.col("r.a").cast("bigint").alias("clients_assessed"),
        F.col("r.t").cast("bigint").alias("clients_timely"), F.col("total").cast("bigint").alias("total_clients"),
        ratio("r.a", "total").alias("pct_assessed"), ratio("r.t", "total").alias("pct_timely"))


TRACKED = ("needs", "assm", "bp", "cdc", "fcs", "pcl")


def assessment_tracker(ctx: Context, active_only: bool = True) -> DataFrame:
    """Per case-management client, the latest date of each assessment kind and plan."""
    clients = service_rows(ctx, "case management", open_only=active_only).select("participant_id").distinct()
    t = norm("assessment_type")
    latest = ctx.assessments.filter(t.isin(*TRACKED)).groupBy("participant_id").agg(
        *[F.max(F.when(t == k, F.col("assessment_date"))).alias(f"latest_{k}") for k in TRACKED])
    plans = ctx.service_plans.groupBy("participant_id").agg(F.max("isp_start").alias("latest_isp"))
    return clients.join(plans, "participant_id", "left").join(latest, "participant_id", "left").select(
        "participant_id", "latest_isp", *[f"latest_{k}" for k in TRACKED])


def assessment_tracker_summary(ctx: Context, active_only: bool = True) -> DataFrame:
    """Share of case-management clients with each assessment kind and plan."""
    tr = assessment_tracker(ctx, active_only)
    clinical = [F.col(f"latest_{k}").isNotNull().cast("int") for k in ("bp", "cdc", "fcs", "pcl")]
    n_clinical = clinical[0] + clinical[1] + clinical[2] + clinical[3]
    measures = [("isp", F.col("latest_isp").isNotNull())]
    measures += [(k, F.col(f"latest_{k}").isNotNull()) for k in TRACKED]
    measures += [("all four clinical", n_clinical == 4), ("two or more clinical", n_clinical >= 2)]
    agg = tr.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(f"m{i}") for i, (_, c) in enumerate(measures)])
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(f"m{i}").alias("c")) for i, (n, _) in enumerate(measures)])
    return agg.select("total", F.explode(rows).alias("r")).select(
        F.col("r.measure").alias("measure"), F.col("r.c").cast("bigint").alias("clients"),
        F.col("total").cast("bigint").alias("total"), ratio("r.c", "total").alias("pct"))


def assessment_score_change(ctx: Context, timeframe: bool = True, min_score=None) -> DataFrame:
    """Per scored type, reassessed clients whose score went down, stayed or went up."""
    t = F.upper(F.trim("assessment_type"))
    forms = ctx.assessments.filter(F.col("assessment_date").isNotNull()).select(
        "participant_id", t.alias("assessment_type"), "assessment_date", "assessment_id", "score").filter(
        F.col("assessment_type").isin("BP", "CDC", "FCS", "PCL")).join(cohort_clients(ctx), "participant_id", "left_semi")
    key = F.struct("assessment_date", "assessment_id")
    per = forms.groupBy("participant_id", "assessment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("score", key).alias("first"), F.max_by("score", key).alias("last"),
        F.min("assessment_date").alias("first_date"), F.max("assessment_date").alias("last_date"))
    per = per.filter(F.col("n") >= 2)
    if timeframe:
        per = per.filter((F.col("first_date") <= dlit(ctx.t2)) & (F.col("last_date") >= dlit(ctx.t1)))
    if min_score is not None:
        per = per.filter(F.col("first") >= F.lit(min_score))
    change = F.when(F.col("last") < F.col("first"), "lowered").when(F.col("last") == F.col("first"), "remained").otherwise(
        "increased")
    return per.groupBy("assessment_type", change.alias("change")).agg(F.count(F.lit(1)).cast("bigint").alias("clients"))


FACTORS = {"ASSM": "Asset", "BP": "Risk", "PCL": "Risk", "CDC": "Protective", "FCS": "Protective"}


def risk_factor_assessments(ctx: Context, timeframe: bool = True) -> DataFrame:
    """Assessments done per factor group and type, with form and client counts."""
    t = F.upper(F.trim("assessment_type"))
    forms = ctx.assessments.select("participant_id", "assessment_id", "assessment_date", t.alias("assessment_type")).filter(
        F.col("assessment_type").isin(*FACTORS)).join(cohort_clients(ctx), "participant_id", "left_semi")
    if timeframe:
        forms = forms.filter(in_window("assessment_date", ctx.t1, ctx.t2))
    factor = F.create_map(*[x for k, v in FACTORS.items() for x in (F.lit(k), F.lit(v))])[F.col("assessment_type")]
    return forms.groupBy(factor.alias("factor"), "assessment_type").agg(
        F.count_distinct("assessment_id").alias("forms"), F.count_distinct("participant_id").alias("clients"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

RISK_FACTOR_ASSESSMENTS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
forms AS (
  SELECT assessment_id, participant_id, upper(trim(assessment_type)) AS assessment_type FROM assessments
  WHERE upper(trim(assessment_type)) IN ('ASSM', 'BP', 'PCL', 'CDC', 'FCS')
    AND assessment_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND participant_id IN (SELECT participant_id FROM cohort)
)
SELECT CASE assessment_type WHEN 'ASSM' THEN 'Asset' WHEN 'BP' THEN 'Risk' WHEN 'PCL' THEN 'Risk'
            ELSE 'Protective' END AS factor,
       assessment_type, count(DISTINCT assessment_id) AS forms, count(DISTINCT participant_id) AS clients
FROM forms GROUP BY 1, 2
"""

ASSESSMENT_TRACKER_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort
            WHERE lower(trim(service_type)) = 'case management' AND service_end IS NULL),
a AS (
  SELECT participant_id,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'needs') AS latest_needs,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'assm') AS latest_assm,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'bp') AS latest_bp,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'cdc') AS latest_cdc,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'fcs') AS latest_fcs,
         max(assessment_date) FILTER (WHERE lower(trim(assessment_type)) = 'pcl') AS latest_pcl
  FROM assessments GROUP BY participant_id
),
p AS (SELECT participant_id, max(isp_start) AS latest_isp FROM service_plans GROUP BY participant_id)
SELECT c.participant_id, p.latest_isp, a.latest_needs, a.latest_assm, a.latest_bp, a.latest_cdc, a.latest_fcs,
       a.latest_pcl
FROM clients c LEFT JOIN p ON p.participant_id = c.participant_id LEFT JOIN a ON a.participant_id = c.participant_id
"""

ASSESSMENT_SCORE_CHANGE_SQL = f"""
WITH {WINDOW_COHORT_CTE},
f AS (
  SELECT participant_id, upper(trim(assessment_type)) AS t, assessment_date, assessment_id, score
  FROM assessments
  WHERE assessment_date IS NOT NULL AND upper(trim(assessment_type)) IN ('BP', 'CDC', 'FCS', 'PCL')
    AND participant_id IN (SELECT participant_id FROM cohort)
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY participant_id, t ORDER BY assessment_date, assessment_id) AS rn_first,
         row_number() OVER (PARTITION BY participant_id, t ORDER BY assessment_date DESC, assessment_id DESC) AS rn_last
  FROM f
),
per AS (
  SELECT participant_id, t, count(*) AS n,
         max(score) FILTER (WHERE rn_first = 1) AS first_score,
         max(score) FILTER (WHERE rn_last = 1) AS last_score,
         min(assessment_date) AS d1, max(assessment_date) AS d2
  FROM ordered GROUP BY participant_id, t
)
SELECT t AS assessment_type,
       CASE WHEN last_score < first_score THEN 'lowered' WHEN last_score = first_score THEN 'remained'
            ELSE 'increased' END AS change,
       count(*) AS clients
FROM per
WHERE n >= 2 AND d1 <= DATE '2025-12-31' AND d2 >= DATE '2025-01-01'
GROUP BY 1, 2
"""

ASSESSMENT_TRACKER_SUMMARY_SQL = f"""
WITH t AS ({ASSESSMENT_TRACKER_SQL}),
f AS (
  SELECT *, (latest_bp IS NOT NULL)::INT + (latest_cdc IS NOT NULL)::INT + (latest_fcs IS NOT NULL)::INT
            + (latest_pcl IS NOT NULL)::INT AS n_clinical
  FROM t
),
m AS (
  SELECT 'isp' AS measure, count(*) FILTER (WHERE latest_isp IS NOT NULL) AS clients FROM f
  UNION ALL SELECT 'needs', count(*) FILTER (WHERE latest_needs IS NOT NULL) FROM f
  UNION ALL SELECT 'assm', count(*) FILTER (WHERE latest_assm IS NOT NULL) FROM f
  UNION ALL SELECT 'bp', count(*) FILTER (WHERE latest_bp IS NOT NULL) FROM f
  UNION ALL SELECT 'cdc', count(*) FILTER (WHERE latest_cdc IS NOT NULL) FROM f
  UNION ALL SELECT 'fcs', count(*) FILTER (WHERE latest_fcs IS NOT NULL) FROM f
  UNION ALL SELECT 'pcl', count(*) FILTER (WHERE latest_pcl IS NOT NULL) FROM f
  UNION ALL SELECT 'all four clinical', count(*) FILTER (WHERE n_clinical = 4) FROM f
  UNION ALL SELECT 'two or more clinical', count(*) FILTER (WHERE n_clinical >= 2) FROM f
)
SELECT measure, clients, (SELECT count(*) FROM f) AS total,
       CAST(clients AS DOUBLE) / nullif((SELECT count(*) FROM f), 0) AS pct
FROM m
"""

OUTREACH_ASSESSMENT_COMPLETION_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT participant_id, min(service_start) AS service_start FROM cohort
            WHERE lower(trim(service_type)) = 'outreach' GROUP BY participant_id),
forms AS (
  SELECT participant_id, lower(trim(assessment_type)) AS form, assessment_date FROM assessments
  WHERE assessment_date IS NOT NULL
    AND lower(trim(assessment_type)) IN ('eligibility screening', 'safety assessment', 'safety intervention')
),
per_type AS (
  SELECT c.participant_id, f.form,
         bool_or(coalesce(abs(datediff('day', c.service_start, f.assessment_date)) <= 31, false)) AS timely
  FROM clients c JOIN forms f ON f.participant_id = c.participant_id GROUP BY 1, 2
),
per AS (
  SELECT c.participant_id, count(p.form) AS n_a, count(*) FILTER (WHERE p.timely) AS n_t,
         bool_or(p.form = 'eligibility screening') AS a0, bool_or(p.form = 'eligibility screening' AND p.timely) AS t0,
         bool_or(p.form = 'safety assessment') AS a1, bool_or(p.form = 'safety assessment' AND p.timely) AS t1,
         bool_or(p.form = 'safety intervention') AS a2, bool_or(p.form = 'safety intervention' AND p.timely) AS t2
  FROM clients c LEFT JOIN per_type p ON p.participant_id = c.participant_id GROUP BY c.participant_id
),
rows AS (
  SELECT 'Eligibility Screening' AS category, count(*) FILTER (WHERE a0) AS a, count(*) FILTER (WHERE t0) AS t FROM per
  UNION ALL SELECT 'Safety Assessment', count(*) FILTER (WHERE a1), count(*) FILTER (WHERE t1) FROM per
  UNION ALL SELECT 'Safety Intervention', count(*) FILTER (WHERE a2), count(*) FILTER (WHERE t2) FROM per
  UNION ALL SELECT 'any type', count(*) FILTER (WHERE n_a > 0), count(*) FILTER (WHERE n_t > 0) FROM per
  UNION ALL SELECT '0 types', count(*) FILTER (WHERE n_a = 0), count(*) FILTER (WHERE n_t = 0) FROM per
  UNION ALL SELECT '1 types', count(*) FILTER (WHERE n_a = 1), count(*) FILTER (WHERE n_t = 1) FROM per
  UNION ALL SELECT '2 types', count(*) FILTER (WHERE n_a = 2), count(*) FILTER (WHERE n_t = 2) FROM per
  UNION ALL SELECT '3 types', count(*) FILTER (WHERE n_a = 3), count(*) FILTER (WHERE n_t = 3) FROM per
)
SELECT category, a AS clients_assessed, t AS clients_timely, (SELECT count(*) FROM per) AS total_clients,
       CAST(a AS DOUBLE) / nullif((SELECT count(*) FROM per), 0) AS pct_assessed,
       CAST(t AS DOUBLE) / nullif((SELECT count(*) FROM per), 0) AS pct_timely
FROM rows
"""

_ASSM_DOMAIN_ROWS = "\n".join(
    ["  SELECT participant_id, 'education' AS domain, coalesce(assm.edu_adult, assm.edu_juv) AS score FROM picked"]
    + [f"  UNION ALL SELECT participant_id, '{d}', assm.{d} FROM picked" for d in REPORT_DOMAINS[1:]])

ASSM_DOMAIN_SCORES_SQL = f"""
WITH {WINDOW_COHORT_CTE},
starts AS (SELECT participant_id, min(program_start) AS s FROM cohort
           WHERE lower(program_type) LIKE '%chd%' OR lower(program_type) LIKE '%community navigation%'
           GROUP BY participant_id),
forms AS (
  SELECT a.participant_id, a.assessment_date, a.assm FROM assessments a JOIN starts st ON st.participant_id = a.participant_id
  WHERE lower(trim(a.assessment_type)) = 'assm' AND a.assessment_date IS NOT NULL AND a.assessment_date >= st.s
),
picked AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY participant_id ORDER BY assessment_date) AS r FROM forms)
           WHERE r = 1),
long AS (
{_ASSM_DOMAIN_ROWS}
),
per AS (SELECT domain, participant_id, bool_or(score BETWEEN 1 AND 2) AS low, bool_or(score IS NOT NULL) AS scored
        FROM long GROUP BY domain, participant_id),
counts AS (SELECT domain, count(*) FILTER (WHERE low) AS clients_low, count(*) FILTER (WHERE scored) AS clients_scored
           FROM per GROUP BY domain),
domains AS (SELECT * FROM (VALUES {", ".join(f"('{d}')" for d in REPORT_DOMAINS)}) t(domain))
SELECT d.domain, coalesce(c.clients_low, 0) AS clients_low, coalesce(c.clients_scored, 0) AS clients_scored,
       CAST(c.clients_low AS DOUBLE) / nullif(c.clients_scored, 0) AS pct_low
FROM domains d LEFT JOIN counts c ON c.domain = d.domain
"""

_IMPROVEMENT_DOMAINS = list(ASSM_DOMAINS) + ["sum"]
_IMPROVEMENT_ROWS = "\n".join(
    [f"  {'UNION ALL ' if i else ''}SELECT participant_id, '{d}' AS domain, base_{d} AS base, max_{d} AS top FROM per"
     for i, d in enumerate(_IMPROVEMENT_DOMAINS)])

ASSM_IMPROVEMENT_SQL = f"""
WITH {WINDOW_COHORT_CTE},
starts AS (SELECT participant_id, min(program_start) AS s FROM cohort WHERE NOT coalesce(lower(trim(program_type)) = 'rjcc', false)
           GROUP BY participant_id),
forms AS (
  SELECT a.participant_id, a.assessment_date, a.assessment_id, a.assm,
         row_number() OVER (PARTITION BY a.participant_id ORDER BY a.assessment_date, a.assessment_id) AS rn
  FROM assessments a JOIN starts st ON st.participant_id = a.participant_id
  WHERE lower(trim(a.assessment_type)) = 'assm' AND a.assessment_date IS NOT NULL AND a.assessment_date >= st.s
    AND a.assm.sum > 0
),
per AS (
  SELECT participant_id, count(*) AS n,
         {", ".join(f"max(assm.{d}) FILTER (WHERE rn = 1) AS base_{d}, max(assm.{d}) AS max_{d}"
                    for d in _IMPROVEMENT_DOMAINS)}
  FROM forms GROUP BY participant_id
),
long AS (
{_IMPROVEMENT_ROWS}
),
counts AS (
  SELECT domain, count(*) AS clients_reassessed, count(*) FILTER (WHERE top > base) AS clients_improved
  FROM long WHERE participant_id IN (SELECT participant_id FROM per WHERE n >= 2) AND base IS NOT NULL
  GROUP BY domain
),
domains AS (SELECT * FROM (VALUES {", ".join(f"('{d}')" for d in _IMPROVEMENT_DOMAINS)}) t(domain))
SELECT d.domain, coalesce(c.clients_reassessed, 0) AS clients_reassessed, coalesce(c.clients_improved, 0) AS clients_improved
FROM domains d LEFT JOIN counts c ON c.domain = d.domain
UNION ALL
SELECT 'one assessment', count(*) FILTER (WHERE n = 1), CAST(NULL AS BIGINT) FROM per
UNION ALL
SELECT 'several assessments', count(*) FILTER (WHERE n >= 2), CAST(NULL AS BIGINT) FROM per
"""

PLAN_GOAL_IMPROVEMENT_SQL = f"""
WITH {WINDOW_COHORT_CTE},
starts AS (SELECT participant_id, min(program_start) AS s FROM cohort WHERE NOT coalesce(lower(trim(program_type)) = 'rjcc', false)
           GROUP BY participant_id),
scores AS (
  SELECT a.participant_id, a.assessment_id, a.assessment_date, st.s, unnest([{", ".join(f"'{d}'" for d in ASSM_DOMAINS)}]) AS domain,
         unnest([{", ".join(f"a.assm.{d}" for d in ASSM_DOMAINS)}]) AS score
  FROM assessments a JOIN starts st ON st.participant_id = a.participant_id
  WHERE lower(trim(a.assessment_type)) = 'assm' AND a.assessment_date >= st.s AND a.assm.sum > 0
),
change AS (
  SELECT participant_id, domain, min(s) AS s, max(score) > arg_min({{'v': score}}, (assessment_date, assessment_id)).v AS better
  FROM scores GROUP BY participant_id, domain HAVING count(*) >= 2
),
goals AS (
  SELECT DISTINCT c.participant_id, lower(trim(g.goal_domain)) AS goal_domain
  FROM service_plans g JOIN change c ON c.participant_id = g.participant_id AND g.isp_start >= c.s
  WHERE g.goal_domain IS NOT NULL
),
judged AS (
  SELECT g.*, coalesce(c.better, false) AS better
  FROM goals g LEFT JOIN change c ON c.participant_id = g.participant_id AND c.domain =
    CASE g.goal_domain WHEN 'education (adult)' THEN 'edu_adult' WHEN 'education (juvenile)' THEN 'edu_juv'
                       ELSE replace(g.goal_domain, ' ', '_') END
)
SELECT goal_domain, count(*) AS clients, count(*) FILTER (WHERE better) AS clients_improved FROM judged GROUP BY goal_domain
UNION ALL
SELECT 'any domain', count(DISTINCT participant_id), count(DISTINCT participant_id) FILTER (WHERE better) FROM judged
"""
