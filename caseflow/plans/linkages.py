"""Linkages (referrals of clients to services and partners).

Linkage rows may be exported twice; every count is a distinct count of
``linkage_id`` or the rows are de-duplicated by id after projecting the few
columns a metric needs.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import (contains, dlit, in_window, is_, is_yes, label_null_only, norm, ratio, whole_months,
                                 whole_years)
from ..operators.picks import top_one
from .cohorts import (STINTS_CTE, WINDOW_COHORT_CTE, cohort, cohort_clients, latest_stint, service_rows, staff_linkages,
                      stint_count)


def education_completions(ctx: Context) -> DataFrame:
    """Education linkages of cohort clients completed successfully in the window."""
    links = ctx.linkages.filter(
        contains("linkage_type", "education") & is_("end_status", "completed successfully")
        & in_window("end_date", ctx.t1, ctx.t2)).select(
        "participant_id", "linkage_id", "linkage_type", "end_date").dropDuplicates(["linkage_id"])
    return links.join(cohort_clients(ctx), "participant_id", "left_semi")


def new_edu_employ_linkages(ctx: Context, cm_only: bool = False) -> DataFrame:
    """Cohort clients per education, employment or workforce linkage type started in the window."""
    clients = service_rows(ctx, "case management").select("participant_id").distinct() if cm_only else cohort_clients(ctx)
    links = ctx.linkages.filter(
        in_window("start_date", ctx.t1, ctx.t2) & contains("linkage_type", "education", "employment", "workforce"))
    return links.join(clients, "participant_id", "left_semi").groupBy(norm("linkage_type").alias("linkage_type")).agg(
        F.count_distinct("participant_id").alias("clients"))


def _cohort_start(ctx: Context) -> DataFrame:
    return cohort(ctx).groupBy("participant_id").agg(F.min("program_start").alias("program_start"))


def _custody_at(people: DataFrame, start_col: str) -> F.Column:
    """'in custody' when the latest-dated status is in custody and dated after
    the start minus 60 days."""
    latest = F.array_max(F.transform(
        F.filter("custody_history", lambda h: h["custody_status_date"].isNotNull()),
        lambda h: F.struct(h["custody_status_date"].alias("d"), h["custody_status_id"].alias("id"), h.alias("h"))))["h"]
    ok = (norm(latest["custody_status"]) == "in custody") & (
        latest["custody_status_date"] > F.date_sub(F.col(start_col), 60))
    return F.when(F.coalesce(ok, F.lit(False)), "in custody").otherwise("not in custody")


def linkage_timing(ctx: Context) -> DataFrame:
    """How soon clients got staff-initiated linkages after starting, by tenure and custody."""
    base = _cohort_start(ctx).join(ctx.participants.select("participant_id", "custody_history"), "participant_id", "left")
    tenure = F.when(F.datediff(dlit(ctx.as_of), F.col("program_start")) > 90, "over 90 days").otherwise("90 days or less")
    clients = base.select("participant_id", "program_start", tenure.alias("tenure"),
                          _custody_at(base, "program_start").alias("custody"))
    links = staff_linkages(ctx).select("participant_id", "linked_date")
    lk = clients.join(links, "participant_id").filter(
        (F.col("linked_date") >= F.col("program_start")) & (F.col("linked_date") <= dlit(ctx.t2)))
    m = whole_months(F.col("program_start"), F.col("linked_date"))
    last = whole_months(F.col("linked_date"), dlit(ctx.t2)) < 1
    per = lk.groupBy("participant_id").agg(
        F.lit(1).alias("with_linkage"),
        F.max((m < 4).cast("int")).alias("within_4_months"), F.max((m < 7).cast("int")).alias("within_7_months"),
        F.max((m < 10).cast("int")).alias("within_10_months"), F.max(last.cast("int")).alias("in_last_month"))
    cols = ["with_linkage", "within_4_months", "within_7_months", "within_10_months", "in_last_month"]
    out = clients.join(per, "participant_id", "left").fillna(0, subset=cols)
    return out.groupBy("tenure", "custody").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"), *[F.sum(c).cast("bigint").alias(c) for c in cols])


def high_pcl_linkages(ctx: Context, min_score: int = 31) -> DataFrame:
    """Clients with a high trauma-checklist score, and how many got a staff
    mental-health or therapy linkage on or after the first such score."""
    high = ctx.assessments.filter(is_("assessment_type", "pcl") & (F.col("score") >= min_score)
                                  & F.col("assessment_date").isNotNull()).groupBy("participant_id").agg(
        F.min("assessment_date").alias("first_high")).join(cohort_clients(ctx), "participant_id", "left_semi")
    mh = staff_linkages(ctx).filter(contains("linkage_type", "mental health", "therapy")
                                    | contains("internal_program", "mental health", "therapy")).select(
        "participant_id", "linked_date")
    linked = high.join(mh, "participant_id").filter(F.col("linked_date") >= F.col("first_high")).select(
        "participant_id").distinct()
    counts = high.join(linked.withColumn("_l", F.lit(1)), "participant_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("high_pcl_clients"), F.count("_l").cast("bigint").alias("linked_clients"))
    return counts.withColumn("pct_linked", ratio("linked_clients", "high_pcl_clients"))


MONTH_DAYS = 30.5


def linkage_share(ctx: Context, timeframe: bool = True, new_threshold: int = 45, cm_only: bool = True,
                  first_n_months: Optional[int] = None) -> DataFrame:
    """Share of clients with a staff-initiated linkage, by newness and custody.

    ``first_n_months`` counts only linkages made in that many months from the client's service start.
    """
    rows = cohort(ctx)
    if cm_only:
        svc = rows.filter(is_("service_type", "case management"))
        clients = svc.groupBy("participant_id").agg(F.min("service_start").alias("service_start"))
    else:
        clients = rows.groupBy("participant_id").agg(F.min("service_start").alias("service_start"))
    base = clients.join(_cohort_start(ctx), "participant_id").join(
        ctx.participants.select("participant_id", "custody_history"), "participant_id", "left").join(
        stint_count(ctx), "participant_id", "left")
    newness = F.when(F.datediff(dlit(ctx.t2), F.col("service_start")) > new_threshold, "continuing").otherwise("new")
    base = base.select("participant_id", "program_start", "service_start", "stints", newness.alias("newness"),
                       _custody_at(base, "program_start").alias("custody"))
    links = staff_linkages(ctx).select("participant_id", "linked_date")
    if timeframe:
        links = links.filter(in_window("linked_date", ctx.t1, ctx.t2))
    linked = base.join(links, "participant_id").filter(
        (F.col("stints") == 1) | (F.col("linked_date") >= F.col("program_start")))
    if first_n_months is not None:
        linked = linked.filter(F.datediff("linked_date", "service_start") <= first_n_months * MONTH_DAYS)
    linked = linked.select("participant_id").distinct()
    out = base.join(linked.withColumn("_l", F.lit(1)), "participant_id", "left")
    return out.groupBy("newness", "custody").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.count(F.col("_l")).cast("bigint").alias("linked_clients")).withColumn(
        "pct_linked", ratio("linked_clients", "clients"))


def linkage_filters(df: DataFrame, link_started: bool, link_ongoing: bool) -> DataFrame:
    """Only linkages that started, or that started and have not ended."""
    if link_started:
        df = df.filter(F.col("start_date").isNotNull())
    if link_ongoing:
        df = df.filter(F.col("start_date").isNotNull() & F.col("end_date").isNull())
    return df


def tally_label(group_by: str) -> F.Column:
    """The label a linkage is counted under; an internal one counts under its program instead of its type."""
    if group_by not in ("linkage_type", "internal_external", "linkage_org"):
        raise ValueError(f"unknown group_by {group_by!r}")
    value = F.col(group_by)
    if group_by == "linkage_type":
        value = F.when(is_("internal_external", "internal"), F.col("internal_program")).otherwise(value)
    return label_null_only(value)


def linkage_tally(ctx: Context, group_by: str = "linkage_type", timeframe: bool = True,
                  link_started: bool = False, link_ongoing: bool = False) -> DataFrame:
    """Staff-initiated linkages since the client's latest stint began, by type,
    internal or external, or partner."""
    stint = latest_stint(ctx).join(cohort_clients(ctx), "participant_id", "left_semi")
    links = staff_linkages(ctx).join(stint, "participant_id").filter(
        (F.col("linked_date") <= dlit(ctx.t2)) & (F.col("one_stint") | (F.col("linked_date") >= F.col("stint_start"))))
    if timeframe:
        links = links.filter(in_window("linked_date", ctx.t1, ctx.t2))
    return linkage_filters(links, link_started, link_ongoing).groupBy(tally_label(group_by).alias("group_value")).agg(
        F.count_distinct("linkage_id").alias("linkages"), F.count_distinct("participant_id").alias("clients"))


def linkage_total(ctx: Context, timeframe: bool = True, just_cm: bool = False, link_started: bool = False,
                  link_ongoing: bool = False) -> DataFrame:
    """One count of staff-initiated linkages and of linked clients in the cohort."""
    clients = service_rows(ctx, "case management").select("participant_id").distinct() if just_cm else cohort_clients(ctx)
    links = linkage_filters(staff_linkages(ctx), link_started, link_ongoing).join(clients, "participant_id", "left_semi")
    if timeframe:
        links = links.filter(in_window("linked_date", ctx.t1, ctx.t2))
    return links.agg(F.count_distinct("linkage_id").alias("linkages"),
                     F.count_distinct("participant_id").alias("clients"))


def edu_employ_linkage_status(ctx: Context, just_cm: bool = True, age_threshold: int = 18, new_client_threshold: int = 45,
                              first_n_months: Optional[int] = None, ongoing: bool = False,
                              include_workforce: bool = True) -> DataFrame:
    """Education and employment outcomes by age group, newness and custody.

    Per cohort client (case-management clients when ``just_cm``): age group
    at the program start, new when the service started within the threshold
    of the window end, custody as of the start.  Counts clients who began
    enrolled or employed (latest intake on or before the start), who got a
    linkage since the program start that had started by the window end, and who
    are newly so (a started linkage without having begun so), for school and work
    apart and together.

    ``first_n_months`` counts only linkages made that soon after the program
    start, and clients are new for as long unless another threshold is given;
    ``full_term_clients`` have been enrolled for all those months.  ``ongoing``
    leaves out linkages ended by the window end.  Workforce development counts as
    work if ``include_workforce``.
    """
    t2 = dlit(ctx.t2)
    term = (first_n_months or 0) * MONTH_DAYS
    if first_n_months is not None and new_client_threshold == 45:
        new_client_threshold = int(term)
    rows = cohort(ctx)
    if just_cm:
        rows = rows.filter(is_("service_type", "case management"))
    clients = rows.groupBy("participant_id").agg(F.min("program_start").alias("program_start"),
                                                 F.min("service_start").alias("service_start"))
    people = ctx.participants.select("participant_id", "birth_date", "custody_history")
    base = clients.join(people, "participant_id", "left")
    age = whole_years(F.col("birth_date"), F.col("program_start"))
    age_group = F.when(age.isNull(), "missing").when(age < age_threshold, f"under {age_threshold}").otherwise(
        f"{age_threshold} and over")
    newness = F.when(F.datediff(t2, F.col("service_start")) > new_client_threshold, "continuing").otherwise("new")
    base = base.select("participant_id", "program_start", age_group.alias("age_group"), newness.alias("newness"),
                       _custody_at(base, "program_start").alias("custody"))
    intakes = ctx.assessments.filter(is_("assessment_type", "intake") & F.col("assessment_date").isNotNull()).select(
        "participant_id", "assessment_id", "assessment_date", "intake")
    at_start = top_one(base.join(intakes, "participant_id").filter(F.col("assessment_date") <= F.col("program_start")),
                       "participant_id", [F.col("assessment_date").desc(), F.col("assessment_id").desc()]).select(
        "participant_id", is_yes("intake.currently_enrolled").alias("enrolled"), is_yes("intake.currently_employed").alias("employed"))
    school = contains("linkage_type", "education")
    work = contains("linkage_type", "employment", *(["workforce"] if include_workforce else []))
    links = ctx.linkages.filter((school | work) & (F.col("start_date") <= t2))
    if ongoing:
        links = links.filter(F.col("end_date").isNull() | (F.col("end_date") > t2))
    since = F.datediff("linked_date", "program_start")
    links = links.select("participant_id", "linked_date", school.alias("school"), work.alias("work")).join(
        base.select("participant_id", "program_start"), "participant_id").filter(
        (since >= 0) if first_n_months is None else since.between(0, term)).groupBy("participant_id").agg(
        F.max("school").alias("school"), F.max("work").alias("work"))
    per = base.join(at_start, "participant_id", "left").join(links, "participant_id", "left").fillna(
        False, subset=["enrolled", "employed", "school", "work"])
    began, linked = F.col("enrolled") | F.col("employed"), F.col("school") | F.col("work")
    return per.groupBy("age_group", "newness", "custody").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.datediff(t2, "program_start") >= term).alias("full_term_clients"),
        F.count_if("enrolled").alias("began_enrolled"), F.count_if("school").alias("with_school_linkage"),
        F.count_if(F.col("school") & ~F.col("enrolled")).alias("newly_enrolled"),
        F.count_if("employed").alias("began_employed"), F.count_if("work").alias("with_work_linkage"),
        F.count_if(F.col("work") & ~F.col("employed")).alias("newly_employed"),
        F.count_if(began).alias("began_enrolled_or_employed"), F.count_if(linked).alias("with_started_linkage"),
        F.count_if(linked & ~began).alias("newly_enrolled_or_employed"))


# Linkage-type patterns that serve each plan goal domain (case-insensitive regex).
GOAL_DOMAIN_PATTERNS = {
    "education": "education|ged|school|college",
    "employment": "employment|workforce|job",
    "family relations": "family",
    "peer relations": "peer|mentor",
    "legal": "legal|identification|expungement",
    "community involvement": "community|civic",
    "mental health": "mental health|therapy",
    "substance abuse": "substance",
    "safety": "safety|victim|relocation",
    "housing": "housing",
    "food": "food",
    "life skills": "life skills|identification|transportation",
    "mobility": "transportation|mobility",
}


def plan_goal_linkages(ctx: Context, staff_only: bool = True, timeframe: bool = False, discharged_only: bool = False,
                       school_for_work: bool = False) -> DataFrame:
    """Per goal domain of the clients' latest plans, the share of goals with a
    linkage made, started and still active at the window end.

    A goal is matched to the client's linkages whose type (or internal
    program) fits the goal domain's pattern, plus the linkages tied to the
    goal explicitly.  Adds an ANY DOMAIN row.

    ``timeframe`` takes only linkages made in the window.  ``discharged_only`` takes
    only clients whose last case-management program ended in the window; a
    linkage that ended less than five days from that end then counts as active.
    ``school_for_work`` lets education linkages serve employment goals.
    """
    t2 = dlit(ctx.t2)
    if discharged_only:
        last_end = F.when(F.count_if(F.col("program_end").isNull()) == 0, F.max("program_end"))
        clients = service_rows(ctx, "case management").groupBy("participant_id").agg(last_end.alias("left_on")).filter(
            in_window("left_on", ctx.t1, ctx.t2))
    else:
        clients = cohort_clients(ctx).withColumn("left_on", F.lit(None).cast("date"))
    plan = ctx.service_plans.join(clients, "participant_id")
    latest = F.max("isp_start").over(Window.partitionBy("participant_id"))
    goals = plan.withColumn("_l", latest).filter(F.col("isp_start") == F.col("_l")).select(
        "participant_id", "goal_id", "goal_domain", "linkage_ids", "left_on")
    domain_key = F.regexp_replace(norm("goal_domain"), r"\s*\(.*\)$", "")
    domain_key = F.when(domain_key.startswith("education"), "education").otherwise(domain_key)
    patterns = dict(GOAL_DOMAIN_PATTERNS)
    if school_for_work:
        patterns["employment"] += "|" + patterns["education"]
    pats = F.create_map(*[x for k, v in patterns.items() for x in (F.lit(k), F.lit(v))])
    goals = goals.withColumn("domain", norm("goal_domain")).withColumn("_pat", F.try_element_at(pats, domain_key))
    links = (staff_linkages(ctx) if staff_only else ctx.linkages.dropDuplicates(["linkage_id"])).filter(
        in_window("linked_date", ctx.t1, ctx.t2) if timeframe else F.col("linked_date") <= t2).select(
        "participant_id", "linkage_id", F.lower(F.concat_ws(" ", "linkage_type", "internal_program")).alias("_text"),
        "start_date", "end_date")
    by_pattern = goals.join(links, "participant_id").filter(F.expr("_text rlike _pat")).select(
        "goal_id", "linkage_id", "start_date", "end_date", "left_on")
    explicit = goals.select("goal_id", "left_on", F.explode("linkage_ids").alias("linkage_id")).join(
        links.drop("participant_id", "_text"), "linkage_id").select(
        "goal_id", "linkage_id", "start_date", "end_date", "left_on")
    matched = by_pattern.unionByName(explicit).dropDuplicates(["goal_id", "linkage_id"])
    started = F.col("start_date").isNotNull() & (F.col("start_date") <= t2)
    active = started & (F.col("end_date").isNull() | (F.col("end_date") > t2)
                        | F.coalesce(F.abs(F.datediff("left_on", "end_date")) < 5, F.lit(False)))
    per_goal = matched.groupBy("goal_id").agg(
        F.lit(1).alias("made"), F.max(started.cast("int")).alias("started"), F.max(active.cast("int")).alias("active"))
    g = goals.select("goal_id", "domain").join(per_goal, "goal_id", "left").fillna(0, subset=["made", "started", "active"])
    aggs = [F.count(F.lit(1)).cast("bigint").alias("goals"), F.sum("made").cast("bigint").alias("with_linkage"),
            F.sum("started").cast("bigint").alias("with_started"), F.sum("active").cast("bigint").alias("with_active")]
    by_domain = g.groupBy("domain").agg(*aggs)
    total = g.agg(*aggs).select(F.lit("ANY DOMAIN").alias("domain"), "*")
    out = by_domain.unionByName(total)
    return out.select("domain", "goals", "with_linkage", "with_started", "with_active",
                      ratio("with_linkage", "goals").alias("pct_linkage"),
                      ratio("with_started", "goals").alias("pct_started"),
                      ratio("with_active", "goals").alias("pct_active"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

EDUCATION_COMPLETIONS_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT DISTINCT participant_id, linkage_id, linkage_type, end_date FROM linkages
WHERE lower(linkage_type) LIKE '%education%' AND lower(trim(end_status)) = 'completed successfully'
  AND end_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND participant_id IN (SELECT participant_id FROM cohort)
"""

NEW_EDU_EMPLOY_LINKAGES_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT lower(trim(linkage_type)) AS linkage_type, count(DISTINCT participant_id) AS clients FROM linkages
WHERE start_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND (lower(linkage_type) LIKE '%education%' OR lower(linkage_type) LIKE '%employment%'
       OR lower(linkage_type) LIKE '%workforce%')
  AND participant_id IN (SELECT participant_id FROM cohort)
GROUP BY 1
"""

LINKAGE_TOTAL_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT count(DISTINCT linkage_id) AS linkages, count(DISTINCT participant_id) AS clients FROM linkages
WHERE lower(trim(client_initiated)) = 'agency staff' AND linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND participant_id IN (SELECT participant_id FROM cohort)
"""

_CUSTODY_AT_START = """
lc_entries AS (
  SELECT participant_id, h.custody_status_id AS id, h.custody_status_date AS d, h.custody_status AS st
  FROM (SELECT participant_id, unnest(custody_history) AS h FROM participants) WHERE h.custody_status_date IS NOT NULL
),
lc_latest AS (
  SELECT participant_id, d, st FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY d DESC, id DESC NULLS LAST) AS rn FROM lc_entries
  ) WHERE rn = 1
)"""

LINKAGE_TIMING_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CUSTODY_AT_START},
starts AS (SELECT participant_id, min(program_start) AS s FROM cohort GROUP BY participant_id),
clients AS (
  SELECT st.participant_id, st.s,
         CASE WHEN datediff('day', st.s, DATE '2026-01-15') > 90 THEN 'over 90 days' ELSE '90 days or less' END AS tenure,
         CASE WHEN coalesce(lower(trim(l.st)) = 'in custody' AND l.d > CAST(st.s - INTERVAL 60 DAY AS DATE), false)
              THEN 'in custody' ELSE 'not in custody' END AS custody
  FROM starts st LEFT JOIN lc_latest l ON l.participant_id = st.participant_id
),
lk AS (
  SELECT c.participant_id, l.linked_date,
         (year(l.linked_date) - year(c.s)) * 12 + month(l.linked_date) - month(c.s)
           - CASE WHEN day(l.linked_date) < day(c.s) THEN 1 ELSE 0 END AS m,
         (year(DATE '2025-12-31') - year(l.linked_date)) * 12 + month(DATE '2025-12-31') - month(l.linked_date)
           - CASE WHEN day(DATE '2025-12-31') < day(l.linked_date) THEN 1 ELSE 0 END AS m_last
  FROM clients c JOIN linkages l ON l.participant_id = c.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff' AND l.linked_date >= c.s AND l.linked_date <= DATE '2025-12-31'
),
per AS (
  SELECT participant_id, bool_or(m < 4) AS w4, bool_or(m < 7) AS w7, bool_or(m < 10) AS w10,
         bool_or(m_last < 1) AS last FROM lk GROUP BY participant_id
)
SELECT c.tenure, c.custody, count(*) AS clients, count(p.participant_id) AS with_linkage,
       count(*) FILTER (WHERE p.w4) AS within_4_months, count(*) FILTER (WHERE p.w7) AS within_7_months,
       count(*) FILTER (WHERE p.w10) AS within_10_months, count(*) FILTER (WHERE p.last) AS in_last_month
FROM clients c LEFT JOIN per p ON p.participant_id = c.participant_id
GROUP BY c.tenure, c.custody
"""

HIGH_PCL_LINKAGES_SQL = f"""
WITH {WINDOW_COHORT_CTE},
high AS (
  SELECT participant_id, min(assessment_date) AS first_high FROM assessments
  WHERE lower(trim(assessment_type)) = 'pcl' AND score >= 31 AND assessment_date IS NOT NULL
    AND participant_id IN (SELECT participant_id FROM cohort)
  GROUP BY participant_id
),
linked AS (
  SELECT DISTINCT h.participant_id FROM high h JOIN linkages l ON l.participant_id = h.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff' AND l.linked_date >= h.first_high
    AND (coalesce(lower(l.linkage_type) LIKE '%mental health%', false) OR coalesce(lower(l.linkage_type) LIKE '%therapy%', false)
         OR coalesce(lower(l.internal_program) LIKE '%mental health%', false)
         OR coalesce(lower(l.internal_program) LIKE '%therapy%', false))
)
SELECT count(*) AS high_pcl_clients, (SELECT count(*) FROM linked) AS linked_clients,
       CAST((SELECT count(*) FROM linked) AS DOUBLE) / nullif(count(*), 0) AS pct_linked
FROM high
"""

LINKAGE_TALLY_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {STINTS_CTE},
ls AS (
  SELECT participant_id, arg_max(stint_start, stint_num) AS stint_start, max(stint_num) = 1 AS one_stint
  FROM stints WHERE participant_id IN (SELECT participant_id FROM cohort) GROUP BY participant_id
),
l AS (
  SELECT DISTINCT l.linkage_id, l.participant_id,
         CASE WHEN lower(trim(l.internal_external)) = 'internal' THEN l.internal_program ELSE l.linkage_type END AS v
  FROM linkages l JOIN ls ON ls.participant_id = l.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff' AND l.linked_date <= DATE '2025-12-31'
    AND (ls.one_stint OR l.linked_date >= ls.stint_start)
    AND l.linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT coalesce(lower(trim(v)), 'missing') AS group_value, count(DISTINCT linkage_id) AS linkages,
       count(DISTINCT participant_id) AS clients
FROM l GROUP BY 1
"""

LINKAGE_SHARE_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {STINTS_CTE}, {_CUSTODY_AT_START},
cm AS (SELECT participant_id, min(service_start) AS ss FROM cohort WHERE lower(trim(service_type)) = 'case management'
       GROUP BY participant_id),
ps AS (SELECT participant_id, min(program_start) AS ps FROM cohort GROUP BY participant_id),
n AS (SELECT participant_id, max(stint_num) AS n FROM stints GROUP BY participant_id),
base AS (
  SELECT cm.participant_id, ps.ps, n.n,
         CASE WHEN datediff('day', cm.ss, DATE '2025-12-31') > 45 THEN 'continuing' ELSE 'new' END AS newness,
         CASE WHEN coalesce(lower(trim(l.st)) = 'in custody' AND l.d > CAST(ps.ps - INTERVAL 60 DAY AS DATE), false)
              THEN 'in custody' ELSE 'not in custody' END AS custody
  FROM cm JOIN ps ON ps.participant_id = cm.participant_id LEFT JOIN n ON n.participant_id = cm.participant_id
  LEFT JOIN lc_latest l ON l.participant_id = cm.participant_id
),
linked AS (
  SELECT DISTINCT b.participant_id FROM base b JOIN linkages l ON l.participant_id = b.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff'
    AND l.linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND (coalesce(b.n = 1, false) OR coalesce(l.linked_date >= b.ps, false))
)
SELECT newness, custody, count(*) AS clients, count(*) FILTER (WHERE participant_id IN (SELECT participant_id FROM linked))
         AS linked_clients,
       CAST(count(*) FILTER (WHERE participant_id IN (SELECT participant_id FROM linked)) AS DOUBLE) / nullif(count(*), 0)
         AS pct_linked
FROM base GROUP BY newness, custody
"""
