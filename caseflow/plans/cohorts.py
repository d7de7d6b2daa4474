"""Cohorts and the shared derived tables every report builds on.

The window cohort is one row per (program, service, funding line) live in the
report window, so a client has many rows and client counts are distinct
counts.  Everything here is a lazy DataFrame; a :class:`Context` builds each
derived table once and can persist it when several metrics reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import contains, dlit, in_window, is_, is_yes, norm, overlaps
from ..operators.episodes import episodes, number_episodes
from ..operators.picks import top_one

COHORT_COLUMNS = [
    "participant_id", "program_id", "program_type", "program_start", "program_end",
    "service_id", "service_type", "service_start", "service_end",
    "grant_id", "grant_type", "grant_start", "grant_end",
    "first_name", "last_name", "birth_date", "gender", "race",
]

# Charge classes ranked by severity: 1 is the most severe.
CHARGE_RANKS = {
    "felony x": 1,
    "felony 1": 2,
    "felony 2": 3,
    "felony 3": 4,
    "felony 4": 5,
    "misdemeanor a": 6,
    "misdemeanor b": 7,
    "misdemeanor c": 8,
}


def charge_rank(c) -> F.Column:
    """Severity rank of a charge class (trimmed, any case); NULL when unranked."""
    m = F.create_map(*[x for k, v in CHARGE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, norm(c))


# ---------------------------------------------------------------- window cohort

def _window_cohort(ctx: Context) -> DataFrame:
    t1, t2 = ctx.t1, ctx.t2
    programs = ctx.programs.select(
        "program_id", "participant_id", "program_type", "program_start", "program_end"
    ).filter(overlaps("program_start", "program_end", t1, t2))
    services = ctx.services.select("service_id", "program_id", "service_type", "service_start", "service_end")
    fundings = ctx.fundings.select("grant_id", "service_id", "grant_type", "grant_start", "grant_end")
    # A program without services keeps one row whose NULL service dates pass
    # the overlap test; a program whose services all miss the window drops out.
    ps = programs.join(services, "program_id", "left").filter(overlaps("service_start", "service_end", t1, t2))
    live = overlaps("grant_start", "grant_end", t1, t2)
    psg = ps.join(fundings, "service_id", "left").select(
        "participant_id", "program_id", "program_type", "program_start", "program_end",
        "service_id", "service_type", "service_start", "service_end", "grant_id",
        F.when(live, F.col("grant_type")).alias("grant_type"),
        F.when(live, F.col("grant_start")).alias("grant_start"),
        F.when(live, F.col("grant_end")).alias("grant_end"),
    )
    people = ctx.participants.select("participant_id", "first_name", "last_name", "birth_date", "gender", "race")
    return psg.join(people, "participant_id", "left").select(*COHORT_COLUMNS)


def window_cohort(ctx: Context) -> DataFrame:
    """Every program, service and funding line live in the window, with demographics."""
    return ctx.derived("window_cohort", lambda: _window_cohort(ctx))


def cohort(ctx: Context) -> DataFrame:
    """The cohort a report runs against: the grant cohort when the context
    names a grant, else the window cohort, or the part of it that the context
    names as its population."""
    if ctx.population is None:
        return enrolled(ctx)
    parts = {"core_program": core_program_cohort, "diversion": diversion_cohort}
    if ctx.population not in parts:
        raise ValueError(f"unknown population {ctx.population!r}")
    return ctx.derived(("population", ctx.population, ctx.grant), lambda: parts[ctx.population](ctx))


def enrolled(ctx: Context) -> DataFrame:
    """All rows of the grant cohort when the context names a grant, else of the window cohort."""
    return grant_cohort(ctx, ctx.grant) if ctx.grant else window_cohort(ctx)


def cohort_clients(ctx: Context) -> DataFrame:
    """Distinct client ids of the cohort."""
    return ctx.derived(("clients", ctx.grant, ctx.population), lambda: cohort(ctx).select("participant_id").distinct())


def service_rows(ctx: Context, service_type: str, open_only: bool = False) -> DataFrame:
    """Distinct cohort services of one type (trimmed, any case)."""
    df = cohort(ctx).filter(is_("service_type", service_type))
    if open_only:
        df = df.filter(F.col("service_end").isNull())
    return df.select("participant_id", "service_id", "service_start", "service_end",
                     "program_id", "program_start", "program_end").distinct()


def clients_with_service(ctx: Context, service_type: str, open_only: bool = False) -> DataFrame:
    return service_rows(ctx, service_type, open_only).select("participant_id").distinct()


def core_program_cohort(ctx: Context) -> DataFrame:
    """Cohort rows of the core programs (CHD, community navigation, violence prevention)."""
    return enrolled(ctx).filter(contains("program_type", *ctx.settings.core_programs))


# ---------------------------------------------------------------- grant cohort

def grant_cohort(ctx: Context, grant_type: str) -> DataFrame:
    """Cohort rows paid by one grant, with newness and discharge level per client."""

    def build():
        t1, t2 = ctx.t1, ctx.t2
        rows = window_cohort(ctx).filter(is_("grant_type", grant_type))
        per_client = Window.partitionBy("participant_id")
        discharged = (
            F.when(in_window("program_end", t1, t2), F.lit("program"))
            .when(in_window("service_end", t1, t2) | in_window("grant_end", t1, t2), F.lit("service"))
        )
        return (
            rows.withColumn("_first_grant", F.min("grant_start").over(per_client))
            .withColumn("new_client", F.when(in_window("_first_grant", t1, t2), "new").otherwise("continuing"))
            .withColumn("_d", discharged)
            .withColumn("_all", F.min(F.col("_d").isNotNull().cast("int")).over(per_client))
            .withColumn("discharged_client", F.when(F.col("_all") == 1, F.lit("program")).otherwise(F.col("_d")))
            .drop("_first_grant", "_d", "_all")
        )

    return ctx.derived(("grant_cohort", grant_type.strip().lower()), build)


# ---------------------------------------------------------------- stints

def numbered_programs(ctx: Context, mode: str = "previous") -> DataFrame:
    """Programs with a non-NULL start, each tagged with its stint number."""
    return ctx.derived(("numbered_programs", mode), lambda: number_episodes(
        ctx.programs.select("participant_id", "program_id", "program_type", "program_start", "program_end"),
        "participant_id", "program_start", "program_end", "program_id", mode,
    ).withColumnRenamed("episode_num", "stint_num"))


def enrollment_stints(ctx: Context, mode: str = "previous") -> DataFrame:
    """Each client's programs merged into numbered stints with start and end dates."""

    def build():
        ep = episodes(
            ctx.programs.select("participant_id", "program_id", "program_start", "program_end"),
            "participant_id", "program_start", "program_end", "program_id", mode,
        )
        return ep.select(
            "participant_id",
            F.col("episode_num").alias("stint_num"),
            F.col("episode_start").alias("stint_start"),
            F.col("episode_end").alias("stint_end"),
            F.col("n_members").alias("n_programs"),
        )

    return ctx.derived(("stints", mode), build)


def stint_count(ctx: Context) -> DataFrame:
    """Per client, the number of separate enrolment stints (previous mode)."""
    return ctx.derived("stint_count", lambda: enrollment_stints(ctx).groupBy("participant_id").agg(
        F.max("stint_num").cast("int").alias("stints")))


def latest_stint(ctx: Context) -> DataFrame:
    """Per client: start of the highest-numbered stint, whether the client has
    exactly one stint, and the latest non-NULL stint end."""
    return ctx.derived("latest_stint", lambda: enrollment_stints(ctx).groupBy("participant_id").agg(
        F.max_by("stint_start", "stint_num").alias("stint_start"),
        (F.max("stint_num") == 1).alias("one_stint"),
        F.max("stint_end").alias("latest_stint_end"),
    ))


# ---------------------------------------------------------------- funding intervals

def funding_intervals(ctx: Context) -> DataFrame:
    """One dated row per program, service and funding line over all programs.

    Missing dates inherit from the parent; an end past the parent's end is
    clipped to it; funding lines ending on or before their service's start are
    dropped.  Gaps read ``NO_SERVICE`` / ``NO_GRANT``.
    """

    def clip(start, end, p_start, p_end):
        s = F.coalesce(start, p_start)
        e = F.coalesce(end, p_end)
        e = F.when(e.isNotNull() & p_end.isNotNull() & (e > p_end) & (p_end > s), p_end).otherwise(e)
        return s, e

    def build():
        p = ctx.programs.select("program_id", "participant_id", "program_type", "program_start", "program_end")
        s = ctx.services.select("service_id", "program_id", "service_type",
                                F.col("service_start").alias("_ss"), F.col("service_end").alias("_se"))
        ps = p.join(s, "program_id", "left")
        ss, se = clip(F.col("_ss"), F.col("_se"), F.col("program_start"), F.col("program_end"))
        ps = ps.select(
            "participant_id", "program_id", "program_type", "program_start", "program_end", "service_id",
            F.coalesce(F.col("service_type"), F.when(F.col("service_id").isNull(), F.lit("NO_SERVICE"))).alias("service_type"),
            ss.alias("service_start"), se.alias("service_end"),
        )
        f = ctx.fundings.select("grant_id", "service_id", "grant_type",
                                F.col("grant_start").alias("_gs"), F.col("grant_end").alias("_ge"))
        lines = ps.select("service_id", "service_start", "service_end").filter(
            F.col("service_id").isNotNull()).join(f, "service_id")
        gs, ge = clip(F.col("_gs"), F.col("_ge"), F.col("service_start"), F.col("service_end"))
        lines = lines.select("service_id", "grant_id", "grant_type", gs.alias("grant_start"), ge.alias("grant_end")).filter(
            ~F.coalesce(F.col("grant_end") <= F.col("service_start"), F.lit(False)))
        out = ps.join(lines, "service_id", "left")
        no_line = F.col("grant_id").isNull()
        return out.select(
            "participant_id", "program_id", "program_type", "program_start", "program_end",
            "service_id", "service_type", "service_start", "service_end", "grant_id",
            F.when(F.col("service_id").isNull(), F.lit("NO_SERVICE"))
            .when(no_line, F.lit("NO_GRANT")).otherwise(F.col("grant_type")).alias("grant_type"),
            F.when(no_line, F.col("service_start")).otherwise(F.col("grant_start")).alias("grant_start"),
            F.when(no_line, F.col("service_end")).otherwise(F.col("grant_end")).alias("grant_end"),
        )

    return ctx.derived("funding_intervals", build)


# ---------------------------------------------------------------- teams and summaries

def client_teams(ctx: Context) -> DataFrame:
    """Teams of the case manager, outreach worker and attorney of clients with
    open services, and the client's overall team."""
    open_svc = cohort(ctx).filter(F.col("service_end").isNull() & F.col("service_id").isNotNull()).select(
        "participant_id", "service_id", norm("service_type").alias("svc_type")).distinct()
    staff = ctx.staff_assignments.filter(
        F.col("staff_end_date").isNull() & is_yes("staff_active")
    ).select("service_id", "assignment_id", "staff_type", "team", "staff_start_date")
    active = open_svc.join(staff, "service_id")
    role = norm("staff_type")

    def pick(r):
        return F.max(F.when(role == r, F.struct("staff_start_date", "assignment_id", "team")))["team"]

    per_client = active.groupBy("participant_id").agg(
        pick("case manager").alias("cm_team"),
        pick("outreach worker").alias("outreach_team"),
        pick("assigned attorney").alias("attorney_team"),
        F.count_distinct("svc_type").cast("int").alias("n_service_types"),
    )
    team_counts = active.filter(F.col("team").isNotNull()).groupBy("participant_id", "team").agg(
        F.count(F.lit(1)).alias("n"))
    best = top_one(team_counts, "participant_id", [F.col("n").desc(), F.col("team").asc()])
    out = per_client.join(best, "participant_id", "left")
    return out.select(
        "participant_id", "cm_team", "outreach_team", "attorney_team", "n_service_types",
        F.when(F.col("n") >= F.col("n_service_types"), F.col("team")).alias("participant_team"),
    )


def latest_plan(ctx: Context) -> DataFrame:
    """Each client's plan with the latest isp_start (ties: larger isp_id)."""
    return ctx.derived("latest_plan", lambda: ctx.service_plans.groupBy("participant_id").agg(
        F.max(F.struct("isp_start", "isp_id", "latest_update")).alias("_p")).select(
        "participant_id", F.col("_p.isp_id").alias("isp_id"), F.col("_p.isp_start").alias("isp_start"),
        F.col("_p.latest_update").alias("latest_isp_update")))


def staff_linkages(ctx: Context) -> DataFrame:
    """Distinct linkages made by agency staff (exact copies collapse)."""
    return ctx.derived("staff_linkages", lambda: ctx.linkages.filter(
        is_("client_initiated", ctx.settings.staff_label)).select(
        "linkage_id", "participant_id", "linkage_type", "internal_program", "internal_external",
        "linkage_org", "linked_date", "start_date", "end_date", "end_status").dropDuplicates(["linkage_id"]))


def session_days(ctx: Context, service_type: str) -> DataFrame:
    """Distinct (client, date) of a service type's sessions with a success flag.

    Aggregating before any join collapses the placeholder client's many rows
    into at most one per day, so no join on the client key sees a hot key.
    """
    return ctx.derived(("session_days", service_type), lambda: ctx.contact_sessions.filter(
        is_("service_type", service_type) & F.col("session_date").isNotNull()).groupBy(
        "participant_id", "session_date").agg(F.max(is_yes("successful_contact")).alias("successful")))


def case_management_summary(ctx: Context) -> DataFrame:
    """Per open case-management service: staff linkages, successful sessions and
    attempts since the service began, and the client's plan dates."""

    def build():
        svc = service_rows(ctx, "case management", open_only=True).select(
            "participant_id", "service_id", "service_start")
        as_of = dlit(ctx.as_of)
        links = svc.join(staff_linkages(ctx).select("participant_id", "linkage_id", "linked_date"), "participant_id").filter(
            (F.col("linked_date") >= F.col("service_start")) & (F.col("linked_date") <= as_of)
        ).groupBy("service_id").agg(
            F.count_distinct("linkage_id").alias("linkages_count"), F.max("linked_date").alias("latest_linkage"))
        sess = svc.join(session_days(ctx, "case management"), "participant_id").filter(
            (F.col("session_date") >= F.col("service_start")) & (F.col("session_date") <= as_of)
        ).groupBy("service_id").agg(
            F.count_if("successful").alias("sessions_count"),
            F.max(F.when(F.col("successful"), F.col("session_date"))).alias("latest_session"),
            F.count(F.lit(1)).alias("attempts_count"),
            F.max("session_date").alias("latest_attempt"),
        )
        out = svc.join(links, "service_id", "left").join(sess, "service_id", "left").join(
            latest_plan(ctx).drop("isp_id"), "participant_id", "left")
        return out.select(
            "participant_id", "service_id", "service_start",
            F.coalesce("linkages_count", F.lit(0)).cast("bigint").alias("linkages_count"), "latest_linkage",
            F.coalesce("sessions_count", F.lit(0)).cast("bigint").alias("sessions_count"), "latest_session",
            F.coalesce("attempts_count", F.lit(0)).cast("bigint").alias("attempts_count"), "latest_attempt",
            "isp_start", "latest_isp_update",
        )

    return ctx.derived("cm_summary", build)


OUTREACH_FORMS = {
    "eligibility screening": "screenings",
    "safety assessment": "safety_assessments",
    "safety intervention": "interventions",
}


def outreach_form_tally(ctx: Context) -> DataFrame:
    """Per client: distinct dates and latest date of each outreach form, and the
    timing label of the latest safety intervention."""

    def build():
        t = norm("assessment_type")
        forms = ctx.assessments.filter(F.col("assessment_date").isNotNull() & t.isin(*OUTREACH_FORMS)).select(
            "participant_id", t.alias("form"), "assessment_date", "assessment_id",
            norm("time_of_assessment").alias("timing"))
        per_form = forms.groupBy("participant_id", "form").agg(
            F.count_distinct("assessment_date").alias("n"),
            F.max(F.struct("assessment_date", "assessment_id", "timing")).alias("latest"))
        aggs = []
        for form, name in OUTREACH_FORMS.items():
            aggs.append(F.max(F.when(F.col("form") == form, F.col("n"))).alias(name))
            aggs.append(F.max(F.when(F.col("form") == form, F.col("latest.assessment_date"))).alias(
                "latest_" + {"screenings": "screening", "safety_assessments": "safety_assessment",
                             "interventions": "intervention"}[name]))
        aggs.append(F.max(F.when(F.col("form") == "safety intervention", F.col("latest.timing"))).alias(
            "latest_intervention_timing"))
        return per_form.groupBy("participant_id").agg(*aggs)

    return ctx.derived("outreach_forms", build)


def outreach_tracker(ctx: Context) -> DataFrame:
    """Per active outreach service: screenings, safety assessments and
    interventions done, latest dates, and the latest intervention's timing."""
    svc = service_rows(ctx, "outreach", open_only=True).filter(F.col("program_end").isNull()).select(
        "participant_id", "service_id").distinct()
    out = svc.join(outreach_form_tally(ctx), "participant_id", "left")
    return out.select(
        "participant_id", "service_id",
        F.coalesce("screenings", F.lit(0)).cast("bigint").alias("screenings"), "latest_screening",
        F.coalesce("safety_assessments", F.lit(0)).cast("bigint").alias("safety_assessments"),
        "latest_safety_assessment",
        F.coalesce("interventions", F.lit(0)).cast("bigint").alias("interventions"), "latest_intervention",
        "latest_intervention_timing",
    )


# ---------------------------------------------------------------- legal cases

def program_linked_cases(ctx: Context) -> DataFrame:
    """Legal cases tied to a program enrolment, with charge class and whether
    the charge was reduced."""

    def build():
        cases = ctx.legal_cases.withColumn("start", F.coalesce("case_start", "arrest_date")).filter(
            ~contains("mycase_name", "traffic") & ~contains("case_id", "tr"))
        progs = ctx.programs.select("participant_id", "program_start", "program_end")
        ps, pe, st = F.col("program_start"), F.col("program_end"), F.col("start")
        near = F.when(
            st.isNull(), pe.isNull()
        ).otherwise(
            (F.date_sub(ps, 60) < st) & (pe.isNull() | (st < pe))
        ) & (F.col("case_end").isNull() | (F.col("case_end") > ps))
        linked = cases.select("mycase_id", "participant_id", "start", "case_end").join(progs, "participant_id").filter(
            F.coalesce(near, F.lit(False))).select("mycase_id").distinct()
        single = stint_count(ctx).filter(F.col("stints") == 1).select("participant_id")
        by_stint = cases.join(single, "participant_id", "left_semi").select("mycase_id")
        keep = linked.unionByName(by_stint).distinct()
        kept = cases.join(keep, "mycase_id", "left_semi")
        return with_charge_columns(kept).withColumn("case_start", F.col("start")).drop("start")

    return ctx.derived("linked_cases", build)


def with_charge_columns(cases: DataFrame) -> DataFrame:
    """Add class_type (Felony, Misdemeanor or Missing by the pre-trial class)
    and fel_reduction (how the post-trial class compares with it)."""
    prior, after = charge_rank("class_prior_to_trial_plea"), charge_rank("class_after_trial_plea")
    first_word = F.lower(F.trim(F.col("class_prior_to_trial_plea")))
    return cases.select(
        "*",
        F.when(first_word.startswith("felony"), "Felony").when(first_word.startswith("misdemeanor"), "Misdemeanor")
        .otherwise("Missing").alias("class_type"),
        F.when(prior < after, "reduced").when(prior > after, "increased").when(prior == after, "remained")
        .when(prior.isNotNull() & after.isNull(), "missing post").otherwise("missing").alias("fel_reduction"),
        prior.alias("prior_rank"),
    )


def diversion_cohort(ctx: Context) -> DataFrame:
    """Diversion clients (an RJCC stage or a diverted case) restricted to their
    RJCC cohort rows, or all their rows if they have one program type."""
    t1, t2 = ctx.t1, ctx.t2
    stages = ctx.legal_cases.select("participant_id", F.explode("stages").alias("s")).filter(
        is_("s.stage", "rjcc") & (F.col("s.stage_start") < dlit(t2))
        & (F.col("s.stage_end").isNull() | in_window("s.stage_end", t1, t2))
    ).select("participant_id")
    diverted = ctx.legal_cases.filter(contains("case_outcome", "divert") | contains("case_status", "divert")).select(
        "participant_id")
    clients = stages.unionByName(diverted).distinct()
    rows = enrolled(ctx).join(clients, "participant_id", "left_semi")
    n_types = rows.groupBy("participant_id").agg(F.count_distinct(norm("program_type")).alias("_n"))
    return rows.join(n_types, "participant_id").filter(is_("program_type", "rjcc") | (F.col("_n") == 1)).drop("_n")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables (registered as views under their names)
# stating the same results for the default window 2025-01-01 .. 2025-12-31.

WINDOW_COHORT_CTE = """
cohort AS (
  SELECT ps.participant_id, ps.program_id, ps.program_type, ps.program_start, ps.program_end,
         ps.service_id, ps.service_type, ps.service_start, ps.service_end, f.grant_id,
         CASE WHEN (f.grant_start IS NULL OR f.grant_start <= DATE '2025-12-31')
               AND (f.grant_end IS NULL OR f.grant_end >= DATE '2025-01-01') THEN f.grant_type END AS grant_type,
         CASE WHEN (f.grant_start IS NULL OR f.grant_start <= DATE '2025-12-31')
               AND (f.grant_end IS NULL OR f.grant_end >= DATE '2025-01-01') THEN f.grant_start END AS grant_start,
         CASE WHEN (f.grant_start IS NULL OR f.grant_start <= DATE '2025-12-31')
               AND (f.grant_end IS NULL OR f.grant_end >= DATE '2025-01-01') THEN f.grant_end END AS grant_end
  FROM (
    SELECT p.participant_id, p.program_id, p.program_type, p.program_start, p.program_end,
           s.service_id, s.service_type, s.service_start, s.service_end
    FROM programs p LEFT JOIN services s ON s.program_id = p.program_id
    WHERE (p.program_start IS NULL OR p.program_start <= DATE '2025-12-31')
      AND (p.program_end IS NULL OR p.program_end >= DATE '2025-01-01')
      AND (s.service_start IS NULL OR s.service_start <= DATE '2025-12-31')
      AND (s.service_end IS NULL OR s.service_end >= DATE '2025-01-01')
  ) ps LEFT JOIN fundings f ON f.service_id = ps.service_id
)"""

WINDOW_COHORT_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT c.participant_id, c.program_id, c.program_type, c.program_start, c.program_end, c.service_id, c.service_type,
       c.service_start, c.service_end, c.grant_id, c.grant_type, c.grant_start, c.grant_end,
       pe.first_name, pe.last_name, pe.birth_date, pe.gender, pe.race
FROM cohort c LEFT JOIN participants pe ON pe.participant_id = c.participant_id
"""

_ORDERED_PROGRAMS = """
ordered AS (
  SELECT participant_id, program_id, program_start, program_end,
         lag(program_end) OVER (PARTITION BY participant_id ORDER BY program_start, program_id) AS prev_end,
         row_number() OVER (PARTITION BY participant_id ORDER BY program_start, program_id) AS rn
  FROM programs WHERE program_start IS NOT NULL
)"""

STINT_COUNT_SQL = f"""
WITH {_ORDERED_PROGRAMS}
SELECT participant_id,
       CAST(1 + count(*) FILTER (WHERE prev_end IS NOT NULL AND program_start > prev_end) AS INTEGER) AS stints
FROM ordered GROUP BY participant_id
"""

STINTS_CTE = f"""{_ORDERED_PROGRAMS},
st_flagged AS (
  SELECT *, CASE WHEN rn = 1 OR (prev_end IS NOT NULL AND prev_end < program_start) THEN 1 ELSE 0 END AS opens
  FROM ordered
),
st_numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY participant_id ORDER BY program_start, program_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_num
  FROM st_flagged
),
stints AS (
  SELECT participant_id, CAST(stint_num AS INTEGER) AS stint_num, min(program_start) AS stint_start,
         CASE WHEN bool_or(program_end IS NULL) THEN NULL ELSE max(program_end) END AS stint_end,
         CAST(count(*) AS INTEGER) AS n_programs
  FROM st_numbered GROUP BY participant_id, stint_num
)"""

ENROLLMENT_STINTS_SQL = f"""
WITH {_ORDERED_PROGRAMS},
flagged AS (
  SELECT *, CASE WHEN rn = 1 OR (prev_end IS NOT NULL AND prev_end < program_start) THEN 1 ELSE 0 END AS opens
  FROM ordered
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY participant_id ORDER BY program_start, program_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_num
  FROM flagged
)
SELECT participant_id, CAST(stint_num AS INTEGER) AS stint_num, min(program_start) AS stint_start,
       CASE WHEN bool_or(program_end IS NULL) THEN NULL ELSE max(program_end) END AS stint_end,
       CAST(count(*) AS INTEGER) AS n_programs
FROM numbered GROUP BY participant_id, stint_num
"""

CORE_PROGRAM_COHORT_SQL = f"""
WITH {WINDOW_COHORT_CTE}
SELECT participant_id, program_id, program_type, service_id, service_type, grant_id, grant_type FROM cohort
WHERE lower(program_type) LIKE '%chd%' OR lower(program_type) LIKE '%community navigation%'
   OR lower(program_type) LIKE '%violence prevention%'
"""

GRANT_COHORT_CTE = f"""{WINDOW_COHORT_CTE},
g AS (SELECT * FROM cohort WHERE lower(trim(grant_type)) = 'state vp'),
g_flags AS (
  SELECT *, min(grant_start) OVER (PARTITION BY participant_id) AS first_grant,
         CASE WHEN program_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'program'
              WHEN service_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
                OR grant_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'service' END AS d
  FROM g
),
g_all AS (SELECT *, bool_and(d IS NOT NULL) OVER (PARTITION BY participant_id) AS all_d FROM g_flags),
gcohort AS (
  SELECT participant_id, program_id, program_type, program_start, program_end, service_id, service_type,
         service_start, service_end, grant_id, grant_type, grant_start, grant_end,
         CASE WHEN first_grant BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' THEN 'new' ELSE 'continuing' END
           AS new_client,
         CASE WHEN all_d THEN 'program' ELSE d END AS discharged_client
  FROM g_all
),
gclients AS (
  SELECT participant_id, bool_or(new_client = 'new') AS is_new,
         bool_or(coalesce(discharged_client = 'program', false)) AS discharged
  FROM gcohort GROUP BY participant_id
)"""

GRANT_COHORT_SQL = f"""
WITH {GRANT_COHORT_CTE}
SELECT participant_id, program_id, program_type, service_id, service_type, grant_id, grant_start, grant_end,
       new_client, discharged_client
FROM gcohort
"""

DIVERSION_COHORT_SQL = f"""
WITH {WINDOW_COHORT_CTE},
stage_clients AS (
  SELECT DISTINCT participant_id FROM (SELECT participant_id, unnest(stages) AS s FROM legal_cases)
  WHERE lower(trim(s.stage)) = 'rjcc' AND s.stage_start < DATE '2025-12-31'
    AND (s.stage_end IS NULL OR s.stage_end BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
),
diverted AS (
  SELECT DISTINCT participant_id FROM legal_cases
  WHERE lower(case_outcome) LIKE '%divert%' OR lower(case_status) LIKE '%divert%'
),
clients AS (SELECT participant_id FROM stage_clients UNION SELECT participant_id FROM diverted),
rows AS (SELECT * FROM cohort WHERE participant_id IN (SELECT participant_id FROM clients)),
n AS (SELECT participant_id, count(DISTINCT lower(trim(program_type))) AS n FROM rows GROUP BY participant_id)
SELECT participant_id, program_id, program_type, service_id, service_type, grant_id, grant_type
FROM rows JOIN n USING (participant_id)
WHERE lower(trim(program_type)) = 'rjcc' OR n = 1
"""

FUNDING_INTERVALS_SQL = """
WITH ps AS (
  SELECT p.participant_id, p.program_id, p.program_type, p.program_start, p.program_end, s.service_id,
         coalesce(s.service_type, CASE WHEN s.service_id IS NULL THEN 'NO_SERVICE' END) AS service_type,
         coalesce(s.service_start, p.program_start) AS ss,
         coalesce(s.service_end, p.program_end) AS se0
  FROM programs p LEFT JOIN services s ON s.program_id = p.program_id
),
ps2 AS (
  SELECT *, CASE WHEN se0 IS NOT NULL AND program_end IS NOT NULL AND se0 > program_end AND program_end > ss
                 THEN program_end ELSE se0 END AS se
  FROM ps
),
lines AS (
  SELECT f.service_id, f.grant_id, f.grant_type, coalesce(f.grant_start, ps2.ss) AS gs,
         coalesce(f.grant_end, ps2.se) AS ge0, ps2.ss, ps2.se
  FROM fundings f JOIN ps2 ON ps2.service_id = f.service_id
),
lines2 AS (
  SELECT service_id, grant_id, grant_type, gs,
         CASE WHEN ge0 IS NOT NULL AND se IS NOT NULL AND ge0 > se AND se > gs THEN se ELSE ge0 END AS ge, ss
  FROM lines
),
kept AS (SELECT * FROM lines2 WHERE NOT coalesce(ge <= ss, false))
SELECT ps2.participant_id, ps2.program_id, ps2.program_type, ps2.program_start, ps2.program_end, ps2.service_id,
       ps2.service_type, ps2.ss AS service_start, ps2.se AS service_end, k.grant_id,
       CASE WHEN ps2.service_id IS NULL THEN 'NO_SERVICE' WHEN k.grant_id IS NULL THEN 'NO_GRANT'
            ELSE k.grant_type END AS grant_type,
       CASE WHEN k.grant_id IS NULL THEN ps2.ss ELSE k.gs END AS grant_start,
       CASE WHEN k.grant_id IS NULL THEN ps2.se ELSE k.ge END AS grant_end
FROM ps2 LEFT JOIN kept k ON k.service_id = ps2.service_id
"""

CM_SUMMARY_CTE = f"""{WINDOW_COHORT_CTE},
cm_svc AS (
  SELECT DISTINCT participant_id, service_id, service_start FROM cohort
  WHERE lower(trim(service_type)) = 'case management' AND service_end IS NULL
),
cm_links AS (
  SELECT svc.service_id, count(DISTINCT l.linkage_id) AS n, max(l.linked_date) AS latest
  FROM cm_svc svc JOIN linkages l ON l.participant_id = svc.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff'
    AND l.linked_date >= svc.service_start AND l.linked_date <= DATE '2026-01-15'
  GROUP BY svc.service_id
),
cm_days AS (
  SELECT participant_id, session_date, bool_or(coalesce(lower(trim(successful_contact)) = 'yes', false)) AS ok
  FROM contact_sessions
  WHERE lower(trim(service_type)) = 'case management' AND session_date IS NOT NULL
  GROUP BY participant_id, session_date
),
cm_sess AS (
  SELECT svc.service_id, count(*) FILTER (WHERE ok) AS s, max(session_date) FILTER (WHERE ok) AS ls,
         count(*) AS a, max(session_date) AS la
  FROM cm_svc svc JOIN cm_days d ON d.participant_id = svc.participant_id
  WHERE d.session_date >= svc.service_start AND d.session_date <= DATE '2026-01-15'
  GROUP BY svc.service_id
),
cm_plans AS (
  SELECT participant_id, isp_start, latest_update FROM (
    SELECT DISTINCT participant_id, isp_id, isp_start, latest_update,
           row_number() OVER (PARTITION BY participant_id
                              ORDER BY isp_start DESC NULLS LAST, isp_id DESC, latest_update DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT participant_id, isp_id, isp_start, latest_update FROM service_plans)
  ) WHERE rn = 1
),
cm_summary AS (
SELECT svc.participant_id, svc.service_id, svc.service_start,
       coalesce(links.n, 0) AS linkages_count, links.latest AS latest_linkage,
       coalesce(sess.s, 0) AS sessions_count, sess.ls AS latest_session,
       coalesce(sess.a, 0) AS attempts_count, sess.la AS latest_attempt,
       plans.isp_start, plans.latest_update AS latest_isp_update
FROM cm_svc svc LEFT JOIN cm_links links ON links.service_id = svc.service_id LEFT JOIN cm_sess sess ON sess.service_id = svc.service_id
LEFT JOIN cm_plans plans ON plans.participant_id = svc.participant_id
)"""

CASE_MANAGEMENT_SUMMARY_SQL = f"""
WITH {CM_SUMMARY_CTE}
SELECT * FROM cm_summary
"""

OUTREACH_TRACKER_CTE = f"""{WINDOW_COHORT_CTE},
ot_svc AS (SELECT DISTINCT participant_id, service_id FROM cohort
           WHERE lower(trim(service_type)) = 'outreach' AND service_end IS NULL AND program_end IS NULL),
ot_forms AS (
  SELECT participant_id, lower(trim(assessment_type)) AS form, assessment_date, assessment_id,
         lower(trim(time_of_assessment)) AS timing
  FROM assessments
  WHERE assessment_date IS NOT NULL
    AND lower(trim(assessment_type)) IN ('eligibility screening', 'safety assessment', 'safety intervention')
),
ot_per AS (SELECT participant_id, form, count(DISTINCT assessment_date) AS n, max(assessment_date) AS latest
           FROM ot_forms GROUP BY participant_id, form),
ot_timing AS (
  SELECT participant_id, timing FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id
                                 ORDER BY assessment_date DESC, assessment_id DESC, timing DESC NULLS LAST) AS rn
    FROM ot_forms WHERE form = 'safety intervention'
  ) WHERE rn = 1
),
outreach_tracker AS (
  SELECT s.participant_id, s.service_id,
         coalesce(max(p.n) FILTER (WHERE p.form = 'eligibility screening'), 0) AS screenings,
         max(p.latest) FILTER (WHERE p.form = 'eligibility screening') AS latest_screening,
         coalesce(max(p.n) FILTER (WHERE p.form = 'safety assessment'), 0) AS safety_assessments,
         max(p.latest) FILTER (WHERE p.form = 'safety assessment') AS latest_safety_assessment,
         coalesce(max(p.n) FILTER (WHERE p.form = 'safety intervention'), 0) AS interventions,
         max(p.latest) FILTER (WHERE p.form = 'safety intervention') AS latest_intervention,
         max(t.timing) AS latest_intervention_timing
  FROM ot_svc s LEFT JOIN ot_per p ON p.participant_id = s.participant_id
  LEFT JOIN ot_timing t ON t.participant_id = s.participant_id
  GROUP BY s.participant_id, s.service_id
)"""

OUTREACH_TRACKER_SQL = f"""
WITH {OUTREACH_TRACKER_CTE}
SELECT * FROM outreach_tracker
"""

PROGRAM_LINKED_CASES_SQL = f"""
WITH {_ORDERED_PROGRAMS},
stints AS (
  SELECT participant_id, 1 + count(*) FILTER (WHERE prev_end IS NOT NULL AND program_start > prev_end) AS n
  FROM ordered GROUP BY participant_id
),
cases AS (
  SELECT *, coalesce(case_start, arrest_date) AS st FROM legal_cases
  WHERE NOT coalesce(lower(mycase_name) LIKE '%traffic%', false) AND NOT coalesce(lower(case_id) LIKE '%tr%', false)
),
kept AS (
  SELECT c.* FROM cases c
  WHERE EXISTS (SELECT 1 FROM stints s WHERE s.participant_id = c.participant_id AND s.n = 1)
     OR EXISTS (
       SELECT 1 FROM programs p WHERE p.participant_id = c.participant_id
         AND coalesce(CASE WHEN c.st IS NULL THEN p.program_end IS NULL
                           ELSE CAST(p.program_start - INTERVAL 60 DAY AS DATE) < c.st
                                AND (p.program_end IS NULL OR c.st < p.program_end) END
                      AND (c.case_end IS NULL OR c.case_end > p.program_start), false))
),
ranked AS (
  SELECT *,
         CASE lower(trim(class_prior_to_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3
           WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
           WHEN 'misdemeanor c' THEN 8 END AS prior_rank,
         CASE lower(trim(class_after_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3
           WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
           WHEN 'misdemeanor c' THEN 8 END AS after_rank
  FROM kept
)
SELECT mycase_id, participant_id, st AS case_start, case_end, case_outcome, case_outcome_date, sentence,
       CASE WHEN lower(trim(class_prior_to_trial_plea)) LIKE 'felony%' THEN 'Felony'
            WHEN lower(trim(class_prior_to_trial_plea)) LIKE 'misdemeanor%' THEN 'Misdemeanor' ELSE 'Missing' END
         AS class_type,
       CASE WHEN prior_rank < after_rank THEN 'reduced' WHEN prior_rank > after_rank THEN 'increased'
            WHEN prior_rank = after_rank THEN 'remained'
            WHEN prior_rank IS NOT NULL AND after_rank IS NULL THEN 'missing post' ELSE 'missing' END AS fel_reduction
FROM ranked
"""

LINKED_CASES_CTE = f"""{_ORDERED_PROGRAMS},
lc_stints AS (
  SELECT participant_id, 1 + count(*) FILTER (WHERE prev_end IS NOT NULL AND program_start > prev_end) AS n
  FROM ordered GROUP BY participant_id
),
lc_cases AS (
  SELECT *, coalesce(case_start, arrest_date) AS st FROM legal_cases
  WHERE NOT coalesce(lower(mycase_name) LIKE '%traffic%', false) AND NOT coalesce(lower(case_id) LIKE '%tr%', false)
),
lc_kept AS (
  SELECT c.* FROM lc_cases c
  WHERE EXISTS (SELECT 1 FROM lc_stints s WHERE s.participant_id = c.participant_id AND s.n = 1)
     OR EXISTS (
       SELECT 1 FROM programs p WHERE p.participant_id = c.participant_id
         AND coalesce(CASE WHEN c.st IS NULL THEN p.program_end IS NULL
                           ELSE CAST(p.program_start - INTERVAL 60 DAY AS DATE) < c.st
                                AND (p.program_end IS NULL OR c.st < p.program_end) END
                      AND (c.case_end IS NULL OR c.case_end > p.program_start), false))
),
lc_ranked AS (
  SELECT *,
         CASE lower(trim(class_prior_to_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3
           WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
           WHEN 'misdemeanor c' THEN 8 END AS prior_rank,
         CASE lower(trim(class_after_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3
           WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
           WHEN 'misdemeanor c' THEN 8 END AS after_rank
  FROM lc_kept
),
linked_cases AS (
SELECT mycase_id, participant_id, st AS case_start, case_end, case_outcome, case_outcome_date, sentence,
       legal_id, mycase_name, juvenile_adult, case_type,
       CASE WHEN lower(trim(class_prior_to_trial_plea)) LIKE 'felony%' THEN 'Felony'
            WHEN lower(trim(class_prior_to_trial_plea)) LIKE 'misdemeanor%' THEN 'Misdemeanor' ELSE 'Missing' END
         AS class_type,
       CASE WHEN prior_rank < after_rank THEN 'reduced' WHEN prior_rank > after_rank THEN 'increased'
            WHEN prior_rank = after_rank THEN 'remained'
            WHEN prior_rank IS NOT NULL AND after_rank IS NULL THEN 'missing post' ELSE 'missing' END AS fel_reduction
FROM lc_ranked
)"""


CLIENT_TEAMS_CTE = f"""{WINDOW_COHORT_CTE},
ct_open AS (SELECT DISTINCT participant_id, service_id, lower(trim(service_type)) AS svc_type FROM cohort
            WHERE service_end IS NULL AND service_id IS NOT NULL),
ct_active AS (
  SELECT o.participant_id, o.svc_type, a.assignment_id, lower(trim(a.staff_type)) AS role, a.team, a.staff_start_date
  FROM ct_open o JOIN staff_assignments a ON a.service_id = o.service_id
  WHERE a.staff_end_date IS NULL AND lower(trim(a.staff_active)) = 'yes'
),
ct_roles AS (
  SELECT participant_id, role, team FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id, role
                                 ORDER BY staff_start_date DESC NULLS LAST, assignment_id DESC) AS rn
    FROM ct_active
  ) WHERE rn = 1
),
ct_counts AS (
  SELECT participant_id, team, count(*) AS n FROM ct_active WHERE team IS NOT NULL GROUP BY participant_id, team
),
ct_best AS (
  SELECT participant_id, team, n FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY n DESC, team) AS rn FROM ct_counts
  ) WHERE rn = 1
),
client_teams AS (
  SELECT a.participant_id,
         max(r.team) FILTER (WHERE r.role = 'case manager') AS cm_team,
         max(r.team) FILTER (WHERE r.role = 'outreach worker') AS outreach_team,
         max(r.team) FILTER (WHERE r.role = 'assigned attorney') AS attorney_team,
         CAST(count(DISTINCT a.svc_type) AS INTEGER) AS n_service_types
  FROM ct_active a LEFT JOIN ct_roles r ON r.participant_id = a.participant_id
  GROUP BY a.participant_id
),
client_teams_full AS (
  SELECT t.*, CASE WHEN b.n >= t.n_service_types THEN b.team END AS participant_team
  FROM client_teams t LEFT JOIN ct_best b ON b.participant_id = t.participant_id
)"""

CLIENT_TEAMS_SQL = f"""
WITH {CLIENT_TEAMS_CTE}
SELECT participant_id, cm_team, outreach_team, attorney_team, n_service_types, participant_team FROM client_teams_full
"""
