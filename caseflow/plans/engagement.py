"""Service-engagement audit.

Every core-program service in the window is classified from its activity --
session days, assessment and plan days, legal time entries, time in custody
and open court stages -- by a first-match rule chain per service type; the
close reason can override the result.  Closed programs are then scored to say
how the client left.

Activity is reduced to distinct (client, day) rows before it meets the
services, so a client with a very large number of records becomes at most one
row per day before any join on the client key.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import dlit, in_window, is_, is_yes, norm, overlaps
from .cohorts import STINTS_CTE, WINDOW_COHORT_CTE, core_program_cohort, enrollment_stints
from .referrals import REFERRAL_REVIEW_SQL, referral_review

# Close reasons that do not override an engagement status.
NON_OVERRIDING = ("successfully completed program", "moved", "other")

# Statuses that count as a service received, per service type.
DEFAULT_ALLOWED = {
    "legal": ("Enrolled", "Aftercare"),
    "case management": ("Enrolled", "Aftercare"),
    "outreach": ("Enrolled", "Enrolled Enough", "Enrolled Enough (Incarcerated)", "Aftercare"),
    "civic engagement": ("Enrolled",),
    "victim services": ("Enrolled",),
    "therapy": ("Enrolled",),
}

# The same lists may be keyed by the classifier that produces the status.
CLASSIFIER_TYPES = {
    "cm_enrolled": ("case management",),
    "outreach_enrolled": ("outreach",),
    "legal_enrolled": ("legal",),
    "other_services_enrolled": ("therapy", "victim services", "civic engagement"),
}

# Closure score of each final status; other labels score NULL.
STATUS_SCORES = {
    "enrolled": 7,
    "aftercare": 6,
    "inactive": 5,
    "incarcerated": 4,
    "enrolled enough": 3,
    "non-responsive": 2,
    "declined": 1,
}

# Court stages after disposition; an open one weighs 0.25 in the legal score.
POST_DISPOSITION_STAGES = (
    "expungement/seal", "aftercare", "msnp", "probation", "supervised release", "post-conviction",
    "supervision (adult)", "supervision (juvi)",
)


# ---------------------------------------------------------------- roster

def service_roster(ctx: Context) -> DataFrame:
    """Every core-program service in the window with new/continuing and
    closed/ongoing flags at stint, program and service level."""

    def build():
        t1, t2 = ctx.t1, ctx.t2
        svc = core_program_cohort(ctx).filter(F.col("service_id").isNotNull()).select(
            "participant_id", "program_id", "service_id", "program_type", "service_type", "service_start",
            "service_end", "program_start", "program_end").dropDuplicates(["service_id"])
        stints = enrollment_stints(ctx).select("participant_id", "stint_num", "stint_start", "stint_end")
        in_stint = svc.join(stints, "participant_id").filter(
            (F.col("stint_start") <= F.col("program_start"))
            & (F.col("stint_end").isNull() | (F.col("stint_end") >= F.col("program_start")))).groupBy(
            "service_id").agg(F.max("stint_num").alias("stint_num"))
        svc = svc.join(in_stint, "service_id", "left")
        new_svc = F.coalesce(F.col("service_start") >= dlit(t1), F.lit(False))
        new_prog = F.coalesce(F.col("program_start") >= dlit(t1), F.lit(False))
        w = Window.partitionBy("participant_id", "stint_num")
        all_new = F.min(new_svc.cast("int")).over(w)
        any_new = F.max(new_svc.cast("int")).over(w)
        stint_status = F.when(all_new == 1, "new").when(any_new == 0, "continuing").otherwise("reopened")
        return svc.select(
            "participant_id", "program_id", "service_id", "program_type", "service_type", "service_start",
            "service_end", "program_start", "program_end", "stint_num", stint_status.alias("stint_status"),
            F.when(new_prog, "new").otherwise("continuing").alias("program_status"),
            F.when(new_svc, "new").otherwise("continuing").alias("service_status"),
            F.coalesce(F.col("program_end") <= dlit(t2), F.lit(False)).alias("program_closed"),
            F.coalesce(F.col("service_end") <= dlit(t2), F.lit(False)).alias("service_closed"))

    return ctx.derived("service_roster", build)


def service_roster_pathway(ctx: Context) -> DataFrame:
    """How each roster service's client was referred: by a referral form matched
    to its program, else by program and service unless the stint continues."""
    forms = referral_review(ctx).select("participant_id", F.col("first_program_start").alias("program_start"),
                                        F.lit(True).alias("by_form")).dropna().distinct()
    program, service = norm("program_type"), norm("service_type")
    violence = program == "violence prevention"
    pathway = (F.when(F.col("by_form"), "Jotform Referral")
               .when(F.col("stint_status") == "continuing", F.lit(None))
               .when(program == "community navigation", "SCaN Referral")
               .when(violence & (service == "victim services"), "Victim Services Referral")
               .when(violence & (service == "civic engagement"), "Civic Engagement Referral"))
    return service_roster(ctx).join(forms, ["participant_id", "program_start"], "left").select(
        "service_id", "participant_id", "program_id", "program_type", "service_type", "stint_status",
        pathway.alias("referral_pathway"))


def intake_closure_info(ctx: Context) -> DataFrame:
    """Per roster service: an intake inside its program, and its close reason
    defaulting to the program's."""

    def build():
        roster = service_roster(ctx).select("participant_id", "program_id", "service_id", "program_start",
                                            "program_end")
        intakes = ctx.assessments.filter(is_("assessment_type", "intake") & F.col("assessment_date").isNotNull()).select(
            "participant_id", "assessment_date")
        had = roster.join(intakes, "participant_id").filter(
            (F.col("assessment_date") >= F.col("program_start"))
            & (F.col("assessment_date") <= F.coalesce("program_end", dlit(ctx.as_of)))).select("service_id").distinct()
        reasons = roster.join(ctx.services.select("service_id", F.col("close_reason").alias("_sr")), "service_id", "left").join(
            ctx.programs.select("program_id", F.col("close_reason").alias("_pr")), "program_id", "left")
        return reasons.join(had.withColumn("had_intake", F.lit(True)), "service_id", "left").select(
            "service_id", "participant_id", F.coalesce("had_intake", F.lit(False)).alias("had_intake"),
            F.coalesce(F.trim("_sr"), F.trim("_pr")).alias("close_reason"))

    return ctx.derived("intake_closure", build)


OTHER_TYPES = ("therapy", "victim services", "civic engagement")
AUDITED_TYPES = ("case management", "outreach", "legal", *OTHER_TYPES)
SCREENING_FORMS = ("eligibility screening", "safety assessment", "safety intervention")


def _override(reason: Column) -> tuple[Column, Column]:
    """(is_overriding, display name) of a close reason."""
    r = norm(reason)
    overriding = r.isNotNull() & ~r.isin(*NON_OVERRIDING)
    name = F.regexp_replace(F.trim(reason), "(?i)( to)? services$", "")
    return F.coalesce(overriding, F.lit(False)), name


def _activity_days(ctx: Context) -> DataFrame:
    """Distinct (client, day) of assessments and plan starts, updates and reviews."""
    a = ctx.assessments.select("participant_id", F.col("assessment_date").alias("day"))
    plans = ctx.service_plans.select("participant_id", F.explode(F.array_union(
        F.array("isp_start", "latest_update"), F.coalesce("review_dates", F.array().cast("array<date>")))).alias("day"))
    return a.unionByName(plans).filter(F.col("day").isNotNull()).distinct()


def _event_days(ctx: Context) -> DataFrame:
    """One row per client, service type and day with contacts, and one per day with records.

    ``met``, ``successful`` and ``entry`` (a time entry or note) describe the
    day's contacts.  ``records`` counts what else the type's rules look at:
    for case management any assessment or plan date, for outreach the kinds of
    screening form.
    """
    kind, day = norm("service_type"), F.col("session_date")
    some = lambda c: F.coalesce(F.max(c), F.lit(False))
    contacts = ctx.contact_sessions.filter(
        kind.isin(*AUDITED_TYPES) & day.isNotNull() & (~kind.isin(*OTHER_TYPES) | (day < dlit(ctx.t2)))).groupBy(
        "participant_id", kind.alias("kind"), day.alias("day")).agg(
        some(is_yes("successful_contact")).alias("successful"),
        some(norm("record_kind").isin("time entry", "note")).alias("entry")).select(
        "participant_id", "kind", "day", F.lit(True).alias("met"), "successful", "entry", F.lit(0).cast("long").alias("records"))
    form = norm("assessment_type")
    forms = ctx.assessments.filter(form.isin(*SCREENING_FORMS) & F.col("assessment_date").isNotNull()).groupBy(
        "participant_id", F.col("assessment_date").alias("day")).agg(F.count_distinct(form).alias("records"))
    no = F.lit(False)
    records = _activity_days(ctx).select("participant_id", F.lit("case management").alias("kind"), "day", F.lit(1).cast("long").alias("records")).unionByName(
        forms.select("participant_id", F.lit("outreach").alias("kind"), "day", "records"))
    return contacts.unionByName(records.select("*", no.alias("met"), no.alias("successful"), no.alias("entry")))


def _custody_intervals(ctx: Context) -> DataFrame:
    """Custody entries as intervals: each lasts until the next entry's date
    (ordered by date, then id); the last is open (NULL end)."""
    h = ctx.participants.select("participant_id", F.explode("custody_history").alias("h")).select(
        "participant_id", F.col("h.custody_status_id").alias("id"), F.col("h.custody_status_date").alias("d"),
        is_("h.custody_status", "in custody").alias("in_custody")).filter(F.col("d").isNotNull())
    w = Window.partitionBy("participant_id").orderBy("d", "id")
    return h.withColumn("until", F.lead("d").over(w))


def _measures(ctx: Context) -> DataFrame:
    """One row per audited service with all that the rule chains look at.

    Contacts are read once for all service types.  ``sessions``, ``successes``
    and ``records`` count days (or forms) within the service's period, their
    ``_w`` forms those also in the window; ``entries`` count the client's days
    whatever the period.
    """

    def build():
        t1, t2 = ctx.t1, ctx.t2
        end = F.coalesce("service_end", "program_end", dlit(ctx.as_of))
        kind = norm("service_type")
        svc = service_roster(ctx).filter(kind.isin(*AUDITED_TYPES)).select(
            "participant_id", "service_id", kind.alias("kind"), "service_start", end.alias("period_end"),
            F.datediff(end, F.col("service_start")).alias("days"))
        inside = (F.col("day") >= F.col("service_start")) & (F.col("day") <= F.col("period_end"))
        shown = in_window("day", t1, t2)
        counts = {
            "sessions": inside & F.col("met"), "sessions_w": inside & F.col("met") & shown,
            "successes": inside & F.col("successful"), "successes_w": inside & F.col("successful") & shown,
            "entries": F.col("entry"), "entries_w": F.col("entry") & shown,
            "records_w": inside & (F.col("records") > 0) & shown,
        }
        events = svc.join(_event_days(ctx), ["participant_id", "kind"]).groupBy("service_id").agg(
            *(F.count_if(c).alias(n) for n, c in counts.items()), F.sum(F.when(inside, F.col("records"))).alias("records"),
            F.max(F.when(F.col("entry"), F.col("day"))).alias("last_entry"))

        lo = F.greatest("d", "service_start")
        hi = F.least(F.coalesce("until", "period_end"), F.col("period_end"))
        custody = svc.filter("kind = 'outreach'").join(_custody_intervals(ctx).filter("in_custody"), "participant_id").groupBy(
            "service_id").agg(F.sum(F.greatest(F.datediff(hi, lo), F.lit(0))).alias("custody_days"))

        stages = ctx.legal_cases.select("participant_id", F.explode("stages").alias("s")).select(
            "participant_id", norm("s.stage").alias("stage"), F.col("s.stage_start").alias("ss"), F.col("s.stage_end").alias("se"))
        weight = (F.when(F.col("stage").isin(*POST_DISPOSITION_STAGES), 0.25)
                  .when(F.col("stage").startswith("case closed"), 0.0).otherwise(1.0))
        in_period = ((F.col("ss").isNull() | (F.col("ss") <= F.col("period_end")))
                     & (F.col("se").isNull() | (F.col("se") >= F.col("service_start"))))
        court = svc.filter("kind = 'legal'").join(stages, "participant_id").groupBy("service_id").agg(
            F.sum(F.when(overlaps("ss", "se", t1, t2), weight)).alias("open_score"), F.max(in_period).alias("stage_in_period"))

        reasons = intake_closure_info(ctx).select("service_id", "close_reason")
        return (svc.join(reasons, "service_id", "left").join(events, "service_id", "left").join(custody, "service_id", "left")
                .join(court, "service_id", "left").fillna(0, subset=[*counts, "records", "custody_days"]))

    return ctx.derived("service_measures", build)


def _recent(ctx: Context, days: int) -> Column:
    """Whether the service started within ``days`` of the window's end."""
    return F.coalesce(F.col("service_start") > F.date_sub(dlit(ctx.t2), days), F.lit(False))


def _short(most: int) -> Column:
    return F.coalesce(F.col("days") <= most, F.lit(False))


def _cm_status(ctx: Context, partial: int = 5, full: int = 10, declined_days: int = 31) -> Column:
    S, Sw, A, Aw = (F.col(c) for c in ("successes", "successes_w", "records", "records_w"))
    recent = _recent(ctx, 45)
    status = (F.when(_short(declined_days) & (S <= partial), "Declined")
              .when(recent & (A > 0) & (Sw == 0) & (Aw == 0), "Inactive")
              .when(recent & ((Sw + Aw) > 0), "Enrolled")
              .when((S <= partial) | (A == 0), "Non-Responsive")
              .when((S >= full) & (Sw < full) & (Aw == 0) & (A > 0), "Aftercare")
              .otherwise("Enrolled"))
    over, name = _override(F.col("close_reason"))
    keep = (norm(name) == "non-responsive") & status.isin("Enrolled", "Aftercare")
    return F.when(over & ~F.coalesce(keep, F.lit(False)), name).otherwise(status)


def _custody_share() -> Column:
    return F.try_divide(F.col("custody_days").cast("double"), F.col("days").cast("double"))


def _outreach_status(ctx: Context, partial: int = 5, full: int = 10, declined_days: int = 31) -> Column:
    S, Sw, A, Aw = (F.col(c) for c in ("sessions", "sessions_w", "records", "records_w"))
    status = (F.when(_short(declined_days), "Declined")
              .when((Aw > 1) | (Sw >= full), "Enrolled")
              .when(_recent(ctx, 45) & ((S + A) > 0) & (Sw == 0) & (Aw == 0), "Inactive")
              .when(F.coalesce(_custody_share() > 0.5, F.lit(False)) & ((Sw >= partial) | (Aw >= 1)), "Enrolled Enough (Incarcerated)")
              .when((Sw >= partial) | (Aw == 1), "Enrolled Enough")
              .when(S > partial, "Aftercare")
              .otherwise("Non-Responsive"))
    over, name = _override(F.col("close_reason"))
    return F.when(over, name).otherwise(status)


def _entries() -> tuple[Column, Column]:
    """Legal entry days, in all and in the window; none when the last one precedes the service."""
    stale = F.coalesce(F.col("last_entry") < F.col("service_start"), F.lit(False))
    return F.when(stale, 0).otherwise(F.col("entries")), F.when(stale, 0).otherwise(F.col("entries_w"))


def _stage_score() -> Column:
    return F.coalesce(F.col("open_score"), F.when(F.col("stage_in_period"), -1.0).otherwise(-2.0))


def _legal_status(ctx: Context, partial: int = 5, full: int = 10, declined_days: int = 45, new_client_days: int = 60) -> Column:
    (E, Ew), score, last = _entries(), _stage_score(), F.col("last_entry")
    status = (F.when(((score == -2) & (E == 0)) | F.coalesce(F.col("days") < declined_days, F.lit(False)), "Declined")
              .when((E > partial) & (Ew < full) & _recent(ctx, new_client_days), "Enrolled")
              .when(((score == -1) & (Ew == 0)) | F.coalesce(last < dlit(ctx.t1), F.lit(False))
                    | ((Ew == 0) & F.coalesce(last > dlit(ctx.t2), F.lit(False))), "Inactive")
              .when(score == 0, "Only Closed Cases")
              .when((score > 0) & (score <= 1), "Aftercare")
              .otherwise("Enrolled"))
    over, name = _override(F.col("close_reason"))
    return F.when(over & (Ew == 0), name).otherwise(status)


def _other_status(ctx: Context, threshold: int = 3, declined_days: int = 31) -> Column:
    S, Sw = F.col("sessions"), F.col("sessions_w")
    status = (F.when(_short(declined_days) | (S == 0), "Declined")
              .when(S < threshold, "Non-Responsive").when(Sw == 0, "Inactive").otherwise("Enrolled"))
    over, name = _override(F.col("close_reason"))
    return F.when(over & (Sw == 0), name).otherwise(status)


def _classified(ctx: Context, kinds: Sequence[str], status: Column, **shown: Column | str) -> DataFrame:
    """Services of the given types with their length, the named whole numbers and their status."""
    return _measures(ctx).filter(F.col("kind").isin(*kinds)).select(
        "service_id", "participant_id", F.col("days").cast("int").alias("days"),
        *((F.col(c).cast("int") if isinstance(c, str) else c).alias(n) for n, c in shown.items()), status.alias("status"))


def cm_engagement(ctx: Context, **thresholds: int) -> DataFrame:
    """Engagement status of each core-program case-management service."""
    return _classified(ctx, ["case management"], _cm_status(ctx, **thresholds), sessions="successes",
                       sessions_in_window="successes_w", activity="records", activity_in_window="records_w")


def outreach_engagement(ctx: Context, **thresholds: int) -> DataFrame:
    """Engagement status of each core-program outreach service."""
    return _classified(ctx, ["outreach"], _outreach_status(ctx, **thresholds), sessions="sessions",
                       sessions_in_window="sessions_w", assessments="records", assessments_in_window="records_w",
                       custody_share=_custody_share())


def legal_engagement(ctx: Context, **thresholds: int) -> DataFrame:
    """Engagement status of each core-program legal service.

    Entries are the client's distinct legal time-entry and note days (none
    when the last one precedes the service).  The stage score sums the
    client's court stages open in the window: 0.25 for a post-disposition
    stage, 0 for a closed case, 1 otherwise; with no stage open in the window
    it is -1 if a stage overlaps the service period, else -2.  First match:
    score -2 with no entries, or a service shorter than ``declined_days``:
    Declined; more than ``partial`` entries, under ``full`` in the window and
    started within ``new_client_days`` of the window end: Enrolled; score -1
    with no entry in the window, the last entry before the window, or no
    entry in the window and the last after it: Inactive; score 0: Only Closed
    Cases; score up to 1: Aftercare; else Enrolled.  An overriding close
    reason wins when there is no entry in the window.
    """
    E, Ew = _entries()
    return _classified(ctx, ["legal"], _legal_status(ctx, **thresholds), entries=E.cast("int"),
                       entries_in_window=Ew.cast("int"), stage_score=_stage_score())


def other_service_engagement(ctx: Context, **thresholds: int) -> DataFrame:
    """Engagement status of therapy, victim-services and civic-engagement services."""
    return _classified(ctx, OTHER_TYPES, _other_status(ctx, **thresholds), sessions="sessions", sessions_in_window="sessions_w")


def allowed_statuses(allowed: Optional[Mapping[str, Sequence[str]]] = None) -> dict:
    """Allowed statuses keyed by normalised service type; classifier names are
    accepted as keys too."""
    out = {k: tuple(v) for k, v in DEFAULT_ALLOWED.items()}
    for key, values in (allowed or {}).items():
        k = key.strip().lower()
        for t in CLASSIFIER_TYPES.get(k, (k,)):
            out[t] = tuple(values)
    return out


def service_engagement_table(ctx: Context, allowed: Optional[Mapping[str, Sequence[str]]] = None,
                             thresholds: Optional[Mapping[str, Mapping]] = None) -> DataFrame:
    """All core-program services with their engagement status and whether the
    service counts as received."""
    th = thresholds or {}

    def build():
        kind = F.col("kind")
        status = (F.when(kind == "case management", _cm_status(ctx, **th.get("cm_enrolled", {})))
                  .when(kind == "outreach", _outreach_status(ctx, **th.get("outreach_enrolled", {})))
                  .when(kind == "legal", _legal_status(ctx, **th.get("legal_enrolled", {})))
                  .otherwise(_other_status(ctx, **th.get("other_services_enrolled", {}))))
        statuses = _measures(ctx).select("service_id", status.alias("status"))
        allow = allowed_statuses(allowed)
        m = F.create_map(*[x for k, v in allow.items()
                           for x in (F.lit(k), F.array(*[F.lit(s.strip().lower()) for s in v]))])
        roster = service_roster(ctx)
        out = roster.join(statuses, "service_id", "left")
        received = F.coalesce(F.array_contains(F.try_element_at(m, norm("service_type")), norm("status")), F.lit(False))
        return out.select("service_id", "participant_id", "program_id", "program_type", "service_type", "service_start",
                          "service_end", "stint_status", "program_status", "service_status",
                          F.col("status").alias("final_status"), received.alias("service_received"), "program_closed")

    key = ("engagement", repr(sorted((allowed or {}).items())), repr(sorted(th.items())))
    return ctx.derived(key, build)


def _outcome(mn: Column, mx: Column, mean: Column, had_intake: Column, only_success: Column) -> Column:
    return (F.when(mn >= 5, "Fully Successfully Completed")
            .when((mean == 1) | ((mx <= 2) & ~had_intake), "Declined")
            .when(only_success, "Successfully Completed")
            .when((mx >= 5) & (mean >= 3), "Partially Completed")
            .otherwise("Non-Responsive"))


def engagement_with_intake(ctx: Context, allowed=None, thresholds=None) -> DataFrame:
    """The engagement table with each service's intake flag and close reason:
    everything the closure outcomes and the audit export need."""
    return service_engagement_table(ctx, allowed, thresholds).join(
        intake_closure_info(ctx).select("service_id", "had_intake", "close_reason"), "service_id", "left")


def program_closure_outcomes(ctx: Context, allowed=None, thresholds=None,
                             table: Optional[DataFrame] = None) -> DataFrame:
    """For closed programs, how the client left: fully or partly completed,
    successfully completed, declined or non-responsive.

    ``table`` is :func:`engagement_with_intake` already computed (for example
    read back from a written copy); by default it is derived here.
    """
    scores = F.create_map(*[x for k, v in STATUS_SCORES.items() for x in (F.lit(k), F.lit(v))])
    base = table if table is not None else engagement_with_intake(ctx, allowed, thresholds)
    t = base.filter("program_closed").select(
        "program_id", "participant_id", F.try_element_at(scores, norm("final_status")).alias("score"),
        "had_intake", norm("close_reason").alias("reason"))

    def summary(keys):
        return t.groupBy(*keys).agg(
            F.min("score").alias("min_score"), F.max("score").alias("max_score"), F.avg("score").alias("mean_score"),
            F.max(F.coalesce("had_intake", F.lit(False))).alias("had_intake"),
            F.collect_set("reason").alias("reasons"))

    def rule(df):
        only = (F.size("reasons") == 1) & (F.element_at("reasons", 1) == "successfully completed program")
        return _outcome(F.col("min_score"), F.col("max_score"), F.col("mean_score"), F.col("had_intake"), only)

    prog = summary(["program_id", "participant_id"])
    prog = prog.select("program_id", "participant_id", "min_score", "max_score", "mean_score",
                       rule(prog).alias("program_outcome"))
    client = summary(["participant_id"])
    client = client.select("participant_id", rule(client).alias("client_outcome"))
    return prog.join(client, "participant_id", "left").select(
        "program_id", "participant_id", F.col("min_score").cast("int"), F.col("max_score").cast("int"),
        "mean_score", "program_outcome", "client_outcome")


def service_audit(ctx: Context, allowed=None, thresholds=None, table: Optional[DataFrame] = None) -> DataFrame:
    """Received services with demographics and their program's closure outcome.

    ``table`` is :func:`engagement_with_intake` already computed; by default
    it is derived here.
    """
    base = table if table is not None else engagement_with_intake(ctx, allowed, thresholds)
    t = base.filter("service_received")
    people = ctx.participants.select("participant_id", "gender", "race", "birth_date")
    outcomes = program_closure_outcomes(ctx, allowed, thresholds, base).select(
        "program_id", F.col("program_outcome").alias("closure_outcome"))
    return t.join(people, "participant_id", "left").join(outcomes, "program_id", "left").select(
        "participant_id", "program_id", "service_id", "program_type", "service_type", "service_start", "service_end",
        "final_status", "stint_status", "program_status", "service_status", "closure_outcome", "gender", "race",
        "birth_date")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31, as_of 2026-01-15 and
# default thresholds.

ROSTER_CTE = f"""{WINDOW_COHORT_CTE}, {STINTS_CTE},
r_svc AS (
  SELECT DISTINCT participant_id, program_id, service_id, program_type, service_type, service_start, service_end,
         program_start, program_end
  FROM cohort
  WHERE service_id IS NOT NULL AND (lower(program_type) LIKE '%chd%' OR lower(program_type) LIKE '%community navigation%'
                                    OR lower(program_type) LIKE '%violence prevention%')
),
r_stint AS (
  SELECT v.service_id, max(s.stint_num) AS stint_num
  FROM r_svc v JOIN stints s ON s.participant_id = v.participant_id
  WHERE s.stint_start <= v.program_start AND (s.stint_end IS NULL OR s.stint_end >= v.program_start)
  GROUP BY v.service_id
),
r_flags AS (
  SELECT v.*, t.stint_num, coalesce(v.service_start >= DATE '2025-01-01', false) AS new_svc,
         coalesce(v.program_start >= DATE '2025-01-01', false) AS new_prog
  FROM r_svc v LEFT JOIN r_stint t ON t.service_id = v.service_id
),
roster AS (
  SELECT participant_id, program_id, service_id, program_type, service_type, service_start, service_end,
         program_start, program_end, stint_num,
         CASE WHEN bool_and(new_svc) OVER (PARTITION BY participant_id, stint_num) THEN 'new'
              WHEN NOT bool_or(new_svc) OVER (PARTITION BY participant_id, stint_num) THEN 'continuing'
              ELSE 'reopened' END AS stint_status,
         CASE WHEN new_prog THEN 'new' ELSE 'continuing' END AS program_status,
         CASE WHEN new_svc THEN 'new' ELSE 'continuing' END AS service_status,
         coalesce(program_end <= DATE '2025-12-31', false) AS program_closed,
         coalesce(service_end <= DATE '2025-12-31', false) AS service_closed
  FROM r_flags
),
r_had AS (
  SELECT DISTINCT r.service_id FROM roster r JOIN assessments a ON a.participant_id = r.participant_id
  WHERE lower(trim(a.assessment_type)) = 'intake' AND a.assessment_date IS NOT NULL
    AND a.assessment_date >= r.program_start AND a.assessment_date <= coalesce(r.program_end, DATE '2026-01-15')
),
intake_info AS (
  SELECT r.service_id, r.participant_id, r.service_id IN (SELECT service_id FROM r_had) AS had_intake,
         coalesce(trim(s.close_reason), trim(p.close_reason)) AS close_reason
  FROM roster r LEFT JOIN services s ON s.service_id = r.service_id LEFT JOIN programs p ON p.program_id = r.program_id
),
period AS (
  SELECT r.participant_id, r.service_id, lower(trim(r.service_type)) AS t, r.service_start,
         coalesce(r.service_end, r.program_end, DATE '2026-01-15') AS pe,
         datediff('day', r.service_start, coalesce(r.service_end, r.program_end, DATE '2026-01-15')) AS days,
         i.close_reason,
         coalesce(lower(trim(i.close_reason)) NOT IN ('successfully completed program', 'moved', 'other'), false)
           AS overriding,
         regexp_replace(trim(i.close_reason), '( to)? services$', '', 'i') AS override_name
  FROM roster r JOIN intake_info i ON i.service_id = r.service_id
)"""

SERVICE_ROSTER_SQL = f"""
WITH {ROSTER_CTE}
SELECT participant_id, program_id, service_id, program_type, service_type, service_start, service_end, stint_num,
       stint_status, program_status, service_status, program_closed, service_closed
FROM roster
"""

INTAKE_CLOSURE_INFO_SQL = f"""
WITH {ROSTER_CTE}
SELECT * FROM intake_info
"""

OTHER_SERVICE_ENGAGEMENT_SQL = f"""
WITH {ROSTER_CTE},
p AS (SELECT * FROM period WHERE t IN ('therapy', 'victim services', 'civic engagement')),
sess AS (
  SELECT DISTINCT participant_id, lower(trim(service_type)) AS t, session_date AS d FROM contact_sessions
  WHERE lower(trim(service_type)) IN ('therapy', 'victim services', 'civic engagement')
    AND session_date < DATE '2025-12-31'
),
cnt AS (
  SELECT p.service_id, count(*) AS s, count(*) FILTER (WHERE x.d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS sw
  FROM p JOIN sess x ON x.participant_id = p.participant_id AND x.t = p.t
  WHERE x.d >= p.service_start AND x.d <= p.pe
  GROUP BY p.service_id
),
f AS (SELECT p.*, coalesce(c.s, 0) AS s, coalesce(c.sw, 0) AS sw FROM p LEFT JOIN cnt c ON c.service_id = p.service_id)
SELECT service_id, participant_id, CAST(days AS INTEGER) AS days, CAST(s AS INTEGER) AS sessions,
       CAST(sw AS INTEGER) AS sessions_in_window,
       CASE WHEN overriding AND sw = 0 THEN override_name
            WHEN coalesce(days <= 31, false) OR s = 0 THEN 'Declined' WHEN s < 3 THEN 'Non-Responsive'
            WHEN sw = 0 THEN 'Inactive' ELSE 'Enrolled' END AS status
FROM f
"""

CM_ENGAGEMENT_SQL = f"""
WITH {ROSTER_CTE},
p AS (SELECT * FROM period WHERE t = 'case management'),
sdays AS (
  SELECT participant_id, session_date AS d, bool_or(coalesce(lower(trim(successful_contact)) = 'yes', false)) AS ok
  FROM contact_sessions WHERE lower(trim(service_type)) = 'case management' AND session_date IS NOT NULL
  GROUP BY participant_id, session_date
),
adays AS (
  SELECT DISTINCT participant_id, d FROM (
    SELECT participant_id, assessment_date AS d FROM assessments
    UNION ALL SELECT participant_id, isp_start FROM service_plans
    UNION ALL SELECT participant_id, latest_update FROM service_plans
    UNION ALL SELECT participant_id, unnest(review_dates) FROM service_plans
  ) WHERE d IS NOT NULL
),
sc AS (
  SELECT p.service_id, count(*) FILTER (WHERE x.ok) AS s,
         count(*) FILTER (WHERE x.ok AND x.d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS sw
  FROM p JOIN sdays x ON x.participant_id = p.participant_id
  WHERE x.d >= p.service_start AND x.d <= p.pe GROUP BY p.service_id
),
ac AS (
  SELECT p.service_id, count(*) AS a, count(*) FILTER (WHERE x.d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS aw
  FROM p JOIN adays x ON x.participant_id = p.participant_id
  WHERE x.d >= p.service_start AND x.d <= p.pe GROUP BY p.service_id
),
f AS (
  SELECT p.*, coalesce(sc.s, 0) AS s, coalesce(sc.sw, 0) AS sw, coalesce(ac.a, 0) AS a, coalesce(ac.aw, 0) AS aw,
         coalesce(p.service_start > DATE '2025-11-16', false) AS recent
  FROM p LEFT JOIN sc ON sc.service_id = p.service_id LEFT JOIN ac ON ac.service_id = p.service_id
),
st AS (
  SELECT *, CASE WHEN coalesce(days <= 31, false) AND s <= 5 THEN 'Declined'
                 WHEN recent AND a > 0 AND sw = 0 AND aw = 0 THEN 'Inactive'
                 WHEN recent AND sw + aw > 0 THEN 'Enrolled'
                 WHEN s <= 5 OR a = 0 THEN 'Non-Responsive'
                 WHEN s >= 10 AND sw < 10 AND aw = 0 AND a > 0 THEN 'Aftercare'
                 ELSE 'Enrolled' END AS status
  FROM f
)
SELECT service_id, participant_id, CAST(days AS INTEGER) AS days, CAST(s AS INTEGER) AS sessions,
       CAST(sw AS INTEGER) AS sessions_in_window, CAST(a AS INTEGER) AS activity, CAST(aw AS INTEGER) AS activity_in_window,
       CASE WHEN overriding AND NOT (lower(override_name) = 'non-responsive' AND status IN ('Enrolled', 'Aftercare'))
            THEN override_name ELSE status END AS status
FROM st
"""

OUTREACH_ENGAGEMENT_SQL = f"""
WITH {ROSTER_CTE},
p AS (SELECT * FROM period WHERE t = 'outreach'),
sdays AS (SELECT DISTINCT participant_id, session_date AS d FROM contact_sessions
          WHERE lower(trim(service_type)) = 'outreach' AND session_date IS NOT NULL),
forms AS (
  SELECT DISTINCT participant_id, assessment_date AS d, lower(trim(assessment_type)) AS form FROM assessments
  WHERE assessment_date IS NOT NULL
    AND lower(trim(assessment_type)) IN ('eligibility screening', 'safety assessment', 'safety intervention')
),
sc AS (
  SELECT p.service_id, count(*) AS s, count(*) FILTER (WHERE x.d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS sw
  FROM p JOIN sdays x ON x.participant_id = p.participant_id WHERE x.d >= p.service_start AND x.d <= p.pe
  GROUP BY p.service_id
),
fc AS (
  SELECT p.service_id, count(*) AS a,
         count(DISTINCT x.d) FILTER (WHERE x.d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS aw
  FROM p JOIN forms x ON x.participant_id = p.participant_id WHERE x.d >= p.service_start AND x.d <= p.pe
  GROUP BY p.service_id
),
entries AS (
  SELECT participant_id, h.custody_status_id AS id, h.custody_status_date AS d,
         coalesce(lower(trim(h.custody_status)) = 'in custody', false) AS in_custody
  FROM (SELECT participant_id, unnest(custody_history) AS h FROM participants)
  WHERE h.custody_status_date IS NOT NULL
),
intervals AS (SELECT *, lead(d) OVER (PARTITION BY participant_id ORDER BY d, id) AS until FROM entries),
cust AS (
  SELECT p.service_id,
         sum(greatest(datediff('day', greatest(i.d, p.service_start), least(coalesce(i.until, p.pe), p.pe)), 0)) AS cd
  FROM p JOIN intervals i ON i.participant_id = p.participant_id WHERE i.in_custody GROUP BY p.service_id
),
f AS (
  SELECT p.*, coalesce(sc.s, 0) AS s, coalesce(sc.sw, 0) AS sw, coalesce(fc.a, 0) AS a, coalesce(fc.aw, 0) AS aw,
         CAST(coalesce(cust.cd, 0) AS DOUBLE) / nullif(p.days, 0) AS share,
         coalesce(p.service_start > DATE '2025-11-16', false) AS recent
  FROM p LEFT JOIN sc ON sc.service_id = p.service_id LEFT JOIN fc ON fc.service_id = p.service_id
  LEFT JOIN cust ON cust.service_id = p.service_id
)
SELECT service_id, participant_id, CAST(days AS INTEGER) AS days, CAST(s AS INTEGER) AS sessions,
       CAST(sw AS INTEGER) AS sessions_in_window, CAST(a AS INTEGER) AS assessments,
       CAST(aw AS INTEGER) AS assessments_in_window, share AS custody_share,
       CASE WHEN overriding THEN override_name
            WHEN coalesce(days <= 31, false) THEN 'Declined'
            WHEN aw > 1 OR sw >= 10 THEN 'Enrolled'
            WHEN recent AND s + a > 0 AND sw = 0 AND aw = 0 THEN 'Inactive'
            WHEN coalesce(share > 0.5, false) AND (sw >= 5 OR aw >= 1) THEN 'Enrolled Enough (Incarcerated)'
            WHEN sw >= 5 OR aw = 1 THEN 'Enrolled Enough'
            WHEN s > 5 THEN 'Aftercare'
            ELSE 'Non-Responsive' END AS status
FROM f
"""

SERVICE_ROSTER_PATHWAY_SQL = f"""
WITH {ROSTER_CTE},
forms AS (SELECT DISTINCT participant_id, first_program_start FROM ({REFERRAL_REVIEW_SQL}))
SELECT r.service_id, r.participant_id, r.program_id, r.program_type, r.service_type, r.stint_status,
       CASE WHEN f.first_program_start IS NOT NULL THEN 'Jotform Referral'
            WHEN r.stint_status = 'continuing' THEN NULL
            WHEN lower(trim(r.program_type)) = 'community navigation' THEN 'SCaN Referral'
            WHEN lower(trim(r.program_type)) <> 'violence prevention' THEN NULL
            WHEN lower(trim(r.service_type)) = 'victim services' THEN 'Victim Services Referral'
            WHEN lower(trim(r.service_type)) = 'civic engagement' THEN 'Civic Engagement Referral' END AS referral_pathway
FROM roster r LEFT JOIN forms f ON f.participant_id = r.participant_id AND f.first_program_start = r.program_start
"""
