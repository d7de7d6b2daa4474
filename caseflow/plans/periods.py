"""Multi-period plans: one pass over the sources for every period of a report.

A report over many periods could rebuild the cohort and rescan the facts once
per period.  Here each row instead carries the periods it belongs to: the
period list is a small literal array (its length is a report parameter), and
each row explodes the entries its dates overlap.  The cohort join, the fact
scans and the shuffles then happen once, and every metric simply groups by
``period`` as well as its own keys.  No join against the period list is
needed, so nothing is broadcast and nothing is paired row by row.

Only metrics with a multi-period form are listed in :data:`MULTI_PERIOD`;
reports fall back to one plan per period for the others.  For any period the
rows equal a single-window run of the same metric.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import in_window, is_, is_yes, label, label_null_only, norm, overlaps, ratio, sorted_list
from .cohorts import COHORT_COLUMNS, latest_stint, staff_linkages
from .enrollment import DIMENSIONS, _dims
from .linkages import linkage_filters, tally_label

PERIOD_COLUMNS = ["period", "p1", "p2"]


def period_array(periods) -> Column:
    """The report periods as a literal array of (period, p1, p2) structs."""
    return F.array(*[F.struct(F.lit(label).alias("period"), F.lit(a).alias("p1"), F.lit(b).alias("p2"))
                     for label, a, b in periods])


def explode_periods(df: DataFrame, periods, cond) -> DataFrame:
    """One row per (row, period) for the periods where ``cond(period)`` holds."""
    return df.withColumn("_p", F.explode(F.filter(period_array(periods), cond))).select(
        "*", "_p.period", "_p.p1", "_p.p2").drop("_p")


def period_table(ctx: Context, periods) -> DataFrame:
    if isinstance(periods, DataFrame):
        return periods.select("period")
    return ctx.spark.createDataFrame([(lab,) for lab, _, _ in periods], "period string")


def _range(periods):
    return min(p[1] for p in periods), max(p[2] for p in periods)


def grant_terms(ctx: Context, phases: Column) -> DataFrame:
    """Periods as a table instead of a list: one for each grant of the calendar and phase.

    ``phases`` is an array of (phase, p1, p2), with NULL as p1 for the grant's start.
    The metrics in :data:`BY_TERM` accept this table, and each of its periods then has
    the cohort of its own grant, whatever the number of grants.
    """
    return ctx.grant_calendar.filter(F.col("grant_start").isNotNull()).withColumn("_p", F.explode(phases)).select(
        F.concat_ws(" ", "calendar_id", "_p.phase").alias("period"), F.coalesce("_p.p1", "grant_start").alias("p1"),
        F.col("_p.p2").alias("p2"), norm("grant_type").alias("term_grant")).filter(F.col("p1") <= F.col("p2"))


def dated_in_periods(facts: DataFrame, clients: DataFrame, periods, date: str) -> DataFrame:
    """The ``facts`` of the clients (by period), once for each period that holds their ``date``."""
    if isinstance(periods, DataFrame):
        return facts.join(clients, "participant_id").filter(in_window(date, F.col("p1"), F.col("p2"))).drop("p1", "p2", date)
    lo, hi = _range(periods)
    rows = explode_periods(facts.filter(in_window(date, lo, hi)), periods,
                           lambda p: (F.col(date) >= p["p1"]) & (F.col(date) <= p["p2"])).drop("p1", "p2", date)
    return rows.join(clients, ["period", "participant_id"], "left_semi")


def cohort_by_period(ctx: Context, periods, grant: Optional[str] = None) -> DataFrame:
    """The window cohort (or a grant cohort) of every period, with ``period``,
    ``p1`` and ``p2`` columns, built with one join of the sources."""
    by_term = isinstance(periods, DataFrame)
    key = ("cohort_by_period", periods.semanticHash() if by_term else tuple(periods), grant)

    def build():
        programs = ctx.programs.select("program_id", "participant_id", "program_type", "program_start", "program_end")
        if not by_term:
            programs = programs.filter(overlaps("program_start", "program_end", *_range(periods)))
        services = ctx.services.select("service_id", "program_id", "service_type", "service_start", "service_end")
        fundings = ctx.fundings.select("grant_id", "service_id", "grant_type", F.col("grant_start").alias("_gs"),
                                       F.col("grant_end").alias("_ge"))
        people = ctx.participants.select("participant_id", "first_name", "last_name", "birth_date", "gender", "race")
        base = programs.join(services, "program_id", "left").join(fundings, "service_id", "left").join(
            people, "participant_id", "left")
        def enrolled(p1, p2):
            return overlaps("program_start", "program_end", p1, p2) & overlaps("service_start", "service_end", p1, p2)

        if by_term:
            rows = base.join(periods, norm("grant_type") == F.col("term_grant")).filter(
                enrolled(F.col("p1"), F.col("p2")) & overlaps("_gs", "_ge", F.col("p1"), F.col("p2")))
        else:
            rows = explode_periods(base, periods, lambda p: enrolled(p["p1"], p["p2"]))
        live = overlaps("_gs", "_ge", F.col("p1"), F.col("p2"))
        rows = rows.select(
            *PERIOD_COLUMNS, *[c for c in COHORT_COLUMNS if c not in ("grant_type", "grant_start", "grant_end")],
            F.when(live, F.col("grant_type")).alias("grant_type"), F.when(live, F.col("_gs")).alias("grant_start"),
            F.when(live, F.col("_ge")).alias("grant_end")).select(*PERIOD_COLUMNS, *COHORT_COLUMNS)
        if grant is None and not by_term:
            return rows
        g = rows if by_term else rows.filter(is_("grant_type", grant))
        per_client = Window.partitionBy("period", "participant_id")
        discharged = (F.when(in_window("program_end", F.col("p1"), F.col("p2")), F.lit("program"))
                      .when(in_window("service_end", F.col("p1"), F.col("p2"))
                            | in_window("grant_end", F.col("p1"), F.col("p2")), F.lit("service")))
        return (g.withColumn("_first", F.min("grant_start").over(per_client))
                .withColumn("new_client", F.when(in_window("_first", F.col("p1"), F.col("p2")), "new")
                            .otherwise("continuing"))
                .withColumn("_d", discharged)
                .withColumn("_all", F.min(F.col("_d").isNotNull().cast("int")).over(per_client))
                .withColumn("discharged_client", F.when(F.col("_all") == 1, F.lit("program")).otherwise(F.col("_d")))
                .drop("_first", "_d", "_all"))

    return ctx.derived(key, build)


def _fill(ctx: Context, periods, counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every period present, with zero counts where it has none."""
    out = period_table(ctx, periods).join(counts, "period", "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


# ---------------------------------------------------------------- metrics

def enrollment_counts(ctx: Context, periods, grant=None, dimensions=("program_type",)) -> DataFrame:
    dims = _dims(dimensions)
    keys = [label_null_only(d).alias(d) if d in dims else F.lit(None).cast("string").alias(d) for d in DIMENSIONS]
    return cohort_by_period(ctx, periods, grant).groupBy("period", *keys).agg(
        F.count_distinct("participant_id").alias("clients"))


def enrollment_flow(ctx: Context, periods, grant=None) -> DataFrame:
    c = cohort_by_period(ctx, periods, grant)
    progs = c.select(*PERIOD_COLUMNS, "participant_id", "program_id", "program_type", "program_start",
                     "program_end").distinct().join(ctx.programs.select("program_id", "close_reason"), "program_id",
                                                    "left")
    p1, p2 = F.col("p1"), F.col("p2")
    ended = in_window("program_end", p1, p2)
    per = progs.groupBy("period", "participant_id").agg(
        F.count_distinct(norm("program_type")).alias("n_types"),
        F.count_if(in_window("program_start", p1, p2)).alias("n_started"),
        F.count_if(ended).alias("n_ended"),
        F.collect_set(F.when(ended, F.trim("close_reason"))).alias("_reasons"))
    n = F.col("n_types")
    status = (F.when((F.col("n_started") == n) & (F.col("n_ended") == n), "started_ended")
              .when(F.col("n_started") == n, "started").when(F.col("n_ended") == n, "ended").otherwise("continuing"))
    per = per.select("period", "participant_id", status.alias("status"), "_reasons")
    reason = F.concat(F.lit("reason: "), F.coalesce(sorted_list(F.col("_reasons"), "/"), F.lit("missing")))
    cats = F.array(F.col("status"), F.lit("TOTAL"),
                   F.when(F.col("status").isin("ended", "started_ended"), reason))
    long = per.select("period", F.explode(F.filter(cats, lambda x: x.isNotNull())).alias("category"))
    counts = long.groupBy("period", "category").agg(F.count(F.lit(1)).cast("bigint").alias("clients"))
    # a period with no clients still reports TOTAL 0, like a one-window run
    totals = _fill(ctx, periods, counts.filter(F.col("category") == "TOTAL").drop("category"), ["clients"]).select(
        "period", F.lit("TOTAL").alias("category"), "clients")
    return counts.filter(F.col("category") != "TOTAL").unionByName(totals)


def session_tally(ctx: Context, periods, grant=None, session_type: str = "Case Management") -> DataFrame:
    clients = cohort_by_period(ctx, periods, grant).filter(is_("service_type", session_type)).select(
        *PERIOD_COLUMNS, "participant_id").distinct()
    sess = ctx.contact_sessions.filter(is_("service_type", session_type)).select(
        "participant_id", "session_id", "session_date", is_yes("successful_contact").alias("ok"))
    rows = clients.unionByName(dated_in_periods(sess, clients, periods, "session_date"), allowMissingColumns=True)
    seen = F.col("session_id").isNotNull()
    counts = rows.groupBy("period").agg(
        F.count_distinct("participant_id").alias("clients_in_service"),
        F.count_distinct(F.when(seen, F.col("participant_id"))).alias("clients_attempted"),
        F.count_distinct(F.when(F.col("ok"), F.col("participant_id"))).alias("clients_successful"),
        F.count_distinct("session_id").alias("sessions_attempted"),
        F.count_distinct(F.when(F.col("ok"), F.col("session_id"))).alias("sessions_successful"))
    cols = ["clients_in_service", "clients_attempted", "clients_successful", "sessions_attempted",
            "sessions_successful"]
    return _fill(ctx, periods, counts, cols).select("period", *cols)


SESSION_TYPES = ("case management", "outreach", "legal", "therapy", "victim services", "civic engagement")


def late_entry_restatement(ctx: Context, periods, grace: int = 10,
                           session_types: Sequence[str] = SESSION_TYPES) -> DataFrame:
    """Session figures of each period as reported ``grace`` days after its end,
    and as they stand at ``as_of`` with contacts entered since.

    A contact counts from the day (UTC) on which it was entered; one without
    that day is in neither figure.  Enrolments are today's in both.
    """
    kind = norm("service_type").alias("session_type")
    clients = cohort_by_period(ctx, periods).select("period", "participant_id", kind).distinct()
    lo, hi = _range(periods)
    entered = F.date_from_unix_date(F.floor(F.unix_seconds("entered_at") / 86400).cast("int"))
    sess = ctx.contact_sessions.filter(in_window("session_date", lo, hi) & norm("service_type").isin(*session_types)).select(
        "participant_id", "session_id", "session_date", kind, is_yes("successful_contact").alias("ok"),
        entered.alias("entered")).filter(F.col("entered") <= F.lit(ctx.as_of))
    sess = explode_periods(sess, periods, lambda p: (F.col("session_date") >= p["p1"]) & (F.col("session_date") <= p["p2"]))
    sess = sess.withColumn("due", F.col("entered") <= F.date_add("p2", grace)).join(
        clients, ["period", "participant_id", "session_type"], "left_semi")

    def counted(key, name):
        each = sess.groupBy("period", "session_type", key).agg(
            F.max("ok").alias("ok"), F.max("due").alias("due"), F.max(F.col("ok") & F.col("due")).alias("ok_due"))
        figures = each.groupBy("period", "session_type").agg(
            F.count(F.lit(1)).alias("seen"), *(F.count_if(c).alias(c) for c in ("ok", "due", "ok_due")))
        return figures.select("period", "session_type", F.inline(F.array(
            F.struct(F.lit(f"{name}_attempted").alias("measure"), F.col("due").alias("reported"), F.col("seen").alias("current")),
            F.struct(F.lit(f"{name}_successful").alias("measure"), F.col("ok_due").alias("reported"), F.col("ok").alias("current")))))

    grid = ctx.spark.createDataFrame(
        [(p[0], t, f"{who}_{how}") for p in periods for t in session_types for who in ("clients", "sessions")
         for how in ("attempted", "successful")], "period string, session_type string, measure string")
    counts = counted("participant_id", "clients").unionByName(counted("session_id", "sessions"))
    return grid.join(counts, grid.columns, "left").fillna(0, ["reported", "current"]).withColumn(
        "change", F.col("current") - F.col("reported"))


def _incidents(ctx: Context, periods) -> DataFrame:
    lo, hi = _range(periods)
    inc = ctx.community_reports.filter(is_("report_kind", "incident") & in_window("report_date", lo, hi))
    return explode_periods(inc, periods, lambda p: (F.col("report_date") >= p["p1"])
                           & (F.col("report_date") <= p["p2"]))


def incident_tally(ctx: Context, periods, grant=None) -> DataFrame:
    cpic = is_("how_hear", "cpic")
    counts = _incidents(ctx, periods).groupBy("period").agg(
        F.count_distinct(F.when(cpic, F.col("report_id"))).alias("cpic"),
        F.count_distinct(F.when(~cpic & F.col("how_hear").isNotNull(), F.col("report_id"))).alias("other"),
        F.count_distinct("report_id").alias("total"))
    full = _fill(ctx, periods, counts, ["cpic", "other", "total"])
    return full.select("period", F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).alias("incidents")) for s in ("cpic", "other", "total")
    ])).alias("r")).select("period", "r.source", "r.incidents")


def incident_type_tally(ctx: Context, periods, grant=None, cpic_only: bool = False) -> DataFrame:
    inc = _incidents(ctx, periods)
    if cpic_only:
        inc = inc.filter(is_("how_hear", "cpic"))
    return inc.groupBy("period", label_null_only("type_incident").alias("type_incident")).agg(
        F.count_distinct(F.when(F.col("num_deceased") > 0, F.col("report_id"))).alias("fatal"),
        F.count_distinct(F.when(F.col("num_deceased") == 0, F.col("report_id"))).alias("non_fatal"))


def legal_tally(ctx: Context, periods, grant=None) -> DataFrame:
    c = ctx.legal_cases.select("mycase_id", "participant_id", "case_start", "case_end", "case_outcome_date")

    def counted_as(p1, p2):
        open_then = F.col("case_outcome_date").isNull() & (F.col("case_end").isNull() | (F.col("case_end") >= p1))
        started, concluded = in_window("case_start", p1, p2), in_window("case_outcome_date", p1, p2)
        live = F.coalesce(F.col("case_start") <= p2, F.lit(False)) & (concluded | open_then)
        return [("live", live), ("started", started), ("concluded", concluded)]

    # Only periods in which the case counts at all get a copy of it.
    rows = explode_periods(c, periods, lambda p: F.greatest(*(
        F.coalesce(cond, F.lit(False)) for _, cond in counted_as(p["p1"], p["p2"]))))
    flags = counted_as(F.col("p1"), F.col("p2"))
    long = rows.select("period", "mycase_id", "participant_id", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in flags])).alias("measure")).filter(F.col("measure").isNotNull())
    counts = long.groupBy("period", "measure").agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))
    grid = period_table(ctx, periods).select("period", F.explode(F.array(*[F.lit(n) for n, _ in flags])).alias(
        "measure"))
    return grid.join(counts, ["period", "measure"], "left").fillna(0, subset=["cases", "clients"]).select(
        "period", "measure", F.col("cases").cast("bigint"), F.col("clients").cast("bigint"))


def incidents_by_source(ctx: Context, periods, grant=None) -> DataFrame:
    return _incidents(ctx, periods).groupBy("period", label_null_only("how_hear").alias("how_hear")).agg(
        F.count_distinct("report_id").alias("incidents"),
        F.count_distinct(F.when(F.col("num_deceased") > 0, F.col("report_id"))).alias("fatal"),
        F.count_distinct(F.when(F.col("num_deceased") == 0, F.col("report_id"))).alias("non_fatal"))


def fatal_incident_people(ctx: Context, periods, grant=None) -> DataFrame:
    inc = _incidents(ctx, periods).filter(F.col("num_deceased") > 0)
    return inc.groupBy("period", label_null_only("type_incident").alias("type_incident")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.coalesce(F.sum("num_individuals"), F.lit(0)).cast("bigint").alias("individuals"),
        F.coalesce(F.sum("num_living"), F.lit(0)).cast("bigint").alias("living"),
        F.coalesce(F.sum("num_deceased"), F.lit(0)).cast("bigint").alias("deceased"))


def mediation_outcomes(ctx: Context, periods, grant=None, timeframe: bool = True) -> DataFrame:
    med = ctx.community_reports.filter(is_("report_kind", "mediation"))
    if timeframe:
        lo, hi = _range(periods)
        med = explode_periods(med.filter(in_window("report_date", lo, hi)), periods,
                              lambda p: (F.col("report_date") >= p["p1"]) & (F.col("report_date") <= p["p2"]))
    else:
        med = explode_periods(med, periods, lambda p: F.lit(True))
    return med.groupBy("period", label_null_only("mediation_outcome").alias("mediation_outcome")).agg(
        F.count_distinct("report_id").alias("mediations"))


def incident_response(ctx: Context, periods, grant=None, cpic_distinguish: bool = True) -> DataFrame:
    lo, hi = _range(periods)
    inc = ctx.community_reports.filter(is_("report_kind", "incident") & in_window("notification_date", lo, hi))
    inc = explode_periods(inc, periods, lambda p: (F.col("notification_date") >= p["p1"])
                          & (F.col("notification_date") <= p["p2"]))
    responded = is_yes("did_staff_respond")
    within = responded & F.coalesce(F.col("staff_response_time") - F.col("time_notification") <= 3600, F.lit(False))
    rows = inc.select("period", "report_id", F.when(is_("how_hear", "cpic"), "cpic").otherwise("other").alias("source"),
                      responded.alias("r"), within.alias("w"))
    sources = ["cpic", "other", "all"] if cpic_distinguish else ["all"]
    long = rows.select("period", "report_id", "r", "w", F.explode(F.array(F.col("source"), F.lit("all"))).alias(
        "source")).filter(F.col("source").isin(*sources))
    counts = long.groupBy("period", "source").agg(
        F.count_distinct("report_id").alias("notifications"),
        F.count_distinct(F.when(F.col("r"), F.col("report_id"))).alias("responded"),
        F.count_distinct(F.when(F.col("w"), F.col("report_id"))).alias("within_hour"))
    grid = period_table(ctx, periods).select("period", F.explode(F.array(*[F.lit(x) for x in sources])).alias("source"))
    out = grid.join(counts, ["period", "source"], "left").fillna(0, subset=["notifications", "responded", "within_hour"])
    return out.select(
        "period", "source", *[F.col(c).cast("bigint").alias(c) for c in ("notifications", "responded", "within_hour")],
        ratio("responded", "notifications").alias("pct_responded"),
        ratio("within_hour", "notifications").alias("pct_within_hour"))


def _client_periods(ctx: Context, periods, grant) -> DataFrame:
    return cohort_by_period(ctx, periods, grant).select("period", "p1", "p2", "participant_id").distinct()


def race_gender_counts(ctx: Context, periods, grant=None, new_clients: bool = False) -> DataFrame:
    rows = cohort_by_period(ctx, periods, grant)
    if new_clients:
        rows = rows.filter(in_window("program_start", F.col("p1"), F.col("p2")))
    clients = rows.select("period", "participant_id").distinct()
    people = ctx.participants.select("participant_id", "race", "gender")
    long = clients.join(people, "participant_id").select("period", "participant_id", F.explode(F.array(
        F.struct(F.lit("race").alias("dimension"), label("race").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), label("gender").alias("value")),
    )).alias("r")).select("period", "participant_id", "r.dimension", "r.value")
    return long.groupBy("period", "dimension", "value").agg(F.count_distinct("participant_id").alias("clients"))


def enrollment_bundles(ctx: Context, periods, grant=None, level: str = "program") -> DataFrame:
    if level not in ("program", "service", "grant"):
        raise ValueError(f"unknown level {level!r}")
    end = F.col(f"{level}_end")
    rows = cohort_by_period(ctx, periods, grant).filter(end.isNull() | (end >= F.col("p1"))).select(
        "period", "participant_id", norm(f"{level}_type").alias("t")).filter(F.col("t").isNotNull())
    per = rows.groupBy("period", "participant_id").agg(sorted_list(F.collect_set("t")).alias("bundle"))
    return per.filter(F.col("bundle").isNotNull()).groupBy("period", "bundle").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"))


def program_exclusivity(ctx: Context, periods, grant=None) -> DataFrame:
    end = F.col("program_end")
    rows = cohort_by_period(ctx, periods, grant).filter(end.isNull() | (end >= F.col("p1"))).select(
        "period", "participant_id", norm("program_type").alias("program_type")).filter(
        F.col("program_type").isNotNull()).distinct()
    n = rows.groupBy("period", "participant_id").agg(F.count(F.lit(1)).alias("_n"))
    return rows.join(n, ["period", "participant_id"]).groupBy("period", "program_type").agg(
        F.count_if(F.col("_n") == 1).cast("bigint").alias("only_this"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("with_others"))


def linkage_total(ctx: Context, periods, grant=None, timeframe: bool = True, just_cm: bool = False,
                  link_started: bool = False, link_ongoing: bool = False) -> DataFrame:
    rows = cohort_by_period(ctx, periods, grant)
    if just_cm:
        rows = rows.filter(is_("service_type", "case management"))
    clients = rows.select(*PERIOD_COLUMNS, "participant_id").distinct()
    links = linkage_filters(staff_linkages(ctx), link_started, link_ongoing).select("linkage_id", "participant_id", "linked_date")
    linked = dated_in_periods(links, clients, periods, "linked_date") if timeframe else links.join(clients, "participant_id")
    counts = linked.groupBy("period").agg(F.count_distinct("linkage_id").alias("linkages"),
                                          F.count_distinct("participant_id").alias("clients"))
    return _fill(ctx, periods, counts, ["linkages", "clients"]).select("period", "linkages", "clients")


def linkage_tally(ctx: Context, periods, grant=None, group_by: str = "linkage_type", timeframe: bool = True,
                  link_started: bool = False, link_ongoing: bool = False) -> DataFrame:
    since = linkage_filters(staff_linkages(ctx).join(latest_stint(ctx), "participant_id"), link_started, link_ongoing).filter(
        F.col("one_stint") | (F.col("linked_date") >= F.col("stint_start")))
    links = since.join(_client_periods(ctx, periods, grant), "participant_id").filter(F.col("linked_date") <= F.col("p2"))
    if timeframe:
        links = links.filter(F.col("linked_date") >= F.col("p1"))
    return links.groupBy("period", tally_label(group_by).alias("group_value")).agg(
        F.count_distinct("linkage_id").alias("linkages"), F.count_distinct("participant_id").alias("clients"))


def _grant_clients(ctx: Context, periods, grant, grant_type) -> DataFrame:
    from .funders import DEFAULT_GRANT
    g = cohort_by_period(ctx, periods, grant_type or grant or DEFAULT_GRANT)
    return g, g.groupBy("period", "participant_id").agg(
        F.max(F.col("new_client") == "new").alias("is_new"),
        F.max(F.coalesce(F.col("discharged_client") == "program", F.lit(False))).alias("discharged"))


def grant_enrollment(ctx: Context, periods, grant=None, grant_type=None) -> DataFrame:
    g, clients = _grant_clients(ctx, periods, grant, grant_type)
    counts = [F.count_if("is_new").alias("new_clients"), F.count_if(~F.col("is_new")).alias("continuing_clients"),
              F.count_if("discharged").alias("discharged_clients")]
    cols = ["new_clients", "continuing_clients", "discharged_clients"]
    total = _fill(ctx, periods, clients.groupBy("period").agg(*counts), cols).select(
        "period", F.lit("TOTAL").alias("service_type"), *cols)
    per = g.groupBy("period", label_null_only("service_type").alias("service_type"), "participant_id").agg(
        F.max((F.col("new_client") == "new") | in_window("grant_start", F.col("p1"), F.col("p2"))).alias("is_new"),
        F.max(F.col("discharged_client").isNotNull()).alias("discharged"))
    by_service = per.groupBy("period", "service_type").agg(*counts)
    return total.unionByName(by_service).select("period", "service_type", *[F.col(c).cast("bigint") for c in cols])


def grant_demographics(ctx: Context, periods, grant=None, grant_type=None) -> DataFrame:
    _, clients = _grant_clients(ctx, periods, grant, grant_type)
    people = ctx.participants.select("participant_id", "race", "gender", "language_primary")
    long = clients.join(people, "participant_id", "left").select("period", "participant_id", "is_new", F.explode(F.array(
        F.struct(F.lit("race").alias("dimension"), label("race").alias("value")),
        F.struct(F.lit("gender").alias("dimension"), label("gender").alias("value")),
        F.struct(F.lit("language").alias("dimension"), label("language_primary").alias("value")),
    )).alias("r")).select("period", "participant_id", "is_new", "r.dimension", "r.value")
    return long.groupBy("period", "dimension", "value").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("participant_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("participant_id"))).alias("continuing_clients"))


def _cases_by_period(ctx: Context, periods, grant) -> DataFrame:
    clients = cohort_by_period(ctx, periods, grant).select("period", "p1", "p2", "participant_id").distinct()
    return ctx.legal_cases.join(clients, "participant_id")


def _live(p1, p2) -> Column:
    end = F.col("case_end")
    return F.coalesce(F.col("case_start") <= p2, F.lit(False)) & (
        in_window("case_outcome_date", p1, p2) | (F.col("case_outcome_date").isNull() & (end.isNull() | (end >= p1))))


def legal_case_metrics(ctx: Context, periods, grant=None, scope: str = "live", ranking: str = "severity",
                       group_col="class_prior_to_trial_plea") -> DataFrame:
    from .cohorts import charge_rank
    from .legal import group_labels
    cases = _cases_by_period(ctx, periods, grant)
    p1, p2 = F.col("p1"), F.col("p2")
    scopes = {"live": _live(p1, p2), "started": in_window("case_start", p1, p2),
              "ended": in_window("case_outcome_date", p1, p2), "all": F.lit(True)}
    if scope not in scopes:
        raise ValueError(f"unknown scope {scope!r}")
    cases = cases.filter(scopes[scope])
    if ranking == "severity":
        ranked = cases.withColumn("_rank", F.coalesce(charge_rank("class_prior_to_trial_plea"), F.lit(10)))
        w = Window.partitionBy("period", "participant_id").orderBy(F.col("_rank").asc())
        cases = ranked.withColumn("_rk", F.rank().over(w)).filter("_rk = 1")
    elif ranking not in (None, "none"):
        raise ValueError(f"unknown ranking {ranking!r}")
    return cases.groupBy("period", *group_labels(group_col)).agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))


def attorney_caseloads(ctx: Context, periods, grant=None) -> DataFrame:
    cases = _cases_by_period(ctx, periods, grant).filter(_live(F.col("p1"), F.col("p2")))
    return cases.groupBy("period", label("attorney").alias("attorney")).agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))


def cm_closures(ctx: Context, periods, grant=None) -> DataFrame:
    from ..functions.columns import contains
    lo, hi = _range(periods)
    svc = ctx.services.filter(is_("service_type", "case management") & in_window("service_end", lo, hi)).select(
        "participant_id", "service_end")
    closed = explode_periods(svc, periods, lambda p: (F.col("service_end") >= p["p1"])
                             & (F.col("service_end") <= p["p2"])).select("period", "participant_id").distinct()
    managers = ctx.staff_assignments.filter(contains("staff_type", "case manager") & F.col("full_name").isNotNull()
                                            ).select("participant_id", "full_name").distinct()
    return closed.join(managers, "participant_id", "left").groupBy("period", "full_name").agg(
        F.count_distinct("participant_id").alias("clients"))


def _grid(ctx: Context, periods, name: str, labels) -> DataFrame:
    """Every (period, label) pair of a fixed label list."""
    return period_table(ctx, periods).select("period", F.explode(F.array(*[F.lit(x) for x in labels])).alias(name))


def grant_age_bands(ctx: Context, periods, grant=None, grant_type=None, grant_start=None,
                    band_set: str = "state") -> DataFrame:
    from ..context import as_date
    from ..functions.columns import dlit, whole_years
    from ..operators.bands import band_of
    from .funders import GRANT_BAND_SETS
    bands = GRANT_BAND_SETS[band_set]
    _, clients = _grant_clients(ctx, periods, grant, grant_type)
    starts = F.create_map(*(F.lit(x) for name, first, _ in periods for x in (name, first)))
    start = dlit(as_date(grant_start)) if grant_start is not None else starts[F.col("period")]
    people = ctx.participants.select("participant_id", "birth_date")
    p = clients.join(people, "participant_id", "left")
    if band_set == "youth":
        p = p.filter(F.col("is_new"))
    age = whole_years(F.col("birth_date"), start)
    band = F.when(F.col("birth_date").isNull(), "MISSING").otherwise(band_of(age, bands))
    counts = p.select("period", "is_new", band.alias("band")).filter(F.col("band").isNotNull()).groupBy(
        "period", "band").agg(F.count_if("is_new").alias("new_clients"),
                              F.count_if(~F.col("is_new")).alias("continuing_clients"))
    grid = _grid(ctx, periods, "band", [b[0] for b in bands] + ["MISSING"])
    out = grid.join(counts, ["period", "band"], "left")
    return out.select("period", "band", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("new_clients", "continuing_clients")])


def grant_linkages(ctx: Context, periods, grant=None, grant_type=None, group_by: str = "linkage_type",
                   cm_only: bool = True) -> DataFrame:
    if group_by not in ("linkage_type", "internal_external"):
        raise ValueError(f"unknown group_by {group_by!r}")
    g, clients = _grant_clients(ctx, periods, grant, grant_type)
    if cm_only:
        cm = g.filter(is_("service_type", "case management")).select("period", "participant_id").distinct()
        clients = clients.join(cm, ["period", "participant_id"], "left_semi")
    lo, hi = _range(periods)
    links = ctx.linkages.filter(is_("client_initiated", ctx.settings.staff_label) & in_window("linked_date", lo, hi)
                                ).select("linkage_id", "participant_id", "linked_date", group_by)
    links = explode_periods(links, periods, lambda p: (F.col("linked_date") >= p["p1"])
                            & (F.col("linked_date") <= p["p2"]))
    j = links.join(clients, ["period", "participant_id"])
    return j.groupBy("period", label_null_only(group_by).alias("group_value")).agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("linkage_id"))).alias("new_linkages"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("linkage_id"))).alias("continuing_linkages"))


def screening_answers(ctx: Context, periods, grant=None, outreach_only: bool = True,
                      new_clients: bool = False) -> DataFrame:
    from ..operators.picks import top_ties
    from ..sources.tables import SCREENING_QUESTIONS
    rows = cohort_by_period(ctx, periods, grant)
    if outreach_only:
        rows = rows.filter(is_("service_type", "outreach"))
        if new_clients:
            rows = rows.filter(in_window("service_start", F.col("p1"), F.col("p2")))
    elif new_clients:
        rows = rows.filter(in_window("program_start", F.col("p1"), F.col("p2")))
    clients = rows.select("period", "participant_id").distinct()
    # the latest screening does not depend on the period: pick it once per client
    screens = ctx.assessments.filter(is_("assessment_type", "eligibility screening")
                                     & F.col("assessment_date").isNotNull()).select(
        "participant_id", "assessment_date", "screening").join(
        clients.select("participant_id").distinct(), "participant_id", "left_semi")
    latest = top_ties(screens, "participant_id", [F.col("assessment_date").desc()])
    per_client = latest.groupBy("participant_id").agg(
        *[F.max(is_yes(f"screening.{q}").cast("int")).alias(q) for q in SCREENING_QUESTIONS])
    per = clients.join(per_client, "participant_id")
    counts = per.groupBy("period").agg(F.count(F.lit(1)).alias("screened"),
                                       *[F.sum(q).alias(q) for q in SCREENING_QUESTIONS])
    full = _fill(ctx, periods, counts, ["screened", *SCREENING_QUESTIONS])
    return full.select("period", F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("yes_clients")) for q in SCREENING_QUESTIONS
    ])).alias("r"), "screened").select("period", "r.question", "r.yes_clients",
                                       F.col("screened").alias("screened_clients"))


def discharged_plan_completion(ctx: Context, periods, grant=None) -> DataFrame:
    from ..functions.columns import ratio
    from .cohorts import latest_plan
    from .service_plans import PLAN_BANDS
    rows = cohort_by_period(ctx, periods, grant).filter(is_("service_type", "case management"))
    p1, p2 = F.col("p1"), F.col("p2")
    clients = rows.filter(in_window("service_end", p1, p2) | in_window("program_end", p1, p2)).select(
        "period", "participant_id").distinct()
    goals = ctx.service_plans.groupBy("isp_id").agg(
        F.count_distinct("goal_id").alias("n"),
        F.count_distinct(F.when(is_("latest_status", "completed"), F.col("goal_id"))).alias("done"))
    share = ratio("done", "n")
    band = (F.when(share.isNull(), "Missing").when(share == 0, "0%").when(share < 0.5, "0-50%")
            .when(share < 1, "50-100%").otherwise("100%"))
    per = clients.join(latest_plan(ctx).select("participant_id", "isp_id"), "participant_id", "left").join(
        goals, "isp_id", "left").select("period", band.alias("band"))
    counts = per.groupBy("period", "band").agg(F.count(F.lit(1)).alias("clients"))
    out = _grid(ctx, periods, "band", PLAN_BANDS).join(counts, ["period", "band"], "left")
    return out.select("period", "band", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))


# Query name -> multi-period form (context, periods, grant, **params).
MULTI_PERIOD = {
    "grant_age_bands": grant_age_bands,
    "grant_linkages": grant_linkages,
    "screening_answers": screening_answers,
    "discharged_plan_completion": discharged_plan_completion,
    "grant_enrollment": grant_enrollment,
    "grant_demographics": grant_demographics,
    "legal_case_metrics": legal_case_metrics,
    "attorney_caseloads": attorney_caseloads,
    "cm_closures": cm_closures,
    "incidents_by_source": incidents_by_source,
    "fatal_incident_people": fatal_incident_people,
    "mediation_outcomes": mediation_outcomes,
    "incident_response": incident_response,
    "race_gender_counts": race_gender_counts,
    "enrollment_bundles": enrollment_bundles,
    "program_exclusivity": program_exclusivity,
    "linkage_total": linkage_total,
    "linkage_tally": linkage_tally,
    "enrollment_counts": enrollment_counts,
    "enrollment_flow": enrollment_flow,
    "session_tally": session_tally,
    "incident_tally": incident_tally,
    "incident_type_tally": incident_type_tally,
    "legal_tally": legal_tally,
}

# Those that also take a table of grant terms as their periods.
BY_TERM = ("enrollment_counts", "enrollment_flow", "enrollment_bundles", "program_exclusivity", "race_gender_counts",
           "session_tally", "linkage_tally", "linkage_total", "grant_enrollment", "grant_demographics")
