"""Outreach screening and service sessions.

Session rows may be exported twice with identical columns.  Each metric first
filters to its service type and window, projects the few columns it needs and
only then drops copies by ``session_id``, so the de-duplication shuffle moves
narrow rows rather than whole session records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import dlit, in_window, is_, is_yes, ratio
from ..operators.bands import band_of
from ..operators.picks import top_one, top_ties
from ..sources.tables import SCREENING_QUESTIONS
from .cohorts import WINDOW_COHORT_CTE, cohort, cohort_clients, service_rows


def _screened_clients(ctx: Context, outreach_only: bool, new_clients: bool) -> DataFrame:
    if outreach_only:
        svc = service_rows(ctx, "outreach")
        if new_clients:
            svc = svc.filter(in_window("service_start", ctx.t1, ctx.t2))
        return svc.select("participant_id").distinct()
    if new_clients:
        return cohort(ctx).filter(in_window("program_start", ctx.t1, ctx.t2)).select("participant_id").distinct()
    return cohort_clients(ctx)


def _screenings(ctx: Context) -> DataFrame:
    return ctx.assessments.filter(is_("assessment_type", "eligibility screening") & F.col("assessment_date").isNotNull()
                                  ).select("participant_id", "assessment_id", "assessment_date", "screening")


def screening_answers(ctx: Context, outreach_only: bool = True, new_clients: bool = False) -> DataFrame:
    """From each client's latest eligibility screening, clients answering yes to each question."""
    clients = _screened_clients(ctx, outreach_only, new_clients)
    latest = top_ties(_screenings(ctx).join(clients, "participant_id", "left_semi"), "participant_id",
                      [F.col("assessment_date").desc()])
    per = latest.groupBy("participant_id").agg(
        *[F.max(is_yes(f"screening.{q}").cast("int")).alias(q) for q in SCREENING_QUESTIONS])
    agg = per.agg(F.count(F.lit(1)).alias("screened"), *[F.sum(q).alias(q) for q in SCREENING_QUESTIONS])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.coalesce(F.col(q), F.lit(0)).cast("bigint").alias("yes_clients"))
        for q in SCREENING_QUESTIONS])).alias("r"), "screened").select(
        "r.question", "r.yes_clients", F.col("screened").cast("bigint").alias("screened_clients"))


FACTOR_CATEGORIES = ("street", "violent_behavior", "victim", "justice",
                     "0 dimensions", "1 dimensions", "2 dimensions", "3 dimensions", "4 dimensions")


def screening_factors(ctx: Context, outreach_only: bool = True, new_clients: bool = False) -> DataFrame:
    """Latest screening reduced to four risk dimensions, share per dimension and
    per number of dimensions."""
    clients = _screened_clients(ctx, outreach_only, new_clients)
    latest = top_one(_screenings(ctx).join(clients, "participant_id", "left_semi"), "participant_id",
                     [F.col("assessment_date").desc(), F.col("assessment_id").desc()])
    attorney = ctx.staff_assignments.filter(is_("staff_type", "assigned attorney")).groupBy("participant_id").agg(
        F.min("staff_start_date").alias("attorney_start"))
    s = latest.join(attorney, "participant_id", "left")

    def yes(q):
        return is_yes(f"screening.{q}")

    dims = {
        "street": yes("asi") | yes("fasi"),
        "violent_behavior": yes("vab"),
        "victim": yes("rvv") | yes("orvv"),
        "justice": yes("jsi") | F.col("attorney_start").isNull()
        | F.coalesce(F.col("attorney_start") <= F.col("assessment_date"), F.lit(False)),
    }
    flags = s.select("participant_id", *[c.cast("int").alias(k) for k, c in dims.items()])
    n = sum((F.col(k) for k in dims), F.lit(0))
    flags = flags.withColumn("n", n)
    agg = flags.agg(F.count(F.lit(1)).alias("total"), *[F.sum(k).alias(k) for k in dims],
                    *[F.count_if(F.col("n") == k).alias(f"{k} dimensions") for k in range(5)])
    long = agg.select("total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias("clients"))
        for c in FACTOR_CATEGORIES])).alias("r"))
    return long.select("r.category", "r.clients", ratio("r.clients", "total").alias("pct"))


def _type_sessions(ctx: Context, session_type: str, cols) -> DataFrame:
    return ctx.contact_sessions.filter(is_("service_type", session_type)).select("session_id", *cols)


def session_tally(ctx: Context, session_type: str = "Case Management") -> DataFrame:
    """Clients in a service type, and clients and sessions attempted and successful in the window."""
    clients = service_rows(ctx, session_type).select("participant_id").distinct()
    sess = _type_sessions(ctx, session_type, ["participant_id", "session_date", "successful_contact"]).filter(
        in_window("session_date", ctx.t1, ctx.t2)).select(
        "participant_id", "session_id", is_yes("successful_contact").alias("ok"))
    # Sessions are semi-joined to the clients (AQE can split a hot client on
    # that side) and stacked under one NULL row per client, so one aggregate
    # yields every count without joining two aggregates.
    rows = clients.unionByName(sess.join(clients, "participant_id", "left_semi"), allowMissingColumns=True)
    # One row per client and one per session first, so that no distinct count
    # has to carry its own copy of every contact.
    keys = F.array(F.struct(F.lit("client").alias("kind"), F.col("participant_id").alias("id")),
                   F.struct(F.lit("session").alias("kind"), F.col("session_id").alias("id")))
    each = rows.select(F.explode(keys).alias("key"), F.col("session_id").isNotNull().alias("seen"), "ok").filter(
        "key.id IS NOT NULL").groupBy("key").agg(F.max("seen").alias("seen"), F.max("ok").alias("ok"))
    client = F.col("key.kind") == "client"
    return each.agg(
        F.count_if(client).alias("clients_in_service"),
        F.count_if(client & F.col("seen")).alias("clients_attempted"),
        F.count_if(client & F.col("ok")).alias("clients_successful"),
        F.count_if(~client).alias("sessions_attempted"),
        F.count_if(~client & F.col("ok")).alias("sessions_successful"))


def session_minutes_per_client(ctx: Context, session_type: str = "Case Management") -> DataFrame:
    """Session minutes in the window, and the average per client overall and per client seen."""
    clients = service_rows(ctx, session_type).select("participant_id").distinct()
    sess = _type_sessions(ctx, session_type, ["participant_id", "session_date", "total_minutes"]).filter(
        in_window("session_date", ctx.t1, ctx.t2)).select("session_id", "participant_id", "total_minutes").dropDuplicates(
        ["session_id"])
    rows = clients.unionByName(sess.join(clients, "participant_id", "left_semi"), allowMissingColumns=True)
    out = rows.agg(F.coalesce(F.sum("total_minutes"), F.lit(0)).cast("bigint").alias("total_minutes"),
                   F.count_distinct("participant_id").alias("clients_in_service"),
                   F.count_distinct(F.when(F.col("session_id").isNotNull(), F.col("participant_id"))).alias(
                       "clients_with_session"))
    return out.select("total_minutes", "clients_in_service", "clients_with_session",
                      F.round(ratio("total_minutes", "clients_in_service"), 1).alias("avg_all"),
                      F.round(ratio("total_minutes", "clients_with_session"), 1).alias("avg_seen"))


FREQUENCY_BANDS = [("weekly", None, 7), ("every two weeks", None, 14), ("monthly", None, 30.4),
                   ("every two months", None, 60.8)]


def session_frequency(ctx: Context, session_type: str = "Case Management") -> DataFrame:
    """Days in service per successful session, banded weekly to rarely."""
    svc = service_rows(ctx, session_type).select("participant_id", "service_id", "service_start", "service_end").distinct()
    t2 = dlit(ctx.t2)
    end = F.when(F.col("service_end").isNull() | (F.col("service_end") > t2), t2).otherwise(F.col("service_end"))
    svc = svc.withColumn("end", end).withColumn("days", F.datediff("end", "service_start"))
    sess = _type_sessions(ctx, session_type, ["participant_id", "session_date", "successful_contact"]).filter(
        is_yes("successful_contact")).select("participant_id", "session_id", "session_date")
    n = svc.join(sess, "participant_id").filter(
        (F.col("session_date") >= F.col("service_start")) & (F.col("session_date") <= F.col("end"))).groupBy(
        "service_id").agg(F.count_distinct("session_id").alias("sessions"))
    f = svc.join(n, "service_id", "left")
    freq = F.col("days") / F.col("sessions")
    band = F.when(F.coalesce(F.col("sessions"), F.lit(0)) == 0, F.lit("no sessions recorded")).otherwise(
        band_of(freq, FREQUENCY_BANDS, otherwise="less than every two months"))
    return f.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("bigint").alias("services"))


def _topics(col: str = "focus_contact"):
    """Distinct trimmed, lower-cased, non-blank topics of a comma list."""
    return F.array_distinct(F.filter(F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","),
                                                 lambda x: F.lower(F.trim(x))), lambda x: x != ""))


def session_time_per_topic(ctx: Context, session_type: str = "Case Management") -> DataFrame:
    """Clients and hours per focus topic of successful sessions in the window."""
    clients = service_rows(ctx, session_type).select("participant_id").distinct()
    sess = _type_sessions(ctx, session_type, ["participant_id", "session_date", "successful_contact", "focus_contact",
                                              "total_minutes"]).filter(
        is_yes("successful_contact") & in_window("session_date", ctx.t1, ctx.t2)).join(
        clients, "participant_id", "left_semi").select(
        "session_id", "participant_id", "total_minutes", _topics().alias("topics")).dropDuplicates(["session_id"])
    long = sess.select("participant_id", "total_minutes", F.explode("topics").alias("topic"))
    return long.groupBy("topic").agg(F.count_distinct("participant_id").alias("clients"),
                                     (F.coalesce(F.sum("total_minutes"), F.lit(0)) / 60.0).alias("hours"))


def victim_services_topics(ctx: Context, timeframe: bool = True) -> DataFrame:
    """Topics of successful victim-services sessions, with new and continuing clients."""
    clients = service_rows(ctx, "victim services").groupBy("participant_id").agg(
        F.min("service_start").alias("first_start")).select(
        "participant_id", in_window("first_start", ctx.t1, ctx.t2).alias("is_new"))
    sess = _type_sessions(ctx, "victim services", ["participant_id", "session_date", "successful_contact",
                                                   "focus_contact"]).filter(is_yes("successful_contact"))
    if timeframe:
        sess = sess.filter(in_window("session_date", ctx.t1, ctx.t2))
    long = sess.join(clients, "participant_id").select("participant_id", "is_new", F.explode(_topics()).alias("topic"))
    return long.groupBy("topic").agg(
        F.count_distinct(F.when(F.col("is_new"), F.col("participant_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("participant_id"))).alias("continuing_clients"))


def curriculum_completion(ctx: Context, sessions_per_unit: int = 2) -> DataFrame:
    """Per civic-engagement client, completion of the six-unit course."""
    s = sessions_per_unit
    clients = service_rows(ctx, "civic engagement").select("participant_id").distinct()
    unit = F.regexp_extract(F.coalesce(F.col("unit_number"), F.lit("")), "([1-6])", 1)
    att = ctx.contact_sessions.filter(is_("record_kind", "attendance") & (F.col("session_date") <= dlit(ctx.t2))).select(
        "participant_id", "session_id", unit.alias("unit")).filter(F.col("unit") != "")
    # Counted before the join: one placeholder client holds most of the attendance.
    per_unit = att.groupBy("participant_id", "unit").agg(F.count_distinct("session_id").alias("n")).join(
        clients, "participant_id", "left_semi")
    credits = per_unit.groupBy("participant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("unit", (F.least(F.col("n"), F.lit(s)) / s).alias("c")))).alias("m"))
    out = clients.join(credits, "participant_id", "left")
    units = [str(u) for u in range(1, 7)]
    credit = {u: F.coalesce(F.try_element_at(F.col("m"), F.lit(u)), F.lit(0.0)) for u in units}
    completion = sum((credit[u] for u in units), F.lit(0.0)) / 6

    def listing(pred):
        arr = F.array(*[F.when(pred(credit[u]), F.lit(u)) for u in units])
        return F.nullif(F.array_join(F.filter(arr, lambda x: x.isNotNull()), ", "), F.lit(""))

    return out.select("participant_id", completion.alias("completion"),
                      listing(lambda c: c >= 1).alias("complete_units"),
                      listing(lambda c: (c > 0) & (c < 1)).alias("partial_units"),
                      listing(lambda c: c == 0).alias("missing_units"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

SESSION_TALLY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'case management'),
sess AS (
  SELECT s.* FROM contact_sessions s JOIN clients c ON c.participant_id = s.participant_id
  WHERE lower(trim(s.service_type)) = 'case management'
    AND s.session_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT (SELECT count(*) FROM clients) AS clients_in_service,
       count(DISTINCT participant_id) AS clients_attempted,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(successful_contact)) = 'yes') AS clients_successful,
       count(DISTINCT session_id) AS sessions_attempted,
       count(DISTINCT session_id) FILTER (WHERE lower(trim(successful_contact)) = 'yes') AS sessions_successful
FROM sess
"""

SESSION_FREQUENCY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
svc AS (
  SELECT DISTINCT participant_id, service_id, service_start,
         CASE WHEN service_end IS NULL OR service_end > DATE '2025-12-31' THEN DATE '2025-12-31' ELSE service_end END
           AS e
  FROM cohort WHERE lower(trim(service_type)) = 'case management'
),
n AS (
  SELECT v.service_id, count(DISTINCT s.session_id) AS n
  FROM svc v JOIN contact_sessions s ON s.participant_id = v.participant_id
  WHERE lower(trim(s.service_type)) = 'case management' AND lower(trim(s.successful_contact)) = 'yes'
    AND s.session_date >= v.service_start AND s.session_date <= v.e
  GROUP BY v.service_id
),
f AS (SELECT v.*, datediff('day', v.service_start, v.e) AS days, n.n FROM svc v LEFT JOIN n ON n.service_id = v.service_id)
SELECT CASE WHEN coalesce(n, 0) = 0 THEN 'no sessions recorded'
            WHEN days * 1.0 / n <= 7 THEN 'weekly' WHEN days * 1.0 / n <= 14 THEN 'every two weeks'
            WHEN days * 1.0 / n <= 30.4 THEN 'monthly' WHEN days * 1.0 / n <= 60.8 THEN 'every two months'
            ELSE 'less than every two months' END AS band,
       count(*) AS services
FROM f GROUP BY 1
"""

_TOPICS = "list_distinct(list_filter(list_transform(string_split(coalesce(focus_contact, ''), ','), " \
          "lambda x: lower(trim(x))), lambda x: x <> ''))"

SESSION_TIME_PER_TOPIC_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'case management'),
sess AS (
  SELECT DISTINCT session_id, participant_id, total_minutes, {_TOPICS} AS topics FROM contact_sessions
  WHERE lower(trim(service_type)) = 'case management' AND lower(trim(successful_contact)) = 'yes'
    AND session_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND participant_id IN (SELECT participant_id FROM clients)
),
long AS (SELECT participant_id, total_minutes, unnest(topics) AS topic FROM sess)
SELECT topic, count(DISTINCT participant_id) AS clients, coalesce(sum(total_minutes), 0) / 60.0 AS hours
FROM long GROUP BY topic
"""

VICTIM_SERVICES_TOPICS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (
  SELECT participant_id, min(service_start) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS is_new
  FROM cohort WHERE lower(trim(service_type)) = 'victim services' GROUP BY participant_id
),
long AS (
  SELECT s.participant_id, c.is_new, unnest({_TOPICS}) AS topic
  FROM contact_sessions s JOIN clients c ON c.participant_id = s.participant_id
  WHERE lower(trim(s.service_type)) = 'victim services' AND lower(trim(s.successful_contact)) = 'yes'
    AND s.session_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT topic, count(DISTINCT participant_id) FILTER (WHERE coalesce(is_new, false)) AS new_clients,
       count(DISTINCT participant_id) FILTER (WHERE NOT coalesce(is_new, false)) AS continuing_clients
FROM long GROUP BY topic
"""

SCREENING_ANSWERS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'outreach'),
latest AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY participant_id ORDER BY assessment_date DESC) AS r FROM assessments
    WHERE lower(trim(assessment_type)) = 'eligibility screening' AND assessment_date IS NOT NULL
      AND participant_id IN (SELECT participant_id FROM clients)
  ) WHERE r = 1
),
per AS (
  SELECT participant_id,
         bool_or(coalesce(lower(trim(screening.asi)) = 'yes', false)) AS asi,
         bool_or(coalesce(lower(trim(screening.jsi)) = 'yes', false)) AS jsi,
         bool_or(coalesce(lower(trim(screening.rvv)) = 'yes', false)) AS rvv,
         bool_or(coalesce(lower(trim(screening.orvv)) = 'yes', false)) AS orvv,
         bool_or(coalesce(lower(trim(screening.vab)) = 'yes', false)) AS vab,
         bool_or(coalesce(lower(trim(screening.fasi)) = 'yes', false)) AS fasi,
         bool_or(coalesce(lower(trim(screening.violent_felony_conviction)) = 'yes', false)) AS violent_felony_conviction,
         bool_or(coalesce(lower(trim(screening.known_potential_safety_concerns)) = 'yes', false))
           AS known_potential_safety_concerns,
         bool_or(coalesce(lower(trim(screening.experienced_trauma)) = 'yes', false)) AS experienced_trauma,
         bool_or(coalesce(lower(trim(screening.benefit_from_outreach)) = 'yes', false)) AS benefit_from_outreach
  FROM latest GROUP BY participant_id
)
SELECT q.question, q.yes AS yes_clients, (SELECT count(*) FROM per) AS screened_clients FROM (
  SELECT 'asi' AS question, count(*) FILTER (WHERE asi) AS yes FROM per
  UNION ALL SELECT 'jsi', count(*) FILTER (WHERE jsi) FROM per
  UNION ALL SELECT 'rvv', count(*) FILTER (WHERE rvv) FROM per
  UNION ALL SELECT 'orvv', count(*) FILTER (WHERE orvv) FROM per
  UNION ALL SELECT 'vab', count(*) FILTER (WHERE vab) FROM per
  UNION ALL SELECT 'fasi', count(*) FILTER (WHERE fasi) FROM per
  UNION ALL SELECT 'violent_felony_conviction', count(*) FILTER (WHERE violent_felony_conviction) FROM per
  UNION ALL SELECT 'known_potential_safety_concerns', count(*) FILTER (WHERE known_potential_safety_concerns) FROM per
  UNION ALL SELECT 'experienced_trauma', count(*) FILTER (WHERE experienced_trauma) FROM per
  UNION ALL SELECT 'benefit_from_outreach', count(*) FILTER (WHERE benefit_from_outreach) FROM per
) q
"""

CURRICULUM_COMPLETION_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'civic engagement'),
att AS (
  SELECT participant_id, session_id, regexp_extract(coalesce(unit_number, ''), '([1-6])', 1) AS unit
  FROM contact_sessions
  WHERE lower(trim(record_kind)) = 'attendance' AND session_date <= DATE '2025-12-31'
    AND participant_id IN (SELECT participant_id FROM clients)
),
per_unit AS (SELECT participant_id, unit, least(count(DISTINCT session_id), 2) / 2.0 AS c FROM att
             WHERE unit <> '' GROUP BY 1, 2),
per AS (
  SELECT c.participant_id,
         coalesce(max(u.c) FILTER (WHERE u.unit = '1'), 0.0) AS c1, coalesce(max(u.c) FILTER (WHERE u.unit = '2'), 0.0) AS c2,
         coalesce(max(u.c) FILTER (WHERE u.unit = '3'), 0.0) AS c3, coalesce(max(u.c) FILTER (WHERE u.unit = '4'), 0.0) AS c4,
         coalesce(max(u.c) FILTER (WHERE u.unit = '5'), 0.0) AS c5, coalesce(max(u.c) FILTER (WHERE u.unit = '6'), 0.0) AS c6
  FROM clients c LEFT JOIN per_unit u ON u.participant_id = c.participant_id GROUP BY c.participant_id
)
SELECT participant_id, (c1 + c2 + c3 + c4 + c5 + c6) / 6 AS completion,
       nullif(concat_ws(', ', CASE WHEN c1 >= 1 THEN '1' END, CASE WHEN c2 >= 1 THEN '2' END,
                        CASE WHEN c3 >= 1 THEN '3' END, CASE WHEN c4 >= 1 THEN '4' END,
                        CASE WHEN c5 >= 1 THEN '5' END, CASE WHEN c6 >= 1 THEN '6' END), '') AS complete_units,
       nullif(concat_ws(', ', CASE WHEN c1 > 0 AND c1 < 1 THEN '1' END, CASE WHEN c2 > 0 AND c2 < 1 THEN '2' END,
                        CASE WHEN c3 > 0 AND c3 < 1 THEN '3' END, CASE WHEN c4 > 0 AND c4 < 1 THEN '4' END,
                        CASE WHEN c5 > 0 AND c5 < 1 THEN '5' END, CASE WHEN c6 > 0 AND c6 < 1 THEN '6' END), '')
         AS partial_units,
       nullif(concat_ws(', ', CASE WHEN c1 = 0 THEN '1' END, CASE WHEN c2 = 0 THEN '2' END,
                        CASE WHEN c3 = 0 THEN '3' END, CASE WHEN c4 = 0 THEN '4' END,
                        CASE WHEN c5 = 0 THEN '5' END, CASE WHEN c6 = 0 THEN '6' END), '') AS missing_units
FROM per
"""

SCREENING_FACTORS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'outreach'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY assessment_date DESC, assessment_id DESC) AS rn
    FROM assessments
    WHERE lower(trim(assessment_type)) = 'eligibility screening' AND assessment_date IS NOT NULL
      AND participant_id IN (SELECT participant_id FROM clients)
  ) WHERE rn = 1
),
att AS (SELECT participant_id, min(staff_start_date) AS a FROM staff_assignments
        WHERE lower(trim(staff_type)) = 'assigned attorney' GROUP BY participant_id),
flags AS (
  SELECT l.participant_id,
         coalesce(lower(trim(screening.asi)) = 'yes', false) OR coalesce(lower(trim(screening.fasi)) = 'yes', false) AS street,
         coalesce(lower(trim(screening.vab)) = 'yes', false) AS violent_behavior,
         coalesce(lower(trim(screening.rvv)) = 'yes', false) OR coalesce(lower(trim(screening.orvv)) = 'yes', false) AS victim,
         coalesce(lower(trim(screening.jsi)) = 'yes', false) OR t.a IS NULL OR coalesce(t.a <= l.assessment_date, false)
           AS justice
  FROM latest l LEFT JOIN att t ON t.participant_id = l.participant_id
),
n AS (SELECT *, street::INT + violent_behavior::INT + victim::INT + justice::INT AS k FROM flags),
rows AS (
  SELECT 'street' AS category, count(*) FILTER (WHERE street) AS clients FROM n
  UNION ALL SELECT 'violent_behavior', count(*) FILTER (WHERE violent_behavior) FROM n
  UNION ALL SELECT 'victim', count(*) FILTER (WHERE victim) FROM n
  UNION ALL SELECT 'justice', count(*) FILTER (WHERE justice) FROM n
  UNION ALL SELECT '0 dimensions', count(*) FILTER (WHERE k = 0) FROM n
  UNION ALL SELECT '1 dimensions', count(*) FILTER (WHERE k = 1) FROM n
  UNION ALL SELECT '2 dimensions', count(*) FILTER (WHERE k = 2) FROM n
  UNION ALL SELECT '3 dimensions', count(*) FILTER (WHERE k = 3) FROM n
  UNION ALL SELECT '4 dimensions', count(*) FILTER (WHERE k = 4) FROM n
)
SELECT category, clients, CAST(clients AS DOUBLE) / nullif((SELECT count(*) FROM n), 0) AS pct FROM rows
"""
