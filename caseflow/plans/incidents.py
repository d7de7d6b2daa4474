"""Community incidents, mediations and canvassing outings.

These read ``community_reports`` only (they are not tied to clients).  Each
report kind is a filter on ``report_kind``; counts are conditional aggregates
in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import in_window, is_, is_yes, label_null_only, ratio


def _reports(ctx: Context, kind: str, date_col: str = "report_date", timeframe: bool = True) -> DataFrame:
    df = ctx.community_reports.filter(is_("report_kind", kind))
    if timeframe:
        df = df.filter(in_window(date_col, ctx.t1, ctx.t2))
    return df


def _cpic(c: str = "how_hear"):
    return is_(c, "cpic")


def incident_tally(ctx: Context) -> DataFrame:
    """Incidents in the window: via the police notification channel, other, total."""
    inc = _reports(ctx, "incident")
    agg = inc.agg(
        F.count_distinct(F.when(_cpic(), F.col("report_id"))).alias("cpic"),
        F.count_distinct(F.when(~_cpic() & F.col("how_hear").isNotNull(), F.col("report_id"))).alias("other"),
        F.count_distinct("report_id").alias("total"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).cast("bigint").alias("incidents")) for s in ("cpic", "other", "total")
    ])).alias("r")).select("r.source", "r.incidents")


def _fatality(prefix: str = ""):
    return [
        F.count_distinct(F.when(F.col("num_deceased") > 0, F.col("report_id"))).alias("fatal"),
        F.count_distinct(F.when(F.col("num_deceased") == 0, F.col("report_id"))).alias("non_fatal"),
    ]


def incident_type_tally(ctx: Context, cpic_only: bool = False) -> DataFrame:
    """Incidents in the window by type, fatal and non-fatal."""
    inc = _reports(ctx, "incident")
    if cpic_only:
        inc = inc.filter(_cpic())
    return inc.groupBy(label_null_only("type_incident").alias("type_incident")).agg(*_fatality())


def incidents_by_source(ctx: Context) -> DataFrame:
    """All incidents in the window by how staff heard of them."""
    inc = _reports(ctx, "incident")
    return inc.groupBy(label_null_only("how_hear").alias("how_hear")).agg(
        F.count_distinct("report_id").alias("incidents"), *_fatality())


def incident_response(ctx: Context, cpic_distinguish: bool = True) -> DataFrame:
    """Notifications in the window: responded, and responded within an hour.

    Times are seconds after midnight with no date, so a response after
    midnight gives a negative difference and counts as within the hour.
    """
    inc = _reports(ctx, "incident", "notification_date")
    responded = is_yes("did_staff_respond")
    diff = F.col("staff_response_time") - F.col("time_notification")
    within = responded & F.coalesce(diff <= 3600, F.lit(False))
    src = F.when(_cpic(), "cpic").otherwise("other")
    rows = inc.select("report_id", src.alias("source"), responded.alias("r"), within.alias("w"))
    aggs = [F.count_distinct("report_id").alias("notifications"),
            F.count_distinct(F.when(F.col("r"), F.col("report_id"))).alias("responded"),
            F.count_distinct(F.when(F.col("w"), F.col("report_id"))).alias("within_hour")]
    all_rows = rows.agg(*aggs).select(F.lit("all").alias("source"), "*")
    out = all_rows
    if cpic_distinguish:
        by_src = rows.groupBy("source").agg(*aggs)
        grid = ctx.spark.createDataFrame([("cpic",), ("other",)], "source string")
        by_src = grid.join(by_src, "source", "left").fillna(0, subset=["notifications", "responded", "within_hour"])
        out = by_src.unionByName(all_rows)
    return out.select(
        "source", *[F.col(c).cast("bigint").alias(c) for c in ("notifications", "responded", "within_hour")],
        ratio("responded", "notifications").alias("pct_responded"),
        ratio("within_hour", "notifications").alias("pct_within_hour"))


def incident_details(ctx: Context) -> DataFrame:
    """Every incident whose notification falls in the window."""
    return _reports(ctx, "incident", "notification_date").select(
        "report_id", "report_date", "notification_date", "type_incident", "how_hear", "how_notified",
        "did_staff_respond", "time_notification", "staff_response_time", "num_individuals", "num_deceased", "community")


def fatal_incident_people(ctx: Context) -> DataFrame:
    """People involved in fatal incidents in the window, by incident type."""
    inc = _reports(ctx, "incident").filter(F.col("num_deceased") > 0)
    return inc.groupBy(label_null_only("type_incident").alias("type_incident")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.coalesce(F.sum("num_individuals"), F.lit(0)).cast("bigint").alias("individuals"),
        F.coalesce(F.sum("num_living"), F.lit(0)).cast("bigint").alias("living"),
        F.coalesce(F.sum("num_deceased"), F.lit(0)).cast("bigint").alias("deceased"))


def mediation_details(ctx: Context, timeframe: bool = True) -> DataFrame:
    """Conflict mediations, optionally only those started in the window."""
    return _reports(ctx, "mediation", timeframe=timeframe).select(
        "report_id", F.col("report_date").alias("mediation_start"), "conflict_reason", "mediation_outcome", "hours",
        "community", "comments")


def mediation_outcomes(ctx: Context, timeframe: bool = True) -> DataFrame:
    """Mediations by outcome."""
    return _reports(ctx, "mediation", timeframe=timeframe).groupBy(
        label_null_only("mediation_outcome").alias("mediation_outcome")).agg(
        F.count_distinct("report_id").alias("mediations"))


def canvassing_hours(ctx: Context) -> DataFrame:
    """Canvassing outings in the window with hours, plain and times staff present."""
    out = _reports(ctx, "canvassing")
    names = F.filter(F.split(F.coalesce(F.col("staff_present"), F.lit("")), ","), lambda x: F.trim(x) != "")
    return out.agg(
        F.count(F.lit(1)).cast("bigint").alias("outings"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum(F.col("hours") * F.size(names)), F.lit(0.0)).alias("staff_hours"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31 and default parameters.

_INCIDENTS_CTE = """
inc AS (SELECT * FROM community_reports
        WHERE lower(trim(report_kind)) = 'incident' AND report_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')"""

INCIDENT_TALLY_SQL = f"""
WITH {_INCIDENTS_CTE}
SELECT 'cpic' AS source, count(DISTINCT report_id) FILTER (WHERE lower(trim(how_hear)) = 'cpic') AS incidents FROM inc
UNION ALL
SELECT 'other', count(DISTINCT report_id) FILTER (WHERE how_hear IS NOT NULL AND lower(trim(how_hear)) <> 'cpic') FROM inc
UNION ALL
SELECT 'total', count(DISTINCT report_id) FROM inc
"""

INCIDENT_TYPE_TALLY_SQL = f"""
WITH {_INCIDENTS_CTE}
SELECT coalesce(lower(trim(type_incident)), 'missing') AS type_incident,
       count(DISTINCT report_id) FILTER (WHERE num_deceased > 0) AS fatal,
       count(DISTINCT report_id) FILTER (WHERE num_deceased = 0) AS non_fatal
FROM inc GROUP BY 1
"""

INCIDENTS_BY_SOURCE_SQL = f"""
WITH {_INCIDENTS_CTE}
SELECT coalesce(lower(trim(how_hear)), 'missing') AS how_hear, count(DISTINCT report_id) AS incidents,
       count(DISTINCT report_id) FILTER (WHERE num_deceased > 0) AS fatal,
       count(DISTINCT report_id) FILTER (WHERE num_deceased = 0) AS non_fatal
FROM inc GROUP BY 1
"""

FATAL_INCIDENT_PEOPLE_SQL = f"""
WITH {_INCIDENTS_CTE}
SELECT coalesce(lower(trim(type_incident)), 'missing') AS type_incident, count(*) AS incidents,
       CAST(coalesce(sum(num_individuals), 0) AS BIGINT) AS individuals,
       CAST(coalesce(sum(num_living), 0) AS BIGINT) AS living,
       CAST(coalesce(sum(num_deceased), 0) AS BIGINT) AS deceased
FROM inc WHERE num_deceased > 0 GROUP BY 1
"""

MEDIATION_OUTCOMES_SQL = """
SELECT coalesce(lower(trim(mediation_outcome)), 'missing') AS mediation_outcome, count(DISTINCT report_id) AS mediations
FROM community_reports
WHERE lower(trim(report_kind)) = 'mediation' AND report_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
"""

INCIDENT_DETAILS_SQL = """
SELECT report_id, report_date, notification_date, type_incident, how_hear, how_notified, did_staff_respond,
       time_notification, staff_response_time, num_individuals, num_deceased, community
FROM community_reports
WHERE lower(trim(report_kind)) = 'incident' AND notification_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

MEDIATION_DETAILS_SQL = """
SELECT report_id, report_date AS mediation_start, conflict_reason, mediation_outcome, hours, community, comments
FROM community_reports
WHERE lower(trim(report_kind)) = 'mediation' AND report_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

INCIDENT_RESPONSE_SQL = """
WITH n AS (
  SELECT report_id, CASE WHEN lower(trim(how_hear)) = 'cpic' THEN 'cpic' ELSE 'other' END AS source,
         coalesce(lower(trim(did_staff_respond)) = 'yes', false) AS r,
         coalesce(lower(trim(did_staff_respond)) = 'yes', false)
           AND coalesce(staff_response_time - time_notification <= 3600, false) AS w
  FROM community_reports
  WHERE lower(trim(report_kind)) = 'incident' AND notification_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
by_source AS (
  SELECT s.source, count(DISTINCT n.report_id) AS notifications,
         count(DISTINCT n.report_id) FILTER (WHERE n.r) AS responded,
         count(DISTINCT n.report_id) FILTER (WHERE n.w) AS within_hour
  FROM (VALUES ('cpic'), ('other')) s(source) LEFT JOIN n ON n.source = s.source GROUP BY s.source
  UNION ALL
  SELECT 'all', count(DISTINCT report_id), count(DISTINCT report_id) FILTER (WHERE r),
         count(DISTINCT report_id) FILTER (WHERE w) FROM n
)
SELECT source, notifications, responded, within_hour,
       CAST(responded AS DOUBLE) / nullif(notifications, 0) AS pct_responded,
       CAST(within_hour AS DOUBLE) / nullif(notifications, 0) AS pct_within_hour
FROM by_source
"""
