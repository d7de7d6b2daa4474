"""Referral review: match referral decisions to clients and label them.

Referral forms carry no client id, so a referral matches a client when the
trimmed, lower-cased first and last names and the birth date are all equal
(a NULL never matches).  This is an equi-join on those three keys, not a
fuzzy comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import dlit, is_, norm
from ..operators.picks import top_one
from .cohorts import enrollment_stints


def referral_decisions(ctx: Context) -> DataFrame:
    """Referral rows decided from ten days before the window to its end, one
    row per submission (its latest decision)."""
    r = ctx.referrals.filter((F.col("decision_date") >= F.date_sub(dlit(ctx.t1), 10))
                             & (F.col("decision_date") <= dlit(ctx.t2))).dropDuplicates()
    return top_one(r, "submission_id", [F.col("decision_date").desc(), F.col("submitted_at").desc(),
                                        F.col("decision").desc_nulls_last()])


def referral_review(ctx: Context) -> DataFrame:
    """Referral decisions matched to clients and labelled New, Reopened or Never Enrolled."""
    r = referral_decisions(ctx).select(
        "submission_id", "decision", "decision_date", "birth_date",
        norm("first_name").alias("fn"), norm("last_name").alias("ln"),
        F.concat(norm("last_name"), F.lit("_"), F.date_format("birth_date", "yyyy-MM-dd")).alias("match_key"))
    people = ctx.participants.select("participant_id", norm("first_name").alias("fn"), norm("last_name").alias("ln"),
                                     "birth_date").filter(
        F.col("fn").isNotNull() & F.col("ln").isNotNull() & F.col("birth_date").isNotNull())
    matched = r.join(people, ["fn", "ln", "birth_date"], "left")
    progs = ctx.programs.filter(F.col("program_start").isNotNull()).select("participant_id", "program_id",
                                                                            "program_start")
    first_ever = progs.groupBy("participant_id").agg(F.min("program_start").alias("first_ever"))
    after = matched.select("submission_id", "participant_id", "decision_date").filter(
        F.col("participant_id").isNotNull()).join(progs, "participant_id").filter(
        F.col("program_start") >= F.date_sub("decision_date", 10)).groupBy("submission_id", "participant_id").agg(
        F.min("program_start").alias("first_program_start"))
    out = matched.join(after, ["submission_id", "participant_id"], "left").join(first_ever, "participant_id", "left")
    label = (F.when(F.col("first_program_start").isNull(), "Never Enrolled")
             .when(F.col("first_program_start") == F.col("first_ever"), "New").otherwise("Reopened"))
    return out.select("submission_id", "decision", "decision_date", "participant_id", label.alias("enrollment_label"),
                      "first_program_start", "match_key")


def referral_candidates(ctx: Context) -> DataFrame:
    """Referrals with no exact match, paired with clients sharing the birth date
    and the last name: the list staff review by hand."""
    r = referral_decisions(ctx).select("submission_id", "first_name", "last_name", "birth_date",
                                       norm("last_name").alias("ln"))
    people = ctx.participants.select("participant_id", F.col("first_name").alias("client_first_name"),
                                     F.col("last_name").alias("client_last_name"), "birth_date",
                                     norm("last_name").alias("ln"))
    unmatched = r.join(referral_review(ctx).filter(F.col("participant_id").isNotNull()).select("submission_id"),
                       "submission_id", "left_anti")
    return unmatched.join(people, ["ln", "birth_date"]).drop("ln")


def referral_reconciliation(ctx: Context, matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """How each client came in, by the referrals of the window and by what staff recorded.

    ``matches`` (submission_id, participant_id) holds the clients that staff matched
    by hand; they replace the automatic ones, and NULL means that there is none.
    ``corrections`` (participant_id, program_entered) says which program a client
    entered, or ``Not Reenrolled``.  Clients with a correction and no referral get a
    row of their own.  Clients who first enrol after the window are left out.
    """
    by_hand = matches.select("submission_id", F.col("participant_id").alias("matched"), F.lit(True).alias("manual")).distinct()
    referred = referral_review(ctx).select("submission_id", "decision", "decision_date", "participant_id").join(
        by_hand, "submission_id", "left").withColumn(
        "participant_id", F.when(F.col("manual"), F.col("matched")).otherwise(F.col("participant_id"))).select(
        "submission_id", "decision", "decision_date", "participant_id", "manual").distinct()
    entered = corrections.filter(F.col("participant_id").isNotNull()).select("participant_id", "program_entered").distinct()
    first = enrollment_stints(ctx).groupBy("participant_id").agg(F.min("stint_start").alias("first_start"))
    merged = referred.join(entered, "participant_id", "full").join(first, "participant_id", "left").filter(
        F.col("first_start").isNull() | (F.col("first_start") <= dlit(ctx.t2)))
    internal = F.col("submission_id").isNull()
    source = (F.when(internal, "correction").when(F.col("participant_id").isNull(), "none")
              .when(F.col("manual"), "manual").otherwise("automatic"))
    status = (F.when(is_("program_entered", "not reenrolled"), "Never Reenrolled")
              .when(F.col("first_start").isNull(), "Never Enrolled")
              .when(F.col("first_start") < dlit(ctx.t1), "Reopened Client").otherwise("New Client"))
    return merged.select(
        "submission_id", "participant_id", F.when(internal, "Internal Referral").otherwise(F.col("decision")).alias("decision"),
        "decision_date", source.alias("client_source"), "program_entered", status.alias("first_enrolled"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31.

REFERRAL_REVIEW_SQL = """
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id
                                 ORDER BY decision_date DESC, submitted_at DESC, decision DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM referrals
          WHERE decision_date >= DATE '2024-12-22' AND decision_date <= DATE '2025-12-31')
  ) WHERE rn = 1
),
people AS (
  SELECT participant_id, lower(trim(first_name)) AS fn, lower(trim(last_name)) AS ln, birth_date FROM participants
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
),
matched AS (
  SELECT r.submission_id, r.decision, r.decision_date, p.participant_id,
         lower(trim(r.last_name)) || '_' || strftime(r.birth_date, '%Y-%m-%d') AS match_key
  FROM r LEFT JOIN people p ON p.fn = lower(trim(r.first_name)) AND p.ln = lower(trim(r.last_name))
                            AND p.birth_date = r.birth_date
),
first_ever AS (SELECT participant_id, min(program_start) AS f FROM programs WHERE program_start IS NOT NULL
               GROUP BY participant_id),
after AS (
  SELECT m.submission_id, m.participant_id, min(p.program_start) AS first_program_start
  FROM matched m JOIN programs p ON p.participant_id = m.participant_id
  WHERE p.program_start >= CAST(m.decision_date - INTERVAL 10 DAY AS DATE)
  GROUP BY m.submission_id, m.participant_id
)
SELECT m.submission_id, m.decision, m.decision_date, m.participant_id,
       CASE WHEN a.first_program_start IS NULL THEN 'Never Enrolled' WHEN a.first_program_start = f.f THEN 'New'
            ELSE 'Reopened' END AS enrollment_label,
       a.first_program_start, m.match_key
FROM matched m LEFT JOIN after a ON a.submission_id = m.submission_id AND a.participant_id = m.participant_id
LEFT JOIN first_ever f ON f.participant_id = m.participant_id
"""
