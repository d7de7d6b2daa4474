"""Legal case metrics: case scopes, severity picks, rearrests and diversion court.

"Most severe" keeps every case tied at the client's lowest charge rank
(a window ``rank`` partitioned by client); unranked classes count as rank 10.
"""

from __future__ import annotations

from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import contains, dlit, in_window, is_, is_yes, label, label_null_only, norm, overlaps
from ..operators.bands import band_of
from ..operators.picks import top_one, top_ties
from .cohorts import (CHARGE_RANKS, CLIENT_TEAMS_CTE, STINTS_CTE, WINDOW_COHORT_CTE, charge_rank, client_teams, cohort_clients,
                      enrollment_stints, latest_stint, program_linked_cases, with_charge_columns)

UNRANKED = 10


def live_case(ctx: Context, start: str = "case_start", end_inclusive: bool = True) -> Column:
    """A case is live in the window when it began by t2 and either concluded in
    the window or has no outcome date and is open or ends in or after it."""
    t1, t2 = ctx.t1, ctx.t2
    end = F.col("case_end")
    after = (end >= dlit(t1)) if end_inclusive else (end > dlit(t1))
    return F.coalesce(F.col(start) <= dlit(t2), F.lit(False)) & (
        in_window("case_outcome_date", t1, t2)
        | (F.col("case_outcome_date").isNull() & (end.isNull() | after)))


def cohort_cases(ctx: Context) -> DataFrame:
    return ctx.legal_cases.join(cohort_clients(ctx), "participant_id", "left_semi")


def most_severe(cases: DataFrame) -> DataFrame:
    """Per client, every case at the lowest charge rank (ties kept)."""
    ranked = cases.withColumn("_rank", F.coalesce(charge_rank("class_prior_to_trial_plea"), F.lit(UNRANKED)))
    return top_ties(ranked, "participant_id", [F.col("_rank").asc()])


WIDE_COLUMNS = ("violent", "fel_reduction", "class_type")


def in_scope(ctx: Context, cases: DataFrame, scope: str) -> DataFrame:
    """The cases live, started or ended in the window, or all of them."""
    scopes = {"live": live_case(ctx), "started": in_window("case_start", ctx.t1, ctx.t2),
              "ended": in_window("case_outcome_date", ctx.t1, ctx.t2), "all": F.lit(True)}
    if scope not in scopes:
        raise ValueError(f"unknown scope {scope!r}")
    return cases.filter(scopes[scope])


def group_labels(group_col: Union[str, Sequence[str]]) -> list[Column]:
    """The label of one column as ``group_value``, or those of several under their own names."""
    if isinstance(group_col, str):
        return [label_null_only(group_col).alias("group_value")]
    return [label_null_only(c).alias(c) for c in group_col]


def legal_case_metrics(ctx: Context, scope: str = "live", ranking: str = "severity",
                       group_col: Union[str, Sequence[str]] = "class_prior_to_trial_plea",
                       wide_col: Optional[str] = None) -> DataFrame:
    """Cohort clients' cases in a window scope, optionally reduced to each
    client's most severe charge, counted by a chosen column or by several.

    With ``wide_col`` (violent, fel_reduction or class_type) the case count
    is split into three columns: cases whose value reads yes, felony or
    reduced; cases whose value reads no, misdemeanor or remained; and cases
    with the value missing.
    """
    cases = in_scope(ctx, cohort_cases(ctx), scope)
    if ranking == "severity":
        cases = most_severe(cases)
    elif ranking not in (None, "none"):
        raise ValueError(f"unknown ranking {ranking!r}")
    if wide_col is None:
        return cases.groupBy(*group_labels(group_col)).agg(
            F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))
    if wide_col not in WIDE_COLUMNS:
        raise ValueError(f"wide_col must be one of {WIDE_COLUMNS}")
    if wide_col != "violent":
        cases = with_charge_columns(cases.drop("_rank") if "_rank" in cases.columns else cases)
    v = F.lower(F.col(wide_col))
    yes = F.coalesce(v.rlike("yes|felony|reduced"), F.lit(False))
    no = F.coalesce(v.rlike("no|misdemeanor|remained"), F.lit(False))
    missing = F.col(wide_col).isNull() | F.coalesce(v.contains("missing"), F.lit(False))
    return cases.groupBy(*group_labels(group_col)).agg(
        F.count_distinct(F.when(yes, F.col("mycase_id"))).alias(wide_col),
        F.count_distinct(F.when(no & ~yes, F.col("mycase_id"))).alias(f"not_{wide_col}"),
        F.count_distinct(F.when(missing, F.col("mycase_id"))).alias("missing"))


OUTCOME_LABELS = ("case_type", "juvenile_adult", "case_outcome", "sentence", "probation_type")


def with_outcome_ranks(ctx: Context, cases: DataFrame) -> DataFrame:
    """Add the ranks of each case's outcome and sentence, NULL where none is set."""
    for kind, column in (("outcome", "case_outcome"), ("sentence", "sentence")):
        ranks = ctx.outcome_ranks.filter(is_("rank_kind", kind)).groupBy(norm("label").alias("_label")).agg(
            F.max("ranking").alias(f"_{kind}_rank"))
        cases = cases.join(ranks, norm(column) == F.col("_label"), "left").drop("_label")
    return cases


def client_top_outcomes(ctx: Context, scope: str = "ended",
                        group_by: Sequence[str] = ("case_outcome", "sentence", "probation_type")) -> DataFrame:
    """Clients by the labels of their single most serious case outcome.

    A client's top case has the highest ranked outcome, then the highest ranked
    sentence, then the smallest id; labels without a rank come last.  Columns of
    :data:`OUTCOME_LABELS` not in ``group_by`` stay NULL.
    """
    if unknown := set(group_by) - set(OUTCOME_LABELS):
        raise ValueError(f"unknown columns {sorted(unknown)}")
    cases = in_scope(ctx, cohort_cases(ctx), scope).filter(F.col("case_outcome").isNotNull()).select(
        "participant_id", "mycase_id", "violent", *OUTCOME_LABELS)
    top = top_one(with_outcome_ranks(ctx, cases), "participant_id", [F.desc_nulls_last("_outcome_rank"), F.desc_nulls_last("_sentence_rank"),
                                            F.col("mycase_id").asc()])
    labels = [(label_null_only(c) if c in group_by else F.lit(None).cast("string")).alias(c) for c in OUTCOME_LABELS]
    return top.select(*labels, "violent").groupBy(*OUTCOME_LABELS).agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(is_yes("violent")).alias("violent_clients"),
        F.count_if(is_("violent", "no")).alias("nonviolent_clients"))


def legal_tally(ctx: Context) -> DataFrame:
    """Cases and clients live, started and concluded in the window (all clients)."""
    t1, t2 = ctx.t1, ctx.t2
    c = ctx.legal_cases
    flags = [("live", live_case(ctx)), ("started", in_window("case_start", t1, t2)),
             ("concluded", in_window("case_outcome_date", t1, t2))]
    long = c.select("mycase_id", "participant_id", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in flags])).alias("measure")).filter(F.col("measure").isNotNull())
    counts = long.groupBy("measure").agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))
    grid = ctx.spark.createDataFrame([(n,) for n, _ in flags], "measure string")
    return grid.join(counts, "measure", "left").fillna(0, subset=["cases", "clients"])


def attorney_caseloads(ctx: Context) -> DataFrame:
    """Distinct cohort cases live in the window per attorney named on the case."""
    return cohort_cases(ctx).filter(live_case(ctx)).groupBy(label("attorney").alias("attorney")).agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))


def _dated_cases(ctx: Context) -> DataFrame:
    return cohort_cases(ctx).withColumn("start", F.coalesce("case_start", "arrest_date")).filter(
        F.col("start").isNotNull())


def rearrest_counts(ctx: Context) -> DataFrame:
    """Clients and cases counted as rearrests (cases after the client's first)."""
    from pyspark.sql import Window
    cases = _dated_cases(ctx).withColumn("_first", F.min("start").over(Window.partitionBy("participant_id")))
    re = F.col("start") > F.col("_first")
    re_w = re & in_window("start", ctx.t1, ctx.t2)
    return cases.agg(
        F.count_distinct("participant_id").alias("clients"),
        F.count_distinct(F.when(re, F.col("participant_id"))).alias("clients_rearrested"),
        F.count_distinct(F.when(re_w, F.col("participant_id"))).alias("clients_rearrested_in_window"),
        F.count_distinct("mycase_id").alias("cases"),
        F.count_distinct(F.when(re, F.col("mycase_id"))).alias("rearrest_cases"),
        F.count_distinct(F.when(re_w, F.col("mycase_id"))).alias("rearrest_cases_in_window"))


STINT_BANDS = [("31 days", None, 31), ("93 days", None, 93), ("183 days", None, 183), ("366 days", None, 366)]
RECENCY_BANDS = [("7 days", None, 7), ("30 days", None, 30), ("90 days", None, 90), ("365 days", None, 365)]


def _rearrests(ctx: Context) -> DataFrame:
    """Cases of cohort clients since their latest stint began, dated by ``start``, with both time bands."""
    cases = _dated_cases(ctx).join(latest_stint(ctx), "participant_id")
    st = F.col("start")
    keep = (st > F.col("stint_start")) & (st <= dlit(ctx.t2)) & (
        F.col("latest_stint_end").isNull() | (st >= F.col("latest_stint_end")))
    days_from = F.datediff(st, F.col("stint_start"))
    days_before = F.datediff(dlit(ctx.as_of), st)
    return cases.filter(keep).select(
        "*", days_from.alias("days_from_stint"),
        band_of(days_from, STINT_BANDS, otherwise="over 366 days").alias("stint_band"),
        days_before.alias("days_before_today"),
        band_of(days_before, RECENCY_BANDS, otherwise="over 365 days").alias("recency_band"))


def rearrest_details(ctx: Context) -> DataFrame:
    """Rearrest cases of cohort clients since their latest stint began, banded
    by time from the stint start and by time before today."""
    return _rearrests(ctx).select(
        "participant_id", "mycase_id", F.col("start").alias("case_start"), "days_from_stint", "stint_band",
        "days_before_today", "recency_band")


CROSSTAB_LABELS = ("case_type", "charge_level", "violent", "stint_band", "recency_band")


def rearrest_crosstab(ctx: Context, rows: str = "charge_level", columns: str = "violent", in_window: bool = True,
                      pick: Optional[str] = None) -> DataFrame:
    """Rearrests counted by two labels of :data:`CROSSTAB_LABELS`, with totals.

    ``pick`` keeps one case per client: the ``earliest`` or ``latest`` (the more
    severe charge first on one day) or the most ``severe``; the smallest id
    settles what is left.  All totals come from one aggregate over grouping
    sets, labelled ``TOTAL`` in place of what they sum over.
    """
    if rows == columns or not {rows, columns} <= set(CROSSTAB_LABELS):
        raise ValueError(f"rows and columns must be two different ones of {CROSSTAB_LABELS}")
    rank = charge_rank("class_prior_to_trial_plea")
    severity = F.coalesce(rank, F.lit(UNRANKED))
    orders = {"earliest": [F.col("start").asc(), severity], "latest": [F.col("start").desc(), severity], "severe": [severity]}
    if pick is not None and pick not in orders:
        raise ValueError(f"pick must be one of {tuple(orders)}")
    cases = _rearrests(ctx)
    if in_window:  # none starts after the window
        cases = cases.filter(F.col("start") >= dlit(ctx.t1))
    if pick is not None:
        cases = top_one(cases, "participant_id", [*orders[pick], F.col("mycase_id")])
    cases = cases.withColumn("charge_level", F.when(rank.isNotNull(), F.col("class_prior_to_trial_plea")))
    cells = cases.select(label_null_only(rows).alias("r"), label_null_only(columns).alias("c"), "mycase_id", "participant_id")
    # An empty input has no groups at all; a row without ids keeps the grand total.
    nothing = ctx.spark.range(1).select(*(F.lit(None).cast(t).alias(n) for n, t in cells.dtypes))
    counts = cells.unionByName(nothing).cube("r", "c").agg(
        F.grouping_id().alias("level"), F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))
    return counts.filter((F.col("cases") > 0) | (F.col("level") == 3)).select(
        F.when(F.col("level") >= 2, "TOTAL").otherwise(F.col("r")).alias("row_label"),
        F.when(F.col("level") % 2 == 1, "TOTAL").otherwise(F.col("c")).alias("column_label"), "cases", "clients")


def rearrest_free_share(ctx: Context) -> DataFrame:
    """Share of clients not yet rearrested by days since their first enrolment.

    A product-limit estimate for all clients and for each program type that
    the first stint opened with: a client counts as at risk only for as long as
    they were observed, up to the rearrest or else ``as_of``.  Clients are summed
    by day first, so the running sums see one row per group and day.
    """
    from pyspark.sql import Window
    today = dlit(ctx.as_of)
    first = enrollment_stints(ctx).filter((F.col("stint_num") == 1) & (F.col("stint_start") <= today)).select(
        "participant_id", F.col("stint_start").alias("since"))
    arrests = ctx.legal_cases.select("participant_id", F.coalesce("case_start", "arrest_date").alias("start")).filter(
        F.col("start") <= today).join(first, "participant_id").filter(F.col("start") > F.col("since")).groupBy(
        "participant_id").agg(F.min("start").alias("rearrest"))
    types = ctx.programs.join(first, "participant_id").filter(F.col("program_start") == F.col("since")).groupBy(
        "participant_id").agg(F.collect_set(norm("program_type")).alias("types"))
    clients = first.join(types, "participant_id").join(arrests, "participant_id", "left").select(
        F.explode(F.concat(F.array(F.lit("ALL")), "types")).alias("group_label"), F.col("rearrest").isNotNull().alias("again"),
        F.datediff(F.coalesce("rearrest", today), "since").alias("days"))
    by_day = clients.groupBy("group_label", "days").agg(
        F.count(F.lit(1)).alias("observed"), F.count_if("again").alias("rearrested"))
    longest_first = Window.partitionBy("group_label").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("group_label").orderBy("days")
    at_risk = by_day.withColumn("at_risk", F.sum("observed").over(longest_first)).filter(F.col("rearrested") > 0)
    return at_risk.select("group_label", "days", "at_risk", "rearrested", F.product(
        1 - F.col("rearrested") / F.col("at_risk")).over(shortest_first).alias("free_share"))


def rjcc_outcomes(ctx: Context, timeframe: bool = True) -> DataFrame:
    """Cases and clients in the diversion court stage: enrolled, concluded,
    dismissed as success, or otherwise concluded."""
    t1, t2 = ctx.t1, ctx.t2

    def stage_ok(s):
        ok = norm(s["stage"]) == "rjcc"
        if timeframe:
            ok = ok & overlaps(s["stage_start"], s["stage_end"], t1, t2)
        return F.coalesce(ok, F.lit(False))

    cases = ctx.legal_cases.filter(F.exists("stages", stage_ok))
    concluded = F.coalesce(F.col("case_outcome_date") <= dlit(t2), F.lit(False))
    dismissed = concluded & contains("case_outcome", "dismiss")
    flags = [("enrolled", F.lit(True)), ("concluded", concluded), ("dismissed", dismissed),
             ("other_concluded", concluded & ~dismissed)]
    long = cases.select("mycase_id", "participant_id", F.explode(F.array(*[
        F.when(c, F.lit(n)) for n, c in flags])).alias("measure")).filter(F.col("measure").isNotNull())
    counts = long.groupBy("measure").agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))
    grid = ctx.spark.createDataFrame([(n,) for n, _ in flags], "measure string")
    return grid.join(counts, "measure", "left").fillna(0, subset=["cases", "clients"])


CHARGE_BUCKETS = [("felony_x", (1,)), ("felony_1", (2,)), ("felony_2_4", (3, 4, 5)), ("misdemeanor_a", (6,))]


def highest_charges(ctx: Context, by: str = "team") -> DataFrame:
    """Per team (or per attorney on the kept cases), clients whose most severe
    live case is Felony X, Felony 1, Felony 2 to 4 or Misdemeanor A, with a
    total row."""
    cases = _dated_cases(ctx).filter(
        (F.col("start") <= dlit(ctx.t2))
        & (F.col("case_outcome_date").isNull() | (F.col("case_outcome_date") >= dlit(ctx.t1))))
    kept = most_severe(cases)
    buckets = [F.max(F.col("_rank").isin(*ranks).cast("int")).alias(name) for name, ranks in CHARGE_BUCKETS]
    if by == "attorney":
        per_client = kept.groupBy("participant_id", label("attorney").alias("team")).agg(*buckets)
    elif by == "team":
        teams = client_teams(ctx).select("participant_id", "participant_team")
        per_client = kept.groupBy("participant_id").agg(*buckets).join(teams, "participant_id", "left").withColumn(
            "team", F.coalesce("participant_team", F.lit("missing")))
    else:
        raise ValueError("by must be team or attorney")
    aggs = [F.sum(n).cast("bigint").alias(n) for n, _ in CHARGE_BUCKETS] + [
        F.count(F.lit(1)).cast("bigint").alias("total")]
    by_team = per_client.groupBy("team").agg(*aggs)
    # the total counts each client once, whatever its groups
    flags = per_client.groupBy("participant_id").agg(*[F.max(n).alias(n) for n, _ in CHARGE_BUCKETS])
    total = flags.agg(*aggs).select(F.lit("TOTAL").alias("team"), "*")
    return by_team.unionByName(total)


OUTCOME_GROUPS = [
    ("dismissed", ("dismiss", "nolle", "acquit")),
    ("diverted", ("divert", "rjcc")),
    ("reduced", ("lesser",)),
    ("convicted", ("guilty", "plea")),
]


def stint_case_outcomes(ctx: Context, scope: str = "timeframe", ranking: str = "severity",
                        rearrest: str = "all") -> DataFrame:
    """Program-linked cases begun in the cohort clients' stints, with the court
    stage as of the window end, the window scope, a rearrest flag, a merged
    outcome label and one pick per client and stint.

    ``scope``: timeframe (live in the window), active (no outcome by t2),
    closed (closed by t2), concluded (outcome in the window), concluded_ever
    (outcome by t2) or started (began in the window).  ``rearrest``: all,
    rearrest (not the stint's first case) or original.  ``ranking``: severity
    (most severe charge, then latest start, then id), outcome (highest ranked
    outcome, then sentence, then charge, start and id) or none.

    ``result`` is the most specific label a concluded case has: its kind of
    probation, else its sentence, else its outcome; ``outcome_result`` puts the
    outcome before it.  Rearrests are banded by the days since the stint began.
    """
    if rearrest not in ("all", "rearrest", "original") or ranking not in (None, "none", "severity", "outcome"):
        raise ValueError(f"unknown rearrest {rearrest!r} or ranking {ranking!r}")
    t1, t2 = ctx.t1, ctx.t2
    cases = program_linked_cases(ctx).join(cohort_clients(ctx), "participant_id", "left_semi").filter(
        F.col("case_start") <= dlit(t2))
    stints = enrollment_stints(ctx).select("participant_id", "stint_num", "stint_start", "stint_end")
    in_stint = (F.col("case_start") >= F.col("stint_start")) & (
        F.col("stint_end").isNull() | (F.col("case_start") <= F.col("stint_end")))
    c = cases.join(stints, "participant_id").filter(in_stint)
    as_of_stage = F.array_max(F.transform(
        F.filter("stages", lambda s: s["stage_start"] <= dlit(t2)),
        lambda s: F.struct(s["stage_start"].alias("d"), s["stage"].alias("stage"))))["stage"]
    from pyspark.sql import Window
    w = Window.partitionBy("participant_id", "stint_num")
    c = c.withColumn("case_stage", as_of_stage).withColumn(
        "is_rearrest", F.col("case_start") > F.min("case_start").over(w))
    scopes = {
        "timeframe": live_case(ctx),
        "active": F.col("case_outcome_date").isNull() | (F.col("case_outcome_date") > dlit(t2)),
        "closed": F.coalesce(F.col("case_end") <= dlit(t2), F.lit(False)),
        "concluded": in_window("case_outcome_date", t1, t2),
        "concluded_ever": F.coalesce(F.col("case_outcome_date") <= dlit(t2), F.lit(False)),
        "started": in_window("case_start", t1, t2),
    }
    if scope not in scopes:
        raise ValueError(f"unknown scope {scope!r}")
    c = c.filter(scopes[scope])
    if rearrest == "rearrest":
        c = c.filter(F.col("is_rearrest"))
    elif rearrest == "original":
        c = c.filter(~F.col("is_rearrest"))
    outcome = F.lit(None).cast("string")
    for name, words in reversed(OUTCOME_GROUPS):
        outcome = F.when(contains("case_outcome", *words), F.lit(name)).otherwise(outcome)
    outcome = F.when(F.col("case_outcome").isNull(), F.lit("pending")).otherwise(F.coalesce(outcome, F.lit("other")))
    c = c.withColumn("outcome_group", outcome).withColumn(
        "rank", F.coalesce(charge_rank("class_prior_to_trial_plea"), F.lit(UNRANKED)))
    order = [F.col("rank").asc(), F.col("case_start").desc(), F.col("mycase_id").desc()]
    if ranking == "outcome":
        c = with_outcome_ranks(ctx, c)
        order = [F.desc_nulls_last("_outcome_rank"), F.desc_nulls_last("_sentence_rank"), *order]
    if ranking in ("severity", "outcome"):
        c = top_one(c, ["participant_id", "stint_num"], order)
    detail = F.when(F.col("sentence").isNotNull(), F.coalesce("probation_type", "sentence"))
    days = F.when(F.col("is_rearrest"), F.datediff("case_start", "stint_start"))
    return c.select("participant_id", "stint_num", "mycase_id", "case_start", "case_stage", "class_type",
                    "fel_reduction", "case_outcome", "outcome_group", "is_rearrest", "case_type", "violent", "juvenile_adult",
                    "sentence", "probation_type",
                    F.coalesce(detail, "case_outcome").alias("result"),
                    F.when(F.col("case_outcome").isNotNull(), F.concat_ws(" - ", "case_outcome", detail)).alias("outcome_result"),
                    band_of(days, STINT_BANDS, otherwise="over 366 days").alias("rearrest_band"))


STINT_LABELS = ("case_stage", "class_type", "fel_reduction", "case_outcome", "outcome_group", "case_type", "violent",
                "juvenile_adult", "sentence", "probation_type", "result", "outcome_result", "rearrest_band")


def stint_outcome_counts(ctx: Context, group_by: Sequence[str] = ("outcome_group", "result"), scope: str = "concluded_ever",
                         ranking: str = "outcome", rearrest: str = "all") -> DataFrame:
    """The cases of :func:`stint_case_outcomes` and their clients by labels of :data:`STINT_LABELS`.

    Grouped by an outcome, cases without one are left out.  With no labels the one row holds the totals.
    """
    if unknown := set(group_by) - set(STINT_LABELS):
        raise ValueError(f"unknown columns {sorted(unknown)}")
    cases = stint_case_outcomes(ctx, scope, ranking, rearrest)
    if set(group_by) & {"case_outcome", "outcome_group", "result", "outcome_result"}:
        cases = cases.filter(F.col("case_outcome").isNotNull())
    return cases.groupBy(*(label_null_only(c).alias(c) for c in group_by)).agg(
        F.count_distinct("mycase_id").alias("cases"), F.count_distinct("participant_id").alias("clients"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31.

_CASE_FLAGS = """
flags AS (
  SELECT mycase_id, participant_id, attorney,
         coalesce(case_start <= DATE '2025-12-31', false)
           AND (coalesce(case_outcome_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false)
                OR (case_outcome_date IS NULL AND (case_end IS NULL OR case_end >= DATE '2025-01-01'))) AS live,
         coalesce(case_start BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false) AS started,
         coalesce(case_outcome_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false) AS concluded
  FROM legal_cases
)"""

LEGAL_TALLY_SQL = f"""
WITH {_CASE_FLAGS}
SELECT 'live' AS measure, count(DISTINCT mycase_id) FILTER (WHERE live) AS cases,
       count(DISTINCT participant_id) FILTER (WHERE live) AS clients FROM flags
UNION ALL
SELECT 'started', count(DISTINCT mycase_id) FILTER (WHERE started),
       count(DISTINCT participant_id) FILTER (WHERE started) FROM flags
UNION ALL
SELECT 'concluded', count(DISTINCT mycase_id) FILTER (WHERE concluded),
       count(DISTINCT participant_id) FILTER (WHERE concluded) FROM flags
"""

ATTORNEY_CASELOADS_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CASE_FLAGS}
SELECT CASE WHEN attorney IS NULL OR trim(attorney) = '' THEN 'missing' ELSE lower(trim(attorney)) END AS attorney,
       count(DISTINCT mycase_id) AS cases, count(DISTINCT participant_id) AS clients
FROM flags WHERE live AND participant_id IN (SELECT participant_id FROM cohort) GROUP BY 1
"""

REARREST_COUNTS_SQL = f"""
WITH {WINDOW_COHORT_CTE},
c AS (SELECT mycase_id, participant_id, coalesce(case_start, arrest_date) AS st FROM legal_cases
      WHERE participant_id IN (SELECT participant_id FROM cohort) AND coalesce(case_start, arrest_date) IS NOT NULL),
f AS (SELECT *, st > min(st) OVER (PARTITION BY participant_id) AS re FROM c)
SELECT count(DISTINCT participant_id) AS clients,
       count(DISTINCT participant_id) FILTER (WHERE re) AS clients_rearrested,
       count(DISTINCT participant_id) FILTER (WHERE re AND st BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
         AS clients_rearrested_in_window,
       count(DISTINCT mycase_id) AS cases,
       count(DISTINCT mycase_id) FILTER (WHERE re) AS rearrest_cases,
       count(DISTINCT mycase_id) FILTER (WHERE re AND st BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
         AS rearrest_cases_in_window
FROM f
"""

RJCC_OUTCOMES_SQL = """
WITH stage_cases AS (
  SELECT DISTINCT mycase_id FROM (SELECT mycase_id, unnest(stages) AS s FROM legal_cases)
  WHERE lower(trim(s.stage)) = 'rjcc' AND (s.stage_start IS NULL OR s.stage_start <= DATE '2025-12-31')
    AND (s.stage_end IS NULL OR s.stage_end >= DATE '2025-01-01')
),
f AS (
  SELECT mycase_id, participant_id, coalesce(case_outcome_date <= DATE '2025-12-31', false) AS concluded,
         coalesce(case_outcome_date <= DATE '2025-12-31', false)
           AND coalesce(lower(case_outcome) LIKE '%dismiss%', false) AS dismissed
  FROM legal_cases WHERE mycase_id IN (SELECT mycase_id FROM stage_cases)
)
SELECT 'enrolled' AS measure, count(DISTINCT mycase_id) AS cases, count(DISTINCT participant_id) AS clients FROM f
UNION ALL
SELECT 'concluded', count(DISTINCT mycase_id) FILTER (WHERE concluded),
       count(DISTINCT participant_id) FILTER (WHERE concluded) FROM f
UNION ALL
SELECT 'dismissed', count(DISTINCT mycase_id) FILTER (WHERE dismissed),
       count(DISTINCT participant_id) FILTER (WHERE dismissed) FROM f
UNION ALL
SELECT 'other_concluded', count(DISTINCT mycase_id) FILTER (WHERE concluded AND NOT dismissed),
       count(DISTINCT participant_id) FILTER (WHERE concluded AND NOT dismissed) FROM f
"""

LEGAL_CASE_METRICS_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CASE_FLAGS},
c AS (
  SELECT l.mycase_id, l.participant_id, l.class_prior_to_trial_plea,
         coalesce(CASE lower(trim(l.class_prior_to_trial_plea))
                    WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3 WHEN 'felony 3' THEN 4
                    WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
                    WHEN 'misdemeanor c' THEN 8 END, 10) AS rk
  FROM legal_cases l JOIN flags f ON f.mycase_id = l.mycase_id
  WHERE f.live AND l.participant_id IN (SELECT participant_id FROM cohort)
),
k AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY participant_id ORDER BY rk) AS r FROM c) WHERE r = 1)
SELECT coalesce(lower(trim(class_prior_to_trial_plea)), 'missing') AS group_value,
       count(DISTINCT mycase_id) AS cases, count(DISTINCT participant_id) AS clients
FROM k GROUP BY 1
"""

HIGHEST_CHARGES_SQL = f"""
WITH {CLIENT_TEAMS_CTE},
c AS (
  SELECT participant_id, mycase_id,
         coalesce(CASE lower(trim(class_prior_to_trial_plea))
                    WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2 WHEN 'felony 2' THEN 3 WHEN 'felony 3' THEN 4
                    WHEN 'felony 4' THEN 5 WHEN 'misdemeanor a' THEN 6 WHEN 'misdemeanor b' THEN 7
                    WHEN 'misdemeanor c' THEN 8 END, 10) AS rk
  FROM legal_cases
  WHERE participant_id IN (SELECT participant_id FROM cohort)
    AND coalesce(case_start, arrest_date) <= DATE '2025-12-31'
    AND (case_outcome_date IS NULL OR case_outcome_date >= DATE '2025-01-01')
),
k AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY participant_id ORDER BY rk) AS r FROM c) WHERE r = 1),
per AS (
  SELECT k.participant_id, coalesce(t.participant_team, 'missing') AS team,
         bool_or(rk = 1) AS fx, bool_or(rk = 2) AS f1, bool_or(rk IN (3, 4, 5)) AS f24, bool_or(rk = 6) AS ma
  FROM k LEFT JOIN client_teams_full t ON t.participant_id = k.participant_id
  GROUP BY k.participant_id, t.participant_team
)
SELECT team, count(*) FILTER (WHERE fx) AS felony_x, count(*) FILTER (WHERE f1) AS felony_1,
       count(*) FILTER (WHERE f24) AS felony_2_4, count(*) FILTER (WHERE ma) AS misdemeanor_a, count(*) AS total
FROM per GROUP BY team
UNION ALL
SELECT 'TOTAL', count(*) FILTER (WHERE fx), count(*) FILTER (WHERE f1), count(*) FILTER (WHERE f24),
       count(*) FILTER (WHERE ma), count(*)
FROM per
"""

REARREST_DETAILS_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {STINTS_CTE},
ls AS (SELECT participant_id, arg_max(stint_start, stint_num) AS stint_start, max(stint_end) AS latest_end
       FROM stints GROUP BY participant_id),
c AS (SELECT participant_id, mycase_id, coalesce(case_start, arrest_date) AS st FROM legal_cases
      WHERE participant_id IN (SELECT participant_id FROM cohort) AND coalesce(case_start, arrest_date) IS NOT NULL),
k AS (
  SELECT c.*, datediff('day', ls.stint_start, c.st) AS days_from, datediff('day', c.st, DATE '2026-01-15') AS days_before
  FROM c JOIN ls ON ls.participant_id = c.participant_id
  WHERE c.st > ls.stint_start AND c.st <= DATE '2025-12-31' AND (ls.latest_end IS NULL OR c.st >= ls.latest_end)
)
SELECT participant_id, mycase_id, st AS case_start, CAST(days_from AS INTEGER) AS days_from_stint,
       CASE WHEN days_from <= 31 THEN '31 days' WHEN days_from <= 93 THEN '93 days' WHEN days_from <= 183 THEN '183 days'
            WHEN days_from <= 366 THEN '366 days' ELSE 'over 366 days' END AS stint_band,
       CAST(days_before AS INTEGER) AS days_before_today,
       CASE WHEN days_before <= 7 THEN '7 days' WHEN days_before <= 30 THEN '30 days' WHEN days_before <= 90 THEN '90 days'
            WHEN days_before <= 365 THEN '365 days' ELSE 'over 365 days' END AS recency_band
FROM k
"""

CLIENT_TOP_OUTCOMES_SQL = f"""
WITH {WINDOW_COHORT_CTE},
ranks AS (SELECT lower(trim(rank_kind)) AS kind, lower(trim(label)) AS label, max(ranking) AS ranking
          FROM outcome_ranks GROUP BY ALL),
top AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.participant_id ORDER BY o.ranking DESC NULLS LAST,
                                 s.ranking DESC NULLS LAST, c.mycase_id) AS rn
  FROM legal_cases c
  LEFT JOIN ranks o ON o.kind = 'outcome' AND o.label = lower(trim(c.case_outcome))
  LEFT JOIN ranks s ON s.kind = 'sentence' AND s.label = lower(trim(c.sentence))
  WHERE c.participant_id IN (SELECT participant_id FROM cohort) AND c.case_outcome IS NOT NULL
    AND c.case_outcome_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT CAST(NULL AS VARCHAR) AS case_type, CAST(NULL AS VARCHAR) AS juvenile_adult, lower(trim(case_outcome)) AS case_outcome,
       coalesce(lower(trim(sentence)), 'missing') AS sentence,
       coalesce(lower(trim(probation_type)), 'missing') AS probation_type, count(*) AS clients,
       count(*) FILTER (WHERE lower(trim(violent)) = 'yes') AS violent_clients,
       count(*) FILTER (WHERE lower(trim(violent)) = 'no') AS nonviolent_clients
FROM top WHERE rn = 1 GROUP BY ALL
"""

REARREST_CROSSTAB_SQL = f"""
WITH details AS ({REARREST_DETAILS_SQL}),
cells AS (
  SELECT CASE WHEN lower(trim(c.class_prior_to_trial_plea)) IN ({', '.join(f"'{k}'" for k in CHARGE_RANKS)})
              THEN lower(trim(c.class_prior_to_trial_plea)) ELSE 'missing' END AS r,
         coalesce(lower(trim(c.violent)), 'missing') AS c, d.mycase_id, d.participant_id
  FROM details d JOIN legal_cases c ON c.mycase_id = d.mycase_id WHERE d.case_start >= DATE '2025-01-01'
)
SELECT CASE WHEN grouping(r) = 1 THEN 'TOTAL' ELSE r END AS row_label,
       CASE WHEN grouping(c) = 1 THEN 'TOTAL' ELSE c END AS column_label,
       count(DISTINCT mycase_id) AS cases, count(DISTINCT participant_id) AS clients
FROM cells GROUP BY CUBE (r, c)
"""

REARREST_FREE_SHARE_SQL = f"""
WITH {STINTS_CTE},
clients AS (
  SELECT s.participant_id, s.stint_start AS since,
         (SELECT min(coalesce(c.case_start, c.arrest_date)) FROM legal_cases c WHERE c.participant_id = s.participant_id
          AND coalesce(c.case_start, c.arrest_date) > s.stint_start
          AND coalesce(c.case_start, c.arrest_date) <= DATE '2026-01-15') AS again
  FROM stints s WHERE s.stint_num = 1 AND s.stint_start <= DATE '2026-01-15'
),
grouped AS (
  SELECT 'ALL' AS g, * FROM clients
  UNION ALL
  SELECT DISTINCT lower(trim(p.program_type)), c.* FROM clients c
  JOIN programs p ON p.participant_id = c.participant_id AND p.program_start = c.since
),
days AS (SELECT g, datediff('day', since, coalesce(again, DATE '2026-01-15')) AS days, again IS NOT NULL AS event FROM grouped),
steps AS (
  SELECT g, days, (SELECT count(*) FROM days o WHERE o.g = e.g AND o.days >= e.days) AS at_risk, count(*) AS rearrested
  FROM days e WHERE event GROUP BY g, days
)
SELECT g AS group_label, CAST(days AS INTEGER) AS days, at_risk, rearrested,
       product(1 - rearrested / at_risk) OVER (PARTITION BY g ORDER BY days) AS free_share
FROM steps
"""
