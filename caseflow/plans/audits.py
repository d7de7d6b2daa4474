"""Data-quality audits: worklists of records that staff need to fix.

Each audit returns the offending rows with enough context to act on them.
They are anti and semi joins over the cohort and the fact tables; none
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import Context
from ..functions.columns import (blank, contains, dlit, in_window, is_, is_yes, norm, short_name)
from ..operators.picks import top_one
from .cohorts import (OUTREACH_TRACKER_CTE, WINDOW_COHORT_CTE, cohort, cohort_clients, latest_plan, outreach_tracker,
                      service_rows, staff_linkages)


def best_address(people: DataFrame, *also: str) -> DataFrame:
    """Each client's best address, primary first, then the larger address_id, and the columns ``also``.

    Evaluated inside each row's nested list, so it needs no shuffle.
    """
    best = F.expr(
        "array_max(transform(addresses, a -> named_struct("
        "'p', coalesce(a.primary_address = 1, false), 'id', a.address_id, 'a', a))).a"
    )
    return people.select("participant_id", best.alias("address"), *also)


def active_missing_intake(ctx: Context) -> DataFrame:
    """Open programs of staffed clients with no dated intake form, outside
    violence-prevention and similar programs."""
    progs = ctx.programs.filter(
        F.col("program_end").isNull() & ~contains("program_type", "deer") & ~contains("program_type", "violence"))
    staffed = ctx.staff_assignments.filter(F.col("full_name").isNotNull()).select("participant_id")
    intakes = ctx.assessments.filter(is_("assessment_type", "intake") & F.col("assessment_date").isNotNull()).select(
        "participant_id")
    people = ctx.participants.select("participant_id", short_name().alias("short_name"))
    return (progs.join(staffed, "participant_id", "left_semi").join(intakes, "participant_id", "left_anti")
            .join(people, "participant_id", "left")
            .select("participant_id", "program_id", "program_type", "short_name"))


def program_lacks_services(ctx: Context) -> DataFrame:
    """CHD and community-navigation programs live at the window start with no service."""
    progs = ctx.programs.filter(
        contains("program_type", "chd", "community navigation")
        & (F.col("program_end").isNull() | (F.col("program_end") >= dlit(ctx.t1))))
    out = progs.join(ctx.services.select("program_id"), "program_id", "left_anti").join(
        ctx.participants.select("participant_id", "case_managers"), "participant_id", "left")
    return out.select("participant_id", "program_id", "program_type", "program_start", "case_managers")


def service_lacks_grant(ctx: Context) -> DataFrame:
    """Live CHD services with no funding line, and open services whose line has ended."""
    svc = ctx.services.select("service_id", "program_id", "participant_id", "service_type", "service_end")
    chd = ctx.programs.filter(contains("program_type", "chd")).select("program_id")
    no_grant = (svc.filter(F.col("service_end").isNull() | (F.col("service_end") >= dlit(ctx.t1)))
                .join(chd, "program_id", "left_semi")
                .join(ctx.fundings.select("service_id"), "service_id", "left_anti")
                .withColumn("issue", F.lit("no grant")))
    ended_lines = ctx.fundings.filter(F.col("grant_end").isNotNull()).select("service_id")
    ended = (svc.filter(F.col("service_end").isNull()).join(ended_lines, "service_id", "left_semi")
             .withColumn("issue", F.lit("grant ended")))
    cols = ["participant_id", "service_id", "service_type", "issue"]
    return no_grant.select(*cols).unionByName(ended.select(*cols))


def service_lacks_staff(ctx: Context, active_only: bool = True) -> DataFrame:
    """Services with no staff row, or whose latest staff rows all name nobody."""
    svc = ctx.services
    if active_only:
        svc = svc.filter(F.col("service_end").isNull())
    else:
        svc = svc.filter(F.col("service_end").isNull() | (F.col("service_end") >= dlit(ctx.t1)))
    staff = ctx.staff_assignments.filter(F.col("service_id").isNotNull())
    any_row = staff.select("service_id")
    named_latest = staff.filter((F.col("latest_service") == 1) & F.col("full_name").isNotNull()).select("service_id")
    has_latest = staff.filter(F.col("latest_service") == 1).select("service_id")
    no_row = svc.join(any_row, "service_id", "left_anti")
    nobody = svc.join(has_latest, "service_id", "left_semi").join(named_latest, "service_id", "left_anti")
    out = no_row.unionByName(nobody).join(ctx.programs.select("program_id", "program_type"), "program_id", "left")
    return out.select("participant_id", "service_id", "service_type", "program_type")


def staff_lacks_service(ctx: Context) -> DataFrame:
    """Active staff whose role matches none of the client's open service types."""
    staff = ctx.staff_assignments.filter(
        F.col("staff_end_date").isNull() & is_yes("staff_active") & F.col("full_name").isNotNull())
    role_type = (F.when(contains("staff_type", "case manager"), "case management")
                 .when(contains("staff_type", "attorney"), "legal").otherwise("outreach"))
    staff = staff.select("participant_id", "full_name", "staff_type", role_type.alias("svc_type")).distinct()
    open_types = ctx.services.filter(F.col("service_end").isNull()).select(
        "participant_id", norm("service_type").alias("svc_type")).distinct()
    unmatched = staff.join(open_types, ["participant_id", "svc_type"], "left_anti")
    listing = open_types.groupBy("participant_id").agg(
        F.array_join(F.array_sort(F.collect_set("svc_type")), ", ").alias("open_services"))
    return unmatched.join(listing, "participant_id", "left").select(
        "participant_id", "full_name", "staff_type", "open_services").distinct()


def _audit_cases(ctx: Context, active_only: bool, new_cases: bool) -> DataFrame:
    t1, t2 = ctx.t1, ctx.t2
    cases = ctx.legal_cases
    if ctx.settings.excluded_case_ids:
        cases = cases.filter(~F.coalesce(norm("case_id").isin(*[c.lower() for c in ctx.settings.excluded_case_ids]),
                                         F.lit(False)))
    if new_cases:
        cases = cases.filter(in_window("case_start", t1, t2))
    else:
        cases = cases.filter(
            in_window("case_outcome_date", t1, t2)
            | (F.col("case_outcome_date").isNull() & (F.col("case_end").isNull() | (F.col("case_end") > dlit(t1)))))
    if active_only:
        legal = service_rows(ctx, "legal", open_only=True).select("participant_id")
        cases = cases.join(legal, "participant_id", "left_semi")
    return cases


def legal_case_audit(ctx: Context, active_only: bool = True, new_cases: bool = False) -> DataFrame:
    """Attorney worklist of legal data problems, one row per (client, case, item)."""
    cases = _audit_cases(ctx, active_only, new_cases)
    people = ctx.participants.select("participant_id", "attorneys", "custody_history")
    c = cases.join(people, "participant_id", "left")
    stage_names = F.transform("stages", lambda s: norm(s["stage"]))
    post_stage = F.exists(stage_names, lambda s: s.isin("sentencing", "probation"))
    last_word = F.substring_index(F.lower(F.trim("attorney")), " ", -1)
    mismatch = (F.when(F.col("attorney").isNull() | F.col("attorneys").isNull(), F.lit("missing attorney"))
                .when(F.instr(F.lower("attorneys"), last_word) == 0, F.lit("attorney mismatch")))
    items = F.array(
        F.when(norm("case_id") == "nan", F.lit("nan case id")),
        F.when(F.col("legal_id").isNull(), F.lit("missing legal id")),
        F.when(F.col("legal_id").isNotNull() & F.col("class_prior_to_trial_plea").isNull(),
               F.lit("missing pre-trial class")),
        F.when((is_("case_status", "closed") | F.coalesce(post_stage, F.lit(False)))
               & F.col("class_after_trial_plea").isNull(), F.lit("missing post-trial class")),
        F.when(F.col("case_outcome").isNotNull() & F.col("case_outcome_date").isNull(), F.lit("undated outcome")),
        mismatch,
    )
    case_items = c.select("attorney", "participant_id", "mycase_id", F.explode(items).alias("item")).filter(
        F.col("item").isNotNull())

    # client-level custody checks over the client's cases in scope
    prison = F.upper(F.trim("sentence")).isin("IDOC", "IDJJ")
    per_client = cases.groupBy("participant_id").agg(
        F.max(F.when(prison, F.col("case_outcome_date"))).alias("prison_outcome"),
        F.max(prison.cast("int")).alias("any_prison"))
    latest = F.expr("array_max(transform(custody_history, h -> named_struct('id', h.custody_status_id, 'h', h))).h")
    clients = per_client.join(people, "participant_id").select(
        "participant_id", F.col("attorneys").alias("attorney"), "prison_outcome", "any_prison",
        F.size("custody_history").alias("n_status"), latest.alias("latest"))
    in_custody = is_("latest.custody_status", "in custody")
    client_item = (
        F.when(F.col("n_status") == 0, F.lit("no custody status"))
        .when(~in_custody & F.coalesce(F.col("prison_outcome") > F.col("latest.custody_status_date"), F.lit(False)),
              F.lit("custody mismatch"))
        .when(in_custody & (F.coalesce(F.col("any_prison"), F.lit(0)) == 0), F.lit("custody mismatch"))
    )
    client_items = clients.select("attorney", "participant_id", F.lit(None).cast("bigint").alias("mycase_id"),
                                  client_item.alias("item")).filter(F.col("item").isNotNull())
    return case_items.unionByName(client_items)


def missing_address_info(ctx: Context) -> DataFrame:
    """Cohort clients whose best address lacks a zip, a community or both, or who have none."""
    addr = best_address(ctx.participants.join(cohort_clients(ctx), "participant_id", "left_semi"))
    zip_missing = blank("address.zip")
    com_missing = blank("address.community")
    issue = (F.when(F.col("address").isNull(), "no address")
             .when(zip_missing & com_missing, "missing zip and community")
             .when(zip_missing, "missing zip").when(com_missing, "missing community"))
    return addr.select("participant_id", F.col("address.address_id").alias("address_id"), issue.alias("issue")).filter(
        F.col("issue").isNotNull())


def latest_intake(ctx: Context, on_or_before=None) -> DataFrame:
    """Each client's latest dated intake form (ties: larger assessment_id)."""
    forms = ctx.assessments.filter(is_("assessment_type", "intake") & F.col("assessment_date").isNotNull())
    if on_or_before is not None:
        forms = forms.filter(F.col("assessment_date") <= dlit(on_or_before))
    return top_one(forms.select("participant_id", "assessment_id", "assessment_date", "intake"), "participant_id",
                   [F.col("assessment_date").desc(), F.col("assessment_id").desc()])


def missing_edu_employ(ctx: Context) -> DataFrame:
    """Cohort clients whose latest intake answers neither employment nor school enrolment."""
    intake = latest_intake(ctx).join(cohort_clients(ctx), "participant_id", "left_semi")
    gaps = intake.filter(blank("intake.currently_employed") & blank("intake.currently_enrolled"))
    people = ctx.participants.select("participant_id", short_name().alias("short_name"), "case_managers")
    return gaps.join(people, "participant_id", "left").select(
        "participant_id", F.col("assessment_date").alias("intake_date"), "short_name", "case_managers")


def active_session_tally(ctx: Context, service_type: str = "Case Management", successful_only: bool = True) -> DataFrame:
    """Per open service of a type: sessions since the service began and the latest date."""
    svc = service_rows(ctx, service_type, open_only=True).select("participant_id", "service_id", "service_start")
    sess = ctx.contact_sessions.filter(is_("service_type", service_type) & F.col("session_date").isNotNull())
    if successful_only:
        sess = sess.filter(is_yes("successful_contact"))
    sess = sess.select("participant_id", "session_id", "session_date")
    tally = svc.join(sess, "participant_id").filter(F.col("session_date") >= F.col("service_start")).groupBy(
        "service_id").agg(F.count_distinct("session_id").alias("sessions"), F.max("session_date").alias("latest_session"))
    return svc.join(tally, "service_id", "left").select(
        "participant_id", "service_id", "service_start", "sessions", "latest_session")


def cm_plan_status(ctx: Context) -> DataFrame:
    """Per active case-management client: plan needed, overdue for update, or up to date."""
    clients = service_rows(ctx, "case management", open_only=True).select("participant_id").distinct()
    plan = latest_plan(ctx)
    out = clients.join(plan, "participant_id", "left")
    last = F.coalesce("latest_isp_update", "isp_start")
    status = (F.when(F.col("isp_id").isNull(), "Needs Initial")
              .when(F.add_months(last, 3) < dlit(ctx.as_of), "Needs Update").otherwise("Up to Date"))
    return out.select("participant_id", status.alias("isp_status"), last.alias("last_update"))


def cm_missing_clinical_assessment(ctx: Context) -> DataFrame:
    """Managed clients lacking a BP or PCL assessment, or whose only one is old."""
    clients = service_rows(ctx, "case management").select("participant_id").distinct()
    forms = ctx.assessments.filter(F.col("assessment_date").isNotNull()).select(
        "participant_id", F.upper(F.trim("assessment_type")).alias("assessment_type"), "assessment_date").filter(
        F.col("assessment_type").isin("BP", "PCL"))
    per = forms.groupBy("participant_id", "assessment_type").agg(
        F.count_distinct("assessment_date").alias("n"), F.max("assessment_date").alias("latest_date"))
    grid = clients.select("participant_id", F.explode(F.array(F.lit("BP"), F.lit("PCL"))).alias("assessment_type")).join(
        per, ["participant_id", "assessment_type"], "left")
    cutoff = F.add_months(dlit(ctx.t1), -6)
    issue = (F.when(F.col("n").isNull(), "missing")
             .when((F.col("n") == 1) & (F.col("latest_date") < cutoff), "needs update"))
    return grid.select("participant_id", "assessment_type", issue.alias("issue"), "latest_date").filter(
        F.col("issue").isNotNull())


def cm_linkage_totals(ctx: Context) -> DataFrame:
    """Per active case-management client: staff linkages since the service began."""
    svc = service_rows(ctx, "case management", open_only=True).groupBy("participant_id").agg(
        F.min("service_start").alias("service_start"))
    links = svc.join(staff_linkages(ctx).select("participant_id", "linkage_id", "linked_date"), "participant_id").filter(
        F.col("linked_date") >= F.col("service_start")).groupBy("participant_id").agg(
        F.count_distinct("linkage_id").alias("linkages"), F.max("linked_date").alias("latest_linkage"))
    return svc.join(links, "participant_id", "left").select(
        "participant_id", "service_start", F.coalesce("linkages", F.lit(0)).cast("bigint").alias("linkages"),
        "latest_linkage")


def cm_linkages_in_window(ctx: Context) -> DataFrame:
    """Linkages made in the window for case-management clients, labelled."""
    clients = service_rows(ctx, "case management").select("participant_id").distinct()
    links = ctx.linkages.filter(in_window("linked_date", ctx.t1, ctx.t2)).dropDuplicates(["linkage_id"]).join(
        clients, "participant_id", "left_semi")
    lab = F.when(is_("internal_external", "internal"), F.col("internal_program")).otherwise(
        F.concat(F.trim("linkage_type"), F.lit(" - "), F.col("linkage_org")))
    return links.select("participant_id", "linkage_id", "linked_date", lab.alias("label"), "entered_by")


def outreach_missing_eligibility(ctx: Context) -> DataFrame:
    """Outreach-staffed or civic-engagement clients with no screening since
    their first program began."""
    rows = cohort(ctx)
    civic = rows.filter(is_("service_type", "civic engagement")).select("participant_id")
    outreach_svc = rows.filter(is_("service_type", "outreach")).select("participant_id", "service_id")
    outreach_staff = ctx.staff_assignments.filter(contains("staff_type", "outreach")).select("service_id")
    staffed = outreach_svc.join(outreach_staff, "service_id", "left_semi").select("participant_id")
    clients = civic.unionByName(staffed).distinct()
    first = ctx.programs.groupBy("participant_id").agg(F.min("program_start").alias("first_program_start"))
    base = clients.join(first, "participant_id", "left")
    screens = ctx.assessments.filter(is_("assessment_type", "eligibility screening")).select(
        "participant_id", "assessment_date")
    done = base.join(screens, "participant_id").filter(
        F.col("assessment_date") >= F.col("first_program_start")).select("participant_id")
    return base.join(done, "participant_id", "left_anti").select("participant_id", "first_program_start")


def outreach_missing_assessments(ctx: Context) -> DataFrame:
    """Per active outreach client: missing screening, safety assessment or
    intervention, or an intake-time intervention needing an update."""
    t = outreach_tracker(ctx).dropDuplicates(["participant_id"])
    stale = (norm("latest_intervention_timing") == "intake") & (
        F.datediff(dlit(ctx.as_of), F.col("latest_intervention")) > 100)
    items = F.array(
        F.when(F.col("screenings") == 0, F.lit("eligibility screening")),
        F.when(F.col("safety_assessments") == 0, F.lit("safety assessment")),
        F.when(F.col("interventions") == 0, F.lit("safety intervention"))
        .when(F.coalesce(stale, F.lit(False)), F.lit("safety intervention update")),
    )
    present = F.filter(items, lambda x: x.isNotNull())
    return t.select("participant_id", present.alias("_items")).filter(F.size("_items") > 0).select(
        "participant_id", F.size("_items").alias("missing_count"),
        F.array_join("_items", ", ").alias("missing_items"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the default window 2025-01-01 .. 2025-12-31, as_of 2026-01-15.

_CM_CLIENTS = """
cm_open AS (SELECT DISTINCT participant_id, service_id, service_start FROM cohort
            WHERE lower(trim(service_type)) = 'case management' AND service_end IS NULL)"""

_LATEST_PLAN = """
latest_plan AS (
  SELECT participant_id, isp_id, isp_start, latest_update FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id
                                 ORDER BY isp_start DESC NULLS LAST, isp_id DESC, latest_update DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT participant_id, isp_id, isp_start, latest_update FROM service_plans)
  ) WHERE rn = 1
)"""

ACTIVE_MISSING_INTAKE_SQL = """
SELECT p.participant_id, p.program_id, p.program_type,
       trim(pe.first_name) || ' ' || left(trim(pe.last_name), 1) || '.' AS short_name
FROM programs p LEFT JOIN participants pe ON pe.participant_id = p.participant_id
WHERE p.program_end IS NULL
  AND NOT coalesce(lower(p.program_type) LIKE '%deer%', false)
  AND NOT coalesce(lower(p.program_type) LIKE '%violence%', false)
  AND EXISTS (SELECT 1 FROM staff_assignments a WHERE a.participant_id = p.participant_id AND a.full_name IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM assessments x WHERE x.participant_id = p.participant_id
                  AND lower(trim(x.assessment_type)) = 'intake' AND x.assessment_date IS NOT NULL)
"""

PROGRAM_LACKS_SERVICES_SQL = """
SELECT p.participant_id, p.program_id, p.program_type, p.program_start, pe.case_managers
FROM programs p LEFT JOIN participants pe ON pe.participant_id = p.participant_id
WHERE (lower(p.program_type) LIKE '%chd%' OR lower(p.program_type) LIKE '%community navigation%')
  AND (p.program_end IS NULL OR p.program_end >= DATE '2025-01-01')
  AND NOT EXISTS (SELECT 1 FROM services s WHERE s.program_id = p.program_id)
"""

SERVICE_LACKS_GRANT_SQL = """
SELECT s.participant_id, s.service_id, s.service_type, 'no grant' AS issue
FROM services s JOIN programs p ON p.program_id = s.program_id
WHERE lower(p.program_type) LIKE '%chd%' AND (s.service_end IS NULL OR s.service_end >= DATE '2025-01-01')
  AND NOT EXISTS (SELECT 1 FROM fundings f WHERE f.service_id = s.service_id)
UNION ALL
SELECT s.participant_id, s.service_id, s.service_type, 'grant ended'
FROM services s
WHERE s.service_end IS NULL
  AND EXISTS (SELECT 1 FROM fundings f WHERE f.service_id = s.service_id AND f.grant_end IS NOT NULL)
"""

SERVICE_LACKS_STAFF_SQL = """
SELECT s.participant_id, s.service_id, s.service_type, p.program_type
FROM services s LEFT JOIN programs p ON p.program_id = s.program_id
WHERE s.service_end IS NULL
  AND (NOT EXISTS (SELECT 1 FROM staff_assignments a WHERE a.service_id = s.service_id)
       OR (EXISTS (SELECT 1 FROM staff_assignments a WHERE a.service_id = s.service_id AND a.latest_service = 1)
           AND NOT EXISTS (SELECT 1 FROM staff_assignments a WHERE a.service_id = s.service_id
                           AND a.latest_service = 1 AND a.full_name IS NOT NULL)))
"""

STAFF_LACKS_SERVICE_SQL = """
WITH staff AS (
  SELECT DISTINCT participant_id, full_name, staff_type,
         CASE WHEN lower(staff_type) LIKE '%case manager%' THEN 'case management'
              WHEN lower(staff_type) LIKE '%attorney%' THEN 'legal' ELSE 'outreach' END AS t
  FROM staff_assignments
  WHERE staff_end_date IS NULL AND lower(trim(staff_active)) = 'yes' AND full_name IS NOT NULL
),
open_types AS (SELECT DISTINCT participant_id, lower(trim(service_type)) AS t FROM services WHERE service_end IS NULL),
listing AS (SELECT participant_id, string_agg(t, ', ' ORDER BY t) AS open_services FROM open_types GROUP BY 1)
SELECT DISTINCT s.participant_id, s.full_name, s.staff_type, l.open_services
FROM staff s LEFT JOIN listing l ON l.participant_id = s.participant_id
WHERE NOT EXISTS (SELECT 1 FROM open_types o WHERE o.participant_id = s.participant_id AND o.t = s.t)
"""

MISSING_ADDRESS_INFO_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT participant_id FROM participants WHERE participant_id IN (SELECT participant_id FROM cohort)),
addr AS (SELECT participant_id, unnest(addresses) AS a FROM participants
         WHERE participant_id IN (SELECT participant_id FROM clients)),
ranked AS (
  SELECT participant_id, a, row_number() OVER (
    PARTITION BY participant_id
    ORDER BY coalesce(a.primary_address = 1, false) DESC, a.address_id DESC NULLS LAST,
             a.legacy_address_id DESC NULLS LAST) AS rn
  FROM addr
),
best AS (SELECT participant_id, a FROM ranked WHERE rn = 1),
flagged AS (
  SELECT c.participant_id, b.a.address_id AS address_id,
         CASE WHEN b.participant_id IS NULL THEN 'no address'
              WHEN (b.a.zip IS NULL OR trim(b.a.zip) = '') AND (b.a.community IS NULL OR trim(b.a.community) = '')
                THEN 'missing zip and community'
              WHEN b.a.zip IS NULL OR trim(b.a.zip) = '' THEN 'missing zip'
              WHEN b.a.community IS NULL OR trim(b.a.community) = '' THEN 'missing community' END AS issue
  FROM clients c LEFT JOIN best b ON b.participant_id = c.participant_id
)
SELECT * FROM flagged WHERE issue IS NOT NULL
"""

ACTIVE_SESSION_TALLY_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CM_CLIENTS},
tally AS (
  SELECT c.service_id, count(DISTINCT s.session_id) AS n, max(s.session_date) AS latest
  FROM cm_open c JOIN contact_sessions s ON s.participant_id = c.participant_id
  WHERE lower(trim(s.service_type)) = 'case management' AND lower(trim(s.successful_contact)) = 'yes'
    AND s.session_date >= c.service_start
  GROUP BY c.service_id
)
SELECT c.participant_id, c.service_id, c.service_start, t.n AS sessions, t.latest AS latest_session
FROM cm_open c LEFT JOIN tally t ON t.service_id = c.service_id
"""

CM_PLAN_STATUS_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CM_CLIENTS}, {_LATEST_PLAN},
clients AS (SELECT DISTINCT participant_id FROM cm_open)
SELECT c.participant_id,
       CASE WHEN p.isp_id IS NULL THEN 'Needs Initial'
            WHEN CAST(coalesce(p.latest_update, p.isp_start) + INTERVAL 3 MONTH AS DATE) < DATE '2026-01-15'
              THEN 'Needs Update'
            ELSE 'Up to Date' END AS isp_status,
       coalesce(p.latest_update, p.isp_start) AS last_update
FROM clients c LEFT JOIN latest_plan p ON p.participant_id = c.participant_id
"""

CM_LINKAGE_TOTALS_SQL = f"""
WITH {WINDOW_COHORT_CTE}, {_CM_CLIENTS},
svc AS (SELECT participant_id, min(service_start) AS service_start FROM cm_open GROUP BY participant_id),
links AS (
  SELECT s.participant_id, count(DISTINCT l.linkage_id) AS n, max(l.linked_date) AS latest
  FROM svc s JOIN linkages l ON l.participant_id = s.participant_id
  WHERE lower(trim(l.client_initiated)) = 'agency staff' AND l.linked_date >= s.service_start
  GROUP BY s.participant_id
)
SELECT s.participant_id, s.service_start, coalesce(l.n, 0) AS linkages, l.latest AS latest_linkage
FROM svc s LEFT JOIN links l ON l.participant_id = s.participant_id
"""

CM_LINKAGES_IN_WINDOW_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'case management'),
l AS (SELECT DISTINCT * FROM linkages
      WHERE linked_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
        AND participant_id IN (SELECT participant_id FROM clients))
SELECT participant_id, linkage_id, linked_date,
       CASE WHEN lower(trim(internal_external)) = 'internal' THEN internal_program
            ELSE trim(linkage_type) || ' - ' || linkage_org END AS label,
       entered_by
FROM l
"""

OUTREACH_MISSING_ASSESSMENTS_SQL = f"""
WITH {OUTREACH_TRACKER_CTE},
per AS (SELECT DISTINCT participant_id, screenings, safety_assessments, interventions, latest_intervention,
                        latest_intervention_timing FROM outreach_tracker),
items AS (
  SELECT participant_id,
         list_filter([CASE WHEN screenings = 0 THEN 'eligibility screening' END,
                      CASE WHEN safety_assessments = 0 THEN 'safety assessment' END,
                      CASE WHEN interventions = 0 THEN 'safety intervention'
                           WHEN latest_intervention_timing = 'intake'
                            AND datediff('day', latest_intervention, DATE '2026-01-15') > 100
                             THEN 'safety intervention update' END], lambda x: x IS NOT NULL) AS l
  FROM per
)
SELECT participant_id, CAST(len(l) AS INTEGER) AS missing_count, array_to_string(l, ', ') AS missing_items
FROM items WHERE len(l) > 0
"""

CM_MISSING_CLINICAL_ASSESSMENT_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (SELECT DISTINCT participant_id FROM cohort WHERE lower(trim(service_type)) = 'case management'),
grid AS (SELECT c.participant_id, t.assessment_type FROM clients c, (VALUES ('BP'), ('PCL')) t(assessment_type)),
per AS (
  SELECT participant_id, upper(trim(assessment_type)) AS assessment_type, count(DISTINCT assessment_date) AS n,
         max(assessment_date) AS latest_date
  FROM assessments WHERE assessment_date IS NOT NULL AND upper(trim(assessment_type)) IN ('BP', 'PCL')
  GROUP BY 1, 2
),
flagged AS (
  SELECT g.participant_id, g.assessment_type,
         CASE WHEN p.n IS NULL THEN 'missing' WHEN p.n = 1 AND p.latest_date < DATE '2024-07-01' THEN 'needs update' END
           AS issue,
         p.latest_date
  FROM grid g LEFT JOIN per p ON p.participant_id = g.participant_id AND p.assessment_type = g.assessment_type
)
SELECT * FROM flagged WHERE issue IS NOT NULL
"""

OUTREACH_MISSING_ELIGIBILITY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
clients AS (
  SELECT participant_id FROM cohort WHERE lower(trim(service_type)) = 'civic engagement'
  UNION
  SELECT c.participant_id FROM cohort c
  WHERE lower(trim(c.service_type)) = 'outreach'
    AND EXISTS (SELECT 1 FROM staff_assignments a WHERE a.service_id = c.service_id
                AND lower(a.staff_type) LIKE '%outreach%')
),
first AS (SELECT participant_id, min(program_start) AS first_program_start FROM programs GROUP BY participant_id),
base AS (SELECT c.participant_id, f.first_program_start FROM clients c
         LEFT JOIN first f ON f.participant_id = c.participant_id)
SELECT b.participant_id, b.first_program_start FROM base b
WHERE NOT EXISTS (SELECT 1 FROM assessments x WHERE x.participant_id = b.participant_id
                  AND lower(trim(x.assessment_type)) = 'eligibility screening'
                  AND x.assessment_date >= b.first_program_start)
"""

MISSING_EDU_EMPLOY_SQL = f"""
WITH {WINDOW_COHORT_CTE},
intakes AS (
  SELECT * FROM (
    SELECT participant_id, assessment_date, intake,
           row_number() OVER (PARTITION BY participant_id ORDER BY assessment_date DESC, assessment_id DESC) AS rn
    FROM assessments
    WHERE lower(trim(assessment_type)) = 'intake' AND assessment_date IS NOT NULL
      AND participant_id IN (SELECT participant_id FROM cohort)
  ) WHERE rn = 1
)
SELECT i.participant_id, i.assessment_date AS intake_date,
       trim(pe.first_name) || ' ' || left(trim(pe.last_name), 1) || '.' AS short_name, pe.case_managers
FROM intakes i LEFT JOIN participants pe ON pe.participant_id = i.participant_id
WHERE (i.intake.currently_employed IS NULL OR trim(i.intake.currently_employed) = '')
  AND (i.intake.currently_enrolled IS NULL OR trim(i.intake.currently_enrolled) = '')
"""

LEGAL_CASE_AUDIT_SQL = f"""
WITH {WINDOW_COHORT_CTE},
legal_clients AS (SELECT DISTINCT participant_id FROM cohort
                  WHERE lower(trim(service_type)) = 'legal' AND service_end IS NULL),
cases AS (
  SELECT * FROM legal_cases
  WHERE (coalesce(case_outcome_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31', false)
         OR (case_outcome_date IS NULL AND (case_end IS NULL OR case_end > DATE '2025-01-01')))
    AND participant_id IN (SELECT participant_id FROM legal_clients)
),
c AS (
  SELECT x.*, pe.attorneys,
         len(list_filter(x.stages, lambda s: lower(trim(s.stage)) IN ('sentencing', 'probation'))) > 0 AS post_stage,
         list_last(string_split(lower(trim(x.attorney)), ' ')) AS last_word
  FROM cases x LEFT JOIN participants pe ON pe.participant_id = x.participant_id
),
case_items AS (
  SELECT attorney, participant_id, mycase_id, 'nan case id' AS item FROM c WHERE lower(trim(case_id)) = 'nan'
  UNION ALL SELECT attorney, participant_id, mycase_id, 'missing legal id' FROM c WHERE legal_id IS NULL
  UNION ALL SELECT attorney, participant_id, mycase_id, 'missing pre-trial class' FROM c
    WHERE legal_id IS NOT NULL AND class_prior_to_trial_plea IS NULL
  UNION ALL SELECT attorney, participant_id, mycase_id, 'missing post-trial class' FROM c
    WHERE (coalesce(lower(trim(case_status)) = 'closed', false) OR coalesce(post_stage, false))
      AND class_after_trial_plea IS NULL
  UNION ALL SELECT attorney, participant_id, mycase_id, 'undated outcome' FROM c
    WHERE case_outcome IS NOT NULL AND case_outcome_date IS NULL
  UNION ALL SELECT attorney, participant_id, mycase_id,
                   CASE WHEN attorney IS NULL OR attorneys IS NULL THEN 'missing attorney' ELSE 'attorney mismatch' END
    FROM c WHERE attorney IS NULL OR attorneys IS NULL OR instr(lower(attorneys), last_word) = 0
),
per_client AS (
  SELECT participant_id,
         max(case_outcome_date) FILTER (WHERE upper(trim(sentence)) IN ('IDOC', 'IDJJ')) AS prison_outcome,
         bool_or(coalesce(upper(trim(sentence)) IN ('IDOC', 'IDJJ'), false)) AS any_prison
  FROM cases GROUP BY participant_id
),
latest AS (
  SELECT participant_id, st, d FROM (
    SELECT participant_id, h.custody_status AS st, h.custody_status_date AS d,
           row_number() OVER (PARTITION BY participant_id ORDER BY h.custody_status_id DESC NULLS LAST) AS rn
    FROM (SELECT participant_id, unnest(custody_history) AS h FROM participants)
  ) WHERE rn = 1
),
client_items AS (
  SELECT pe.attorneys AS attorney, p.participant_id, CAST(NULL AS BIGINT) AS mycase_id,
         CASE WHEN len(pe.custody_history) = 0 THEN 'no custody status'
              WHEN NOT coalesce(lower(trim(l.st)) = 'in custody', false) AND coalesce(p.prison_outcome > l.d, false)
                THEN 'custody mismatch'
              WHEN coalesce(lower(trim(l.st)) = 'in custody', false) AND NOT p.any_prison THEN 'custody mismatch' END
           AS item
  FROM per_client p JOIN participants pe ON pe.participant_id = p.participant_id
  LEFT JOIN latest l ON l.participant_id = p.participant_id
)
SELECT * FROM case_items UNION ALL SELECT * FROM client_items WHERE item IS NOT NULL
"""
