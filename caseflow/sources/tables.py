"""Source tables of the client-management export and how to read them.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers are lazy:
nothing is scanned until an action runs, so Catalyst prunes columns and pushes
date filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ADDRESS = (
    "struct<address_id:bigint,legacy_address_id:bigint,address1:string,address2:string,"
    "city:string,state:string,zip:string,community:string,region:string,primary_address:int>"
)
_CUSTODY = "struct<custody_status_id:bigint,custody_status:string,custody_status_date:date>"
_ASSM_FIELDS = (
    "edu_adult edu_juv employment family_relations peer_relations legal community_involvement "
    "mental_health substance_abuse safety housing food life_skills mobility"
).split()
_SCREENING_FIELDS = (
    "asi jsi rvv orvv vab fasi violent_felony_conviction known_potential_safety_concerns "
    "experienced_trauma benefit_from_outreach"
).split()

# Declared schema of every source table, in column order (Spark DDL).
SCHEMAS: dict[str, str] = {
    "participants": (
        "participant_id bigint, first_name string, last_name string, gender string, race string, "
        "ethnicity string, birth_date date, age int, language_primary string, case_managers string, "
        f"outreach_workers string, attorneys string, addresses array<{_ADDRESS}>, "
        f"custody_history array<{_CUSTODY}>, created_at timestamp"
    ),
    "programs": (
        "program_id bigint, participant_id bigint, program_type string, program_start date, "
        "program_end date, close_reason string"
    ),
    "services": (
        "service_id bigint, program_id bigint, participant_id bigint, service_type string, "
        "service_start date, service_end date, close_reason string"
    ),
    "fundings": "grant_id bigint, service_id bigint, grant_type string, grant_start date, grant_end date",
    "staff_assignments": (
        "assignment_id bigint, participant_id bigint, service_id bigint, service_type string, "
        "staff_type string, full_name string, team string, staff_start_date date, staff_end_date date, "
        "staff_active string, latest_service int"
    ),
    "contact_sessions": (
        "session_id bigint, participant_id bigint, service_type string, record_kind string, "
        "session_date date, contact_type string, successful_contact string, focus_contact string, "
        "total_minutes int, activity_name string, unit_number string, staff_name string, "
        "description string, entered_at timestamp"
    ),
    "linkages": (
        "linkage_id bigint, participant_id bigint, linkage_type string, internal_program string, "
        "internal_external string, linkage_org string, client_initiated string, linked_date date, "
        "start_date date, end_date date, end_status string, employ_full_part string, "
        "educ_current_school string, entered_by string, comments string"
    ),
    "assessments": (
        "assessment_id bigint, participant_id bigint, assessment_type string, assessment_date date, "
        "score int, time_of_assessment string, "
        "assm struct<" + ",".join(f"{f}:int" for f in _ASSM_FIELDS) + ",sum:int>, "
        "screening struct<" + ",".join(f"{f}:string" for f in _SCREENING_FIELDS) + ">, "
        "intake struct<have_diploma_ged:string,currently_enrolled:string,"
        "last_grade_completed:string,currently_employed:string>, entered_by string"
    ),
    "service_plans": (
        "goal_id bigint, isp_id bigint, participant_id bigint, isp_start date, latest_update date, "
        "goal_domain string, goal_start date, latest_status string, review_dates array<date>, "
        "linkage_ids array<bigint>"
    ),
    "legal_cases": (
        "mycase_id bigint, participant_id bigint, legal_id bigint, case_id string, mycase_name string, "
        "case_start date, case_end date, case_status string, attorney string, arrest_date date, "
        "case_type string, violent string, juvenile_adult string, class_prior_to_trial_plea string, "
        "class_after_trial_plea string, case_outcome string, case_outcome_date date, sentence string, "
        "probation_type string, stages array<struct<stage:string,stage_start:date,stage_end:date>>"
    ),
    "community_reports": (
        "report_id bigint, report_kind string, report_date date, notification_date date, "
        "type_incident string, how_hear string, how_notified string, did_staff_respond string, "
        "time_notification int, staff_response_time int, num_individuals int, num_living int, "
        "num_deceased int, retaliation_future string, conflict_reason string, mediation_outcome string, "
        "activity_name string, staff_present string, hours double, community string, comments string"
    ),
    "referrals": (
        "submission_id bigint, submitted_at timestamp, client_name string, first_name string, "
        "last_name string, birth_date date, referral_source string, program_requested string, "
        "q_recent_victim string, q_recent_arrest string, q_street_involved string, "
        "q_school_status string, q_safety_concern string, eligibility string, decision string, "
        "decision_date date, decision_reason string"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Small tables that staff keep by hand beside the exports.
WORKSHEETS: dict[str, str] = {
    "outcome_ranks": "rank_id bigint, rank_kind string, label string, ranking int",
    "grant_calendar": (
        "calendar_id bigint, grant_type string, aliases array<string>, grant_start date, grant_end date, "
        "neighborhoods array<string>"
    ),
    "report_template": (
        "line_id bigint, template_id bigint, grant_name string, where_used string, metric string, query string, "
        "parameters array<struct<name:string,value:string>>, report_row string, narrative_number string, comments string"
    ),
    "narrative_key": (
        "narrative_id bigint, template_id bigint, grant_name string, narrative_number int, narrative_question string, "
        "where_used string, previous_answer string"
    ),
}

# Interval columns checked when cleaning: (start, end) per table.
INTERVALS: dict[str, tuple[str, str]] = {
    "programs": ("program_start", "program_end"),
    "services": ("service_start", "service_end"),
    "fundings": ("grant_start", "grant_end"),
    "staff_assignments": ("staff_start_date", "staff_end_date"),
    "linkages": ("start_date", "end_date"),
    "legal_cases": ("case_start", "case_end"),
}

ASSM_DOMAINS = tuple(_ASSM_FIELDS)
SCREENING_QUESTIONS = tuple(_SCREENING_FIELDS)


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string((SCHEMAS | WORKSHEETS)[name])


class SourceTables:
    """Lazy readers for the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict) -> "SourceTables":
        """Tables given as DataFrames; tables not given are empty with their
        declared schema."""
        t = cls(spark, "")
        for name in (*SCHEMAS, *WORKSHEETS):
            t._frames[name] = frames[name] if name in frames else spark.createDataFrame([], schema_of(name))
        return t

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Take ``df`` as the table ``name`` from now on."""
        self._frames[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in WORKSHEETS:
            return self.get(name)
        raise AttributeError(name)


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "csv",
                required: tuple = ()) -> DataFrame:
    """Read one exported table with its declared schema.

    CSV exports (from a spreadsheet, say) are read with a header and
    multi-line fields; rows missing any ``required`` column are dropped
    (a referral tracker row with no name is no referral).
    """
    reader = spark.read.schema(schema_of(name))
    if fmt == "csv":
        df = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        df = reader.format(fmt).load(path)
    return df.dropna(subset=list(required)) if required else df
