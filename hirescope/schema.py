"""Table specifications for the five recruiting tables and the raw stage feed.

Each spec carries the declared Spark schema, the columns that may be NULL, the
length limits of text columns and the enum domains.  Enum values are stored as
plain strings; their domains below are listed in the order the source system
sorts them, so ``array_position`` over a domain gives the enum ordinal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Enum domains, each in declaration (sort) order.
SENIORITY = ("intern", "entry", "mid", "senior", "staff", "manager", "director", "vp", "executive")
REQUISITION_STATUS = ("draft", "open", "on_hold", "filled", "cancelled")
EMPLOYMENT_TYPE = ("full_time", "part_time", "contract", "intern")
EDUCATION = ("high_school", "associate", "bachelor", "master", "mba", "phd", "other")
SOURCE = ("job_board", "company_website", "linkedin", "employee_referral", "agency", "university", "event", "other")
APPLICATION_STATUS = ("active", "withdrawn", "rejected", "hired")
STAGE = (
    "applied", "recruiter_screen", "hiring_manager_screen", "technical_assessment", "take_home_assignment",
    "panel_interview", "executive_interview", "background_check", "offer", "hired",
)
OUTCOME = ("advanced", "rejected", "withdrew", "hired", "pending")
RATING = ("strong_no", "no", "mixed", "yes", "strong_yes")
OFFER_STATUS = ("draft", "sent", "accepted", "declined", "rescinded", "expired")
DECLINE_REASON = ("compensation", "competing_offer", "location", "role_fit", "personal", "no_response", "other")

TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    optional: frozenset[str]
    lengths: dict[str, int] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


AUDIT = (("created_at", TS), ("updated_at", TS))

JOB_REQUISITIONS = TableSpec(
    "job_requisitions",
    _struct(
        ("id", LONG), ("req_code", STR), ("title", STR), ("department", STR), ("team", STR), ("location", STR),
        ("employment_type", STR), ("seniority_level", STR), ("hiring_manager_name", STR), ("recruiter_name", STR),
        ("status", STR), ("headcount", INT), ("target_start_date", DATE), ("salary_range_min", _dec(10, 2)),
        ("salary_range_max", _dec(10, 2)), ("salary_currency", STR), ("opened_at", TS), ("closed_at", TS), *AUDIT,
    ),
    frozenset({"department", "team", "location", "hiring_manager_name", "recruiter_name", "target_start_date",
               "salary_range_min", "salary_range_max", "opened_at", "closed_at"}),
    # Source length limits, in characters.
    {"req_code": 20, "title": 150, "department": 100, "team": 100, "location": 150, "hiring_manager_name": 150,
     "recruiter_name": 150, "salary_currency": 3},
    {"employment_type": EMPLOYMENT_TYPE, "seniority_level": SENIORITY, "status": REQUISITION_STATUS},
)

CANDIDATES = TableSpec(
    "candidates",
    _struct(
        ("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("phone", STR), ("current_title", STR),
        ("current_company", STR), ("location_city", STR), ("location_state", STR), ("location_country", STR),
        ("linkedin_url", STR), ("years_of_experience", _dec(4, 1)), ("highest_education_level", STR), *AUDIT,
    ),
    frozenset({"phone", "current_title", "current_company", "location_city", "location_state", "linkedin_url",
               "years_of_experience", "highest_education_level"}),
    {"first_name": 100, "last_name": 100, "email": 254, "phone": 30, "current_title": 150, "current_company": 150,
     "location_city": 100, "location_state": 100, "location_country": 2, "linkedin_url": 255},
    {"highest_education_level": EDUCATION},
)

APPLICATIONS = TableSpec(
    "applications",
    _struct(
        ("id", LONG), ("candidate_id", LONG), ("requisition_id", LONG), ("source", STR),
        ("referral_employee_name", STR), ("status", STR), ("applied_at", TS), *AUDIT,
    ),
    frozenset({"referral_employee_name"}),
    {"referral_employee_name": 150},
    {"source": SOURCE, "status": APPLICATION_STATUS},
)

PIPELINE_STAGES = TableSpec(
    "pipeline_stages",
    _struct(
        ("id", LONG), ("application_id", LONG), ("stage_name", STR), ("stage_order", INT), ("entered_at", TS),
        ("exited_at", TS), ("outcome", STR), ("interviewer_name", STR), ("scorecard_rating", STR), ("notes", STR),
        *AUDIT,
    ),
    frozenset({"exited_at", "interviewer_name", "scorecard_rating", "notes"}),
    {"interviewer_name": 150},
    {"stage_name": STAGE, "outcome": OUTCOME, "scorecard_rating": RATING},
)

OFFERS = TableSpec(
    "offers",
    _struct(
        ("id", LONG), ("application_id", LONG), ("offer_version", INT), ("status", STR), ("base_salary", _dec(10, 2)),
        ("bonus_target_pct", _dec(5, 2)), ("signing_bonus", _dec(10, 2)), ("equity_value", _dec(12, 2)),
        ("currency", STR), ("proposed_start_date", DATE), ("offer_sent_at", TS), ("offer_expires_at", TS),
        ("offer_responded_at", TS), ("decline_reason", STR), *AUDIT,
    ),
    frozenset({"bonus_target_pct", "signing_bonus", "equity_value", "proposed_start_date", "offer_sent_at",
               "offer_expires_at", "offer_responded_at", "decline_reason"}),
    {"currency": 3},
    {"status": OFFER_STATUS, "decline_reason": DECLINE_REASON},
)

STAGE_FEED_SCHEMA = _struct(
    ("event_id", STR), ("stage_id", LONG), ("application_id", LONG), ("stage_name", STR), ("stage_order", INT),
    ("entered_at", STR), ("exited_at", STR), ("outcome", STR), ("interviewer_name", STR),
    ("scorecard_rating", STR), ("notes", STR), ("source_system", STR), ("changed_at", TS), ("received_at", TS),
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (JOB_REQUISITIONS, CANDIDATES, APPLICATIONS, PIPELINE_STAGES, OFFERS)
}
TABLE_NAMES = tuple(SPECS)


@dataclass(frozen=True)
class Tables:
    """The five recruiting tables as DataFrames."""

    reqs: DataFrame
    cands: DataFrame
    apps: DataFrame
    stages: DataFrame
    offers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "job_requisitions": self.reqs, "candidates": self.cands, "applications": self.apps,
            "pipeline_stages": self.stages, "offers": self.offers,
        }

    @property
    def spark(self) -> SparkSession:
        return self.apps.sparkSession


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = SPECS[name].schema if name in SPECS else STAGE_FEED_SCHEMA
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the five recruiting tables stored as ``<name>.parquet`` under ``folder``."""
    frames = [read_parquet_table(spark, folder, n) for n in TABLE_NAMES]
    return Tables(*frames)
