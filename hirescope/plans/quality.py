"""Data-quality rules and their scorecard.

Each rule returns its violating rows as a lazy DataFrame, so offending rows
stay queryable.  A rule has a category, a severity label and an optional
tolerance; its verdict is 'pass' with no violations, 'tolerated' when the
count is below the tolerance, and 'fail' otherwise.  Severity never changes
the verdict.

Rules that test one row of one table at a time carry that test as a column
predicate.  The scorecard evaluates all of a table's row predicates in a
single ``count_if`` aggregate, so each table is scanned once for them; rules
that need the same join (applications with per-application stage and offer
flags, offers with their application and requisition, stage rows with their
application, applications with their requisition) are counted in one pass over
that join.  The rest are counted from their own outputs, all in one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import normalized_email, zoneless
from hirescope.operators.core import duplicate_groups, matched, sequence_violations, unmatched, version_pairs
from hirescope.schema import Tables

# Moment standing for "now" when no other is given (end of the snapshot window).
DEFAULT_AS_OF = dt.datetime(2025, 11, 1, 0, 0, 0)

# Minimum plausible base salary per requisition seniority, in dollars.
SENIORITY_SALARY_FLOOR = {
    "intern": 20_000, "entry": 40_000, "mid": 60_000, "senior": 100_000, "staff": 130_000,
    "manager": 110_000, "director": 150_000, "vp": 180_000, "executive": 200_000,
}


@dataclass(frozen=True)
class Rule:
    name: str
    category: str
    severity: str
    tolerance: int | None
    check: Callable[[Tables, dt.datetime], DataFrame]
    # For single-row rules: (table name, predicate, output columns).
    row_test: tuple[str, Callable[[dt.datetime], Column], tuple[str, ...]] | None = None

    def violations(self, t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        return self.check(t, as_of)


def verdict(violations: Column, tolerance: Column) -> Column:
    return (
        F.when(violations == 0, F.lit("pass"))
        .when(tolerance.isNotNull() & (violations < tolerance), F.lit("tolerated"))
        .otherwise(F.lit("fail"))
    )


RULES: list[Rule] = []


def _table(t: Tables, name: str) -> DataFrame:
    return t.by_name()[name]


def _register(name: str, category: str, severity: str = "critical", tolerance: int | None = None):
    def deco(fn: Callable[[Tables, dt.datetime], DataFrame]) -> Callable[[Tables, dt.datetime], DataFrame]:
        RULES.append(Rule(name, category, severity, tolerance, fn))
        return fn
    return deco


def _row_rule(name: str, category: str, table: str, predicate: Callable[[dt.datetime], Column],
              columns: tuple[str, ...], severity: str = "critical", tolerance: int | None = None) -> None:
    def check(t: Tables, as_of: dt.datetime) -> DataFrame:
        return _table(t, table).where(predicate(as_of)).select(*columns)
    check.__name__ = name
    check.__doc__ = f"Rows of {table} breaking the rule {name}."
    RULES.append(Rule(name, category, severity, tolerance, check, (table, predicate, columns)))


def _c(name: str) -> Column:
    return F.col(name)


# Referential integrity -------------------------------------------------------

@_register("dq_no_orphan_applications_to_candidates", "referential")
def no_orphan_applications_to_candidates(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications whose candidate does not exist."""
    return unmatched(t.apps.select("id", "candidate_id"), t.cands.select(_c("id").alias("candidate_id")),
                     "candidate_id").select("id", "candidate_id")


@_register("dq_no_orphan_applications_to_requisitions", "referential")
def no_orphan_applications_to_requisitions(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications whose requisition does not exist."""
    return unmatched(t.apps.select("id", "requisition_id"), t.reqs.select(_c("id").alias("requisition_id")),
                     "requisition_id").select("id", "requisition_id")


@_register("dq_no_orphan_stages", "referential")
def no_orphan_stages(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Stage rows whose application does not exist."""
    return unmatched(t.stages.select("id", "application_id"), t.apps.select(_c("id").alias("application_id")),
                     "application_id").select("id", "application_id")


@_register("dq_no_orphan_offers_to_applications", "referential")
def no_orphan_offers_to_applications(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Offers whose application does not exist."""
    return unmatched(t.offers.select("id", "application_id"), t.apps.select(_c("id").alias("application_id")),
                     "application_id").select("id", "application_id")


@_register("dq_offers_have_offer_stage", "referential", "info", 20)
def offers_have_offer_stage(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Offers whose application never had an offer stage (including offers without an application)."""
    offer_stages = t.stages.where(_c("stage_name") == "offer").select("application_id")
    return unmatched(t.offers.select("id", "application_id"), offer_stages, "application_id").select(
        "id", "application_id")


_row_rule("dq_referral_applications_have_referrer_name", "referential", "applications",
          lambda a: (_c("source") == "employee_referral") & _c("referral_employee_name").isNull(), ("id",))
_row_rule("dq_non_referral_applications_have_no_referrer_name", "referential", "applications",
          lambda a: (_c("source") != "employee_referral") & _c("referral_employee_name").isNotNull(),
          ("id", "source", "referral_employee_name"))


# Temporal consistency --------------------------------------------------------

@_register("dq_application_after_requisition_opened", "temporal")
def application_after_requisition_opened(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications dated before their requisition opened."""
    reqs = t.reqs.select(_c("id").alias("requisition_id"), "opened_at")
    return t.apps.select("id", "requisition_id", "applied_at").join(reqs, "requisition_id").where(
        _c("applied_at") < _c("opened_at")
    ).select("id", "requisition_id", "applied_at", "opened_at")


@_register("dq_stage_after_application", "temporal", "info", 1000)
def stage_after_application(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Stage visits that begin before their application was made."""
    apps = t.apps.select(_c("id").alias("application_id"), "applied_at")
    return t.stages.select("id", "application_id", "entered_at").join(apps, "application_id").where(
        _c("entered_at") < _c("applied_at")
    ).select("id", "application_id", "entered_at", "applied_at")


@_register("dq_stage_chronological_within_application", "temporal", "info", 1000)
def stage_chronological_within_application(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications whose stored stage positions disagree with entry order (ties broken by row id)."""
    return sequence_violations(t.stages, "application_id", "stage_order", ["entered_at", "id"])


_row_rule("dq_stage_exited_after_entered", "temporal", "pipeline_stages",
          lambda a: _c("exited_at") < _c("entered_at"), ("id", "entered_at", "exited_at"))
_row_rule("dq_offer_responded_after_sent", "temporal", "offers",
          lambda a: _c("offer_responded_at") < _c("offer_sent_at"), ("id", "offer_sent_at", "offer_responded_at"))


@_register("dq_offer_after_offer_stage", "temporal", "warning")
def offer_after_offer_stage(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Offers sent before their application entered its offer stage, one row per (offer, stage row)."""
    stages = t.stages.where(_c("stage_name") == "offer").select(_c("id").alias("stage_id"), "application_id",
                                                                  "entered_at")
    offers = t.offers.select(_c("id").alias("offer_id"), "application_id", "offer_sent_at")
    return offers.join(stages, "application_id").where(_c("offer_sent_at") < _c("entered_at")).select(
        "offer_id", "stage_id", "offer_sent_at", "entered_at"
    )


@_register("dq_v2_offer_sent_after_v1_responded", "temporal")
def v2_offer_sent_after_v1_responded(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Counter-offers sent at or before the first offer was answered."""
    pairs = version_pairs(t.offers, "application_id", "offer_version", cols=["id", "offer_responded_at", "offer_sent_at"])
    return pairs.where(_c("v2_offer_sent_at") <= _c("v1_offer_responded_at")).select(
        _c("v1_id"), _c("v2_id"), _c("v1_offer_responded_at").alias("v1_responded_at"),
        _c("v2_offer_sent_at").alias("v2_sent_at"),
    )


_row_rule("dq_no_future_dates", "temporal", "applications",
          lambda a: _c("applied_at") > zoneless(a), ("id", "applied_at"))


# Completeness ----------------------------------------------------------------

_row_rule("dq_open_requisitions_have_department", "completeness", "job_requisitions",
          lambda a: (_c("status") == "open") & _c("department").isNull(), ("id", "req_code"), "info", 20)
_row_rule("dq_open_requisitions_have_hiring_manager", "completeness", "job_requisitions",
          lambda a: (_c("status") == "open") & _c("hiring_manager_name").isNull(), ("id", "req_code"), "info", 30)
_row_rule("dq_filled_requisitions_have_closed_at", "completeness", "job_requisitions",
          lambda a: (_c("status") == "filled") & _c("closed_at").isNull(), ("id", "req_code"))
_row_rule("dq_cancelled_requisitions_have_closed_at", "completeness", "job_requisitions",
          lambda a: (_c("status") == "cancelled") & _c("closed_at").isNull(), ("id", "req_code"))
_row_rule("dq_open_requisitions_have_no_closed_at", "completeness", "job_requisitions",
          lambda a: _c("status").isin("open", "on_hold", "draft") & _c("closed_at").isNotNull(),
          ("id", "status", "closed_at"))


@_register("dq_hired_applications_have_offer", "completeness")
def hired_applications_have_offer(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Hired applications without an accepted offer of any version."""
    accepted = t.offers.where(_c("status") == "accepted").select(_c("application_id").alias("id"))
    return unmatched(t.apps.where(_c("status") == "hired").select("id"), accepted, "id")


_row_rule("dq_accepted_offers_have_response_date", "completeness", "offers",
          lambda a: (_c("status") == "accepted") & _c("offer_responded_at").isNull(),
          ("id", "application_id", "offer_version"))
_row_rule("dq_declined_offers_have_decline_reason", "completeness", "offers",
          lambda a: (_c("status") == "declined") & _c("decline_reason").isNull(),
          ("id", "application_id", "offer_version"), "warning")
_row_rule("dq_candidate_email_format", "completeness", "candidates",
          lambda a: ~_c("email").like("%@%.%"), ("id", "email"))


# Uniqueness ------------------------------------------------------------------

@_register("dq_no_duplicate_candidate_emails_exact", "uniqueness")
def no_duplicate_candidate_emails_exact(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Emails repeated under the source's text comparison (case, accents, trailing spaces ignored)."""
    return duplicate_groups(t.cands, {"email": "email"}, "candidates")


@_register("dq_no_duplicate_candidate_emails_normalized", "uniqueness", "info", 1500)
def no_duplicate_candidate_emails_normalized(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Emails repeated after normalisation (dots removed from the local part, lower-cased)."""
    return duplicate_groups(t.cands, {"normalized_email": normalized_email("email")}, "candidates", collated=False)


@_register("dq_no_duplicate_candidates_by_name_phone", "uniqueness", "info", 1500)
def no_duplicate_candidates_by_name_phone(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Candidates sharing first name, last name and phone."""
    return duplicate_groups(t.cands.where(_c("phone").isNotNull()),
                            {"first_name": "first_name", "last_name": "last_name", "phone": "phone"}, "candidates")


@_register("dq_no_duplicate_req_codes", "uniqueness")
def no_duplicate_req_codes(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Requisition codes used more than once."""
    return duplicate_groups(t.reqs, {"req_code": "req_code"}, "requisitions")


@_register("dq_no_duplicate_applications", "uniqueness")
def no_duplicate_applications(t: Tables, as_of: dt.datetime) -> DataFrame:
    """A candidate applying to the same requisition more than once."""
    return duplicate_groups(t.apps, {"candidate_id": "candidate_id", "requisition_id": "requisition_id"},
                            "applications", collated=False)


@_register("dq_offer_versions_sequential_per_application", "uniqueness", "warning")
def offer_versions_sequential_per_application(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications whose offer versions are not exactly 1, 2, ..., n."""
    return sequence_violations(t.offers, "application_id", "offer_version", ["offer_version"])


@_register("dq_stage_order_unique_per_application", "uniqueness")
def stage_order_unique_per_application(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Two stage rows of one application holding the same position."""
    return duplicate_groups(t.stages, {"application_id": "application_id", "stage_order": "stage_order"}, "stages",
                            collated=False)


# Business logic --------------------------------------------------------------

@_register("dq_v2_accepted_matches_application_status", "business", "info", 200)
def v2_accepted_matches_application_status(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Accepted counter-offers on applications marked rejected or withdrawn."""
    v2 = t.offers.where((_c("offer_version") == 2) & (_c("status") == "accepted")).select(
        _c("id").alias("offer_id"), "application_id")
    apps = t.apps.select(_c("id").alias("application_id"), _c("status").alias("application_status"))
    return v2.join(apps, "application_id").where(_c("application_status").isin("rejected", "withdrawn")).select(
        "offer_id", "application_id", "application_status")


def _apps_without_stage(t: Tables, status: str, stage_filter: Column) -> DataFrame:
    stages = t.stages.where(stage_filter).select(_c("application_id").alias("id"))
    return unmatched(t.apps.where(_c("status") == status).select("id"), stages, "id")


@_register("dq_hired_application_has_hired_stage", "business")
def hired_application_has_hired_stage(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Hired applications without a stage named hired."""
    return _apps_without_stage(t, "hired", _c("stage_name") == "hired")


@_register("dq_rejected_application_has_rejected_outcome", "business", "warning")
def rejected_application_has_rejected_outcome(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Rejected applications with no stage outcome of rejected."""
    return _apps_without_stage(t, "rejected", _c("outcome") == "rejected")


@_register("dq_withdrawn_application_has_withdrew_outcome", "business", "warning")
def withdrawn_application_has_withdrew_outcome(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Withdrawn applications with no stage outcome of withdrew."""
    return _apps_without_stage(t, "withdrawn", _c("outcome") == "withdrew")


@_register("dq_active_applications_have_no_terminal_outcome", "business")
def active_applications_have_no_terminal_outcome(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Active applications that already have a terminal stage outcome."""
    terminal = t.stages.where(_c("outcome").isin("hired", "rejected", "withdrew")).select(
        _c("application_id").alias("id"))
    return matched(t.apps.where(_c("status") == "active").select("id"), terminal, "id")


def _offers_with_requisition(t: Tables, offers: DataFrame) -> DataFrame:
    apps = t.apps.select(_c("id").alias("application_id"), "requisition_id")
    reqs = t.reqs.select(_c("id").alias("requisition_id"), "seniority_level", "salary_range_min", "salary_range_max")
    return offers.join(apps, "application_id").join(reqs, "requisition_id")


@_register("dq_offer_salary_within_requisition_band", "business", "warning")
def offer_salary_within_requisition_band(t: Tables, as_of: dt.datetime) -> DataFrame:
    """First offers below 0.9 x the band minimum or above 1.1 x its maximum, compared in decimals."""
    v1 = t.offers.where(_c("offer_version") == 1).select(_c("id").alias("offer_id"), "application_id", "base_salary")
    rows = _offers_with_requisition(t, v1).where(_c("salary_range_min").isNotNull() & _c("salary_range_max").isNotNull())
    low = _c("salary_range_min") * F.lit(0.9).cast("decimal(2,1)")
    high = _c("salary_range_max") * F.lit(1.1).cast("decimal(2,1)")
    return rows.where((_c("base_salary") < low) | (_c("base_salary") > high)).select(
        "offer_id", "base_salary", "salary_range_min", "salary_range_max")


@_register("dq_filled_requisitions_have_at_least_one_hire", "business")
def filled_requisitions_have_at_least_one_hire(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Filled requisitions with no hired application."""
    hires = t.apps.where(_c("status") == "hired").select(_c("requisition_id").alias("id"))
    return unmatched(t.reqs.where(_c("status") == "filled").select("id", "req_code"), hires, "id")


@_register("dq_offer_seniority_consistency", "business", "warning")
def offer_seniority_consistency(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Offers of any version below the salary floor of the requisition's seniority."""
    floors = F.create_map(*[x for k, v in SENIORITY_SALARY_FLOOR.items() for x in (F.lit(k), F.lit(v))])
    offers = t.offers.select(_c("id").alias("offer_id"), "application_id", "base_salary")
    rows = _offers_with_requisition(t, offers)
    floor = F.try_element_at(floors, _c("seniority_level"))
    return rows.where(_c("base_salary") < floor).select("offer_id", "seniority_level", "base_salary")


# Suite -----------------------------------------------------------------------

RULES_BY_NAME = {r.name: r for r in RULES}


def rule_violations(t: Tables, name: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The violating rows of one named rule."""
    return RULES_BY_NAME[name].violations(t, as_of)


def _stage_flags(t: Tables) -> DataFrame:
    """One row per application id with what its stage rows show."""
    return t.stages.groupBy(_c("application_id").alias("id")).agg(
        F.max(_c("stage_name") == "hired").alias("_hired_stage"),
        F.max(_c("stage_name") == "offer").alias("_offer_stage"),
        F.max(_c("outcome") == "rejected").alias("_rejected"),
        F.max(_c("outcome") == "withdrew").alias("_withdrew"),
        F.max(_c("outcome").isin("hired", "rejected", "withdrew")).alias("_terminal"),
    )


def _no(flag: str) -> Column:
    return ~F.coalesce(_c(flag), F.lit(False))


def _application_status_counts(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Status/stage/offer consistency rules in one pass over applications with per-application flags."""
    offers = t.offers.groupBy(_c("application_id").alias("id")).agg(
        F.max(_c("status") == "accepted").alias("_accepted"))
    j = t.apps.select("id", "status").join(_stage_flags(t), "id", "left").join(offers, "id", "left")
    s = _c("status")
    return j.agg(
        F.count_if((s == "hired") & _no("_hired_stage")).alias("dq_hired_application_has_hired_stage"),
        F.count_if((s == "rejected") & _no("_rejected")).alias("dq_rejected_application_has_rejected_outcome"),
        F.count_if((s == "withdrawn") & _no("_withdrew")).alias("dq_withdrawn_application_has_withdrew_outcome"),
        F.count_if((s == "active") & F.coalesce(_c("_terminal"), F.lit(False))).alias(
            "dq_active_applications_have_no_terminal_outcome"),
        F.count_if((s == "hired") & _no("_accepted")).alias("dq_hired_applications_have_offer"),
    )


def _offer_counts(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Offer rules in one pass over offers joined to stage flags, applications and requisitions."""
    flags = _stage_flags(t).select(_c("id").alias("application_id"), "_offer_stage")
    apps = t.apps.select(_c("id").alias("application_id"), "requisition_id", _c("status").alias("_app_status"),
                         F.lit(True).alias("_app"))
    reqs = t.reqs.select(_c("id").alias("requisition_id"), "seniority_level", "salary_range_min", "salary_range_max",
                         F.lit(True).alias("_req"))
    j = (t.offers.select("application_id", "offer_version", "status", "base_salary")
         .join(flags, "application_id", "left").join(apps, "application_id", "left")
         .join(reqs, "requisition_id", "left"))
    floors = F.create_map(*[x for k, v in SENIORITY_SALARY_FLOOR.items() for x in (F.lit(k), F.lit(v))])
    v1, band_set = _c("offer_version") == 1, _c("salary_range_min").isNotNull() & _c("salary_range_max").isNotNull()
    outside = (_c("base_salary") < _c("salary_range_min") * F.lit(0.9).cast("decimal(2,1)")) | (
        _c("base_salary") > _c("salary_range_max") * F.lit(1.1).cast("decimal(2,1)"))
    return j.agg(
        F.count_if(_c("_app").isNull()).alias("dq_no_orphan_offers_to_applications"),
        F.count_if(_no("_offer_stage")).alias("dq_offers_have_offer_stage"),
        F.count_if((_c("offer_version") == 2) & (_c("status") == "accepted")
                   & _c("_app_status").isin("rejected", "withdrawn")).alias("dq_v2_accepted_matches_application_status"),
        F.count_if(_c("_req") & v1 & band_set & outside).alias("dq_offer_salary_within_requisition_band"),
        F.count_if(_c("_req") & (_c("base_salary") < F.try_element_at(floors, _c("seniority_level")))).alias(
            "dq_offer_seniority_consistency"),
    )


def _stage_row_counts(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Stage rows against their application: orphans and visits entered before the application."""
    apps = t.apps.select(_c("id").alias("application_id"), "applied_at", F.lit(True).alias("_app"))
    j = t.stages.select("application_id", "entered_at").join(apps, "application_id", "left")
    return j.agg(
        F.count_if(_c("_app").isNull()).alias("dq_no_orphan_stages"),
        F.count_if(_c("entered_at") < _c("applied_at")).alias("dq_stage_after_application"),
    )


def _application_role_counts(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Applications against their requisition: orphans and applications dated before the opening."""
    reqs = t.reqs.select(_c("id").alias("requisition_id"), "opened_at", F.lit(True).alias("_req"))
    j = t.apps.select("requisition_id", "applied_at").join(reqs, "requisition_id", "left")
    return j.agg(
        F.count_if(_c("_req").isNull()).alias("dq_no_orphan_applications_to_requisitions"),
        F.count_if(_c("applied_at") < _c("opened_at")).alias("dq_application_after_requisition_opened"),
    )


# Rules counted together because they share one join; the counts equal those of the rules' own outputs.
FUSED_COUNTS = (_application_status_counts, _offer_counts, _stage_row_counts, _application_role_counts)


def _stacked(counts: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)")


def scorecard(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: list[Rule] | None = None) -> DataFrame:
    """One row per rule: rule, category, severity, violations, tolerance, verdict.

    All counts run in one Spark job.  Single-row rules share one aggregate per
    table, and rules that need the same join share one pass over it.
    """
    rules = RULES if rules is None else rules
    wanted = {r.name for r in rules}
    spark = t.spark
    parts: list[DataFrame] = []
    covered: set[str] = set()
    for fused in FUSED_COUNTS:
        counts = fused(t, as_of)
        names = [n for n in counts.columns if n in wanted]
        if names:
            parts.append(_stacked(counts.select(*names), names))
            covered.update(names)
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.name in covered:
            continue
        if r.row_test is not None:
            by_table.setdefault(r.row_test[0], []).append(r)
        else:
            parts.append(r.violations(t, as_of).agg(F.count(F.lit(1)).alias("violations"))
                         .select(F.lit(r.name).alias("rule"), "violations"))
    for table, group in by_table.items():
        counts = _table(t, table).agg(*[F.count_if(r.row_test[1](as_of)).alias(r.name) for r in group])
        parts.append(_stacked(counts, [r.name for r in group]))
    counts = reduce(DataFrame.unionByName, parts)
    meta = spark.createDataFrame(
        [(r.name, r.category, r.severity, r.tolerance) for r in rules],
        "rule string, category string, severity string, tolerance bigint",
    )
    # The metadata has one row per rule: a fixed, small size.
    out = F.broadcast(meta).join(counts, "rule")
    return out.select(
        "rule", "category", "severity", F.col("violations").cast("long").alias("violations"), "tolerance",
        verdict(F.col("violations"), F.col("tolerance")).alias("verdict"),
    )


def all_violations(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: list[Rule] | None = None) -> DataFrame:
    """Every violating row of every rule in one table: rule, category, severity and the row as JSON.

    The rules' outputs differ in shape, so each row's own columns are kept as a
    JSON object in ``detail``; ``violations(rule)`` of the scorecard equals the
    number of rows per rule here.
    """
    rules = RULES if rules is None else rules
    parts = [
        r.violations(t, as_of).select(
            F.lit(r.name).alias("rule"), F.lit(r.category).alias("category"), F.lit(r.severity).alias("severity"),
            F.to_json(F.struct("*")).alias("detail"))
        for r in rules
    ]
    return reduce(DataFrame.unionByName, parts)
