"""Runnable jobs: one function per query, each taking a Spark session and the folder holding the tables.

Each opens the tables stored as ``<name>.parquet`` under ``tables_dir`` and returns
the query's DataFrame without running it, so callers choose the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import jobs
from hirescope.operators import inject, prepare, sampling
from hirescope.plans import (
    capacity, context, funnel, incremental, modeling, offers, people, profiling, progression, quality, recruiters,
    representation, sources, time_to_fill,
)
from hirescope.schema import Tables, open_tables, read_parquet_table
from hirescope.session import prepare_session, run_dir
from hirescope.sources import clean_load, export
from hirescope.sources import tables as store
from hirescope.streaming import feed


def _open(spark: SparkSession, tables_dir: str) -> Tables:
    return open_tables(prepare_session(spark), tables_dir)


# funnel

def funnel_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_overall(_open(spark, tables_dir))


def funnel_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_by_department(_open(spark, tables_dir))


def funnel_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_by_seniority(_open(spark, tables_dir))


def stage_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.stage_duration(_open(spark, tables_dir))


def stage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.stage_outcomes(_open(spark, tables_dir))


# time to fill

def ttf_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_fill.ttf_overall(_open(spark, tables_dir))


def ttf_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_fill.ttf_by_department(_open(spark, tables_dir))


def ttf_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_fill.ttf_by_seniority(_open(spark, tables_dir))


def ttf_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_fill.ttf_by_quarter(_open(spark, tables_dir))


def ttf_slowest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_fill.ttf_slowest(_open(spark, tables_dir))


# sources

def source_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.source_conversion(_open(spark, tables_dir))


def source_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.source_by_department(_open(spark, tables_dir))


def source_time_to_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.source_time_to_hire(_open(spark, tables_dir))


def source_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.source_progression(_open(spark, tables_dir))


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.top_referrers(_open(spark, tables_dir))


# offers

def offer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.offer_outcomes(_open(spark, tables_dir))


def offer_decline_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.offer_decline_reasons(_open(spark, tables_dir))


def offer_acceptance_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.offer_acceptance_by_department(_open(spark, tables_dir))


def comp_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.comp_by_seniority(_open(spark, tables_dir))


def counter_offer_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.counter_offer_success(_open(spark, tables_dir))


def comp_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.comp_by_location(_open(spark, tables_dir))


def offer_response_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.offer_response_days(_open(spark, tables_dir))


def time_to_first_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.time_to_first_offer(_open(spark, tables_dir))


# recruiters

def recruiter_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruiters.recruiter_workload(_open(spark, tables_dir))


def recruiter_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruiters.recruiter_fill_rate(_open(spark, tables_dir))


def recruiter_ttf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruiters.recruiter_ttf(_open(spark, tables_dir))


def recruiter_offer_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruiters.recruiter_offer_acceptance(_open(spark, tables_dir))


def recruiter_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruiters.recruiter_by_department(_open(spark, tables_dir))


# representation

def country_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.country_distribution(_open(spark, tables_dir))


def country_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.country_progression(_open(spark, tables_dir))


def education_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.education_lift(_open(spark, tables_dir))


def experience_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.experience_bands(_open(spark, tables_dir))


def country_offer_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.country_offer_acceptance(_open(spark, tables_dir))


def source_country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representation.source_country_mix(_open(spark, tables_dir))


# profiling

def req_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.req_count(_open(spark, tables_dir))


def req_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.req_departments(_open(spark, tables_dir))


def req_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.req_statuses(_open(spark, tables_dir))


def req_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.req_missing_fields(_open(spark, tables_dir))


def req_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.req_sample(_open(spark, tables_dir))


def candidate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_count(_open(spark, tables_dir))


def candidate_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_countries(_open(spark, tables_dir))


def candidate_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_education(_open(spark, tables_dir))


def candidate_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_experience(_open(spark, tables_dir))


def candidate_profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_profile_coverage(_open(spark, tables_dir))


def candidate_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_duplicate_groups(_open(spark, tables_dir))


def candidate_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.candidate_duplicate_members(_open(spark, tables_dir))


def application_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.application_count(_open(spark, tables_dir))


def applications_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.applications_per_candidate(_open(spark, tables_dir))


def application_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.application_sources(_open(spark, tables_dir))


def application_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.application_statuses(_open(spark, tables_dir))


def referrer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.referrer_coverage(_open(spark, tables_dir))


def early_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.early_applications(_open(spark, tables_dir))


def headcount_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.headcount_reconciliation(_open(spark, tables_dir))


def repeat_applicant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeat_applicant_history(_open(spark, tables_dir))


def stage_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stage_count(_open(spark, tables_dir))


def stage_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stage_reach(_open(spark, tables_dir))


def stages_per_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stages_per_application(_open(spark, tables_dir))


def hired_stage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hired_stage_coverage(_open(spark, tables_dir))


def latest_stage_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.latest_stage_state(_open(spark, tables_dir))


def interview_rating_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.interview_rating_coverage(_open(spark, tables_dir))


def backdated_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.backdated_stages(_open(spark, tables_dir))


def stage_order_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stage_order_mismatch(_open(spark, tables_dir))


def application_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.application_journey(_open(spark, tables_dir))


def offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.offer_count(_open(spark, tables_dir))


def offer_status_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.offer_status_by_version(_open(spark, tables_dir))


def hired_offer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hired_offer_coverage(_open(spark, tables_dir))


def salary_by_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.salary_by_seniority(_open(spark, tables_dir))


def decline_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.decline_reason_counts(_open(spark, tables_dir))


def counter_offer_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.counter_offer_by_status(_open(spark, tables_dir))


def orphan_offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.orphan_offer_count(_open(spark, tables_dir))


def offer_sync_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.offer_sync_issues(_open(spark, tables_dir))


def negotiation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.negotiation_history(_open(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_row_counts(_open(spark, tables_dir))


# context

def application_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.application_context(_open(spark, tables_dir))


def offer_stage_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.offer_stage_context(_open(spark, tables_dir))


def applications_without_offer_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.applications_without_offer_stage(_open(spark, tables_dir))


# quality rules

def dq_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule's violating rows in one table."""
    return quality.all_violations(_open(spark, tables_dir), quality.DEFAULT_AS_OF)


def dq_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every rule and write the scorecard table; each rule's rows stay available via ``quality.rule_violations``."""
    return jobs.write_scorecard(_open(spark, tables_dir), run_dir(spark, "dq_scorecard"), quality.DEFAULT_AS_OF)


def dq_no_orphan_applications_to_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_orphan_applications_to_candidates")


def dq_no_orphan_applications_to_requisitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_orphan_applications_to_requisitions")


def dq_no_orphan_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_orphan_stages")


def dq_no_orphan_offers_to_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_orphan_offers_to_applications")


def dq_offers_have_offer_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offers_have_offer_stage")


def dq_referral_applications_have_referrer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_referral_applications_have_referrer_name")


def dq_non_referral_applications_have_no_referrer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_non_referral_applications_have_no_referrer_name")


def dq_application_after_requisition_opened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_application_after_requisition_opened")


def dq_stage_after_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_stage_after_application")


def dq_stage_chronological_within_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_stage_chronological_within_application")


def dq_stage_exited_after_entered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_stage_exited_after_entered")


def dq_offer_responded_after_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offer_responded_after_sent")


def dq_offer_after_offer_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offer_after_offer_stage")


def dq_v2_offer_sent_after_v1_responded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_v2_offer_sent_after_v1_responded")


def dq_no_future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_future_dates")


def dq_open_requisitions_have_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_open_requisitions_have_department")


def dq_open_requisitions_have_hiring_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_open_requisitions_have_hiring_manager")


def dq_filled_requisitions_have_closed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_filled_requisitions_have_closed_at")


def dq_cancelled_requisitions_have_closed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_cancelled_requisitions_have_closed_at")


def dq_open_requisitions_have_no_closed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_open_requisitions_have_no_closed_at")


def dq_hired_applications_have_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_hired_applications_have_offer")


def dq_accepted_offers_have_response_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_accepted_offers_have_response_date")


def dq_declined_offers_have_decline_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_declined_offers_have_decline_reason")


def dq_candidate_email_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_candidate_email_format")


def dq_no_duplicate_candidate_emails_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_duplicate_candidate_emails_exact")


def dq_no_duplicate_candidate_emails_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_duplicate_candidate_emails_normalized")


def dq_no_duplicate_candidates_by_name_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_duplicate_candidates_by_name_phone")


def dq_no_duplicate_req_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_duplicate_req_codes")


def dq_no_duplicate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_no_duplicate_applications")


def dq_offer_versions_sequential_per_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offer_versions_sequential_per_application")


def dq_stage_order_unique_per_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_stage_order_unique_per_application")


def dq_v2_accepted_matches_application_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_v2_accepted_matches_application_status")


def dq_hired_application_has_hired_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_hired_application_has_hired_stage")


def dq_rejected_application_has_rejected_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_rejected_application_has_rejected_outcome")


def dq_withdrawn_application_has_withdrew_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_withdrawn_application_has_withdrew_outcome")


def dq_active_applications_have_no_terminal_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_active_applications_have_no_terminal_outcome")


def dq_offer_salary_within_requisition_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offer_salary_within_requisition_band")


def dq_filled_requisitions_have_at_least_one_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_filled_requisitions_have_at_least_one_hire")


def dq_offer_seniority_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rule_violations(_open(spark, tables_dir), "dq_offer_seniority_consistency")


# preparation, sampling and defect injection

def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return sampling.sample_exact(t.cands, "id", 100, seed=42).select("id", "first_name", "last_name", "email")


def sample_by_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to headcount applications per filled requisition."""
    t = _open(spark, tables_dir)
    filled = t.reqs.where(F.col("status") == "filled").select(F.col("id").alias("requisition_id"), "headcount")
    rows = t.apps.select("id", "requisition_id", "candidate_id").join(filled, "requisition_id")
    return sampling.sample_by_quota(rows, "requisition_id", "headcount", "id", seed=42).select(
        "requisition_id", "id", "candidate_id")


def assign_period_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.assign_period_codes(_open(spark, tables_dir).reqs)


def unique_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.unique_slugs(_open(spark, tables_dir).cands)


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = _open(spark, tables_dir).reqs
    return inject.inject_nulls(reqs, "department", 0.01, seed=42).select("id", "req_code", "department", "status")


def inject_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = _open(spark, tables_dir).cands
    return inject.inject_near_duplicates(cands, 0.02, seed=42).select("id", "first_name", "last_name", "email", "phone")


def inject_backdating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return inject.inject_backdating(t.stages, t.apps, 0.005, seed=42).select("id", "application_id", "entered_at")


def inject_reordering(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return inject.inject_reordering(t.stages, 0.01, seed=42).select("id", "application_id", "stage_order")


def inject_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    pool = context.applications_without_offer_stage(t)
    return inject.inject_orphans(t.offers, pool, t.apps, 0.003, seed=42).select(
        "id", "application_id", "offer_version", "status")


# sources and sinks

def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return store.read_table(spark, "applications", f"{tables_dir.rstrip('/')}/applications.parquet", "parquet")


def validate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.validate_load(_open(spark, tables_dir))


def load_clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the consistent rows of all tables into a new folder and quarantine the others."""
    return clean_load.load_clean(_open(spark, tables_dir), run_dir(spark, "load_clean_dataset"))


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all applications to a new applications table; orphan rows make the batch fail validation."""
    t = _open(spark, tables_dir)
    target = f"{run_dir(spark, 'append_table')}/applications"
    parents = {"candidates": t.cands, "job_requisitions": t.reqs}
    return store.append_table(t.apps, "applications", target, parents)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    target = f"{run_dir(spark, 'replace_table')}/offers"
    stored = store.replace_table(t.offers, "offers", target)
    return stored.select("id", "application_id", "offer_version", "status", "base_salary", "offer_sent_at",
                         "offer_responded_at", "decline_reason")


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return export.export_tables_csv(t, run_dir(spark, "export_tables_csv"))


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    return export.export_reports_csv(t, run_dir(spark, "export_reports_csv"))


# stage feed

def _land_feed(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, DataFrame]:
    work = run_dir(prepare_session(spark), job)
    feed.land_stage_feed(spark, feed.stream_path(spark, tables_dir), f"{work}/landed", f"{work}/_checkpoint", file_glob="*")
    return work, feed.read_landed(spark, f"{work}/landed")


def conform_stage_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return feed.conformed_view(read_parquet_table(spark, tables_dir, "stage_feed"))


def ingest_stage_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed in, quarantine invalid changes and upsert the rest into the stage table."""
    t = _open(spark, tables_dir)
    work, landed = _land_feed(spark, tables_dir, "ingest_stage_feed")
    stages, quarantine = feed.upsert_stages(t.stages, landed, t.apps)
    quarantine.write.mode("errorifexists").parquet(f"{work}/quarantine")
    return store.replace_table(stages, "pipeline_stages", f"{work}/pipeline_stages").select(*feed.STAGE_COLUMNS)


def feed_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed in and count, per arrival day, the changes failing each check."""
    t = _open(spark, tables_dir)
    work = run_dir(spark, "feed_quality_by_day")
    return feed.stream_feed_quality_by_day(spark, feed.stream_path(spark, tables_dir), t.apps, work, file_glob="*")


def stage_changes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed in and count changes per change day and stage, late ones apart."""
    work = run_dir(prepare_session(spark), "stage_changes_by_day")
    return feed.stream_stage_changes_by_day(spark, feed.stream_path(spark, tables_dir), work, file_glob="*")


# capacity and progress

def stage_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.stage_backlog_by_day(_open(spark, tables_dir))


def headcount_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.headcount_forecast(_open(spark, tables_dir))


def stage_time_in_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.stage_time_in_pipeline(_open(spark, tables_dir))


def progression_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progression.progression_cube(_open(spark, tables_dir))


# people, models and batch jobs

def candidate_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.candidate_entity_resolution(_open(spark, tables_dir))


def candidate_dedup_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge applications onto surviving candidate records and write the merged table."""
    t = _open(spark, tables_dir)
    persons = people.candidate_entity_resolution(t).checkpoint(eager=True)
    merged = people.merge_applications(t.apps, persons)
    target = f"{run_dir(spark, 'candidate_dedup_merge')}/applications"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("id", "original_candidate_id", "candidate_id", "requisition_id", "status")


def ttf_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.ttf_survival(_open(spark, tables_dir))


def source_hire_odds_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.source_hire_odds_adjusted(_open(spark, tables_dir))


def referral_bonus_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.referral_bonus_effect(_open(spark, tables_dir))


def approx_stage_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.approx_stage_duration_quantiles(_open(spark, tables_dir))


def approx_distinct_candidates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.approx_distinct_candidates_by_month(_open(spark, tables_dir))


def incremental_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.incremental_scorecard(_open(spark, tables_dir))


def quality_gated_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _open(spark, tables_dir)
    work = run_dir(spark, "quality_gated_publish")
    return jobs.publish_if_clean(t, f"{work}/released", quality.DEFAULT_AS_OF, work_dir=work)


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.nightly_refresh(spark, tables_dir, run_dir(spark, "nightly_refresh"))
