"""Quality checks of an incremental load: what the new rows changed, without validating all history again.

A rule's verdict on a row can only change if a new row shares a key with it.  So the
new rows are stored first, then the rows that share a key with them, and each rule
judges only those, as they were before the load and as they are after it.  History is
scanned to find these rows, and not again for each rule.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import normalized_email, text_key, zoneless
from hirescope.plans.quality import DEFAULT_AS_OF, RULES, RULES_BY_NAME, Rule
from hirescope.schema import Tables
from hirescope.session import checkpointed, run_dir

DEFAULT_SINCE = dt.datetime(2025, 10, 1)

# Columns that identify a violation, for rules where the first output column does not.
VIOLATION_KEYS = {
    "dq_offer_after_offer_stage": ("offer_id", "stage_id"),
    "dq_v2_offer_sent_after_v1_responded": ("v1_id", "v2_id"),
    "dq_no_duplicate_candidates_by_name_phone": ("first_name", "last_name", "phone"),
    "dq_no_duplicate_applications": ("candidate_id", "requisition_id"),
    "dq_stage_order_unique_per_application": ("application_id", "stage_order"),
}

# Rules on groups of equal text: the table, the columns that its rows are grouped by and how their texts compare.
TEXT_GROUPS = {
    "dq_no_duplicate_candidate_emails_exact": ("candidates", ["email"], text_key),
    "dq_no_duplicate_candidate_emails_normalized": ("candidates", ["email"], normalized_email),
    "dq_no_duplicate_candidates_by_name_phone": ("candidates", ["first_name", "last_name", "phone"], text_key),
    "dq_no_duplicate_req_codes": ("job_requisitions", ["req_code"], text_key),
}

# The columns that the rules read; the others are neither joined nor stored.
JUDGED = {
    "job_requisitions": ["id", "req_code", "department", "hiring_manager_name", "seniority_level", "status", "opened_at",
                         "closed_at", "salary_range_min", "salary_range_max"],
    "candidates": ["id", "first_name", "last_name", "email", "phone"],
    "applications": ["id", "candidate_id", "requisition_id", "source", "referral_employee_name", "status", "applied_at"],
    "pipeline_stages": ["id", "application_id", "stage_name", "stage_order", "entered_at", "exited_at", "outcome"],
    "offers": ["id", "application_id", "offer_version", "status", "base_salary", "offer_sent_at", "offer_responded_at",
               "decline_reason"],
}


def existed(since: dt.datetime) -> Column:
    """Whether a row was there before the load; a row without a creation time was not."""
    return F.coalesce(F.col("created_at") <= zoneless(since), F.lit(False))


def sharing(df: DataFrame, columns: list[str | Column], keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``columns`` equal some row of ``keys``, column by column; missing values are equal."""
    held = keys.toDF(*[f"_key{i}" for i in range(len(columns))]).distinct()
    own = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.join(held, reduce(Column.__and__, [c.eqNullSafe(held[f"_key{i}"]) for i, c in enumerate(own)]), "left_semi")


def _stored(t: Tables, folder: str) -> Tables:
    """The tables written below ``folder`` and read back, so that each rule scans only its own columns."""
    for name, df in t.by_name().items():
        df.write.parquet(f"{folder}/{name}")
    return Tables(*[t.spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in t.by_name().items()])


def _where(t: Tables, condition: Column) -> Tables:
    return Tables(*[df.where(condition) for df in t.by_name().values()])


def touched_by_application(t: Tables, new: Tables) -> Tables:
    """Everything about the applications that a new row belongs to or that refer to a new row."""
    parts = [
        new.apps.select("id"),
        new.stages.select("application_id"),
        new.offers.select("application_id"),
        sharing(t.apps, ["candidate_id"], new.cands.select("id")).select("id"),
        sharing(t.apps, ["requisition_id"], new.reqs.select("id")).select("id"),
        sharing(t.apps, ["candidate_id", "requisition_id"], new.apps.select("candidate_id", "requisition_id")).select("id"),
    ]
    ids = checkpointed(reduce(DataFrame.union, parts).distinct())
    apps = checkpointed(sharing(t.apps, ["id"], ids))
    return Tables(sharing(t.reqs, ["id"], apps.select("requisition_id")), sharing(t.cands, ["id"], apps.select("candidate_id")),
                  apps, sharing(t.stages, ["application_id"], ids), sharing(t.offers, ["application_id"], ids))


def touched_by_requisition(t: Tables, new: Tables) -> Tables:
    """New requisitions and those with new applications, with all their applications; other tables are empty."""
    ids = new.reqs.select("id").union(new.apps.select("requisition_id"))
    return Tables(sharing(t.reqs, ["id"], ids), t.cands.limit(0), sharing(t.apps, ["requisition_id"], ids),
                  t.stages.limit(0), t.offers.limit(0))


def _changes(rule: Rule, touched: Tables, since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """One row (rule, new_violations, resolved_violations) from judging the touched rows before and after."""
    after = rule.violations(touched, as_of)
    before = rule.violations(_where(touched, existed(since)), as_of)
    keys = VIOLATION_KEYS.get(rule.name, after.columns[:1])
    collated = rule.name in TEXT_GROUPS and rule.name != "dq_no_duplicate_candidate_emails_normalized"
    same = [text_key(k) if collated else F.col(k) for k in keys]
    marked = after.select(*keys, F.lit(1).alias("_n")).union(before.select(*keys, F.lit(-1).alias("_n")))
    moved = marked.groupBy(*[c.alias(f"_k{i}") for i, c in enumerate(same)]).agg(F.sum("_n").alias("_n"))
    return moved.agg(F.sum(F.greatest("_n", F.lit(0))).alias("new_violations"),
                     F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("resolved_violations")).select(F.lit(rule.name).alias("rule"), "*")


def incremental_scorecard(t: Tables, since: dt.datetime = DEFAULT_SINCE, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per rule, the violations that rows created after ``since`` brought and those that they resolved.

    Violations before the load, plus new ones, minus resolved ones are the scorecard's
    violations now.  A group of duplicates that only grows is neither new nor resolved.
    """
    folder = run_dir(t.spark, "incremental_scorecard")
    t = Tables(*[df.select(*JUDGED[name], "created_at") for name, df in t.by_name().items()])
    new = _stored(_where(t, ~existed(since)), f"{folder}/new")
    by_application = _stored(touched_by_application(t, new), f"{folder}/by_application")
    by_requisition = _stored(touched_by_requisition(t, new), f"{folder}/by_requisition")
    parts, single = [], {}
    for rule in RULES:
        if rule.row_test:  # old rows are judged as before, and new ones only bring violations
            single.setdefault(rule.row_test[0], []).append(rule)
        elif rule.name in TEXT_GROUPS:
            table, columns, compared = TEXT_GROUPS[rule.name]
            key, rows = [compared(c) for c in columns], t.by_name()
            rows[table] = checkpointed(sharing(rows[table].select(*columns, "created_at"), key, new.by_name()[table].select(*key)))
            parts.append(_changes(rule, Tables(*rows.values()), since, as_of))
        elif rule.name == "dq_filled_requisitions_have_at_least_one_hire":
            parts.append(_changes(rule, by_requisition, since, as_of))
        else:
            parts.append(_changes(rule, by_application, since, as_of))
    for table, rules in single.items():
        counts = new.by_name()[table].agg(*[F.count_if(r.row_test[1](as_of)).alias(r.name) for r in rules])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("new_violations"), F.lit(0).alias("resolved_violations"))
            for r in rules])).alias("r")).select("r.*"))
    # Each rule is a query of its own with one row as its result: one plan of all rules would fill the driver's memory.
    changes = [row for part in parts for row in part.collect()]
    return t.spark.createDataFrame(
        [(r.rule, RULES_BY_NAME[r.rule].severity, r.new_violations or 0, r.resolved_violations or 0) for r in changes],
        "rule string, severity string, new_violations long, resolved_violations long")
