"""Candidate entity resolution and the merge of applications onto surviving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import is_plain, normalized_email, plain_key, text_key
from hirescope.operators.graph import min_label_components
from hirescope.schema import Tables


def _group_ids(cands: DataFrame, keys: list, kind: int) -> DataFrame:
    """(candidate id, group id) of groups that link candidates; the group id is 2 * (smallest member id) + kind."""
    keyed = cands.select("id", *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    names = [f"_k{i}" for i in range(len(keys))]
    groups = keyed.groupBy(*names).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = groups.select(*names, (F.col("first") * 2 + kind).alias("group"))
    return keyed.join(groups, names).select(F.col("id").alias("node"), "group")


def _may_share_phone(cands: DataFrame) -> DataFrame:
    """The candidates whose phone can equal another one's, as ``text_key`` compares it.

    Comparing collated text is slow, so bytes rule out plain phones that occur once.  The few
    phones with other characters are looked up among all.
    """
    reached = cands.where(F.col("phone").isNotNull()).select("id", "first_name", "last_name", "phone")
    plain = reached.where(is_plain("phone")).withColumn("_phone", plain_key("phone"))
    shared = plain.groupBy("_phone").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    found = plain.join(shared, "_phone", "left_semi").drop("_phone")
    special = reached.where(~is_plain("phone")).select(text_key("phone").alias("_phone"))
    if special.isEmpty():
        return found
    others = reached.withColumn("_phone", text_key("phone")).join(special, "_phone", "left_semi").drop("_phone")
    return found.unionByName(others)


def candidate_entity_resolution(t: Tables) -> DataFrame:
    """One row per candidate: its person (smallest candidate id of its connected component) and the person's size.

    Records link through an equal normalised email, or an equal first name,
    last name and phone (phone set), compared ignoring case, accents and
    trailing spaces; links chain transitively.
    """
    cands = t.cands
    by_email = _group_ids(cands.where(F.col("email").isNotNull()), [normalized_email("email")], 0)
    by_phone = _group_ids(
        _may_share_phone(cands), [text_key("first_name"), text_key("last_name"), text_key("phone")], 1)
    alone = cands.select(F.col("id").alias("node"), (F.col("id") * 2).alias("group"))
    members = by_email.unionByName(by_phone).unionByName(alone)
    comps = min_label_components(members)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("person_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("candidate_id"), F.col("component").alias("person_id"), "person_size")


def merge_applications(apps: DataFrame, persons: DataFrame) -> DataFrame:
    """Applications pointed at their person's surviving record; unknown candidates keep their id.

    ``original_candidate_id`` keeps the first value ever seen, so running the
    merge again on its own output changes nothing.
    """
    original = F.col("original_candidate_id") if "original_candidate_id" in apps.columns else F.col("candidate_id")
    mapping = persons.select(F.col("candidate_id").alias("_cid"), F.col("person_id"))
    merged = apps.withColumn("original_candidate_id", original).join(
        mapping, F.col("candidate_id") == F.col("_cid"), "left")
    merged = merged.withColumn("candidate_id", F.coalesce("person_id", "candidate_id")).drop("_cid", "person_id")
    rest = [c for c in apps.columns if c not in ("id", "original_candidate_id", "candidate_id")]
    return merged.select("id", "original_candidate_id", "candidate_id", *rest)
