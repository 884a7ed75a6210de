"""Filtering of web captures by block lists as they stood when each page was fetched.

A list is a log of dated changes: an entry is added, removed, perhaps added
again.  Every entry's changes become validity intervals, kept as one row per
entry, and each capture is joined as of its fetch time with the entries that
could cover it: the host and its parent domains, and the path and its parent
folders.  A later change of the list therefore never alters the verdict on an
earlier capture.

The join is an equality join with one row per entry, so it never multiplies
captures, and adaptive execution can split hosts with very many of them.

Defined results for odd input: a capture without URL or fetch time is not
blocked; changes without entry or time are ignored; of changes at one moment an
addition wins; repeated captures each get the verdict; empty lists block nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def covering_entries(url: str) -> Column:
    """The list entries that would cover a URL: ``c.b.a``, ``b.a``, ``a``, ``c.b.a/x``, ``c.b.a/x/y``..."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels, folders = F.split(host, r"\."), F.array_remove(F.split(F.regexp_extract(url, PATH, 1), "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.slice(folders, 1, i + 1)))
    return F.when(host != "", F.concat(domains, paths))


def validity(changes: DataFrame) -> DataFrame:
    """One row per entry with its intervals: ``entry`` and ``active``, an array of (since, until).

    ``changes`` has entry, action (``add`` or ``remove``) and changed_at.  ``until``
    is exclusive, and null while the entry stands.  Repeated and redundant changes are
    merged first, so an entry has at most one interval per change of its state.
    """
    moments = changes.where("entry is not null and changed_at is not null").groupBy(
        F.rtrim(F.lower("entry"), F.lit("/")).alias("entry"), "changed_at").agg(F.max(F.col("action") == "add").alias("listed"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = moments.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    spans = turns.withColumn("until", F.lead("changed_at").over(order)).where("listed")
    return spans.groupBy("entry").agg(F.array_sort(F.collect_list(
        F.struct(F.col("changed_at").alias("since"), "until"))).alias("active"))


def blocked_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """(url, fetched_at, entry) of each distinct blocked capture with the widest entry that covered it."""
    distinct = captures.select(F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at")).distinct()
    asked = distinct.select("url", "fetched_at", F.explode(covering_entries("url")).alias("key"))
    entries = validity(changes)
    met = asked.join(entries, F.lower("key") == F.col("entry")).where(F.exists("active", lambda a: (
        (a.since <= F.col("fetched_at")) & (a.until.isNull() | (F.col("fetched_at") < a.until)))))
    return met.groupBy("url", "fetched_at").agg(F.min_by("entry", F.struct(F.length("entry"), "entry")).alias("entry"))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with ``blocked`` and ``blocked_by``, which replace columns of those names."""
    found = blocked_captures(captures, changes, url, fetched_at).select(
        F.col("url").alias("_url"), F.col("fetched_at").alias("_fetched_at"), F.col("entry").alias("_entry"))
    joined = captures.join(found, (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_fetched_at")), "left")
    return joined.withColumns({"blocked": F.col("_entry").isNotNull(), "blocked_by": F.col("_entry")}).drop(
        "_url", "_fetched_at", "_entry")
