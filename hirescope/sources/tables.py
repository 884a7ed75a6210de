"""Reading, validating and writing the recruiting tables.

* ``read_table`` scans Parquet or the CSV written by ``export_tables_csv`` with the
  declared schema; nothing is inferred, trimmed or defaulted.
* ``read_jdbc`` scans a database table in parallel ranges of ``id``.
* ``validate_rows`` lists every row that breaks a constraint of the source schema.
* ``append_table`` appends a batch only when the whole batch is valid.
* ``replace_table`` writes a new complete version of a table; readers keep seeing
  the previous version until the new one is committed, so a failed run leaves the
  earlier content readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.expressions import text_key, zoneless
from hirescope.schema import SPECS, TableSpec, Tables

# CSV layout shared by the writer and the reader: header line, values kept with their
# spaces, quotes doubled, line breaks allowed inside quoted values, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}
# Stands in for a quoted empty field while reading, so it is not taken for NULL.
EMPTY_MARK = "\u0000empty\u0000"
CSV_WRITE_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_READ_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Columns whose uniqueness the source schema declares, per table; ``id`` is unique in all of them.
UNIQUE_KEYS = {
    "job_requisitions": [("req_code",)],
    "candidates": [("email",)],
    "applications": [("candidate_id", "requisition_id")],
}
# Foreign keys: column -> parent table.
FOREIGN_KEYS = {
    "applications": {"candidate_id": "candidates", "requisition_id": "job_requisitions"},
    "pipeline_stages": {"application_id": "applications"},
    "offers": {"application_id": "applications"},
}
TEXT_UNIQUE = {"req_code", "email"}


def read_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one whole recruiting table stored at ``location`` (a file or folder)."""
    spec = SPECS[name]
    if fmt == "parquet":
        return spark.read.schema(spec.schema).parquet(location)
    if fmt == "csv":
        raw = (
            spark.read.schema(spec.schema)
            .options(**CSV_OPTIONS)
            .option("timestampNTZFormat", CSV_READ_TIMESTAMP)
            .option("emptyValue", EMPTY_MARK)
            .option("mode", "FAILFAST")
            .csv(location)
        )
        # A quoted empty field ("") is an empty string; a bare empty field is NULL.
        return raw.select(*[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string" else F.col(f.name)
            for f in spec.schema.fields
        ])
    raise ValueError(f"unknown format {fmt!r}")


def read_jdbc(spark: SparkSession, name: str, url: str, properties: Mapping[str, str], partitions: int = 8,
              table: str | None = None) -> DataFrame:
    """Scan a database table in ``partitions`` parallel ranges of ``id``.

    Bounds come from one ``min``/``max`` query; Spark's range split sends ids
    below the lower bound to the first range and ids above the upper bound (and
    NULL ids) to the outer ranges, so no row is dropped or repeated.  Values are
    returned as stored and cast to the declared schema.
    """
    spec = SPECS[name]
    source = table or name
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source}) b", properties=dict(properties))
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, source, properties=dict(properties))
    else:
        df = spark.read.jdbc(url, source, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, partitions), properties=dict(properties))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


# Column defaults of the source schema, used when a loaded batch lacks the column.
COLUMN_DEFAULTS = {
    "job_requisitions": {"status": "draft", "headcount": 1, "salary_currency": "USD"},
    "candidates": {"location_country": "US"},
    "applications": {"status": "active"},
    "pipeline_stages": {"outcome": "pending"},
    "offers": {"offer_version": 1, "status": "draft", "currency": "USD"},
}


def conform(df: DataFrame, name: str, as_of, id_floor: int = 0) -> DataFrame:
    """Shape a raw batch into table ``name``: declared types, defaults, ids and audit times.

    Present columns are cast with ``try_cast`` (a value that does not convert
    becomes NULL, which validation then reports); absent columns take the
    schema default or NULL.  Rows without an id get consecutive new ids above
    ``id_floor`` in a content order that does not depend on partitioning.
    Absent ``created_at``/``updated_at`` columns become ``as_of``; given NULLs stay.
    """
    from hirescope.operators.sampling import sequence_number

    spec = SPECS[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            c = F.col(f.name).try_cast(f.dataType)
        elif f.name in defaults:
            c = F.lit(defaults[f.name]).cast(f.dataType)
        elif f.name in ("created_at", "updated_at"):
            c = zoneless(as_of)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    typed = df.select(*cols)
    with_id = typed.where(F.col("id").isNotNull())
    # New ids start above the floor and above every id that the batch brings along.
    id_floor = max(id_floor, with_id.agg(F.max("id")).first()[0] or 0)
    without = typed.where(F.col("id").isNull()).drop("id")
    numbered = sequence_number(without, [c for c in without.columns], "_n").select(
        (F.lit(id_floor).cast("long") + F.col("_n")).alias("id"), *without.columns)
    return with_id.unionByName(numbered).select(*spec.columns)


# Validation ------------------------------------------------------------------

def row_faults(spec: TableSpec) -> Column:
    """The NOT NULL, enum and length violations of a row, as an array of reasons."""
    checks = []
    for c in spec.required:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, domain in spec.enums.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*domain), F.lit(f"enum:{c}")))
    for c, limit in spec.lengths.items():
        checks.append(F.when(F.length(c) > limit, F.lit(f"length:{c}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _unique_reasons(df: DataFrame, spec: TableSpec, existing: DataFrame | None) -> list[DataFrame]:
    out = []
    for key in [("id",), *UNIQUE_KEYS.get(spec.name, [])]:
        cols = list(key)
        keyed = [text_key(c).alias(f"_u{i}") if c in TEXT_UNIQUE else F.col(c).alias(f"_u{i}") for i, c in enumerate(cols)]
        names = [f"_u{i}" for i in range(len(cols))]
        batch = df.select("id", *keyed)
        pool = batch.select(*names)
        if existing is not None:
            pool = pool.unionByName(existing.select(*keyed))
        shared = pool.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])).groupBy(*names).agg(
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        flagged = batch.join(shared, names, "left_semi")
        out.append(flagged.select("id", F.lit(f"unique:{','.join(cols)}").alias("reason")))
    return out


def _fk_reasons(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> list[DataFrame]:
    out = []
    for c, parent in FOREIGN_KEYS.get(spec.name, {}).items():
        if parent not in parents:
            continue
        ids = parents[parent].select(F.col("id").alias(c))
        orphans = df.where(F.col(c).isNotNull()).select("id", c).join(ids, c, "left_anti")
        out.append(orphans.select("id", F.lit(f"fk:{c}").alias("reason")))
    return out


def validate_rows(df: DataFrame, name: str, existing: DataFrame | None = None,
                  parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every (table_name, id, reason) for rows of ``df`` breaking a constraint of table ``name``.

    Uniqueness is checked within the rows and against ``existing`` rows of the
    target; foreign keys against ``parents`` (table name -> DataFrame).
    """
    spec = SPECS[name]
    faults = df.select("id", F.explode(row_faults(spec)).alias("reason"))
    parts = [faults, *_unique_reasons(df, spec, existing), *_fk_reasons(df, spec, parents or {})]
    reasons = reduce(DataFrame.unionByName, parts).distinct()
    return reasons.select(F.lit(name).alias("table_name"), "id", "reason")


def validate_load(t: Tables) -> DataFrame:
    """Constraint violations of all five tables, foreign keys checked against the same bundle."""
    frames = t.by_name()
    parts = [validate_rows(df, name, parents=frames) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


# Writing ---------------------------------------------------------------------

def append_table(batch: DataFrame, name: str, target: str, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``target`` only if no batch row is invalid.

    Returns one row: table_name, rows_offered, rows_invalid, rows_appended.
    """
    spark = batch.sparkSession
    spec = SPECS[name]
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    existing = read_table(spark, name, target) if _exists(spark, target) else None
    invalid_ids = validate_rows(batch, name, existing, parents).select("id").distinct()
    stats = batch.agg(F.count(F.lit(1)).alias("offered")).select(
        "offered", invalid_ids.agg(F.count(F.lit(1))).scalar().alias("invalid")).first()
    offered, invalid = int(stats["offered"]), int(stats["invalid"])
    appended = 0
    if invalid == 0:
        batch.write.mode("append").parquet(target)
        appended = offered
    return spark.createDataFrame(
        [(name, offered, invalid, appended)],
        "table_name string, rows_offered bigint, rows_invalid bigint, rows_appended bigint",
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of a replaceable table, oldest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("version="):
            if fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName())
    return [f"{target.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def read_replaced(spark: SparkSession, name: str, target: str) -> DataFrame:
    """The current content of a table written by ``replace_table``."""
    version = current_version(spark, target)
    if version is None:
        return spark.createDataFrame([], SPECS[name].schema)
    return read_table(spark, name, version)


def replace_table(rows: DataFrame, name: str, target: str) -> DataFrame:
    """Replace the content of ``target`` with exactly ``rows``; returns the stored table read back.

    The rows are written to a new version folder, which becomes current only
    once Spark has committed it; until then readers see the previous version.
    """
    spark = rows.sparkSession
    spec = SPECS[name]
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    version = f"{target.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    typed.write.mode("errorifexists").parquet(version)
    return read_replaced(spark, name, target)
