"""Loading all tables so that what arrives is consistent, with every other row set aside.

Tables are judged parents first, because a row whose candidate, requisition or
application was rejected cannot be loaded either.  Of the rows that would be
accepted but share a unique value, the one with the smallest id is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import text_key
from hirescope.schema import SPECS, Tables
from hirescope.session import checkpointed, run_dir, shared_dir
from hirescope.sources.tables import FOREIGN_KEYS, TEXT_UNIQUE, UNIQUE_KEYS, row_faults


def _with_reason(rows: DataFrame, fault: Column, reason: str) -> DataFrame:
    added = F.when(F.coalesce(fault, F.lit(False)), F.array(F.lit(reason))).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("reasons", F.concat("reasons", added))


def _verdicts(rows: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Adds to ``reasons`` what other rows decide: repeated ids, rejected parents and unique values taken by smaller ids."""
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = _with_reason(rows.join(repeated, "id", "left"), F.col("_n").isNotNull(), "unique:id").drop("_n")
    for column, parent in FOREIGN_KEYS.get(name, {}).items():
        known = loaded[parent].select(F.col("id").alias(column), F.lit(True).alias("_known"))
        rows = rows.join(known, column, "left")
        rows = _with_reason(rows, F.col(column).isNotNull() & F.col("_known").isNull(), f"fk:{column}").drop("_known")
    rows = checkpointed(rows)
    eligible = rows.where(F.col("_sound") & (F.size("reasons") == 0))
    for key in UNIQUE_KEYS.get(name, []):
        keyed = {f"_k{i}": text_key(c) if c in TEXT_UNIQUE else F.col(c) for i, c in enumerate(key)}
        first = eligible.select("id", *[c.alias(k) for k, c in keyed.items()]).groupBy(*keyed).agg(
            F.min("id").alias("_first"))
        rows = rows.withColumns(keyed).join(first, list(keyed), "left")
        late = F.col("_sound") & (F.size("reasons") == 0) & (F.col("_first") < F.col("id"))
        rows = _with_reason(rows, late, f"unique:{','.join(key)}").drop("_first", *keyed)
    return rows


def judge(df: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Adds ``reasons`` to the rows of table ``name``; rows without any can be loaded.

    ``loaded`` has the accepted rows of the tables that this one refers to.  Only keys
    are compared with other rows, so whole rows move once at most, to meet their verdict.
    """
    faults = row_faults(SPECS[name])
    # Rows that agree in these columns share a verdict: a row is only late for a unique value if no other has its id.
    same = ["id", *FOREIGN_KEYS.get(name, {})]
    compared = dict.fromkeys([*same, *[c for key in UNIQUE_KEYS.get(name, []) for c in key]])
    keys = df.select(*compared, (F.size(faults) == 0).alias("_sound"), F.array().cast("array<string>").alias("reasons"))
    folder = run_dir(df.sparkSession, "load_verdicts")
    _verdicts(keys, name, loaded).where(F.size("reasons") > 0).select(
        *[F.col(c).alias(f"_{c}") for c in same], F.col("reasons").alias("_reasons")).distinct().write.parquet(folder)
    # Stored, so that Spark knows their size and can send few verdicts to the rows.
    rejected = df.sparkSession.read.parquet(folder)
    met = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
    return df.join(rejected, met, "left").select(
        *df.columns, F.concat(faults, F.coalesce("_reasons", F.array().cast("array<string>"))).alias("reasons"))


def load_clean(t: Tables, target: str) -> DataFrame:
    """Writes accepted rows to ``target/<table>`` and the others, with ``reasons``, to ``target/quarantine/<table>``.

    Returns one row per table: table_name, rows_offered, rows_loaded, rows_quarantined.
    The loaded tables break no constraint, and loading them again accepts every row.
    """
    shared_dir(t.spark)
    loaded, counts = {}, []
    for name, df in t.by_name().items():
        judged = checkpointed(judge(df, name, loaded))
        accepted = F.size("reasons") == 0
        judged.where(accepted).drop("reasons").write.parquet(f"{target}/{name}")
        judged.where(~accepted).write.parquet(f"{target}/quarantine/{name}")
        loaded[name] = t.spark.read.schema(df.schema).parquet(f"{target}/{name}")
        counts.append(judged.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_offered"),
                                 F.count_if(accepted).alias("rows_loaded"),
                                 F.count_if(~accepted).alias("rows_quarantined")))
    return reduce(DataFrame.unionByName, counts)
