"""CSV export of the tables and of every analysis report.

Row counts come from an ``Observation`` on the write itself, so nothing is
scanned twice.  File sizes come from the ``binaryFile`` source reading only
file lengths.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.plans import funnel, offers, recruiters, representation, sources, time_to_fill
from hirescope.schema import TABLE_NAMES, Tables
from hirescope.sources.tables import CSV_OPTIONS, CSV_WRITE_TIMESTAMP

log = logging.getLogger(__name__)

# The analysis reports in export order, with the file name each is written under.
REPORTS: list[tuple[str, str, Callable[[Tables], DataFrame]]] = [
    ("funnel_overall", "01_funnel_overall", funnel.funnel_overall),
    ("funnel_by_department", "02_funnel_by_department", funnel.funnel_by_department),
    ("funnel_by_seniority", "03_funnel_by_seniority", funnel.funnel_by_seniority),
    ("stage_duration", "04_stage_duration", funnel.stage_duration),
    ("stage_outcomes", "05_stage_outcomes", funnel.stage_outcomes),
    ("ttf_overall", "06_ttf_overall", time_to_fill.ttf_overall),
    ("ttf_by_department", "07_ttf_by_department", time_to_fill.ttf_by_department),
    ("ttf_by_seniority", "08_ttf_by_seniority", time_to_fill.ttf_by_seniority),
    ("ttf_by_quarter", "09_ttf_by_quarter", time_to_fill.ttf_by_quarter),
    ("ttf_slowest", "10_ttf_slowest", time_to_fill.ttf_slowest),
    ("source_conversion", "11_source_conversion", sources.source_conversion),
    ("source_by_department", "12_source_by_department", sources.source_by_department),
    ("source_time_to_hire", "13_source_time_to_hire", sources.source_time_to_hire),
    ("source_progression", "14_source_progression", sources.source_progression),
    ("top_referrers", "15_top_referrers", sources.top_referrers),
    ("offer_outcomes", "16_offer_outcomes", offers.offer_outcomes),
    ("offer_decline_reasons", "17_offer_decline_reasons", offers.offer_decline_reasons),
    ("offer_acceptance_by_department", "18_offer_acceptance_by_department", offers.offer_acceptance_by_department),
    ("comp_by_seniority", "19_comp_by_seniority", offers.comp_by_seniority),
    ("counter_offer_success", "20_counter_offer_success", offers.counter_offer_success),
    ("comp_by_location", "21_comp_by_location", offers.comp_by_location),
    ("recruiter_workload", "22_recruiter_workload", recruiters.recruiter_workload),
    ("recruiter_fill_rate", "23_recruiter_fill_rate", recruiters.recruiter_fill_rate),
    ("recruiter_ttf", "24_recruiter_ttf", recruiters.recruiter_ttf),
    ("recruiter_offer_acceptance", "25_recruiter_offer_acceptance", recruiters.recruiter_offer_acceptance),
    ("recruiter_by_department", "26_recruiter_by_department", recruiters.recruiter_by_department),
    ("country_distribution", "27_country_distribution", representation.country_distribution),
    ("country_progression", "28_country_progression", representation.country_progression),
    ("education_lift", "29_education_lift", representation.education_lift),
    ("experience_bands", "30_experience_bands", representation.experience_bands),
    ("country_offer_acceptance", "31_country_offer_acceptance", representation.country_offer_acceptance),
    ("source_country_mix", "32_source_country_mix", representation.source_country_mix),
]


class ExportFailed(RuntimeError):
    """Raised after a report export in which at least one report failed."""


def _csv_writer(df: DataFrame):
    return df.write.mode("errorifexists").options(**CSV_OPTIONS).option("timestampNTZFormat", CSV_WRITE_TIMESTAMP)


def _written_bytes(spark: SparkSession, folder: str) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header; returns the number of data rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        # Reports end in a sort, a global aggregate or a top-k, so only their small final stage becomes one task.
        observed = observed.coalesce(1)
    _csv_writer(observed).csv(folder)
    return int(obs.get["rows"])


def _promote_single_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one CSV part file Spark wrote into ``folder`` to ``target``, then drop the folder.

    The folder was created by this run for this file only.
    """
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part_files = [st.getPath() for st in fs.listStatus(src) if st.getPath().getName().startswith("part-")]
    if len(part_files) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(part_files)}")
    if not fs.rename(part_files[0], jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {part_files[0]} to {target}")
    fs.delete(src, True)


def export_tables_csv(t: Tables, out_dir: str) -> DataFrame:
    """Write the five tables as CSV folders under ``out_dir``; one row per table with rows and bytes written."""
    spark = t.spark
    stats = []
    for name, df in t.by_name().items():
        folder = f"{out_dir.rstrip('/')}/{name}"
        rows = write_csv(df, folder)
        stats.append((name, rows, _written_bytes(spark, folder)))
    order = {n: i for i, n in enumerate(TABLE_NAMES)}
    stats.sort(key=lambda s: order[s[0]])
    return spark.createDataFrame(stats, "table_name string, rows bigint, bytes bigint")


def export_reports_csv(t: Tables, out_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Write every report as one CSV file ``out_dir/<file_name>`` with a header; returns the manifest.

    A failing report is recorded and the others still run.  The manifest is
    written to ``out_dir/_manifest``; then, if any report failed and
    ``raise_on_failure`` is set, ``ExportFailed`` is raised.
    """
    spark = t.spark
    rows = []
    out = out_dir.rstrip("/")
    for report, file_name, build in REPORTS:
        parts = f"{out}/_parts/{file_name}"
        try:
            n = write_csv(build(t), parts, single_file=True)
            _promote_single_file(spark, parts, f"{out}/{file_name}.csv")
            rows.append((report, f"{file_name}.csv", n, "ok"))
        except Exception:
            log.exception("report %s failed", report)
            rows.append((report, f"{file_name}.csv", None, "failed"))
    manifest = spark.createDataFrame(rows, "report string, file_name string, rows bigint, status string")
    manifest_dir = f"{out_dir.rstrip('/')}/_manifest"
    manifest.coalesce(1).write.mode("errorifexists").parquet(manifest_dir)
    failed = [r[0] for r in rows if r[3] != "ok"]
    if failed and raise_on_failure:
        raise ExportFailed(f"{len(failed)} report(s) failed: {', '.join(failed)}")
    return spark.read.parquet(manifest_dir)
