"""Plan properties: no Python evaluation in any report, and results independent of input partitioning."""

import pytest
from pyspark.sql import functions as F

from hirescope.plans import funnel, offers, profiling, quality, recruiters, representation, sources, time_to_fill
from hirescope.schema import Tables, open_tables
from hirescope.sources.export import REPORTS

from helpers import as_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [r[0] for r in REPORTS])
def test_reports_run_without_python(spark, sf_dir, report):
    build = dict((r[0], r[2]) for r in REPORTS)[report]
    text = plan_text(build(open_tables(spark, sf_dir)))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    t = open_tables(spark, sf_dir)
    shuffled = Tables(*[df.repartition(7).orderBy(F.rand(3)) for df in (t.reqs, t.cands, t.apps, t.stages, t.offers)])
    for build in (funnel.funnel_by_department, time_to_fill.ttf_by_department, sources.source_progression,
                  offers.comp_by_seniority, recruiters.recruiter_workload, representation.education_lift,
                  profiling.latest_stage_state, quality.scorecard):
        assert as_rows(build(t).collect()) == as_rows(build(shuffled).collect()), build.__name__
