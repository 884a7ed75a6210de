"""The command line lists jobs and writes a job's result."""

import os
import tempfile

from hirescope.__main__ import job_names, main


def test_list_and_run(spark, sf_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "funnel_overall" in listed and "_open" not in listed
    out = os.path.join(tempfile.mkdtemp(prefix="hirescope-cli-"), "ttf")
    assert main(["run", "ttf_overall", "--tables", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == [
        "filled_requisitions", "avg_days_to_fill", "p25_days", "median_days", "p75_days"]
