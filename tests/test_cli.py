"""The command line runs a named job and writes its result."""

import pytest

from telemetra.__main__ import jobs, main
from telemetra.plans import analytics


def test_cli_writes_job_output(spark, scratch, small_dir):
    out = f"{scratch}/gaps"
    assert main(["reporting_gaps", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pi_id", "gap_start", "gap_end", "gap_s"]
    assert written.exceptAll(analytics.reporting_gaps(spark, small_dir)).count() == 0
    with pytest.raises(Exception):
        main(["reporting_gaps", small_dir, "--out", out])


def test_cli_rejects_unknown_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
    assert "reporting_gaps" in jobs()
