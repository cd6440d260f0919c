"""The command-line entry point."""

import os
import tempfile

from postflow.__main__ import main
from postflow.plans import reports


def test_run_writes_the_result(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hashtags")
    assert main(["run", "hashtag_counts", tables, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in reports.hashtag_counts(spark, tables).collect())


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "/nowhere"]) == 2
