"""The command-line runner."""

import os

from encore.__main__ import main
from encore.plans.jobs import run_job
from tests.conftest import tables_dir


def test_run_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["run", "top_artists", "--tables", tables_dir("sf0.001"), "--out", out, "--param", "k=2"]) == 0
    assert spark.read.parquet(out).count() == 2
    assert run_job(spark, "count_by_artist", tables_dir("sf0.001"), as_of="2025-12-14").count() > 0
