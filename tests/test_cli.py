"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from starmart.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "warehouse_refresh" in names and "kpi_profitability" in names
    assert "now_utc" not in names and "marts_for" not in names


def test_runs_a_job_and_writes_its_result(spark, sf0001, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["kpi_fulfillment_rate", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["supplier_on_time", sf0001]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
