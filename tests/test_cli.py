"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os
import uuid

from starlayer.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("gold_star_build", "flagship_country_month", "streaming_monthly_totals", "route_network_rank"):
        assert name in jobs
    assert "exports_of" not in jobs and "export_span" not in jobs


def test_run_writes_output(spark, sf0001, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex}"
    assert main(["exports_by_state_year", sf0001, "--out", out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() > 0
