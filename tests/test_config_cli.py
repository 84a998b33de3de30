"""Run settings and the command line."""

from __future__ import annotations

import datetime as dt

from brickyard import __main__ as cli
from brickyard.config import DEFAULT_AS_OF, resolve_as_of, warehouse_root
from brickyard.plans import jobs
from conftest import data_dir


def test_as_of_sources(spark):
    assert resolve_as_of(spark, "2024-03-01T12:00:00Z") == dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    assert resolve_as_of(spark, dt.date(2024, 3, 1)) == dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    assert resolve_as_of(spark) == DEFAULT_AS_OF  # the test session sets the same instant


def test_warehouse_root_prefers_argument(spark):
    assert warehouse_root(spark, "/somewhere/else/") == "/somewhere/else"
    assert warehouse_root(spark).endswith("warehouse")


def test_command_line_lists_every_job(capsys):
    cli.main(["list"])
    listed = capsys.readouterr().out.split()
    assert "warehouse_refresh" in listed and "dq_scorecard" in listed
    assert all(callable(getattr(jobs, name)) for name in listed)


def test_command_line_runs_a_job(spark, capsys):
    cli.main(["run", "product_cost_segments", data_dir("sf0.001"), "--rows", "10"])
    out = capsys.readouterr().out
    assert "cost_range" in out and "products" in out
