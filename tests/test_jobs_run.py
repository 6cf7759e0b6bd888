"""Every job runs end to end on the smallest tables and returns its columns."""

from __future__ import annotations

import inspect

import pytest

from playlens import jobs

NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == "playlens.jobs" and not n.startswith("_")]


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert df.columns and len(set(df.columns)) == len(df.columns)
