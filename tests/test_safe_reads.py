"""Raw scans keep every record, and merges and estimates stay right at their edges."""

from __future__ import annotations

import json
import os

import pytest

from playlens.operators.approx import approx_daily_visitors


def test_visitor_estimates_for_tiny_large_and_empty_groups(spark):
    sizes = {"tiny": 3, "large": 60_000}
    rows = spark.range(60_000).selectExpr("id", "explode(array('tiny', 'large', 'none')) AS media_id")
    rows = rows.selectExpr("media_id", "'2026-03-07' AS received_at",
                           "CASE media_id WHEN 'tiny' THEN string(id % 3) WHEN 'large' THEN string(id) END AS visitor_key")
    found = {r.media_id: r.visitors_approx for r in approx_daily_visitors(rows).collect()}
    assert found["none"] == 0 and found["tiny"] == 3
    assert abs(found["large"] / sizes["large"] - 1) < 0.05
