"""Every job with a reference SQL file returns exactly that SQL's rows.

Run over the regular tables and over the odd copy (nulls, repeated rows,
repeated keys, malformed times and bodies).
"""

from __future__ import annotations

import pytest

from playlens import jobs, sql
from tests.compare import assert_same_rows

ORDERED = {"embed_url_counts", "preview_by_key"}
JOBS = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, which):
    root = f"{data_dir}/{which}"
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, sql.load(name), ordered=name in ORDERED)
