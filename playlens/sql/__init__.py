"""Reference SQL for the jobs, one ``<job>.sql`` file each.

Each file is one DuckDB ``SELECT`` over the input tables registered as
views under their own names. It states what the job returns, and the test
suite compares every job with its file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
