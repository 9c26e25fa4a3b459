"""Reference SQL of the jobs, one ``<job>.sql`` file per job.

Each file is a DuckDB query over the landed tables, registered as views
under their table names, that states the rows the job must return.  The
tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name.removesuffix(".sql")] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
