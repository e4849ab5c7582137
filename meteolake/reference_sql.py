"""Reference SQL for queries whose result plain SQL can state.

Each ``plans/<name>.sql`` file computes the same result as the job of that
name, written independently in portable SQL (DuckDB dialect) over the input
tables registered as views under their own names.  The test suite runs both
and compares them.  Approximate jobs have ``<name>.exact.sql`` instead:
the exact answer their tests allow a stated error around.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for queries whose result SQL states exactly."""
    folder = resources.files("meteolake.plans")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir()
            if p.name.endswith(".sql") and p.name.count(".") == 1}


def exact_sql(name: str) -> str:
    """Exact SQL for an approximate query (``<name>.exact.sql``); its result
    bounds what the approximate job may return."""
    return resources.files("meteolake.plans").joinpath(f"{name}.exact.sql").read_text()
