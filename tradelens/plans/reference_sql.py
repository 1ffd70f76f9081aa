"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<query>.sql`` file beside the plan modules states, in DuckDB SQL over
the landed tables (registered as views under their names), what the job of
that name returns. ``star_views.sql`` defines the derived tables the bodies
share (typed flows, member codes, the fact and the world tables); it is
prepended to every body as common table expressions.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "star_views.sql"


def _read(name: str) -> str:
    return resources.files("tradelens.plans").joinpath(name).read_text(encoding="utf-8")


def compose(body: str) -> str:
    """A complete statement: the shared derived tables, then ``body``."""
    prelude = _read(PRELUDE).strip().rstrip(";")
    return f"{prelude}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS q"


def reference_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    out = {}
    for entry in sorted(resources.files("tradelens.plans").iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == PRELUDE:
            continue
        out[name[:-4]] = compose(entry.read_text(encoding="utf-8"))
    return out
