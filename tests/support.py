"""Test helpers: the landed-data folder, DuckDB views and frame comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

LANDED_TABLES = ["trade_flows", "country_codes", "bloc_members", "product_codes", "hs_sitc_map",
                 "tech_doc_lines", "hs_reference", "declared_totals"]


def data_dir(scale: str) -> str:
    """Folder of landed tables at ``scale`` ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per landed table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0, ""))
        elif isinstance(v, bool):
            key.append((1, int(v), ""))
        elif isinstance(v, (int, float)):
            key.append((1, float(f"{float(v):.5g}") if math.isfinite(v) else v, ""))
        else:
            key.append((2, 0, str(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
              rel: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two results as multisets of rows; empty when equal."""
    lc, lr = left
    rc, rr = right
    if lc != rc:
        return [f"columns differ: {lc} vs {rc}"]
    if len(lr) != len(rr):
        return [f"row counts differ: {len(lr)} vs {len(rr)}"]
    lr = sorted(lr, key=_sort_key)
    rr = sorted(rr, key=_sort_key)
    out = []
    for a, b in zip(lr, rr):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
