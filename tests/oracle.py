"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

REL_TOL = 1e-9


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-6)
    return a == b


def _rows_close(r1, r2) -> bool:
    return len(r1) == len(r2) and all(_close(a, b) for a, b in zip(r1, r2))


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def assert_same(spark_rows, duck_rows, ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _rows_close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False) -> list:
    cols, ref = duck(sql, data_dir)
    assert df.columns == cols, f"columns {df.columns} != reference {cols}"
    rows = [tuple(r) for r in df.collect()]
    assert_same(rows, ref, ordered=ordered)
    return rows


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)
