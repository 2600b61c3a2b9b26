"""Order-insensitive comparison of a Spark result with the same rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from givingscope import schemas

TABLES = list(schemas.INPUT_TABLES)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("num", "nan")
        return ("num", f)
    if v is None:
        return ("null", None)
    return ("str", str(v))


def _key(row):
    out = []
    for kind, v in row:
        if kind == "num" and isinstance(v, float):
            out.append((kind, f"{v:.6g}"))
        else:
            out.append((kind, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "num" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows_, max_report: int = 5):
    """Return a list of differences (empty when the two multisets of rows agree)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    if len(spark_rows) != len(duck_rows_):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows_)}")
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows_), key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: spark {ra} vs sql {rb}")
            if len(problems) >= max_report:
                break
    return problems
