"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

TABLES = ["sensor_registry", "readings", "reading_arrivals", "reading_lines", "registry_lines", "slot_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else "nan") for x in row)


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a, rel)
    if isinstance(a, tuple) or isinstance(b, tuple):
        return _norm(a) == _norm(b)
    return a == b


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists (as multisets unless ``ordered``), floats approximately."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"

    def prep(rows):
        out = [tuple(_norm(x) for x in r) for r in rows]
        return out if ordered else sorted(out, key=_rounded_key)

    a, b = prep(spark_rows), prep(duck_rows)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs: spark {x} vs duckdb {y}"
    return True, ""


def _rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, round(x, 6), ""))
        elif isinstance(x, tuple):
            out.append((2, 0.0, "nan"))
        elif x is None:
            out.append((0, 0.0, ""))
        else:
            out.append((3, 0.0, str(x)))
    return tuple(out)


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, duck = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    spark_rows = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(spark_rows, duck, ordered=ordered)
    assert ok, msg


def assert_same_rows(df, other) -> None:
    assert df.columns == other.columns, f"columns differ: {df.columns} vs {other.columns}"
    ok, msg = rows_equal([tuple(r) for r in df.collect()], [tuple(r) for r in other.collect()])
    assert ok, msg
