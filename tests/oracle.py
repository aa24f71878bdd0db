"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, float_digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.{float_digits}g}"))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x, float_digits) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _canon(x, float_digits)) for k, x in v.items())))
    return ("s", str(v))


def _strip_floats(c):
    if c[0] == "f":
        return ("f",)
    if c[0] == "l":
        return ("l", tuple(_strip_floats(x) for x in c[1]))
    return c


def _floats(c, out):
    if c[0] == "f":
        out.append(c[1])
    elif c[0] == "l":
        for x in c[1]:
            _floats(x, out)
    return out


def canon_rows(rows, float_digits: int = 12) -> Counter:
    return Counter(tuple(_canon(v, float_digits) for v in row) for row in rows)


def _tolerant_equal(a: Counter, b: Counter, rel: float) -> bool:
    """Bags equal when doubles may differ in their last digits."""
    def group(bag):
        g: dict = {}
        for row, n in bag.items():
            key = tuple(_strip_floats(c) for c in row)
            vals = tuple(v for c in row for v in _floats(c, []))
            g.setdefault(key, []).extend([vals] * n)
        return g

    ga, gb = group(a), group(b)
    if ga.keys() != gb.keys():
        return False
    for key, va in ga.items():
        vb = gb[key]
        if len(va) != len(vb):
            return False
        for x, y in zip(sorted(va), sorted(vb)):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, tables_dir: str, sql: str, rel: float = 1e-6) -> int:
    """Assert equal column names and equal bags of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} vs sql {d_cols}"
    s, d = canon_rows(s_rows), canon_rows(d_rows)
    if s != d and not _tolerant_equal(s, d, rel):
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s.values())} vs sql {sum(d.values())}\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
    return len(s_rows)
