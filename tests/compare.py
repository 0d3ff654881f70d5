"""Order-insensitive comparison of a Spark result with a DuckDB statement.

Rows are grouped by their exact (non-floating) fields; within a group the
floating fields are compared with a tolerance, since summation order may
differ between the engines.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

TABLES = (
    "programmes listing_pages fetch_log media_files recordings frames asr_outputs "
    "token_vocab arpa_lines decoder_steps decoder_prompts"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _is_float(v) -> bool:
    if isinstance(v, float):
        return True
    return isinstance(v, (list, tuple)) and any(isinstance(x, float) for x in v)


def _exact(v):
    if isinstance(v, list):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        if a is None or b is None or len(a) != len(b):
            return False
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _split(rows):
    groups = defaultdict(list)
    for r in rows:
        key = tuple(None if _is_float(v) else _exact(v) for v in r)
        groups[key].append(tuple(v for v in r if _is_float(v)))
    return groups


def _sort_key(fl):
    out = []
    for v in fl:
        if isinstance(v, (list, tuple)):
            out.append((len(v), tuple(0.0 if x is None or math.isnan(x) else x for x in v[:8])))
        else:
            out.append((0, (0.0 if v is None or math.isnan(v) else v,)))
    return out


def assert_same(spark_df, con, sql: str, tol: float = 1e-6) -> int:
    cols = spark_df.columns
    rel = con.sql(sql)
    assert sorted(rel.columns) == sorted(cols), (rel.columns, cols)
    quoted = ", ".join('"' + c + '"' for c in cols)
    expected = con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    e, g = _split(expected), _split(got)
    missing = [k for k in e if k not in g or len(g[k]) != len(e[k])]
    extra = [k for k in g if k not in e]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected\nmissing: {str(missing[:3])[:1500]}\n"
        f"extra: {str(extra[:3])[:1500]}"
    )
    for k, fl in e.items():
        a = sorted(fl, key=_sort_key)
        b = sorted(g[k], key=_sort_key)
        for x, y in zip(a, b):
            assert all(_close(p, q, tol) for p, q in zip(x, y)), (k, str(x)[:500], str(y)[:500])
    return len(got)
