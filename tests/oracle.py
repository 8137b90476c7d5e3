"""Compare a Spark result with DuckDB SQL over the same landed tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("observations", "landed_pages", "request_specs", "positions", "section_periods",
          "periods", "year_dictionary", "areas", "flags", "presentations", "run_budgets",
          "fetch_attempts")


def duck(landing_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.3e}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(tuple(_coarse(v) for v in r)))


def _close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql, columns=None, rel_tol=1e-6):
    cols = columns or spark_df.columns
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = normalized(tuple(r[i] for i in idx) for r in want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel_tol)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ; first (got, expected): {bad[:3]}")
