"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import math

import duckdb

TABLES = ("telemetry", "distance_travelled", "responses", "alerts", "odometer_readings")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x == y:
                continue
            if isinstance(x, str) or isinstance(y, str):
                return False
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql, data_dir, columns=None):
    """Returns a list of differences (empty when the results match as multisets)."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    diffs = []
    if len(got) != len(want):
        diffs.append(f"row count {len(got)} != {len(want)}")
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        if not rows_equal(g, w):
            diffs.append(f"spark {g} != sql {w}")
            if len(diffs) > 10:
                break
    return diffs
