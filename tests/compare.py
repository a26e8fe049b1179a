"""Comparing Spark results with DuckDB statements over the same parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = ("sales_history", "scoring_requests", "outlets", "products", "csv_deliveries")


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, key_cols=None):
    """Multiset equality, floats within a relative tolerance.  Rows are matched
    on their non-float values (or on ``key_cols`` positions)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"

    def k(row):
        idx = key_cols if key_cols is not None else [i for i, v in enumerate(row) if not isinstance(v, float)]
        return _key([row[i] for i in idx])

    a.sort(key=k)
    b.sort(key=k)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            assert _close(va, vb, rel), f"spark {ra} != duckdb {rb}"
