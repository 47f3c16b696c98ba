"""Compare Spark results with DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

from tests.conftest import STAR_TABLES


def duckdb_rows(tables_dir: str, sql: str, tables=STAR_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return ("v", v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return ("v", v)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    assert normalized(got) == normalized(expected)
