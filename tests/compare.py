"""Comparing a Spark result with equivalent SQL run by DuckDB over the same tables."""

import math
import os

import duckdb

TABLES = ("source_files", "staging_lines", "staging_meta", "source_catalog", "records", "module_aliases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str, drop: tuple[str, ...] = ()):
    cols = [c for c in df.columns if c not in drop]
    got = rows_of(tuple(r[c] for c in cols) for r in df.collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = rows_of(tuple(r[names.index(c)] for c in cols) for r in res.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
