"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

class DuckTables:
    """DuckDB connections with each table of a data folder as a view."""

    def __init__(self):
        self._cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def con(self, data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in self._cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for path in glob.glob(os.path.join(data_dir, "*.parquet")):
                name = os.path.basename(path).removesuffix(".parquet")
                src = f"{path}/**/*.parquet" if os.path.isdir(path) else path
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
            self._cons[data_dir] = con
        return self._cons[data_dir]

    def rows(self, data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con(data_dir).execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.4g}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a == b:
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck: DuckTables, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Spark result and DuckDB result hold the same multiset of rows and the same columns."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck.rows(data_dir, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in srows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in drows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def parquet_files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))
    return [path]
