"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import posixpath

import duckdb

from visitstar.schemas import RAW_TABLES


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = posixpath.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _coarse(x):
    if isinstance(x, float) and not isinstance(x, bool):
        return float(f"{x:.6g}") if x != 0 else 0.0
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    """Rows with numbers as floats, dates as text, sorted on a coarse key."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def assert_same(spark_df, con, sql: str) -> None:
    got = normalise(spark_df.collect())
    res = con.sql(sql)
    want = normalise(res.fetchall())
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in res.columns]
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not same_rows([g], [w])]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
