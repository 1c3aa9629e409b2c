"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def spark_rows(df) -> Counter:
    return rows(df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows(con.execute(sql).fetchall())


def _key(row):
    return tuple("<float>" if isinstance(x, float) else repr(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: Counter, want: Counter) -> bool:
    """Multiset equality with a relative tolerance on floating-point fields."""
    if got == want:
        return True
    left = sorted(got.elements(), key=_key)
    right = sorted(want.elements(), key=_key)
    if len(left) != len(right):
        return False
    groups: dict = {}
    for r in left:
        groups.setdefault(_key(r), [[], []])[0].append(r)
    for r in right:
        groups.setdefault(_key(r), [[], []])[1].append(r)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        a.sort(key=repr)
        b.sort(key=repr)
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False
    return True


def assert_same(spark_df, con, sql: str) -> None:
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    if not same_rows(got, want):
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
