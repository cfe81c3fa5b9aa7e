"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb

# Results above this many rows are compared inside DuckDB instead of in Python.
LARGE_RESULT_ROWS = 50_000


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _connect(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = _connect(table_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _normalised(con, relation: str) -> str:
    """A projection of ``relation`` with doubles rounded and zoned timestamps made plain."""
    parts = []
    for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall():
        q = f'"{name}"'
        if kind in ("DOUBLE", "FLOAT"):
            parts.append(f"round({q}, 6) AS {q}")
        elif kind.startswith("TIMESTAMP"):
            parts.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        else:
            parts.append(q)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def _assert_same_in_duckdb(df, table_dir: str, sql: str) -> None:
    out = os.path.join(tempfile.mkdtemp(prefix="compare-"), "result")
    df.write.parquet(out)
    con = _connect(table_dir)
    con.execute(f"CREATE TEMP VIEW spark_side AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP VIEW duck_side AS {sql}")
    s_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM spark_side").fetchall()]
    d_cols = [r[0] for r in con.execute("DESCRIBE SELECT * FROM duck_side").fetchall()]
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = _normalised(con, "spark_side"), _normalised(con, "duck_side")
    only_s = con.execute(f"SELECT * FROM ({s} EXCEPT ALL {d}) LIMIT 5").fetchall()
    only_d = con.execute(f"SELECT * FROM ({d} EXCEPT ALL {s}) LIMIT 5").fetchall()
    if only_s or only_d:
        n_s = con.execute("SELECT count(*) FROM spark_side").fetchone()[0]
        n_d = con.execute("SELECT count(*) FROM duck_side").fetchone()[0]
        raise AssertionError(f"{n_s} spark rows vs {n_d} duckdb rows; only spark {only_s}; only duckdb {only_d}")


def assert_same(df, table_dir: str, sql: str) -> None:
    if df.limit(LARGE_RESULT_ROWS + 1).count() > LARGE_RESULT_ROWS:
        _assert_same_in_duckdb(df, table_dir, sql)
        return
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(table_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; only spark {only_s}; only duckdb {only_d}")
