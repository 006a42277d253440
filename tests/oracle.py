"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime
import os

import duckdb

TABLES = ["shoppers", "products", "branches", "calendar_days", "store_sales", "sales_staging",
          "food_menu", "food_orders", "landed_csv"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def as_bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(df, con, sql):
    got = as_bag(tuple(r) for r in df.collect())
    expected = as_bag(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
