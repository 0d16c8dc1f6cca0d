"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

SOURCES = ("points_txn", "txn_lines", "members", "member_changes", "products", "shop_lines")


def duck(folder: str):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql):
    expected = con.execute(sql).fetchdf()
    assert list(expected.columns) == spark_df.columns
    got = rows(tuple(r) for r in spark_df.collect())
    want = rows(expected.itertuples(index=False, name=None))
    assert len(got) == len(want)
    assert got == want
