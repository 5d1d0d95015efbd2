"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("main_text", "lookup_text", "action_topic", "ioc_patterns", "ioc_rule_terms", "inventory_days",
          "delivered_files")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits=9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql, label=""):
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
                             f"only in spark: {only_a}\nonly in duckdb: {only_b}")
