"""Shared test helpers: DuckDB runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("weekly_sales", "products", "style_images", "purchase_orders")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, sf_dir: str, sql: str):
    cols, expected = duck(sf_dir, sql)
    assert df.columns == cols
    got = rows(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing)[:3]}; extra {list(extra)[:3]}"
    )
