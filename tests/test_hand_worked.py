"""Small hand-worked tables for cases that the shared tables do not hold."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchwise.plans.clusters import sales_curve_clusters
from merchwise.plans.estimates import approx_distinct_styles
from merchwise.plans.forecast import demand_forecast
from merchwise.plans.quality import strip_whitespace
from merchwise.schemas import PRODUCTS, PURCHASE_ORDERS, SALES_MEASURES, STYLE_IMAGES, WEEKLY_SALES
from merchwise.sinks.published import PublishedTable
from merchwise.sources.tables import Tables
from merchwise.streaming.aggregates import late_condition

LOADED = dt.datetime(2024, 1, 1)


def tables(spark, sales, styles):
    """Tables of (product, brand, week, units) rows and a style for each product."""
    fact = [
        (p, b, w, *[u if m == "sale_nml_qty_cns" else 0 for m in SALES_MEASURES], "23S", LOADED)
        for p, b, w, u in sales
    ]
    master = [(p, s, p, "ACC", p, 100, "c", "d", "s", "i", "a", "x", LOADED) for p, s in styles.items()]
    return Tables(
        weekly_sales=spark.createDataFrame(fact, WEEKLY_SALES),
        products=spark.createDataFrame(master, PRODUCTS),
        style_images=spark.createDataFrame([], STYLE_IMAGES),
        purchase_orders=spark.createDataFrame([], PURCHASE_ORDERS),
    )


def test_steady_burst_and_yearly_styles_land_in_three_clusters(spark):
    weeks = [dt.date(2021, 1, 3) + dt.timedelta(days=7 * i) for i in range(156)]
    sales = []
    for n in range(4):
        sales += [(f"steady{n}", "M", w, 10 + n) for w in weeks]
        sales += [(f"burst{n}", "M", w, 50) for w in weeks[20 + 9 * n : 26 + 9 * n]]
        sales += [(f"yearly{n}", "M", w, 30) for w in weeks if w.month in (11, 12)]
    got = sales_curve_clusters(tables(spark, sales, {p: p for p, *_ in sales})).collect()
    assert {(r.style_cd[:-1], r["shape"]) for r in got} == {
        ("steady", "basic"), ("burst", "fad"), ("yearly", "seasonal"),
    }
    assert sum(r.total_units for r in got) == sum(u for *_, u in sales)


def test_forecast_keeps_sales_without_a_style(spark):
    as_of = dt.date(2023, 3, 19)
    sales = [(p, "M", as_of - dt.timedelta(days=7 * i), 7) for p in ("A", "B") for i in range(30)]
    got = demand_forecast(tables(spark, sales, {"A": "S", "B": None}), as_of).collect()
    assert {tuple(r) for r in got} == {("M", "S", 7.0), ("M", None, 7.0)}


def test_empty_codes_count_in_distinct_estimates(spark):
    got = approx_distinct_styles(tables(spark, [("", "M", dt.date(2023, 3, 19), 1)], {"": ""})).first()
    assert (got.products_est, got.styles_est) == (1, 1)


def test_half_a_second_late_is_late(spark):
    rows = [(dt.date(2023, 3, 19), t) for t in ("2023-03-27 00:00:00", "2023-03-27 00:00:00.5")]
    df = spark.createDataFrame(rows, "end_dt date, at string").withColumn("load_ts", F.to_timestamp("at"))
    assert [r[0] for r in df.orderBy("at").select(late_condition()).collect()] == [False, True]


def test_ideographic_spaces_are_white_space(spark):
    df = spark.createDataFrame([("　 A B 　",)], "c string")
    assert df.select(strip_whitespace(F.col("c"))).first()[0] == "A B"


@pytest.mark.parametrize("whole", [True, False])
def test_published_tables_keep_empty_null_and_padded_codes(spark, tmp_path, whole):
    schema = T.StructType.fromDDL("brd_cd string, week date, n long")
    week = dt.date(2023, 3, 19)
    rows = [(b, week, i) for i, b in enumerate(["", None, "M ", "M", "_", "a/b=c", "__HIVE_DEFAULT_PARTITION__"])]
    table = PublishedTable(str(tmp_path), schema, ["week", "brd_cd"])
    df = spark.createDataFrame(rows, schema)
    if whole:
        table.replace_all(df)
    else:
        table.replace_partitions(df, df)
    assert set(map(tuple, table.read(spark).collect())) == set(rows)
    table.replace_partitions(df.filter("n < 0"), df.filter("brd_cd = ''"))
    assert set(map(tuple, table.read(spark).collect())) == set(rows[1:])
