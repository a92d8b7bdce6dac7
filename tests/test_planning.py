"""Stock, order and price jobs on small hand-worked tables."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from merchwise.operators.ranking import rank_all_styles
from merchwise.plans import  quality
from merchwise.schemas import PRODUCTS, PURCHASE_ORDERS, STYLE_IMAGES, WEEKLY_SALES
from merchwise.sources.tables import Tables

AS_OF = dt.date(2023, 3, 19)
LOADED = dt.datetime(2024, 1, 1)
FACT = {f.name: 0 for f in WEEKLY_SALES} | {
    "prdt_cd": "P", "brd_cd": "M", "end_dt": AS_OF, "sesn": "23S", "load_ts": LOADED,
}
PRODUCT = {f.name: "x" for f in PRODUCTS} | {"prdt_cd": "P", "style_cd": "S", "tag_price": 100, "upd_ts": LOADED}
ORDER = {
    "po_no": 1, "style_cd": "S", "mfac_compy_nm": "Maker", "indc_dt_req": AS_OF + dt.timedelta(days=9),
    "po_cntry": "KR", "apv_dt": AS_OF, "ord_qty": 5,
}


def weeks_ago(n):
    return AS_OF - dt.timedelta(days=7 * n)


def table(spark, schema, default, rows):
    return spark.createDataFrame([tuple((default | r)[f.name] for f in schema) for r in rows], schema)


def tables(spark, sales=(), products=({},), orders=()):
    return Tables(
        weekly_sales=table(spark, WEEKLY_SALES, FACT, sales),
        products=table(spark, PRODUCTS, PRODUCT, products),
        style_images=spark.createDataFrame([], STYLE_IMAGES),
        purchase_orders=table(spark, PURCHASE_ORDERS, ORDER, orders),
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_to_date_ties_end_with_the_larger_returns(spark):
    sales = [{"ac_sale_ret_qty_cns": n} for n in (-4, -1, None)]
    got = quality.to_date_rebuild(table(spark, WEEKLY_SALES, FACT, sales))
    assert [r.loaded_ret for r in got.collect()] == [-1]


def test_a_dominant_brand_week_is_ranked_in_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        amounts = F.when(F.col("id") % 50 > 0, F.pmod(F.hash("id"), F.lit(300))).cast("long")
        week = spark.range(5000).select(
            F.when(F.col("id") < 20, "A").otherwise("M").alias("brd_cd"),
            F.lit(AS_OF).alias("end_dt"),
            F.when(F.col("id") != 77, F.format_string("%05d", "id")).alias("style_cd"),
            amounts.alias("sale_amt"),
        )
        ranked = rank_all_styles(week)
        tasks = ranked.select(F.spark_partition_id().alias("t")).distinct().count()
        got = {(r.brd_cd, r.style_cd): r.ranking for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for brand in "AM":
        styles = sorted(
            (r for r in week.collect() if r.brd_cd == brand),
            key=lambda r: (r.sale_amt is not None, -(r.sale_amt or 0), r.style_cd is None, r.style_cd or ""),
        )
        expected |= {(brand, r.style_cd): i for i, r in enumerate(styles, 1)}
    assert got == expected and tasks > 3
