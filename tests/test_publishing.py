"""Published tables, ingestion with quarantine, snapshots and JSON export."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from merchwise.plans.best_sellers import best_sellers_for_brand
from merchwise.plans.curation import quarantine_schema, validate_and_publish, weekly_sales_rules
from merchwise.schemas import SchemaMismatch, WEEKLY_SALES, conform
from merchwise.sinks.published import PublishedTable
from tests.fixtures import  sales_row, other_measures

D = dt.date(2023, 3, 19)
SCHEMA = T.StructType(
    [T.StructField("as_of", T.DateType()), T.StructField("brd_cd", T.StringType()), T.StructField("v", T.LongType())]
)


def table(tmp_path, name="t"):
    return PublishedTable(str(tmp_path / name), SCHEMA, ["as_of", "brd_cd"])


def test_empty_table_reads_empty(spark, tmp_path):
    assert table(tmp_path).read(spark).count() == 0


def test_replace_partitions_clears_listed_and_keeps_others(spark, tmp_path):
    t = table(tmp_path)
    t.replace_all(spark.createDataFrame([(D, "M", 1), (D, "B", 2), (D, "M ", 3)], SCHEMA))
    keys = spark.createDataFrame([(D, "M"), (D, "C")], "as_of date, brd_cd string")
    t.replace_partitions(spark.createDataFrame([(D, "C", 9)], SCHEMA), keys)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(D, "B", 2), (D, "C", 9), (D, "M ", 3)]


def test_failed_run_changes_nothing(spark, tmp_path):
    t = table(tmp_path)
    t.replace_all(spark.createDataFrame([(D, "M", 1)], SCHEMA))
    failing = spark.createDataFrame([(D, "M", 0)], SCHEMA).select(
        "as_of", "brd_cd", F.expr("assert_true(v > 0)").cast("long").alias("v")
    )
    with pytest.raises(Exception):
        t.replace_partitions(failing, spark.createDataFrame([(D, "M")], "as_of date, brd_cd string"))
    assert [tuple(r) for r in t.read(spark).collect()] == [(D, "M", 1)]


def test_rewriting_the_same_rows_is_idempotent(spark, tmp_path):
    t = table(tmp_path)
    df = spark.createDataFrame([(D, "M", 1), (D, "M", 1)], SCHEMA)
    t.replace_all(df)
    t.replace_all(df)
    assert t.read(spark).count() == 2


def test_schema_check_rejects_fractional_measures(spark):
    bad = spark.createDataFrame([("P", 1.5)], "prdt_cd string, sale_nml_sale_amt_cns double")
    with pytest.raises(SchemaMismatch):
        conform(bad, WEEKLY_SALES, "weekly_sales")


def test_ingest_quarantines_with_reasons(spark, tmp_path):
    rows = [
        sales_row("A1", "M", D, other_measures(1, 1)),
        sales_row("A1", "M", D, other_measures(1, 1)),
        sales_row(None, "M", D, other_measures(1, 1)),
        sales_row("A1", "M", dt.date(2023, 3, 18), other_measures(1, 1)),
        sales_row("a1 ", "m", None, other_measures(1, 1)),
    ]
    df = spark.createDataFrame(rows, WEEKLY_SALES)
    valid = PublishedTable(str(tmp_path / "valid"), WEEKLY_SALES, ["end_dt", "brd_cd"])
    quarantine = PublishedTable(str(tmp_path / "q"), quarantine_schema(WEEKLY_SALES))
    for _ in range(2):
        validate_and_publish(df, WEEKLY_SALES, weekly_sales_rules(), valid, quarantine)
    assert valid.read(spark).count() == 2
    reasons = sorted(r["reason"] for r in quarantine.read(spark).collect())
    assert reasons == ["not sunday", "null key", "null key"]


def test_a_rerun_without_rows_leaves_none(spark, tmp_path):
    for t in (table(tmp_path), PublishedTable(str(tmp_path / "whole"), SCHEMA)):
        t.replace_all(spark.createDataFrame([(D, "M", 1), (None, "", 2), (D, None, 3)], SCHEMA))
        assert t.read(spark).count() == 3
        t.replace_all(spark.createDataFrame([(D, "B", 4)], SCHEMA))
        assert [tuple(r) for r in t.read(spark).collect()] == [(D, "B", 4)]
        t.replace_all(spark.createDataFrame([], SCHEMA))
        assert t.read(spark).count() == 0


def test_empty_text_and_missing_keys_are_partitions_of_their_own(spark, tmp_path):
    t = table(tmp_path)
    rows = [(D, "", 1), (D, None, 2), (None, "M", 3)]
    t.replace_all(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in t.read(spark).collect()} == set(rows)
    t.replace_partitions(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(D, None)], "as_of date, brd_cd string"))
    assert {tuple(r) for r in t.read(spark).collect()} == {rows[0], rows[2]}


def test_many_partitions_are_dealt_out_to_all_writers(spark, tmp_path):
    table = PublishedTable(str(tmp_path), T.StructType.fromDDL("week int, n long"), ["week"])
    df = spark.range(400).selectExpr("int(id % 40) AS week", "id AS n")
    table.replace_partitions(df, df)
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 1
    assert table.read(spark).count() == 400


def test_partitions_are_one_file_without_adaptive_execution(spark, tmp_path):
    table = PublishedTable(str(tmp_path), T.StructType.fromDDL("week int, n long"), ["week"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(0, 400, 1, 4).selectExpr("int(id % 3) AS week", "id AS n")
        table.replace_partitions(df, df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
