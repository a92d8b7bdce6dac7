"""Scans of the four input tables with their declared schemas.

``source`` is either a folder holding ``<table>.parquet`` (a file or a
folder of part files, possibly partitioned) or ``catalog:<database>`` to read
managed tables through the session catalog.  Every scan checks the declared
schema and returns the declared columns, so later projections prune the
Parquet read down to the columns a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from merchwise.schemas import TABLE_SCHEMAS, conform

CATALOG_PREFIX = "catalog:"


def table_location(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source`` and check its declared schema."""
    schema = TABLE_SCHEMAS[name]
    if source.startswith(CATALOG_PREFIX):
        database = source[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{name}" if database else name)
    else:
        df = spark.read.parquet(table_location(source, name))
    return conform(df, schema, name)


def scan_weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    """The weekly sales and stock fact."""
    return read_table(spark, source, "weekly_sales")


def scan_products(spark: SparkSession, source: str) -> DataFrame:
    """The product master."""
    return read_table(spark, source, "products")


def scan_style_images(spark: SparkSession, source: str) -> DataFrame:
    """Images per style."""
    return read_table(spark, source, "style_images")


def scan_purchase_orders(spark: SparkSession, source: str) -> DataFrame:
    """Purchase order lines placed with manufacturers."""
    return read_table(spark, source, "purchase_orders")


@dataclass(frozen=True)
class Tables:
    """The four inputs of the merchandising jobs as lazy DataFrames."""

    weekly_sales: DataFrame
    products: DataFrame
    style_images: DataFrame
    purchase_orders: DataFrame


def load_tables(spark: SparkSession, source: str) -> Tables:
    """Scan all four inputs from one source."""
    return Tables(
        weekly_sales=scan_weekly_sales(spark, source),
        products=scan_products(spark, source),
        style_images=scan_style_images(spark, source),
        purchase_orders=scan_purchase_orders(spark, source),
    )
