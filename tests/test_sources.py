"""Table scans: declared schemas, catalog sources and JDBC arguments."""

import pytest

from merchwise.schemas import PRODUCTS, SchemaMismatch, conform
from merchwise.sources import load_tables, scan_jdbc


def test_scans_return_declared_columns(spark, sf001):
    tables = load_tables(spark, sf001)
    assert tables.products.schema.fieldNames() == PRODUCTS.fieldNames()
    assert tables.weekly_sales.schema["load_ts"].dataType.typeName() == "timestamp"


def test_missing_column_fails_before_any_job(spark):
    df = spark.createDataFrame([("P1",)], "prdt_cd string")
    with pytest.raises(SchemaMismatch, match="missing column style_cd"):
        conform(df, PRODUCTS, "products")


def test_partitioned_jdbc_read_needs_bounds(spark):
    # Made-up address and credentials: the call must fail before connecting.
    with pytest.raises(ValueError, match="lower_bound"):
        scan_jdbc(
            spark, "jdbc:example://db/merch", "products", {"user": "u", "password": "p"},
            partition_column="tag_price", num_partitions=4,
        )
