"""Parallel reads of an input table from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``table`` in parallel; credentials come from the caller.

    With a numeric ``partition_column`` Spark issues ``num_partitions``
    range queries; the bounds only spread the work, so rows outside them are
    read too.  ``properties`` (user, password, driver) are handed to the JDBC
    driver and are neither logged nor stored with the result.  When
    ``schema`` is given, the result is cast to it so integers come back as
    long whatever width the database uses.
    """
    reader = spark.read
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        df = reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=dict(properties),
        )
    else:
        df = reader.jdbc(url, table, properties=dict(properties))
    if schema is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )
