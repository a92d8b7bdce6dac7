"""Streaming ingestion of weekly sales files with validation and quarantine.

The source folder is read as a stream with the declared schema, oldest
files first.  Valid rows are appended to a Parquet file sink partitioned by
week (late rows land in their own week); invalid rows go to a quarantine file sink with their reason.
File sinks commit each micro-batch in their own log, and the checkpoints
record which source files were consumed, so a stopped job resumes without
losing or repeating rows.  Late rows are kept: nothing is cut off by age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchwise.plans.curation import quarantine_schema, weekly_sales_rules, with_reason
from merchwise.schemas import WEEKLY_SALES


def read_sales_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly sales files under ``source`` as a stream, in arrival order."""
    reader = spark.readStream.schema(WEEKLY_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_weekly_sales_ingest(
    spark: SparkSession,
    source: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the two sinks; with ``available_now`` they stop once caught up."""
    tagged = with_reason(read_sales_stream(spark, source, max_files_per_trigger), weekly_sales_rules())
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    valid = (
        tagged.filter(F.col("reason").isNull())
        .drop("reason")
        # Otherwise every task sorts all the rows it reads and writes a file for each week.
        .hint("rebalance", "end_dt")
        .writeStream.format("parquet")
        .partitionBy("end_dt")
        .option("checkpointLocation", f"{checkpoint_root}/valid")
        .trigger(**trigger)
        .start(valid_path)
    )
    quarantine = (
        tagged.filter(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    return [valid, quarantine]


def read_ingested(spark: SparkSession, valid_path: str) -> DataFrame:
    """Rows committed by the valid-row sink (its log hides unfinished batches)."""
    return spark.read.schema(WEEKLY_SALES).parquet(valid_path).select(*WEEKLY_SALES.fieldNames())


def read_quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = quarantine_schema(WEEKLY_SALES)
    return spark.read.schema(schema).parquet(quarantine_path).select(*schema.fieldNames())
