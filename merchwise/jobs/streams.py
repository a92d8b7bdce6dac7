"""Streaming jobs over the weekly sales table.

Each job streams the files of ``<source>/weekly_sales.parquet`` until it has
caught up (an available-now trigger), then returns its result read back.
Run again with the same ``target`` to resume: the checkpoints under
``target`` remember what was consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchwise.session import new_work_path
from merchwise.sources.tables import scan_products, table_location
from merchwise.streaming.aggregates import LateRowsStream, StyleWeekStream
from merchwise.streaming.ingest import read_ingested, start_weekly_sales_ingest


def stream_location(source: str, name: str) -> str:
    """The table's location as a one-name glob pattern.

    A streaming file source lists a folder; written as a pattern the same
    location also works when the table is a single Parquet file.
    """
    location = table_location(source, name)
    return f"{location[:-1]}[{location[-1]}]"


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def weekly_sales_stream_ingest(
    spark: SparkSession, source: str, target: str | None = None, sales_path: str | None = None
) -> DataFrame:
    """Stream weekly sales files into a validated, partitioned sink plus a quarantine."""
    root = target or new_work_path(spark, "weekly_sales_stream")
    path = sales_path or stream_location(source, "weekly_sales")
    _await(
        start_weekly_sales_ingest(
            spark, path, f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoints"
        )
    )
    return read_ingested(spark, f"{root}/valid")


def _style_week_stream(spark, source, target, sales_path) -> StyleWeekStream:
    stream = StyleWeekStream(target or new_work_path(spark, "style_week_stream"))
    path = sales_path or stream_location(source, "weekly_sales")
    _await([stream.start(spark, path, scan_products(spark, source))])
    return stream


def stream_style_week_totals(
    spark: SparkSession, source: str, target: str | None = None, sales_path: str | None = None
) -> DataFrame:
    """Brand-style-week net sales and units kept current as rows stream in."""
    return _style_week_stream(spark, source, target, sales_path).read_totals(spark)


def stream_current_week_top_ten(
    spark: SparkSession, source: str, target: str | None = None, sales_path: str | None = None
) -> DataFrame:
    """Each brand's top ten styles of every week, kept current as rows stream in."""
    return _style_week_stream(spark, source, target, sales_path).read_top_ten(spark)


def stream_late_rows(
    spark: SparkSession, source: str, target: str | None = None, sales_path: str | None = None
) -> DataFrame:
    """Rows per brand week that arrived more than eight days after the week ended."""
    stream = LateRowsStream(target or new_work_path(spark, "late_rows_stream"))
    path = sales_path or stream_location(source, "weekly_sales")
    _await([stream.start(spark, path)])
    return stream.read(spark)


STREAM_STYLE_WEEK_TOTALS_SQL = """
SELECT a.brd_cd, b.style_cd, a.end_dt,
       CAST(sum(a.sale_nml_sale_amt_cns + a.sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt,
       CAST(sum(a.sale_nml_qty_cns + a.sale_ret_qty_cns) AS BIGINT) AS sale_qty
FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL
GROUP BY a.brd_cd, b.style_cd, a.end_dt
"""

STREAM_CURRENT_WEEK_TOP_TEN_SQL = f"""
SELECT brd_cd, end_dt, ranking, style_cd, sale_amt FROM (
  SELECT brd_cd, end_dt, style_cd, sale_amt,
         CAST(row_number() OVER (PARTITION BY brd_cd, end_dt
              ORDER BY sale_amt DESC NULLS FIRST, style_cd ASC NULLS LAST) AS BIGINT) AS ranking
  FROM ({STREAM_STYLE_WEEK_TOTALS_SQL}))
WHERE ranking <= 10
"""

STREAM_LATE_ROWS_SQL = """
SELECT brd_cd, end_dt, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(CAST(timezone('UTC', load_ts) AS DATE) - end_dt) AS BIGINT) AS max_delay_days
FROM weekly_sales
WHERE brd_cd IS NOT NULL AND end_dt IS NOT NULL
  AND load_ts > timezone('UTC', CAST(end_dt + 8 AS TIMESTAMP))
GROUP BY brd_cd, end_dt
"""

WEEKLY_SALES_STREAM_INGEST_SQL = """
SELECT * FROM weekly_sales
WHERE prdt_cd IS NOT NULL AND brd_cd IS NOT NULL AND end_dt IS NOT NULL AND isodow(end_dt) = 7
"""
