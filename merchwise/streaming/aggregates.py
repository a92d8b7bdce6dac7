"""Running aggregates over the weekly sales stream.

Sales rows keep arriving late and restated, so there is no watermark and no
age cut-off: the aggregation state keeps every key (use the RocksDB state
store on a cluster).  The query runs in update mode: a micro-batch yields the
new totals of the keys it changed, which replace the stored ones.  A replayed
batch replaces them by the same totals instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from merchwise.functions.arith import net_sum
from merchwise.operators.aggregates import NET_PAIRS, latest_per_key
from merchwise.operators.joins import join_sales_products
from merchwise.operators.ranking import top_styles
from merchwise.sinks.published import PublishedTable
from merchwise.streaming.ingest import read_sales_stream

BATCH = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyedTotals:
    """The latest value of every key of a stream, published under ``root``.

    Stored by ``partition_col`` (e.g. the week) with the batch that last
    changed each key.  A batch merges its changes into the partitions it
    touches and replaces them, so the work of a batch does not grow with the
    number of batches before it.
    """

    def __init__(
        self, root: str, schema: T.StructType, keys: Sequence[str], partition_col: str = "end_dt"
    ):
        self.keys = list(keys)
        self.schema = schema
        self.partition_col = partition_col
        self.table = PublishedTable(
            root, T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]), [partition_col]
        )

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        rows = updates.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id).cast("long"))
        touched = rows.select(self.partition_col).distinct()
        # Partition keys are few; as a list they prune the files read back.
        values = [r[0] for r in touched.collect()]
        held = self.table.read(spark).filter(F.col(self.partition_col).isin(values))
        merged = latest_per_key(held.unionByName(rows), self.keys, [BATCH])
        self.table.replace_partitions(merged.checkpoint(), touched)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest value of every key."""
        return self.table.read(spark).drop(BATCH)


STYLE_WEEK_TOTALS = T.StructType(
    [
        T.StructField("brd_cd", T.StringType()),
        T.StructField("style_cd", T.StringType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("sale_amt", T.LongType()),
        T.StructField("sale_qty", T.LongType()),
    ]
)
TOP_TEN = T.StructType(
    [
        T.StructField("brd_cd", T.StringType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("ranking", T.LongType()),
        T.StructField("style_cd", T.StringType()),
        T.StructField("sale_amt", T.LongType()),
    ]
)
LATE_ROWS = T.StructType(
    [
        T.StructField("brd_cd", T.StringType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_delay_days", T.LongType()),
    ]
)


def _prefer_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def _start(
    updates: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class StyleWeekStream:
    """Brand x style x week net sales and units, and each brand week's top ten.

    Under ``root``: ``totals`` (of every style week), ``top_ten`` (the
    top ten of every brand in each week a batch touched, replacing that week)
    and ``checkpoint``.
    """

    def __init__(self, root: str, n: int = 10):
        self.root = root.rstrip("/")
        self.n = n
        self.totals = KeyedTotals(f"{self.root}/totals", STYLE_WEEK_TOTALS, ["brd_cd", "style_cd", "end_dt"])
        self.top_ten = PublishedTable(f"{self.root}/top_ten", TOP_TEN, ["end_dt"])

    def start(
        self,
        spark: SparkSession,
        source: str,
        products: DataFrame,
        available_now: bool = True,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        _prefer_rocksdb(spark)
        sales = read_sales_stream(spark, source, max_files_per_trigger).filter(
            F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()
        )
        totals = join_sales_products(sales, products).groupBy("brd_cd", "style_cd", "end_dt").agg(
            net_sum(*NET_PAIRS["sale_amt"]).alias("sale_amt"),
            net_sum(*NET_PAIRS["sale_qty"]).alias("sale_qty"),
        )
        return _start(totals, self._handle, f"{self.root}/checkpoint", available_now)

    def _handle(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        try:
            self.totals.publish(updates, batch_id)
            # The touched weeks are partition keys (bounded by the weeks in
            # the data); as an IN-list they prune the updates read back.
            weeks = sorted(r[0] for r in updates.select("end_dt").distinct().collect())
            touched = spark.createDataFrame([(w,) for w in weeks], "end_dt date")
            current = self.totals.current(spark).filter(F.col("end_dt").isin(weeks))
            ranked = top_styles(current, self.n).select(*TOP_TEN.fieldNames())
            self.top_ten.replace_partitions(ranked, touched)
        finally:
            updates.unpersist()

    def read_totals(self, spark: SparkSession) -> DataFrame:
        return self.totals.current(spark)

    def read_top_ten(self, spark: SparkSession) -> DataFrame:
        return self.top_ten.read(spark)


def late_condition(days: int = 8):
    """Loaded later than ``end_dt + days`` at 00:00 UTC (time-zone independent)."""
    end_day = F.datediff("end_dt", F.lit("1970-01-01").cast("date"))
    return F.unix_micros("load_ts") > (end_day + days).cast("long") * 86_400_000_000


def delay_days():
    """Whole days from ``end_dt`` to the UTC date of ``load_ts``."""
    load_day = F.floor(F.unix_seconds("load_ts") / 86400)
    return (load_day - F.datediff("end_dt", F.lit("1970-01-01").cast("date"))).cast("long")


class LateRowsStream:
    """Per brand week, the rows that arrived more than ``days`` days after the week ended."""

    def __init__(self, root: str, days: int = 8):
        self.root = root.rstrip("/")
        self.days = days
        self.counts = KeyedTotals(f"{self.root}/late", LATE_ROWS, ["brd_cd", "end_dt"])

    def start(
        self,
        spark: SparkSession,
        source: str,
        available_now: bool = True,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        _prefer_rocksdb(spark)
        late = read_sales_stream(spark, source, max_files_per_trigger).filter(
            F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull() & late_condition(self.days)
        )
        counts = late.groupBy("brd_cd", "end_dt").agg(
            F.count(F.lit(1)).alias("late_rows"), F.max(delay_days()).alias("max_delay_days")
        )
        return _start(counts, self.counts.publish, f"{self.root}/checkpoint", available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.counts.current(spark)
