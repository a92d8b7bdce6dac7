"""Partitioned Parquet tables whose partitions are replaced as a whole.

Spark's dynamic partition overwrite puts new files in place only when a job has
succeeded, so a failed run changes nothing and running again gives the same
table.  Two things go beyond it:

* That overwrite leaves a partition alone if it gets no rows.  Each replaced
  partition therefore gets one placeholder row, which reads leave out, so a
  partition without rows is cleared.
* Storage turns empty text in a partition column into NULL.  Text is stored
  behind a mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchwise.session import shared_dir

# False for placeholders.
HELD = T.StructField("holds_row", T.BooleanType())
# The only partition of a table without partition columns.
WHOLE = T.StructField("whole_table", T.IntegerType())
# Stands before every text partition value on storage.
MARK = "_"


class PublishedTable:
    """A table under ``root`` with a fixed schema and partition columns."""

    def __init__(self, root: str, schema: T.StructType, partition_cols: Sequence[str] = ()):
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)
        missing = [c for c in self.partition_cols if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"partition columns {missing} are not in the schema")

    def _keys(self) -> list[T.StructField]:
        return [self.schema[c] for c in self.partition_cols] or [WHOLE]

    def _text_keys(self, change) -> dict:
        """Each text partition column after ``change``."""
        return {k.name: change(F.col(k.name)) for k in self._keys() if k.dataType == T.StringType()}

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """All stored rows, placeholders included; None if nothing was ever written."""
        others = [f for f in self.schema.fields if f.name not in self.partition_cols]
        try:
            rows = spark.read.schema(T.StructType([*others, HELD, *self._keys()])).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return rows.withColumns(self._text_keys(lambda c: F.substring(c, len(MARK) + 1, 2**30)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the table (empty with the schema if never written)."""
        rows = self._stored(spark)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return rows.filter(HELD.name).select(*self.schema.fieldNames())

    def replace_partitions(self, df: DataFrame, keys: DataFrame) -> None:
        """Replace the partitions listed in ``keys`` by the rows of ``df``, which all belong there.

        Listed partitions without rows become empty; partitions not listed keep
        their rows.  If ``df`` reads this table, checkpoint it first.
        """
        if not self.partition_cols:
            raise ValueError("replace_partitions needs partition columns")
        self._write(df, keys.select(*self.partition_cols).distinct())

    def replace_all(self, df: DataFrame) -> None:
        """Replace the whole table by ``df``; if that reads this table, checkpoint it first."""
        if not self.partition_cols:
            self._write(df, df.sparkSession.range(1))
            return
        stored = self._stored(df.sparkSession)
        keys = df if stored is None else stored
        self._write(df, keys.select(*self.partition_cols).distinct())

    def _by_partition(self, rows: DataFrame, partitions: int) -> DataFrame:
        """Bring the rows of a partition to the same writer, so that it is one file and not one per task.

        Many partitions are dealt out to all writers, since most of the time goes
        into making their files.  With few, adaptive execution splits a large one
        across writers.  Streams run without it, and would ignore that hint.
        """
        conf, names = rows.sparkSession.conf, [k.name for k in self._keys()]
        writers = int(conf.get("spark.sql.shuffle.partitions"))
        if partitions >= writers or (self.partition_cols and conf.get("spark.sql.adaptive.enabled") == "false"):
            return rows.repartition(writers, *names)
        return rows.hint("rebalance", *names)

    def _write(self, df: DataFrame, keys: DataFrame) -> None:
        shared_dir(df.sparkSession)
        keys = keys.checkpoint()
        names = [k.name for k in self._keys()]
        whole = {} if self.partition_cols else {WHOLE.name: F.lit(0)}
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows = rows.withColumns({HELD.name: F.lit(True), **whole})
        placeholders = keys.select(
            *[
                F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.schema.fields
            ]
        ).withColumns({HELD.name: F.lit(False), **whole})
        stored = rows.unionByName(placeholders).withColumns(self._text_keys(lambda c: F.concat(F.lit(MARK), c)))
        (
            self._by_partition(stored, keys.count())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*names)
            .parquet(self.root)
        )
