"""Rankings of style weeks.

A style's rank is its row number within its brand and week by net amount,
highest first, NULL amounts first (as SQL ``DESC`` orders them), ties broken
by style code with a NULL style last.  Zero and negative amounts are ranked
too.

The best styles come from a window, of which each task passes on only its own
best ``n``.  Full rankings split a large brand week over many tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchwise.session import shared_dir


def rank_order(amount: str = "sale_amt", style: str = "style_cd") -> list[Column]:
    return [F.desc_nulls_first(amount), F.asc_nulls_last(style)]


def rank_all_styles(
    style_week: DataFrame,
    partition: Sequence[str] = ("brd_cd", "end_dt"),
    amount: str = "sale_amt",
    name: str = "ranking",
) -> DataFrame:
    """Number every style within its partition, a large one in several tasks.

    Rows are split into ranges of brand, week and rank order.  Each range
    numbers its own rows and adds the rows that the same brand week has in
    earlier ranges.  The ranges are stored first, so that counting and
    numbering see the same ones.
    """
    shared_dir(style_week.sparkSession)
    order = rank_order(amount)
    ranges = (
        style_week.repartitionByRange(*[F.asc(c) for c in partition], *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # At most one brand week runs on from one range into the next, so this
    # table has fewer rows than there are ranges and can be broadcast.
    before = (
        ranges.groupBy(*partition, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("*", F.sum("_rows").over(earlier).alias("_before"))
        .filter(F.col("_before").isNotNull())
        .select(*[F.col(c).alias(f"_{c}") for c in partition], F.col("_range").alias("_in"), "_before")
    )
    same = F.col("_range") == F.col("_in")
    for c in partition:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.row_number().over(Window.partitionBy(*partition, "_range").orderBy(*order))
    return (
        ranges.withColumn(name, within.cast("long"))
        .join(F.broadcast(before), same, "left")
        .select(*style_week.columns, (F.col(name) + F.coalesce("_before", F.lit(0))).alias(name))
    )


def rank_styles(
    style_week: DataFrame,
    partition: Sequence[str] = ("brd_cd", "end_dt"),
    amount: str = "sale_amt",
    name: str = "ranking",
) -> DataFrame:
    """Number styles within their partition, for callers that keep only the first few."""
    w = Window.partitionBy(*partition).orderBy(*rank_order(amount))
    return style_week.withColumn(name, F.row_number().over(w).cast("long"))


def top_styles(
    style_week: DataFrame,
    n: int,
    partition: Sequence[str] = ("brd_cd", "end_dt"),
    amount: str = "sale_amt",
    name: str = "ranking",
) -> DataFrame:
    """The ``n`` best styles of each partition.

    Filtering the row number right after the window lets Spark keep only
    the top ``n`` per partition in each task before the shuffle.
    """
    return rank_styles(style_week, partition, amount, name).filter(F.col(name) <= n)
