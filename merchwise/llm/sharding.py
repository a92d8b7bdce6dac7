"""Stable shards for growing tables by jump consistent hashing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The generator of the published algorithm (Lamping and Veach, 2014).
MULTIPLIER = 2862933555777941757
WORD = Decimal(2**64)
UNSIGNED = "decimal(20,0)"
# Rows of a shard are numbered in this many independent parts.
SLOT_PARTS = 4096


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit key.

    Needs no table of shards, and going from n to n + 1 shards moves only the
    rows that land in the new one.  A key jumps ahead about ln(``shards``)
    times; products need more than 64 bits, so they are taken as decimals.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        key = ((state.key * F.lit(MULTIPLIER) + F.lit(1)) % F.lit(WORD)).cast(UNSIGNED)
        high = ((key - key % F.lit(2**33)) / F.lit(2**33)).cast("double")
        ahead = F.floor((state.ahead + 1) * (F.lit(float(2**31)) / (high + 1)))
        moved = F.struct(state.ahead.alias("at"), ahead.alias("ahead"), key.alias("key"))
        return F.when(state.ahead < shards, moved).otherwise(state)

    unsigned = key.cast(UNSIGNED) + F.when(key < 0, F.lit(WORD)).otherwise(F.lit(0))
    start = F.struct(
        F.lit(-1).cast("long").alias("at"),
        F.lit(0).cast("long").alias("ahead"),
        unsigned.cast(UNSIGNED).alias("key"),
    )
    # Every jump moves at least one shard ahead, so ``shards`` jumps always end.
    few = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, 64))), start, jump)
    if shards <= 64:
        return few.at.cast("int")
    return (
        F.when(few.ahead >= shards, few.at)
        .otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(shards)), few, jump).at)
        .cast("int")
    )


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal documents into shards and number the rows of each shard.

    Returns the documents with ``shard``, ``slot`` (0, 1, 2, ... within the
    shard) and ``grown_shard``, the shard with one more shard; these replace
    columns of the same names, in capitals or not.  Only the id decides the shard: equal ids share
    one.  A NULL id is a key like any other.

    No task sees a whole shard: rows are numbered within ``SLOT_PARTS`` parts
    of it, and each part starts where the earlier ones end.
    """
    # Longer than any name in the table, so that no column is hidden.
    part, start, nth = ("_" * max(map(len, docs.columns)) + name for name in ("part", "start", "nth"))
    key = F.xxhash64(F.col(id_col))
    place = [
        jump_hash(key, shards).alias("shard"),
        F.pmod(F.hash(F.col(id_col)), F.lit(SLOT_PARTS)).alias(part),
    ]
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    rows = docs.select(*own, jump_hash(key, shards + 1).alias("grown_shard"), *place)
    starts = (
        docs.select(*place)
        .groupBy("shard", part)
        .agg(F.count(F.lit(1)).alias("rows"))
        .selectExpr(
            "shard",
            part,
            f"sum(rows) OVER (PARTITION BY shard ORDER BY {part}) - rows AS {start}",
        )
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = Window.partitionBy("shard", part).orderBy(id_col, F.octet_length(text), F.crc32(text))
    numbered = rows.withColumn(nth, F.row_number().over(order) - 1)
    return numbered.join(starts, ["shard", part]).select(
        *own,
        "shard",
        (F.col(start) + F.col(nth)).cast("long").alias("slot"),
        "grown_shard",
    )
