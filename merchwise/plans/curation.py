"""Curation of loaded data: validation with quarantine, latest-version merges
and the incrementally refreshed style-week mart.

All writes go through ``PublishedTable``: a merge replaces exactly the
partitions its batch touches, a failed run changes nothing, and applying the
same batch again gives the same table.  Merged rows are stored in a checkpoint
before they replace those they were made from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchwise.operators.aggregates import latest_per_key, style_week_rollup
from merchwise.operators.joins import join_sales_products
from merchwise.plans.quality import clean_code
from merchwise.schemas import PRODUCTS, WEEKLY_SALES
from merchwise.sinks.published import PublishedTable

FACT_KEY = ("prdt_cd", "brd_cd", "end_dt")
FACT_PARTITIONS = ("end_dt", "brd_cd")

# Validation rules, checked in order; the first broken rule names the reason.
def weekly_sales_rules() -> list[tuple[str, Column]]:
    key_missing = F.col("prdt_cd").isNull() | F.col("brd_cd").isNull() | F.col("end_dt").isNull()
    return [("null key", key_missing), ("not sunday", F.dayofweek("end_dt") != 1)]


def style_images_rules() -> list[tuple[str, Column]]:
    return [("null url", F.col("resize_url").isNull())]


def purchase_orders_rules() -> list[tuple[str, Column]]:
    return [("null style", F.col("style_cd").isNull())]


def with_reason(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the first broken rule, or NULL for a valid row."""
    reason = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return df.withColumn("reason", reason)


def quarantine_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("reason", T.StringType())])


def validate_and_publish(
    df: DataFrame,
    schema: T.StructType,
    rules: Sequence[tuple[str, Column]],
    valid: PublishedTable,
    quarantine: PublishedTable,
) -> None:
    """Split rows by the rules; publish valid rows and quarantined rows with a reason.

    ``df`` is already checked against ``schema``.  Each output is one
    filtered pass over the input: reading the input twice costs less than
    materialising a tagged copy of all of it.
    """
    tagged = with_reason(df.select(*[f.name for f in schema.fields]), rules)
    valid.replace_all(tagged.filter(F.col("reason").isNull()).drop("reason"))
    quarantine.replace_all(tagged.filter(F.col("reason").isNotNull()))


def touched_partitions(keys: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column]:
    """The distinct partition keys of a batch, and a static filter covering them.

    The keys are partition metadata - at most weeks x brands rows - so they
    are fetched to the driver and turned into IN-lists that Spark uses to
    prune partitions before listing and reading any files.  The semi-join
    on the exact keys then drops the combinations the IN-lists let through.
    """
    distinct = keys.select(*columns).distinct()
    rows = distinct.collect()
    cond = F.lit(True)
    for i, c in enumerate(columns):
        values = sorted({r[i] for r in rows if r[i] is not None})
        cond = cond & F.col(c).isin(values)
    return distinct, cond


def weekly_sales_table(root: str) -> PublishedTable:
    return PublishedTable(root, WEEKLY_SALES, FACT_PARTITIONS)


def merge_weekly_sales(spark: SparkSession, curated: PublishedTable, batch: DataFrame) -> None:
    """Merge a load batch into the curated fact: the latest ``load_ts`` per key wins.

    Rows without a full key are left out.  Only the week-brand partitions
    the batch touches are read and replaced.
    """
    rows = batch.select(*curated.schema.fieldNames()).filter(
        F.col("prdt_cd").isNotNull() & F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()
    )
    touched, prune = touched_partitions(rows, FACT_PARTITIONS)
    existing = curated.read(spark).filter(prune).join(touched, list(FACT_PARTITIONS), "left_semi")
    merged = latest_per_key(existing.unionByName(rows), FACT_KEY, ["load_ts"])
    curated.replace_partitions(merged.checkpoint(), touched)


def products_table(root: str) -> PublishedTable:
    return PublishedTable(root, PRODUCTS)


def merge_products(spark: SparkSession, master: PublishedTable, delivery: DataFrame) -> None:
    """Merge a product-master delivery: the version with the latest ``upd_ts`` wins.

    Versions are never merged column by column, so a NULL in the latest
    version stays NULL.  The master is a dimension and is rewritten whole.
    """
    rows = delivery.select(*master.schema.fieldNames()).filter(F.col("prdt_cd").isNotNull())
    merged = latest_per_key(master.read(spark).unionByName(rows), ["prdt_cd"], ["upd_ts"])
    master.replace_all(merged.checkpoint())


def merge_product_versions(spark: SparkSession, versions: PublishedTable, delivery: DataFrame) -> None:
    """Add a delivery to the stored product versions, in whatever order deliveries come.

    Exact copies count once.  All versions are kept, also those that change
    nothing: one that arrives late may still come between two of them.
    """
    rows = delivery.select(*versions.schema.fieldNames()).filter(F.col("prdt_cd").isNotNull())
    versions.replace_all(versions.read(spark).unionByName(rows).distinct().checkpoint())


def product_periods(versions: DataFrame) -> DataFrame:
    """The period in which each version of a product was valid.

    A version equal to the one before it starts no new period.  ``valid_to`` is
    the start of the next period, NULL for the last.
    """
    order = Window.partitionBy("prdt_cd").orderBy("upd_ts")
    others = [c for c in versions.columns if c not in ("prdt_cd", "upd_ts")]
    values = F.struct(*others)
    # Versions with the same time count as one: the one with the greatest values.
    single = latest_per_key(versions, ["prdt_cd", "upd_ts"], others)
    starts = (
        single.withColumn("_before", F.lag(values).over(order))
        .filter(~values.eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("upd_ts").over(order))
    )
    return starts.select("prdt_cd", F.col("upd_ts").alias("valid_from"), "valid_to", *others)


REPAIRS = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def repaired_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows with a full key, with ``new_<column>`` for each repaired key column.

    A product code that the master does not know is trimmed and upper-cased if
    the master knows that form.  Brand codes are always cleaned so, and dates
    move to the Sunday that ends their week.
    """
    codes = products.select(F.col("prdt_cd").alias("code")).dropna().distinct()
    exact, clean = codes.withColumnRenamed("code", "exact"), codes.withColumnRenamed("code", "clean")
    known = (
        sales.dropna(subset=list(FACT_KEY))
        .join(exact, F.col("prdt_cd") == F.col("exact"), "left")
        .join(clean, clean_code(F.col("prdt_cd")) == F.col("clean"), "left")
    )
    return known.select(
        *sales.columns,
        F.coalesce("exact", "clean", "prdt_cd").alias("new_prdt_cd"),
        clean_code(F.col("brd_cd")).alias("new_brd_cd"),
        F.date_add("end_dt", (8 - F.dayofweek("end_dt")) % 7).alias("new_end_dt"),
    )


def repair_record(repaired: DataFrame) -> DataFrame:
    """Every changed value of ``repaired_sales`` with its old and new form, and its rows."""
    values = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("old_value"),
                F.col(f"new_{c}").cast("string").alias("new_value"),
            )
            for c in FACT_KEY
        )
    )
    return (
        repaired.select(F.explode(F.filter(values, lambda v: v.old_value != v.new_value)).alias("change"))
        .groupBy("change")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("change.*", "rows")
    )


MART_PARTITIONS = ("end_dt", "brd_cd")
LANDING_PARTITION = "end_dt"


class StyleWeekMart:
    """A stored brand x style x week mart kept current batch by batch.

    Loaded batches land in a published table keyed by batch id; each refresh
    recomputes only the (week, brand) partitions its batch touches, from all
    rows loaded so far for those partitions.
    """

    def __init__(self, root: str, mart_schema: T.StructType):
        # Landed rows are partitioned by week and batch: a refresh replaces
        # exactly its own batch's partitions and reads back only the weeks
        # it touches (brands are then pruned inside the Parquet files).
        self.landing = PublishedTable(
            f"{root.rstrip('/')}/landing",
            T.StructType(WEEKLY_SALES.fields + [T.StructField("batch_id", T.StringType())]),
            [LANDING_PARTITION, "batch_id"],
        )
        self.mart = PublishedTable(f"{root.rstrip('/')}/mart", mart_schema, MART_PARTITIONS)

    def refresh(
        self, spark: SparkSession, batch_id: str, batch: DataFrame, products: DataFrame
    ) -> None:
        rows = batch.select(*WEEKLY_SALES.fieldNames()).withColumn("batch_id", F.lit(batch_id))
        self.landing.replace_partitions(rows, rows.select(LANDING_PARTITION, "batch_id").distinct())
        touched, prune = touched_partitions(
            rows.filter(F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()), MART_PARTITIONS
        )
        loaded = (
            self.landing.read(spark).filter(prune).join(touched, list(MART_PARTITIONS), "left_semi")
        )
        rollup = style_week_rollup(join_sales_products(loaded, products))
        self.mart.replace_partitions(rollup, touched)

    def rebuild(self, spark: SparkSession, products: DataFrame) -> None:
        """Recompute the whole mart, e.g. after the product master changed."""
        loaded = self.landing.read(spark).filter(
            F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()
        )
        self.mart.replace_all(style_week_rollup(join_sales_products(loaded, products)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.mart.read(spark)
