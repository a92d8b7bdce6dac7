"""Data-quality checks and audits of the merchandising inputs.

They find the defects the reports are sensitive to: repeated and restated
fact rows, unknown or unclean codes, broken running totals and stock
identities, master products delivered twice, styles with conflicting kinds,
missing or repeated default images and manufacturer name variants.
Exact repeats are collapsed by a grouping on every column first (NULL
equals NULL there), which shrinks hot repeated rows before any other step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchwise.functions.arith import net
from merchwise.operators.aggregates import NET_PAIRS
from merchwise.schemas import SALES_MEASURES, WEEKLY_SALES

FACT_KEY = ("prdt_cd", "brd_cd", "end_dt")
FACT_COLUMNS = tuple(f.name for f in WEEKLY_SALES.fields)

WHITESPACE_EDGES = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def clean_code(c: Column) -> Column:
    """A code trimmed of white space and upper-cased."""
    return F.upper(strip_whitespace(c))


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct full row with ``copies``, the number of equal rows.

    Most rows occur once, so they are shuffled before they are counted: counting
    in the reading tasks too would hold all they read in memory.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).cast("long").alias("copies"))


def weekly_sales_dedup_exact(sales: DataFrame) -> DataFrame:
    """Collapse exact repeated fact rows and count their copies."""
    return distinct_rows_with_copies(sales.select(*FACT_COLUMNS))


def _key_not_null() -> Column:
    return F.col("prdt_cd").isNotNull() & F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()


def weekly_sales_validation_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How many fact rows break each data-quality rule; all seven rules always listed."""
    distinct = distinct_rows_with_copies(sales.select(*FACT_COLUMNS))
    null_measure = F.lit(False)
    for m in SALES_MEASURES:
        null_measure = null_measure | F.col(m).isNull()
    # All other rules need only the key and the number of its versions.
    by_key = distinct.groupBy(*FACT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.when(null_measure, F.col("copies")).otherwise(0)).alias("_null_measure"),
    )
    known = products.select(F.col("prdt_cd").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    rows = by_key.join(known, F.col("prdt_cd") == F.col("_known"), "left")
    copies = F.col("copies")

    def count_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    null_key = ~_key_not_null()
    unclean = (F.col("prdt_cd").isNotNull() & (F.col("prdt_cd") != clean_code(F.col("prdt_cd")))) | (
        F.col("brd_cd").isNotNull() & (F.col("brd_cd") != clean_code(F.col("brd_cd")))
    )
    totals = rows.agg(
        count_if(null_key).alias("null key"),
        count_if(F.col("end_dt").isNotNull() & (F.dayofweek("end_dt") != 1)).alias("not sunday"),
        F.coalesce(F.sum(F.when(F.coalesce(unclean, F.lit(False)), copies)), F.lit(0)).cast("long").alias(
            "unclean code"
        ),
        count_if(F.col("prdt_cd").isNotNull() & F.col("_known").isNull()).alias("unknown product"),
        F.coalesce(F.sum("_null_measure"), F.lit(0)).cast("long").alias("null measure"),
        F.coalesce(F.sum(copies - F.col("_versions")), F.lit(0)).cast("long").alias("exact repeat"),
        count_if(_key_not_null() & (F.col("_versions") >= 2)).alias("restated"),
    )
    rules = ["null key", "not sunday", "unclean code", "unknown product", "null measure",
             "exact repeat", "restated"]
    return totals.unpivot([], [F.col(f"`{r}`") for r in rules], "rule", "rows")


def restated_rows_audit(sales: DataFrame) -> DataFrame:
    """Keys loaded more than once with different figures, first and last net amount.

    Among versions loaded at the same first (or last) time the largest net
    amount counts, NULL only when all of them are NULL.  Rows are shuffled once,
    by key: exact repeats are collapsed, versions compared and keys grouped
    where they then lie.
    """
    by_key = sales.select(*FACT_COLUMNS).filter(_key_not_null()).repartition(*FACT_KEY)
    distinct = by_key.distinct()
    w = Window.partitionBy(*FACT_KEY)
    rows = distinct.select(
        *FACT_KEY,
        "load_ts",
        net(*NET_PAIRS["sale_amt"]).alias("amt"),
        F.min("load_ts").over(w).alias("_first"),
        F.max("load_ts").over(w).alias("_last"),
    )
    agg = rows.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
        F.max(F.when(F.col("load_ts") == F.col("_first"), F.col("amt"))).alias("first_amt"),
        F.max(F.when(F.col("load_ts") == F.col("_last"), F.col("amt"))).alias("last_amt"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        *FACT_KEY, "versions", "first_load_ts", "last_load_ts", "first_amt", "last_amt",
        (F.col("last_amt") - F.col("first_amt")).alias("amt_change"),
    )


def current_rows(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per fact key, ``columns`` of the row loaded last.

    Ties on load time go to the larger to-date units sold, then to the
    larger weekly units sold, weekly units returned and to-date units
    returned; a NULL loses every tie, so a complete row wins over one with
    missing figures.
    """
    tie_breaks = ("ac_sale_nml_qty_cns", "sale_nml_qty_cns", "sale_ret_qty_cns", "ac_sale_ret_qty_cns")
    # Structs compare field by field with NULL lowest.
    newest = F.max(F.struct("load_ts", *tie_breaks, *[c for c in columns if c not in tie_breaks]))
    picked = sales.filter(_key_not_null()).groupBy(*FACT_KEY).agg(newest.alias("_row"))
    return picked.select(*FACT_KEY, *[F.col(f"_row.{c}").alias(c) for c in columns])


def cumulative_consistency_check(sales: DataFrame) -> DataFrame:
    """Product weeks whose to-date units sold fell below the previous week's."""
    cur = current_rows(sales, ["ac_sale_nml_qty_cns"])
    w = Window.partitionBy("prdt_cd", "brd_cd").orderBy("end_dt")
    with_prev = cur.select(
        *FACT_KEY,
        F.lag("end_dt").over(w).alias("prev_end_dt"),
        F.lag("ac_sale_nml_qty_cns").over(w).alias("prev_ac_sale"),
        F.col("ac_sale_nml_qty_cns").alias("ac_sale"),
    )
    return with_prev.filter(
        F.col("prev_ac_sale").isNotNull()
        & F.col("ac_sale").isNotNull()
        & (F.col("ac_sale") < F.col("prev_ac_sale"))
    )


def to_date_rebuild(sales: DataFrame) -> DataFrame:
    """Running totals of units sold and returned, rebuilt and compared with the loaded ones."""
    cur = current_rows(
        sales,
        ["sale_nml_qty_cns", "sale_ret_qty_cns", "ac_sale_nml_qty_cns", "ac_sale_ret_qty_cns"],
    )
    w = (
        Window.partitionBy("prdt_cd", "brd_cd")
        .orderBy("end_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rebuilt = cur.select(
        *FACT_KEY,
        F.sum("sale_nml_qty_cns").over(w).alias("rebuilt_nml"),
        F.sum("sale_ret_qty_cns").over(w).alias("rebuilt_ret"),
        F.col("ac_sale_nml_qty_cns").alias("loaded_nml"),
        F.col("ac_sale_ret_qty_cns").alias("loaded_ret"),
    )
    return rebuilt.withColumn(
        "matches",
        F.coalesce(
            (F.col("rebuilt_nml") == F.col("loaded_nml")) & (F.col("rebuilt_ret") == F.col("loaded_ret")),
            F.lit(False),
        ),
    )


def stock_identity_check(sales: DataFrame) -> DataFrame:
    """Fact rows whose stock differs from receipts minus net units sold to date."""
    expected = F.col("ac_stor_qty_kor") - F.col("ac_sale_nml_qty_cns") - F.col("ac_sale_ret_qty_cns")
    checked = sales.filter(
        F.col("stock_qty").isNotNull()
        & F.col("ac_stor_qty_kor").isNotNull()
        & F.col("ac_sale_nml_qty_cns").isNotNull()
        & F.col("ac_sale_ret_qty_cns").isNotNull()
    ).filter(F.col("stock_qty") != expected)
    return checked.select(
        *FACT_KEY, "load_ts", "stock_qty", expected.alias("expected"),
        (F.col("stock_qty") - expected).alias("gap"),
    )


def orphan_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes sold but unknown to the master, and whether cleaning would match."""
    known = products.select("prdt_cd").filter(F.col("prdt_cd").isNotNull()).distinct()
    orphans = sales.filter(F.col("prdt_cd").isNotNull()).join(known, "prdt_cd", "left_anti")
    agg = orphans.groupBy("prdt_cd").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("end_dt").alias("first_dt"),
        F.max("end_dt").alias("last_dt"),
        F.sum(net(*NET_PAIRS["sale_amt"])).alias("sale_amt"),
    )
    cleaned = known.select(F.col("prdt_cd").alias("_clean"), F.lit(True).alias("cleaned_match"))
    return agg.join(cleaned, clean_code(F.col("prdt_cd")) == F.col("_clean"), "left").select(
        "prdt_cd", "rows", "first_dt", "last_dt", "sale_amt",
        F.coalesce(F.col("cleaned_match"), F.lit(False)).alias("cleaned_match"),
    )


def duplicate_product_codes(products: DataFrame) -> DataFrame:
    """Product codes delivered more than once in the master."""
    distinct = distinct_rows_with_copies(products)
    agg = distinct.groupBy("prdt_cd").agg(
        F.sum("copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_distinct("tag_price").cast("long").alias("prices"),
        F.count_distinct("style_cd").cast("long").alias("styles"),
        F.max("upd_ts").alias("latest_upd_ts"),
    )
    return agg.filter(F.col("copies") >= 2)


def style_kind_conflicts(products: DataFrame) -> DataFrame:
    """Styles whose products disagree on kind (NULL counts as a kind of its own)."""
    kinds = products.filter(F.col("style_cd").isNotNull()).select("style_cd", "parent_prdt_kind_nm").distinct()
    agg = kinds.groupBy("style_cd").agg(
        F.count(F.lit(1)).alias("_values"),
        F.array_join(F.array_sort(F.collect_list("parent_prdt_kind_nm")), ",").alias("kinds"),
        F.max(F.col("parent_prdt_kind_nm").isNull()).alias("has_null"),
    )
    return agg.filter(F.col("_values") >= 2).select("style_cd", "kinds", "has_null")


def normal_name(c: Column) -> Column:
    """Trimmed, inner white space collapsed to one blank, lower-cased."""
    return F.lower(F.regexp_replace(strip_whitespace(c), r"(?U)\s+", " "))


def manufacturer_name_variants(orders: DataFrame) -> DataFrame:
    """Manufacturer names that differ only in letter case or white space."""
    names = orders.filter(F.col("mfac_compy_nm").isNotNull()).select("mfac_compy_nm")
    per_name = names.groupBy("mfac_compy_nm").agg(F.count(F.lit(1)).alias("_lines"))
    agg = per_name.groupBy(normal_name(F.col("mfac_compy_nm")).alias("norm_name")).agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.array_sort(F.collect_list("mfac_compy_nm")).alias("names"),
        F.sum("_lines").cast("long").alias("lines"),
    )
    return agg.filter(F.col("variants") >= 2)


def default_image_conflicts(images: DataFrame, products: DataFrame) -> DataFrame:
    """Styles with no default image or with more than one."""
    master = products.select("style_cd").filter(F.col("style_cd").isNotNull()).distinct()
    per_style = images.groupBy("style_cd").agg(
        F.count(F.when(F.col("default_yn") == F.lit(True), F.lit(1))).cast("long").alias("defaults"),
        F.count_distinct(F.when(F.col("default_yn") == F.lit(True), F.col("resize_url"))).cast("long").alias(
            "distinct_urls"
        ),
        F.count(F.lit(1)).cast("long").alias("images"),
    ).filter(F.col("style_cd").isNotNull())
    styles = master.unionByName(per_style.select("style_cd")).distinct()
    joined = (
        styles.join(per_style, "style_cd", "left")
        .join(master.withColumn("in_master", F.lit(True)), "style_cd", "left")
    )
    zero = F.lit(0).cast("long")
    out = joined.select(
        "style_cd",
        F.coalesce("defaults", zero).alias("defaults"),
        F.coalesce("distinct_urls", zero).alias("distinct_urls"),
        F.coalesce("images", zero).alias("images"),
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
    )
    return out.filter(F.col("defaults") != 1)


def unknown_style_references(
    products: DataFrame, images: DataFrame, orders: DataFrame
) -> DataFrame:
    """Styles named by images or orders that no product in the master belongs to."""
    master = products.select("style_cd").filter(F.col("style_cd").isNotNull()).distinct()
    refs = (
        images.select("style_cd", F.lit(1).alias("i"), F.lit(0).alias("o"))
        .unionByName(orders.select("style_cd", F.lit(0).alias("i"), F.lit(1).alias("o")))
        .filter(F.col("style_cd").isNotNull())
    )
    counts = refs.groupBy("style_cd").agg(
        F.sum("i").cast("long").alias("image_rows"), F.sum("o").cast("long").alias("order_lines")
    )
    return counts.join(master, "style_cd", "left_anti")
