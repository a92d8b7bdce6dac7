"""Aggregations of the merchandising data.

Sums are written as ``sum(normal + return)`` per row, never as
``sum(normal) + sum(return)``: a row with either side NULL adds nothing, and
a group with no complete row is NULL.  All sums and maxima run as partial
(map-side) aggregates before the shuffle, so a hot brand or style is
combined per task first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchwise.functions.arith import idiv, net_sum
from merchwise.functions.metrics import representative_code
from merchwise.operators.filters import filter_approved_orders, filter_trailing_weeks
from merchwise.params import APPAREL_KIND, ORDER_COUNTRIES

STYLE_WEEK_KEYS = ("brd_cd", "style_cd", "end_dt")

# Net measures of the style week: output name -> (normal, return) columns.
NET_PAIRS = {
    "sale_amt": ("sale_nml_sale_amt_cns", "sale_ret_sale_amt_cns"),
    "sale_tag": ("sale_nml_tag_amt_cns", "sale_ret_tag_amt_cns"),
    "sale_qty": ("sale_nml_qty_cns", "sale_ret_qty_cns"),
    "sale_qty_rtl": ("sale_nml_qty_rtl", "sale_ret_qty_rtl"),
    "sale_qty_notax": ("sale_nml_qty_notax", "sale_ret_qty_notax"),
    "sale_qty_rfdome": ("sale_nml_qty_rf", "sale_ret_qty_rf"),
}

STYLE_WEEK_MEASURES = (
    "sale_amt", "sale_tag", "sale_qty", "sale_qty_rtl", "sale_qty_notax",
    "sale_qty_rfdome", "sale_qty_dutyrfdome", "wh_stock_qty", "stock_qty",
    "ac_stor_qty_kor", "ac_sale_qty_cns",
)

STYLE_ATTRIBUTES = ("repr_cd", "parent_prdt_kind_nm", "prdt_nm", "tag_price")


def net_sales(prefix_map: dict[str, tuple[str, str]] | None = None) -> list[Column]:
    """Net amount, list-price amount and units of a group."""
    pairs = prefix_map or {k: NET_PAIRS[k] for k in ("sale_amt", "sale_tag", "sale_qty")}
    return [net_sum(n, r).alias(name) for name, (n, r) in pairs.items()]


def channel_quantities() -> list[Column]:
    """Net units by channel, plus duty-free and wholesale in one four-term row sum."""
    cols = [
        net_sum(*NET_PAIRS[k]).alias(k)
        for k in ("sale_qty_rtl", "sale_qty_notax", "sale_qty_rfdome")
    ]
    cols.append(
        F.sum(
            F.col("sale_nml_qty_rf") + F.col("sale_ret_qty_rf")
            + F.col("sale_nml_qty_notax") + F.col("sale_ret_qty_notax")
        ).alias("sale_qty_dutyrfdome")
    )
    return cols


def stock_position() -> list[Column]:
    """Warehouse and total stock of the group's products at week end."""
    return [F.sum("wh_stock_qty").alias("wh_stock_qty"), F.sum("stock_qty").alias("stock_qty")]


def cumulative_position() -> list[Column]:
    """Units received to date and net units sold to date (already cumulative)."""
    return [
        F.sum("ac_stor_qty_kor").alias("ac_stor_qty_kor"),
        net_sum("ac_sale_nml_qty_cns", "ac_sale_ret_qty_cns").alias("ac_sale_qty_cns"),
    ]


def style_attributes() -> list[Column]:
    """Independent maxima of kind, name, list price and part code."""
    return [
        F.max("parent_prdt_kind_nm").alias("parent_prdt_kind_nm"),
        F.max("prdt_nm").alias("prdt_nm"),
        F.max("tag_price").alias("tag_price"),
        F.max("part_cd").alias("_max_part_cd"),
    ]


def style_week_rollup(
    joined: DataFrame,
    keys: Sequence[str] = STYLE_WEEK_KEYS,
    apparel_kind: str = APPAREL_KIND,
) -> DataFrame:
    """One row per brand, style and week with every report measure.

    ``joined`` is sales joined to the product master.  A NULL style forms a
    group of its own.
    """
    agg = joined.groupBy(*keys).agg(
        *style_attributes(),
        *net_sales(),
        *channel_quantities(),
        *stock_position(),
        *cumulative_position(),
    )
    return agg.select(
        *keys,
        representative_code("parent_prdt_kind_nm", "_max_part_cd", "style_cd", apparel_kind).alias(
            "repr_cd"
        ),
        "parent_prdt_kind_nm",
        "prdt_nm",
        "tag_price",
        *STYLE_WEEK_MEASURES,
    )


def weekly_quantity(style_week: DataFrame, keys: Sequence[str] = STYLE_WEEK_KEYS) -> DataFrame:
    """Net units per style week (idempotent on a style-week table)."""
    return style_week.groupBy(*keys).agg(F.sum("sale_qty").alias("sale_qty"))


def ordered_list(value: str, order_by: str) -> Column:
    """``listagg`` of ``value`` as text, ordered; NULLs are skipped, all-NULL gives NULL."""
    return F.expr(f"listagg(cast({value} as string), ',') within group (order by {order_by})")


def sales_history(
    style_week: DataFrame, keys: Sequence[str] = ("brd_cd", "style_cd")
) -> DataFrame:
    """Weekly net units oldest first as comma-separated text (gaps not filled)."""
    return style_week.groupBy(*keys).agg(ordered_list("sale_qty", "end_dt").alias("sales12"))


def trailing_average(
    style_week: DataFrame,
    as_of: dt.date | str,
    weeks: int = 4,
    keys: Sequence[str] = ("brd_cd", "style_cd"),
) -> DataFrame:
    """Units over the last ``weeks`` weeks divided by a fixed ``weeks``, truncated."""
    recent = filter_trailing_weeks(style_week, as_of, weeks)
    return recent.groupBy(*keys).agg(idiv(F.sum("sale_qty"), weeks).alias("sale_qty_4wk_avg"))


def distinct_prices(products: DataFrame) -> DataFrame:
    """Distinct (style, list price) pairs of the master."""
    return products.select("style_cd", "tag_price").distinct()


def price_list(products: DataFrame) -> DataFrame:
    """Each style's distinct list prices, highest first, comma-separated.

    NULL prices are skipped; a style with only NULL prices gets NULL.  A
    style's set of prices is small (a few per style), so it is collected
    and sorted per style in one aggregation instead of a distinct followed
    by an ordered list aggregation.
    """
    prices = F.sort_array(F.collect_set("tag_price"), asc=False)
    return (
        products.filter(F.col("style_cd").isNotNull())
        .groupBy("style_cd")
        .agg(
            F.when(F.size(prices) > 0, F.array_join(prices.cast("array<string>"), ",")).alias(
                "tag_price"
            )
        )
    )


def manufacturer_deliveries(
    orders: DataFrame, countries: Iterable[str] | None = ORDER_COUNTRIES
) -> DataFrame:
    """Each style's manufacturers on approved orders with their latest requested delivery.

    The date is NULL when any of a name's lines has none.  Names are
    distinct by exact text.
    """
    if countries is not None:
        orders = filter_approved_orders(orders, countries)
    return (
        orders.filter(F.col("style_cd").isNotNull() & F.col("mfac_compy_nm").isNotNull())
        .groupBy("style_cd", "mfac_compy_nm")
        .agg(
            F.when(F.count(F.lit(1)) == F.count("indc_dt_req"), F.max("indc_dt_req")).alias(
                "last_req_dt"
            )
        )
    )


def manufacturer_list(
    orders: DataFrame, countries: Iterable[str] | None = ORDER_COUNTRIES
) -> DataFrame:
    """Each style's manufacturers as text, a missing delivery date first, then the latest, then by name."""
    return manufacturer_deliveries(orders, countries).groupBy("style_cd").agg(
        F.expr(
            "listagg(mfac_compy_nm, ',') within group "
            "(order by last_req_dt desc nulls first, mfac_compy_nm asc)"
        ).alias("mfac_compy_nm_list")
    )


def style_dimension(products: DataFrame, apparel_kind: str = APPAREL_KIND) -> DataFrame:
    """One row per style of the master with its representative attributes."""
    agg = (
        products.filter(F.col("style_cd").isNotNull())
        .groupBy("style_cd")
        .agg(
            F.max("parent_prdt_kind_nm").alias("parent_prdt_kind_nm"),
            F.max("prdt_nm").alias("prdt_nm"),
            F.max("tag_price").alias("max_tag_price"),
            F.max("part_cd").alias("_max_part_cd"),
            F.count_distinct("prdt_cd").alias("products"),
        )
    )
    return agg.select(
        "style_cd",
        representative_code("parent_prdt_kind_nm", "_max_part_cd", "style_cd", apparel_kind).alias(
            "repr_cd"
        ),
        "parent_prdt_kind_nm",
        "prdt_nm",
        "max_tag_price",
        F.col("products").cast("long").alias("products"),
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest by ``order``, then by all other columns.

    The full-row tie-break makes the choice independent of row order and
    batching.  Most keys have few rows, so rows are shuffled before they are
    compared: comparing in the reading tasks too would sort all they read.
    """
    others = [*order, *[c for c in rows.columns if c not in keys and c not in order]]
    picked = rows.repartition(*keys).groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def latest_sales(sales: DataFrame) -> DataFrame:
    """The sales row loaded last of every product, brand and week; rows without a full key drop out."""
    keys = ["prdt_cd", "brd_cd", "end_dt"]
    return latest_per_key(sales.dropna(subset=keys), keys, ["load_ts"])
