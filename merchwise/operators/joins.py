"""Joins of the report.  All are equi-joins; the join algorithm is left to
Catalyst and adaptive execution, which broadcast a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and split
skewed partitions of sort-merge joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Product-master columns the sales side needs after the join.
PRODUCT_JOIN_COLUMNS = (
    "prdt_cd", "style_cd", "part_cd", "parent_prdt_kind_nm", "prdt_nm", "tag_price",
    "sub_cat_nm", "domain1_nm", "sesn_sub_nm", "item", "adult_kids_nm", "sex_nm",
)


def join_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join on exact ``prdt_cd``.

    Sales of unknown products drop out and every matching master row counts,
    so a product delivered twice in the master doubles its sales.
    """
    prod = products.select(*PRODUCT_JOIN_COLUMNS).filter(F.col("prdt_cd").isNotNull())
    return sales.join(prod, "prdt_cd", "inner")


def join_previous_rank(current: DataFrame, previous: DataFrame, keys: list[str]) -> DataFrame:
    """Attach last week's rank; styles new this week get NULL."""
    return current.join(previous, keys, "left")


def join_sales_history(ranked: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    return ranked.join(history, keys, "left")


def join_trailing_average(ranked: DataFrame, averages: DataFrame, keys: list[str]) -> DataFrame:
    return ranked.join(averages, keys, "left")


def join_default_image(ranked: DataFrame, images: DataFrame) -> DataFrame:
    """Attach each default image of the style; styles without one keep a NULL.

    Two default images repeat the style's row.
    """
    return ranked.join(images, "style_cd", "left")


def join_price_list(ranked: DataFrame, prices: DataFrame) -> DataFrame:
    return ranked.join(prices, "style_cd", "left")


def join_manufacturers(ranked: DataFrame, makers: DataFrame) -> DataFrame:
    return ranked.join(makers, "style_cd", "left")


def restrict_to_styles(df: DataFrame, styles: DataFrame) -> DataFrame:
    """Keep rows whose style is among ``styles`` (a semi-join, no duplicates)."""
    return df.join(styles.select("style_cd").distinct(), "style_cd", "left_semi")
