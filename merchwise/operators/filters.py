"""Row filters.  All are plain predicates, so Catalyst pushes the ones on
stored columns (brand, week, country, approval date) into the Parquet scan
or the JDBC query."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchwise.params import ORDER_COUNTRIES, as_date

FACET_COLUMNS = ("sub_cat_nm", "domain1_nm", "item", "adult_kids_nm", "sex_nm")


def filter_brand(sales: DataFrame, brand: str) -> DataFrame:
    """Keep one brand, compared exactly (the value is bound as a literal)."""
    return sales.filter(F.col("brd_cd") == F.lit(brand))


def filter_brands(sales: DataFrame, brands: Iterable[str] | None) -> DataFrame:
    """Keep the listed brands; ``None`` keeps all rows with a brand."""
    if brands is None:
        return sales.filter(F.col("brd_cd").isNotNull())
    brands = list(brands)
    if len(brands) == 1:
        return filter_brand(sales, brands[0])
    return sales.filter(F.col("brd_cd").isin(brands))


def days_before(day: dt.date | str, days: int) -> dt.date:
    return as_date(day) - dt.timedelta(days=days)


def filter_trailing_weeks(df: DataFrame, as_of: dt.date | str, weeks: int) -> DataFrame:
    """Keep ``end_dt`` from ``as_of - 7*(weeks-1)`` to ``as_of``, both included."""
    as_of = as_date(as_of)
    return df.filter(
        F.col("end_dt").between(F.lit(days_before(as_of, 7 * (weeks - 1))), F.lit(as_of))
    )


def filter_week(df: DataFrame, as_of: dt.date | str, weeks_ago: int = 0) -> DataFrame:
    """Keep exactly the report week, or the week ``weeks_ago`` weeks earlier."""
    return df.filter(F.col("end_dt") == F.lit(days_before(as_of, 7 * weeks_ago)))


def filter_end_dt_range(
    df: DataFrame, start: dt.date | str | None, end: dt.date | str | None
) -> DataFrame:
    """Keep rows with a week-ending date inside ``[start, end]``; open ends allowed."""
    cond = F.col("end_dt").isNotNull()
    if start is not None:
        cond = cond & (F.col("end_dt") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("end_dt") <= F.lit(as_date(end)))
    return df.filter(cond)


def approved_order_condition(countries: Iterable[str] = ORDER_COUNTRIES) -> Column:
    return F.col("po_cntry").isin(list(countries)) & F.col("apv_dt").isNotNull()


def filter_approved_orders(
    orders: DataFrame, countries: Iterable[str] = ORDER_COUNTRIES
) -> DataFrame:
    """Order lines for the listed countries (exact codes) that have been approved."""
    return orders.filter(approved_order_condition(countries))


def filter_facets(joined: DataFrame, facets: Mapping[str, Iterable[str]] | None) -> DataFrame:
    """Keep sales whose product facets are in the allowed values.

    Facets are ANDed; a facet that is not given adds no predicate, and a
    NULL facet value never matches a list.
    """
    if not facets:
        return joined
    cond = None
    for name, values in facets.items():
        if name not in FACET_COLUMNS:
            raise ValueError(f"unknown facet {name!r}; expected one of {FACET_COLUMNS}")
        term = F.col(name).isin(list(values))
        cond = term if cond is None else cond & term
    return joined.filter(cond)


def season_key() -> Column:
    """``<sesn>_<sesn_sub_nm>``; NULL when either part is NULL."""
    return F.concat(F.col("sesn"), F.lit("_"), F.col("sesn_sub_nm"))


def filter_season(joined: DataFrame, seasons: Iterable[str] | None) -> DataFrame:
    """Keep sales whose season key is one of ``seasons``."""
    if seasons is None:
        return joined
    return joined.filter(season_key().isin(list(seasons)))
