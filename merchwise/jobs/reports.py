"""Best-seller report jobs.

Each job reads the four tables from ``source`` and returns the report as a
lazy DataFrame; the defaults are brand ``M`` and the report week ending
2023-03-19.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from merchwise.params import DEFAULT_AS_OF, DEFAULT_BRAND, ReportParams
from merchwise.plans import best_sellers as plan
from merchwise.sources.tables import load_tables

# Facet values of the example facet report: adult products for men, women
# and unisex.
EXAMPLE_FACETS = {"adult_kids_nm": ("ADULT",), "sex_nm": ("공용", "남성", "여성")}
# Season keys of the example season report: the seasons on sale in March 2023.
EXAMPLE_SEASONS = ("22F_FALL", "22F_WINTER", "23S_SPRING", "23S_SUMMER")
# Report weeks of the example backfill: the first quarter of 2023.
EXAMPLE_BACKFILL = (dt.date(2023, 1, 1), dt.date(2023, 3, 26))


def best_sellers(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top ten styles of brand M for the report week."""
    return plan.best_sellers(load_tables(spark, source), as_of)


def best_sellers_for_brand(
    spark: SparkSession, source: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF, **params
) -> DataFrame:
    """The weekly report for a caller-chosen brand and week (bound as values)."""
    return plan.best_sellers_for_brand(
        load_tables(spark, source), as_of, brand, ReportParams(**params)
    )


def best_sellers_all_brands(
    spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, **params
) -> DataFrame:
    """Every brand's report for the week, with a leading ``brd_cd``."""
    return plan.best_sellers_all_brands(load_tables(spark, source), as_of, ReportParams(**params))


def best_sellers_backfill(
    spark: SparkSession,
    source: str,
    first=EXAMPLE_BACKFILL[0],
    last=EXAMPLE_BACKFILL[1],
    **params,
) -> DataFrame:
    """All brands' reports for every Sunday from ``first`` to ``last``."""
    return plan.best_sellers_backfill(
        load_tables(spark, source), first, last, ReportParams(**params)
    )


def best_sellers_by_facets(
    spark: SparkSession,
    source: str,
    brand: str = DEFAULT_BRAND,
    as_of=DEFAULT_AS_OF,
    facets: Mapping[str, Iterable[str]] = EXAMPLE_FACETS,
) -> DataFrame:
    """The report restricted to products with the chosen facet values."""
    return plan.best_sellers_by_facets(load_tables(spark, source), as_of, brand, dict(facets))


def best_sellers_by_season(
    spark: SparkSession,
    source: str,
    brand: str = DEFAULT_BRAND,
    as_of=DEFAULT_AS_OF,
    seasons: Iterable[str] = EXAMPLE_SEASONS,
) -> DataFrame:
    """The report restricted to the chosen season keys."""
    return plan.best_sellers_by_season(load_tables(spark, source), as_of, brand, seasons)
