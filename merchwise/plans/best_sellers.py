"""The weekly best-seller report.

For each brand and report week: the ``top_n`` styles by net sales amount,
with their rank a week earlier and the movement, list prices, default image,
net amount in millions, discount, average selling price, a 13-week sales
history, net units by channel, stock, a four-week average, weeks of
inventory, sell-through and manufacturers.

One plan serves one brand and one week, every brand at once, and every
week of a date range (a backfill):

1. The fact is read once, restricted to the brands and to the weeks from
   the earliest history week to the last report week (pushed into the scan),
   joined to the product master and rolled up to brand x style x week; the
   roll-up is checkpointed so later branches do not scan the fact again.
2. The report week's style weeks are ranked within brand and week; the top
   ``top_n`` are the winners (kept per task before the shuffle).
3. Everything else - the earlier rank, the history, the four-week average,
   the price list, the image and the manufacturers - is looked up for the
   winners only, so those branches stay tiny however large the fact is.
   The earlier rank is counted, not sorted: 1 plus the earlier week's
   styles of the brand that sort before the winner.
4. The metrics are derived and each brand-week keeps ``top_n`` rows ordered
   by rank; a style with two default images fills two rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchwise.functions.arith import idiv
from merchwise.functions.metrics import (
    amount_in_millions,
    average_selling_price,
    blank_zero_history,
    discount_rate,
    rank_delta,
    rank_movement,
    sell_through,
    weeks_of_inventory,
)
from merchwise.operators.aggregates import (
    manufacturer_list,
    ordered_list,
    price_list,
    style_week_rollup,
)
from merchwise.operators.filters import (
    filter_brands,
    filter_end_dt_range,
    filter_facets,
    filter_season,
)
from merchwise.operators.joins import (
    join_default_image,
    join_manufacturers,
    join_previous_rank,
    join_price_list,
    join_sales_history,
    join_sales_products,
    restrict_to_styles,
)
from merchwise.operators.ranking import rank_styles
from merchwise.params import ReportParams, as_date
from merchwise.schemas import REPORT_COLUMNS
from merchwise.session import shared_dir
from merchwise.sources.tables import Tables

WeekTest = Callable[[Column], Column]


def style_week(
    tables: Tables,
    brands: Iterable[str] | None,
    start: dt.date | None,
    end: dt.date | None,
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """Brand x style x week roll-up of the sales the report may use."""
    sales = filter_end_dt_range(filter_brands(tables.weekly_sales, brands), start, end)
    joined = join_sales_products(sales, tables.products)
    joined = filter_season(filter_facets(joined, params.facets), params.seasons)
    return style_week_rollup(joined, apparel_kind=params.apparel_kind)


def sorts_before(amt: Column, style: Column, other_amt: Column, other_style: Column) -> Column:
    """Whether (amt, style) ranks ahead of (other_amt, other_style).

    The ranking order: amount descending with NULL first, then style
    ascending with NULL last.
    """
    both_null = amt.isNull() & other_amt.isNull()
    both_set = amt.isNotNull() & other_amt.isNotNull()
    tie = both_null | (both_set & (amt == other_amt))
    style_first = style.isNotNull() & (other_style.isNull() | (style < other_style))
    ahead = (amt.isNull() & other_amt.isNotNull()) | (both_set & (amt > other_amt)) | (tie & style_first)
    return F.coalesce(ahead, F.lit(False))


def previous_ranks(winners: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each winner's rank in the earlier week, among all of that week's styles.

    ``winners`` holds (brd_cd, style_cd, as_of); ``earlier`` holds the
    earlier week's style weeks keyed by the report week they compare with
    (brd_cd, style_cd, as_of, sale_amt).  A winner's earlier rank is 1 plus
    the number of the brand's earlier styles that sort before it: an
    equi-join on brand and week in which each earlier style meets at most
    the ``top_n`` winners of its brand-week, followed by a partial count, so
    no task ever has to hold or sort a whole brand-week.  Winners without an
    earlier style week (and NULL styles) get no row.
    """
    keys = ["brd_cd", "style_cd", "as_of"]
    mine = earlier.join(winners.filter(F.col("style_cd").isNotNull()), keys, "inner").select(
        "brd_cd", "as_of", F.col("style_cd").alias("w_style"), F.col("sale_amt").alias("w_amt")
    )
    ahead = earlier.join(mine, ["brd_cd", "as_of"], "inner").filter(
        sorts_before(F.col("sale_amt"), F.col("style_cd"), F.col("w_amt"), F.col("w_style"))
    )
    counts = ahead.groupBy("brd_cd", "as_of", "w_style").agg(F.count(F.lit(1)).alias("_ahead"))
    return mine.join(counts, ["brd_cd", "as_of", "w_style"], "left").select(
        "brd_cd",
        F.col("w_style").alias("style_cd"),
        "as_of",
        (F.coalesce(F.col("_ahead"), F.lit(0)) + 1).cast("long").alias("prev_ranking"),
    )


def report_rows(
    tables: Tables,
    brands: Iterable[str] | None,
    first: dt.date,
    last: dt.date,
    is_report_week: WeekTest,
    params: ReportParams,
) -> DataFrame:
    """Report rows keyed by ``brd_cd`` and ``as_of`` (the report week).

    The style-week slice feeds four branches that each need other columns;
    left to Catalyst, each branch would prune its own copy and re-scan the
    fact.  A reliable checkpoint to the shared folder makes the fact scan
    happen once; the slice holds one row per brand, style and week, far
    fewer than the fact rows it sums.
    """
    shared_dir(tables.weekly_sales.sparkSession)
    sw = style_week(
        tables, brands, first - dt.timedelta(days=params.history_days), last, params
    ).checkpoint()

    keys = ["brd_cd", "style_cd", "as_of"]
    shift = params.compare_days
    # The report week's top ``top_n``: the row-number filter lets each task
    # keep only ``top_n`` rows per brand-week before the shuffle.
    current = (
        rank_styles(sw.filter(is_report_week(F.col("end_dt"))))
        .filter(F.col("ranking") <= params.top_n)
        .withColumnRenamed("end_dt", "as_of")
    )
    previous = previous_ranks(
        current.select(*keys),
        sw.filter(is_report_week(F.date_add("end_dt", shift))).select(
            "brd_cd", "style_cd", F.date_add("end_dt", shift).alias("as_of"), "sale_amt"
        ),
    )
    winners = join_previous_rank(current, previous, keys)

    # History and trailing average of the winners only: each winner meets at
    # most ``history_weeks`` of its own style weeks.
    winner_keys = winners.select(*keys).filter(F.col("style_cd").isNotNull())
    recent = (
        sw.select("brd_cd", "style_cd", "end_dt", "sale_qty")
        .join(winner_keys, ["brd_cd", "style_cd"], "inner")
        .filter(
            F.col("end_dt").between(
                F.date_sub("as_of", params.history_days), F.col("as_of")
            )
        )
    )
    history = recent.groupBy(*keys).agg(
        ordered_list("sale_qty", "end_dt").alias("_history"),
        F.sum(
            F.when(
                F.col("end_dt") >= F.date_sub("as_of", params.average_days), F.col("sale_qty")
            )
        ).alias("_recent_qty"),
    )

    # Lookups restricted to the winners' styles.
    styles = winners.select("style_cd").filter(F.col("style_cd").isNotNull())
    images = restrict_to_styles(
        tables.style_images.filter(F.col("default_yn") == F.lit(True)), styles
    ).select("style_cd", F.col("resize_url").alias("image_name"))
    prices = price_list(restrict_to_styles(tables.products, styles))
    makers = manufacturer_list(
        restrict_to_styles(tables.purchase_orders, styles), params.order_countries
    )

    enriched = join_default_image(
        join_manufacturers(
            join_price_list(
                join_sales_history(winners.drop("tag_price"), history, keys), prices
            ),
            makers,
        ),
        images,
    )

    report = project_report(enriched, params)

    # The limit comes after the image join: repeated default images take
    # places of their own, ordered by image name.
    w = Window.partitionBy("brd_cd", "as_of").orderBy(
        F.asc("ranking"), F.asc_nulls_last("image_name")
    )
    return report.withColumn("_row", F.row_number().over(w)).filter(
        F.col("_row") <= params.top_n
    ).drop("_row")


def project_report(enriched: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Derive the metrics and select the report columns (with ``brd_cd`` and ``as_of``).

    ``enriched`` holds the winners' style-week measures with their previous
    rank, history, trailing units, price list, manufacturers and image.
    """
    avg4 = idiv("_recent_qty", params.average_weeks)
    ranking_2wks, rank_check = rank_delta("ranking", "prev_ranking")
    return enriched.select(
        "brd_cd",
        "as_of",
        F.col("ranking"),
        rank_movement("ranking", "prev_ranking").alias("rank_growth"),
        rank_check.alias("rank_check"),
        ranking_2wks.alias("ranking_2wks"),
        F.col("style_cd").alias("prdt_cd"),
        "repr_cd",
        "prdt_nm",
        "tag_price",
        "image_name",
        amount_in_millions("sale_amt", params.amount_unit).alias("sale_amt_kor_ttl"),
        discount_rate("sale_amt", "sale_tag").alias("discount"),
        average_selling_price("sale_amt", "sale_qty").alias("asp"),
        blank_zero_history("_history").alias("sales12"),
        F.col("sale_qty").alias("sale_qty_kor_ttl"),
        F.col("sale_qty_rtl").alias("sale_qty_kor_retail"),
        F.col("sale_qty_notax").alias("sale_qty_kor_duty"),
        F.col("sale_qty_rfdome").alias("sale_qty_kor_rfwholesale"),
        F.col("sale_qty_dutyrfdome").alias("sale_qty_kor_dutyrfwholesale"),
        F.col("wh_stock_qty").alias("wh_stock_qty_kor"),
        F.col("stock_qty").alias("stock_qty_kor"),
        avg4.alias("sale_qty_4wk_avg"),
        "ac_sale_qty_cns",
        "ac_stor_qty_kor",
        weeks_of_inventory(
            "parent_prdt_kind_nm", "stock_qty", "sale_qty", avg4, params.accessory_kind
        ).alias("woi"),
        sell_through("ac_sale_qty_cns", "ac_stor_qty_kor").alias("sale_rate"),
        "mfac_compy_nm_list",
    )


def _ordered(rows: DataFrame, *order) -> DataFrame:
    """Sort the final report rows.

    The report holds at most ``top_n`` rows per brand and week, so it is
    sorted in one partition; a global sort would add a sampling job and a
    range shuffle for a handful of rows.
    """
    return rows.coalesce(1).sortWithinPartitions(*order)


def _single_week(as_of: dt.date) -> WeekTest:
    return lambda c: c == F.lit(as_of)


def _sundays_between(first: dt.date, last: dt.date) -> WeekTest:
    return lambda c: c.between(F.lit(first), F.lit(last)) & (F.dayofweek(c) == 1)


def best_sellers_for_brand(
    tables: Tables,
    as_of: dt.date | str,
    brand: str,
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """The 26-column report for one brand and one report week, ordered by rank.

    ``brand`` and ``as_of`` are bound as literals, never spliced into SQL
    text.  An unknown brand or a week without sales gives an empty report.
    """
    as_of = as_date(as_of)
    rows = report_rows(tables, [brand], as_of, as_of, _single_week(as_of), params)
    return _ordered(rows, "ranking", F.asc_nulls_last("image_name")).select(*REPORT_COLUMNS)


def best_sellers(
    tables: Tables,
    as_of: dt.date | str,
    brand: str = "M",
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """The flagship report: brand ``M`` with the default settings."""
    return best_sellers_for_brand(tables, as_of, brand, params)


def best_sellers_all_brands(
    tables: Tables,
    as_of: dt.date | str,
    params: ReportParams = ReportParams(),
    brands: Iterable[str] | None = None,
) -> DataFrame:
    """Every brand's report for one week in one job, with a leading ``brd_cd``."""
    as_of = as_date(as_of)
    rows = report_rows(tables, brands, as_of, as_of, _single_week(as_of), params)
    return _ordered(rows, "brd_cd", "ranking", F.asc_nulls_last("image_name")).select(
        "brd_cd", *REPORT_COLUMNS
    )


def best_sellers_backfill(
    tables: Tables,
    first: dt.date | str,
    last: dt.date | str,
    params: ReportParams = ReportParams(),
    brands: Iterable[str] | None = None,
) -> DataFrame:
    """All brands' reports for every week-ending Sunday from ``first`` to ``last``.

    One table keyed by ``as_of`` (the report week) and ``brd_cd``.  The
    weeks are computed together in one job, not one job per week.  Rows come
    in no particular order.
    """
    first, last = as_date(first), as_date(last)
    rows = report_rows(tables, brands, first, last, _sundays_between(first, last), params)
    return rows.select("as_of", "brd_cd", *REPORT_COLUMNS)


def best_sellers_by_facets(
    tables: Tables,
    as_of: dt.date | str,
    brand: str,
    facets: dict[str, Iterable[str]],
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """The report over the sales of products with the chosen facet values."""
    p = ReportParams(**{**params.__dict__, "facets": {k: tuple(v) for k, v in facets.items()}})
    return best_sellers_for_brand(tables, as_of, brand, p)


def best_sellers_by_season(
    tables: Tables,
    as_of: dt.date | str,
    brand: str,
    seasons: Iterable[str],
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """The report over the sales whose ``<sesn>_<sesn_sub_nm>`` key is listed."""
    p = ReportParams(**{**params.__dict__, "seasons": tuple(seasons)})
    return best_sellers_for_brand(tables, as_of, brand, p)
