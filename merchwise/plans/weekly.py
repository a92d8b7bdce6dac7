"""Weekly merchandising analytics over the style-week roll-up and the fact.

Every function takes DataFrames (or ``Tables``) and returns a lazy
DataFrame.  Style weeks follow one rule throughout: sales rows with a brand
and a week-ending date, joined to the product master on the exact product
code (every matching master row counts, unknown products drop out), grouped
by brand, style (a NULL style is a group of its own) and week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwise.functions.arith import idiv, net_sum
from merchwise.functions.metrics import (
    amount_in_millions,
    average_selling_price,
    blank_zero_history,
    discount_rate,
    rank_delta,
    rank_movement,
    sell_through,
    weeks_of_inventory as woi_rule,
)
from merchwise.operators.aggregates import (
    NET_PAIRS,
    manufacturer_list,
    ordered_list,
    price_list,
    style_week_rollup,
)
from merchwise.operators.filters import (
    days_before,
    filter_approved_orders,
    filter_brands,
    filter_end_dt_range,
)
from merchwise.operators.joins import join_sales_products
from merchwise.operators.ranking import rank_all_styles, top_styles
from merchwise.params import ACCESSORY_KIND, ORDER_COUNTRIES, as_date
from merchwise.sources.tables import Tables


def fact_rows(sales: DataFrame, brands=None, start=None, end=None) -> DataFrame:
    """Sales rows with a brand and a week-ending date, optionally restricted."""
    return filter_end_dt_range(filter_brands(sales, brands), start, end)


def style_weeks(
    tables: Tables,
    brands: Iterable[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """The style-week roll-up with all report measures and attributes."""
    sales = fact_rows(tables.weekly_sales, brands, start, end)
    return style_week_rollup(join_sales_products(sales, tables.products))


def weekly_style_ranking(tables: Tables) -> DataFrame:
    """Every brand's styles ranked within every week by net amount."""
    sw = style_weeks(tables).select("brd_cd", "end_dt", "style_cd", "sale_amt")
    return rank_all_styles(sw)


def _day(c: str = "end_dt"):
    return F.datediff(F.col(c), F.lit(dt.date(1970, 1, 1)))


def week_shift(value: str, days: int, partition=("brd_cd", "style_cd")):
    """``value`` of the same partition exactly ``days`` days earlier (or later if negative).

    A range frame over the partition's own dates: one pass, no self-join,
    and a missing week gives NULL instead of the last week that has rows.
    """
    w = Window.partitionBy(*partition).orderBy(_day()).rangeBetween(-days, -days)
    return F.max(value).over(w)


def rank_movement_history(tables: Tables, weeks_ago: int = 1) -> DataFrame:
    """Each ranked style week with its rank ``weeks_ago`` weeks earlier."""
    ranked = weekly_style_ranking(tables)
    prev = F.when(F.col("style_cd").isNotNull(), week_shift("ranking", 7 * weeks_ago))
    joined = ranked.withColumn("prev_ranking", prev)
    ranking_2wks, rank_check = rank_delta("ranking", "prev_ranking")
    return joined.select(
        "brd_cd",
        "end_dt",
        "style_cd",
        "ranking",
        "prev_ranking",
        ranking_2wks.alias("ranking_2wks"),
        rank_check.alias("rank_check"),
        rank_movement("ranking", "prev_ranking").alias("rank_growth"),
    )


def style_sales_history(tables: Tables, as_of, weeks: int = 13) -> DataFrame:
    """Weekly net units of each brand style over ``weeks`` weeks, oldest first."""
    sw = style_weeks(tables, start=days_before(as_of, 7 * (weeks - 1)), end=as_of)
    return (
        sw.groupBy("brd_cd", "style_cd")
        .agg(ordered_list("sale_qty", "end_dt").alias("_history"))
        .select("brd_cd", "style_cd", blank_zero_history("_history").alias("sales12"))
    )


def trailing_four_week_average(tables: Tables, as_of, weeks: int = 4) -> DataFrame:
    """Net units over the last ``weeks`` weeks divided by a fixed ``weeks``."""
    sw = style_weeks(tables, start=days_before(as_of, 7 * (weeks - 1)), end=as_of)
    return sw.groupBy("brd_cd", "style_cd").agg(
        idiv(F.sum("sale_qty"), weeks).alias("sale_qty_4wk_avg")
    )


def style_price_list(products: DataFrame) -> DataFrame:
    return price_list(products)


def style_manufacturer_list(orders: DataFrame, countries=ORDER_COUNTRIES) -> DataFrame:
    return manufacturer_list(orders, countries)


def style_default_image(images: DataFrame) -> DataFrame:
    """Default image rows (repeats kept); styles without one give none."""
    return images.filter(F.col("default_yn") == F.lit(True)).select(
        "style_cd", F.col("resize_url").alias("image_name")
    )


def approved_orders(orders: DataFrame, countries=ORDER_COUNTRIES) -> DataFrame:
    return filter_approved_orders(orders, countries)


def style_week_kpis(tables: Tables) -> DataFrame:
    """Amount in millions, discount, average price and sell-through per style week."""
    sw = style_weeks(tables)
    return sw.select(
        "brd_cd",
        "style_cd",
        "end_dt",
        amount_in_millions("sale_amt").alias("sale_amt_kor_ttl"),
        discount_rate("sale_amt", "sale_tag").alias("discount"),
        average_selling_price("sale_amt", "sale_qty").alias("asp"),
        sell_through("ac_sale_qty_cns", "ac_stor_qty_kor").alias("sale_rate"),
    )


def weeks_of_inventory(
    tables: Tables, as_of, average_weeks: int = 4, accessory_kind: str = ACCESSORY_KIND
) -> DataFrame:
    """Stock cover of each brand style with a style week at ``as_of``.

    One aggregation over the trailing weeks yields both the report week's
    figures and the trailing average, so no self-join is needed.
    """
    as_of = as_date(as_of)
    sw = style_weeks(tables, start=days_before(as_of, 7 * (average_weeks - 1)), end=as_of)
    at = F.col("end_dt") == F.lit(as_of)
    agg = sw.groupBy("brd_cd", "style_cd").agg(
        F.max(F.when(at, F.lit(1))).alias("_present"),
        F.max(F.when(at, F.col("parent_prdt_kind_nm"))).alias("parent_prdt_kind_nm"),
        F.max(F.when(at, F.col("stock_qty"))).alias("stock_qty"),
        F.max(F.when(at, F.col("sale_qty"))).alias("sale_qty"),
        idiv(F.sum("sale_qty"), average_weeks).alias("sale_qty_4wk_avg"),
    )
    return agg.filter(F.col("_present") == 1).select(
        "brd_cd",
        "style_cd",
        "parent_prdt_kind_nm",
        "stock_qty",
        "sale_qty",
        "sale_qty_4wk_avg",
        woi_rule(
            "parent_prdt_kind_nm", "stock_qty", "sale_qty", "sale_qty_4wk_avg", accessory_kind
        ).alias("woi"),
    )


def _share(part: str, total: str):
    return F.when(
        F.col(total).isNotNull() & (F.col(total) != 0),
        F.col(part).cast("double") / F.col(total).cast("double"),
    )


def channel_mix_by_brand_week(sales: DataFrame) -> DataFrame:
    """Net units by channel per brand week, the unlisted remainder and shares."""
    agg = fact_rows(sales).groupBy("brd_cd", "end_dt").agg(
        net_sum(*NET_PAIRS["sale_qty"]).alias("total_qty"),
        net_sum(*NET_PAIRS["sale_qty_rtl"]).alias("retail_qty"),
        net_sum(*NET_PAIRS["sale_qty_notax"]).alias("duty_free_qty"),
        net_sum(*NET_PAIRS["sale_qty_rfdome"]).alias("wholesale_qty"),
    )
    return agg.select(
        "brd_cd",
        "end_dt",
        "total_qty",
        "retail_qty",
        "duty_free_qty",
        "wholesale_qty",
        (F.col("total_qty") - F.col("retail_qty") - F.col("duty_free_qty") - F.col("wholesale_qty")).alias(
            "other_qty"
        ),
        _share("retail_qty", "total_qty").alias("retail_share"),
        _share("duty_free_qty", "total_qty").alias("duty_free_share"),
        _share("wholesale_qty", "total_qty").alias("wholesale_share"),
    )


def brand_weekly_totals(sales: DataFrame) -> DataFrame:
    """Rows, products, net amounts and units, discount and average price per brand week."""
    agg = fact_rows(sales).groupBy("brd_cd", "end_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("prdt_cd").alias("products"),
        net_sum(*NET_PAIRS["sale_amt"]).alias("sale_amt"),
        net_sum(*NET_PAIRS["sale_tag"]).alias("sale_tag"),
        net_sum(*NET_PAIRS["sale_qty"]).alias("sale_qty"),
    )
    return agg.select(
        "brd_cd",
        "end_dt",
        F.col("rows").cast("long").alias("rows"),
        F.col("products").cast("long").alias("products"),
        "sale_amt",
        "sale_tag",
        "sale_qty",
        discount_rate("sale_amt", "sale_tag").alias("discount"),
        average_selling_price("sale_amt", "sale_qty").alias("asp"),
    )


def weekly_top_styles(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` best styles of every brand week by net amount."""
    sw = style_weeks(tables).select("brd_cd", "end_dt", "style_cd", "sale_amt")
    return top_styles(sw, n).select("brd_cd", "end_dt", "ranking", "style_cd", "sale_amt")


def returns_by_style(tables: Tables, start=None, end=None) -> DataFrame:
    """Units sold and returned per brand style over a date range, and the return rate."""
    joined = join_sales_products(fact_rows(tables.weekly_sales, None, start, end), tables.products)
    agg = joined.groupBy("brd_cd", "style_cd").agg(
        F.sum("sale_nml_qty_cns").alias("sold_qty"),
        (-F.sum("sale_ret_qty_cns")).alias("returned_qty"),
    )
    return agg.select(
        "brd_cd", "style_cd", "sold_qty", "returned_qty",
        _share("returned_qty", "sold_qty").alias("return_rate"),
    )


def _category_week(tables: Tables) -> DataFrame:
    joined = join_sales_products(fact_rows(tables.weekly_sales), tables.products)
    return joined.groupBy("brd_cd", "end_dt", "sub_cat_nm").agg(
        net_sum(*NET_PAIRS["sale_amt"]).alias("sale_amt"),
        net_sum(*NET_PAIRS["sale_tag"]).alias("sale_tag"),
    )


def category_sales_share(tables: Tables) -> DataFrame:
    """Each sub-category's net amount per brand week and its share of the week."""
    cat = _category_week(tables)
    w = Window.partitionBy("brd_cd", "end_dt")
    return cat.select(
        "brd_cd", "end_dt", "sub_cat_nm", "sale_amt",
        F.sum("sale_amt").over(w).alias("_total"),
    ).select("brd_cd", "end_dt", "sub_cat_nm", "sale_amt", _share("sale_amt", "_total").alias("share"))


def markdown_depth_by_category(tables: Tables) -> DataFrame:
    """Discount depth of each sub-category per brand week."""
    return _category_week(tables).select(
        "brd_cd", "end_dt", "sub_cat_nm", "sale_amt", "sale_tag",
        discount_rate("sale_amt", "sale_tag").alias("discount"),
    )


def year_over_year_brand_week(sales: DataFrame, days: int = 364) -> DataFrame:
    """Each brand week's net amount against the same week ``days`` days earlier.

    The earlier week is read from a range frame over the brand's weekly
    totals (one row per week), so the fact is aggregated once.
    """
    weekly = fact_rows(sales).groupBy("brd_cd", "end_dt").agg(
        net_sum(*NET_PAIRS["sale_amt"]).alias("sale_amt")
    )
    joined = weekly.withColumn("prior_amt", week_shift("sale_amt", days, ("brd_cd",)))
    return joined.select(
        "brd_cd", "end_dt", "sale_amt", "prior_amt",
        F.when(
            F.col("prior_amt").isNotNull() & (F.col("prior_amt") != 0),
            (F.col("sale_amt") - F.col("prior_amt")).cast("double") / F.col("prior_amt").cast("double"),
        ).alias("growth"),
    )


def season_sell_through(sales: DataFrame, as_of) -> DataFrame:
    """Sell-through to date of each brand season at the report week."""
    rows = fact_rows(sales).filter(F.col("end_dt") == F.lit(as_date(as_of)))
    agg = rows.groupBy("brd_cd", "sesn").agg(
        net_sum("ac_sale_nml_qty_cns", "ac_sale_ret_qty_cns").alias("ac_sale_qty_cns"),
        F.sum("ac_stor_qty_kor").alias("ac_stor_qty_kor"),
    )
    return agg.select(
        "brd_cd", "sesn", "ac_sale_qty_cns", "ac_stor_qty_kor",
        sell_through("ac_sale_qty_cns", "ac_stor_qty_kor").alias("sale_rate"),
    )


def best_sellers_by_category(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` best styles of each brand, week and sub-category by net amount."""
    joined = join_sales_products(fact_rows(tables.weekly_sales), tables.products)
    keys = ["brd_cd", "end_dt", "sub_cat_nm", "style_cd"]
    # A style week has few rows: summing them before the shuffle would only fill memory.
    sw = joined.repartition(*keys).groupBy(*keys).agg(
        net_sum(*NET_PAIRS["sale_amt"]).alias("sale_amt"),
        net_sum(*NET_PAIRS["sale_qty"]).alias("sale_qty"),
    )
    return top_styles(sw, n, ("brd_cd", "end_dt", "sub_cat_nm")).select(
        "brd_cd", "end_dt", "sub_cat_nm", "style_cd", "ranking", "sale_amt", "sale_qty"
    )


def top_ten_entrants_dropouts(tables: Tables, n: int = 10) -> DataFrame:
    """Styles entering or leaving each brand's weekly top ``n`` against the week before.

    Each style's rank a week earlier and a week later come from range
    frames over its own weekly series; a style leaving the top ``n`` after
    week V is reported at V + 7 when the brand has style weeks then.
    """
    ranked = weekly_style_ranking(tables).select("brd_cd", "end_dt", "style_cd", "ranking")
    named = ranked.filter(F.col("style_cd").isNotNull()).select(
        "*",
        week_shift("ranking", 7).alias("prev_ranking"),
        week_shift("ranking", -7).alias("next_ranking"),
    )

    def outside(c: str):
        return F.col(c).isNull() | (F.col(c) > n)

    top = F.col("ranking") <= n
    # Each style week emits up to two events in one pass: entering at its
    # own week, and leaving at the week after.
    events = named.select(
        "brd_cd",
        "style_cd",
        F.explode(
            F.array(
                F.when(
                    top & outside("prev_ranking"),
                    F.struct(
                        F.col("end_dt").alias("end_dt"),
                        F.lit("entered").alias("change"),
                        F.col("ranking").alias("ranking"),
                        F.col("prev_ranking").alias("prev_ranking"),
                    ),
                ),
                F.when(
                    top & outside("next_ranking"),
                    F.struct(
                        F.date_add("end_dt", 7).alias("end_dt"),
                        F.lit("dropped").alias("change"),
                        F.col("next_ranking").alias("ranking"),
                        F.col("ranking").alias("prev_ranking"),
                    ),
                ),
            )
        ).alias("e"),
    ).filter(F.col("e").isNotNull())
    flat = events.select("brd_cd", "e.end_dt", "style_cd", "e.change", "e.ranking", "e.prev_ranking")
    # A departure counts only in a week the brand has style weeks.
    brand_weeks = (
        ranked.filter(F.col("ranking") == 1).select("brd_cd", "end_dt").withColumn("_active", F.lit(True))
    )
    return (
        flat.join(brand_weeks, ["brd_cd", "end_dt"], "left")
        .filter((F.col("change") == "entered") | F.col("_active").isNotNull())
        .select("brd_cd", "end_dt", "style_cd", "change", "ranking", "prev_ranking")
    )


def top_ten_streaks(tables: Tables, n: int = 10) -> DataFrame:
    """Maximal runs of weeks, exactly seven days apart, that a style spent in the top ``n``.

    Gaps and islands: within a style's top-``n`` weeks of the same weekday,
    ``day number - 7 * row number`` is constant along a run.
    """
    top = weekly_top_styles(tables, n).filter(F.col("style_cd").isNotNull())
    day = F.datediff("end_dt", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("brd_cd", "style_cd", F.pmod(day, F.lit(7))).orderBy("end_dt")
    runs = top.withColumn("_run", day - 7 * F.row_number().over(w))
    return runs.groupBy("brd_cd", "style_cd", F.pmod(day, F.lit(7)), "_run").agg(
        F.min("end_dt").alias("start_dt"),
        F.max("end_dt").alias("last_dt"),
        F.count(F.lit(1)).cast("long").alias("weeks"),
        F.min("ranking").alias("best_ranking"),
    ).select("brd_cd", "style_cd", "start_dt", "last_dt", "weeks", "best_ranking")


def slow_movers(tables: Tables, as_of, n: int = 20) -> DataFrame:
    """Per brand, the ``n`` styles with the most weeks of cover among those holding stock."""
    woi = weeks_of_inventory(tables, as_of).filter(
        (F.col("stock_qty") > 0) & F.col("woi").isNotNull()
    )
    w = Window.partitionBy("brd_cd").orderBy(F.desc("woi"), F.asc_nulls_last("style_cd"))
    return (
        woi.withColumn("ranking", F.row_number().over(w).cast("long"))
        .filter(F.col("ranking") <= n)
        .select("brd_cd", "ranking", "style_cd", "woi", "stock_qty")
    )


def stockout_risk(tables: Tables, as_of, weeks: int = 2) -> DataFrame:
    """Styles selling steadily whose stock covers fewer than ``weeks`` weeks."""
    woi = weeks_of_inventory(tables, as_of)
    return woi.filter(
        (F.col("sale_qty_4wk_avg") > 0)
        & F.col("stock_qty").isNotNull()
        & (F.col("stock_qty") < F.col("sale_qty_4wk_avg") * weeks)
    ).select("brd_cd", "style_cd", "stock_qty", "sale_qty_4wk_avg")


def manufacturer_sales(tables: Tables, start=None, end=None, countries=ORDER_COUNTRIES) -> DataFrame:
    """Net sales of the styles each manufacturer made on approved orders."""
    sales = filter_end_dt_range(tables.weekly_sales, start, end)
    style_sales = (
        join_sales_products(sales, tables.products)
        .filter(F.col("style_cd").isNotNull())
        .groupBy("style_cd")
        .agg(net_sum(*NET_PAIRS["sale_amt"]).alias("style_amt"))
        .withColumn("_sold", F.lit(1))
    )
    made = (
        filter_approved_orders(tables.purchase_orders, countries)
        .filter(F.col("mfac_compy_nm").isNotNull())
        .select("mfac_compy_nm", "style_cd")
        .distinct()
    )
    joined = made.join(style_sales, "style_cd", "left")
    return joined.groupBy("mfac_compy_nm").agg(
        F.count("style_cd").cast("long").alias("styles"),
        F.count("_sold").cast("long").alias("sold_styles"),
        F.sum("style_amt").alias("sale_amt"),
    )


def launch_curve(tables: Tables, weeks: int = 8) -> DataFrame:
    """Weekly net units of each brand style in its first ``weeks`` weeks after launch.

    Launch is the first week with positive net units, taken with a window
    over the style's own weeks; its first ``weeks`` weeks are then pivoted.
    """
    sw = style_weeks(tables).filter(F.col("style_cd").isNotNull()).select(
        "brd_cd", "style_cd", "end_dt", "sale_qty"
    )
    first_sale = F.min(F.when(F.col("sale_qty") > 0, F.col("end_dt"))).over(
        Window.partitionBy("brd_cd", "style_cd")
    )
    offset = F.datediff("end_dt", "launch_dt")
    window = sw.withColumn("launch_dt", first_sale).filter(F.col("launch_dt").isNotNull()).filter(
        (offset >= 0) & (offset <= 7 * (weeks - 1)) & (F.pmod(offset, F.lit(7)) == 0)
    ).withColumn("_i", (offset / 7).cast("int"))
    agg = window.groupBy("brd_cd", "style_cd", "launch_dt").agg(
        *[F.max(F.when(F.col("_i") == i, F.lit(1))).alias(f"_p{i}") for i in range(weeks)],
        *[F.max(F.when(F.col("_i") == i, F.col("sale_qty"))).alias(f"_q{i}") for i in range(weeks)],
    )
    elements = [
        F.when(F.col(f"_p{i}").isNull(), F.lit(0).cast("long")).otherwise(F.col(f"_q{i}"))
        for i in range(weeks)
    ]
    return agg.select("brd_cd", "style_cd", "launch_dt", F.array(*elements).alias("weekly_qty"))


def price_change_styles(products: DataFrame) -> DataFrame:
    """Styles whose products carry two or more distinct list prices."""
    agg = products.filter(F.col("style_cd").isNotNull()).groupBy("style_cd").agg(
        F.count_distinct("tag_price").cast("long").alias("n_prices"),
        F.min("tag_price").alias("min_price"),
        F.max("tag_price").alias("max_price"),
        F.count_distinct("prdt_cd").cast("long").alias("products"),
    )
    return agg.filter(F.col("n_prices") >= 2)


def order_to_first_sale(tables: Tables, countries=ORDER_COUNTRIES) -> DataFrame:
    """Days from a style's first requested delivery to its first week of positive sales."""
    first_req = (
        filter_approved_orders(tables.purchase_orders, countries)
        .filter(F.col("style_cd").isNotNull() & F.col("indc_dt_req").isNotNull())
        .groupBy("style_cd")
        .agg(F.min("indc_dt_req").alias("first_req_dt"))
    )
    sales = tables.weekly_sales.filter(F.col("end_dt").isNotNull())
    weekly = (
        join_sales_products(sales, tables.products)
        .groupBy("style_cd", "end_dt")
        .agg(net_sum(*NET_PAIRS["sale_qty"]).alias("qty"))
    )
    first_sale = (
        weekly.filter(F.col("qty") > 0)
        .groupBy("style_cd")
        .agg(F.min("end_dt").alias("first_sale_dt"))
    )
    joined = first_req.join(first_sale, "style_cd", "left")
    return joined.select(
        "style_cd", "first_req_dt", "first_sale_dt",
        F.datediff("first_sale_dt", "first_req_dt").cast("long").alias("lead_days"),
    )
