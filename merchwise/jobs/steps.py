"""Each step of the best-seller report as a job over the whole tables.

The report is built from these steps (see ``merchwise.plans.best_sellers``);
running one on its own shows its output for inspection, testing or reuse in
another job.  Report-week steps default to the report week ending
2023-03-19 and work for all brands at once.  Most jobs have a DuckDB
restatement next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchwise.functions import metrics
from merchwise.jobs import analytics, publishing, reports
from merchwise.jobs.reports import EXAMPLE_FACETS, EXAMPLE_SEASONS
from merchwise.jobs.sqlparts import RANK_ORDER, rdiv_sql, style_week_sql
from merchwise.operators import aggregates as agg
from merchwise.operators import filters, joins
from merchwise.operators.ranking import rank_all_styles, top_styles as best_styles
from merchwise.params import DEFAULT_AS_OF, DEFAULT_BRAND, ORDER_COUNTRIES, as_date
from merchwise.plans.weekly import style_weeks
from merchwise.schemas import WEEKLY_SALES
from merchwise.sources import tables as src

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
JOINED_COLUMNS = ["prdt_cd"] + [c for c in WEEKLY_SALES.fieldNames() if c != "prdt_cd"] + [
    c for c in joins.PRODUCT_JOIN_COLUMNS if c != "prdt_cd"
]
JOINED_SQL = (
    "SELECT "
    + ", ".join(f"a.{c}" if c in WEEKLY_SALES.fieldNames() else f"b.{c}" for c in JOINED_COLUMNS)
    + " FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd"
)
SW_KEYS = ["brd_cd", "style_cd", "end_dt"]


# Scans ---------------------------------------------------------------------

def scan_weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    return src.scan_weekly_sales(spark, source)


def scan_products(spark: SparkSession, source: str) -> DataFrame:
    return src.scan_products(spark, source)


def scan_style_images(spark: SparkSession, source: str) -> DataFrame:
    return src.scan_style_images(spark, source)


def scan_purchase_orders(spark: SparkSession, source: str) -> DataFrame:
    return src.scan_purchase_orders(spark, source)


SCAN_WEEKLY_SALES_SQL = "SELECT * FROM weekly_sales"
SCAN_PRODUCTS_SQL = "SELECT * FROM products"
SCAN_STYLE_IMAGES_SQL = "SELECT * FROM style_images"
SCAN_PURCHASE_ORDERS_SQL = "SELECT * FROM purchase_orders"


def export_json(spark: SparkSession, source: str) -> DataFrame:
    """The flagship report written as JSON lines and read back."""
    return publishing.best_sellers_json_export(spark, source)


def refresh_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """The all-brands report published into a snapshot by week and brand."""
    return publishing.best_sellers_snapshot_refresh(spark, source)


# Filters -------------------------------------------------------------------

def filter_brand(spark: SparkSession, source: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    return filters.filter_brand(src.scan_weekly_sales(spark, source), brand)


FILTER_BRAND_SQL = f"SELECT * FROM weekly_sales WHERE brd_cd = '{DEFAULT_BRAND}'"


def filter_trailing_weeks(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, weeks: int = 13) -> DataFrame:
    return filters.filter_trailing_weeks(src.scan_weekly_sales(spark, source), as_of, weeks)


FILTER_TRAILING_WEEKS_SQL = f"SELECT * FROM weekly_sales WHERE end_dt BETWEEN {AS_OF} - 84 AND {AS_OF}"


def filter_week(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, weeks_ago: int = 0) -> DataFrame:
    return filters.filter_week(src.scan_weekly_sales(spark, source), as_of, weeks_ago)


FILTER_WEEK_SQL = f"SELECT * FROM weekly_sales WHERE end_dt = {AS_OF}"


def filter_approved_orders(spark: SparkSession, source: str, countries=ORDER_COUNTRIES) -> DataFrame:
    return filters.filter_approved_orders(src.scan_purchase_orders(spark, source), countries)


FILTER_APPROVED_ORDERS_SQL = analytics.APPROVED_ORDERS_SQL


def _joined(spark, source):
    return joins.join_sales_products(src.scan_weekly_sales(spark, source), src.scan_products(spark, source))


def filter_facets(spark: SparkSession, source: str, facets=EXAMPLE_FACETS) -> DataFrame:
    return filters.filter_facets(_joined(spark, source), facets)


FILTER_FACETS_SQL = JOINED_SQL + " WHERE " + " AND ".join(
    f"b.{k} IN ({', '.join(repr(v) for v in vs)})" for k, vs in EXAMPLE_FACETS.items()
)


def filter_season(spark: SparkSession, source: str, seasons=EXAMPLE_SEASONS) -> DataFrame:
    return filters.filter_season(_joined(spark, source), seasons)


FILTER_SEASON_SQL = JOINED_SQL + (
    " WHERE (a.sesn || '_' || b.sesn_sub_nm) IN (" + ", ".join(repr(s) for s in EXAMPLE_SEASONS) + ")"
)


def project_report(spark: SparkSession, source: str) -> DataFrame:
    """The report's 26 output columns for brand M and the default week."""
    return reports.best_sellers(spark, source)


# Joins ---------------------------------------------------------------------

def join_sales_products(spark: SparkSession, source: str) -> DataFrame:
    return _joined(spark, source)


JOIN_SALES_PRODUCTS_SQL = JOINED_SQL


def _week_sales(spark, source, as_of, weeks_ago=0):
    day = filters.days_before(as_of, 7 * weeks_ago)
    sw = style_weeks(src.load_tables(spark, source), start=day, end=day)
    return sw.select("brd_cd", "style_cd", "sale_amt")


CURRENT_RANK_SQL = f"""
SELECT brd_cd, style_cd, sale_amt,
       CAST(row_number() OVER (PARTITION BY brd_cd ORDER BY {RANK_ORDER}) AS BIGINT) AS ranking
FROM ({style_week_sql(f"a.end_dt = {AS_OF}")})
"""
PREVIOUS_RANK_SQL = CURRENT_RANK_SQL.replace(f"a.end_dt = {AS_OF}", f"a.end_dt = {AS_OF} - 7")


def rank_current_week(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rank_all_styles(_week_sales(spark, source, as_date(as_of)), ["brd_cd"])


def rank_previous_week(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rank_all_styles(_week_sales(spark, source, as_date(as_of), 1), ["brd_cd"])


RANK_CURRENT_WEEK_SQL = CURRENT_RANK_SQL
RANK_PREVIOUS_WEEK_SQL = PREVIOUS_RANK_SQL


def top_styles(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    return best_styles(_week_sales(spark, source, as_date(as_of)), n, ["brd_cd"])


TOP_STYLES_SQL = f"SELECT * FROM ({CURRENT_RANK_SQL}) WHERE ranking <= 10"


def join_previous_rank(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cur = rank_current_week(spark, source, as_of)
    prev = rank_previous_week(spark, source, as_of).filter(F.col("style_cd").isNotNull()).select(
        "brd_cd", "style_cd", F.col("ranking").alias("prev_ranking")
    )
    return joins.join_previous_rank(cur, prev, ["brd_cd", "style_cd"])


JOIN_PREVIOUS_RANK_SQL = f"""
SELECT c.brd_cd, c.style_cd, c.sale_amt, c.ranking, p.ranking AS prev_ranking
FROM ({CURRENT_RANK_SQL}) c LEFT JOIN ({PREVIOUS_RANK_SQL}) p
  ON p.brd_cd = c.brd_cd AND p.style_cd = c.style_cd
"""


SALES_HISTORY_SQL = f"""
SELECT brd_cd, style_cd, string_agg(CAST(sale_qty AS VARCHAR), ',' ORDER BY end_dt) AS sales12
FROM ({style_week_sql("a.end_dt BETWEEN DATE '2023-03-19' - 84 AND DATE '2023-03-19'")})
GROUP BY brd_cd, style_cd
"""


def join_sales_history(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    history = sales_history(spark, source, as_of).filter(F.col("style_cd").isNotNull())
    return joins.join_sales_history(rank_current_week(spark, source, as_of), history, ["brd_cd", "style_cd"])


JOIN_SALES_HISTORY_SQL = f"""
SELECT c.*, h.sales12 FROM ({CURRENT_RANK_SQL}) c
LEFT JOIN ({SALES_HISTORY_SQL}) h ON h.brd_cd = c.brd_cd AND h.style_cd = c.style_cd
"""


def join_trailing_average(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    avg = analytics.trailing_four_week_average(spark, source, as_of).filter(F.col("style_cd").isNotNull())
    return joins.join_trailing_average(rank_current_week(spark, source, as_of), avg, ["brd_cd", "style_cd"])


JOIN_TRAILING_AVERAGE_SQL = f"""
SELECT c.*, t.sale_qty_4wk_avg FROM ({CURRENT_RANK_SQL}) c
LEFT JOIN ({analytics.TRAILING_FOUR_WEEK_AVERAGE_SQL}) t ON t.brd_cd = c.brd_cd AND t.style_cd = c.style_cd
"""


def join_default_image(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    images = analytics.style_default_image(spark, source)
    return joins.join_default_image(rank_current_week(spark, source, as_of), images)


JOIN_DEFAULT_IMAGE_SQL = f"""
SELECT c.style_cd, c.brd_cd, c.sale_amt, c.ranking, d.resize_url AS image_name FROM ({CURRENT_RANK_SQL}) c
LEFT JOIN style_images d ON d.style_cd = c.style_cd AND d.default_yn = true
"""


def join_price_list(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    prices = analytics.style_price_list(spark, source)
    return joins.join_price_list(rank_current_week(spark, source, as_of), prices)


JOIN_PRICE_LIST_SQL = f"""
SELECT c.style_cd, c.brd_cd, c.sale_amt, c.ranking, e.tag_price FROM ({CURRENT_RANK_SQL}) c
LEFT JOIN ({analytics.STYLE_PRICE_LIST_SQL}) e ON e.style_cd = c.style_cd
"""


def join_manufacturers(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    makers = analytics.style_manufacturer_list(spark, source)
    return joins.join_manufacturers(rank_current_week(spark, source, as_of), makers)


JOIN_MANUFACTURERS_SQL = f"""
SELECT c.style_cd, c.brd_cd, c.sale_amt, c.ranking, f.mfac_compy_nm_list FROM ({CURRENT_RANK_SQL}) c
LEFT JOIN ({analytics.STYLE_MANUFACTURER_LIST_SQL}) f ON f.style_cd = c.style_cd
"""


# Aggregates ----------------------------------------------------------------

def _measure_group(spark, source, cols):
    joined = _joined(spark, source).filter(F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull())
    return joined.groupBy(*SW_KEYS).agg(*cols)


def _sw_sql(columns: str) -> str:
    return f"SELECT brd_cd, style_cd, end_dt, {columns} FROM ({style_week_sql()})"


def net_sales(spark: SparkSession, source: str) -> DataFrame:
    return _measure_group(spark, source, agg.net_sales())


def channel_quantities(spark: SparkSession, source: str) -> DataFrame:
    return _measure_group(spark, source, agg.channel_quantities())


def stock_position(spark: SparkSession, source: str) -> DataFrame:
    return _measure_group(spark, source, agg.stock_position())


def cumulative_position(spark: SparkSession, source: str) -> DataFrame:
    return _measure_group(spark, source, agg.cumulative_position())


def style_attributes(spark: SparkSession, source: str) -> DataFrame:
    sw = style_weeks(src.load_tables(spark, source))
    return sw.select(*SW_KEYS, "repr_cd", "parent_prdt_kind_nm", "prdt_nm", "tag_price")


NET_SALES_SQL = _sw_sql("sale_amt, sale_tag, sale_qty")
CHANNEL_QUANTITIES_SQL = _sw_sql("sale_qty_rtl, sale_qty_notax, sale_qty_rfdome, sale_qty_dutyrfdome")
STOCK_POSITION_SQL = _sw_sql("wh_stock_qty, stock_qty")
CUMULATIVE_POSITION_SQL = _sw_sql("ac_stor_qty_kor, ac_sale_qty_cns")
STYLE_ATTRIBUTES_SQL = _sw_sql("repr_cd, parent_prdt_kind_nm, prdt_nm, tag_price")


def weekly_quantity(spark: SparkSession, source: str) -> DataFrame:
    return agg.weekly_quantity(style_weeks(src.load_tables(spark, source)))


WEEKLY_QUANTITY_SQL = _sw_sql("sale_qty")


def sales_history(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Thirteen weeks of net units as text; a lone week of 0 units stays ``0``."""
    weeks = style_weeks(src.load_tables(spark, source), start=filters.days_before(as_of, 84), end=as_of)
    return agg.sales_history(weeks)


def trailing_average(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.trailing_four_week_average(spark, source, as_of)


def distinct_prices(spark: SparkSession, source: str) -> DataFrame:
    return agg.distinct_prices(src.scan_products(spark, source))


def price_list(spark: SparkSession, source: str) -> DataFrame:
    return analytics.style_price_list(spark, source)


def manufacturer_list(spark: SparkSession, source: str) -> DataFrame:
    return analytics.style_manufacturer_list(spark, source)


TRAILING_AVERAGE_SQL = analytics.TRAILING_FOUR_WEEK_AVERAGE_SQL
DISTINCT_PRICES_SQL = "SELECT DISTINCT style_cd, tag_price FROM products"
PRICE_LIST_SQL = analytics.STYLE_PRICE_LIST_SQL
MANUFACTURER_LIST_SQL = analytics.STYLE_MANUFACTURER_LIST_SQL


# Metrics over the style weeks ----------------------------------------------

def _sw_metric(spark, source, column):
    return style_weeks(src.load_tables(spark, source)).select(*SW_KEYS, column)


def representative_code(spark: SparkSession, source: str) -> DataFrame:
    return _sw_metric(spark, source, "repr_cd")


def amount_in_millions(spark: SparkSession, source: str) -> DataFrame:
    return _sw_metric(spark, source, metrics.amount_in_millions("sale_amt").alias("sale_amt_kor_ttl"))


def discount_rate(spark: SparkSession, source: str) -> DataFrame:
    return _sw_metric(spark, source, metrics.discount_rate("sale_amt", "sale_tag").alias("discount"))


def average_selling_price(spark: SparkSession, source: str) -> DataFrame:
    return _sw_metric(spark, source, metrics.average_selling_price("sale_amt", "sale_qty").alias("asp"))


def sell_through(spark: SparkSession, source: str) -> DataFrame:
    return _sw_metric(
        spark, source, metrics.sell_through("ac_sale_qty_cns", "ac_stor_qty_kor").alias("sale_rate")
    )


def rank_movement(spark: SparkSession, source: str) -> DataFrame:
    return analytics.rank_movement_history(spark, source).select(
        "brd_cd", "end_dt", "style_cd", "ranking", "prev_ranking", "rank_growth"
    )


def rank_delta(spark: SparkSession, source: str) -> DataFrame:
    return analytics.rank_movement_history(spark, source).select(
        "brd_cd", "end_dt", "style_cd", "ranking", "ranking_2wks", "rank_check"
    )


def blank_zero_history(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.style_sales_history(spark, source, as_of)


def weeks_of_inventory(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.weeks_of_inventory(spark, source, as_of)


REPRESENTATIVE_CODE_SQL = _sw_sql("repr_cd")
AMOUNT_IN_MILLIONS_SQL = _sw_sql("CAST(sale_amt // 1000000 AS BIGINT) AS sale_amt_kor_ttl")
DISCOUNT_RATE_SQL = _sw_sql(
    "CAST(CASE WHEN sale_tag = 0 THEN 0 ELSE "
    + rdiv_sql("100 * (CAST(sale_tag AS HUGEINT) - sale_amt)", "sale_tag")
    + " END AS BIGINT) AS discount"
)
AVERAGE_SELLING_PRICE_SQL = _sw_sql(
    "CAST(CASE WHEN sale_qty = 0 THEN 0 ELSE " + rdiv_sql("sale_amt", "sale_qty") + " END AS BIGINT) AS asp"
)
SELL_THROUGH_SQL = _sw_sql(
    "CAST(CASE WHEN ac_stor_qty_kor != 0 THEN "
    + rdiv_sql("100 * CAST(ac_sale_qty_cns AS HUGEINT)", "ac_stor_qty_kor")
    + " ELSE 0 END AS BIGINT) AS sale_rate"
)
RANK_MOVEMENT_SQL = (
    "SELECT brd_cd, end_dt, style_cd, ranking, prev_ranking, rank_growth FROM ("
    + analytics.RANK_MOVEMENT_HISTORY_SQL
    + ")"
)
RANK_DELTA_SQL = (
    "SELECT brd_cd, end_dt, style_cd, ranking, ranking_2wks, rank_check FROM ("
    + analytics.RANK_MOVEMENT_HISTORY_SQL
    + ")"
)
BLANK_ZERO_HISTORY_SQL = analytics.STYLE_SALES_HISTORY_SQL
WEEKS_OF_INVENTORY_SQL = analytics.WEEKS_OF_INVENTORY_SQL
