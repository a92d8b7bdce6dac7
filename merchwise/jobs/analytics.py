"""Weekly merchandising analytics jobs and their DuckDB restatements.

Jobs take ``(spark, source, **params)``; the restatements express
each job's rules for its default parameters over the four tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchwise.jobs.sqlparts import RANK_ORDER, rdiv_sql, style_week_sql
from merchwise.operators.aggregates import style_dimension as style_dimension_frame
from merchwise.params import DEFAULT_AS_OF, ORDER_COUNTRIES
from merchwise.plans import weekly
from merchwise.sources.tables import load_tables, scan_products, scan_purchase_orders
from merchwise.sources.tables import scan_style_images, scan_weekly_sales

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
COUNTRIES = ", ".join(f"'{c}'" for c in ORDER_COUNTRIES)
APPROVED = f"po_cntry IN ({COUNTRIES}) AND apv_dt IS NOT NULL"


def _discount_sql(amt: str, tag: str) -> str:
    return (
        f"CAST(CASE WHEN {tag} = 0 THEN 0 ELSE "
        f"{rdiv_sql(f'100 * (CAST({tag} AS HUGEINT) - {amt})', tag)} END AS BIGINT)"
    )


def _asp_sql(amt: str, qty: str) -> str:
    return f"CAST(CASE WHEN {qty} = 0 THEN 0 ELSE {rdiv_sql(amt, qty)} END AS BIGINT)"


def _sell_through_sql(sale: str, stor: str) -> str:
    return (
        f"CAST(CASE WHEN {stor} != 0 THEN {rdiv_sql(f'100 * CAST({sale} AS HUGEINT)', stor)} "
        f"ELSE 0 END AS BIGINT)"
    )


def _share_sql(part: str, total: str) -> str:
    return (
        f"CASE WHEN {total} IS NOT NULL AND {total} != 0 "
        f"THEN CAST({part} AS DOUBLE) / CAST({total} AS DOUBLE) END"
    )


RANKED_SQL = f"""
SELECT brd_cd, end_dt, style_cd, sale_amt,
       CAST(row_number() OVER (PARTITION BY brd_cd, end_dt ORDER BY {RANK_ORDER}) AS BIGINT) AS ranking
FROM ({style_week_sql()})
"""


def style_week_rollup(spark: SparkSession, source: str, brands=None, start=None, end=None) -> DataFrame:
    """Brand x style x week roll-up with net sales, channels, stock, to-date figures and attributes."""
    return weekly.style_weeks(load_tables(spark, source), brands, start, end)


STYLE_WEEK_ROLLUP_SQL = style_week_sql()


def style_dimension(spark: SparkSession, source: str) -> DataFrame:
    """One row per style of the master with representative code, kind, name, top price, products."""
    return style_dimension_frame(scan_products(spark, source))


STYLE_DIMENSION_SQL = """
SELECT style_cd,
       CASE WHEN max(parent_prdt_kind_nm) = '의류' THEN max(part_cd) ELSE style_cd END AS repr_cd,
       max(parent_prdt_kind_nm) AS parent_prdt_kind_nm, max(prdt_nm) AS prdt_nm,
       max(tag_price) AS max_tag_price, CAST(count(DISTINCT prdt_cd) AS BIGINT) AS products
FROM products WHERE style_cd IS NOT NULL GROUP BY style_cd
"""


def weekly_style_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Every brand's styles ranked within every week by net amount."""
    return weekly.weekly_style_ranking(load_tables(spark, source))


WEEKLY_STYLE_RANKING_SQL = RANKED_SQL


def rank_movement_history(spark: SparkSession, source: str) -> DataFrame:
    """Each ranked style week with its rank a week earlier and the movement arrow."""
    return weekly.rank_movement_history(load_tables(spark, source))


RANK_MOVEMENT_HISTORY_SQL = f"""
WITH r AS ({RANKED_SQL})
SELECT a.brd_cd, a.end_dt, a.style_cd, a.ranking, p.ranking AS prev_ranking,
       CAST(coalesce(p.ranking, 0) AS BIGINT) AS ranking_2wks,
       CAST(coalesce(p.ranking, 0) - a.ranking AS BIGINT) AS rank_check,
       CASE WHEN p.ranking IS NULL OR p.ranking = a.ranking THEN '-'
            WHEN p.ranking > a.ranking THEN '↑' || CAST(p.ranking - a.ranking AS VARCHAR)
            ELSE '↓' || CAST(a.ranking - p.ranking AS VARCHAR) END AS rank_growth
FROM r a LEFT JOIN r p
  ON p.brd_cd = a.brd_cd AND p.style_cd = a.style_cd AND p.end_dt = a.end_dt - 7
"""


def style_sales_history(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, weeks: int = 13) -> DataFrame:
    """Thirteen weeks of each brand style's net units as text, oldest first."""
    return weekly.style_sales_history(load_tables(spark, source), as_of, weeks)


STYLE_SALES_HISTORY_SQL = f"""
SELECT brd_cd, style_cd, CASE WHEN h = '0' THEN '' ELSE h END AS sales12
FROM (SELECT brd_cd, style_cd, string_agg(CAST(sale_qty AS VARCHAR), ',' ORDER BY end_dt) AS h
      FROM ({style_week_sql(f"a.end_dt BETWEEN {AS_OF} - 84 AND {AS_OF}")})
      GROUP BY brd_cd, style_cd)
"""


def trailing_four_week_average(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net units of the four weeks to the report week, divided by a fixed four."""
    return weekly.trailing_four_week_average(load_tables(spark, source), as_of)


TRAILING_FOUR_WEEK_AVERAGE_SQL = f"""
SELECT brd_cd, style_cd, CAST(sum(sale_qty) // 4 AS BIGINT) AS sale_qty_4wk_avg
FROM ({style_week_sql(f"a.end_dt BETWEEN {AS_OF} - 21 AND {AS_OF}")})
GROUP BY brd_cd, style_cd
"""


def style_price_list(spark: SparkSession, source: str) -> DataFrame:
    """Each style's distinct list prices, highest first, as text."""
    return weekly.style_price_list(scan_products(spark, source))


STYLE_PRICE_LIST_SQL = """
SELECT style_cd, string_agg(CAST(tag_price AS VARCHAR), ',' ORDER BY tag_price DESC) AS tag_price
FROM (SELECT DISTINCT style_cd, tag_price FROM products WHERE style_cd IS NOT NULL)
GROUP BY style_cd
"""


def style_manufacturer_list(spark: SparkSession, source: str) -> DataFrame:
    """Each style's manufacturers on approved orders, latest requested delivery first."""
    return weekly.style_manufacturer_list(scan_purchase_orders(spark, source))


STYLE_MANUFACTURER_LIST_SQL = f"""
SELECT style_cd,
       string_agg(mfac_compy_nm, ',' ORDER BY req_dt DESC NULLS FIRST, mfac_compy_nm) AS mfac_compy_nm_list
FROM (SELECT style_cd, mfac_compy_nm,
             CASE WHEN count(*) = count(indc_dt_req) THEN max(indc_dt_req) END AS req_dt
      FROM purchase_orders
      WHERE {APPROVED} AND style_cd IS NOT NULL AND mfac_compy_nm IS NOT NULL
      GROUP BY style_cd, mfac_compy_nm)
GROUP BY style_cd
"""


def style_default_image(spark: SparkSession, source: str) -> DataFrame:
    """The default image rows of each style."""
    return weekly.style_default_image(scan_style_images(spark, source))


STYLE_DEFAULT_IMAGE_SQL = """
SELECT style_cd, resize_url AS image_name FROM style_images WHERE default_yn = true
"""


def approved_orders(spark: SparkSession, source: str, countries=ORDER_COUNTRIES) -> DataFrame:
    """Order lines of the report's countries that have an approval date."""
    return weekly.approved_orders(scan_purchase_orders(spark, source), countries)


APPROVED_ORDERS_SQL = f"SELECT * FROM purchase_orders WHERE {APPROVED}"


def style_week_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Amount in millions, discount, average price and sell-through per style week."""
    return weekly.style_week_kpis(load_tables(spark, source))


STYLE_WEEK_KPIS_SQL = f"""
SELECT brd_cd, style_cd, end_dt,
       CAST(sale_amt // 1000000 AS BIGINT) AS sale_amt_kor_ttl,
       {_discount_sql('sale_amt', 'sale_tag')} AS discount,
       {_asp_sql('sale_amt', 'sale_qty')} AS asp,
       {_sell_through_sql('ac_sale_qty_cns', 'ac_stor_qty_kor')} AS sale_rate
FROM ({style_week_sql()})
"""


def weeks_of_inventory(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weeks of stock cover per brand style at the report week."""
    return weekly.weeks_of_inventory(load_tables(spark, source), as_of)


WEEKS_OF_INVENTORY_SQL = f"""
WITH sw AS ({style_week_sql(f"a.end_dt BETWEEN {AS_OF} - 21 AND {AS_OF}")}),
av AS (SELECT brd_cd, style_cd, CAST(sum(sale_qty) // 4 AS BIGINT) AS a4
       FROM sw GROUP BY brd_cd, style_cd)
SELECT c.brd_cd, c.style_cd, c.parent_prdt_kind_nm, c.stock_qty, c.sale_qty,
       v.a4 AS sale_qty_4wk_avg,
       CAST(CASE WHEN c.parent_prdt_kind_nm = 'ACC' AND v.a4 != 0 THEN {rdiv_sql('c.stock_qty', 'v.a4')}
                 WHEN c.parent_prdt_kind_nm != 'ACC' AND c.sale_qty != 0
                 THEN {rdiv_sql('c.stock_qty', 'c.sale_qty')}
                 ELSE c.stock_qty END AS BIGINT) AS woi
FROM sw c JOIN av v ON c.brd_cd = v.brd_cd AND c.style_cd IS NOT DISTINCT FROM v.style_cd
WHERE c.end_dt = {AS_OF}
"""


def channel_mix_by_brand_week(spark: SparkSession, source: str) -> DataFrame:
    """Net units by channel per brand week with each channel's share."""
    return weekly.channel_mix_by_brand_week(scan_weekly_sales(spark, source))


CHANNEL_MIX_BY_BRAND_WEEK_SQL = f"""
SELECT brd_cd, end_dt, t AS total_qty, r AS retail_qty, d AS duty_free_qty, w AS wholesale_qty,
       t - r - d - w AS other_qty,
       {_share_sql('r', 't')} AS retail_share,
       {_share_sql('d', 't')} AS duty_free_share,
       {_share_sql('w', 't')} AS wholesale_share
FROM (SELECT brd_cd, end_dt,
             CAST(sum(sale_nml_qty_cns + sale_ret_qty_cns) AS BIGINT) AS t,
             CAST(sum(sale_nml_qty_rtl + sale_ret_qty_rtl) AS BIGINT) AS r,
             CAST(sum(sale_nml_qty_notax + sale_ret_qty_notax) AS BIGINT) AS d,
             CAST(sum(sale_nml_qty_rf + sale_ret_qty_rf) AS BIGINT) AS w
      FROM weekly_sales WHERE brd_cd IS NOT NULL AND end_dt IS NOT NULL
      GROUP BY brd_cd, end_dt)
"""


def brand_weekly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Rows, products, net amounts, units, discount and average price per brand week."""
    return weekly.brand_weekly_totals(scan_weekly_sales(spark, source))


BRAND_WEEKLY_TOTALS_SQL = f"""
SELECT brd_cd, end_dt, rows, products, sale_amt, sale_tag, sale_qty,
       {_discount_sql('sale_amt', 'sale_tag')} AS discount,
       {_asp_sql('sale_amt', 'sale_qty')} AS asp
FROM (SELECT brd_cd, end_dt, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT prdt_cd) AS BIGINT) AS products,
             CAST(sum(sale_nml_sale_amt_cns + sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt,
             CAST(sum(sale_nml_tag_amt_cns + sale_ret_tag_amt_cns) AS BIGINT) AS sale_tag,
             CAST(sum(sale_nml_qty_cns + sale_ret_qty_cns) AS BIGINT) AS sale_qty
      FROM weekly_sales WHERE brd_cd IS NOT NULL AND end_dt IS NOT NULL
      GROUP BY brd_cd, end_dt)
"""


def weekly_top_styles(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The n best styles of every brand week by net amount."""
    return weekly.weekly_top_styles(load_tables(spark, source), n)


WEEKLY_TOP_STYLES_SQL = f"""
SELECT brd_cd, end_dt, ranking, style_cd, sale_amt FROM ({RANKED_SQL}) WHERE ranking <= 10
"""


def returns_by_style(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Units sold and returned per brand style and the return rate."""
    return weekly.returns_by_style(load_tables(spark, source), start, end)


RETURNS_BY_STYLE_SQL = f"""
SELECT brd_cd, style_cd, sold_qty, returned_qty, {_share_sql('returned_qty', 'sold_qty')} AS return_rate
FROM (SELECT a.brd_cd, b.style_cd, CAST(sum(a.sale_nml_qty_cns) AS BIGINT) AS sold_qty,
             CAST(-sum(a.sale_ret_qty_cns) AS BIGINT) AS returned_qty
      FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
      WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL
      GROUP BY a.brd_cd, b.style_cd)
"""

CATEGORY_WEEK_SQL = """
SELECT a.brd_cd, a.end_dt, b.sub_cat_nm,
       CAST(sum(a.sale_nml_sale_amt_cns + a.sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt,
       CAST(sum(a.sale_nml_tag_amt_cns + a.sale_ret_tag_amt_cns) AS BIGINT) AS sale_tag
FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL
GROUP BY a.brd_cd, a.end_dt, b.sub_cat_nm
"""


def category_sales_share(spark: SparkSession, source: str) -> DataFrame:
    """Each sub-category's net amount per brand week and its share of the week."""
    return weekly.category_sales_share(load_tables(spark, source))


CATEGORY_SALES_SHARE_SQL = f"""
SELECT brd_cd, end_dt, sub_cat_nm, sale_amt, {_share_sql('sale_amt', 'total')} AS share
FROM (SELECT *, sum(sale_amt) OVER (PARTITION BY brd_cd, end_dt) AS total FROM ({CATEGORY_WEEK_SQL}))
"""


def markdown_depth_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Discount depth of each sub-category per brand week."""
    return weekly.markdown_depth_by_category(load_tables(spark, source))


MARKDOWN_DEPTH_BY_CATEGORY_SQL = f"""
SELECT brd_cd, end_dt, sub_cat_nm, sale_amt, sale_tag,
       {_discount_sql('sale_amt', 'sale_tag')} AS discount
FROM ({CATEGORY_WEEK_SQL})
"""


def year_over_year_brand_week(spark: SparkSession, source: str) -> DataFrame:
    """Each brand week's net amount against the same week a year (364 days) earlier."""
    return weekly.year_over_year_brand_week(scan_weekly_sales(spark, source))


YEAR_OVER_YEAR_BRAND_WEEK_SQL = """
WITH w AS (SELECT brd_cd, end_dt,
                  CAST(sum(sale_nml_sale_amt_cns + sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt
           FROM weekly_sales WHERE brd_cd IS NOT NULL AND end_dt IS NOT NULL
           GROUP BY brd_cd, end_dt)
SELECT a.brd_cd, a.end_dt, a.sale_amt, p.sale_amt AS prior_amt,
       CASE WHEN p.sale_amt IS NOT NULL AND p.sale_amt != 0
            THEN CAST(a.sale_amt - p.sale_amt AS DOUBLE) / CAST(p.sale_amt AS DOUBLE) END AS growth
FROM w a LEFT JOIN w p ON p.brd_cd = a.brd_cd AND p.end_dt = a.end_dt - 364
"""


def season_sell_through(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sell-through to date of each brand season at the report week."""
    return weekly.season_sell_through(scan_weekly_sales(spark, source), as_of)


SEASON_SELL_THROUGH_SQL = f"""
SELECT brd_cd, sesn, s AS ac_sale_qty_cns, r AS ac_stor_qty_kor, {_sell_through_sql('s', 'r')} AS sale_rate
FROM (SELECT brd_cd, sesn,
             CAST(sum(ac_sale_nml_qty_cns + ac_sale_ret_qty_cns) AS BIGINT) AS s,
             CAST(sum(ac_stor_qty_kor) AS BIGINT) AS r
      FROM weekly_sales WHERE brd_cd IS NOT NULL AND end_dt = {AS_OF}
      GROUP BY brd_cd, sesn)
"""


def best_sellers_by_category(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The ten best styles of each brand, week and sub-category by net amount."""
    return weekly.best_sellers_by_category(load_tables(spark, source), n)


BEST_SELLERS_BY_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT brd_cd, end_dt, sub_cat_nm, style_cd,
         CAST(row_number() OVER (PARTITION BY brd_cd, end_dt, sub_cat_nm ORDER BY {RANK_ORDER}) AS BIGINT)
           AS ranking,
         sale_amt, sale_qty
  FROM (SELECT a.brd_cd, a.end_dt, b.sub_cat_nm, b.style_cd,
               CAST(sum(a.sale_nml_sale_amt_cns + a.sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt,
               CAST(sum(a.sale_nml_qty_cns + a.sale_ret_qty_cns) AS BIGINT) AS sale_qty
        FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
        WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL
        GROUP BY a.brd_cd, a.end_dt, b.sub_cat_nm, b.style_cd))
WHERE ranking <= 10
"""


def top_ten_entrants_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Styles entering or leaving each brand's weekly top ten."""
    return weekly.top_ten_entrants_dropouts(load_tables(spark, source))


TOP_TEN_ENTRANTS_DROPOUTS_SQL = f"""
WITH r AS ({RANKED_SQL}),
bw AS (SELECT DISTINCT brd_cd, end_dt FROM r),
t AS (SELECT * FROM r WHERE ranking <= 10 AND style_cd IS NOT NULL)
SELECT c.brd_cd, c.end_dt, c.style_cd, 'entered' AS change, c.ranking, p.ranking AS prev_ranking
FROM t c LEFT JOIN r p ON p.brd_cd = c.brd_cd AND p.style_cd = c.style_cd AND p.end_dt = c.end_dt - 7
WHERE NOT EXISTS (SELECT 1 FROM t q WHERE q.brd_cd = c.brd_cd AND q.style_cd = c.style_cd
                  AND q.end_dt = c.end_dt - 7)
UNION ALL
SELECT p.brd_cd, p.end_dt + 7 AS end_dt, p.style_cd, 'dropped' AS change, c.ranking,
       p.ranking AS prev_ranking
FROM t p JOIN bw ON bw.brd_cd = p.brd_cd AND bw.end_dt = p.end_dt + 7
LEFT JOIN r c ON c.brd_cd = p.brd_cd AND c.style_cd = p.style_cd AND c.end_dt = p.end_dt + 7
WHERE NOT EXISTS (SELECT 1 FROM t q WHERE q.brd_cd = p.brd_cd AND q.style_cd = p.style_cd
                  AND q.end_dt = p.end_dt + 7)
"""


def top_ten_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Runs of consecutive weeks each style spent in its brand's top ten."""
    return weekly.top_ten_streaks(load_tables(spark, source))


TOP_TEN_STREAKS_SQL = f"""
WITH t AS (SELECT * FROM ({RANKED_SQL}) WHERE ranking <= 10 AND style_cd IS NOT NULL),
s AS (SELECT t.*, NOT EXISTS (SELECT 1 FROM t q WHERE q.brd_cd = t.brd_cd AND q.style_cd = t.style_cd
                              AND q.end_dt = t.end_dt - 7) AS starts
      FROM t),
g AS (SELECT s.*, (SELECT max(q.end_dt) FROM s q WHERE q.brd_cd = s.brd_cd AND q.style_cd = s.style_cd
                    AND q.starts AND q.end_dt <= s.end_dt
                    AND (s.end_dt - q.end_dt) % 7 = 0) AS start_dt
      FROM s)
SELECT brd_cd, style_cd, start_dt, max(end_dt) AS last_dt, CAST(count(*) AS BIGINT) AS weeks,
       min(ranking) AS best_ranking
FROM g GROUP BY brd_cd, style_cd, start_dt
"""


def slow_movers(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """Per brand, the styles with the most weeks of cover among those holding stock."""
    return weekly.slow_movers(load_tables(spark, source), as_of, n)


SLOW_MOVERS_SQL = f"""
SELECT * FROM (
  SELECT brd_cd,
         CAST(row_number() OVER (PARTITION BY brd_cd ORDER BY woi DESC, style_cd ASC NULLS LAST) AS BIGINT)
           AS ranking,
         style_cd, woi, stock_qty
  FROM ({WEEKS_OF_INVENTORY_SQL}) WHERE stock_qty > 0 AND woi IS NOT NULL)
WHERE ranking <= 20
"""


def stockout_risk(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, weeks: int = 2) -> DataFrame:
    """Styles selling steadily whose stock covers fewer than two weeks."""
    return weekly.stockout_risk(load_tables(spark, source), as_of, weeks)


STOCKOUT_RISK_SQL = f"""
SELECT brd_cd, style_cd, stock_qty, sale_qty_4wk_avg FROM ({WEEKS_OF_INVENTORY_SQL})
WHERE sale_qty_4wk_avg > 0 AND stock_qty IS NOT NULL AND stock_qty < 2 * sale_qty_4wk_avg
"""


def manufacturer_sales(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Net sales of the styles each manufacturer made on approved orders."""
    return weekly.manufacturer_sales(load_tables(spark, source), start, end)


MANUFACTURER_SALES_SQL = f"""
WITH ss AS (SELECT b.style_cd, CAST(sum(a.sale_nml_sale_amt_cns + a.sale_ret_sale_amt_cns) AS BIGINT) AS amt
            FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
            WHERE a.end_dt IS NOT NULL AND b.style_cd IS NOT NULL GROUP BY b.style_cd),
m AS (SELECT DISTINCT mfac_compy_nm, style_cd FROM purchase_orders
      WHERE {APPROVED} AND mfac_compy_nm IS NOT NULL)
SELECT m.mfac_compy_nm, CAST(count(m.style_cd) AS BIGINT) AS styles,
       CAST(count(ss.style_cd) AS BIGINT) AS sold_styles, CAST(sum(ss.amt) AS BIGINT) AS sale_amt
FROM m LEFT JOIN ss ON ss.style_cd = m.style_cd
GROUP BY m.mfac_compy_nm
"""


def launch_curve(spark: SparkSession, source: str, weeks: int = 8) -> DataFrame:
    """Weekly net units of each brand style in its first eight weeks after launch."""
    return weekly.launch_curve(load_tables(spark, source), weeks)


LAUNCH_CURVE_SQL = f"""
WITH sw AS (SELECT brd_cd, style_cd, end_dt, sale_qty FROM ({style_week_sql()}) WHERE style_cd IS NOT NULL),
l AS (SELECT brd_cd, style_cd, min(end_dt) AS launch_dt FROM sw WHERE sale_qty > 0 GROUP BY brd_cd, style_cd),
g AS (SELECT l.brd_cd, l.style_cd, l.launch_dt, i,
             (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE max(sale_qty) END FROM sw
              WHERE sw.brd_cd = l.brd_cd AND sw.style_cd = l.style_cd AND sw.end_dt = l.launch_dt + CAST(7 * i AS INTEGER)) AS q
      FROM l, range(8) r(i))
SELECT brd_cd, style_cd, launch_dt, list(CAST(q AS BIGINT) ORDER BY i) AS weekly_qty
FROM g GROUP BY brd_cd, style_cd, launch_dt
"""


def price_change_styles(spark: SparkSession, source: str) -> DataFrame:
    """Styles whose products carry more than one list price."""
    return weekly.price_change_styles(scan_products(spark, source))


PRICE_CHANGE_STYLES_SQL = """
SELECT * FROM (SELECT style_cd, CAST(count(DISTINCT tag_price) AS BIGINT) AS n_prices,
                      min(tag_price) AS min_price, max(tag_price) AS max_price,
                      CAST(count(DISTINCT prdt_cd) AS BIGINT) AS products
               FROM products WHERE style_cd IS NOT NULL GROUP BY style_cd)
WHERE n_prices >= 2
"""


def order_to_first_sale(spark: SparkSession, source: str) -> DataFrame:
    """Days from a style's first requested delivery to its first week of positive sales."""
    return weekly.order_to_first_sale(load_tables(spark, source))


ORDER_TO_FIRST_SALE_SQL = f"""
WITH r AS (SELECT style_cd, min(indc_dt_req) AS first_req_dt FROM purchase_orders
           WHERE {APPROVED} AND style_cd IS NOT NULL AND indc_dt_req IS NOT NULL GROUP BY style_cd),
w AS (SELECT b.style_cd, a.end_dt, sum(a.sale_nml_qty_cns + a.sale_ret_qty_cns) AS q
      FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
      WHERE a.end_dt IS NOT NULL GROUP BY b.style_cd, a.end_dt),
f AS (SELECT style_cd, min(end_dt) AS first_sale_dt FROM w WHERE q > 0 GROUP BY style_cd)
SELECT r.style_cd, r.first_req_dt, f.first_sale_dt,
       CAST(f.first_sale_dt - r.first_req_dt AS BIGINT) AS lead_days
FROM r LEFT JOIN f ON f.style_cd = r.style_cd
"""
