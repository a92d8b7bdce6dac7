"""Data-quality jobs and their DuckDB restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchwise.plans import quality
from merchwise.schemas import SALES_MEASURES
from merchwise.sources.tables import (
    scan_products,
    scan_purchase_orders,
    scan_style_images,
    scan_weekly_sales,
)

KEY_NOT_NULL = "prdt_cd IS NOT NULL AND brd_cd IS NOT NULL AND end_dt IS NOT NULL"
STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
CURRENT_ROWS_SQL = f"""
SELECT * FROM weekly_sales WHERE {KEY_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY prdt_cd, brd_cd, end_dt
                           ORDER BY load_ts DESC, ac_sale_nml_qty_cns DESC NULLS LAST,
                                    sale_nml_qty_cns DESC NULLS LAST, sale_ret_qty_cns DESC NULLS LAST,
                                    ac_sale_ret_qty_cns DESC NULLS LAST) = 1
"""


def weekly_sales_dedup_exact(spark: SparkSession, source: str) -> DataFrame:
    """Collapse exact repeated fact rows and count how often each occurred."""
    return quality.weekly_sales_dedup_exact(scan_weekly_sales(spark, source))


WEEKLY_SALES_DEDUP_EXACT_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM weekly_sales GROUP BY ALL
"""


def weekly_sales_validation_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows breaking each data-quality rule, to decide whether a load can be published."""
    return quality.weekly_sales_validation_summary(
        scan_weekly_sales(spark, source), scan_products(spark, source)
    )


def _unclean(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} != upper({STRIP.format(c=c)}))"


WEEKLY_SALES_VALIDATION_SUMMARY_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM weekly_sales GROUP BY ALL),
v AS (SELECT prdt_cd, brd_cd, end_dt FROM d WHERE {KEY_NOT_NULL}
      GROUP BY prdt_cd, brd_cd, end_dt HAVING count(*) >= 2)
SELECT 'null key' AS rule, CAST(count(*) AS BIGINT) AS rows FROM weekly_sales WHERE NOT ({KEY_NOT_NULL})
UNION ALL
SELECT 'not sunday', CAST(count(*) AS BIGINT) FROM weekly_sales WHERE end_dt IS NOT NULL AND isodow(end_dt) != 7
UNION ALL
SELECT 'unclean code', CAST(count(*) AS BIGINT) FROM weekly_sales WHERE {_unclean('prdt_cd')} OR {_unclean('brd_cd')}
UNION ALL
SELECT 'unknown product', CAST(count(*) AS BIGINT) FROM weekly_sales s
WHERE prdt_cd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.prdt_cd = s.prdt_cd)
UNION ALL
SELECT 'null measure', CAST(count(*) AS BIGINT) FROM weekly_sales
WHERE {' OR '.join(f'{m} IS NULL' for m in SALES_MEASURES)}
UNION ALL
SELECT 'exact repeat', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM d
UNION ALL
SELECT 'restated', CAST(count(*) AS BIGINT) FROM weekly_sales s JOIN v
  ON s.prdt_cd = v.prdt_cd AND s.brd_cd = v.brd_cd AND s.end_dt = v.end_dt
"""


def restated_rows_audit(spark: SparkSession, source: str) -> DataFrame:
    """Keys loaded more than once with different figures, first and last net amount."""
    return quality.restated_rows_audit(scan_weekly_sales(spark, source))


RESTATED_ROWS_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weekly_sales WHERE {KEY_NOT_NULL}),
x AS (SELECT prdt_cd, brd_cd, end_dt, load_ts, sale_nml_sale_amt_cns + sale_ret_sale_amt_cns AS amt,
             min(load_ts) OVER k AS f, max(load_ts) OVER k AS l
      FROM d WINDOW k AS (PARTITION BY prdt_cd, brd_cd, end_dt))
SELECT prdt_cd, brd_cd, end_dt, CAST(count(*) AS BIGINT) AS versions,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
       max(amt) FILTER (WHERE load_ts = f) AS first_amt, max(amt) FILTER (WHERE load_ts = l) AS last_amt,
       max(amt) FILTER (WHERE load_ts = l) - max(amt) FILTER (WHERE load_ts = f) AS amt_change
FROM x GROUP BY prdt_cd, brd_cd, end_dt HAVING count(*) >= 2
"""


def cumulative_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Product weeks whose to-date units sold fell below the previous week's."""
    return quality.cumulative_consistency_check(scan_weekly_sales(spark, source))


CUMULATIVE_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT prdt_cd, brd_cd, end_dt,
         lag(end_dt) OVER w AS prev_end_dt, lag(ac_sale_nml_qty_cns) OVER w AS prev_ac_sale,
         ac_sale_nml_qty_cns AS ac_sale
  FROM ({CURRENT_ROWS_SQL}) WINDOW w AS (PARTITION BY prdt_cd, brd_cd ORDER BY end_dt))
WHERE prev_ac_sale IS NOT NULL AND ac_sale IS NOT NULL AND ac_sale < prev_ac_sale
"""


def to_date_rebuild(spark: SparkSession, source: str) -> DataFrame:
    """To-date units rebuilt from weekly flows and compared with the loaded ones."""
    return quality.to_date_rebuild(scan_weekly_sales(spark, source))


TO_DATE_REBUILD_SQL = f"""
SELECT *, coalesce(rebuilt_nml = loaded_nml AND rebuilt_ret = loaded_ret, false) AS matches FROM (
  SELECT prdt_cd, brd_cd, end_dt,
         CAST(sum(sale_nml_qty_cns) OVER w AS BIGINT) AS rebuilt_nml,
         CAST(sum(sale_ret_qty_cns) OVER w AS BIGINT) AS rebuilt_ret,
         ac_sale_nml_qty_cns AS loaded_nml, ac_sale_ret_qty_cns AS loaded_ret
  FROM ({CURRENT_ROWS_SQL})
  WINDOW w AS (PARTITION BY prdt_cd, brd_cd ORDER BY end_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def stock_identity_check(spark: SparkSession, source: str) -> DataFrame:
    """Fact rows whose stock differs from receipts minus net units sold to date."""
    return quality.stock_identity_check(scan_weekly_sales(spark, source))


STOCK_IDENTITY_CHECK_SQL = """
SELECT prdt_cd, brd_cd, end_dt, load_ts, stock_qty,
       ac_stor_qty_kor - ac_sale_nml_qty_cns - ac_sale_ret_qty_cns AS expected,
       stock_qty - (ac_stor_qty_kor - ac_sale_nml_qty_cns - ac_sale_ret_qty_cns) AS gap
FROM weekly_sales
WHERE stock_qty IS NOT NULL AND ac_stor_qty_kor IS NOT NULL AND ac_sale_nml_qty_cns IS NOT NULL
  AND ac_sale_ret_qty_cns IS NOT NULL
  AND stock_qty != ac_stor_qty_kor - ac_sale_nml_qty_cns - ac_sale_ret_qty_cns
"""


def orphan_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sold product codes unknown to the master, and whether cleaning would match."""
    return quality.orphan_sales(scan_weekly_sales(spark, source), scan_products(spark, source))


ORPHAN_SALES_SQL = f"""
SELECT o.*, EXISTS (SELECT 1 FROM products p WHERE p.prdt_cd = upper({STRIP.format(c='o.prdt_cd')}))
         AS cleaned_match
FROM (SELECT prdt_cd, CAST(count(*) AS BIGINT) AS rows, min(end_dt) AS first_dt, max(end_dt) AS last_dt,
             CAST(sum(sale_nml_sale_amt_cns + sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt
      FROM weekly_sales s
      WHERE prdt_cd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.prdt_cd = s.prdt_cd)
      GROUP BY prdt_cd) o
"""


def duplicate_product_codes(spark: SparkSession, source: str) -> DataFrame:
    """Product codes delivered more than once in the master."""
    return quality.duplicate_product_codes(scan_products(spark, source))


DUPLICATE_PRODUCT_CODES_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM products GROUP BY ALL)
SELECT prdt_cd, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT tag_price) AS BIGINT) AS prices,
       CAST(count(DISTINCT style_cd) AS BIGINT) AS styles, max(upd_ts) AS latest_upd_ts
FROM d GROUP BY prdt_cd HAVING sum(c) >= 2
"""


def style_kind_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Styles whose products disagree on product kind."""
    return quality.style_kind_conflicts(scan_products(spark, source))


STYLE_KIND_CONFLICTS_SQL = """
SELECT style_cd,
       string_agg(DISTINCT parent_prdt_kind_nm, ',' ORDER BY parent_prdt_kind_nm) AS kinds,
       bool_or(parent_prdt_kind_nm IS NULL) AS has_null
FROM products WHERE style_cd IS NOT NULL GROUP BY style_cd
HAVING count(DISTINCT parent_prdt_kind_nm)
       + max(CASE WHEN parent_prdt_kind_nm IS NULL THEN 1 ELSE 0 END) >= 2
"""


def manufacturer_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Manufacturer names that differ only in letter case or white space."""
    return quality.manufacturer_name_variants(scan_purchase_orders(spark, source))


MANUFACTURER_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT mfac_compy_nm AS raw,
                  lower(regexp_replace({STRIP.format(c='mfac_compy_nm')}, '\\s+', ' ', 'g')) AS norm
           FROM purchase_orders WHERE mfac_compy_nm IS NOT NULL)
SELECT norm AS norm_name, CAST(count(DISTINCT raw) AS BIGINT) AS variants,
       list_sort(list(DISTINCT raw)) AS names, CAST(count(*) AS BIGINT) AS lines
FROM n GROUP BY norm HAVING count(DISTINCT raw) >= 2
"""


def default_image_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Styles with no default image or with more than one."""
    return quality.default_image_conflicts(
        scan_style_images(spark, source), scan_products(spark, source)
    )


DEFAULT_IMAGE_CONFLICTS_SQL = """
WITH m AS (SELECT DISTINCT style_cd FROM products WHERE style_cd IS NOT NULL),
i AS (SELECT style_cd, count(*) FILTER (WHERE default_yn) AS defaults,
             count(DISTINCT resize_url) FILTER (WHERE default_yn) AS distinct_urls,
             count(*) AS images
      FROM style_images WHERE style_cd IS NOT NULL GROUP BY style_cd),
s AS (SELECT style_cd FROM m UNION SELECT style_cd FROM i)
SELECT s.style_cd, CAST(coalesce(i.defaults, 0) AS BIGINT) AS defaults,
       CAST(coalesce(i.distinct_urls, 0) AS BIGINT) AS distinct_urls,
       CAST(coalesce(i.images, 0) AS BIGINT) AS images, m.style_cd IS NOT NULL AS in_master
FROM s LEFT JOIN i ON i.style_cd = s.style_cd LEFT JOIN m ON m.style_cd = s.style_cd
WHERE coalesce(i.defaults, 0) != 1
"""


def unknown_style_references(spark: SparkSession, source: str) -> DataFrame:
    """Styles named by images or orders that the product master does not know."""
    return quality.unknown_style_references(
        scan_products(spark, source),
        scan_style_images(spark, source),
        scan_purchase_orders(spark, source),
    )


UNKNOWN_STYLE_REFERENCES_SQL = """
WITH r AS (SELECT style_cd, 1 AS i, 0 AS o FROM style_images
           UNION ALL SELECT style_cd, 0, 1 FROM purchase_orders)
SELECT style_cd, CAST(sum(i) AS BIGINT) AS image_rows, CAST(sum(o) AS BIGINT) AS order_lines
FROM r WHERE style_cd IS NOT NULL
  AND style_cd NOT IN (SELECT style_cd FROM products WHERE style_cd IS NOT NULL)
GROUP BY style_cd
"""
