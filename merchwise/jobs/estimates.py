"""Estimation, graph and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchwise.params import DEFAULT_AS_OF
from merchwise.plans import clusters, estimates, forecast, graph
from merchwise.sources.tables import load_tables, scan_purchase_orders, scan_weekly_sales


def approx_distinct_styles(spark: SparkSession, source: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products and styles sold per brand week."""
    return estimates.approx_distinct_styles(load_tables(spark, source), lg_config_k)


def approx_asp_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of unit selling prices per brand."""
    return estimates.approx_asp_quantiles(scan_weekly_sales(spark, source))


def approx_heavy_hitter_styles(spark: SparkSession, source: str, phi: float = 0.001) -> DataFrame:
    """Styles taking at least a share ``phi`` of all net units."""
    return estimates.heavy_hitter_styles(load_tables(spark, source), phi)


def sampled_discount_estimate(
    spark: SparkSession, source: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Weekly discount rate per brand estimated from a sample of fact rows."""
    return estimates.sampled_discount_estimate(scan_weekly_sales(spark, source), fraction, seed)


def manufacturer_style_components(spark: SparkSession, source: str) -> DataFrame:
    """Manufacturers grouped by connection through shared styles."""
    return graph.manufacturer_style_components(scan_purchase_orders(spark, source))


def demand_forecast(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next-week net units per brand style, by the best backtested moving average."""
    return forecast.demand_forecast(load_tables(spark, source), as_of)


def sales_curve_clusters(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Styles clustered by the shape of their weekly sales: basics, fads and seasonal styles."""
    return clusters.sales_curve_clusters(load_tables(spark, source), k)


APPROX_HEAVY_HITTER_STYLES_SQL = """
WITH u AS (SELECT b.style_cd, CAST(sum(a.sale_nml_qty_cns + a.sale_ret_qty_cns) AS BIGINT) AS qty_est
           FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
           WHERE b.style_cd IS NOT NULL GROUP BY b.style_cd)
SELECT style_cd, qty_est FROM u WHERE qty_est >= 0.001 * (SELECT sum(qty_est) FROM u)
"""

MANUFACTURER_STYLE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT mfac_compy_nm AS m, style_cd AS s FROM purchase_orders
                     WHERE mfac_compy_nm IS NOT NULL AND style_cd IS NOT NULL),
n AS (SELECT DISTINCT mfac_compy_nm AS m FROM purchase_orders WHERE mfac_compy_nm IS NOT NULL),
adj AS (SELECT DISTINCT a.m AS x, b.m AS y FROM e a JOIN e b ON a.s = b.s
        UNION SELECT m, m FROM n),
reach(x, y) AS (SELECT x, y FROM adj UNION SELECT r.x, adj.y FROM reach r JOIN adj ON r.y = adj.x),
g AS (SELECT x, min(y) AS group_id FROM reach GROUP BY x)
SELECT g.x AS mfac_compy_nm, g.group_id,
       CAST((SELECT count(*) FROM g g2 WHERE g2.group_id = g.group_id) AS BIGINT) AS group_size,
       CAST((SELECT count(DISTINCT e.s) FROM e JOIN g g3 ON g3.x = e.m WHERE g3.group_id = g.group_id)
            AS BIGINT) AS group_styles
FROM g
"""
