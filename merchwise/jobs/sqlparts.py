"""Shared fragments of the DuckDB restatements used to test the jobs.

The restatements express each job's rules in plain SQL (joins and
window functions, no shared code with the Spark plans) so that the tests
compare two independent formulations.  Integer ratios are rounded half away
from zero exactly, in HUGEINT.
"""

from __future__ import annotations


def rdiv_sql(n: str, d: str) -> str:
    """Exact ``n / d`` rounded half away from zero (HUGEINT arithmetic)."""
    return (
        f"(CASE WHEN (({n}) < 0) = (({d}) < 0) THEN 1 ELSE -1 END"
        f" * ((2 * abs(CAST({n} AS HUGEINT)) + abs(CAST({d} AS HUGEINT)))"
        f" // (2 * abs(CAST({d} AS HUGEINT)))))"
    )


def net_sql(pair: str, alias: str) -> str:
    """``sum(normal + return)`` of a measure pair, cast back to BIGINT."""
    return f"CAST(sum(sale_nml_{pair} + sale_ret_{pair}) AS BIGINT) AS {alias}"


# The style-week roll-up over sales joined to the product master.
STYLE_WEEK_SELECT = """
    a.brd_cd, b.style_cd, a.end_dt,
    CASE WHEN max(b.parent_prdt_kind_nm) = '의류' THEN max(b.part_cd) ELSE b.style_cd END AS repr_cd,
    max(b.parent_prdt_kind_nm) AS parent_prdt_kind_nm,
    max(b.prdt_nm) AS prdt_nm,
    max(b.tag_price) AS tag_price,
    CAST(sum(a.sale_nml_sale_amt_cns + a.sale_ret_sale_amt_cns) AS BIGINT) AS sale_amt,
    CAST(sum(a.sale_nml_tag_amt_cns + a.sale_ret_tag_amt_cns) AS BIGINT) AS sale_tag,
    CAST(sum(a.sale_nml_qty_cns + a.sale_ret_qty_cns) AS BIGINT) AS sale_qty,
    CAST(sum(a.sale_nml_qty_rtl + a.sale_ret_qty_rtl) AS BIGINT) AS sale_qty_rtl,
    CAST(sum(a.sale_nml_qty_notax + a.sale_ret_qty_notax) AS BIGINT) AS sale_qty_notax,
    CAST(sum(a.sale_nml_qty_rf + a.sale_ret_qty_rf) AS BIGINT) AS sale_qty_rfdome,
    CAST(sum(a.sale_nml_qty_rf + a.sale_ret_qty_rf + a.sale_nml_qty_notax
             + a.sale_ret_qty_notax) AS BIGINT) AS sale_qty_dutyrfdome,
    CAST(sum(a.wh_stock_qty) AS BIGINT) AS wh_stock_qty,
    CAST(sum(a.stock_qty) AS BIGINT) AS stock_qty,
    CAST(sum(a.ac_stor_qty_kor) AS BIGINT) AS ac_stor_qty_kor,
    CAST(sum(a.ac_sale_nml_qty_cns + a.ac_sale_ret_qty_cns) AS BIGINT) AS ac_sale_qty_cns
"""


def style_week_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT {STYLE_WEEK_SELECT}
    FROM weekly_sales a JOIN products b ON a.prdt_cd = b.prdt_cd
    WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL AND ({where})
    GROUP BY a.brd_cd, b.style_cd, a.end_dt
    """


RANK_ORDER = "sale_amt DESC NULLS FIRST, style_cd ASC NULLS LAST"
