"""Derived metrics of the best-seller report as Column expressions.

Each takes columns and returns a column, so the same rule serves the report,
the per-week KPI tables and the checks.  The NULL behaviour of each guard is
part of the rule: ``discount`` and ``asp`` give NULL for a NULL divisor while
``sell_through`` gives 0, as the guards are written the opposite way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchwise.functions.arith import _col, dec, idiv, rdiv
from merchwise.params import ACCESSORY_KIND, AMOUNT_UNIT, APPAREL_KIND

# Rank movement markers shown in the report: moved up, moved down, and
# unchanged or new this week.
UP_ARROW = "↑"
DOWN_ARROW = "↓"
UNCHANGED = "-"


def representative_code(
    max_kind: Column | str,
    max_part_cd: Column | str,
    style_cd: Column | str,
    apparel_kind: str = APPAREL_KIND,
) -> Column:
    """Apparel styles are shown by their largest part code, others by style."""
    return F.when(_col(max_kind) == F.lit(apparel_kind), _col(max_part_cd)).otherwise(
        _col(style_cd)
    )


def rank_movement(ranking: Column | str, prev_ranking: Column | str) -> Column:
    """'-' when new or unchanged, else an arrow and the number of places moved."""
    r, p = _col(ranking), _col(prev_ranking)
    return (
        F.when(p.isNull() | (p == r), F.lit(UNCHANGED))
        .when(p > r, F.concat(F.lit(UP_ARROW), (p - r).cast("string")))
        .otherwise(F.concat(F.lit(DOWN_ARROW), (r - p).cast("string")))
    )


def rank_delta(ranking: Column | str, prev_ranking: Column | str) -> tuple[Column, Column]:
    """(ranking_2wks, rank_check): the earlier rank or 0, and that minus the rank."""
    earlier = F.coalesce(_col(prev_ranking), F.lit(0).cast("long"))
    return earlier, earlier - _col(ranking)


def amount_in_millions(sale_amt: Column | str, unit: int = AMOUNT_UNIT) -> Column:
    """Net amount in whole units of ``unit``, truncated toward zero."""
    return idiv(sale_amt, unit)


def discount_rate(sale_amt: Column | str, sale_tag: Column | str) -> Column:
    """Percent below list price, rounded, not clamped; 0 when list value is 0."""
    tag = _col(sale_tag)
    return F.when(tag == 0, F.lit(0).cast("long")).otherwise(
        rdiv(F.lit(100).cast("decimal(38,0)") * (dec(tag) - dec(sale_amt)), tag)
    )


def average_selling_price(sale_amt: Column | str, sale_qty: Column | str) -> Column:
    """Amount per unit, rounded; 0 when no net units."""
    qty = _col(sale_qty)
    return F.when(qty == 0, F.lit(0).cast("long")).otherwise(rdiv(sale_amt, qty))


def blank_zero_history(history: Column | str) -> Column:
    """A history of exactly one zero week shows as empty text."""
    h = _col(history)
    return F.when(h == F.lit("0"), F.lit("")).otherwise(h)


def weeks_of_inventory(
    kind: Column | str,
    stock_qty: Column | str,
    sale_qty: Column | str,
    avg4: Column | str,
    accessory_kind: str = ACCESSORY_KIND,
) -> Column:
    """Weeks of stock cover.

    Accessories divide by the four-week average, other known kinds by this
    week's units; a zero or NULL divisor, or an unknown kind, falls back to
    the stock units themselves.
    """
    k, s, q, a = _col(kind), _col(stock_qty), _col(sale_qty), _col(avg4)
    return (
        F.when((k == F.lit(accessory_kind)) & (a != 0), rdiv(s, a))
        .when((k != F.lit(accessory_kind)) & (q != 0), rdiv(s, q))
        .otherwise(s)
    )


def sell_through(ac_sale_qty: Column | str, ac_stor_qty: Column | str) -> Column:
    """Units sold to date over units received to date, in percent, rounded."""
    stor = _col(ac_stor_qty)
    return F.when(
        stor != 0, rdiv(F.lit(100).cast("decimal(38,0)") * dec(ac_sale_qty), stor)
    ).otherwise(F.lit(0).cast("long"))
