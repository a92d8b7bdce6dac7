"""Exact integer arithmetic as native Spark expressions.

Ratios in the reports are exact fractions rounded half away from zero.
Doubles get such ratios wrong (29/200*100 is 14.499... as a double), so the
rounding is done on integers: for ``d != 0``

    rdiv(n, d) = sign(n*d) * ((2*|n| + |d|) div (2*|d|))

computed in ``decimal(38,0)`` so that no product of amounts overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: Column | str) -> Column:
    """Widen an integer column to ``decimal(38,0)`` before multiplying."""
    return _col(c).cast(WIDE)


def idiv(n: Column | str, d: Column | str | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as a long."""
    d = F.lit(d) if isinstance(d, int) else _col(d)
    return F.call_function("div", _col(n), d).cast("long")


def rdiv(n: Column | str, d: Column | str) -> Column:
    """``n / d`` exactly, rounded half away from zero, as a long.

    NULL when either side is NULL.  A zero divisor raises under ANSI mode,
    so callers guard it the way each metric requires.
    """
    n_, d_ = dec(n), dec(d)
    magnitude = F.call_function("div", F.abs(n_) * 2 + F.abs(d_), F.abs(d_) * 2)
    return (
        F.when((n_ < 0) == (d_ < 0), magnitude).otherwise(-magnitude).cast("long")
    )


def net(normal: Column | str, returned: Column | str) -> Column:
    """Row-level net figure: normal plus return (returns are stored negative).

    NULL when either side is NULL, so a sum over rows skips such rows
    entirely instead of counting one side.
    """
    return _col(normal) + _col(returned)


def net_sum(normal: Column | str, returned: Column | str) -> Column:
    """Sum of row-level net figures; NULL when no row has both sides."""
    return F.sum(net(normal, returned))
