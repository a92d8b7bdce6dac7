"""Exact rounding and the report metrics' NULL and zero rules."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from merchwise.functions.arith import idiv, rdiv
from merchwise.functions.metrics import (
    average_selling_price,
    discount_rate,
    rank_movement,
    sell_through,
    weeks_of_inventory,
)


def half_away(n: int, d: int) -> int:
    q = Fraction(n, d)
    magnitude = int(abs(q) + Fraction(1, 2))
    return magnitude if q >= 0 else -magnitude


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**15), 10**15),
            st.integers(-(10**6), 10**6).filter(lambda d: d != 0),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_rdiv_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rdiv("n", "d")).collect()]
    assert got == [half_away(n, d) for n, d in pairs]


def test_rdiv_cases_doubles_get_wrong(spark):
    df = spark.createDataFrame([(29 * 100, 200), (-29 * 100, 200), (5, 2), (-5, 2), (0, -3)], "n long, d long")
    assert [r[0] for r in df.select(rdiv("n", "d")).collect()] == [15, -15, 3, -3, 0]


def test_idiv_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-7,), (7,), (-1500000,)], "n long")
    assert [r[0] for r in df.select(idiv("n", 4)).collect()] == [-1, 1, -375000]


def test_metric_guards(spark):
    df = spark.createDataFrame(
        [(100, 0, 0, 0, 0), (None, None, None, None, None), (50, 200, 3, 10, 0)],
        "amt long, tag long, qty long, ac_sale long, ac_stor long",
    )
    out = df.select(
        discount_rate("amt", "tag").alias("d"),
        average_selling_price("amt", "qty").alias("a"),
        sell_through("ac_sale", "ac_stor").alias("s"),
    ).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0), (None, None, 0), (75, 17, 0)]


def test_weeks_of_inventory_fallbacks(spark):
    df = spark.createDataFrame(
        [("ACC", 9, 3, 0), ("ACC", 10, 3, 4), ("의류", 10, 4, 0), ("의류", 10, 0, 5), (None, 7, 2, 2),
         ("ACC", 10, 3, None), ("SHOES", 10, -4, 0)],
        "k string, s long, q long, a long",
    )
    got = [r[0] for r in df.select(weeks_of_inventory("k", "s", "q", "a")).collect()]
    assert got == [9, 3, 3, 10, 7, 10, -3]


def test_rank_movement_arrows(spark):
    df = spark.createDataFrame([(1, 3), (2, 2), (3, None), (5, 4), (1, 12)], "r long, p long")
    got = [r[0] for r in df.select(rank_movement("r", "p")).collect()]
    assert got == ["↑2", "-", "-", "↓1", "↑11"]


def test_ordered_list_skips_nulls(spark):
    from merchwise.operators.aggregates import ordered_list

    df = spark.createDataFrame([(1, 2, None), (1, 1, 5), (2, 1, None)], "g int, o int, v long")
    got = dict(df.groupBy("g").agg(ordered_list("v", "o").alias("l")).collect())
    assert got == {1: "5", 2: None}
