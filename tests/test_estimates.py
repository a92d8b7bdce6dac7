"""Sketch bounds, heavy hitters, connected groups, forecast accuracy and clusters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from merchwise.jobs import estimates
from merchwise.plans.weekly import style_weeks
from merchwise.sources.tables import load_tables
from tests.helpers import duck


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): (r[2], r[3]) for r in estimates.approx_distinct_styles(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        """SELECT a.brd_cd, a.end_dt, count(DISTINCT a.prdt_cd), count(DISTINCT b.style_cd)
           FROM weekly_sales a LEFT JOIN products b ON a.prdt_cd = b.prdt_cd
           WHERE a.brd_cd IS NOT NULL AND a.end_dt IS NOT NULL GROUP BY 1, 2""",
    )
    assert len(est) == len(exact)
    for b, d, p, s in exact:
        pe, se = est[(b, d)]
        assert abs(pe - p) <= 0.05 * p and (pe > 0) == (p > 0)
        assert abs(se - s) <= 0.05 * s and (se > 0) == (s > 0)


def test_quantiles_within_one_percent_rank(spark, sf001):
    got = estimates.approx_asp_quantiles(spark, sf001).collect()
    _, prices = duck(
        sf001,
        """SELECT brd_cd, CAST(sale_nml_sale_amt_cns AS DOUBLE) / sale_nml_qty_cns FROM weekly_sales
           WHERE brd_cd IS NOT NULL AND sale_nml_sale_amt_cns IS NOT NULL AND sale_nml_qty_cns > 0""",
    )
    by_brand = {}
    for b, v in prices:
        by_brand.setdefault(b, []).append(v)
    assert len(got) == 4 * len(by_brand)
    for r in got:
        values = sorted(by_brand[r["brd_cd"]])
        n = len(values)
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_components_match_union_find(spark, sf001):
    got = {r[0]: (r[1], r[2], r[3]) for r in estimates.manufacturer_style_components(spark, sf001).collect()}
    _, lines = duck(sf001, "SELECT mfac_compy_nm, style_cd FROM purchase_orders WHERE mfac_compy_nm IS NOT NULL")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m, s in lines:
        find(("m", m))
        if s is not None:
            parent[find(("m", m))] = find(("s", s))
    groups = {}
    for m, _ in lines:
        groups.setdefault(find(("m", m)), set()).add(m)
    for members in groups.values():
        root = min(members)
        styles = {s for m, s in lines if m in members and s is not None}
        for m in members:
            assert got[m] == (root, len(members), len(styles))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_naive_on_the_held_out_week(spark, data_root, folder):
    as_of = dt.date(2023, 3, 19)
    source = f"{data_root}/{folder}"
    fc = estimates.demand_forecast(spark, source, as_of)
    tables = load_tables(spark, source)
    sw = style_weeks(tables, start=as_of, end=as_of + dt.timedelta(days=7)).filter(F.col("style_cd").isNotNull())
    now = sw.filter(F.col("end_dt") == as_of).select("brd_cd", "style_cd", F.coalesce("sale_qty", F.lit(0)).alias("naive"))
    nxt = sw.filter(F.col("end_dt") == as_of + dt.timedelta(days=7)).select(
        "brd_cd", "style_cd", F.coalesce("sale_qty", F.lit(0)).alias("actual")
    )
    rows = fc.join(now, ["brd_cd", "style_cd"]).join(nxt, ["brd_cd", "style_cd"], "left").collect()
    assert rows and all(r["forecast"] is not None for r in rows)
    mae = sum(abs(r["forecast"] - (r["actual"] or 0)) for r in rows) / len(rows)
    naive = sum(abs(r["naive"] - (r["actual"] or 0)) for r in rows) / len(rows)
    assert mae <= naive


def test_clusters_cover_each_launched_style_once(spark, sf001):
    a = estimates.sales_curve_clusters(spark, sf001).collect()
    b = estimates.sales_curve_clusters(spark, sf001).collect()
    keys = [(r["brd_cd"], r["style_cd"]) for r in a]
    assert len(keys) == len(set(keys)) > 0
    assert {r["cluster"] for r in a} <= set(range(4))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_full_sample_gives_exact_discount(spark, sf001):
    from merchwise.plans.estimates import sampled_discount_estimate
    from merchwise.plans.weekly import brand_weekly_totals

    tables = load_tables(spark, sf001)
    est = {(r[0], r[1]): r["discount_est"] for r in sampled_discount_estimate(tables.weekly_sales, 1.0).collect()}
    exact = {(r[0], r[1]): r["discount"] for r in brand_weekly_totals(tables.weekly_sales).collect()}
    assert est == exact
