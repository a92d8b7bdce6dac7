"""Latest-version merges and the incrementally refreshed style-week mart."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from merchwise.operators.aggregates import style_week_rollup
from merchwise.operators.joins import join_sales_products
from merchwise.plans.curation import (
    StyleWeekMart,
    merge_products,
    merge_weekly_sales,
    products_table,
    weekly_sales_table,
)
from merchwise.schemas import PRODUCTS, STYLE_WEEK, WEEKLY_SALES
from tests.fixtures import base_rows, other_measures, sales_row
from tests.helpers import norm

W1, W2 = dt.date(2023, 3, 12), dt.date(2023, 3, 19)


def ts(h):
    return dt.datetime(2023, 3, 20, h, 0, 0)


# Made-up loads: restatements, an exact repeat, a NULL key and a late row.
LOADS = [
    sales_row("A1", "M", W2, other_measures(100, 1), load_ts=ts(1)),
    sales_row("A1", "M", W2, other_measures(150, 2), load_ts=ts(3)),
    sales_row("A1", "M", W2, other_measures(120, 1), load_ts=ts(2)),
    sales_row("A1", "M", W2, other_measures(150, 2), load_ts=ts(3)),
    sales_row("B1", "M", W1, other_measures(50, 1), load_ts=ts(1)),
    sales_row("B1", "B", W1, other_measures(60, 1), load_ts=ts(4)),
    sales_row(None, "M", W1, other_measures(70, 1), load_ts=ts(1)),
    sales_row("B1", "M", W1, other_measures(55, 1), load_ts=ts(5)),
]


def curated_after(spark, path, batches):
    table = weekly_sales_table(path)
    for batch in batches:
        merge_weekly_sales(spark, table, spark.createDataFrame(batch, WEEKLY_SALES))
    return sorted(tuple(norm(x) for x in r) for r in table.read(spark).collect())


def test_upsert_keeps_latest_regardless_of_batching(spark, tmp_path):
    one = curated_after(spark, str(tmp_path / "one"), [LOADS])
    rows = list(LOADS)
    random.Random(3).shuffle(rows)
    split = curated_after(spark, str(tmp_path / "split"), [rows[:3], rows[3:6], rows[6:], rows[6:]])
    assert one == split
    amounts = {(r[0], r[1]): r[3] for r in one}
    assert amounts == {("A1", "M"): 150, ("B1", "M"): 55, ("B1", "B"): 60}


def test_products_upsert_latest_version_wins(spark, tmp_path):
    base = base_rows()["products"]
    later = [("C1",) + base[5][1:4] + (None, 1) + base[5][6:12] + (dt.datetime(2024, 1, 1),)]
    master = products_table(str(tmp_path / "master"))
    merge_products(spark, master, spark.createDataFrame(base, PRODUCTS))
    for _ in range(2):
        merge_products(spark, master, spark.createDataFrame(later, PRODUCTS))
    rows = {r["prdt_cd"]: r for r in master.read(spark).collect()}
    assert len(rows) == 9
    assert rows["C1"]["prdt_nm"] is None and rows["C1"]["tag_price"] == 1


def test_mart_refresh_equals_full_rollup(spark, tmp_path):
    data = base_rows()
    products = spark.createDataFrame(data["products"], PRODUCTS)
    sales = data["weekly_sales"] + LOADS
    mart = StyleWeekMart(str(tmp_path / "mart"), STYLE_WEEK)
    mart.refresh(spark, "b1", spark.createDataFrame(sales[:8], WEEKLY_SALES), products)
    before = {(r["brd_cd"], r["end_dt"]) for r in mart.read(spark).collect()}
    mart.refresh(spark, "b2", spark.createDataFrame(sales[8:], WEEKLY_SALES), products)
    mart.refresh(spark, "b2", spark.createDataFrame(sales[8:], WEEKLY_SALES), products)
    full = style_week_rollup(
        join_sales_products(
            spark.createDataFrame(sales, WEEKLY_SALES).filter(
                F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()
            ),
            products,
        )
    )
    got = sorted(tuple(norm(x) for x in r) for r in mart.read(spark).select(*full.columns).collect())
    assert got == sorted(tuple(norm(x) for x in r) for r in full.collect())
    assert before
    mart.rebuild(spark, products)
    assert len(mart.read(spark).collect()) == len(got)


def python_latest(rows):
    """Brute force: per key the row greatest by load_ts, then remaining columns."""
    best = {}
    for r in rows:
        if r[0] is None or r[1] is None or r[2] is None:
            continue
        key = (r[0], r[1], r[2])
        rank = (r[-1], tuple((v is not None, v) for v in r[3:-1]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted(tuple(norm(x) for x in v[1]) for v in best.values())


generated = st.lists(
    st.tuples(
        st.sampled_from(["A1", "B1", None]),
        st.sampled_from(["M", "B"]),
        st.sampled_from([W1, W2]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.integers(1, 3),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=4, deadline=None)
@given(generated, st.integers(1, 3))
def test_generated_batches_merge_like_brute_force(spark, tmp_path_factory, rows, pieces):
    # Made-up loads with colliding keys and load times.
    full = [sales_row(p, b, w, other_measures(a, 1), load_ts=ts(h)) for p, b, w, a, h in rows]
    size = max(1, len(full) // pieces)
    batches = [full[i:i + size] for i in range(0, len(full), size)]
    got = curated_after(spark, str(tmp_path_factory.mktemp("gen")), batches)
    assert got == python_latest(full)
