"""Jobs on changes over time: hand-worked tables and day-by-day recomputation."""

import datetime as dt
from dataclasses import replace

import pytest
from merchwise.plans.curation import (
    merge_product_versions,
    product_periods,
    products_table,
)
from merchwise.plans.weekly import weekly_top_styles
from merchwise.schemas import PRODUCTS, WEEKLY_SALES
from merchwise.sources.tables import load_tables
from tests.test_planning import AS_OF, FACT, PRODUCT, rows, table, tables


def day(n):
    return dt.datetime(2023, 4, n, 12)


def test_product_periods_do_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    versions = [
        {"upd_ts": day(1), "tag_price": 100},
        {"upd_ts": day(2), "tag_price": 100},  # changes nothing, until day 1.5 arrives
        {"upd_ts": day(3), "tag_price": None},
        {"upd_ts": day(4), "tag_price": None},
        {"upd_ts": day(5), "tag_price": 100},
    ]
    late = {"upd_ts": day(1) + dt.timedelta(hours=12), "tag_price": 80}
    for name, deliveries in {
        "early": [versions + [late]],
        "late": [versions[3:], versions[:3], versions[:3], [late]],
    }.items():
        stored = products_table(str(tmp_path / name))
        for delivery in deliveries:
            merge_product_versions(spark, stored, table(spark, PRODUCTS, PRODUCT, delivery))
        got = product_periods(stored.read(spark)).orderBy("valid_from").collect()
        starts = [day(1), late["upd_ts"], day(2), day(3), day(5)]
        assert [(r.valid_from, r.valid_to) for r in got] == list(zip(starts, starts[1:] + [None]))
        assert [r.tag_price for r in got] == [100, 80, 100, None, 100]


@pytest.fixture
def mistyped(spark, tmp_path):
    sales = [
        {"prdt_cd": " p ", "brd_cd": "m ", "end_dt": AS_OF - dt.timedelta(days=6), "stock_qty": 1, "load_ts": day(2)},
        {"prdt_cd": "P", "stock_qty": 2, "load_ts": day(1)},
        {"prdt_cd": "q ", "stock_qty": 3},  # the master knows this very code
        {"prdt_cd": "zz ", "stock_qty": 4},  # unknown in any form
        {"prdt_cd": None, "stock_qty": 5},
    ]
    table(spark, WEEKLY_SALES, FACT, sales).write.parquet(f"{tmp_path}/in/weekly_sales.parquet")
    products = [{}, {"prdt_cd": "q "}, {"prdt_cd": "Q"}, {"prdt_cd": "Q"}]
    table(spark, PRODUCTS, PRODUCT, products).write.parquet(f"{tmp_path}/in/products.parquet")
    return tmp_path
