"""A small hand-built merchandising dataset with worked-out report values.

All rows are made up for the tests.  Brand M, report week ending
2023-03-19; the expected report was worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

from merchwise.schemas import PRODUCTS, PURCHASE_ORDERS, SALES_MEASURES, STYLE_IMAGES, WEEKLY_SALES
from merchwise.sources.tables import Tables

AS_OF = dt.date(2023, 3, 19)
LOAD_TS = dt.datetime(2023, 3, 20, 1, 0, 0)

PRODUCTS_ROWS = [
    ("A1", "A", "GA1", "의류", "Tee", 99000),
    ("A2", "A", "GA2", "의류", "Tee v2", 109000),
    ("A3", "A", "GA3", "의류", "Tee v3", 99000),
    ("B1", "B", "GB", "ACC", "Cap", 40000),
    ("B2", "B", "GB", "ACC", "Cap v2", 45000),
    ("C1", "C", "GC", "ACC", "Bag", 100000),
    ("D1", "D", "GD", "SHOES", "Runner", 120000),
    ("E1", "E", "GE", None, "Watch", 500000),
    ("F1", "F", "GF", "의류", "Coat", 300000),
]

# Report-week measures in stored order (normal/return pairs, then stock and
# to-date figures): amt, tag, qty, rtl, notax, rf, wh_stock, stock, ac_stor, ac_sale.
REPORT_WEEK = {
    "A1": (3000000, -200000, 4000000, -250000, 40, -2, 30, -2, 6, 0, 4, 0, 20, 100, 400, 310, -10),
    "A2": (1100000, 0, 1250000, 0, 12, 0, 10, 0, 1, 0, 1, 0, 5, 25, 100, 75, 0),
    "B1": (870000, 0, 2000000, 0, 50, 0, 50, None, 0, 0, 0, 0, 700, 1710, 2000, 290, 0),
    "C1": (300000, 0, 300000, 0, 3, 0, 0, 0, 3, 0, 0, 0, 0, 9, 0, 3, 0),
    "D1": (120000, -120000, 120000, -120000, 1, -1, 1, -1, 0, 0, 0, 0, 2, 6, 6, 1, -1),
    "E1": (0, -1500000, 0, -3500000, 0, -7, 0, -7, 0, 0, 0, 0, 4, 14, None, 8, -7),
    "Z9": (9000000, 0, 9000000, 0, 90, 0, 90, 0, 0, 0, 0, 0, 0, 0, 90, 90, 0),
}

# Other weeks: (product, brand, week, normal amount, normal units); other measures 0.
OTHER_SALES = [
    ("F1", "M", dt.date(2023, 3, 12), 6000000, 20),
    ("B1", "M", dt.date(2023, 3, 12), 1200000, 30),
    ("A1", "M", dt.date(2023, 3, 12), 900000, 9),
    ("E1", "M", dt.date(2023, 3, 12), 100000, 1),
    ("B1", "M", dt.date(2023, 2, 26), 400000, 10),
    ("B1", "M", dt.date(2023, 2, 19), 4000000, 100),
    ("A1", "M", dt.date(2022, 12, 25), 700000, 7),
    ("A1", "M", dt.date(2022, 12, 18), 9900000, 99),
    ("A1", "M", dt.date(2023, 3, 26), 9900000, 99),
    ("A1", "B", dt.date(2023, 3, 19), 9900000, 99),
]

IMAGES_ROWS = [("A", "a.jpg", True), ("A", "a-back.jpg", False), ("B", "b-back.jpg", False)]

ORDERS_ROWS = [
    (1, "A", "Zeta", dt.date(2023, 1, 10), "KR", dt.date(2022, 12, 1), 10),
    (2, "A", "Alpha", dt.date(2023, 2, 10), "A", dt.date(2022, 12, 1), 10),
    (3, "A", "Zeta", dt.date(2023, 4, 10), "KR", dt.date(2023, 3, 25), 10),
    (4, "A", "Gamma", dt.date(2023, 3, 1), "CN", dt.date(2022, 12, 1), 10),
    (5, "B", "Delta", dt.date(2023, 3, 1), "KR", None, 10),
]

EXPECTED_REPORT = {
    "ranking": [1, 2, 3, 4, 5],
    "rank_growth": ["↑2", "-", "-", "-", "↓1"],
    "rank_check": [2, 0, -3, -4, -1],
    "ranking_2wks": [3, 2, 0, 0, 4],
    "prdt_cd": ["A", "B", "C", "D", "E"],
    "repr_cd": ["GA2", "B", "C", "D", "E"],
    "prdt_nm": ["Tee v2", "Cap", "Bag", "Runner", "Watch"],
    "tag_price": ["109000,99000", "45000,40000", "100000", "120000", "500000"],
    "image_name": ["a.jpg", None, None, None, None],
    "sale_amt_kor_ttl": [3, 0, 0, 0, -1],
    "discount": [22, 57, 0, 0, 57],
    "asp": [78000, 17400, 100000, 0, 214286],
    "sales12": ["7,9,50", "100,10,30,50", "3", "", "1,-7"],
    "sale_qty_kor_ttl": [50, 50, 3, 0, -7],
    "sale_qty_kor_retail": [38, None, 0, 0, -7],
    "sale_qty_kor_duty": [7, 0, 3, 0, 0],
    "sale_qty_kor_rfwholesale": [5, 0, 0, 0, 0],
    "sale_qty_kor_dutyrfwholesale": [12, 0, 3, 0, 0],
    "wh_stock_qty_kor": [25, 700, 0, 2, 4],
    "stock_qty_kor": [125, 1710, 9, 6, 14],
    "sale_qty_4wk_avg": [14, 22, 0, 0, -1],
    "ac_sale_qty_cns": [375, 290, 3, 0, 1],
    "ac_stor_qty_kor": [500, 2000, 0, 6, None],
    "woi": [3, 78, 9, 6, 14],
    "sale_rate": [75, 15, 0, 0, 0],
    "mfac_compy_nm_list": ["Zeta,Alpha", None, None, None, None],
}


def sales_row(prdt, brand, week, measures, load_ts=LOAD_TS, sesn="23S"):
    return (prdt, brand, week, *measures, sesn, load_ts)


def other_measures(amount, units):
    m = [0] * len(SALES_MEASURES)
    m[0], m[4] = amount, units
    return tuple(m)


def base_rows():
    """Mutable copies of the four tables' rows."""
    sales = [sales_row(p, "M", AS_OF, m) for p, m in REPORT_WEEK.items()]
    sales += [sales_row(p, b, d, other_measures(a, q)) for p, b, d, a, q in OTHER_SALES]
    products = [r + ("Tops", "Golf", "SPRING", "Tee", "ADULT", "공용", LOAD_TS) for r in PRODUCTS_ROWS]
    return {
        "weekly_sales": sales,
        "products": products,
        "style_images": list(IMAGES_ROWS),
        "purchase_orders": list(ORDERS_ROWS),
    }


def make_tables(spark, data=None) -> Tables:
    data = data or base_rows()
    return Tables(
        weekly_sales=spark.createDataFrame(data["weekly_sales"], WEEKLY_SALES),
        products=spark.createDataFrame(data["products"], PRODUCTS),
        style_images=spark.createDataFrame(data["style_images"], STYLE_IMAGES),
        purchase_orders=spark.createDataFrame(data["purchase_orders"], PURCHASE_ORDERS),
    )


def replace_measure(row, name, value):
    """A copy of a sales row with one measure changed."""
    idx = 3 + SALES_MEASURES.index(name)
    return row[:idx] + (value,) + row[idx + 1:]
