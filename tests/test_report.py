"""The best-seller report on hand-built rows: golden values and edge cases."""

import datetime as dt

import pytest

from merchwise.params import ReportParams
from merchwise.plans.best_sellers import (
    best_sellers_all_brands,
    best_sellers_backfill,
    best_sellers_for_brand,
)
from merchwise.schemas import REPORT, REPORT_COLUMNS
from tests.fixtures import (
    AS_OF,
    EXPECTED_REPORT,
    base_rows,
    make_tables,
    other_measures,
    replace_measure,
    sales_row,
)


def report(spark, data=None, brand="M", as_of=AS_OF, **params):
    return best_sellers_for_brand(make_tables(spark, data), as_of, brand, ReportParams(**params))


def types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def column(rows, name):
    return [r[name] for r in rows]


def sales_index(data, prdt, week=AS_OF, brand="M"):
    for i, r in enumerate(data["weekly_sales"]):
        if r[0] == prdt and r[1] == brand and r[2] == week:
            return i
    raise KeyError(prdt)


def test_golden_report_all_columns(spark):
    df = report(spark)
    assert types(df.schema) == types(REPORT)
    rows = df.collect()
    assert len(rows) == 5
    for name in REPORT_COLUMNS:
        assert column(rows, name) == EXPECTED_REPORT[name], name


def test_thirteen_weeks_of_history(spark):
    data = base_rows()
    for k in range(1, 13):
        data["weekly_sales"].append(
            sales_row("C1", "M", AS_OF - dt.timedelta(days=7 * k), other_measures(1, 1))
        )
    rows = report(spark, data).collect()
    c = next(r for r in rows if r["prdt_cd"] == "C")
    assert len(c["sales12"].split(",")) == 13


def test_zero_history_is_not_blanked_twice(spark):
    data = base_rows()
    data["weekly_sales"].append(sales_row("D1", "M", dt.date(2023, 3, 5), other_measures(0, 0)))
    d = next(r for r in report(spark, data).collect() if r["prdt_cd"] == "D")
    assert d["sales12"] == "0,0"
    assert d["ranking_2wks"] == 0


def test_null_return_quantity_drops_the_row_from_units(spark):
    data = base_rows()
    i = sales_index(data, "C1")
    data["weekly_sales"][i] = replace_measure(data["weekly_sales"][i], "sale_ret_qty_cns", None)
    c = next(r for r in report(spark, data).collect() if r["prdt_cd"] == "C")
    assert c["sale_qty_kor_ttl"] is None
    assert c["asp"] is None
    assert c["sales12"] is None
    assert c["sale_qty_4wk_avg"] is None
    assert c["woi"] == 9


def test_amount_ties_break_by_style(spark):
    data = base_rows()
    i = sales_index(data, "C1")
    data["weekly_sales"][i] = replace_measure(data["weekly_sales"][i], "sale_nml_sale_amt_cns", 870000)
    rows = report(spark, data).collect()
    assert column(rows, "prdt_cd")[:3] == ["A", "B", "C"]


def test_null_amount_ranks_first(spark):
    data = base_rows()
    i = sales_index(data, "C1")
    data["weekly_sales"][i] = replace_measure(data["weekly_sales"][i], "sale_ret_sale_amt_cns", None)
    first = report(spark, data).collect()[0]
    assert first["prdt_cd"] == "C"
    assert first["discount"] is None and first["asp"] is None


def test_large_amounts_do_not_overflow(spark):
    data = base_rows()
    i = sales_index(data, "C1")
    data["weekly_sales"][i] = replace_measure(
        data["weekly_sales"][i], "sale_nml_sale_amt_cns", 30000000000
    )
    c = next(r for r in report(spark, data).collect() if r["prdt_cd"] == "C")
    assert c["asp"] == 10000000000


def test_manufacturer_with_open_delivery_date_comes_first(spark):
    data = base_rows()
    data["purchase_orders"].append((6, "A", "Alpha", None, "KR", dt.date(2022, 12, 1), 5))
    a = report(spark, data).collect()[0]
    assert a["mfac_compy_nm_list"] == "Alpha,Zeta"


def test_two_default_images_take_two_places(spark):
    data = base_rows()
    data["style_images"] = [("A", "a.jpg", True), ("A", "a-back.jpg", True), ("B", "b-back.jpg", False)]
    rows = report(spark, data, top_n=2).collect()
    assert column(rows, "prdt_cd") == ["A", "A"]
    assert column(rows, "image_name") == ["a-back.jpg", "a.jpg"]


def test_repeated_master_row_doubles_sales(spark):
    data = base_rows()
    data["products"].append(next(p for p in data["products"] if p[0] == "C1"))
    c = next(r for r in report(spark, data).collect() if r["prdt_cd"] == "C")
    assert c["sale_qty_kor_ttl"] == 6
    assert c["stock_qty_kor"] == 18


def test_null_style_is_ranked_but_joins_nothing(spark):
    data = base_rows()
    data["products"] = [
        (p[0], None) + p[2:] if p[0] == "B1" else p for p in data["products"]
    ]
    rows = report(spark, data).collect()
    second = rows[1]
    assert second["prdt_cd"] is None
    assert second["sales12"] is None
    assert second["sale_qty_4wk_avg"] is None
    assert second["ranking_2wks"] == 0
    assert second["tag_price"] is None


@pytest.mark.parametrize(
    "brand, as_of", [("x' or '1'='1", AS_OF), ("M", dt.date(2023, 3, 18))]
)
def test_unknown_brand_or_week_gives_an_empty_report(spark, brand, as_of):
    df = report(spark, brand=brand, as_of=as_of)
    assert types(df.schema) == types(REPORT)
    assert df.count() == 0


def test_all_brands_equals_each_brand(spark):
    tables = make_tables(spark)
    together = best_sellers_all_brands(tables, AS_OF).collect()
    for brand in {r["brd_cd"] for r in together}:
        alone = best_sellers_for_brand(tables, AS_OF, brand).collect()
        mine = [tuple(r)[1:] for r in together if r["brd_cd"] == brand]
        assert mine == [tuple(r) for r in alone]


def test_top_n_is_a_prefix_of_top_n_plus_one(spark):
    tables = make_tables(spark)
    three = best_sellers_for_brand(tables, AS_OF, "M", ReportParams(top_n=3)).collect()
    four = best_sellers_for_brand(tables, AS_OF, "M", ReportParams(top_n=4)).collect()
    assert [tuple(r) for r in three] == [tuple(r) for r in four[:3]]


def test_row_order_and_partitioning_do_not_matter(spark):
    data = base_rows()
    data["weekly_sales"] = list(reversed(data["weekly_sales"]))
    tables = make_tables(spark, data)
    shuffled = tables.weekly_sales.repartition(5)
    from merchwise.sources.tables import Tables

    t2 = Tables(shuffled, tables.products, tables.style_images, tables.purchase_orders)
    assert [tuple(r) for r in best_sellers_for_brand(t2, AS_OF, "M").collect()] == [
        tuple(r) for r in report(spark).collect()
    ]


def test_backfill_week_equals_single_week_report(spark):
    tables = make_tables(spark)
    weeks = best_sellers_backfill(tables, dt.date(2023, 3, 12), AS_OF).collect()
    assert {r["as_of"] for r in weeks} == {dt.date(2023, 3, 12), AS_OF}
    m = [tuple(r)[2:] for r in weeks if r["as_of"] == AS_OF and r["brd_cd"] == "M"]
    # The backfill comes in no particular order.
    assert sorted(m, key=repr) == sorted((tuple(r) for r in report(spark).collect()), key=repr)


def test_facet_and_season_filters_restrict_sales(spark):
    from merchwise.plans.best_sellers import best_sellers_by_facets, best_sellers_by_season

    data = base_rows()
    data["products"] = [
        p[:10] + (("KIDS",) if p[1] == "A" else ("ADULT",)) + p[11:] for p in data["products"]
    ]
    tables = make_tables(spark, data)
    kids = best_sellers_by_facets(tables, AS_OF, "M", {"adult_kids_nm": ["KIDS"]}).collect()
    assert column(kids, "prdt_cd") == ["A"]
    assert best_sellers_by_season(tables, AS_OF, "M", ["23S_SPRING"]).count() == 5
    assert best_sellers_by_season(tables, AS_OF, "M", ["22F_FALL"]).count() == 0


def test_rows_outside_the_brand_and_weeks_do_not_matter(spark):
    data = base_rows()
    # Made-up extra sales: another brand, and weeks before the history and after the report week.
    data["weekly_sales"] += [
        sales_row("C1", "ZZ", AS_OF, other_measures(99999999, 999)),
        sales_row("C1", "M", dt.date(2022, 12, 11), other_measures(99999999, 999)),
        sales_row("C1", "M", dt.date(2023, 4, 2), other_measures(99999999, 999)),
    ]
    assert [tuple(r) for r in report(spark, data).collect()] == [
        tuple(r) for r in report(spark).collect()
    ]


def test_catalog_source_reads_managed_tables(spark, tmp_path):
    from merchwise.jobs import reports

    tables = make_tables(spark)
    for name in ("weekly_sales", "products", "style_images", "purchase_orders"):
        getattr(tables, name).createOrReplaceTempView(name)
    got = reports.best_sellers(spark, "catalog:")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in report(spark).collect()]
