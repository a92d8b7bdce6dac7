"""Generated sales: ranks, earlier ranks and histories against a plain loop.

The small random tables are made up by hypothesis, with NULL figures and codes,
ties and several brands and weeks.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from merchwise.params import ReportParams
from merchwise.plans.best_sellers import best_sellers_all_brands
from merchwise.schemas import PRODUCTS, PURCHASE_ORDERS, SALES_MEASURES, STYLE_IMAGES, WEEKLY_SALES
from merchwise.sources.tables import Tables

AS_OF = dt.date(2023, 3, 19)
WEEKS = [AS_OF - dt.timedelta(days=7 * k) for k in (0, 0, 1, 2, 5, 13)]
CODES = ["P1", "P2", "P3", "P4", "P5"]
figure = st.one_of(st.none(), st.integers(-5, 9))
sales = st.lists(
    st.tuples(
        st.sampled_from([*CODES, None]), st.sampled_from(["M", "B", None]), st.sampled_from(WEEKS), figure, figure
    ),
    min_size=1,
    max_size=40,
)


def net(rows, place):
    known = [r[place] for r in rows if r[place] is not None]
    return sum(known) if known else None


def plain(rows, top_n):
    """Rank, earlier rank and history of each brand's best styles; product P1 is style S1."""
    groups = {}
    for row in rows:
        if row[0] and row[1]:
            groups.setdefault((row[1], row[2], "S" + row[0][1:]), []).append(row)

    def ranked(brand, week):
        own = [(style, net(r, 3)) for (b, w, style), r in groups.items() if (b, w) == (brand, week)]
        own.sort(key=lambda x: (x[1] is not None, -(x[1] or 0), x[0]))
        return [style for style, _ in own]

    found = set()
    for brand in {b for b, _, _ in groups}:
        before = ranked(brand, AS_OF - dt.timedelta(days=7))
        for rank, style in enumerate(ranked(brand, AS_OF)[:top_n], 1):
            earlier = before.index(style) + 1 if style in before else 0
            weeks = sorted(w for b, w, s in groups if (b, s) == (brand, style))
            recent = [w for w in weeks if w >= AS_OF - dt.timedelta(days=84)]
            units = [net(groups[brand, w, style], 4) for w in recent]
            history = ",".join(str(u) for u in units if u is not None) or None
            found.add((brand, rank, style, earlier, "" if history == "0" else history))
    return found


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales, st.integers(1, 4))
def test_generated_sales_match_a_plain_loop(spark, rows, top_n):
    loaded = dt.datetime(2023, 3, 20)

    def measures(amount, units):
        known = {"sale_nml_sale_amt_cns": amount, "sale_nml_qty_cns": units}
        return [known.get(name, 0) for name in SALES_MEASURES]

    fact = [(p, b, w, *measures(a, u), "23S", loaded) for p, b, w, a, u in rows]
    master = [(p, "S" + p[1:], p, "ACC", p, 100, "c", "d", "s", "i", "a", "x", loaded) for p in CODES]
    tables = Tables(
        weekly_sales=spark.createDataFrame(fact, WEEKLY_SALES),
        products=spark.createDataFrame(master, PRODUCTS),
        style_images=spark.createDataFrame([], STYLE_IMAGES),
        purchase_orders=spark.createDataFrame([], PURCHASE_ORDERS),
    )
    report = best_sellers_all_brands(tables, AS_OF, ReportParams(top_n=top_n)).collect()
    got = {(r.brd_cd, r.ranking, r.prdt_cd, r.ranking_2wks, r.sales12) for r in report}
    assert len(got) == len(report) and got == plain(rows, top_n)
