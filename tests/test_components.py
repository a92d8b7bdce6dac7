"""Connected components: long chains, hubs, cycles and odd links."""

import random

from merchwise.operators.components import connected_components
from merchwise.plans.graph import manufacturer_style_components


def test_components_of_random_graphs_match_union_find(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1000, 1300)]  # a long chain
    links += [(5, i) for i in range(2000, 2200)]  # a hub
    links += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(links + links[:50] + [(None, 3), (7, None)], "a long, b long")
    got = {r[0]: r[1] for r in connected_components(df, "a", "b").collect()}
    assert got == {x: root(x) for x in parent if root(x) != x}


def test_no_links_give_no_components(spark):
    df = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(df, "a", "b").count() == 0


def test_a_chain_of_300_manufacturers_is_one_group(spark):
    rows = [(f"m{i:03}", f"s{i + d:03}") for i in range(300) for d in (0, 1)]
    rows += [("alone", None), (None, "s000")]
    df = spark.createDataFrame(rows, "mfac_compy_nm string, style_cd string")
    got = {tuple(r)[1:] for r in manufacturer_style_components(df).collect()}
    assert got == {("m000", 300, 301), ("alone", 1, 0)}
