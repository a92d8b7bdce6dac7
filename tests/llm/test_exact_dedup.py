"""Exact duplicates against a plain grouping of the texts."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from merchwise.llm.exact_dedup import drop_copies, find_copies, golomb_decode, golomb_encode


@given(st.sets(st.integers(0, 2**45)))
def test_golomb_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert (golomb_decode(golomb_encode(values)) == values).all()


def table(spark):
    texts = ["", None, "a", "A", "a ", "é", "é", "x" * 300_000, "x" * 299_999 + "y"]
    rows = [(i, texts[i % len(texts)] if i % 3 else f"own {i}", i * 2) for i in range(400)]
    rows += [(1000 + i, "a text that most rows share", 0) for i in range(500)]
    rows += [(None, "a", 1), (7, "twice", 1), (7, "twice", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, keep_id long").repartition(7)


def test_copies_match_a_plain_grouping(spark):
    rows, df = table(spark)
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    want = sorted(
        (str(i), max(x for x in g if x is not None), len(g), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, _ in rows
        for g in [groups[t or ""]]
    )
    # With a bitmap of 2 ** 20 bits or more than needed, the result is the same.
    for bits in (20, 30):
        got = find_copies(df, most_bits=bits).collect()
        assert sorted((str(r[0]), r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_copies_keeps_one_whole_row_per_text(spark):
    rows, df = table(spark)
    kept = drop_copies(df)
    assert kept.columns == df.columns
    got = kept.collect()
    last = {}
    for i, t, more in rows:
        if i is not None:
            last[t or ""] = max(last.get(t or "", (-1, 0)), (i, more))
    assert sorted((r.text or "", r.doc_id, r.keep_id) for r in got) == sorted(
        (t, *v) for t, v in last.items()
    )
    assert drop_copies(df.limit(0)).count() == 0 == find_copies(df.limit(0)).count()
