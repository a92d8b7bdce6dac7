"""Near vectors against all pairs, with dense groups and odd vectors."""

import numpy as np
import pytest

from merchwise.llm import embedding_dedup
from merchwise.llm.embedding_dedup import closest_filters, filter_counts, near_vectors
from merchwise.llm.jobs import near_duplicate_vectors


def brute(ids, vectors, similarity=0.9):
    x = np.array(vectors, np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= similarity
    np.fill_diagonal(near, False)
    return dict(zip(ids, near.sum(axis=1))), near


@pytest.mark.parametrize("block", [2000, 40])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(4)
    loose = rng.standard_normal((600, 64))
    center = rng.standard_normal(64)
    tight = center + 0.02 * rng.standard_normal((150, 64))
    # Pairs whose cosine is close to the limit, on either side.
    edge = loose[:300] + 0.47 * rng.standard_normal((300, 64))
    vectors = np.concatenate([loose, tight, edge, loose[:5]])
    ids = list(range(10, 10 + len(vectors)))
    want, near = brute(ids, vectors)
    rows = [(i, [float(x) for x in v], "x") for i, v in zip(ids, vectors)]
    odd = [(1, None), (2, []), (3, [0.0] * 64), (4, [float("nan")] * 64), (5, [None] * 64), (6, [1.0] * 3)]
    odd += [(7, [float("inf")] + [1.0] * 63)]
    df = spark.createDataFrame(
        rows + rows[:20] + [(*o, "x") for o in odd], "vec_id long, embedding array<float>, links string"
    )
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    assert set(got) == set(ids) | {o[0] for o in odd}
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert all(got[i].n_links <= want[i] for i in ids)
    assert sum(got[i].n_links for i in ids) >= 0.98 * sum(want.values())
    on_edge = sum(want[i] > 0 for i in ids[:300])
    assert on_edge > 100 and sum(got[i].n_links > 0 for i in ids[:300]) >= 0.95 * on_edge
    tight_ids = ids[600:750]
    assert {got[i].component_id for i in tight_ids} == {tight_ids[0]}
    assert all(got[i].n_links == want[i] for i in tight_ids)


@pytest.mark.parametrize("kind", ["float", "double", "int"])
def test_copies_count_as_links(spark, kind):
    # 700 copies of one vector, 3 of a near one, 2 of another direction and 2 without any.
    vectors = [[9, 1, 0, 0]] * 700 + [[9, 2, 0, 0]] * 3 + [[0, 0, 5, -5]] * 2 + [[0, 0, 0, 0]] * 2 + [[-9, 0, 0, 1]]
    number = int if kind == "int" else float
    rows = [(900 - i, [number(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    got = {r.vec_id: tuple(r)[1:] for r in near_vectors(df).collect()}
    assert len(got) == len(rows)
    assert {got[i] for i in range(201, 901)} == {(702, 198, False)}
    assert [got[i] for i in (198, 199, 200)] == [(702, 198, True), (702, 198, False), (702, 198, False)]
    assert [got[i] for i in (196, 197)] == [(1, 196, True), (1, 196, False)]
    assert all(got[i] == (0, i, True) for i in (193, 194, 195))


def test_job_columns(spark, tmp_path):
    rows = [(3, [1.0, 0.0], 1), (4, [1.0, 0.1], 2), (5, [0.0, 1.0], None), (6, None, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in near_duplicate_vectors(spark, str(tmp_path)).collect())
    assert got == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (6, 0, 6, True)]


def test_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors(df).count() == 0


@pytest.mark.parametrize("rows", [80_000, 2_300_000, 76_000_000])
def test_near_pairs_meet_in_tables_of_any_size(rows):
    rng = np.random.default_rng(6)
    one, other = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9 * one + np.sqrt(1 - 0.9**2) * other
    met = 0
    for at in range(0, 3000, 250):
        lists = [closest_filters(x[at : at + 250], *filter_counts(rows, 20)) for x in (one, near)]
        met += sum(bool(np.intersect1d(a, b).size) for a, b in zip(*lists))
    assert met >= 0.996 * 3000
