"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest

from merchwise.llm import hard_negatives, jobs
from merchwise.llm.hard_negatives import Bucket, mine

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score double"


def plain(rows, anchors, positives=5, negatives=10, share=(30, 90), scale=256):
    kept = {
        i: (label, np.array([math.floor(scale * float(np.float32(x))) for x in v]))
        for i, v, label, *_ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for a in filter(anchors, kept):
        score = {i: int(v @ kept[a][1]) for i, (_, v) in kept.items()}
        best = sorted(kept, key=lambda i: (-score[i], i))
        for p in [i for i in best if i != a and kept[i][0] == kept[a][0]][:positives]:
            fit = [
                i
                for i in best
                if kept[i][0] != kept[a][0] and share[0] * score[p] <= 100 * score[i] <= share[1] * score[p]
            ]
            found |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(fit[:negatives], 1)}
    return found


def made(seed, count, size=6):
    """Coarse vectors of very different lengths, with many ties."""
    rng = np.random.default_rng(seed)
    lengths = rng.choice([0.1, 1, 1, 8], count)
    values = rng.integers(-2, 3, (count, size)) / 2 * lengths[:, None]
    return [(i, v.tolist(), int(rng.integers(3)), "x", 0.0) for i, v in enumerate(values)]


ODD = [
    (1000, None, 1, None, None),
    (1001, [1.0] * 6, None, None, None),
    (1002, [1.0] * 5 + [None], 1, None, None),
    (1003, [float("nan")] * 6, 1, None, None),
    (1010, [0.0] * 6, 1, None, None),
    (1020, [1.0] * 6, 7, None, None),
]


@pytest.mark.parametrize("bucket", [16, 4096])
@pytest.mark.parametrize("rows", [made(1, 400) + ODD, made(2, 3), ODD[:2]])
def test_same_as_scoring_every_pair(spark, monkeypatch, rows, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0").collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("least", [0.2, 0.6, 0.9, 0.99])
def test_pruning_loses_no_row_that_reaches_the_score(least):
    rng = np.random.default_rng(7)
    rows = rng.integers(-300, 300, (2000, 5))
    anchors = np.concatenate([rows[:40], rng.integers(-300, 300, (40, 5))]).astype(float)
    bucket = Bucket(np.arange(2000), np.zeros(2000), rows)
    scores = anchors @ rows.T
    asked = least * np.linalg.norm(anchors, axis=1) * bucket.longest
    whole, some = bucket.candidates(anchors, asked)
    for i in set(range(80)) - set(whole.tolist()):
        assert set(np.flatnonzero(scores[i] >= asked[i])) <= set(some.get(i, np.zeros(0)).tolist())
    assert least < 0.9 or sum(map(len, some.values())) < 0.2 * scores.size


def test_job_moves_some_labels_first(spark, tmp_path):
    rows = made(3, 600)
    spark.createDataFrame(rows, SCHEMA).select("vec_id", "embedding", "label").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    moved = [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label, *_ in rows]
    got = jobs.vector_negatives(spark, str(tmp_path))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == plain(moved, lambda i: i % 100 == 0)
