"""Vector codes against plain Lloyd iterations over all rows."""

import hashlib
import math

import numpy as np
import pytest

from merchwise.llm import jobs
from merchwise.llm.vector_codes import compress, distances, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain(vectors, parts=8, entries=16, rounds=6, scale=4096):
    """Codes, errors and codebooks by comparing everything in every round."""
    kept = sorted(
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v, *_ in vectors
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    if not kept:
        return {}, []
    values = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = [values[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        found = [((values[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        codes = np.stack([x.argmin(axis=1) for x in found], axis=1)
        for p in range(parts if turn < rounds else 0):
            for e in set(codes[:, p]):
                own = values[codes[:, p] == e, p]
                books[p][e] = own.sum(axis=0) // len(own)
    errors = sum(x.min(axis=1) for x in found)
    return {i: (codes[n].tolist(), int(errors[n])) for n, (i, _) in enumerate(kept)}, books


def made(seed, count, size=16):
    rng = np.random.default_rng(seed)
    # Coarse values, so that many distances tie.
    return [(int(i), (rng.integers(-3, 4, size) / 4).tolist(), int(i % 3), "x") for i in rng.permutation(count)]


ODD = [
    (900, None, 1, None),
    (901, [0.5] * 15 + [None], 1, None),
    (902, [float("nan")] + [0.0] * 15, 2, None),
    (903, [float("inf")] + [0.0] * 15, 2, None),
    (904, [0.25] * 16, None, None),
    (905, [-0.25] * 16, None, None),
]


@pytest.mark.parametrize("rows", [made(1, 300) + ODD, made(2, 5), ODD[:2]])
def test_same_as_comparing_everything(spark, rows):
    found = compress(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r.vec_id: (np.frombuffer(r.codes, "<i4").tolist(), r.error) for r in found.rows.collect()}
    want, books = plain(rows)
    assert got == want
    assert found.codebooks.tolist() == [x.tolist() for x in books] or not books


def test_moved_entries_alone_give_the_full_result():
    rng = np.random.default_rng(5)
    values, old = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (16, 3))
    moved = rng.random(16) < 0.3
    new = np.where(moved[:, None], rng.integers(-4, 5, (16, 3)), old)
    before, after = distances(values, old), distances(values, new)
    codes, errors = reassign(values, new, moved, before.argmin(axis=1), before.min(axis=1))
    assert (codes == after.argmin(axis=1)).all() and (errors == after.min(axis=1)).all()


def test_vectors_of_other_lengths_count_as_filled_with_zeros(spark):
    rows = [(i, v[: 13 + i % 4], 0, "x") for i, v, *_ in made(3, 60)]
    longest = [(i, v + [0.0] * (16 - len(v)), 0, "x") for i, v, *_ in rows]
    got, want = (
        {r.vec_id: (r.codes, r.error) for r in compress(spark.createDataFrame(x, SCHEMA)).rows.collect()}
        for x in (rows, longest)
    )
    assert got == want


def test_job_states_codes_errors_and_codebooks(spark, tmp_path):
    rows = made(4, 200) + ODD
    spark.createDataFrame(rows, SCHEMA).drop("codes").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain(rows)
    labels = {i: label for i, _, label, _ in rows}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    got = jobs.vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == {
        i: (
            bytes(codes).hex(),
            error,
            sum(e for j, (_, e) in want.items() if labels[j] == labels[i]),
            hashlib.sha256(numbers.encode()).hexdigest(),
        )
        for i, (codes, error) in want.items()
    }
