"""Near-duplicate embeddings through spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.operators.components import connected_components
from merchwise.session import shared_dir

# Vectors compared at once; larger buckets are split into pairs of such parts.
BLOCK = 2000
# Vectors that a bucket holds on average.
BUCKET = 512
# Vectors from which on each one needs more filters.
FEW = 80_000
SEED = 11


@lru_cache
def _codes(size: int, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and ``codes`` unit directions for each half of the rotated vector."""
    rng = np.random.default_rng([SEED, size, codes])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    halves = [rng.standard_normal((codes, n)) for n in (size // 2, size - size // 2)]
    return turn, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) for h in halves)


def unit_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors, in double precision, of the rows with a direction.

    A vector that is zero or has a NULL or non-finite component has none.
    """
    rows = rows.astype(np.float64)
    largest = np.abs(rows).max(axis=1, initial=0)
    good = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    rows = rows[good] / largest[good, None]
    return good, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def filter_counts(rows: int, filters: int) -> tuple[int, int]:
    """Directions of each half, and filters of each vector, for a table of ``rows`` vectors.

    More directions make narrower caps, in which fewer near pairs meet.  With
    the fifth root of the rows as many more filters for each vector, the share
    of pairs found stays the same.
    """
    filters = math.ceil(filters * max(1.0, rows / FEW) ** 0.2)
    return max(16, math.ceil(math.sqrt(rows * filters / BUCKET))), filters


def _top(scores: np.ndarray, count: int) -> np.ndarray:
    return np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count]


def closest_filters(units: np.ndarray, codes: int, filters: int) -> np.ndarray:
    """The ``filters`` filters closest to each unit vector, in ascending order.

    A filter is a pair of directions, one per half of the vector, and scores
    the sum of both products.  The best pairs combine the best of each half, so
    the list is decoded without scoring every pair.
    """
    size = units.shape[1]
    turn, left, right = _codes(size, codes)
    turned = units @ turn
    a, b = turned[:, : size // 2] @ left.T, turned[:, size // 2 :] @ right.T
    i, j = _top(a, filters), _top(b, filters)
    a, b = np.take_along_axis(a, i, 1), np.take_along_axis(b, j, 1)
    pairs = (i[:, :, None] * codes + j[:, None, :]).reshape(len(units), -1)
    best = _top((a[:, :, None] + b[:, None, :]).reshape(len(units), -1), filters)
    return np.sort(np.take_along_axis(pairs, best, 1), axis=1).astype("<i4")


def _decode(
    codes: int, filters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Every vector once for each of its filters, with all of them, as it is stored."""
    for batch in batches:
        vectors = batch.column(1)
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]):
            own = batch.filter(pa.array(sizes == size))
            kind = "<f4" if own.column(1).type.value_type == pa.float32() else "<f8"
            flat = own.column(1).flatten().to_numpy(zero_copy_only=False).astype(kind)
            good, units = unit_rows(flat.reshape(-1, size))
            blobs = [x.tobytes() for x in flat.reshape(-1, size)[good]]
            ids, copies = (own.column(i).take(pa.array(good)) for i in (0, 2))
            for start in range(0, len(good), 512):
                lists = closest_filters(units[start : start + 512], codes, filters)
                row = np.repeat(np.arange(len(lists)), lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row + start)),
                        copies.take(pa.array(row + start)),
                        pa.array(np.full(len(row), size, np.int32)),
                        pa.array(lists.ravel()),
                        pa.array([blobs[i + start] for i in row], pa.binary()),
                        pa.array([lists[i].tobytes() for i in row], pa.binary()),
                    ],
                    ["id", "copies", "size", "filter", "vector", "filters"],
                )


def _first_shared(filters: list[bytes], own: int) -> np.ndarray:
    """Whether two members of the bucket of filter ``own`` share no lower filter."""
    lists = [x[x < own] for x in (np.frombuffer(x, "<i4") for x in filters)]
    names, columns = np.unique(np.concatenate(lists), return_inverse=True)
    has = np.zeros((len(lists), len(names)), np.float32)
    has[np.repeat(np.arange(len(lists)), [len(x) for x in lists]), columns] = 1
    return has @ has.T == 0


def _compare(similarity: float, kind: str, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A bucket's members with a link: the lowest member reached, and links counted here.

    Two vectors may meet in several buckets; only their first one counts the
    link, once for each copy of the other vector.
    """
    rows = rows.sort_values("id", ignore_index=True)
    ids = rows["id"].to_numpy()
    flat = np.frombuffer(b"".join(rows["vector"]), kind)
    _, units = unit_rows(flat.reshape(len(rows), -1))
    near = units @ units.T >= similarity
    np.fill_diagonal(near, False)
    if key[2] != key[3]:
        part = rows["part"].to_numpy()
        near &= part[:, None] != part
    linked = near.any(axis=1)
    near, ids = near[np.ix_(linked, linked)], ids[linked]
    if not len(ids):
        return pd.DataFrame({"id": ids, "low": ids, "links": np.zeros(0, np.int64)})
    counted = near & _first_shared(list(rows["filters"][linked]), key[1])
    low = np.arange(len(ids))
    while True:
        lower = np.minimum(low, np.where(near, low, len(low)).min(axis=1))
        if (lower == low).all():
            break
        low = lower
    return pd.DataFrame({"id": ids, "low": ids[low], "links": counted @ rows["copies"].to_numpy()[linked]})


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = 0.9,
    filters: int = 20,
) -> DataFrame:
    """Count each vector's near duplicates and group those that are linked.

    Returns the id, ``n_links`` (other vectors with a cosine of at least
    ``similarity``), ``component_id`` (the smallest id reachable by links) and
    ``kept``, true for that id.  Vectors without a direction (NULL, empty or as in ``unit_rows``)
    and of different lengths have no link.  An id counts once, with its
    smallest vector if its rows differ; rows with a NULL id are left out.

    Equal vectors are merged first and compared as one.  Each vector goes to the
    ``filters`` filters that it is closest to: its own score of the last one is
    the threshold that the others exceed.  Vectors that meet in a filter are
    compared exactly, so every link is true, and with more filters fewer are
    missed.  The number of filters grows with the table, so an average bucket
    stays small, and beyond ``FEW`` vectors each goes to more than ``filters`` of
    them; see ``filter_counts``.  A bucket of more than ``BLOCK`` vectors is
    compared in pairs of parts by separate tasks, and only counts and connecting
    links leave a task, never all pairs.
    """
    shared_dir(vectors.sparkSession)
    rows = (
        vectors.filter(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(vector_col).alias("vector"))
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    distinct = (
        rows.filter(finite & F.exists("vector", lambda x: x != 0))
        .groupBy("vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    codes, filters = filter_counts(distinct.count(), filters)
    kind = rows.schema["id"].dataType.simpleString()
    met = distinct.select("first", "vector", "copies").mapInArrow(
        partial(_decode, codes, filters),
        f"id {kind}, copies long, size int, filter int, vector binary, filters binary",
    )
    parts = (
        met.groupBy("size", "filter")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
        .filter("parts > 1")
    )
    own = F.pmod(F.hash("id"), F.coalesce("parts", F.lit(1)))
    dealt = (
        met.join(parts, ["size", "filter"], "left")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .withColumn("first", F.least("part", "other"))
        .withColumn("last", F.greatest("part", "other"))
    )
    stored = "<f4" if rows.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"

    def compare(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        return _compare(similarity, stored, key, bucket)

    found = (
        dealt.groupBy("size", "filter", "first", "last")
        .applyInPandas(compare, f"id {kind}, low {kind}, links long")
        .checkpoint()
    )
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "low").withColumnRenamed("node", "first")
    # A vector without copies stands for itself.
    merged = rows.join(distinct.filter("copies > 1"), "vector", "left").select(
        "id", F.coalesce("first", "id").alias("first"), (F.coalesce("copies", F.lit(1)) - 1).alias("others")
    )
    component = F.coalesce("component", "first")
    return (
        merged.join(links, "first", "left")
        .join(groups, "first", "left")
        .select(
            F.col("id").alias(id_col),
            (F.col("others") + F.coalesce("links", F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )
