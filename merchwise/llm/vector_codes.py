"""Vectors compressed to short codes: one codebook for each part, fitted on all rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.llm.whole_vectors import matrix, whole_vectors
from merchwise.session import shared_dir

# Vectors compared with the codebooks at once.
CHUNK = 4096


class Compressed(NamedTuple):
    """Coded rows, and the codebooks as whole numbers by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``values`` to each entry."""
    return ((values[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def reassign(
    values: np.ndarray, codebook: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of one part's codebook, and the squared distance, for every row.

    ``codes`` and ``errors`` hold the result for the codebook before it
    ``moved``.  A row whose entry stayed is still nearer to it than to any other
    that stayed, so only the moved entries are compared with its stored
    distance.  Other rows scan the whole codebook.  Ties go to the lower index.
    """
    codes, errors = codes.copy(), errors.copy()
    lost = moved[codes]
    rows = np.flatnonzero(lost)
    if len(rows):
        found = distances(values[rows], codebook)
        codes[rows] = found.argmin(axis=1)
        errors[rows] = found.min(axis=1)
    rows, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(rows) and len(active):
        found = distances(values[rows], codebook[active])
        entry, least = active[found.argmin(axis=1)], found.min(axis=1)
        nearer = (least < errors[rows]) | ((least == errors[rows]) & (entry < codes[rows]))
        codes[rows[nearer]] = entry[nearer]
        errors[rows[nearer]] = least[nearer]
    return codes, errors


def _assign(
    codebooks: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    for whole in batches:
        for start in range(0, whole.num_rows, CHUNK):
            batch = whole.slice(start, CHUNK)
            n = batch.num_rows
            values = matrix(batch.column(1).to_pylist(), parts * width).astype(np.int64)
            values = values.reshape(n, parts, width)
            codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<i4").reshape(n, parts)
            errors = np.frombuffer(b"".join(batch.column(4).to_pylist()), "<i8").reshape(n, parts)
            found = [
                reassign(values[:, p], codebooks[p], moved[p], codes[:, p], errors[:, p])
                for p in range(parts)
            ]
            codes = np.stack([x[0] for x in found], axis=1).astype("<i4")
            errors = np.stack([x[1] for x in found], axis=1).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (codes, errors))],
                ["id", "vector", "label", "codes", "errors"],
            )


def _sums(shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row count and component sums of every entry, over the rows of one task."""
    parts, entries, width = shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        n = batch.num_rows
        values = matrix(batch.column(0).to_pylist(), parts * width).reshape(n, parts, width)
        codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4").reshape(n, parts)
        for p in range(parts):
            totals[p, :, 0] += np.bincount(codes[:, p], minlength=entries)
            for c in range(width):
                # Doubles hold these sums exactly: a batch has few rows.
                sums = np.bincount(codes[:, p], values[:, p, c], minlength=entries)
                totals[p, :, c + 1] += sums.astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"]
    )


def _moved_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of their rows, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape
    sums = (
        rows.select("vector", "codes")
        .mapInArrow(partial(_sums, codebooks.shape), "place long, total long")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
    )
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():  # as many rows as the codebooks have numbers
        totals[row.place] = row.total
    totals = totals.reshape(parts, entries, width + 1)
    used = totals[:, :, :1]
    return np.where(used > 0, totals[:, :, 1:] // np.maximum(used, 1), codebooks)


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Compressed:
    """Code every vector by the nearest entry of a codebook for each of its ``parts``.

    Components count as ``floor(scale * x)``, so all distances and means are
    exact and the result does not depend on how rows are dealt to tasks.
    Codebooks start as the vectors with the ``entries`` smallest ids (fewer if
    there are no more rows) and take ``rounds`` of Lloyd's algorithm over all
    rows.  Between rounds each row keeps its codes and distances in a
    checkpoint, so that it need only look at entries that have moved.  Once none
    moves, the remaining rounds would change nothing and are left out.

    The rows hold the id, ``codes`` (32-bit integers by part), ``error`` (squared
    distances, added up) and the label.  Rows that ``whole_vectors`` leaves out
    have no code.  Vectors shorter than the longest, or whose length is no
    multiple of ``parts``, count as if zeros followed.  Rows with equal ids are
    coded one by one; NULL ids come last when codebooks start.
    """
    shared_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, scale, id_col, vector_col, label_col)
    longest = whole.agg(F.max(F.octet_length("vector"))).first()[0] or 0
    width = max(1, -(-longest // (4 * parts)))
    first = [r.vector for r in whole.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    start = matrix(first, parts * width).astype(np.int64).reshape(len(first), parts, width)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    # At first every entry is new, so that every row scans all of them.
    moved = np.ones(codebooks.shape[:2], bool)
    nothing = F.lit(bytes(4 * parts)), F.lit(bytes(8 * parts))
    rows = whole.withColumns({"codes": nothing[0], "errors": nothing[1]})
    schema = rows.schema
    for turn in range(rounds + 1):
        if not len(first) or not moved.any():
            break
        rows = rows.mapInArrow(partial(_assign, codebooks, moved), schema).checkpoint()
        if turn < rounds:
            previous, codebooks = codebooks, _moved_codebooks(rows, codebooks)
            moved = (codebooks != previous).any(axis=2)
    return Compressed(_named(rows, id_col, label_col, parts), codebooks)


def _named(rows: DataFrame, id_col: str, label_col: str, parts: int) -> DataFrame:
    @F.arrow_udf("long")
    def add(errors: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(errors.to_pylist()), "<i8").reshape(len(errors), parts)
        return pa.array(data.sum(axis=1))

    return rows.select(
        F.col("id").alias(id_col), "codes", add("errors").alias("error"), F.col("label").alias(label_col)
    )
