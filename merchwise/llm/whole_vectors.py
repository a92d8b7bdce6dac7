"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sums of products of numbers below this one stay exact in doubles and longs.
LARGEST = 1 << 22


def _floors(scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1)
        ends = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        floors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        floors = np.floor(floors * scale)
        usable = np.abs(floors) < LARGEST  # false for what is no number, too
        bad = np.concatenate([[0], np.cumsum(~usable)])
        good = np.flatnonzero((bad[ends] == bad[starts]) & ~np.asarray(vectors.is_null()))
        data = np.where(usable, floors, 0).astype("<i4").tobytes()
        rows = [data[4 * starts[i] : 4 * ends[i]] for i in good]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(good)), pa.array(rows, pa.binary()), batch.column(2).take(pa.array(good))],
            ["id", "vector", "label"],
        )


def whole_vectors(
    vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """``(id, vector, label)``, where ``vector`` holds ``floor(scale * x)`` for each component x.

    Components are little-endian 32-bit integers.  Rows whose vector is NULL, or
    has a component that is NULL, not finite or ``LARGEST`` / ``scale`` and more
    in size, are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    schema = f"id {kinds['id']}, vector binary, label {kinds['label']}"
    return rows.mapInArrow(partial(_floors, scale), schema)


def matrix(rows: list[bytes], size: int) -> np.ndarray:
    """The vectors as rows of ``size`` numbers; shorter ones are followed by zeros."""
    return np.frombuffer(b"".join(x.ljust(4 * size, b"\0") for x in rows), "<i4").reshape(len(rows), size)
