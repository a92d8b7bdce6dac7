"""Exact duplicates found by exchanging compressed fingerprints instead of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A page of the duplicate bitmap: 4 KB.
PAGE_BITS = 15
# An owner judges this many neighbouring fingerprints.
OWNER_BITS = 20
# Fingerprints that a task gathers before it sends them.
SEND_ROWS = 4_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Rice-Golomb code of sorted, distinct, non-negative integers."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    low = max(0, int(math.log2(max(1.0, gaps.mean() * 0.69)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = ((gaps[:, None] >> np.arange(low)) & 1).astype(np.uint8)
    head = np.array([len(gaps), low, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(blob: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    count, low, length = np.frombuffer(blob, "<i8", 3)
    split = 24 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(blob[24:split], np.uint8), count=length)
    rest = np.unpackbits(np.frombuffer(blob[split:], np.uint8), count=count * low)
    high = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    return np.cumsum((high << low) + rest.reshape(count, low) @ (1 << np.arange(low)))


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's sorted fingerprints, compressed, one row per owner."""

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate(held), return_counts=True)
        owners = prints >> OWNER_BITS
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = []
        for start, end in zip(cuts, [*cuts[1:], len(prints)]):
            own = prints[start:end] - (owners[start] << OWNER_BITS)
            again = own[counts[start:end] > 1]
            rows.append((int(owners[start]), golomb_encode(own), golomb_encode(again)))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.binary()),
            ],
            names=["owner", "sent", "again"],
        )

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        if sum(map(len, held)) >= SEND_ROWS:
            yield flush(held)
            held = []
    if sum(map(len, held)):
        yield flush(held)


def _judge(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap of the fingerprints that more than one row has."""
    prints, counts = np.unique(
        np.concatenate([golomb_decode(x) for x in [*sent["sent"], *sent["again"]]]),
        return_counts=True,
    )
    bits = np.zeros(1 << OWNER_BITS, np.uint8)
    bits[prints[counts > 1]] = 1
    pages = np.packbits(bits, bitorder="little").reshape(-1, 1 << (PAGE_BITS - 3))
    used = np.flatnonzero(pages.any(axis=1))
    first = int(key[0]) << (OWNER_BITS - PAGE_BITS)
    return pd.DataFrame({"page": first + used, "bits": [pages[i].tobytes() for i in used]})


def _suspects(docs: DataFrame, text_col: str, most_bits: int) -> DataFrame:
    """``row`` (all columns), ``text``, ``digest`` and ``suspect``: may have an equal.

    Fingerprints have about 5 bits more than it takes to count the rows, so
    some 3 % of unique texts are suspects as well, and up to ``most_bits`` bits,
    which bounds the broadcast bitmap to 2 ** ``most_bits`` / 8 bytes.  With more
    rows than that more unique texts are compared; the result is the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = min(most_bits, max(OWNER_BITS, 5 + docs.count().bit_length()))
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - bits)
    pages = (
        docs.select(fingerprint.alias("fingerprint"))
        .mapInArrow(_send, "owner long, sent binary, again binary")
        .groupBy("owner")
        .applyInPandas(_judge, "page long, bits binary")
    )
    marked = docs.select(
        F.struct("*").alias("row"), text.alias("text"), fingerprint.alias("fingerprint")
    )
    at = F.col("fingerprint").bitwiseAND((1 << PAGE_BITS) - 1)
    byte = F.substring("bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), at.bitwiseAND(7).cast("int"))
    return marked.join(
        F.broadcast(pages), F.shiftright("fingerprint", PAGE_BITS) == F.col("page"), "left"
    ).select(
        "row",
        "text",
        F.sha2("text", 256).alias("digest"),
        F.coalesce(bit == 1, F.lit(False)).alias("suspect"),
    )


def _classes(suspects: DataFrame, id_col: str) -> DataFrame:
    """Texts compared byte by byte: the largest id and the size of each group.

    Copies within a task are combined before the shuffle, so a text that a
    third of the rows share reaches its group as one row per task.
    """
    return (
        suspects.groupBy("text")
        .agg(F.max(f"row.{id_col}").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    )


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = 30
) -> DataFrame:
    """Say for every document which of its equal texts stays: the largest id.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal if their bytes are; NULL counts as empty.  Rows that repeat
    an id with the same text tie and are all marked as kept; NULL ids come
    below all others.

    Tasks send sorted, Golomb-coded fingerprints to the owners of fingerprint
    ranges, which answer with a bitmap of those seen more than once.  Only rows
    whose bit is set are shuffled with their text and compared.
    """
    marked = _suspects(docs, text_col, most_bits)
    suspects = marked.filter("suspect")
    own = F.col(f"row.{id_col}")
    alone = marked.filter(~F.col("suspect")).select(
        own.alias(id_col),
        own.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    grouped = (
        suspects.select(own.alias("id"), "digest")
        .join(_classes(suspects, id_col), "digest")
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")), "digest")
    )
    return alone.union(grouped)


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = 30
) -> DataFrame:
    """The documents with one row for each text: that with the largest id.

    Keeps all columns.  Of rows that repeat both id and text, any one stays.
    Documents that are certainly unique pass without a shuffle.
    """
    marked = _suspects(docs, text_col, most_bits)
    suspects = marked.filter("suspect")
    kept = (
        suspects.select("row", "digest")
        .join(_classes(suspects, id_col), "digest")
        .filter(F.col(f"row.{id_col}").eqNullSafe(F.col("keep_id")))
        .dropDuplicates(["digest"])
    )
    return marked.filter(~F.col("suspect")).select("row.*").union(kept.select("row.*"))
