"""Near duplicates by SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.operators.components import connected_components
from merchwise.session import shared_dir

SEED = 42
BITS = 64
# For an odd distance, 64 / PARTS neighbouring bits at a time are left out.
PARTS = 4
# Shingles of one text whose hashes are unpacked at once.
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of the shingles of a text, repeats included.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit
    is set if more than half of the shingles' XXH64 hashes have it.  A text of
    fewer than ``shingle`` words is one shingle; without a word the result is 0.
    """
    words = (text or "").encode().lower().split()
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        shingles = [b" ".join(words)] if words else []
    count = max(len(words) - shingle + 1, min(1, len(words)))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8", count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """``(id, fingerprint)``: the SimHash of each text as a signed long; NULL counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (simhash(x.as_py(), shingle) for x in batch.column(1))
            prints = np.fromiter(own, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {kind}, fingerprint long")


def ball_masks(distance: int) -> list[tuple[int, np.ndarray]]:
    """Pairs of (bits kept, flips): a fingerprint's variants are its kept bits with each flip.

    Two fingerprints within an even distance share a variant half of it away
    from both.  For an odd distance one differing bit must go first: the bits
    are left out in ``PARTS`` parts in turn, one of which has such a bit.
    """
    full = (1 << BITS) - 1
    width = BITS // PARTS
    parts = [((1 << width) - 1) << i for i in range(0, BITS, width)] if distance % 2 else [0]
    masks = []
    for part in parts:
        places = [1 << i for i in range(BITS) if not part >> i & 1]
        flips = [sum(c) for n in range(distance // 2 + 1) for c in combinations(places, n)]
        masks.append((full ^ part, np.array(flips, np.uint64)))
    return masks


def _variants(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = ball_masks(distance)
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 1024):
            own = prints[start : start + 1024]
            for kept, flips in masks:
                keys = (own & np.uint64(kept))[:, None] ^ flips
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.ravel().view(np.int64)),
                        pa.array(np.repeat(own, len(flips)).view(np.int64)),
                    ],
                    ["variant", "fingerprint"],
                )


def _span(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect what all such links connect, at most one a row."""
    left, links = np.unique(prints), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ at) <= distance
            links += [(int(at), int(x)) for x in left[near]]
            reached, left = np.concatenate([reached, left[near]]), left[~near]
    return links


def _verify(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a variant; rows come sorted by variant."""

    def links(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
        sizes = np.diff(starts, append=len(variants))
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        more = [
            x
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2])
            for x in _span(prints[start : start + size], distance)
        ]
        more = np.array(more, np.uint64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([a[near], more[:, 0]]).view(np.int64)),
                pa.array(np.concatenate([b[near], more[:, 1]]).view(np.int64)),
            ],
            ["a", "b"],
        )

    variants, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
        variants = np.concatenate([variants, columns[0]])
        prints = np.concatenate([prints, columns[1].view(np.uint64)])
        whole = int(np.searchsorted(variants, variants[-1])) if len(variants) else 0
        if whole:
            yield links(variants[:whole], prints[:whole])
            variants, prints = variants[whole:], prints[whole:]
    if len(variants):
        yield links(variants, prints)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    Each fingerprint sends every variant within half the distance; those that
    meet at a variant are compared.  Links that add no connection are left out,
    so dense groups yield about as many links as members and variants, not all
    their pairs.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.select("fingerprint")
        .distinct()
        # Few bytes by now, but each row makes hundreds: keep all tasks busy.
        .repartition(tasks, "fingerprint")
        .mapInArrow(partial(_variants, distance), "variant long, fingerprint long")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(partial(_verify, distance), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of the group.  Texts without a word have fingerprint 0 and link
    like any other.  Rows with a NULL id get a group id only from other rows of
    their group.  Equal fingerprints count as one until the result is joined.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(prints, distance), "a", "b")
    members = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """The documents with one of each group of near duplicates: that with the smallest id.

    Keeps all columns.  Rows are told apart by id and text, so one that shares its
    id with a near duplicate stays if its own text is unlike the others.  Rows
    equal in both count as one and share their fate.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_duplicates(docs.select(row.alias("id"), F.col(text_col).alias("text")), "id", "text", shingle, distance)
    dropped = groups.filter("id != component_id").select("id.*").toDF("dropped_id", "dropped_text")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("dropped_id"))
    same &= F.xxhash64(f"row.{text_col}") == F.col("dropped_text")
    return rows.join(dropped, same, "left_anti").select("row.*")
