"""Hard negatives by inner product, found through length buckets and coordinate lists."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchwise.llm.whole_vectors import matrix, whole_vectors
from merchwise.session import shared_dir

# Rows of a block, which one task searches, and of the length buckets within it.
BLOCK = 200_000
BUCKET = 4096
# Anchors compared with a bucket at once.
ANCHORS = 512
# Focus coordinates of an anchor: those where its direction is largest.
FOCUS = 4
# Anchors for which more of a bucket than this is feasible are compared with all of it.
DENSE = 0.25
# Beyond any score.
FAR = 1 << 60

HIT = "anchor {kind}, place int, id {kind}, score long"


class Bucket:
    """Vectors of similar length, with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.labels, self.values = ids, labels, values.astype(np.float64)
        lengths = np.linalg.norm(self.values, axis=1)
        self.longest = lengths.max(initial=0)
        self.directions = self.values / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Anchors to compare with all rows, and for others the rows that may reach ``least``.

        A row reaches the score only if the angle between the directions is at
        most ``most``.  Then the angle to each axis differs by no more than that,
        which leaves a range of the axis's list.  Rows must be in the range of
        every focus coordinate.
        """
        lengths = np.linalg.norm(anchors, axis=1)
        cosine = least / np.maximum(lengths * self.longest, 1e-300)
        reach = np.flatnonzero(cosine <= 1 + 1e-9)
        directions = anchors[reach] / np.maximum(lengths[reach], 1e-300)[:, None]
        most = np.arccos(np.clip(cosine[reach], -1, 1))[:, None] + 1e-6
        axes = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        angles = np.arccos(np.clip(np.take_along_axis(directions, axes, 1), -1, 1))
        low = np.cos(np.minimum(np.pi, angles + most)) - 1e-9
        high = np.cos(np.maximum(0, angles - most)) + 1e-9
        # A negative threshold is reached by short rows in any direction.
        low[cosine[reach] <= 0], high[cosine[reach] <= 0] = -2, 2
        starts, ends = np.zeros(axes.shape, int), np.zeros(axes.shape, int)
        for axis in np.unique(axes):
            at = axes == axis
            starts[at] = np.searchsorted(self.sorted[:, axis], low[at], "left")
            ends[at] = np.searchsorted(self.sorted[:, axis], high[at], "right")
        narrowest = (ends - starts).argmin(axis=1)
        few = (ends - starts).min(axis=1, initial=len(self.ids)) <= DENSE * len(self.ids)
        found = {}
        for i in np.flatnonzero(few):
            n = narrowest[i]
            rows = self.order[starts[i, n] : ends[i, n], axes[i, n]]
            own = self.directions[rows[:, None], axes[i]]
            found[int(reach[i])] = rows[((own >= low[i]) & (own <= high[i])).all(axis=1)]
        return reach[~few], found


def _best(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` highest scores of each anchor and range, ties to the smaller id."""
    found = found.sort_values(["anchor", "place", "score", "id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "place"]).cumcount() < count]


def search_bucket(
    bucket: Bucket, anchors: pd.DataFrame, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool
) -> pd.DataFrame:
    """All rows of a bucket that score within a range of an anchor: ``(anchor, place, id, score)``.

    ``anchor`` is a position in ``anchors``, ``place`` that of the range.
    """
    whole, some = bucket.candidates(vectors, lows.min(axis=1))
    scores = vectors[whole] @ bucket.values.T
    near = scores >= lows[whole].min(axis=1)[:, None]
    near &= scores <= highs[whole].max(axis=1)[:, None]
    near &= (anchors["label"].to_numpy()[whole, None] == bucket.labels) == same
    at, rows = np.nonzero(near)
    parts = [(whole[at], rows, scores[at, rows])]
    for i, own in some.items():
        if len(own):
            parts.append((np.full(len(own), i), own, bucket.values[own] @ vectors[i]))
    at, rows, scores = (np.concatenate(x) for x in zip(*parts))
    labels, ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
    fits = ((labels[at] == bucket.labels[rows]) == same) & (ids[at] != bucket.ids[rows])
    at, rows, scores = at[fits], rows[fits], scores[fits].astype(np.int64)
    inside = (scores[:, None] >= lows[at]) & (scores[:, None] <= highs[at])
    hit, place = np.nonzero(inside)
    return pd.DataFrame({"anchor": at[hit], "place": place, "id": bucket.ids[rows[hit]], "score": scores[hit]})


def _search(
    count: int, same: bool, rows: pd.DataFrame, anchors: pd.DataFrame
) -> pd.DataFrame:
    """The best rows of a block for every anchor and range.

    Buckets come longest first.  Once an anchor has ``count`` rows in a range,
    the last one's score is the least that later rows must reach.
    """
    nothing = pd.DataFrame({"anchor": anchors["id"][:0], "place": [], "id": rows["id"][:0], "score": []})
    if rows.empty or anchors.empty:
        return nothing
    size = max(max(map(len, rows["vector"])), max(map(len, anchors["vector"]))) // 4
    rows = rows.sort_values("length", ascending=False, ignore_index=True)
    groups = [anchors[i : i + ANCHORS].reset_index(drop=True) for i in range(0, len(anchors), ANCHORS)]
    state = [
        (matrix(list(x["vector"]), size).astype(np.float64), np.stack(x["lows"]).copy(), np.stack(x["highs"]), [])
        for x in groups
    ]
    for start in range(0, len(rows), BUCKET):
        own = rows[start : start + BUCKET]
        bucket = Bucket(own["id"].to_numpy(), own["label"].to_numpy(), matrix(list(own["vector"]), size))
        for group, (vectors, lows, highs, kept) in zip(groups, state):
            found = search_bucket(bucket, group, vectors, lows, highs, same)
            if found.empty:
                continue
            kept[:] = [_best(pd.concat([*kept, found]), count)]
            full = kept[0].groupby(["anchor", "place"])["score"].agg(["size", "min"]).reset_index()
            full = full[full["size"] == count]
            at = full["anchor"].to_numpy(), full["place"].to_numpy()
            lows[at] = np.maximum(lows[at], full["min"])
    found = [
        kept[0].assign(anchor=group["id"].to_numpy()[kept[0]["anchor"]])
        for group, (*_, kept) in zip(groups, state)
        if kept
    ]
    return pd.concat(found) if found else nothing


def best_in_ranges(rows: DataFrame, blocks: int, anchors: DataFrame, count: int, same: bool) -> DataFrame:
    """The ``count`` best rows of each anchor in each of its score ranges, in all blocks.

    ``rows`` are ``(id, label, vector, length, block)``, where block 0 has the
    longest vectors.  ``anchors`` are ``(id, label, vector, lows, highs)``, with
    one place in both arrays for each range.  Only rows with the ``same`` label,
    or only others, count.  Returns ``(anchor, place, id, score, rank)``.

    Block 0 is searched first: what it has for an anchor is the least that rows
    of all blocks must reach, so the blocks give back few rows in vain.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def search(own: DataFrame, asked: DataFrame) -> DataFrame:
        return (
            own.groupBy("block")
            .cogroup(asked.groupBy("block"))
            .applyInPandas(partial(_search, count, same), HIT.format(kind=kind))
        )

    first = search(rows.filter("block = 0"), anchors.withColumn("block", F.lit(0)))
    least = (
        first.groupBy("anchor", "place")
        .agg(F.when(F.count(F.lit(1)) == count, F.min("score")).alias("least"))
        .groupBy("anchor")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "least"))).alias("least"))
    )
    raised = F.transform("lows", lambda low, i: F.greatest(low, F.try_element_at("least", i)))
    asked = (
        anchors.join(least, F.col("id") == F.col("anchor"), "left")
        .withColumn("lows", raised)
        .select("id", "label", "vector", "lows", "highs", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    )
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return search(rows, asked).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    Scores are inner products of vectors whose components are
    ``floor(scale * x)``; higher ones come first, then smaller ids.  ``anchors``
    is a condition on the id column that picks the anchors.  The positives of an
    anchor are the first other rows with its label.  A positive's negatives are
    the first rows of other labels whose score is between ``share[0]`` and
    ``share[1]`` percent of its own: hard, but no unmarked positives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without a negative
    gives no row.  Rows with a NULL label or id and those that
    ``whole_vectors`` leaves out take no part.  Shorter vectors count as if
    zeros followed.  Ids must be unique.

    Rows are dealt by length into blocks of about ``BLOCK`` or fewer, and every
    block is searched for all anchors by a task of its own.
    """
    shared_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, scale, id_col, vector_col, label_col).filter(
        "id IS NOT NULL AND label IS NOT NULL"
    )

    @F.pandas_udf("double")
    def length(rows: pd.Series) -> pd.Series:
        return rows.map(lambda x: float(np.linalg.norm(np.frombuffer(x, "<i4").astype(float))))

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(tasks, -(-vectors.count() // BLOCK))
    rows = (
        whole.withColumn("length", length("vector"))
        .repartitionByRange(blocks, F.desc("length"), F.xxhash64("id"))
        .withColumn("block", F.spark_partition_id())
        .checkpoint()  # the blocks must stay as they are
    )
    blocks = rows.rdd.getNumPartitions()
    chosen = rows.withColumnRenamed("id", id_col).filter(anchors).withColumnRenamed(id_col, "id")
    # Columns of their own, as the rows meet them again.
    chosen = chosen.select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))
    anywhere = chosen.withColumns({"lows": F.array(F.lit(-FAR)), "highs": F.array(F.lit(FAR))})
    near = best_in_ranges(rows, blocks, anywhere, positives, same=True).checkpoint()
    ranges = near.groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("positives")
    )
    asked = chosen.join(ranges, F.col("id") == F.col("anchor")).select(
        "id",
        "label",
        "vector",
        # Rounded up and down to whole scores.
        F.transform("positives", lambda p: -F.floor(-p.score * share[0] / 100)).alias("lows"),
        F.transform("positives", lambda p: F.floor(p.score * share[1] / 100)).alias("highs"),
    )
    hard = best_in_ranges(rows, blocks, asked, negatives, same=False)
    return hard.join(ranges, "anchor").select(
        F.col("anchor").alias("anchor_id"),
        F.col("positives")[F.col("place")].positive.alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positives")[F.col("place")].score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
