"""Toxicity by compression: which dictionary shortens the windows of a text more?"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchwise.llm.wordcache import WordCache
from merchwise.session import shared_dir

# Word beginnings of these lengths are counted; 0 counts all words.
LENGTHS = (0, 3, 4, 5, 6, 7, 8)
# Standard deviations by which a beginning must be more usual in toxic texts, and
# how often it must occur there at least.
CLEAR, SEEN = 5.0, 3
# Beginnings and bytes of a dictionary.
MOST, SIZE = 1500, 4096
# zstandard stores so short an input as a word uncompressed, and finds nothing in
# its last bytes.  This run, which costs the same with any dictionary, avoids both.
RUN = b"\n" * 24
# Bytes saved that may mark a window, and limits for a text; the first of each is
# taken if others are no better.
SAVINGS = (3, 4, 2, 5)
LIMITS = (4.0, 5.0, 3.0, 6.0, 2.0, 8.0, 10.0, 12.0)


@lru_cache(maxsize=2)
def savings(ordinary: bytes, toxic: bytes) -> WordCache:
    """Bytes by which the toxic dictionary shortens a word more than the ordinary one, as one byte."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        6,
        window_log=16,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False,
    )

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        # A dictionary must have some bytes.
        held = zstandard.ZstdCompressionDict(content or RUN, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    plain, marked = compressor(ordinary), compressor(toxic)

    def compare(word: str) -> bytes:
        window = b" " + word.encode() + RUN
        return bytes([min(255, max(0, len(plain.compress(window)) - len(marked.compress(window))))])

    return WordCache(compare)


def surprise(marked: np.ndarray, windows: np.ndarray, usual: float) -> np.ndarray:
    """Log-likelihood ratio of a text's share of marked windows against the ``usual`` share.

    0 for texts with no more marked windows than usual, and for empty ones.
    """
    share = marked / np.maximum(windows, 1)
    rest = np.maximum(1 - share, 1e-12)
    ratio = marked * np.log(np.maximum(share, 1e-12) / usual)
    ratio += (windows - marked) * np.log(rest / (1 - usual))
    return np.where(share > usual, ratio, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibrated thresholds.

    A window is marked if the toxic dictionary saves ``saved`` more bytes than
    the ordinary one; ``usual`` is the share of marked windows in ordinary
    texts, and texts that surprise by ``limit`` are toxic.
    """

    ordinary: bytes = b""
    toxic: bytes = b""
    saved: int = SAVINGS[0]
    usual: float = 0.001
    limit: float = LIMITS[0]

    def count(self, text: str | None) -> np.ndarray:
        """Bytes saved in each window of a text."""
        words = (text or "").lower().split()
        return np.frombuffer(savings(self.ordinary, self.toxic).join(words), np.uint8)

    def score(self, texts: pd.Series) -> pd.Series:
        """Scores from 0 to 1; from 0.5 on a text is toxic."""
        if not self.toxic:
            return pd.Series(np.zeros(len(texts)))
        found = [self.count(text) for text in texts]
        marked = np.array([np.count_nonzero(x >= self.saved) for x in found], float)
        amount = surprise(marked, np.array([len(x) for x in found], float), self.usual)
        return pd.Series(amount / (amount + self.limit))

    def column(self, text: Column) -> Column:
        """The score of a text column; every text is read whole."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return self.score(texts)

        return score(text)


def _content(beginnings: list[str]) -> bytes:
    """A dictionary of word beginnings, the first ones last, where they are cheapest to refer to."""
    ordered = sorted(beginnings)
    held = {a for a, b in zip(ordered, ordered[1:]) if b.startswith(a)}
    content = b"".join(b" " + x.encode() for x in reversed(beginnings) if x not in held)
    return content[-SIZE:]


def _train(texts: DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries of ordinary and toxic text from ``(toxic, text)``.

    The toxic one holds the word beginnings that toxic texts use clearly more
    often, the ordinary one the most usual beginnings of other texts.  A word
    counts once for each word that follows it, so passages that many documents
    copy don't pass for a habit of toxic texts.
    """
    words = F.split(F.trim(F.lower("text")), r"\s+")
    uses = (
        texts.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("next"))))
        .select("toxic", F.col("col.words").alias("word"), F.col("col.next").alias("next"))
        .filter("word != ''")
        .distinct()
    )
    beginnings = F.array_distinct(F.array(*(F.substring("word", 1, n) for n in LENGTHS)))
    counts = (
        uses.select("toxic", F.explode(beginnings).alias("start"))
        .groupBy("start")
        .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
        .checkpoint()
    )
    total = counts.filter("start = ''").first()
    if total is None or not total.bad or not total.good:
        return b"", b""
    pooled = (F.col("bad") + F.col("good") + 1) / (total.bad + total.good)
    deviation = F.sqrt(pooled * (1 / total.bad + 1 / total.good))
    clear = (F.col("bad") / total.bad - F.col("good") / total.good) / deviation
    starts = counts.filter("start != ''")
    toxic = starts.filter((F.col("bad") >= SEEN) & (clear >= CLEAR)).orderBy(clear.desc(), "start")
    usual = starts.filter((F.col("good") > 0) & (clear < CLEAR)).orderBy(F.desc("good"), "start")
    return tuple(_content([r.start for r in x.limit(MOST).collect()]) for x in (usual, toxic))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 3000,
) -> ToxicityModel:
    """Learn from labelled documents.

    About ``per_label`` documents of each label, chosen by a hash of their id,
    are used with their whole text.  Three quarters train the dictionaries; the
    rest calibrates the thresholds for the fewest wrong documents among all
    labelled ones.  Labels are 0 or 1; NULL labels, ids and texts are left out,
    and a document with both labels is toxic.  Without documents of both labels,
    or without a word that sets toxic ones apart, every score is 0.
    """
    shared_dir(docs.sparkSession)
    marked = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic"))
        .filter("id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    counts = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel()
    share = F.when(F.col("toxic"), per_label / counts[True]).otherwise(per_label / counts[False])
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    checks = F.pmod(F.xxhash64("id", F.lit("check")), F.lit(4)) == 0
    # No more than about twice ``per_label`` ids are broadcast, whatever the table's size.
    chosen = F.broadcast(marked.filter(chance < share).withColumn("checks", checks))
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter("text IS NOT NULL")
        .join(chosen, "id")
        .checkpoint()
    )
    ordinary, toxic = _train(sample.filter("NOT checks"))
    if not toxic:
        return ToxicityModel()
    return _calibrate(ToxicityModel(ordinary, toxic), sample.filter("checks"), counts)


def _calibrate(model: ToxicityModel, texts: DataFrame, counts: dict[bool, int]) -> ToxicityModel:
    """The model with the thresholds that judge ``(toxic, text)`` best."""

    @F.pandas_udf("array<double>")
    def count(texts: pd.Series) -> pd.Series:
        found = [model.count(text) for text in texts]
        return pd.Series([[float(len(x)), *(float((x >= s).sum()) for s in SAVINGS)] for x in found])

    rows = texts.select("toxic", count("text").alias("counts")).collect()
    bad = np.array([r.toxic for r in rows], bool)
    if not bad.any() or bad.all():
        return model
    windows, *marked = np.array([r.counts for r in rows]).T
    # Each sampled document stands for the labelled ones like it.
    weight = np.where(bad, counts[True] / bad.sum(), counts[False] / (~bad).sum())
    best = None
    for saved, own in zip(SAVINGS, marked):
        usual = (own[~bad].sum() + 1) / (windows[~bad].sum() + 1000)
        amount = surprise(own, windows, usual)
        for limit in LIMITS:
            wrong = weight[(amount >= limit) != bad].sum()
            if best is None or wrong < best[0]:
                best = wrong, saved, float(usual), limit
    return ToxicityModel(model.ordinary, model.toxic, *best[1:])


def rate(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, score)`` for every document, from its text alone.

    Scores run from 0 to 1, and texts from 0.5 on are toxic.  NULL and empty
    texts score 0.  Nothing is shuffled.
    """
    return docs.select(F.col(id_col), model.column(F.col(text_col)).alias("score"))
