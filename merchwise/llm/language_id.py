"""Language identification: first the family, then the language within it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Language families by ISO 639-1 code; codes that are not listed form one more.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
# Features: byte sequences of 1 to 4 bytes, hashed into so many places.
PLACES = 4096
MIXERS = np.array([1, 31, 7919, 104_729, 1_299_709], np.uint32)


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of the counts of a text's byte sequences."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(PLACES)
    rolling = np.zeros(len(data), np.uint32)
    for length in range(1, 5):
        # Sequences of the length before, each with its next byte.
        rolling = (rolling[: len(data) - length + 1] * 257 + data[length - 1 :]) if length > 1 else data
        mixed = (rolling * MIXERS[length]) ^ (rolling >> 11)
        counts += np.bincount(mixed % PLACES, minlength=PLACES)
    roots = np.sqrt(counts)
    return roots / np.linalg.norm(roots)


class LanguageModel:
    """Linear separators between families, and between the languages of each family."""

    def __init__(self, families: dict[str, list[str]], separators: dict[tuple, tuple]) -> None:
        self.families, self.separators = families, separators

    def _choose(self, options: list[str], vector: np.ndarray) -> tuple[str, float]:
        """The option with most won duels, ties to the surest; its weakest win or loss."""
        sure = {name: [] for name in options}
        for a, b in combinations(options, 2):
            weights, intercept = self.separators[a, b]
            chance = 1 / (1 + np.exp(-4 * (weights @ vector + intercept)))
            sure[a].append(chance)
            sure[b].append(1 - chance)
        best = max(options, key=lambda x: (sum(s > 0.5 for s in sure[x]), sum(sure[x])))
        return best, float(min(sure[best], default=1.0))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; undetermined without a letter or a learned language."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, first = self._choose(list(self.families), vector)
        language, second = self._choose(self.families[family], vector)
        return language, min(first, second)

    def column(self, text: Column) -> Column:
        """``(language, score)`` of a text column; every text is read whole."""

        @F.pandas_udf("language string, score double")
        def predict(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["language", "score"])

        return predict(text)


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), "other")


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 500,
    rounds: int = 10,
) -> LanguageModel:
    """Learn from labelled documents.

    Rows without a label or a letter are left out.  About ``per_language``
    documents of each language, chosen by a hash of their id, are used with
    their whole text; all others only count.  Linear support vector machines
    separate each pair of families, and each pair of languages in a family.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).filter("lang IS NOT NULL")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {})
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000

    @F.pandas_udf("array<double>")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    sample = (
        labelled.filter((chance < share[F.col("lang")]) & F.col("text").rlike(r"\p{L}"))
        .select("lang", array_to_vector(vectors("text")).alias("features"))
        .repartition(max(1, len(counts) * per_language // 1000))
        .checkpoint()
    )
    families: dict[str, list[str]] = {}
    for language in sorted(r.lang for r in sample.select("lang").distinct().collect()):
        families.setdefault(family_of(language), []).append(language)
    duels = [((a, b), families[a], families[b]) for a, b in combinations(families, 2)]
    duels += [((a, b), [a], [b]) for own in families.values() for a, b in combinations(own, 2)]
    separators = {}
    for names, left, right in duels:
        rows = sample.filter(F.col("lang").isin(left + right)).select(
            "features", F.col("lang").isin(left).cast("double").alias("label")
        )
        machine = LinearSVC(maxIter=rounds, regParam=1e-4, standardization=False).fit(rows)
        separators[names] = machine.coefficients.toArray(), machine.intercept
    return LanguageModel(families, separators)


def identify(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score)`` for every document, from its text alone."""
    found = docs.select(F.col(id_col), model.column(F.col(text_col)).alias("found"))
    return found.select(
        id_col, F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.0
) -> DataFrame:
    """The documents whose language can be told, with a score of at least ``least``.

    A model that has learned no language judges none: all documents stay.
    """
    if not model.families:
        return docs
    found = model.column(F.col(text_col))
    return (
        docs.select(F.struct("*").alias("row"), found.alias("found"))
        .filter((F.col("found.language") != UNDETERMINED) & (F.col("found.score") >= least))
        .select("row.*")
    )
