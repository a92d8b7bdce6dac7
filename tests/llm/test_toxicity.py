"""Toxicity on held-out texts, made up from common words and mild insults."""

import random

import pytest

from merchwise.llm import jobs
from merchwise.llm.toxicity import ToxicityModel, fit, rate

COMMON = "the of and that with was this from they have which their about would there river stone".split()
RUDE = "numbskull blockhead nitwit dimwit".split()


def rows(seed, count):
    """Texts of 20 to 200 words; every fourth one insults somebody now and then."""
    rng = random.Random(seed)
    for i in range(count):
        rude = i % 4 == 0
        words = [
            rng.choice(RUDE) if rude and rng.random() < 0.06 else rng.choice(COMMON) + rng.choice(["", "s", "ing"])
            for _ in range(rng.randrange(20, 200))
        ]
        yield seed * 10**6 + i, " ".join(words), int(rude and any(w in RUDE for w in words))


@pytest.fixture(scope="module")
def model(spark):
    found = list(rows(1, 600))
    # A passage that many toxic documents copy says nothing about other texts.
    copied = [(10**7 + i, "a meadow behind the mill " * 3 + "nitwit dimwit " * 2, 1) for i in range(40)]
    odd = [(1, None, 1), (2, "the river", None), (None, "the stone", 0), (3, "", 0)]
    labelled = spark.createDataFrame(found + copied + odd, "doc_id long, text string, toxic int")
    return fit(labelled.drop("toxic"), labelled.drop("text"))


def test_held_out_texts_are_told_apart(spark, model):
    held = list(rows(2, 400))
    df = spark.createDataFrame([(i, x, "b") for i, x, _ in held], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in rate(df, model).collect()}
    assert len(got) == len(held) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == toxic for i, _, toxic in held) >= 0.97 * len(held)


def test_odd_texts_have_a_score(spark, model):
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "x" * 2_000_000), (5, "the river " * 100_000), (5, "Nitwit! " * 30)]
    got = [r.score for r in rate(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()]
    assert got[:3] == [0, 0, 0] and got[4] < 0.5 < got[5]
    assert rate(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_whole_texts_count(model):
    calm = "the river of stone and that " * 20_000
    assert model.count(calm + "nitwit").size == 120_001
    assert model.count(calm + "nitwit")[-1] >= model.saved > model.count(calm).max()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, None)]])
def test_without_both_labels_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, "nitwit"), (2, "river")], "doc_id long, text string")
    found = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert found == ToxicityModel()
    assert [r.score for r in rate(docs, found).collect()] == [0, 0]


def test_job_holds_back_a_fifth_of_the_labels(spark, tmp_path):
    found = list(rows(3, 500))
    df = spark.createDataFrame(found, "doc_id long, text string, toxic int")
    df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    df.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.document_toxicity(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    got = {r.doc_id: r for r in got.collect()}
    held = [(i, toxic) for i, _, toxic in found if got[i].held_out]
    assert 60 < len(held) < 140
    assert all(r.predicted == (r.score >= 0.5) for r in got.values())
    assert sum(got[i].predicted == toxic for i, toxic in held) >= 0.95 * len(held)
