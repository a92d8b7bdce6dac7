"""The corpus pipeline on a small folder; texts and personal data are made up for the test."""

import json
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from merchwise.llm.simhash import drop_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {
    "en": "the of and that with was this from they have which their about would there river stone".split(),
    "de": "der die und nicht ein mit auch sich wird über durch nach bei schon zwischen fluss stein".split(),
}


def texts(count, labels=True):
    rng = random.Random(1)
    for i in range(count):
        lang = ("en", "de")[i % 2]
        yield i, " ".join(rng.choices(WORDS[lang], k=120)), lang if labels and i % 5 else None, f"s{i % 3}", None


def words_of(packed, tokenizer):
    """The words of every document, from the pieces of its ids."""
    found = {}
    for r in sorted(packed, key=lambda r: r.start):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4")[: r.length].tolist())
    return {
        i: "".join(tokenizer.id_to_token(x) for x in ids[:-1]).replace("</w>", " ") for i, ids in found.items()
    }


@pytest.mark.parametrize("labels", [True, False])
def test_clean_documents_stay_and_others_go(spark, tmp_path, labels):
    from tokenizers import Tokenizer

    rows = list(texts(120, labels))
    first = rows[7][1]
    rows += [
        (500, first, None, None, None),  # an exact copy: the larger id stays
        (501, rows[8][1] + " river", None, None, None),  # a near copy
        (502, "write to jo@example.org about the river", None, None, None),
        (503, None, None, None, None),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = words_of(corpus_pipeline.run(spark, str(tmp_path)).collect(), tokenizer)
    # Without labels no document is rejected for its language, not even an empty one.
    assert set(got) == {*range(120), 500, 502} - {7} | (set() if labels else {503})
    assert got[10].split() == rows[10][1].split()
    assert "jo@" not in json.dumps(got) and "email" in got[502]


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = (x[1] for x in list(texts(5))[::2])  # upper case has the same fingerprint
    rows = [(1, a, "first"), (2, a.upper(), "near"), (2, b, "clean"), (None, c, "no id"), (None, c.upper(), "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string, dropped_id string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.dropped_id for r in kept.collect()) == ["clean", "first", "no id"]
