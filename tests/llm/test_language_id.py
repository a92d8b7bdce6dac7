"""Language identification on held-out texts, made up from common words."""

import random

from merchwise.llm.language_id import LanguageModel, fit, identify, keep_identified

WORDS = {
    "en": "the of and that with was this from they have which their about would there",
    "de": "der die und nicht ein mit auch sich wird über durch nach bei schon zwischen",
    "fr": "le les des est dans une pour que pas avec être très aussi plusieurs était",
    "es": "el los las una por con para más como pero año está también según después",
}


def rows(seed, count):
    rng = random.Random(seed)
    return [
        (seed * 10**6 + i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(2, 60))), lang)
        for i in range(count)
        for lang in [rng.choice(list(WORDS))]
    ]


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(1, None, "en"), (2, "", "de"), (3, "12 -- ?!", "fr"), (4, "the year", None)]
    model = fit(spark.createDataFrame(rows(1, 800) + odd, schema))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    held = rows(2, 500)
    df = spark.createDataFrame(held + odd + [(5, "und der " * 50_000, None)], schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(df, model).collect()}
    assert sum(got[i][0] == lang for i, _, lang in held) >= 0.98 * len(held)
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert got[5][0] == "de" and all(0 <= s <= 1 for _, s in got.values())
    kept = keep_identified(df, model)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(got) - {1, 2, 3}


def test_without_labels_every_text_is_undetermined(spark):
    df = spark.createDataFrame([(1, "the year", None)], "doc_id long, text string, lang string")
    model = fit(df)
    assert isinstance(model, LanguageModel) and model.predict("the year") == ("und", 0.0)
    assert identify(df.limit(0), model).count() == 0
