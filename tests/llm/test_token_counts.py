"""Counts after edits against encoding the edited text as a whole."""

import os
import random

from merchwise.llm.token_counts import SEGMENT, CountedText, count_edited, encoding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BITS = ["the", " of", " ", "  ", "\n", " 12", "'s", "漢", " don't", "...", "\t ", "é", " word", "\x1c", "\x85", "，", "a.b", "½", "x2_", "('s)", "-'t"]


def text_of(rng, most):
    return "".join(rng.choices(BITS, k=rng.randrange(most)))


def test_counts_follow_random_edits():
    rng = random.Random(6)
    encode = encoding(VOCABULARY).encode_ordinary
    for most in (1, 5, 3000):
        counted = CountedText(VOCABULARY, text_of(rng, most))
        text = counted.text
        for _ in range(150):
            start, length = rng.randrange(len(text) + 3), rng.choice([0, 0, 1, 5, 2000])
            new = text_of(rng, rng.choice([1, 3, 900]))
            counted.edit(start, length, new)
            text = text[:start] + new + text[start + length :]
            assert counted.text == text
            assert counted.tokens == len(encode(text))
            assert counted.leaves[:, 0].sum() == len(text)


def test_a_small_edit_encodes_little():
    counted = CountedText(VOCABULARY, "some words " * 100_000)
    before, counted.encoded = counted.tokens, 0
    counted.edit(500_000, 5, "more")
    assert before and counted.encoded < 4 * SEGMENT


def test_edited_table(spark):
    rng = random.Random(7)
    rows = [(i, text_of(rng, 400), [(rng.randrange(500), 3, " new"), (0, 1, None)]) for i in range(50)]
    rows += [(100, None, [(5, 5, "x")]), (101, "", None), (102, "same", [])]
    schema = "doc_id long, text string, edits array<struct<start:int,length:int,text:string>>"
    df = spark.createDataFrame(rows, schema)
    encode = encoding(VOCABULARY).encode_ordinary
    for r in count_edited(df, VOCABULARY).collect():
        _, text, edits = next(x for x in rows if x[0] == r.doc_id)
        text = text or ""
        assert r.tokens_before == len(encode(text))
        for start, length, new in edits or []:
            text = text[:start] + (new or "") + text[start + length :]
        assert (r.text, r.n_tokens) == (text, len(encode(text)))
    assert count_edited(df.limit(0), VOCABULARY).count() == 0


def test_long_white_space_counts_as_the_library_does():
    plain = encoding(VOCABULARY).encode_ordinary
    for text in (" " * 20_000, "a" + "\n " * 9_000 + "b", "x" + "\t" * 15_000 + "." + " " * 12_000 + "'s y"):
        assert CountedText(VOCABULARY, text).tokens == len(plain(text))
    assert CountedText(VOCABULARY, "a " + " " * 5_000_000 + "b").tokens > 1000


def test_edits_in_texts_without_spaces_stay_local():
    rng = random.Random(4)
    # Made-up text of Chinese characters with marks and numbers.
    parts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randrange(2, 40))) for _ in range(3000)]
    text = "".join(part + rng.choice(["，", "。", "！", "12", "(a)", "'s", "、"]) for part in parts)
    counted = CountedText(VOCABULARY, text)
    counted.encoded = 0
    counted.edit(30_000, 1, "改")
    text = text[:30_000] + "改" + text[30_001:]
    assert counted.text == text and counted.encoded < 4 * SEGMENT
    assert counted.tokens == len(encoding(VOCABULARY).encode_ordinary(text))
