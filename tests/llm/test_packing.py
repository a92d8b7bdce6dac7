"""Packed pieces against whole tokenized documents."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from merchwise.llm import jobs
from merchwise.llm.packing import encode_text, pack

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "  ", "a  b", "don't STOP'S ' s", "İΣ ΑΣ Σ, Σ", "<|endoftext|> x<|startoftext|>", "é ́x é",
       "١٢ ½ 漢字　x", "a\x1cb \x85", 'Foo, "bar". baz...\n\nQUX!?', "µ ª º ÿ ß", "x" * 9000]


def test_words_encode_like_whole_texts():
    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(3)
    bits = ["the", "Haus", "ÉLÈVE", " ", "\n", ",", ".", "'s", "'", "12", "漢", "́", "-", '"', "\t", "Σ"]
    for text in ODD + ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(2000)]:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode_text(TOKENIZER, text), "<u4").tolist() == want, text


def test_every_token_lies_in_one_piece_and_little_is_padded(spark):
    rng = random.Random(8)
    texts = [None, "", *ODD] + [" ".join(rng.choices(["the", "of", "and"], k=int(rng.paretovariate(0.9) * 20) % 9000)) for _ in range(900)]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    pieces = pack(df, TOKENIZER, open_windows=16).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == {i for i, _, _ in rows}
    for i, own in by_doc.items():
        ids = encode_text(TOKENIZER, texts[i]) + b"\1\0\0\0"
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) // 4
            at += p.length
            assert p.ids == ids[4 * p.start : 4 * at]
        assert at == len(ids) // 4
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    total = sum(p.length for p in pieces)
    assert total > 0.97 * 2048 * (len(by_sequence) - 16)
    assert pack(df.limit(0), TOKENIZER).count() == 0


def test_jobs_return_checksums_of_texts_and_ids(spark, tmp_path):
    texts = ["The first text.", "é", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.packed_documents(spark, str(tmp_path)).collect():
        assert r.ids_crc32 == zlib.crc32(encode_text(TOKENIZER, texts[r.doc_id]) + b"\1\0\0\0")
    for r in jobs.document_shards(spark, str(tmp_path)).collect():
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
