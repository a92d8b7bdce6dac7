"""Pieces, source spans and decoded texts against the library on whole texts."""

import hashlib
import os
import random
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from merchwise.llm.character_map import compiled_rules
from merchwise.llm.jobs import document_pieces
from merchwise.llm.pieces import PieceCodec, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "  a   b  ", "漢 字x  é\n\n b", "▁ a▁b", "<s> </s> <unk>",
       "\U0001f600 ́ x́", "\x00 a\tb\r\n", "a" * 5000, "a b " * 20000, " ▁ ", "▁", "a ▁ ▁"]
# Ligatures, wide letters, composed and decomposed accents, and signs that become several characters.
FOLDED = ["ﬁ", "Ａｂ", "é", "　", "½", "㌀", "¨", "각", "각", "­", "…", "ǆ"]


@cache
def texts():
    rng = random.Random(9)
    bits = ["the", "Haus", "élève", " ", "  ", "\n", "漢", "12.5", "ñ", "\t", ",", "▁", "xq", "\U0001f600", *FOLDED]
    return ODD + FOLDED + ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(1500)]


def folding_model(folder, rule, prefix, trim, kept=()):
    """The given model with another character map, and pieces that the map leaves alone."""
    proto = ModelProto()
    with open(MODEL, "rb") as file:
        proto.ParseFromString(file.read())
    rules = SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    proto.normalizer_spec.CopyFrom(NormalizerSpec.FromString(rules))
    proto.normalizer_spec.add_dummy_prefix = prefix
    proto.normalizer_spec.remove_extra_whitespaces = trim
    proto.normalizer_spec.escape_whitespaces = True
    for text in kept:
        proto.pieces.add(piece=text, score=0, type=ModelProto.SentencePiece.USER_DEFINED)
    path = folder / "folding.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def assert_same_pieces(path):
    own, library = PieceCodec(path), SentencePieceProcessor(model_file=path)
    for text in texts():
        assert own.map.normalise(text)[0] == library.normalize(text), text[:80]
        want = library.encode(text, return_type="proto").pieces
        assert own.encode(text).tolist() == [(p.id, p.begin, p.end) for p in want], text[:80]


def test_pieces_and_spans_match_whole_texts():
    assert PieceCodec(MODEL).by_word
    assert_same_pieces(MODEL)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("prefix, trim", [(True, True), (True, False), (False, True)])
def test_character_maps_match_the_library(tmp_path, rule, prefix, trim):
    assert_same_pieces(folding_model(tmp_path, rule, prefix, trim))


def test_kept_strings_are_not_normalised(tmp_path):
    assert_same_pieces(folding_model(tmp_path, "nmt_nfkc", True, False, ["㌀", "Ａｂﬁ"]))


def test_compiled_rules_are_all_read():
    normalizer = SentencePieceNormalizer(rule_name="nfkc")
    spec = NormalizerSpec.FromString(normalizer.serialized_normalizer_spec())
    rules = compiled_rules(spec.precompiled_charsmap)
    assert rules["ﬁ"] == "fi" and rules["é"] == "é" and len(rules) > 10_000
    assert compiled_rules(b"") == {}


def test_encoded_table(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate([None, *texts()])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for r in encode_pieces(df, MODEL).collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids)
    assert encode_pieces(df.limit(0), MODEL).count() == 0


def test_job_columns(spark, tmp_path):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t) for i, t in enumerate([None, *texts()[:60]])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_pieces(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(rows[r.doc_id][1] or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
