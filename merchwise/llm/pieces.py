"""SentencePiece encoding that keeps where every piece comes from, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.llm.character_map import SPACE, CharacterMap
from merchwise.llm.wordcache import WordCache

# A piece: its id, and where it begins and ends in the UTF-8 bytes of its source.
PIECE = np.dtype([("id", "<i4"), ("begin", "<i4"), ("end", "<i4")])
# A word with the spaces before it, or spaces at the end.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Documents that leave a task together.
ROWS = 500


class PieceCodec:
    """A SentencePiece model that keeps source offsets.

    A text is normalised here, by the longest prefixes in the model's compiled
    character map, which records the source bytes of each normalised one.  The
    model then encodes the normal form, and the alignment projects its pieces
    back to the source.  The words of a normal form are encoded apart if no
    piece has a space after another character.  Otherwise it is one word.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.model = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            proto = ModelProto.FromString(file.read())
        spec = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models that write spaces after words, or as they are, are not supported")
        kept = [p.piece for p in proto.pieces if p.type == p.USER_DEFINED]
        self.map = CharacterMap(
            spec.precompiled_charsmap, kept, spec.add_dummy_prefix, spec.remove_extra_whitespaces
        )
        # The same pieces for texts that are normalised already.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.written = [p.piece for p in proto.pieces]
        self.sizes = [len(piece.encode()) for piece in self.written]
        self.by_word = SPACE in self.written and not any(
            SPACE in piece.lstrip(SPACE) for piece in self.written
        )
        self.words = WordCache(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        """Pieces of a normalised word, with offsets in its own bytes."""
        ids = self.plain.encode(word)
        if "".join([self.written[i] for i in ids]) != word:  # bytes or unknown characters
            pieces = self.plain.encode(word, return_type="proto").pieces
            return np.array([(p.id, p.begin, p.end) for p in pieces], PIECE).tobytes()
        found, end = array("i"), 0
        for i in ids:
            begin, end = end, end + self.sizes[i]
            found.extend((i, begin, end))
        return found.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The pieces of a text, without begin and end ids, as an array of ``PIECE``."""
        normal, source = self.map.normalise(text)
        if not normal:
            return np.zeros(0, PIECE)
        found = [self.words[word] for word in (WORDS.findall(normal) if self.by_word else [normal])]
        pieces = np.frombuffer(b"".join(found), PIECE).copy()
        after = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // PIECE.itemsize)
        lengths = pieces["end"][after - 1]  # a word ends where its last piece does
        starts = np.repeat(np.cumsum(lengths, dtype=np.int64) - lengths, np.diff(after, prepend=0))
        pieces["begin"] = source[pieces["begin"] + starts]
        pieces["end"] = source[pieces["end"] + starts]
        return pieces


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec for each worker and model, so that its words stay known."""
    return PieceCodec(path)


def _encode(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = codec(path)
    ends = np.array([own.model.bos_id(), own.model.eos_id()], "<i4")
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            ids, spans, decoded = [], [], []
            for text in batch.column(1):
                pieces = own.encode(text.as_py() or "")
                all_ids = np.concatenate([ends[:1], pieces["id"], ends[1:]])
                ids.append(all_ids.tobytes())
                spans.append(np.stack([pieces["begin"], pieces["end"]], axis=1).tobytes())
                decoded.append(own.model.decode(all_ids.tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(spans, pa.binary()), pa.array(decoded, pa.string())],
                ["id", "ids", "spans", "decoded"],
            )


def encode_pieces(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and decode them again; a NULL text counts as empty.

    Returns the id, ``ids`` with begin and end ids, ``spans`` (where each piece
    between them begins and ends in the UTF-8 bytes of the text) and the
    ``decoded`` text.  Ids and spans are little-endian 32-bit integers, one
    after the other.  Nothing is shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids binary, spans binary, decoded string"
    return rows.mapInArrow(partial(_encode, model), schema).withColumnRenamed("id", id_col)
