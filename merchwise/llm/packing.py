"""Token sequences of bounded length packed from whole documents."""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.llm.wordcache import WordCache
from merchwise.session import shared_dir

PIECE = (
    "id {kind}, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, open boolean"
)
# Letters whose lower case is one letter wherever they stand.
LETTERS = [chr(i) for i in range(0x100) if chr(i).isalpha() and chr(i) not in "ªº"]
BARE = re.compile(f"[{''.join(LETTERS)}]+")
# Letters before a space or a plain mark, or else all up to the next space.
WORDS = re.compile(rf"{BARE.pattern}(?=[ \n.,;:!?]|$)|[^ \n]+")
# Leftover windows of this many tasks are packed again by one task.
MERGE = 64


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordCache:
    """Ids, as little-endian 32-bit integers, of the words of a text.

    For tokenizers that lower-case, drop white space and split letters from
    other characters before they merge, so that no token crosses these borders.
    A new word of plain letters then goes straight to the merges.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    # The bytes of each letter as the characters that the merges are written in.
    letters = {ord(x): level.pre_tokenize_str(x.lower())[0][0] for x in LETTERS}

    def encode(word: str) -> bytes:
        if BARE.fullmatch(word):
            ids = [token.id for token in tokenizer.model.tokenize(word.translate(letters))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return WordCache(encode)


def encode_text(path: str, text: str | None) -> bytes:
    """The ids of a text; see ``word_tokenizer``."""
    text = text or ""
    # The lower case of a capital sigma alone depends on what follows it.
    words = WORDS.findall(text if "\u03a3" in text else text.lower())
    return word_tokenizer(path).join(words)


class Windows:
    """A fixed number of open windows; a piece goes where it leaves the least room.

    If a piece fits in none and no window is free, the fullest is closed.
    """

    def __init__(self, window: int, most: int, first_id: int) -> None:
        self.window, self.most, self.next_id = window, most, first_id
        self.free: list[tuple[int, int]] = []  # (room left, sequence id), ascending

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset there of the next piece."""
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, sequence = self.free.pop(at)
        else:
            if len(self.free) >= self.most:
                self.free.pop(0)
            room, sequence = self.window, self.next_id
            self.next_id += 1
        if room > length:
            insort(self.free, (room - length, sequence))
        return sequence, self.window - room


def _first_id(stage: int) -> int:
    """Sequence ids of a task: the stage, the task and a running number."""
    return (stage << 62) | (TaskContext.get().partitionId() << 36)


def _pack(
    path: str, end_id: int, window: int, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and place documents; pieces of windows still open at the end are marked."""
    windows = Windows(window, most, _first_id(0))
    end = np.array([end_id], "<u4").tobytes()
    held: dict[int, list[tuple]] = {}  # pieces by their window, while it is open
    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode_text(path, text.as_py()) + end
            total = len(ids) // 4
            for start in range(0, total, window):
                part = ids[4 * start : 4 * (start + window)]
                sequence, offset = windows.place(len(part) // 4)
                piece = (own, start, len(part) // 4, part, total, sequence, offset, False)
                held.setdefault(sequence, []).append(piece)
            if len(held) > 2 * most:
                still = {s for _, s in windows.free}
                yield _rows(kind, [p for s in list(held) if s not in still for p in held.pop(s)])
    still = {s for _, s in windows.free}
    left = [(*p[:-1], s in still) for s, pieces in held.items() for p in pieces]
    if left:
        yield _rows(kind, left)


def _rows(kind: pa.DataType, pieces: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*pieces))
    types = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.bool_()]
    names = [x.split()[0] for x in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _merge(window: int, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place whole leftover windows, which have no gaps, into new ones."""
    windows = Windows(window, most, _first_id(1))
    for batch in batches:
        places = [windows.place(x) for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([s for s, _ in places], pa.int64()),
                pa.array([o for _, o in places], pa.int64()),
            ],
            ["sequence_id", "into", "shift"],
        )


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
    open_windows: int = 256,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document is the ids of its text and then ``end_id``; a NULL text counts as
    empty.  Returns a row for each piece: the id, ``start`` (the document's
    tokens before it), ``length``, its ``ids`` as little-endian 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  The ids of
    a sequence's pieces, joined by ``offset``, are the tokens to train on.

    Every task keeps ``open_windows`` windows open.  A document fills whole
    windows first; its rest goes into the open window where it leaves the least
    room, or else the fullest window is closed for a new one.  What is still
    open when the tasks end is packed once more, ``MERGE`` tasks' leftovers by
    one task, so memory and leftovers stay bounded at any size.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # Sequence ids come from the tasks, so all later steps must read the same run.
    placed = rows.mapInArrow(
        partial(_pack, tokenizer, end_id, window, open_windows), PIECE.format(kind=kind)
    ).checkpoint()
    left = placed.filter("open").groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    tasks = max(1, placed.rdd.getNumPartitions() // MERGE)
    merged = (
        left.repartition(tasks, "sequence_id")
        .sortWithinPartitions(F.desc("tokens"), "sequence_id")
        .mapInArrow(partial(_merge, window, open_windows), "sequence_id long, into long, shift long")
        .checkpoint()
    )
    # Only what was packed again needs its new place, so full windows are not shuffled.
    moved = placed.filter("open").join(merged, "sequence_id")
    return _pieces(placed.filter("NOT open"), id_col, "sequence_id", "offset").union(
        _pieces(moved, id_col, "into", "offset + shift")
    )


def _pieces(placed: DataFrame, id_col: str, sequence: str, offset: str) -> DataFrame:
    return placed.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.expr(sequence).alias("sequence_id"),
        F.expr(offset).alias("offset"),
    )
