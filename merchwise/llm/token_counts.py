"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the byte-pair vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Marks, without the apostrophe, which some words keep.
MARKS = r"!-&(-/:-@\[-^`{-~‐-‧、-〃〈-】！-／：-＠"
# No split of the pattern reaches over a space after something else, or from a
# letter or digit to a mark or back.
BORDER = re.compile(rf"(?<=\S) |(?<=[{MARKS}])(?=[^\W_])|(?<=[^\W_])(?=[{MARKS}])")
# The pattern keeps its place at every character of white space, and a very long run
# would overflow the stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Characters of a segment, about.
SEGMENT = 800
EDITS = "array<struct<start:int,length:int,text:string>>"


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str = PATTERN):
    """The encoding of a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def count_tokens(path: str, text: str) -> int:
    """Tokens of a text.

    The pattern takes a run of white space as one piece, but for its last
    character if something follows.  A long run is encoded so without it.
    """
    total, start = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding(path).encode_ordinary(text[start : run.start()]))
        total += len(encoding(path, "(?s:.+)").encode_ordinary(text[run.start() : end]))
        start = end
    return total + len(encoding(path).encode_ordinary(text[start:]))


def cut(text: str) -> list[str]:
    """Segments that encode apart as they do together.

    A run of letters without a space or mark, or of white space, stays whole.
    """
    parts, start = [], 0
    while len(text) - start > SEGMENT and (border := BORDER.search(text, start + SEGMENT)):
        parts.append(text[start : border.start()])
        start = border.start()
    return [*parts, text[start:]]


class CountedText:
    """A text with a binary tree over its segments.

    Each leaf has a segment's characters and tokens and each node the sums of
    its two children, node 1 being the root, so an edit finds its segments and
    updates the total along one path.
    """

    def __init__(self, path: str, text: str, leaves: np.ndarray | None = None) -> None:
        self.path, self.text, self.encoded = path, text, 0
        self._build(self._count(cut(text)) if leaves is None else leaves)

    def _count(self, parts: list[str]) -> np.ndarray:
        self.encoded += sum(map(len, parts))
        return np.array([(len(part), count_tokens(self.path, part)) for part in parts], np.int64)

    def _build(self, leaves: np.ndarray) -> None:
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.tree = np.zeros((2 * self.width, 2), np.int64)
        self.tree[self.width : self.width + len(leaves)] = leaves
        level = self.width
        while level > 1:
            pairs = self.tree[level : 2 * level]
            self.tree[level // 2 : level] = pairs[::2] + pairs[1::2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.tree[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        own = self.tree[self.width :]
        return own[own[:, 0] > 0]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.tree[node, 0]:
                start += int(self.tree[node, 0])
                node += 1
        return node, start

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start``; both are kept within the text.

        The segments of the characters before and after the edit are encoded
        again with it, so every border that stays is still one.
        """
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        first, begin = self._find(max(0, min(start, size) - 1))
        last, last_begin = self._find(max(0, min(end, size - 1)))
        stop = last_begin + int(self.tree[last, 0])
        parts = cut(self.text[begin:start] + new + self.text[end:stop])
        self.text = self.text[:start] + new + self.text[end:]
        counted = self._count(parts)
        if len(parts) > last - first + 1:
            own = self.tree[self.width :]
            at = first - self.width, last + 1 - self.width
            leaves = np.concatenate([own[: at[0]], counted, own[at[1] :]])
            self._build(leaves[leaves[:, 0] > 0] if len(self.text) else leaves[:1])
            return
        self.tree[first : last + 1] = 0
        self.tree[first : first + len(parts)] = counted
        while first > 1:
            first, last = first // 2, last // 2
            children = self.tree[2 * first : 2 * last + 2]
            self.tree[first : last + 1] = children[::2] + children[1::2]


def segments(text: Column, vocabulary: str) -> Column:
    """``(n_tokens, segments)`` of each text; ``segments`` is kept for later edits."""

    @F.arrow_udf("n_tokens long, segments binary")
    def count(texts: pa.Array) -> pa.Array:
        found = [CountedText(vocabulary, x.as_py() or "") for x in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([x.tokens for x in found], pa.int64()),
                pa.array([x.leaves.astype("<i4").tobytes() for x in found], pa.binary()),
            ],
            ["n_tokens", "segments"],
        )

    return count(text)


def recount(text: Column, kept: Column, edits: Column, vocabulary: str) -> Column:
    """``(text, n_tokens, segments, encoded_chars)`` after edits made one after the other.

    ``kept`` holds the segments of ``text`` and ``edits`` an array of ``EDITS``,
    whose places refer to the text as the edits before have left it.
    """

    @F.arrow_udf("text string, n_tokens long, segments binary, encoded_chars long")
    def update(texts: pa.Array, segments: pa.Array, edits: pa.Array) -> pa.Array:
        found = []
        for text, leaves, changes in zip(texts, segments, edits):
            leaves = np.frombuffer(leaves.as_py(), "<i4").reshape(-1, 2)
            counted = CountedText(vocabulary, text.as_py() or "", leaves)
            for edit in changes.as_py() or ():
                counted.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
            found.append(counted)
        return pa.StructArray.from_arrays(
            [
                pa.array([x.text for x in found], pa.string()),
                pa.array([x.tokens for x in found], pa.int64()),
                pa.array([x.leaves.astype("<i4").tobytes() for x in found], pa.binary()),
                pa.array([x.encoded for x in found], pa.int64()),
            ],
            ["text", "n_tokens", "segments", "encoded_chars"],
        )

    return update(text, kept, edits)


def count_edited(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits_col: str = "edits",
) -> DataFrame:
    """Token counts of documents before and after their edits.

    Returns the id, ``tokens_before``, ``n_tokens``, the edited ``text`` and
    ``encoded_chars``, the characters that had to be encoded again.  NULL texts
    and replacements count as empty, NULL edits as none, and edits that reach
    outside a text are cut to it.  Nothing is shuffled.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.col(edits_col).cast(EDITS).alias("edits"),
    )
    counted = rows.withColumn("before", segments(F.col("text"), vocabulary))
    after = recount(F.col("text"), F.col("before.segments"), F.col("edits"), vocabulary)
    return counted.select("id", "before.n_tokens", after.alias("after")).select(
        F.col("id").alias(id_col),
        F.col("n_tokens").alias("tokens_before"),
        F.col("after.n_tokens").alias("n_tokens"),
        F.col("after.text").alias("text"),
        F.col("after.encoded_chars").alias("encoded_chars"),
    )
