"""Normalisation by a SentencePiece model's compiled character map, with source alignment."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

SPACE = "▁"  # how a SentencePiece model writes a space


def compiled_rules(compiled: bytes) -> dict[str, str]:
    """What a compiled map replaces and by which text.

    The map is the size of a double-array trie over UTF-8 bytes, the trie, and
    the replacements, each ended by a zero byte.  A trie unit holds the byte
    that leads to it (bits 0 to 7 and 31), whether a key ends here (bit 8) and
    where its children are (bits 9 to 31).
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    children = (units >> 10) << ((units & 512) >> 6)
    steps = np.arange(1, 256)
    rules, keys, nodes = {}, [b""], children[:1]
    while keys:
        to = nodes[:, None] ^ steps
        inside = np.minimum(to, len(units) - 1)
        parent, step = np.nonzero((to == inside) & (units[inside] & 0x800000FF == steps))
        found = to[parent, step]
        keys = [keys[p] + bytes([s + 1]) for p, s in zip(parent.tolist(), step.tolist())]
        nodes = found ^ children[found]
        for i in np.flatnonzero(units[found] & 256):
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return rules


def _utf8_sizes(text: str) -> np.ndarray:
    """The number of UTF-8 bytes of each character."""
    if text.isascii():
        return np.ones(len(text), np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)


class CharacterMap:
    """Replaces the longest prefix that the map knows, again and again, through a text.

    ``kept`` are strings that stay as they are, whatever the map says.  Spaces
    become ``SPACE``: one more comes first if ``prefix`` is set, and with
    ``trim`` repeated ones and those at either end go.
    """

    def __init__(self, compiled: bytes, kept: Iterable[str] = (), prefix: bool = True, trim: bool = False) -> None:
        self.prefix, self.trim = prefix, trim
        self.rules = compiled_rules(compiled)
        # Candidates by first character, in the order in which they are tried.
        self.starting: dict[str, list[tuple[str, str]]] = {}
        for group in ({k: k for k in kept}, self.rules):
            for key in sorted(group, key=len, reverse=True):
                self.starting.setdefault(key[0], []).append((key, group[key]))
        firsts = "".join(map(re.escape, self.starting))
        self.first = re.compile(f"[{firsts}]") if firsts else None

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        """The replaced text, and the place in ``text`` that each of its characters comes from."""
        written, origin, at = [], [], 0
        while found := self.first and self.first.search(text, at):
            start = found.start()
            key, new = next(
                ((k, v) for k, v in self.starting[text[start]] if text.startswith(k, start)),
                (text[start], text[start]),
            )
            written += text[at:start], new
            origin.extend(range(at, start))
            origin.extend([start] * len(new))
            at = start + len(key)
        if not at:
            return text, np.arange(len(text))
        origin.extend(range(at, len(text)))
        return "".join(written) + text[at:], np.array(origin, np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normal form, and for each of its UTF-8 bytes where its source begins in those of ``text``.

        One more number says where the source of the whole ends.
        """
        if not text:
            return "", np.zeros(1, np.int64)
        if not self.trim and not (self.first and self.first.search(text)):
            return self._unchanged(text)
        new, origin = self._replace(text)
        end = len(text)
        if self.trim:
            space = np.frombuffer(new.encode("utf-32-le"), "<u4") == ord(" ")
            stays = ~(space & np.concatenate([[True], space[:-1]]))
            new = "".join(np.array(list(new), object)[stays])
            origin = origin[stays]
            short = new.replace(" ", SPACE).rstrip(SPACE)
            if len(short) < len(new):
                end = int(origin[len(short)])
            new, origin = new[: len(short)], origin[: len(short)]
            if not new:
                return "", np.full(1, end)
        new = new.replace(" ", SPACE)
        if self.prefix:
            new, origin = SPACE + new, np.concatenate([origin[:1], origin])
        starts = np.concatenate([[0], np.cumsum(_utf8_sizes(text))])
        return new, starts[np.concatenate([np.repeat(origin, _utf8_sizes(new)), [end]])]

    def _unchanged(self, text: str) -> tuple[str, np.ndarray]:
        """``normalise`` for a text in which only spaces are written differently."""
        data = np.frombuffer(text.encode(), np.uint8)
        source = np.repeat(np.arange(len(data)), np.where(data == ord(" "), len(SPACE.encode()), 1))
        new = text.replace(" ", SPACE)
        before = np.zeros(0, np.int64)
        if self.prefix:
            new, before = SPACE + new, np.zeros(len(SPACE.encode()), np.int64)
        return new, np.concatenate([before, source, [len(data)]])
