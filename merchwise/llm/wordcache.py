"""Encodings of words that occur again and again."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Words remembered by a worker, and the longest of them: about 200 MB.
MOST_WORDS = 800_000
LONGEST = 48


class WordCache(dict):
    """Encoded bytes by word; a word that is not there is encoded on first use.

    Texts repeat few words very often, so most of a text is looked up.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        encoded = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = encoded
        return encoded

    def join(self, words: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))
