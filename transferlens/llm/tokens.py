"""Token ids of whole texts, with a cache of words in each Python worker.

Most words of a corpus occur many times. Where a tokenizer treats the words of
a text independently, each distinct word is encoded once per worker and texts
are put together from the cached ids. The result equals the tokenizer's own.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: A word is cached up to this length, and so many of them, before the cache starts anew.
WORD_CHARS, CACHED_WORDS = 64, 1_000_000
#: Letters that normal forms leave alone, then marks that are no part of a contraction.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: White space to str.split() but not to tokenizers.
CONTROLS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: printable ones themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts to little-endian ids of ``width`` bytes. As a dict, it maps cached words to their ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.width == 2 else "I"
        self.characters = byte_characters()
        self.model = self.tokenizer.model
        one, two, both = (self.slow(x) for x in ("a", "b", "a b"))
        self.drops_space = both == one + two
        self.lower = self.slow("A") == one
        self.keeps_space = not self.drops_space and both == one + self.slow(" b") and self.slow("a\nb") == one + self.slow("\n") + two
        self.newline = self.slow("\n")

    def slow(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def model_ids(self, piece: str) -> bytes:
        """Ids of a piece that the tokenizer would not split further."""
        if not piece.isascii() or piece[0] == " ":
            piece = piece.encode().decode("latin-1").translate(self.characters)
        return array(self.code, [t.id for t in self.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            letters = letters.lower() if self.lower else letters
            if marks or letters != word:
                ids = self[letters] + (self.marks(marks) if marks else b"")
            else:
                ids = self.model_ids(letters)
        else:
            ids = self.slow(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= WORD_CHARS:
            self[word] = ids
        return ids

    def marks(self, marks: str) -> bytes:
        ids = self.get("\n" + marks)  # apart from the words, which hold no line break
        if ids is None:
            ids = self["\n" + marks] = self.slow(marks)
        return ids

    def encode(self, text: str | None, end: int) -> bytes:
        """The ids of the whole text, then ``end``. A null text is empty."""
        last = end.to_bytes(self.width, "little")
        if not text:
            return last
        words = text.split()
        if (self.drops_space or self.keeps_space) and not any(c in text for c in CONTROLS):
            if self.drops_space:
                return b"".join(map(self.__getitem__, words)) + last
            if words == text.replace("\n", " ").split(" "):  # single spaces and line breaks between words only
                lines = [line.replace(" ", "\n ").split("\n") for line in text.split("\n")]
                return self.newline.join(b"".join(map(self.__getitem__, line)) for line in lines) + last
        return self.slow(text) + last


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return Encoder(path)
