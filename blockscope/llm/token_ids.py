"""Token ids of whole texts by the ``tokenizers`` library, with the ids of repeated chunks encoded once per worker.

A text is cut where a match of the tokenizer's split pattern always ends, mostly at each space or line feed, so the
ids of the chunks in a row are the ids of the text.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

#: Chunks remembered by one Python worker; beyond it the memory starts anew.
REMEMBERED = 800_000
_ODD_SPACE = re.compile(r"[ \n]\s|\s[ \n]\Z|[\x00\x1c-\x1f]")
_CUT = re.compile(r"(?<=[^\s])(?=[ \n][^\s])")
_KEPT: dict[int, Remembered] = {}
#: ASCII punctuation: a run of it after a word is a token chain of its own.
_MARKS = string.punctuation
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on.
_SYMBOLS = dict(zip((b for b in range(256) if b not in _SHOWN), range(256, 512), strict=False))


def spaced_chunks(text: str) -> list[str]:
    """Cut before each single space or line feed between words; these stay with the word that follows."""
    if _ODD_SPACE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class OddSpaceError(Exception):
    """A chunk that starts with white space and has no word after it."""


class Remembered(dict):
    """Ids by chunk, up to a fixed number of chunks; a chunk that it lacks is encoded when asked for.

    A line feed before a word and punctuation marks after it are tokens of their own, so they are looked up apart.
    Words of Latin-1 letters go to the tokenizer's model directly; all else passes the library's whole chain.
    """

    def __init__(self, vocabulary: bytes, keep_space: bool):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        self.model, self.keep_space = self.tokenizer.model, keep_space
        self.line_feed = self.encoded("\n")

    def encoded(self, chunk: str) -> bytes:
        """Ids of a chunk by the library's whole chain."""
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def symbols(self, word: str) -> str:
        """A word as the tokenizer's model takes it, one character for each byte; ASCII letters stand for themselves."""
        if not self.keep_space:
            word = word.lower()
        elif word.isascii() and word[0] == " ":
            return "\u0120" + word[1:]
        return word if word.isascii() else word.encode().decode("latin-1").translate(_SYMBOLS)

    def of_text(self, text: str) -> bytes:
        """Ids of a text.  White space that is part of tokens stays with the word that follows; if it is not a single
        space or line feed somewhere, the text is cut by a slower pattern that leaves such places alone."""
        if not self.keep_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if "\0" not in text:
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))
            except OddSpaceError:
                pass
        return b"".join(self.encoded(c) if c[:1].isspace() and not c[1:2].strip() else self[c] for c in _CUT.split(text))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        spaced = self.keep_space and chunk[:1] in (" ", "\n")
        if spaced and not chunk[1:2].strip():
            raise OddSpaceError
        word = chunk.rstrip(_MARKS)
        letters = word[1:] if spaced else word
        if not letters.isalpha() or max(letters) > "\xff":
            value = self.encoded(chunk)
        elif len(word) < len(chunk):
            value = self[word] + self[chunk[len(word) :]]
        elif spaced and chunk[0] == "\n":
            value = self.line_feed + self[letters]
        else:
            ids = [token.id for token in self.model.tokenize(self.symbols(word))]
            value = struct.pack(f"<{len(ids)}I", *ids)
        self[chunk] = value
        return value


def forget_chunks() -> None:
    """Drop the remembered ids, which can take over 100 MB of a worker; the tokenizer stays loaded."""
    for remembered in _KEPT.values():
        remembered.clear()


def ids_of_texts(texts: Iterable[str | None], vocabulary: bytes, keep_space: bool) -> Iterator[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers, without special tokens; null counts as empty.
    ``keep_space`` tells whether white space is part of this vocabulary's tokens."""
    key = zlib.crc32(vocabulary)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = Remembered(vocabulary, keep_space)
    for text in texts:
        yield _KEPT[key].of_text(text) if text else b""
