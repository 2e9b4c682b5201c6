"""Byte-level BPE ids of whole texts, encoding each distinct word once per task process.

Byte-level BPE never merges across the split points of its pre-tokenizer, and
a space followed by anything but white space always begins a new piece there.
A text's ids are therefore those of its words, one after the other, and words
repeat far more often than they are new.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# Latin letters (all of them letters in every Unicode version), then ASCII
# punctuation that the pre-tokenizer keeps in one run, and perhaps the same
# again on new lines; no apostrophe, which it may join to letters.
PLAIN_RUN = r"[A-Za-zÀ-ÖØ-öø-ɏ]+[!-&(-/:-@\[-`{-~]*"
PLAIN_WORD = re.compile(rf"{PLAIN_RUN}(?:\n{PLAIN_RUN})*\Z").match
MAX_CACHED = 1_200_000
LONGEST_CACHED = 60


def byte_letters() -> dict[int, str]:
    """The byte-level alphabet: printable bytes stand for themselves, others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(shifted)}


def _joins_pieces(token: str, letters: dict[int, str]) -> bool:
    """Whether ``token`` could hold the end of one piece of a plain word and the start of the next."""
    latin = "A-Za-z" + "".join(letters[b] for b in [*range(0x80, 0xC0), *range(0xC3, 0xCA)])
    marks = r"!-&(-/:-@\[-`{-~"
    line = letters[10]
    within = re.fullmatch(rf"{letters[32]}?[{latin}{marks}{line}]+", token)
    return bool(within and re.search(rf"[{latin}][{marks}]|[{marks}][{latin}]|[^{line}]{line}|{line}[^{line}]", token))


class _KnownWords(dict):
    """Ids by word, encoded on first use. Long words are not kept, and no word is empty or begins with white space."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        ids = self.encode(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file; equal to ``encode(text, add_special_tokens=False)``.

    With ``plain``, strings of special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.words = _KnownWords(self._word)
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = self.tokenizer.get_vocab()
        # Where no token reaches over a split point, a plain word needs no splitting before its merges.
        self.whole_words = not any(_joins_pieces(token, self.letters) for token in vocabulary if token not in added)
        self.packed = [struct.pack("<I", i) for i in range(max(vocabulary.values()) + 1)]

    def _library(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        if len(word) > LONGEST_CACHED or not self.whole_words or not PLAIN_WORD(word):
            return self._library(" " + word)
        if word.isascii():
            spelled = word.replace("\n", self.letters[10])
        else:
            spelled = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(self.letters[32] + spelled)])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self.words) > MAX_CACHED:
            self.words.clear()
        first, *rest = text.split(" ")
        try:
            ids = b"".join(map(self.words.__getitem__, rest))
        except KeyError:  # white space after a space: no word starts there
            first, *rest = SPACE_BEFORE_WORD.split(text)
            ids = b"".join(map(self.words.__getitem__, rest))
        return self._library(first) + ids


_encoders: dict[tuple[str, bool], WordEncoder] = {}


def shared_encoder(path: str, plain: bool = False) -> WordEncoder:
    """One encoder per task process and file, so its words stay known between batches and tasks."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = WordEncoder(path, plain)
    return _encoders[path, plain]
