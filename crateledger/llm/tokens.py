"""Token ids of whole texts, encoded word by word with a cache.

A byte-level tokenizer never lets a token span the gap between a word and the
space after it, so a text's ids are those of its words, each with the space
before it. Most words of a corpus are repeated, so each worker process encodes
a word once.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

import numpy as np

# A space followed by more white space may share a token with it.
WIDE_GAP = re.compile(r" \s")
# A single line break between two words is a token of its own; it is kept with
# the word after it.
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
PUNCTUATION = ".,;:!?"
# A cached word takes about 200 bytes.
CACHED_WORDS = 250_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts to the bytes of little-endian unsigned ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Texts that hold one of these strings are encoded whole: it is one token, even within a word.
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._width = "H" if self.dtype.itemsize == 2 else "I"
        self._letters = str.maketrans({chr(b): c for b, c in enumerate(byte_letters()) if b != 0x0A})
        self._words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._packed(x.ids) for x in found]

    def _packed(self, ids: list[int]) -> bytes:
        packed = array(self._width, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _encode_letters(self, words: list[str], before: str) -> list[bytes]:
        """The ids of words of letters only, each after ``before``: one piece
        for the tokenizer's model, so splitting into pieces is left out."""
        if not words:
            return []
        pieces = "\n".join(words).encode().decode("latin-1").translate(self._letters).split("\n")
        start, tokenize = before.translate(self._letters), self._model.tokenize
        return [self._packed([token.id for token in tokenize(start + piece)]) for piece in pieces]

    def _learn(self, words: set[str]) -> None:
        """Cache the ids of ``words``, each with a space before it unless it
        starts with a line break.

        Punctuation after a letter or digit starts a token of its own, so a
        word is encoded without what follows it.
        """
        stems = {}
        for word in words:
            if not word.isalpha():
                stem = word.rstrip(PUNCTUATION)
                stems[word] = stem if stem and stem[-1].isalnum() else word
        tails = {word[len(stem):] for word, stem in stems.items()}
        tail_ids = dict(zip(tails, self._encode(list(tails))))
        new = {word for word in words if word not in stems}.union(stems.values()) - self._words.keys()
        plain = [w for w in new if w.isalpha()]
        self._words.update(zip(plain, self._encode_letters(plain, " ")))
        first = [w for w in new if w[:1] == "\n" and w[1:].isalpha()]
        line_break = self._encode(["\n"])[0]
        self._words.update(zip(first, [line_break + x for x in self._encode_letters([w[1:] for w in first], "")]))
        mixed = list(new.difference(plain, first))
        self._words.update(zip(mixed, self._encode([w if w[:1] == "\n" else " " + w for w in mixed])))
        for word, stem in stems.items():
            if stem != word:
                self._words[word] = self._words[stem] + tail_ids[word[len(stem):]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``dtype``."""
        split = [None if WIDE_GAP.search(t) or any(x in t for x in self._added) else LINE_BREAK.sub(" \n", t).split(" ") for t in texts]
        # What stands before the first space is encoded apart.
        starts = self._encode([t if words is None else words.pop(0) for t, words in zip(texts, split)])
        used = set().union(*filter(None, split))
        if len(self._words) > CACHED_WORDS:
            # Frequent words are among those in use, so only rare ones are encoded again.
            self._words = {word: self._words[word] for word in used & self._words.keys()}
        new = used - self._words.keys()
        if new:
            self._learn(new)
        ids = self._words.__getitem__
        return [start + b"".join(map(ids, words)) if words else start for start, words in zip(starts, split)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and worker process."""
    import os

    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def in_chunks(texts: list[str], chars: int = 2_000_000):
    """Slices (start, end) of ``texts`` of about ``chars`` characters, so that
    word lists of a batch of long texts don't fill the memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
