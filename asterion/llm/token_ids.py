"""Encode texts with a tokenizer file, working out every distinct word only once.

A byte-level BPE cuts a text into pieces and merges bytes inside each piece alone. No
piece runs across a single space that follows other text, so the ids of a text are
those of its space-separated words, put together. Each Python worker keeps words of up to
twice ``KEPT_BYTES`` with their ids. Texts with a space inside a longer run of white space,
where pieces are cut differently, go through the tokenizer whole. So do texts that hold one
of its special tokens, which get the id of that token.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

KEPT_BYTES = 1 << 27
#: What a kept word takes besides its letters and ids.
ENTRY_BYTES = 200
#: How the byte-level BPE cuts a text into pieces, as published with its vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_INNER_SPACE = re.compile(r"\s (?!\S)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Word to the packed ids that it has after a space.

    When it is full, the words seen since the last time it was full are kept aside,
    so that common words are never worked out twice.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.merge, self.letters, self.older, self.room = tokenizer.model.tokenize, byte_letters(), {}, KEPT_BYTES
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def piece(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        if piece[0] == " " and piece[1:].isalpha():
            return self[piece[1:]]
        return self.merged(piece)

    def merged(self, piece: str) -> bytes:
        tokens = self.merge(piece.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.packed[t.id] for t in tokens])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = f" {word}"
            ids = self.merged(text) if word.isalpha() else b"".join(map(self.piece, PIECES.findall(text)))
        size = ENTRY_BYTES + 4 * len(word) + len(ids)
        if size > KEPT_BYTES // 1000:  # a text without spaces, which hardly comes again
            return ids
        if size > self.room:
            self.older, self.room = dict(self), KEPT_BYTES
            self.clear()
        self.room -= size
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts into packed little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def whole(self, text: str) -> bytes:
        """The ids as the tokenizer gives them for the text in one go."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text; an empty text has none."""
        if _INNER_SPACE.search(text) or any(token in text for token in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        start = b"".join(map(self.words.piece, PIECES.findall(first)))
        return start + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for ``path``; all tasks that run in a worker share its words."""
    return WordEncoder(path)
