"""Texts as token ids, with each distinct word encoded once.

The vocabulary file's tokenizer drops white space and never joins characters across it, so a text's ids are
those of its words in a row. Workers keep the ids of the words they have met; encoding a text is then a
look-up per word. Ids are held as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte of a character beyond ASCII, as the tokenizers library has it."""
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    table: dict[int, str] = {}
    for code in (*range(0x80, 0x800), *range(0x800, 0xD800, 0x400), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)):
        table.update(zip(chr(code).encode("utf-8"), level.pre_tokenize_str(chr(code))[0][0]))
    return table


class WordIds(dict):
    """Word (bytes) -> its ids as bytes, filled on demand with the first ``limit`` words that are met."""

    def __init__(self, path: str, limit: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.limit = limit

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if text.isalpha() and text.lower() == text and is_normalized("NFC", text):
            # Nothing is left to normalise or split, so the model can take the word at once.
            letters = text if text.isascii() else word.decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
            return self.keep(word, struct.pack(f"<{len(ids)}I", *ids))
        if len(text) > 1 and text[-1] in ".,":
            # A full stop or comma after a letter is a token of its own.
            before = text[-2].lower()
            if len(before) == 1 and before.isalpha():
                return self.keep(word, self[word[:-1]] + self[word[-1:]])
        return self.keep(word, self.whole(text))

    def keep(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= 64 and len(self) < self.limit:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_ids(path: str, limit: int = 1_000_000) -> WordIds:
    """This worker's word table for one tokenizer file."""
    return WordIds(path, limit)


def encode(words: WordIds, text: str | None) -> bytes:
    """All ids of ``text`` (null counts as empty), equal to encoding it in one piece."""
    if not text:
        return b""
    if "<|" in text:  # may hold a special token's string, which is matched with its case
        return words.whole(text)
    return b"".join(map(words.__getitem__, text.encode("utf-8").lower().split()))
