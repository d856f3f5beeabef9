"""Fast encoding with byte-level BPE tokenizers that work word by word.

For tokenizers that drop white space, fold case and never join letters with
punctuation, a text's ids are those of its words in a row. Words repeat, so
each Python worker remembers the ids of the words that it has seen.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
# Words remembered by a worker, about 200 bytes each.
MAX_WORDS = 1_000_000

# Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = [chr(b if b in _PRINTABLE else 256 + sum(c not in _PRINTABLE for c in range(b))) for b in range(256)]


class WordIds(dict):
    """Maps a word (bytes) to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.normalizer = tokenizer.normalizer
        apart = [i for part in ("a", "b", ".") for i in self._encode(part)]
        if self._encode("A\n b.") != apart:
            raise ValueError("the tokenizer keeps white space or case, or joins letters with punctuation")

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            lower = word.lower()
            ids = self[lower] if lower != word else self._letters(word)
        else:
            text = word.decode("utf-8", "replace")
            if word[-1] in b".," and text[-2:-1].lower().isalnum():
                ids = self[word[:-1]] + self[word[-1:]]
            else:
                plain = self.normalizer.normalize_str(text) if text.isalpha() else ""
                is_latin = plain.isalpha() and max(plain) < "\u0250"
                ids = self._letters(plain.encode()) if is_latin else _packed(self._encode(text))
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _letters(self, word: bytes) -> bytes:
        """The ids of normalised letters, which are one piece for the model."""
        return _packed([t.id for t in self.model.tokenize("".join([BYTE_LETTERS[b] for b in word]))])

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole UTF-8 text, four bytes each."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word BPE in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The worker's word memory for a tokenizer, given as the content of its file."""
    return WordIds(Tokenizer.from_str(tokenizer))
