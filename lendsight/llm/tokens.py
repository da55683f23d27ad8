"""Token ids of whole texts, encoded with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import codecs
import functools
import os
import string
from array import array
from unicodedata import is_normalized

# Words whose ids one worker remembers; all are forgotten when it is full.
REMEMBERED_WORDS = 600_000
# Shows whether a tokenizer works word by word: cases, spaces, runs of
# punctuation, digits, accents, a decomposed letter and a word that is long.
PROBE = "A a  b\n\tthe The, (x). it's 12 3a été éte ÉTÉ straße ñandú, overunderstanding.  x 漢字 !?"


# Byte-level models spell a word with one character per UTF-8 byte: visible
# bytes stand for themselves, the others take the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_CHARACTERS = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))
PUNCTUATION = string.punctuation.encode()


class WordIds(dict):
    """Word (UTF-8, ASCII letters in lower case) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        lower = text.lower()
        letters = word.rstrip(PUNCTUATION)
        if lower.isalpha() and "Σ" not in text and is_normalized("NFC", text):
            # Lower-casing is all that happens to a run of letters before the
            # model sees it (a capital sigma's small form depends on its place).
            spelled = codecs.charmap_decode(lower.encode(), "strict", BYTE_CHARACTERS)[0]
            ids = packed([token.id for token in self.model.tokenize(spelled)])
        elif letters != word and letters.decode().lower().isalpha():
            ids = self[letters] + self[word[len(letters):]]
        else:
            ids = packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes texts through one tokenizer file, without special tokens.

    Vocabularies with word ends ignore case and white space and never join
    words, so a text's ids are those of its words one after another and each
    word needs encoding once. Tokenizers that work otherwise get whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.words = WordIds(path)
        self.by_word = self._by_word(PROBE.encode()) == self._whole(PROBE)

    def _whole(self, text: str) -> bytes:
        return packed(self.words.tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        # Names of special tokens keep their case, so their texts go in whole.
        if self.by_word and "<|" not in text:
            return self._by_word(text.encode())
        return self._whole(text)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return TextEncoder(path)
