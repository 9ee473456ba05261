"""Fast token ids from a word-based BPE tokenizer file."""

from __future__ import annotations

import unicodedata

import regex
from tokenizers import Tokenizer

# How the tokenizer splits lower-cased text into units that are encoded alone.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
CACHED_WORDS = 700_000
LONGEST_CACHED = 64


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character: itself, or the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Maps a word (bytes without ASCII white space) to its token ids, packed as little-endian unsigned 32-bit numbers.

    The tokenizer never joins text across white space, so a text's ids are its
    words' ids in order, and each word is encoded once and remembered. The
    memory is emptied when ``CACHED_WORDS`` words are in it.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters = _byte_letters()
        self.units: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if "<|" in text:  # may hold a special token
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if text.isalpha():  # one unit
            found = self.units.get(text) or self._unit(text)
        else:
            found = b"".join([self.units.get(u) or self._unit(u) for u in UNITS.findall(text)])
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def _unit(self, unit: str) -> bytes:
        letters = unit if unit.isascii() and unit.isprintable() else unit.encode().decode("latin-1").translate(self.letters)
        found = b"".join([self.packed[t.id] for t in self.model.tokenize(letters)])
        if len(unit) <= LONGEST_CACHED:
            if len(self.units) >= CACHED_WORDS:
                self.units.clear()
            self.units[unit] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process for ``path``; its memory lasts from task to task."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
