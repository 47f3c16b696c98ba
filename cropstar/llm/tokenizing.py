"""Encoding whole corpora through a cache of short text chunks.

Natural text repeats its words, and a tokenizer that never joins
characters across white space gives each word the same ids everywhere.
Texts are therefore cut at such places, each distinct chunk is encoded
once per worker process, and a document's ids are its chunks' ids joined.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable

import numpy as np

#: Chunks, and words that stand inside longer ones, whose ids a worker process keeps.
MAX_CHUNKS, MAX_WORDS = 600_000, 400_000


class ChunkCache:
    """Values of chunks, computed for many at once and kept up to a bounded number.

    ``compute`` maps a list of distinct chunks to their values.  When half
    of ``max_entries`` are in use, only chunks asked for since then outlast
    the next half, so frequent chunks stay and rare ones go.  Chunks longer
    than ``max_chars`` are computed each time and not kept.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], max_entries: int = 600_000,
                 max_chars: int = 48):
        self._compute, self._max_entries, self._max_chars = compute, max_entries, max_chars
        self._recent: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def values(self, texts: list[list[str]]) -> list[list]:
        """The values of each text's chunks, in order."""
        missing = set().union(*texts).difference(self._recent)
        if self._recent and len(self._recent) + len(missing) > self._max_entries // 2:
            self._older, self._recent = self._recent, {}
            missing = set().union(*texts)
        again = missing.intersection(self._older)
        self._recent.update((chunk, self._older.pop(chunk)) for chunk in again)
        new = list(missing - again)
        if new:
            self._recent.update(zip(new, self._compute(new)))
        out = [list(map(self._recent.__getitem__, chunks)) for chunks in texts]
        for chunk in new:
            if len(chunk) > self._max_chars:
                del self._recent[chunk]
        return out


def _byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare))
            for b in range(256)]


def _word_pattern(pattern: str) -> re.Pattern | None:
    """``pattern`` for lower-cased plain words in Python's own syntax.

    Its Unicode classes for letters and numbers are spelled out.  None if it
    does not keep a run of letters whole.
    """
    chars = sorted(set("".join(map(chr, range(0x300))).lower()))
    letters = "".join(filter(str.isalpha, chars))
    numbers = "".join(filter(str.isnumeric, chars))
    words = re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers))
    return words if words.findall(letters) == [letters] else None


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file that drops white space between words.

    Plain words (characters below U+0300, where lower-casing and
    composition need no context) go straight to the tokenizer's model;
    everything else goes through the whole tokenizer.
    """

    _PLAIN = {"normalizer": ["NFC", "Replace", "Lowercase"], "pre_tokenizer": ["Split", "ByteLevel"]}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        config = json.loads(tokenizer_json)
        steps = {k: [s["type"] for s in (config.get(k) or {}).get(f"{k}s", [])] for k in ("normalizer",)}
        steps["pre_tokenizer"] = [s["type"] for s in
                                  (config.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        self._words = None
        if steps == self._PLAIN:
            self._words = _word_pattern(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = re.compile("|".join(
            [re.escape(t["content"]) for t in config["added_tokens"]] + ["[^\x21-\x7e\x80-˿]"]))
        self._alphabet = {b: c for b, c in enumerate(_byte_alphabet())}
        self._word_ids: dict[str, bytes] = {}
        self._chunks = ChunkCache(self._encode_chunks, max_entries=MAX_CHUNKS)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _new_word(self, word: str) -> bytes:
        mapped = word if word.isascii() else word.encode().decode("latin-1").translate(self._alphabet)
        return self._pack([t.id for t in self._model.tokenize(mapped)])

    def _word(self, word: str) -> bytes:
        known = self._word_ids.get(word)
        if known is None:
            known = self._new_word(word)
            if len(self._word_ids) >= MAX_WORDS:
                self._word_ids.clear()
            if len(word) <= 48:
                self._word_ids[word] = known
        return known

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if self._words is None:
            return self._encode_whole(chunks)
        if self._special.search("!".join(chunks)):
            special = [c for c in chunks if self._special.search(c)]
            encoded = dict(zip(special, self._encode_whole(special)))
            return [encoded[c] if c in encoded else self._plain(c.lower()) for c in chunks]
        return list(map(self._plain, map(str.lower, chunks)))

    def _encode_whole(self, chunks: list[str]) -> list[bytes]:
        return [self._pack(e.ids)
                for e in self._tokenizer.encode_batch(chunks, add_special_tokens=False)]

    def _plain(self, chunk: str) -> bytes:
        if chunk.isalpha():  # the chunks' cache keeps it already
            return self._word_ids.get(chunk) or self._new_word(chunk)
        return b"".join(map(self._word, self._words.findall(chunk)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned integers of ``dtype``."""
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        return [b"".join(v) for v in self._chunks.values(chunks)]
