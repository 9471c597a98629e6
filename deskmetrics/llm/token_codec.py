"""Encoding and decoding texts with byte-pair vocabularies.

A byte pair that occurs inside no token of the vocabulary can't be merged, so a
text may be cut there. Where such a pair also ends a word or a run of punctuation,
the tokenizer's own splitting starts afresh. The fragments between these forced
boundaries are encoded independently, each distinct one once, and their ids are
joined: the same ids as for the whole text, for a fraction of the work.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPACES = list(b" \t\n\v\f\r")
LETTERS = list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
PUNCTUATION = list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
# An encoder keeps the ids of about this many fragments, each of at most so many bytes.
# It stays with its worker, also while other operators run, so it must be small.
KEPT_FRAGMENTS = 100_000
KEPT_BYTES = 64
# Texts of about this many bytes are handled, and their results handed on, at a time.
CHUNK_BYTES = 1 << 20
DECODED_ROWS = 256


# An ASCII or Latin-1 letter in UTF-8. Words of such letters are encoded without any further splitting.
LETTER = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token by id, from a byte-level ``tokenizers`` JSON file's text."""
    described, letters = json.loads(definition), _byte_letters()
    suffix = described["model"].get("end_of_word_suffix") or ""
    written = {number: token.removesuffix(suffix) for token, number in described["model"]["vocab"].items()}
    tokens = {n: bytes(letters[c] for c in t) if set(t) <= letters.keys() else t.encode() for n, t in written.items()}
    tokens |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    return [tokens.get(n, b"") for n in range(max(tokens) + 1)]


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """A table over byte pairs, true where a word or a run of punctuation ends and no token holds the pair.

    Only ASCII can follow a cut, as other characters may combine with what stands before.
    """
    cuts = np.zeros((256, 256), bool)
    cuts[:, SPACES] = True
    cuts[SPACES, :] = False
    cuts[np.ix_(LETTERS, PUNCTUATION)] = cuts[np.ix_(PUNCTUATION, LETTERS)] = True
    for token in tokens:
        for pair in zip(token, token[1:]):
            cuts[pair] = False
    return cuts


class Encoder:
    """Encodes texts fragment by fragment; ids are held as little-endian 32-bit integers."""

    def __init__(self, definition: str, kept: int = KEPT_FRAGMENTS):
        self.kept = kept
        # A Spark task has one core; threads of the library's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = forced_boundaries(token_bytes(definition))
        self.known: dict[bytes, bytes] = {}
        # How the tokenizer writes a word of letters before it looks for merges.
        self.letters = {byte: letter for letter, byte in _byte_letters().items()}
        self.lowers = self._library(["A"]) == self._library(["a"])
        self.drops_space = self._library([" a"]) == self._library(["a"])
        self.word = re.compile((rb"[ \t-\r]*" if self.drops_space else rb" ?") + LETTER + rb"+")

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, fragment: bytes) -> list[int]:
        """The ids of a word of plain letters: the vocabulary's merges are all that is left to do."""
        text = fragment.decode()
        text = text.lower() if self.lowers else text
        text = text.lstrip() if self.drops_space else text
        if not text.isalpha() or not text.isascii():
            text = text.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.tokenizer.model.tokenize(text)]

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8).astype(np.intp)
        borders = [0, *(np.flatnonzero(self.cuts.take(codes[:-1] << 8 | codes[1:])) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(borders, borders[1:])]

    def _encoded(self, fragments: set[bytes]) -> dict[bytes, bytes]:
        words = {f for f in fragments if self.word.fullmatch(f)}
        others = list(fragments - words)
        found = {f: _packed(self._word(f)) for f in words}
        found.update(zip(others, map(_packed, self._library([f.decode("utf-8", "replace") for f in others]))))
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a text."""
        if not text:
            return b""
        fragments = self.fragments(text)
        ids = list(map(self.known.get, fragments))
        missing = [i for i, found in enumerate(ids) if found is None]
        if missing:
            new = self._encoded({fragments[i] for i in missing})
            for i in missing:
                ids[i] = new[fragments[i]]
            self.known.update((f, found) for f, found in new.items() if len(f) <= KEPT_BYTES)
            if len(self.known) > self.kept:
                # Common words come first, so the later half is given up.
                for fragment in list(self.known)[self.kept // 2:]:
                    del self.known[fragment]
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(definition: str, kept: int = KEPT_FRAGMENTS) -> Encoder:
    """The process' encoder for a tokenizer; Spark's workers go on with what earlier tasks have met."""
    return Encoder(definition, kept)


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """A binary array as lists of about ``CHUNK_BYTES``; null becomes empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow array of integer lists."""
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(text: Column, definition: str) -> Column:
    """Token ids of a string column, as the ``tokenizers`` library gives them.

    ``definition`` is the text of a tokenizer's JSON file. No special tokens are
    added; null and empty texts give an empty array.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (id_lists(list(map(encoder(definition).encode, chunk))) for chunk in chunks(batch))

    return ids(text.cast("binary"))


def decode(ids: Column, definition: str) -> Column:
    """The text of an id array column, special tokens included; null gives an empty text.

    Bytes that form no character, as after cutting an id list, become U+FFFD.
    """
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(definition)
        for batch in batches:
            for i in range(0, len(batch), DECODED_ROWS):
                rows = (row.values.to_numpy().tolist() if row.is_valid else [] for row in batch.slice(i, DECODED_ROWS))
                yield pa.array([b"".join(map(tokens.__getitem__, row)).decode("utf-8", "replace") for row in rows], pa.string())

    return texts(ids)


def encode_checked(text: Column, definition: str) -> Column:
    """Token ids of a string column, and whether they decode to it: a struct of ``ids`` and ``decodes``.

    The ids are those of :func:`encode`. Both come from one pass over the texts, so a task
    needs a single Python worker with the vocabulary.
    """
    @F.arrow_udf("ids array<int>, decodes boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(definition)
        for batch in batches:
            for chunk in chunks(batch):
                encoded = list(map(encoder(definition).encode, chunk))
                same = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<i4").tolist())) == text
                        for ids, text in zip(encoded, chunk)]
                yield pa.StructArray.from_arrays([id_lists(encoded), pa.array(same, pa.bool_())], names=["ids", "decodes"])

    return checked(text.cast("binary"))
