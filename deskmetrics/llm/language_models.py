"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to ``ORDER`` bytes deep, holds how often
each byte followed each context in a sample of labelled texts. A text is read byte by
byte: the longest context that the tree knows predicts the next byte; if that byte never
followed it, the model pays for an escape and asks the next shorter context, down to
all 256 bytes alike. The sum is the exact length, in bits, of the text in that
language's code, and the shortest code wins. The statistics stay frozen while scoring.

Fitted trees are kept as sorted tables with a column of bits per language, so numpy
looks up many bytes for all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
SAMPLE_CHARS = 8_000_000
STRETCH = 2**22
UNDETERMINED = "und"


def _last(strings: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of strings that are packed into one number each."""
    return strings & np.uint64(256**size - 1)


def _rows_of(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which wanted numbers the sorted ``known`` ones hold, and where."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = known[at] == wanted
    return found, at[found]


@dataclass
class _Depth:
    """Strings of one length with the bits of their last byte; the contexts before it with the bits of an escape."""

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModels:
    """The trees of all ``langs``; ``depths[k - 1]`` is about strings of ``k`` bytes."""

    langs: list[str]
    depths: list[_Depth] = field(default_factory=list)

    def bits(self, strings: np.ndarray, size: int = ORDER + 1) -> np.ndarray:
        """Bits of each string's last byte after the bytes before it, one column per language."""
        if size == 0:
            return np.full((len(strings), len(self.langs)), 8, np.float32)
        depth = self.depths[size - 1]
        known, rows = _rows_of(depth.strings, strings)
        if len(rows) == len(strings):
            return depth.bits[rows]
        rest = strings[~known]
        shorter = self.bits(_last(rest, size - 1), size - 1)
        seen, contexts = _rows_of(depth.contexts, rest >> np.uint64(8))
        shorter[seen] += depth.escapes[contexts]
        found = np.empty((len(strings), len(self.langs)), np.float32)
        found[known], found[~known] = depth.bits[rows], shorter
        return found

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each whole text in each language's code."""
        total = np.zeros((len(texts), len(self.langs)))
        for strings, rows in _strings(texts, STRETCH // len(self.langs)):
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            total[rows[first]] += np.add.reduceat(self.bits(strings), first, axis=0, dtype=np.float64)
        return total


def _strings(texts: pa.Array, stretch: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte packed with the ``ORDER`` bytes before it, and its text's row, in stretches of the texts.

    Texts are read as if blanks stood before them.
    """
    blank, nothing = pa.scalar(" " * ORDER, pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(blank, texts.cast(pa.large_string()), nothing).cast(pa.large_binary())
    edges = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    blanks = (edges[:-1, None] + np.arange(ORDER)).ravel()
    for begin in range(edges[0] + ORDER, edges[-1], stretch):
        end = min(begin + stretch, edges[-1])
        strings = np.zeros(end - begin, np.uint64)
        for back in range(ORDER, -1, -1):
            strings = (strings << np.uint64(8)) | data[begin - back:end - back]
        own = np.ones(end - begin, bool)
        own[blanks[(blanks >= begin) & (blanks < end)] - begin] = False
        rows = np.repeat(np.arange(len(padded)), np.diff(edges.clip(begin, end)))
        if own.any():
            yield strings[own], rows[own]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        numbers = langs.indices.to_numpy()
        for strings, rows in _strings(batch.column("text"), STRETCH):
            for number in np.unique(numbers[rows]):
                found, counts = np.unique(strings[numbers[rows] == number], return_counts=True)
                lang = pa.repeat(langs.dictionary[int(number)], len(found))
                yield pa.RecordBatch.from_pydict({"lang": lang, "string": found.view(np.int64), "n": counts})


def fit_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels:
    """Learn one tree per value of ``lang`` from ``text``; rows with a null in either are ignored.

    The trees learn from a sample of whole texts, chosen by a hash of the text, with
    about ``sample_chars`` characters in all and equal shares for all languages. Spark
    counts the sample's strings; the driver receives each different string once.
    """
    usable = labelled.where("lang is not null and text != ''").select("lang", F.lower("text").alias("text"))
    sizes = usable.groupBy("lang").agg(F.sum(F.char_length("text")).alias("size")).collect()
    if not sizes:
        return LanguageModels([])
    shares = F.create_map(*[F.lit(v) for lang, size in sizes for v in (lang, sample_chars / len(sizes) / size)])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(2**31)) / 2**31
    counted = (usable.where(draw < shares[F.col("lang")]).mapInArrow(_count, "lang string, string bigint, n bigint")
               .groupBy("lang", "string").agg(F.sum("n").alias("n")))
    return learn(counted.toArrow().to_pandas())


def learn(counted: pd.DataFrame) -> LanguageModels:
    """Trees from the counts ``n`` of strings of ``ORDER + 1`` bytes per ``lang``.

    After a context seen ``t`` times with ``d`` different bytes, a byte seen ``c`` times
    costs ``-log2(c / (t + d))`` and an escape ``-log2(d / (t + d))``.
    """
    langs, lang = np.unique(counted["lang"].to_numpy(str), return_inverse=True)
    strings = counted["string"].to_numpy(np.int64).view(np.uint64)
    models = LanguageModels(langs.tolist())
    for size in range(1, ORDER + 2) if len(langs) else ():
        known, row = np.unique(_last(strings, size), return_inverse=True)
        seen = np.zeros((len(known), len(langs)))
        np.add.at(seen, (row, lang), counted["n"])
        contexts, first, context = np.unique(known >> np.uint64(8), return_index=True, return_inverse=True)
        kinds = np.add.reduceat((seen > 0).astype(float), first)
        total = np.add.reduceat(seen, first) + kinds
        # A context that a language never saw passes the byte on without an escape.
        escapes = np.log2(np.where(kinds > 0, total, 1) / np.maximum(kinds, 1))
        predicted = np.log2(np.maximum(total[context], 1) / np.where(seen > 0, seen, 1))
        bits = np.where(seen > 0, predicted, escapes[context] + models.bits(_last(known, size - 1), size - 1))
        models.depths.append(_Depth(known, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return models


def language(models: LanguageModels, docs: DataFrame, text: str = "text") -> Column:
    """The language of a text column of ``docs``, as a struct of ``lang`` and ``score``.

    ``score`` is the language's probability if all learned ones were equally likely
    before the text was read. Texts that are null or have no letter are ``und`` with a
    score of 0, and so is every text if nothing was learned. Of equally likely
    languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            lengths = known.code_lengths(texts.fill_null(""))
            best = lengths.argmin(axis=1)
            score = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(known.langs).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not models.langs:
        return nothing
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, identify(F.when(letters, F.lower(text)))).otherwise(nothing)
