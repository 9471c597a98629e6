"""Phrases whose words occur together more often than apart, counted by fingerprints.

Texts are split into pieces at punctuation and line breaks, and pieces into words at
blanks. Every phrase of up to ``LONGEST`` words gets a Rabin-Karp fingerprint from
prefix polynomials over bytes and then over words, so its cost does not grow with its
length. Fingerprints are counted in blocks of neighbouring ones, which travel sorted, as
differences of two or three bytes each. A longer phrase is counted
only if its first and its last words are frequent phrases themselves, which a bitmap
of fixed size tells; a wrong bit costs time, not correctness.

The last pass goes back to the text: words with like fingerprints are compared byte by
byte, phrases are told apart by their words, and only frequent ones are written out and
counted as text. No count rests on fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.materialize import computed_once

LONGEST = 4
FILTER_BITS = 2**27
CHUNK_BYTES = 2**21
# Fingerprints are shuffled with their upper 40 bits: they only choose phrases for the last pass.
_DROPPED_BITS = np.uint64(24)
# A block holds the fingerprints with the same upper 12 of these 40 bits.
_BLOCK_BITS = 28

_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)[_LOWER]
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Polynomial:
    """Fingerprints of any slice of a sequence, from one running sum."""

    def __init__(self, base: int):
        self.base, self.size = base, -1

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) > self.size:
            self.size = len(values)
            # The base is odd, so it has an inverse, which moves every slice to the start.
            self.up, self.down = _powers(self.base, self.size), _powers(pow(self.base, -1, 2**64), self.size)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.down[starts]


def _mixed(marks: np.ndarray) -> np.ndarray:
    """Spreads differences to all bits, as the polynomials' low bits depend on few inputs."""
    marks = (marks ^ (marks >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    marks = (marks ^ (marks >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return marks ^ (marks >> np.uint64(32))


@dataclass
class _Words:
    """The words of a stretch of text: their bytes, language, fingerprint, and words left in the piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    lang: np.ndarray
    mark: np.ndarray
    left: np.ndarray
    sums: _Polynomial

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words, and the phrases' fingerprints."""
        first = np.flatnonzero(self.left >= size)
        marks = self.sums.slices(self.mark, first, first + size)
        return first, _mixed(marks + self.lang[first]) >> _DROPPED_BITS


def _stretches(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of a batch's texts, in stretches of about ``CHUNK_BYTES`` cut between pieces."""
    texts, langs = batch.column("text").cast(pa.large_binary()), batch.column("lang_mark").to_numpy()
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[-1] == edges[0]:
        return
    whole = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    breaks = np.union1d(edges, np.flatnonzero(_KINDS[whole] == _END) + 1)
    cuts = breaks[np.searchsorted(breaks, np.arange(CHUNK_BYTES, len(whole), CHUNK_BYTES))]
    cuts = np.unique(np.concatenate([[0], cuts, [len(whole)]]))
    by_bytes, by_words = _Polynomial(_BASES[0]), _Polynomial(_BASES[1])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        data = whole[begin:end]
        kinds = _KINDS[data]
        # Words end at other characters and where the next text starts.
        apart = np.zeros(len(data) + 1, bool)
        inside = edges[(edges >= begin) & (edges <= end)] - begin
        apart[inside] = apart[0] = apart[-1] = True
        word = np.concatenate([[False], kinds == _WORD, [False]])
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | apart[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | apart[1:])) + 1
        if not len(starts):
            continue
        row = np.searchsorted(edges, starts + begin, "right") - 1
        piece = np.cumsum(kinds == _END)[starts]
        new = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (row[1:] != row[:-1]), [True]]))
        left = np.repeat(new[1:], np.diff(new)) - np.arange(len(starts))
        mark = _mixed(by_bytes.slices(_BYTE_VALUES[data], starts, ends))
        yield _Words(data, starts, ends, row, langs[row].view(np.uint64), mark, left, by_words)


def _likely(bitmap: np.ndarray | None, marks: np.ndarray) -> np.ndarray:
    """Which fingerprints the bitmap of frequent ones holds; all without a bitmap."""
    if bitmap is None:
        return np.ones(len(marks), bool)
    bits = marks & np.uint64(FILTER_BITS - 1)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(words: _Words, size: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words whose first and last ``size - 1`` words may be frequent."""
    first, marks = words.phrases(size)
    if size == 1:
        return first, marks
    places, parts = words.phrases(size - 1)
    frequent = np.zeros(len(words.starts) + 1, bool)
    frequent[places] = _likely(shorter, parts)
    kept = frequent[first] & frequent[first + 1]
    return first[kept], marks[kept]


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers as bytes: first the lowest byte of each, then the next; zeros take no room once compressed."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _counter(size: int, shorter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if shorter is None else np.frombuffer(shorter.value, np.uint8)
        for batch in batches:
            found = [_candidates(words, size, bitmap)[1] for words in _stretches(batch)]
            marks, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            marks = marks.view(np.int64)
            blocks, starts = np.unique(marks >> _BLOCK_BITS, return_index=True)
            steps = np.diff(marks, prepend=0)
            steps[starts] = marks[starts] & (2**_BLOCK_BITS - 1)
            ends = [*starts[1:], len(marks)]
            yield pa.RecordBatch.from_pydict({
                "block": blocks.astype(np.int32),
                "steps": pa.array([_packed(steps[s:e]) for s, e in zip(starts, ends)], pa.binary()),
                "counts": pa.array([_packed(counts[s:e]) for s, e in zip(starts, ends)], pa.binary())})

    return count


def _adder(least: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up one block's counts; returns the fingerprints that occur ``least`` times."""
    def add(table: pa.Table) -> pa.Table:
        marks = np.concatenate([np.cumsum(_unpacked(steps)) for steps in table.column("steps").to_pylist()])
        counts = np.concatenate([_unpacked(counts) for counts in table.column("counts").to_pylist()])
        order = np.argsort(marks, kind="stable")
        marks, counts = marks[order], counts[order]
        starts = np.flatnonzero(np.diff(marks, prepend=-1))
        frequent = marks[starts][np.add.reduceat(counts, starts) >= least]
        return pa.table({"mark": frequent + (table.column("block")[0].as_py() << _BLOCK_BITS)})

    return add


def _frequent(texts: DataFrame, size: int, shorter, least: int):
    """A broadcast bitmap of the fingerprints of phrases of ``size`` words that occur ``least`` times.

    The bitmap has ``FILTER_BITS`` bits however many phrases there are.
    """
    blocks = texts.mapInArrow(_counter(size, shorter), "block int, steps binary, counts binary")
    frequent = blocks.groupBy("block").applyInArrow(_adder(least), "mark bigint")
    # Spark's bitmaps count bits and buckets from 1.
    bit = F.col("mark").bitwiseAND(FILTER_BITS - 1) + 1
    rows = (frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    return texts.sparkSession.sparkContext.broadcast(_assembled(rows))


def _assembled(rows) -> bytes:
    """One bitmap from Spark's numbered buckets of bits."""
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in rows:
        begin = (bucket - 1) * len(bits)
        bitmap[begin:begin + len(bits)] |= np.frombuffer(bytes(bits), np.uint8)
    return bitmap.tobytes()


def _word_numbers(words: _Words) -> np.ndarray:
    """A number for each word, the same for words of the same bytes only."""
    _, first, number = np.unique(words.mark, return_index=True, return_inverse=True)
    model = first[number]
    sizes = words.ends - words.starts
    if np.array_equal(sizes, sizes[model]):
        data = _LOWER[words.data]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        if np.array_equal(data[np.repeat(words.starts, sizes) + within], data[np.repeat(words.starts[model], sizes) + within]):
            return number
    lowered, known = _LOWER[words.data].tobytes(), {}
    return np.array([known.setdefault(lowered[s:e], len(known)) for s, e in zip(words.starts, words.ends)])


def _writer(filters: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [np.frombuffer(f.value, np.uint8) for f in filters]
        for batch in batches:
            langs = batch.column("lang")
            for words in _stretches(batch):
                numbers = _word_numbers(words)
                lowered = _LOWER[words.data].tobytes()
                _, tongue = np.unique(words.lang, return_inverse=True)
                # Phrases of the same number have the same language and words: each adds one word to a shorter one.
                same = tongue
                for size in range(1, LONGEST + 1):
                    first, marks = _candidates(words, size, bitmaps[size - 2] if size > 1 else None)
                    if size <= len(bitmaps):
                        first = first[_likely(bitmaps[size - 1], marks)]
                    pairs = same[first] * (numbers.max() + 1) + numbers[first + size - 1]
                    _, model, number, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                    same = np.zeros(len(words.starts), np.int64)
                    same[first] = number
                    begins, ends = words.starts[first[model]], words.ends[first[model] + size - 1]
                    texts = [b" ".join(lowered[s:e].split()) for s, e in zip(begins.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "lang": langs.take(pa.array(words.row[first[model]])), "words": np.full(len(model), size, np.int32),
                        "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "n": counts.astype(np.int64)})

    return write


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times or more in its language.

    Returns ``lang``, ``words`` (how many), ``phrase`` and ``n``. ASCII letters are lower-cased;
    occurrences may overlap. Null and empty texts have no phrases; a null ``lang`` counts as ``und``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where(F.col("text") != "").select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_mark"))
    filters = []
    for size in range(1, LONGEST):
        filters.append(_frequent(texts, size, filters[-1] if filters else None, least))
    found = texts.mapInArrow(_writer(filters), "lang string, words int, phrase string, n bigint")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def word_totals(docs: DataFrame) -> DataFrame:
    """Number of words per ``lang`` as ``total``; languages without any word have no row."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+"))
    return (docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang"))
            .agg(F.sum(words).alias("total")).where("total > 0"))


def _exact(name: str) -> Column:
    """A count as a decimal, as its products may pass 64 bits."""
    return F.col(name).cast("decimal(20,0)")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def cohesion(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with the ``score`` of their weakest cut.

    A cut after some words compares the phrase's count ``a`` with those of the part
    before, ``l``, and after, ``r``: ``floor(2000000 * a / (l + r))``. Of equally weak
    cuts the first one counts.
    """
    longer = phrases.where("words > 1").withColumnRenamed("n", "a")
    cuts = (longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("before", _part(F.lit(1), F.col("cut")))
            .withColumn("after", _part(F.col("cut") + 1, F.col("words") - F.col("cut"))))
    heads = phrases.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "before"]).join(tails, ["lang", "after"]).withColumns(
        {"a_": _exact("a"), "both": _exact("l") + _exact("r")})
    scored = scored.withColumn("score", F.expr("a_ * 2000000 div both"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return scored.groupBy("lang", "words", "phrase", "a").agg(weakest).select(
        "lang", "words", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def without_fragments(scored: DataFrame, share: int = 80) -> DataFrame:
    """Phrases that don't mostly occur within one longer phrase.

    A phrase goes if some longer one that holds its words in a row has at least
    ``share`` percent of its count, whether or not the longer one goes as well.
    """
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    parts = (scored.where("words > 2").withColumn("size", sizes)
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), F.col("a").alias("within")))
    held = parts.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    fragment = _exact("within") * 100 >= _exact("a") * share
    return scored.join(held, ["lang", "phrase"], "left").where(~F.coalesce(fragment, F.lit(False))).drop("within")


def strongest(scored: DataFrame, per_lang: int = 2000) -> DataFrame:
    """The first ``per_lang`` phrases of each language by score, count and text, with their ``rank``.

    Phrases are dealt to shares first and only each share's first ones meet, so a
    language with most of the phrases isn't sorted by one task.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = scored.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = (shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order)))
             .where(F.col("rank") <= per_lang))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .where(F.col("rank") <= per_lang).drop("_share"))


def collocations(docs: DataFrame, least: int = 30, per_lang: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together most, per language."""
    scored = computed_once(cohesion(computed_once(frequent_phrases(docs, least))))
    return strongest(without_fragments(scored), per_lang).join(word_totals(docs), "lang")
