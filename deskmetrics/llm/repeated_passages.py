"""Removing passages that an earlier document has already.

A byte goes if it is covered by ``LENGTH`` bytes that also start in a document with
a smaller id. Comparing all places of a corpus takes three steps:

1. Every run of ``LENGTH`` bytes has an anchor, the 24 bytes in it whose hash is
   least: long enough to recur by chance only rarely. Neighbouring places share anchors, so a text falls into short segments
   with one anchor each, and equal runs always lie in segments with equal anchors.
2. Segments meet by anchor. Most anchors occur in one document and are done; where
   equal segments meet, all but the earliest document's are repeats.
3. Only segments that share an anchor but differ go to a run-length index of their
   texts, which tells for each place where its bytes start first.

A passage that very many documents share meets a different text in each, so its border
segments all differ and would crowd one anchor. Segments of the most crowded anchors are
therefore taken apart into single runs, of which equal ones are combined like equal
segments. Crowded anchors are looked up in a sample, as they change the cost, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from deskmetrics.llm.buckets import broadcast_if_short, in_tiles
from deskmetrics.llm.run_length_index import RunLengthIndex
from deskmetrics.operators.materialize import computed_once

LENGTH = 50
ANCHOR = 24
# Texts are handled in pieces of at most this many bytes, and so many bytes together.
PIECE = 1 << 18
PLACE_BITS = 19
# Rows whose results Python hands back at a time.
ROWS = 256
# Segments that meet in one tile of a crowded anchor, and segments that one index holds, about.
# Small indexes stay in the processor's cache.
TILE_SEGMENTS = 5_000
INDEX_SEGMENTS = 1_500
# Crowded anchors are looked for in one of so many documents; at most so many are taken apart.
SAMPLED = 64
MOST_CROWDED = 100_000

# A segment's place packs where it starts, a mark of the document's text and how many
# runs start in it. The mark tells apart documents that were given the same id.
MARK_BITS, RUN_BITS = 25, 7
ANCHORS = "anchor bigint, digest bigint, doc bigint, place bigint"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``ANCHOR`` and of the 32 bytes from each place on."""
    found, factor = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    for by in (1, 2, 4, 8, 16):
        half, found = found, _mixed(found[:-by] * np.uint64(factor) + found[by:])
        factor = factor * 0xD6E8FEB86659FD93 % 2 ** 64 | 1
    return _mixed(half[:-(ANCHOR - 16)] * np.uint64(0x9E3779B97F4A7C15) + half[ANCHOR - 16:]), found


def segments(data: np.ndarray, ends: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of texts joined in ``data``: start, number of runs, anchor and digest.

    ``ends`` are the texts' ends. The digest covers a segment's bytes. Segments with a
    ``crowded`` anchor come as single runs, with anchors of their own.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    short, long = _hashes(data)
    places = np.arange(len(short), dtype=np.uint64)
    least = short & ~np.uint64((1 << PLACE_BITS) - 1) | places
    width, by = LENGTH - ANCHOR + 1, 1
    while 2 * by <= width:
        least, by = np.minimum(least[:-by], least[by:]), 2 * by
    least = np.minimum(least[:len(least) - (width - by)], least[width - by:])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    fits = np.ones(len(anchor), bool)
    for lag in ends[:-1]:
        fits[max(lag - LENGTH + 1, 0):lag] = False
    fresh = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~fits[:-1]]) & fits
    over = np.concatenate([fresh[1:] | ~fits[1:], [True]]) & fits
    start, last = np.flatnonzero(fresh), np.flatnonzero(over)
    anchor = short[anchor[start]]
    apart = np.isin(anchor, crowded)
    if apart.any():
        runs = np.where(apart, last - start + 1, 1)
        start = np.repeat(start, runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        last, anchor, apart = np.where(np.repeat(apart, runs), start, np.repeat(last, runs)), np.repeat(anchor, runs), np.repeat(apart, runs)
    digest = long[start]
    for at in (start + LENGTH - 32, last, last + LENGTH - 32):
        digest = _mixed(digest * np.uint64(0x9E3779B97F4A7C15) + long[at])
    return start, last - start + 1, np.where(apart, _mixed(~digest), anchor), digest + (last - start).astype(np.uint64)


def _joined(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of single runs that follow one another in a document, joined as far as a place can count them."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    runs = place & (1 << RUN_BITS) - 1
    follows = (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + (1 << MARK_BITS + RUN_BITS)) & (runs[1:] == 1)
    fresh = np.concatenate([[True], ~follows])[:len(doc)]
    since = np.arange(len(doc)) - np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), 0))
    head = np.flatnonzero(since % ((1 << RUN_BITS) - 1) == 0)
    return doc[head], place[head] - runs[head] + np.add.reduceat(runs, head) if len(head) else place


def _anchors(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The segments of documents (``doc``, ``mark``, ``text``).

    Of equal segments in one piece of work only the earliest document's are compared
    further. The others are repeats already; they get no digest and an anchor of
    their own, so that common passages don't pile up.
    """
    held: list[tuple[int, int, int, bytes]] = []

    def found() -> pa.RecordBatch:
        doc, mark, offset = (np.array(c, np.int64) for c in list(zip(*held))[:3])
        sizes = np.array([len(h[3]) for h in held])
        ends = np.cumsum(sizes)
        start, runs, anchor, digest = segments(np.frombuffer(b"".join(h[3] for h in held), np.uint8), ends, crowded)
        text = np.searchsorted(ends, start, "right")
        place = (offset[text] + start - (ends - sizes)[text]) << MARK_BITS + RUN_BITS | mark[text] << RUN_BITS | runs
        doc = doc[text]
        order = np.lexsort((doc, digest, anchor))
        doc, place, anchor, digest = doc[order], place[order], anchor[order], digest[order]
        fresh = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])])[:len(doc)]
        first = doc[np.maximum.accumulate(np.where(fresh, np.arange(len(doc)), 0))]
        repeat = doc > first
        again, covered = _joined(doc[repeat], place[repeat])
        doc, place = np.concatenate([doc[~repeat], again]), np.concatenate([place[~repeat], covered])
        alone = _mixed(covered.view(np.uint64) ^ again.view(np.uint64))
        anchor, digest = np.concatenate([anchor[~repeat], alone]), np.concatenate([digest[~repeat], alone])
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64), mask=np.arange(len(doc)) >= len(doc) - len(again)),
             pa.array(doc), pa.array(place)], names=["anchor", "digest", "doc", "place"])

    size = 0
    for batch in batches:
        for doc, mark, text in zip(batch["doc"].to_pylist(), batch["mark"].to_pylist(), batch["text"]):
            text = text.as_py()
            for offset in range(0, max(len(text) - LENGTH + 1, 0), PIECE):
                piece = text[offset:offset + PIECE + LENGTH - 1]
                if size + len(piece) >= 1 << PLACE_BITS:
                    yield found()
                    held, size = [], 0
                held.append((doc, mark, offset, piece))
                size += len(piece)
    if held:
        yield found()


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that start in an earlier document, for segments sorted by bucket and document."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        # Documents in ascending order, so that the first place is the earliest document's.
        rows = rows.sort_by("doc")
        texts, doc, place = rows["segment"].to_pylist(), rows["doc"].to_numpy(), rows["place"].to_numpy()
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes + 1) - 1
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16)
        data[ends] = 256
        first = RunLengthIndex(data, LENGTH).first_places(data, ends - sizes, ends)
        at = np.flatnonzero(first >= 0)
        own, earlier = np.searchsorted(ends, at), np.searchsorted(ends, first[at])
        at, own = at[doc[earlier] < doc[own]], own[doc[earlier] < doc[own]]
        joined = np.concatenate([[False], (at[1:] == at[:-1] + 1) & (own[1:] == own[:-1])])[:len(at)]
        begin = np.flatnonzero(~joined)
        runs = np.diff(np.append(begin, len(at)))
        moved = at[begin] - (ends - sizes)[own[begin]]
        packed = place[own[begin]]
        packed = (packed >> RUN_BITS) + (moved << MARK_BITS) << RUN_BITS | runs
        return pa.RecordBatch.from_arrays([pa.array(doc[own[begin]]), pa.array(packed)], names=["doc", "place"])

    kept: list[pa.RecordBatch] = []
    last, rows = 0, 0
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        borders = np.flatnonzero(np.concatenate([[last], buckets[:-1]]) != buckets) if len(buckets) else []
        done = 0
        for border in borders:
            if rows + border - done >= INDEX_SEGMENTS:
                yield found(pa.Table.from_batches([*kept, batch.slice(done, border - done)]))
                kept, rows, done = [], 0, border
        kept.append(batch.slice(done))
        rows += batch.num_rows - done
        last = buckets[-1] if len(buckets) else last
    if rows:
        yield found(pa.Table.from_batches(kept))


def _few(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple[pa.Array, ...]]:
    """Batches in slices of ``ROWS`` rows."""
    for columns in batches:
        for i in range(0, len(columns[0]), ROWS):
            yield tuple(column.slice(i, ROWS) for column in columns)


def _cut(text: bytes, places: list[int]) -> list[bytes]:
    """Segment texts at packed places."""
    found = []
    for place in places:
        start = place >> MARK_BITS + RUN_BITS
        found.append(text[start:start + (place & (1 << RUN_BITS) - 1) + LENGTH - 1])
    return found


@F.arrow_udf(ArrayType(BinaryType()))
def _segment_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, places in _few(batches):
        yield pa.array([_cut(t.as_py(), p.as_py()) for t, p in zip(texts, places)], pa.list_(pa.binary()))


@F.arrow_udf(ArrayType(LongType()))
def _spans(places: pa.Array) -> pa.Array:
    """Packed places as starts and ends of the bytes that they cover, in turn, without overlaps."""
    found = []
    for row in places:
        row = np.sort(row.values.to_numpy())
        start = row >> MARK_BITS + RUN_BITS
        end = np.maximum.accumulate(start + (row & (1 << RUN_BITS) - 1) + LENGTH - 1)
        apart = start[1:] > end[:-1]
        found.append(np.stack([start[np.concatenate([[True], apart])], end[np.concatenate([apart, [True]])]], 1).ravel())
    return pa.array(found, pa.list_(pa.int64()))


def _mark(place: Column) -> Column:
    return F.shiftright(place, RUN_BITS).bitwiseAND((1 << MARK_BITS) - 1)


def _crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors of more differing segments than one tile should hold, the most crowded ones first."""
    part = docs.where(F.pmod(F.xxhash64("doc", "mark"), F.lit(SAMPLED)) == 0)
    counts = part.mapInArrow(partial(_anchors, crowded=np.zeros(0, np.uint64)), ANCHORS).groupBy("anchor").count()
    crowded = counts.where(F.col("count") >= max(TILE_SEGMENTS // SAMPLED, 2)).orderBy(F.desc("count"), "anchor")
    return np.array([r.anchor for r in crowded.limit(MOST_CROWDED).collect()], np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The bytes to remove: ``doc``, ``mark`` and ``spans``, starts and ends in turn.

    ``docs`` has ``doc``, ``mark`` and the binary ``text``, all not null.
    """
    by_anchor, by_digest = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    met = (docs.mapInArrow(partial(_anchors, crowded=_crowded_anchors(docs)), ANCHORS)
           .withColumns({"_low": F.min("doc").over(by_anchor), "_high": F.max("doc").over(by_anchor),
                         "_one": F.min("digest").over(by_anchor) == F.max("digest").over(by_anchor)})
           .withColumn("_first", F.min("doc").over(by_digest)))
    repeat = F.col("digest").isNull() | (F.col("doc") > F.col("_first"))
    open_ = ~repeat & (F.col("_low") < F.col("_high")) & ~F.col("_one")
    shared = computed_once(met.where(repeat | open_)
                           .select("doc", "place", F.when(~repeat, F.col("anchor")).alias("anchor")))

    unclear = (shared.where("anchor is not null").groupBy("doc", _mark(F.col("place")).alias("mark"))
               .agg(F.collect_list(F.struct("place", "anchor")).alias("open"))
               .select("doc", "mark", F.col("open.place").alias("place"), F.col("open.anchor").alias("bucket")))
    texts = (docs.join(broadcast_if_short(computed_once(unclear), "place"), ["doc", "mark"])
             .select("doc", "place", "bucket", _segment_texts("text", "place").alias("segment"))
             .select("doc", F.explode(F.arrays_zip("place", "bucket", "segment")).alias("s")).select("doc", "s.*"))
    tiled = in_tiles(computed_once(texts), "bucket", F.xxhash64("doc", "place"), TILE_SEGMENTS)
    judged = (tiled.repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_judged, "doc bigint, place bigint"))
    return (shared.where("anchor is null").select("doc", "place").unionByName(judged)
            .groupBy("doc", _mark(F.col("place")).alias("mark"))
            .agg(F.collect_list("place").alias("places")).select("doc", "mark", _spans("places").alias("spans")))


def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[list[bytes]]:
    """What remains of texts without their spans."""
    for texts, spans in _few(batches):
        found = []
        for text, span in zip(texts, spans):
            text, borders = text.as_py(), [0, *(span.as_py() or []), None]
            found.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
        yield found


@F.arrow_udf(BinaryType())
def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for found in _kept(batches):
        yield pa.array(found, pa.binary())


@F.arrow_udf(StringType())
def _readable_without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for found in _kept(batches):
        yield pa.array([k.decode("utf-8", "ignore") for k in found], pa.string())


def without_repeats(docs: DataFrame, readable: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the text's bytes that no earlier document has, and ``spans``, the removed ones.

    ``docs`` has a bigint ``doc_id`` and a string ``text``. All decisions refer to the
    texts as given. A null id comes before all others; rows with equal ids don't
    count as earlier than each other, so exact repeats of a row are treated alike. A
    null text is empty. ``spans`` holds starts and ends in turn, null if nothing is
    removed. Columns named ``kept`` or ``spans`` are replaced. With ``readable``, ``kept``
    is a string, without the characters that a removed passage has cut in two.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc = F.coalesce("doc_id", F.lit(-(1 << 63)))
    mark = F.xxhash64(content).bitwiseAND((1 << MARK_BITS) - 1)
    found = computed_once(repeated_spans(docs.select(doc.alias("doc"), mark.alias("mark"), content.alias("text"))))
    named = found.select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"), "spans")
    return (docs.drop("kept", "spans").join(broadcast_if_short(named, "spans"), (doc == F.col("_doc")) & (mark == F.col("_mark")), "left")
            .withColumn("kept", (_readable_without if readable else _without)(content, "spans")).drop("_doc", "_mark"))
