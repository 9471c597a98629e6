"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Fingerprints within ``max_distance`` bits agree on some of their pieces, so only
those that share such pieces meet. Each bucket then keeps a table of Hamming
distances to fixed reference fingerprints, the pivots: by the triangle
inequality a pair whose distances to any pivot differ by more than
``max_distance`` can't be linked and is discarded, and the few that survive are
verified bit by bit. Buckets return one link per member to the smallest member
it is connected with, never all pairs; crowded buckets are divided into tiles
that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.buckets import in_tiles
from deskmetrics.llm.components import connected_components
from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once

BITS = 64
SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2 ** 64, 24, dtype=np.uint64)
# Rows of a bucket that one tile holds at most, about; two tiles meet in a task.
TILE_ROWS = 1024


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    ASCII letters are lower-cased. A text with fewer words than a shingle has one
    shingle, all of them. A bit is set if more than half of the hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(words_per_shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def simhash(text: Column, words_per_shingle: int = 4) -> Column:
    """The 64-bit fingerprint of a string column as a bigint with the same bits."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text.cast("binary"))


def _bucket_keys(mark: Column, max_distance: int, pieces: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share one at least.

    The bits form ``pieces`` pieces. Differing bits spoil ``max_distance`` of them at
    most, so the others are equal; there is one key for each choice of those.
    """
    borders = [BITS * i // pieces for i in range(pieces + 1)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(borders, borders[1:])]
    chosen = [sum(some) for some in combinations(masks, pieces - max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(i), mark.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)])


def bucket_links(buckets: np.ndarray, marks: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by bucket: the first row of its bucket that each row is connected with."""
    n = len(marks)
    root = np.arange(n)
    table = np.bitwise_count(marks[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    left = np.arange(n - 1)
    step = 1
    while len(left := left[left + step < n]) and len(left := left[buckets[left] == buckets[left + step]]):
        one = left
        for distances in table:
            one = one[np.abs(distances[one] - distances[one + step]) <= max_distance]
        one = one[np.bitwise_count(marks[one] ^ marks[one + step]) <= max_distance]
        first, second = root[one], root[one + step]
        while (apart := first != second).any():
            np.minimum.at(root, np.maximum(first, second)[apart], np.minimum(first, second)[apart])
            while (root != root[root]).any():
                root = root[root]
            first, second = root[one], root[one + step]
        step += 1
    return root


def _links(rows: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of sorted rows; a bucket may span batches."""
    kept: list[pa.RecordBatch] = []

    def found(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        bucket, mark, node = (table[c].to_numpy() for c in ("bucket", "mark", "node"))
        root = bucket_links(bucket, mark.view(np.uint64), max_distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    for batch in rows:
        if not batch.num_rows:
            continue
        buckets = batch["bucket"].to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1]))
        if last or (kept and kept[-1]["bucket"][-1].as_py() != buckets[0]):
            yield found([*kept, batch.slice(0, last)])
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield found(kept)


def near_links(marked: DataFrame, max_distance: int = 4, pieces: int | None = None) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits.

    ``marked`` has distinct fingerprints ``mark`` with a ``node`` each. Returns
    columns ``a`` and ``b``. ``pieces`` changes the work, never the links' components:
    more pieces make smaller buckets and more copies of each row. Without it,
    there are enough for buckets of a few rows.
    """
    if pieces is None:
        rows, pieces = marked.count(), max_distance + 2
        while pieces < max_distance + 4 and rows > 8 << (BITS * (pieces - max_distance) // pieces):
            pieces += 1
    spread = marked.select(F.explode(_bucket_keys(F.col("mark"), max_distance, pieces)).alias("bucket"), "mark", "node")
    tiled = in_tiles(spread, "bucket", F.xxhash64("mark"), TILE_ROWS)
    return (tiled.repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(lambda rows: _links(rows, max_distance), "a bigint, b bigint").distinct())


def near_groups(marked: DataFrame, max_distance: int = 4) -> DataFrame:
    """``marked`` with ``component_id``, the smallest ``doc_id`` that links can reach.

    ``marked`` has ``doc_id`` and ``mark``, is read more than once and should be
    stored. Documents with equal fingerprints collapse before any comparison. A
    null ``doc_id`` belongs to its fingerprint's group but never names one; the
    group is null if no member has an id.
    """
    distinct = computed_once(marked.groupBy("mark").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(distinct.where("node is not null"), max_distance))
    groups = (distinct.join(components, "node", "left")
              .select(F.col("mark").alias("_mark"), F.coalesce("component", "node").alias("component_id")))
    return (marked.drop("component_id").join(broadcast_if_small(computed_once(groups)), F.col("mark") == F.col("_mark"))
            .drop("_mark"))


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with only the first document of every near-duplicate group, all columns as they are.

    The first has the smallest ``doc_id``; documents without an id come last. Rows
    with equal ids count as one document, of which one row stays. Texts aren't
    shuffled, but for repeated rows and where the chosen ids are too many to broadcast.
    """
    content = F.xxhash64("text")
    marked = computed_once(docs.select("doc_id", content.alias("content"), simhash(F.col("text"), words_per_shingle).alias("mark")))
    groups = near_groups(marked, max_distance)
    alone = F.when(F.col("component_id").isNull(), F.col("mark"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    rows = groups.groupBy("component_id", alone.alias("alone"), "doc_id", "content").agg(F.count(F.lit(1)).alias("rows"))
    chosen = computed_once(rows.groupBy("component_id", "alone").agg(F.min_by(F.struct("doc_id", "content", "rows"), order).alias("c"))
                           .select(F.col("c.doc_id").alias("_id"), F.col("c.content").alias("_content"), "c.rows"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (content == F.col("_content"))
    once = docs.join(broadcast_if_small(chosen.where("rows = 1")), same, "left_semi")
    repeated = chosen.where("rows > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))
