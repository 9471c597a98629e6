"""Token ids in wavelet-matrix shards.

A shard holds the ids of consecutive documents as one bit-plane per id bit, from
the highest down; each plane lists the tokens as the plane before has sorted
them, zeros first. With the number of set bits before every word of 64 bits, a
shard answers without being unpacked which token stands at a place, how often a
token occurs and where. A shard set is a Parquet dataset with a row per shard,
so it lives on any storage that Spark writes to and lost tasks are redone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.token_codec import chunks, encoder
from deskmetrics.operators.joins import broadcast_if_small

ID_BITS = 16
# A shard is closed at this many tokens; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 20
# Fragments whose ids a worker keeps: writing a corpus is mostly encoding, so it gets more room.
KEPT_FRAGMENTS = 500_000
# A shard's number is that of the task that wrote it, and in the lower bits its place among the task's shards.
TASK_BITS = 32
SHARD_SCHEMA = "shard bigint, first bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary"


class WaveletMatrix:
    """The bit-planes of a token sequence: ``words`` (planes x 64-bit words) and each plane's ``zeros``."""

    def __init__(self, size: int, words: np.ndarray):
        self.size, self.words = size, words
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.concatenate([np.zeros((len(words), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        size, planes = len(tokens), []
        for bit in reversed(range(ID_BITS)):
            ones = (tokens >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view("<u8"))
            # Places found first: several times faster than masks where bits alternate at random.
            tokens = np.concatenate([tokens[np.flatnonzero(~ones)], tokens[np.flatnonzero(ones)]])
        return cls(size, np.array(planes, "<u8").reshape(ID_BITS, -1))

    @classmethod
    def from_bytes(cls, size: int, data: bytes) -> WaveletMatrix:
        return cls(size, np.frombuffer(data, "<u8").reshape(ID_BITS, -1))

    def to_bytes(self) -> bytes:
        return self.words.tobytes()

    def _ones(self, plane: int, place: int) -> int:
        """Set bits of a plane before a place."""
        word, bit = divmod(place, 64)
        part = int(self.words[plane, word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane, word]) + part.bit_count()

    def token(self, place: int) -> int:
        """The token at a place."""
        found = 0
        for plane in range(ID_BITS):
            bit = int(self.words[plane, place // 64]) >> place % 64 & 1
            ones = self._ones(plane, place)
            place = int(self.zeros[plane]) + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def rank(self, token: int, place: int) -> int:
        """How often a token occurs before a place."""
        start, end = self._range(token, place)
        return end - start

    def _range(self, token: int, place: int) -> tuple[int, int]:
        """Where, below the last plane, a token's occurrences before a place lie."""
        start, end = 0, place
        for plane in range(ID_BITS):
            a, z = self._ones(plane, start), self._ones(plane, end)
            if token >> (ID_BITS - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + z
            else:
                start, end = start - a, end - z
        return start, end

    def _select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Places of a plane's set or clear bits by their numbers, from 0; only words that hold them are unpacked."""
        before = self.before[plane] if bit else 64 * np.arange(self.before.shape[1]) - self.before[plane]
        word = np.searchsorted(before, numbers, "right") - 1
        used, at = np.unique(word, return_inverse=True)
        words = self.words[plane, used] if bit else ~self.words[plane, used]
        places = np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))
        held = np.bitwise_count(words).astype(np.int64)
        found = places[(np.cumsum(held) - held)[at] + numbers - before[word]]
        return used[found // 64] * 64 + found % 64

    def places(self, token: int) -> np.ndarray:
        """All places of a token, ascending."""
        found = np.arange(*self._range(token, self.size))
        for plane in reversed(range(ID_BITS)):
            bit = token >> (ID_BITS - 1 - plane) & 1
            found = self._select(plane, bit, found - self.zeros[plane] if bit else found)
        return found

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.words[plane].view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def tokens(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up: each plane puts its tokens back in place."""
        found = np.zeros(self.size, np.uint16)
        for plane in reversed(range(ID_BITS)):
            bits, back = self._bits(plane), np.empty_like(found)
            zeros = int(self.zeros[plane])
            back[np.flatnonzero(~bits)] = found[:zeros]
            back[np.flatnonzero(bits)] = found[zeros:] | np.uint16(1 << (ID_BITS - 1 - plane))
            found = back
        return found


def packed_ids(text: Column, definition: str, end_id: int) -> Column:
    """Token ids of a text as little-endian 16-bit integers, followed by ``end_id``.

    Null and empty texts give ``end_id`` alone. Ids of 65,536 and more are refused.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(definition, KEPT_FRAGMENTS)
        if max(known.tokenizer.get_vocab_size() - 1, end_id) >> ID_BITS:
            raise ValueError(f"token ids need more than {ID_BITS} bits")
        end = np.array([end_id], "<u2").tobytes()
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.array([np.frombuffer(found, "<i4").astype("<u2").tobytes() + end for found in map(known.encode, chunk)],
                               pa.binary())

    return ids(text.cast("binary"))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted documents packed into shards; shard numbers follow the order of the documents.

    ``first`` counts the tokens in the same task's shards before.
    """
    number, first = TaskContext.get().partitionId() << TASK_BITS, 0
    doc_ids: list[int | None] = []
    held: list[bytes] = []

    def shard() -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(held), "<u2")
        values = [[number], [first], [doc_ids], [[len(h) // 2 for h in held]], [WaveletMatrix.of(tokens).to_bytes()]]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                          names=["shard", "first", "doc_ids", "lengths", "planes"])

    room = 2 * SHARD_TOKENS
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids = ids.as_py() or b""
            if held and len(ids) > room:
                yield shard()
                first += sum(map(len, held)) // 2
                number, doc_ids, held, room = number + 1, [], [], 2 * SHARD_TOKENS
            doc_ids.append(doc_id)
            held.append(ids)
            room -= len(ids)
    if held:
        yield shard()


def write_shards(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Write the token ids of documents (``doc_id``, ``text``) in ascending order of their ids, null first.

    Texts are sorted before they are encoded: finding the ranges reads its input
    twice, which must not include the encoding.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.select("doc_id", packed_ids(F.col("text"), definition, end_id).alias("ids"))
    encoded.mapInArrow(_shards, SHARD_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at a path with ``start``, the number of tokens in all shards before.

    Shards know their place among those of the task that wrote them, so the running
    sum passes over one row for each such task, whatever the number of shards.
    """
    shards = spark.read.parquet(path).withColumn("_task", F.shiftright("shard", TASK_BITS))
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    tasks = shards.groupBy("_task").agg(F.max(F.col("first") + size).alias("_size"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("_task", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (shards.join(broadcast_if_small(starts), "_task")
            .withColumn("start", F.col("_before") + F.col("first")).drop("_task", "_before", "first"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            lengths = np.array(shard["lengths"], np.int64)
            ends = np.cumsum(lengths)
            tokens = WaveletMatrix.from_bytes(int(ends[-1]), shard["planes"]).tokens().astype("<u4")
            checks = [zlib.crc32(tokens[a:z]) for a, z in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["start"] + ends - lengths),
                 pa.array(lengths), pa.array(checks, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def shard_documents(shards: DataFrame) -> DataFrame:
    """Each document's place, number of ids and the CRC-32 of its ids as 32-bit integers, from the shards."""
    return shards.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_places(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: the document and the place in it. Shards without it aren't unpacked."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ends = np.cumsum(shard["lengths"])
                matrix = WaveletMatrix.from_bytes(int(ends[-1]), shard["planes"])
                if not matrix.rank(token, matrix.size):
                    continue
                found = matrix.places(token)
                doc = np.searchsorted(ends, found, "right")
                place = found - (ends - shard["lengths"])[doc]
                yield pa.RecordBatch.from_arrays([pa.array([shard["doc_ids"][d] for d in doc], pa.int64()), pa.array(place)],
                                                 names=["doc_id", "place"])

    return shards.mapInArrow(places, "doc_id bigint, place bigint")
