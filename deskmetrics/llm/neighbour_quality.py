"""Quality scores by the vote of the most similar labelled documents.

A text is seen as counts of short runs of character classes (letters, capitals,
digits, kinds of punctuation, white space), of immediately repeated words and of
its words, whatever their case, by hash.
Latent-semantic analysis of a bounded labelled sample turns such counts into
short vectors. The sample's vectors are broadcast; every document is compared
with all of them in blocks, exactly, and its nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes; a byte that is in none of them counts as the last class.
CLASSES = (b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           b"0123456789", b".", b",", b"!", b"?", b"#*$%&", b"|", b"<>[]{}()", b"'\"", b"-_/", b"@:;=+")
BITS = 4
RUN = 3
REPEATED, FRESH = 1 << BITS * RUN, (1 << BITS * RUN) + 1
WORDS = FRESH + 1
WORD_BITS = 11
TERMS = WORDS + (1 << WORD_BITS)
BLOCK = 256


def _class_table() -> bytes:
    table = bytearray([len(CLASSES)] * 256)
    for number, members in enumerate(CLASSES):
        for byte in members:
            table[byte] = number
    return bytes(table)


_TABLE = _class_table()
# Lower case for letters, a space for all that separates words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def term_counts(text: bytes | None) -> np.ndarray:
    """How often each of the ``TERMS`` terms occurs; all zero for null and empty texts."""
    if not text:
        return np.zeros(TERMS, np.int64)
    kinds = np.frombuffer(text.translate(_TABLE), np.uint8)
    runs = kinds[2:].astype(np.uint16) | kinds[1:-1].astype(np.uint16) << BITS | kinds[:-2].astype(np.uint16) << 2 * BITS
    counts = np.bincount(runs, minlength=TERMS)
    words = text.split()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    counts[REPEATED], counts[FRESH] = repeats, len(words) - repeats
    words = text.translate(_LETTERS).split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words)) & ((1 << WORD_BITS) - 1)
    counts[WORDS:] = np.bincount(hashes, minlength=1 << WORD_BITS)
    return counts


def _relative(counts: np.ndarray) -> np.ndarray:
    """Square roots of shares, runs, repeats and words each on their own, so that length doesn't matter."""
    counts = counts.astype(np.float32)
    for part in (counts[:, :REPEATED], counts[:, REPEATED:WORDS], counts[:, WORDS:]):
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class NeighbourModel:
    """Term weights and latent axes, and the labelled sample's unit vectors with their votes."""
    axes: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    neighbours: int
    prior: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        found = _relative(counts) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the similarity-weighted votes for good quality; ``prior`` for texts without terms."""
        if not len(self.votes):
            return np.full(len(counts), self.prior)
        likeness = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, nearest, axis=1).astype(float), 1e-6) ** 8
        score = (weight * self.votes[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), score, self.prior).clip(0, 1).astype(float)


def learn(counts: np.ndarray, quality: np.ndarray, dimensions: int = 32, neighbours: int = 15) -> NeighbourModel:
    """Fit the latent axes by subspace iteration and keep the sample's vectors.

    Without labels of both kinds every text gets the share of good labels, or 0.5.
    """
    prior = float(quality.mean()) if len(quality) else 0.5
    if len(np.unique(quality)) < 2:
        return NeighbourModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours, prior)
    weighed = _relative(counts)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighed *= rarity
    basis = np.random.default_rng(0).standard_normal((TERMS, min(dimensions + 8, len(counts)))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(weighed.T @ (weighed @ basis))[0]
    small = weighed @ basis
    rotation = np.linalg.svd(small, full_matrices=False)[2][:dimensions].T
    axes = rarity[:, None] * (basis @ rotation)
    model = NeighbourModel(axes.astype(np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours, prior)
    return NeighbourModel(model.axes, model.project(counts), quality.astype(float), neighbours, prior)


def _packed(counts: np.ndarray) -> bytes:
    """The terms that occur, then how often each does."""
    terms = np.flatnonzero(counts)
    return np.concatenate([terms, counts[terms].clip(max=2 ** 32 - 1)]).astype("<u4").tobytes()


def _unpacked(rows: Sequence[bytes]) -> np.ndarray:
    """The counts of all terms, a row for each text."""
    counts = np.zeros((len(rows), TERMS), np.float32)
    for row, packed in zip(counts, rows):
        terms, often = np.frombuffer(packed, "<u4").reshape(2, -1)
        row[terms] = often
    return counts


def _packed_counts(text: Column) -> Column:
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([_packed(term_counts(t.as_py())) for t in texts], pa.binary())

    return pack(text.cast("binary"))


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_rows_per_label: int = 2_000) -> NeighbourModel:
    """Fit on at most ``max_rows_per_label`` documents of either label, the first by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 poor; null labels and ids are ignored). Only the sample's counts
    reach the driver, 8 bytes for each different term of a document.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    known = labels.where("doc_id is not null").select("doc_id", "quality")
    chosen = [known.where(F.col("quality") == label).orderBy(*order).limit(max_rows_per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = (docs.select("doc_id", "text").join(sample, "doc_id")
            .select("doc_id", "quality", _packed_counts(F.col("text")).alias("counts"))
            .orderBy(*order).limit(2 * max_rows_per_label).toPandas())
    return learn(_unpacked(rows["counts"]), rows["quality"].to_numpy(int))


def quality_score(model: NeighbourModel, docs: DataFrame, text: str = "text") -> Column:
    """The model's score of a text column of ``docs``: 0 to 1, higher for better quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                yield pa.array(known.score(np.array([term_counts(t.as_py()) for t in batch.slice(i, BLOCK)])), pa.float64())

    return score(F.col(text).cast("binary"))
