"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash of a text's word shingles below a threshold, so its
size follows the text's length and two sketches compare like the whole shingle
sets, however unequal the documents: hashes of a small text below the threshold are
found again in the sketch of a large one that contains it. The sketch of a collection
is the union of its documents' sketches. The least hash is always kept, so that short
texts have a sketch too; if it lies above the threshold, it only tells equal texts
apart from others. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from deskmetrics.llm.words import word_list

LOWEST = -(1 << 63)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _below(hashes: Column, fraction: float) -> Column:
    """The hashes in the lowest ``fraction`` of all values."""
    limit = LOWEST + int(fraction * (1 << 64)) - 1
    return F.filter(hashes, lambda h: h <= F.lit(limit))


def sketch(text: Column, words: int = 5, fraction: float = 0.25) -> Column:
    """The sorted shingle hashes in the lowest ``fraction`` of all values, and the least one.

    Repeated shingles count once. A text shorter than a shingle has one shingle,
    all its words; null texts and texts without words have an empty sketch.
    """
    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, words)))

    def kept(hashes: Column) -> Column:
        low = _below(hashes, fraction)
        return F.array_sort(F.array_union(F.array(F.array_min(hashes)), low))

    def built(hashes: Column) -> Column:
        return F.when(F.size(hashes) > 0, _with(shingles(hashes), kept)).otherwise(F.array().cast("array<bigint>"))

    return _with(F.transform(word_list(text), lambda w: F.xxhash64(w)), built)


def written(hashes: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if both have none."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every > 0, common / every).otherwise(F.lit(1.0))


def containment(part: Column, whole: Column, fraction: float = 0.25) -> Column:
    """Estimated share of the first text's shingles that the second one has; 1 if it has none.

    ``fraction`` is that of both sketches. NULL if the first text is too short to have a
    hash below the threshold and the sketches have nothing in common: then they can't tell.
    """
    low = _below(part, fraction)
    return (F.when(F.size(part) == 0, 1.0).when(F.size(low) > 0, F.size(F.array_intersect(low, whole)) / F.size(low))
            .when(F.arrays_overlap(part, whole), 1.0))


def in_order_ranges(docs: DataFrame, ranges: int, coarse: int = 256) -> DataFrame:
    """``docs`` with ``_range``: consecutive ranges of descending ``doc_id``, each with the next one's first row.

    The coarse borders are percentiles, so their number is fixed; between them the
    ids are divided evenly. Rows that close a range as the successor's first have
    ``_guest`` true; the last range gets the first row of all. Null ids come last.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST))
    shares = [i / coarse for i in range(coarse + 1)]
    borders = sorted(set(docs.select(F.percentile_approx("doc_id", shares, 100 * coarse)).first()[0] or []))
    fine = max(1, ranges // coarse)
    if len(borders) > 1:
        cell = F.size(F.filter(F.lit(borders), lambda b: b <= F.col("_key")))
        low = F.get(F.lit(borders), F.col("_cell") - 1).cast("double")
        high = F.get(F.lit(borders), F.col("_cell")).cast("double")
        part = F.coalesce(F.floor((F.col("_key") - low) / (high - low) * fine), F.lit(0))
        placed = docs.withColumn("_key", key).withColumn("_cell", cell).withColumn("_range", -(F.col("_cell") * fine + part))
    else:
        placed = docs.withColumn("_key", key).withColumn("_cell", F.lit(0)).withColumn("_range", F.lit(0).cast("bigint"))
    firsts = placed.groupBy("_range").agg(F.max("_key").alias("_first"))
    order = Window.orderBy("_range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = firsts.select("_first", F.coalesce(F.lag("_range").over(order), F.last("_range").over(everything)).alias("_host"))
    met = placed.join(F.broadcast(hosts), F.col("_key") == F.col("_first"), "left")
    seats = F.when(F.col("_host").isNull(), F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("g")))).otherwise(
        F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("g")),
                F.struct(F.col("_host").alias("r"), F.lit(True).alias("g"))))
    return (met.withColumn("_seat", F.explode(seats))
            .withColumns({"_range": F.col("_seat.r"), "_guest": F.col("_seat.g")})
            .drop("_seat", "_host", "_first", "_cell"))


def with_next(docs: DataFrame, ranges: int) -> tuple[DataFrame, WindowSpec]:
    """``docs`` in ranges, and the window in which ``lead`` gives the next document by descending id.

    Filter on ``not _guest`` after the last use of the window. Texts are shuffled
    once. Documents with the same id follow each other by text.
    """
    placed = in_order_ranges(docs, ranges)
    return placed, Window.partitionBy("_range").orderBy("_guest", F.col("_key").desc(), "text")
