import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import source_mix as mix
from deskmetrics.llm.words import word_count


def plain_targets(sizes, share, most, weights):
    """Sharing the budget by weight, again and again until no source has more than it may."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    left = share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


SIZES = {"b": 100, "a": 5_000, "é": 40, "z": 900, None: 700, "c": 0, "B": 2_500}


def test_targets_match_repeated_sharing(spark):
    totals = spark.createDataFrame(list(SIZES.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mix.target_sizes(totals, 1.5, 2.0, (5, 2, 1)).collect()}
    assert found == pytest.approx(plain_targets(SIZES, 1.5, 2.0, (5, 2, 1)))


def test_every_source_comes_near_its_target(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None)
        .otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") % 50 + 1).alias("size"))
    sized = rows.withColumn("draw", mix.draw(F.col("doc_id")))
    mixed = mix.mixed(sized, mix.mix_thresholds(sized), F.col("draw"))
    found = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                        F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= 50 and r.copies <= 2 for r in found) and len(found) == 7
    again = mix.mixed(sized, mix.mix_thresholds(sized.repartition(13)), F.col("draw"))
    assert mixed.exceptAll(again).isEmpty()


def test_odd_rows(odd_documents, no_documents):
    mixture = mix.mixture(odd_documents, word_count(F.col("text")))
    assert mixture.columns == odd_documents.columns
    assert mixture.groupBy("doc_id", "kept").count().agg(F.max("count")).first()[0] <= 2
    assert mix.mixture(no_documents, word_count(F.col("text"))).count() == 0
