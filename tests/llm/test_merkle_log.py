import hashlib
import random

import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import merkle_log


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes):
    """All levels of one tree, by joining runs of 16 until one node is left."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proof(levels, number):
    steps = []
    for level in levels[:-1]:
        first = number - number % 16
        run = level[first:first + 16]
        steps.append(("".join(run[:number - first]), "".join(run[number - first + 1:])))
        number //= 16
    return steps


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 100, 255, 256])
def test_places_follow_the_order_of_completion(spark, leaves):
    order, levels = [], 0 if leaves == 1 else 1 if leaves <= 16 else 2
    for leaf in range(leaves):
        order.append((0, leaf))
        for level in range(1, levels + 1):
            if (leaf + 1) % 16**level == 0 or leaf == leaves - 1:
                order.append((level, leaf // 16**level))
    rows = spark.createDataFrame([(at, *node) for at, node in enumerate(order)], "at int, level int, number int")
    for level in range(levels + 1):
        found = rows.where(F.col("level") == level).select("at", merkle_log.place(level, F.col("number"), F.lit(leaves)).alias("place"))
        assert all(r.at == r.place for r in found.collect())


def test_trees_and_proofs_equal_a_plain_build(spark):
    """Trees from one leaf to several segments, one of them without a name."""
    rng = random.Random(3)
    sizes = {None: 3, "one": 1, "run": 16, "more": 17, "segment": 256, "next": 257, "large": 5_000}
    rows = [(tree, i, sha(f"{tree} {i}")) for tree, size in sizes.items() for i in range(size)]
    rng.shuffle(rows)
    leaves = merkle_log.numbered(spark.createDataFrame(rows, "tree string, id int, digest string"), "tree", [F.col("id")])
    layers = merkle_log.build(leaves, ["id"])
    plain = {tree: plain_levels([sha(f"{tree} {i}") for i in range(size)]) for tree, size in sizes.items()}
    assert {r.tree: r.digest for r in merkle_log.roots(layers).collect()} == {tree: levels[-1][0] for tree, levels in plain.items()}

    top = merkle_log.roots(layers).select("tree", F.col("digest").alias("root"), F.expr("array()").cast("array<struct<left:string,right:string>>").alias("proof"))
    proven = merkle_log.proofs(layers, top).withColumn("folded", merkle_log.folded(F.col("digest"), F.col("proof"))).collect()
    assert len(proven) == len(rows)
    for r in proven:
        assert r.folded == r.root == plain[r.tree][-1][0]
        assert [tuple(s) for s in r.proof] == plain_proof(plain[r.tree], r.id)


def test_row_digests_tell_null_and_empty_apart(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (1, "é-")], "n int, t string")
    found = [r[0] for r in rows.select(merkle_log.row_digest(F.col("n"), F.col("t"))).collect()]
    assert found == [sha("1:1-"), sha("1:10:"), sha("1:13:é-")]
