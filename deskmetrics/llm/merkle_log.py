"""Merkle trees over table rows, written as logs of nodes in the order they are completed.

A tree joins ``FANOUT`` neighbouring nodes into one until a single node is left. Its
leaves are dealt to aligned builders, ``FANOUT ** LEVELS`` leaves each. A builder
appends a leaf, and after it every node that this leaf completes, so its log is the
postorder of its subtree and ends with the subtree's root. The place of any node in
the log follows from the sizes of the subtrees before it (:func:`place`): siblings
are read from the log by computed places, without searching. The builders' roots are
the leaves of the next layer of builders, until every tree has one root.

A digest is the SHA-256 of its inputs' text, in lowercase hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once

FANOUT = 16
LEVELS = 2
SEGMENT = FANOUT**LEVELS


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """One digest of a row: each value's UTF-8 size, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*parts))


def numbered(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``number`` from 0 within ``tree`` and the tree's ``total`` of rows.

    Rows are sorted by ranges of the tree and ``order``, so a tree that holds most rows
    is spread over many tasks; only counts per tree and range are summed afterwards.
    Rows that ``order`` can't tell apart keep any order among themselves. A null
    ``tree`` is a tree of its own.
    """
    keys = [F.col(tree).asc_nulls_first(), *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = computed_once(ranged.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    runs = tagged.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_run")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = computed_once(runs.select(
        "_tree", "_run", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("total")))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_run"))
    return (tagged.join(broadcast_if_small(runs), same)
            .withColumn("number", F.col("_row") + F.col("_shift")).drop("_tree", "_run", "_shift", "_range", "_row"))


def place(level: int, number: Column, leaves: Column) -> Column:
    """Where a log over ``leaves`` leaves holds node ``number`` of ``level``, from 0.

    Before a node come all leaves up to its last one, the nodes that earlier leaves
    completed, and its own descendants, which that last leaf completed.
    """
    last = F.least((number + 1) * FANOUT**level, leaves) - 1
    completed = [F.floor(last / FANOUT**above) for above in range(1, LEVELS + 1)]
    return (sum(completed, last) + level).cast("int")


def _joined(subtrees: Column) -> Column:
    """The logs of neighbouring subtrees, joined in runs of ``FANOUT`` under one parent each."""
    runs = F.sequence(F.lit(0), F.floor((F.size(subtrees) - 1) / FANOUT).cast("int"))

    def under_parent(run: Column) -> Column:
        children = F.slice(subtrees, run * FANOUT + 1, F.lit(FANOUT))
        roots = F.transform(children, lambda log: F.element_at(log, -1))
        return F.concat(F.flatten(children), F.array(digest(F.array_join(roots, ""))))

    return F.transform(runs, under_parent)


def _segments(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """One row per builder: its ``log``, its number of ``leaves`` and their payload in order."""
    dealt = nodes.groupBy("tree", F.floor(F.col("number") / SEGMENT).alias("segment"), "total").agg(
        F.sort_array(F.collect_list(F.struct("number", "digest", *payload))).alias("entries"))
    # A builder of a larger tree goes up all its levels; a lone one stops at its root.
    height = F.when(F.col("total") > FANOUT, 2).when(F.col("total") > 1, 1).otherwise(0)
    logs = F.transform("entries", lambda e: F.array(e["digest"]))
    dealt = dealt.withColumns({"height": height, "leaves": F.size("entries"), "_0": logs})
    dealt = dealt.withColumn("_1", F.when(F.col("height") > 0, _joined(F.col("_0"))).otherwise(F.col("_0")))
    dealt = dealt.withColumn("_2", F.when(F.col("height") > 1, _joined(F.col("_1"))).otherwise(F.col("_1")))
    return dealt.withColumn("log", F.element_at("_2", 1)).drop("_0", "_1", "_2")


def build(leaves: DataFrame, payload: list[str]) -> list[DataFrame]:
    """The logs of all trees, one stored table per layer of builders.

    ``leaves`` has ``tree``, ``number``, ``total`` (as from :func:`numbered`) and
    ``digest``; the columns named in ``payload`` stay with the leaves. In the last
    table every tree has one row, whose log ends with the tree's root.
    """
    layers = [computed_once(_segments(leaves, payload))]
    while not layers[-1].where(F.col("total") > SEGMENT).isEmpty():
        roots = layers[-1].select("tree", F.col("segment").alias("number"),
                                  F.ceil(F.col("total") / SEGMENT).alias("total"), F.element_at("log", -1).alias("digest"))
        layers.append(computed_once(_segments(roots, [])))
    return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """Each tree's root: ``tree`` and ``digest``."""
    return layers[-1].select("tree", F.element_at("log", -1).alias("digest"))


def _siblings(level: int, number: Column, leaves: Column, log: Column) -> Column:
    """The siblings of a leaf's ancestor at ``level``, joined on either side of it."""
    own = F.floor(number / FANOUT**level).cast("int")
    first = own - own % FANOUT
    last = F.least(first + FANOUT, F.ceil(leaves / FANOUT**level).cast("int")) - 1

    def side(wanted) -> Column:
        others = F.filter(F.sequence(first, last), wanted)
        return F.array_join(F.transform(others, lambda n: F.get(log, place(level, n, leaves))), "")

    return F.struct(side(lambda n: n < own).alias("left"), side(lambda n: n > own).alias("right"))


def proofs(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its ``proof``: for each level up to the root, the siblings ``left`` and ``right`` of it.

    ``above`` has one row per ``tree`` with the ``proof`` of its root in a tree of
    trees, or an empty one, and further columns to repeat on the tree's leaves. Logs are
    taken apart one segment at a time, so no task holds more than one segment's proofs.
    """
    found = above.withColumn("number", F.lit(0).cast("bigint"))
    for layer in reversed(layers):
        upper = found.withColumnsRenamed({"tree": "_tree", "number": "_segment", "proof": "_upper"}).drop("digest")
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("segment") == F.col("_segment"))

        def with_proof(entry: Column, number: Column) -> Column:
            own = F.array(*[_siblings(level, number, F.col("leaves"), F.col("log")) for level in range(LEVELS)])
            steps = F.concat(F.slice(own, F.lit(1), F.col("height")), F.col("_upper"))
            return F.struct(entry.alias("entry"), steps.alias("proof"))

        repeated = [c for c in above.columns if c not in ("tree", "proof")]
        found = (layer.join(upper, same)
                 .select("tree", *repeated, F.explode(F.transform("entries", with_proof)).alias("_leaf"))
                 .select("tree", *repeated, "_leaf.entry.*", "_leaf.proof"))
    return found


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's level up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(proof, leaf, lambda below, s: digest(F.concat(s["left"], below, s["right"])))
