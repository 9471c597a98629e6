import re

import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import scaled_sketch as sketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_come_near_the_shingle_sets(spark):
    words = [f"w{i}" for i in range(6_000)]
    pairs = [(" ".join(words[:a]), " ".join(words[b:c])) for a, b, c in [(4000, 2000, 6000), (3000, 0, 3000), (300, 0, 6000), (2000, 3000, 5000)]]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", sketch.sketch(F.col("a")).alias("x"), sketch.sketch(F.col("b")).alias("y"))
    for r in rows.select("a", "b", sketch.likeness(F.col("x"), F.col("y")).alias("like"), sketch.containment(F.col("x"), F.col("y")).alias("inside")).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.like == pytest.approx(len(a & b) / len(a | b), abs=0.05)
        assert r.inside == pytest.approx(len(a & b) / len(a), abs=0.05)


def test_short_extracts_are_never_missed(spark):
    words = [f"w{i}" for i in range(2_000)]
    extracts = [(" ".join(words[i:i + 6]), " ".join(words)) for i in range(0, 1_900, 19)] + [("", "some words"), ("a b c", "a b c")]
    rows = spark.createDataFrame(extracts, "part string, whole string")
    inside = sketch.containment(sketch.sketch(F.col("part")), sketch.sketch(F.col("whole")))
    found = [r[0] for r in rows.select(inside).collect()]
    assert set(found) == {1.0, None} and found[-2:] == [1.0, 1.0]


def test_sketch_size_follows_the_fraction(spark):
    text = spark.createDataFrame([(" ".join(f"w{i}" for i in range(20_000)),)], "t string")
    sizes = text.select(*[F.size(sketch.sketch(F.col("t"), fraction=f)) for f in (1.0, 0.25, 0.01)]).first()
    assert sizes[0] == 19_996 and abs(sizes[1] - 5_000) < 250 and abs(sizes[2] - 200) < 60


def test_odd_texts(odd_documents):
    rows = {(r.doc_id, r.text): r.s for r in odd_documents.select("doc_id", "text", sketch.sketch(F.col("text")).alias("s")).collect()}
    assert rows[(2, None)] == rows[(1, "")] == rows[(3, " \n\t ")] == []
    assert len(rows[(7, "one")]) == 1
    written = odd_documents.select(sketch.written(sketch.sketch(F.col("text")))).collect()
    assert all(re.fullmatch("([0-9a-f]{16})*", r[0]) for r in written)


@pytest.mark.parametrize("ids, ranges", [([5, 1, 9, 7, 3], 1), (list(range(0, 3_000, 3)), 2_000), ([4], 8), ([2, 2, 1, None], 4), ([], 4)])
def test_next_document_in_descending_order(spark, ids, ranges):
    rows = [(doc, f"text {doc} {i}") for i, doc in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    placed, order = sketch.with_next(docs, ranges)
    found = placed.withColumn("next", F.lead("text").over(order)).where("not _guest").collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    follower = {text: expected[(i + 1) % len(expected)][1] for i, (_, text) in enumerate(expected)}
    assert {r.text: r.next for r in found} == follower and len(found) == len(ids)
