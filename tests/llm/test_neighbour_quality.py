import random

import numpy as np

from deskmetrics.llm import neighbour_quality as neighbours


def texts(seed, n):
    """Made-up prose, and the same kind of words shouted or set in bars."""
    rng = random.Random(seed)

    def words():
        return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]

    good = [(" ".join(words()) + ".", 1) for _ in range(n)]
    poor = [(rng.choice([" | ", "!! "]).join(words()).upper(), 0) for _ in range(n)]
    return good + poor


def test_held_out_texts_are_recognised(documents, spark):
    rows = texts(5, 150)
    docs = documents([t for t, _ in rows])
    labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(rows) if i % 2], "doc_id bigint, quality int, toxic int")
    model = neighbours.fit_neighbours(docs, labels, 60)
    assert len(model.votes) == 120
    found = docs.select("doc_id", neighbours.quality_score(model, docs).alias("score")).collect()
    held_out = [(r.score >= 0.5) == (rows[r.doc_id][1] == 1) for r in found if r.doc_id % 2 == 0]
    assert np.mean(held_out) > 0.97


def test_texts_that_differ_only_in_vocabulary_are_told_apart():
    """Made-up texts of equal form: word lengths, case and punctuation say nothing about the label."""
    rng = random.Random(7)
    kinds = [["".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(60)] for _ in range(2)]
    rows = [(" ".join(rng.choices(kinds[i % 2], k=40)).capitalize() + ".", i % 2) for i in range(400)]
    counts, quality = np.array([neighbours.term_counts(t.encode()) for t, _ in rows]), np.array([q for _, q in rows])
    score = neighbours.learn(counts[:200], quality[:200]).score(counts[200:])
    assert np.mean((score >= 0.5) == (quality[200:] == 1)) > 0.97


def test_counts_reach_the_model_whole():
    counts = [neighbours.term_counts(t) for t in (b"", None, b"one two two", b"A!" * 3_000)]
    assert (neighbours._unpacked([neighbours._packed(c) for c in counts]) == np.array(counts)).all()


def test_votes_are_the_nearest_ones_of_all():
    rows = texts(6, 40)
    counts = np.array([neighbours.term_counts(t.encode()) for t, _ in rows])
    model = neighbours.learn(counts, np.array([q for _, q in rows]), neighbours=5)
    vectors = model.project(counts)
    for i in range(0, 80, 7):
        likeness = vectors @ vectors[i]
        nearest = np.argsort(-likeness)[:5]
        weight = likeness[nearest].astype(float) ** 8
        assert np.isclose(model.score(counts[i:i + 1])[0], (weight * model.votes[nearest]).sum() / weight.sum(), atol=1e-3)


def test_odd_rows_and_missing_labels(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(4, 1, 0), (6, 0, 0), (8, 0, 0), (2, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.where("false"), labels.where("quality = 1")):
        model = neighbours.fit_neighbours(odd_documents, known)
        for docs in (odd_documents, no_documents):
            scores = [r[0] for r in docs.select(neighbours.quality_score(model, docs)).collect()]
            assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
