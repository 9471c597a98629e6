import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import repeated_passages as repeated
from deskmetrics.llm.buckets import in_tiles
from deskmetrics.llm.run_length_index import RunLengthIndex


def plain_kept(docs):
    """The remaining bytes of (id, text) pairs by comparing every run of 50 bytes."""
    first = {}
    for doc, text in docs:
        for i in range(len(text) - 49):
            run = text[i:i + 50]
            first[run] = min(first.get(run, doc), doc)
    kept = []
    for doc, text in docs:
        covered = set()
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                covered.update(range(i, i + 50))
        kept.append((doc, bytes(b for i, b in enumerate(text) if i not in covered)))
    return sorted(kept)


def repetitive(seed, n):
    """Made-up texts of shared passages, some with single bytes changed."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcd é") for _ in range(rng.randint(20, 160))) for _ in range(8)]
    texts = []
    for _ in range(n):
        text = list("".join(rng.choice(passages) for _ in range(rng.randint(0, 6))))
        for _ in range(rng.randint(0, 3)):
            if text:
                text[rng.randrange(len(text))] = "x"
        texts.append("".join(text))
    return texts


@pytest.mark.parametrize("seed", range(20))
def test_index_finds_the_first_place_of_every_run(seed):
    rng = np.random.default_rng(seed)
    length = int(rng.integers(30, 57))
    texts = [t.encode() for t in repetitive(seed, 12)]
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    data[ends] = 256
    found = RunLengthIndex(data, length).first_places(data, ends - sizes, ends)
    whole = b"\0".join(texts) + b"\0"
    for start, end in zip(ends - sizes, ends):
        for i in range(start, end):
            assert found[i] == (whole.find(whole[i:i + length]) if i + length <= end else -1)


@pytest.mark.parametrize("piece, tile, index, sampled", [
    (1 << 18, 5_000, 1_500, 64), (70, 5_000, 1, 64), (1 << 18, 3, 7, 64), (1 << 18, 3, 7, 1), (70, 8, 7, 2)])
def test_matches_a_comparison_of_all_runs(documents, monkeypatch, piece, tile, index, sampled):
    monkeypatch.setattr(repeated, "SAMPLED", sampled)
    monkeypatch.setattr(repeated, "PIECE", piece)
    monkeypatch.setattr(repeated, "TILE_SEGMENTS", tile)
    monkeypatch.setattr(repeated, "INDEX_SEGMENTS", index)
    texts = repetitive(piece, 60)
    found = repeated.without_repeats(documents(texts)).select("doc_id", "kept").collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == plain_kept([(i, t.encode()) for i, t in enumerate(texts)])


def test_rows_grow_with_the_documents_that_share_a_passage(spark, monkeypatch):
    """Every made-up document has its own words around one common passage."""
    monkeypatch.setattr(repeated, "TILE_SEGMENTS", 100)
    monkeypatch.setattr(repeated, "SAMPLED", 4)
    tiled = []

    def counted(rows, *rest):
        tiled.append(in_tiles(rows, *rest))
        return tiled[-1]

    monkeypatch.setattr(repeated, "in_tiles", counted)
    own = F.sha2(F.col("id").cast("string"), 512)
    common = "the same passage stands in every one of these documents and goes on for a while"
    for size in (1_000, 2_000, 4_000):
        docs = spark.range(size).select(F.col("id").alias("doc_id"), F.concat(own, F.lit(common), F.reverse(own)).alias("text"))
        # Only the first document keeps the passage; chance lets it reach a few characters further.
        left = [r[0] for r in repeated.without_repeats(docs).select(F.octet_length("kept")).collect()]
        assert sum(235 < n <= 256 for n in left) == size - 1
    assert tiled[-1].count() <= 4_000


def test_odd_rows(odd_documents, no_documents):
    found = repeated.without_repeats(odd_documents).select("doc_id", "text", "kept", "spans").collect()
    docs = [(-1 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in found if len(r.text or "") < 10_000]
    kept = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found if len(r.text or "") < 10_000)
    assert kept == plain_kept(docs)
    assert {r.doc_id: bytes(r.kept) for r in found}[5] == b" and a tail"
    assert repeated.without_repeats(no_documents).count() == 0


def test_readable_texts_lose_characters_that_a_passage_has_cut(spark):
    shared = "abcdefghijklmnopqrstuvwxyz0123456789" * 2
    docs = spark.createDataFrame([(1, shared + "é one"), (2, shared + "è two"), (3, None)], "doc_id bigint, text string")
    kept = {r.doc_id: r.kept for r in repeated.without_repeats(docs, readable=True).collect()}
    assert kept == {1: shared + "é one", 2: " two", 3: ""}
    assert {bytes(r.kept) for r in repeated.without_repeats(docs).where("doc_id = 2").collect()} == {b"\xa8 two"}
