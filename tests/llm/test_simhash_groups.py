import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmetrics.llm import simhash_groups as groups


def plain_fingerprint(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """Connected components over all pairs, as the smallest position in each."""
    root = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abÀZ \n\t é", max_size=60), st.integers(1, 5))
def test_fingerprint_follows_its_definition(text, length):
    assert groups.fingerprint(text.encode(), length) == plain_fingerprint(text, length)


def near_marks(seed, n, flips):
    """Random fingerprints and copies of them with some bits flipped."""
    rng = np.random.default_rng(seed)
    marks = [int(m) for m in rng.integers(0, 2 ** 64, n // 3, dtype=np.uint64)]
    while len(marks) < n:
        mark = marks[rng.integers(len(marks))]
        for bit in rng.integers(0, 64, rng.integers(0, flips + 1)):
            mark ^= 1 << int(bit)
        marks.append(mark)
    return marks


@pytest.mark.parametrize("tile_rows, pieces", [(1024, None), (8, None), (1024, 8)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, tile_rows, pieces):
    monkeypatch.setattr(groups, "TILE_ROWS", tile_rows)
    near_links = groups.near_links
    monkeypatch.setattr(groups, "near_links", lambda marked, distance: near_links(marked, distance, pieces))
    marks = near_marks(7, 150, 6)
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    found = groups.near_groups(spark.createDataFrame(rows, "doc_id bigint, mark bigint"), 4).collect()
    assert [r["component_id"] for r in sorted(found)] == plain_groups(marks, 4)


def test_a_dense_bucket_returns_one_link_per_member():
    marks = np.array([1 << i for i in range(40)] + [0], np.uint64)
    root = groups.bucket_links(np.zeros(41, np.int64), marks, 4)
    assert (root == 0).all()


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([text, text, text + " more", "something else entirely here", None, ""])
    assert [r.doc_id for r in groups.one_of_each_group(docs).orderBy("doc_id").collect()] == [0, 3, 4]


def test_odd_rows(odd_documents, no_documents):
    kept = groups.one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    # 2 and 3 have no words, like 1; 5 is 4 with a tail; of the rows with the id 7 or 9 one stays.
    assert ids == [1, 4, 6, 7, 8, 9]
    assert kept.where("doc_id is null").count() == 1
    assert groups.one_of_each_group(no_documents).count() == 0
    assert no_documents.select(groups.simhash(F.col("text"))).count() == 0
