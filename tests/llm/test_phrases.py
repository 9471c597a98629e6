import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from deskmetrics.llm import phrases


def plain_collocations(rows, least, top):
    """Per language the first phrases by the weakest cut, from counts of all word tuples."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * within[p] < 80 * a:
                score, cut = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def found(docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(docs, **options)
                  .select("lang", "rank", "phrase", "a", "l", "r", "total", "score").collect())


def made_up(seed, n=60):
    rng = random.Random(seed)
    words = ["in", "the", "New", "new", "york", "city", "é", "naïve", "x-y", "A", "\x1c"]
    gaps = [" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\x0b"]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(90)))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [2**21, 40])
def test_equals_counts_of_all_word_tuples(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rows = made_up(chunk) + [("en", None), (None, ""), ("en", "no end " * 500), ("de", "once only")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for least, top in ((5, 2_000), (2, 7)):
        assert found(docs, least=least, per_lang=top) == plain_collocations(rows, least, top)


def test_like_fingerprints_do_not_mix_phrases(spark, monkeypatch):
    """With one fingerprint for all words, only the text can tell phrases apart."""
    monkeypatch.setattr(phrases, "_mixed", lambda marks: np.zeros(len(marks), np.uint64))
    rows = made_up(9, 20)
    words = next(phrases._stretches(spark.createDataFrame(rows, "lang string, text string")
                                    .selectExpr("coalesce(text, '') text", "xxhash64(lang) lang_mark").toArrow().to_batches()[0]))
    texts = [words.data[s:e].tobytes().lower() for s, e in zip(words.starts, words.ends)]
    numbers = phrases._word_numbers(words)
    assert len(set(texts)) == len(set(zip(texts, numbers.tolist()))) == len(set(numbers.tolist()))


def test_odd_rows(odd_documents, no_documents):
    rows = [(r.lang, r.text) for r in odd_documents.collect()]
    assert found(odd_documents, least=2) == plain_collocations(rows, 2, 2_000)
    assert found(no_documents) == []


def test_blocks_of_fingerprints_add_up_and_take_little_room():
    rng = np.random.default_rng(3)
    marks = np.unique(rng.integers(0, 2**28, 20_000))
    counts = rng.integers(1, 9, len(marks))
    steps = phrases._packed(np.diff(marks, prepend=0))
    # Neighbours are about 13,000 apart, so the two upper bytes are nearly all zero.
    assert np.count_nonzero(np.frombuffer(steps, np.uint8)) < 2.1 * len(marks)
    part = {"block": pa.array([5], pa.int32()), "steps": [steps], "counts": [phrases._packed(counts)]}
    added = phrases._adder(12)(pa.concat_tables([pa.table(part)] * 2)).column("mark").to_numpy()
    assert np.array_equal(added, marks[2 * counts >= 12] + (5 << 28))
