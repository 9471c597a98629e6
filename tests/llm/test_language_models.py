import math
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskmetrics.llm import language_models as lm

TEXTS = {"en": "the cat sat on the mat and then the other cat came along with it",
         "de": "die katze saß auf der matte und dann kam die andere katze dazu",
         "fr": "le chat était assis sur le tapis et puis l'autre chat est arrivé"}


def plain_bits(text, samples):
    """Code length of a text after samples of one language, context by context."""
    order, counts = lm.ORDER, Counter()
    for sample in samples:
        data = b" " * order + sample.encode()
        for i in range(order, len(data)):
            for size in range(order + 1):
                counts[data[i - size:i], data[i]] += 1
    data, bits = b" " * order + text.encode(), 0.0
    for i in range(order, len(data)):
        for size in range(order, -1, -1):
            seen = {b: n for (context, b), n in counts.items() if context == data[i - size:i]}
            if data[i] in seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / seen[data[i]])
                break
            if seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_contexts(spark):
    docs = spark.createDataFrame([*TEXTS.items(), ("en", "a mat")], "lang string, text string")
    models = lm.fit_languages(docs, sample_chars=10**9)
    assert models.langs == ["de", "en", "fr"]
    tried = ["the mat", "die Matte", "x", "ŵ~", "", "le tapis et la matte"]
    found = models.code_lengths(pa.array(tried))
    samples = {lang: [text] for lang, text in TEXTS.items()}
    samples["en"].append("a mat")
    for text, row in zip(tried, found):
        assert row.tolist() == pytest.approx([plain_bits(text, samples[lang]) for lang in models.langs], rel=1e-4)


def test_stretches_do_not_change_code_lengths(monkeypatch, spark):
    docs = spark.createDataFrame([*TEXTS.items()], "lang string, text string")
    models, texts = lm.fit_languages(docs), pa.array(["one", "", "two and more", "the cat"])
    whole = models.code_lengths(texts)
    monkeypatch.setattr(lm, "STRETCH", 15)
    assert models.code_lengths(texts) == pytest.approx(whole)


def test_held_out_accuracy(spark):
    """Made-up sentences of words that two languages partly share."""
    rng = random.Random(5)
    words = {lang: text.split() + ["radio", "hotel", "taxi"] for lang, text in TEXTS.items()}
    rows = [(i, lang, " ".join(rng.choices(words[lang], k=8))) for i, lang in enumerate(list(TEXTS) * 100)]
    docs = spark.createDataFrame(rows, "i int, lang string, text string")
    models = lm.fit_languages(docs.where("i % 4 > 0"))
    tried = docs.where("i % 4 = 0").select("lang", lm.language(models, docs).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in tried) >= 0.97 * len(tried)
    assert all(1 / 3 <= r.found.score <= 1 for r in tried)


def test_odd_rows(odd_documents, no_documents):
    models = lm.fit_languages(odd_documents)
    found = odd_documents.select("text", lm.language(models, odd_documents).alias("f")).collect()
    for r in found:
        blank = not any(c.isalpha() for c in r.text or "")
        assert (r.f.lang == "und" and r.f.score == 0) if blank else r.f.lang in ("en", "fr")
    nothing = lm.fit_languages(no_documents)
    assert nothing.langs == lm.learn(pd.DataFrame({"lang": [], "string": [], "n": []})).langs == []
    assert {r[0].lang for r in odd_documents.select(lm.language(nothing, odd_documents)).collect()} == {"und"}
    assert no_documents.select(lm.language(models, no_documents)).count() == 0
