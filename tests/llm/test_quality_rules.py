import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmetrics.llm import quality_rules as rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab é\n#|\t!A", max_size=120))
def test_counts_follow_their_definitions(text):
    assert rules.count_text(text.encode())[:5] == plain_counts(text)


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(3)
    values = {name: rng.random(3_000) for name in rules.STATISTICS}
    poor = (values["symbols_per_word"] > 0.8) | ((values["capital_share"] > 0.7) & (values["word_length"] <= 0.5))
    found = rules.learn_rules(values, poor)
    judged = np.zeros(3_000, bool)
    for rule in found:
        judged |= rules._matches(rule, values, np.ones(3_000, bool))
    assert (judged == poor).mean() > 0.98
    assert {c.statistic for rule in found for c in rule} <= {"symbols_per_word", "capital_share", "word_length"}


def test_noise_gives_no_rules():
    rng = np.random.default_rng(4)
    assert rules.learn_rules({"n_words": rng.random(500)}, rng.random(500) < 0.3) == []


def corpus(documents, spark):
    """Made-up good texts and texts full of symbols, with labels for two thirds of them."""
    good = [" ".join(f"word{i * j % 89}" for j in range(30)) for i in range(1, 61)]
    poor = [" ".join(f"word{i * j % 89}***" for j in range(30)) for i in range(1, 61)]
    labels = [(i, int(i < 60), 0) for i in range(120) if i % 3]
    return documents(good + poor), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_unlabelled_documents_are_judged_like_labelled_ones(documents, spark):
    docs, labels = corpus(documents, spark)
    assert sorted(r.doc_id for r in rules.kept_documents(docs, labels).collect()) == list(range(60))


def test_odd_rows_and_missing_labels(documents, odd_documents, no_documents, spark):
    none = spark.createDataFrame([(1, None, None)], "doc_id bigint, quality int, toxic int")
    kept = rules.kept_documents(odd_documents, none)
    assert kept.columns == odd_documents.columns
    # Repeated words or too few of them fail the base filter: 1, 2, 3, 6, 7, 8 and one row of 9.
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 5]
    assert rules.kept_documents(no_documents, none).count() == 0
    assert rules.kept_documents(documents(["a b c d e f g h i j k"]), none.where("false")).count() == 1


def test_the_verdict_is_one_ordered_expression(spark):
    rows = spark.createDataFrame([(12, 60, 0, 0, 0, 1, 0, 0), (12, 60, 24, 0, 0, 1, 0, 0)], ", ".join(f"{c} bigint" for c in rules.COUNTS))
    rule = (rules.Condition("symbols_per_word", True, 1.0), rules.Condition("word_length", True, 2.0))
    assert [r[0] for r in rows.select(rules.verdict([rule])).collect()] == [True, False]
    assert rules.describe([rule]) == ["symbols_per_word > 1 and word_length > 2 -> poor"]
    assert rows.select(rules.verdict([])).where(F.col("true")).count() == 2
