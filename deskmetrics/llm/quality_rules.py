"""Quality rules: text statistics, a fixed base filter and a learned decision list.

The decision list is learned by sequential covering. A rule is a conjunction of
thresholds on statistics that marks documents as poor. It is grown condition by
condition on two thirds of the labelled rows, pruned on the last third, and kept
while it is precise there; the rows it covers are set aside and the next rule is
sought. The rules come back as one ordered Spark conditional expression, so
judging a corpus is a plain column computation that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations")
STATISTICS = ("n_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share",
              "capital_share", "exclamations_per_word")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[i:i + n] ^ (hashes[i:i + n] >> np.uint64(29)))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.isin(windows, twice))
    for i in range(WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; zeros for null and empty texts."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, CONTINUATION + SPACES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(text) - len(text.translate(None, CAPITALS)),
            text.count(b"!"))


def text_counts(text: Column) -> Column:
    """A struct with the fields ``COUNTS`` (bigint) for a string column."""
    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([count_text(t.as_py()) for t in batch], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=list(COUNTS))

    return counts(text.cast("binary"))


def base_failed(inside: str = "") -> Column:
    """Fewer than ten words, or over a fifth of them repeated.

    ``inside`` goes before the names of the columns ``COUNTS``, such as ``"counts."``.
    """
    words = F.col(f"{inside}n_words")
    return (words < 10) | (100 * F.col(f"{inside}n_repeat_words") > 20 * words)


def statistics(inside: str = "") -> dict[str, Column]:
    """The statistics that rules may test, from the columns ``COUNTS``; 0 where undefined."""
    def share(part: str, of: str) -> Column:
        part, of = F.col(inside + part), F.col(inside + of)
        return F.when(of > 0, part / of).otherwise(0.0)

    return dict(zip(STATISTICS, (
        F.col(f"{inside}n_words").cast("double"), share("word_chars", "n_words"), share("n_symbols", "n_words"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
        share("n_capitals", "word_chars"), share("n_exclamations", "n_words"))))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.statistic]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self, columns: dict[str, Column]) -> Column:
        found = columns[self.statistic]
        return found > self.threshold if self.above else found <= self.threshold


Rule = tuple[Condition, ...]


def _matches(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Conditions added greedily by information gain over the poor rows still covered."""
    rule: Rule = ()
    while len(rule) < most and (rows & ~poor).any():
        p, n = (rows & poor).sum(), (rows & ~poor).sum()
        best, gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[rows], np.linspace(0, 1, 65), method="lower")):
                for above in (True, False):
                    holds = rows & Condition(name, above, threshold).holds(values)
                    q, m = (holds & poor).sum(), (holds & ~poor).sum()
                    if q and (g := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(values)
    return rule


def _precision(rule: Rule, values: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray) -> float:
    covered = _matches(rule, values, rows)
    return ((covered & poor).sum() + 1) / (covered.sum() + 2)


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95,
                most_rules: int = 16, most_conditions: int = 4, least_rows: int = 5) -> list[Rule]:
    """An ordered list of rules that mark poor rows, each at least ``precision`` precise on pruning rows."""
    pruning = np.arange(len(poor)) % 3 == 2
    left, rules = np.ones(len(poor), bool), []
    while len(rules) < most_rules and (left & poor & ~pruning).sum() >= least_rows:
        rule = _grow(values, poor, left & ~pruning, most_conditions)
        while len(rule) > 1 and (_precision(rule[:-1], values, poor, left & pruning)
                                 >= _precision(rule, values, poor, left & pruning)):
            rule = rule[:-1]
        covered = _matches(rule, values, left)
        if not rule or covered.sum() < least_rows or (covered & poor).sum() < precision * covered.sum() \
                or _precision(rule, values, poor, left & pruning) < min(precision, 0.8):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(counted: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> list[Rule]:
    """Rules learned from labelled documents that pass the base filter.

    ``counted`` has ``doc_id`` and the columns ``COUNTS``; ``labels`` has ``doc_id``
    and ``quality`` (0 is poor; null labels are ignored). At most ``max_rows``
    labelled rows, the first by a hash of the id, reach the driver, each with one
    number per statistic. Without labels of both kinds there are no rules.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    judged = counted.where(~base_failed()).join(known, "doc_id")
    columns = [column.alias(name) for name, column in statistics().items()]
    order = F.xxhash64("doc_id")
    rows = (judged.select(order.alias("_order"), "quality", *columns)
            .orderBy("_order", "quality", *STATISTICS).limit(max_rows).toPandas())
    if rows["quality"].nunique() < 2:
        return []
    return learn_rules({name: rows[name].to_numpy(float) for name in STATISTICS}, (rows["quality"] == 0).to_numpy())


def verdict(rules: list[Rule], inside: str = "") -> Column:
    """The rules as one conditional expression: false for the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    columns, chain = statistics(inside), F
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(columns)
        chain = chain.when(holds, F.lit(False))
    return chain.otherwise(F.lit(True))


def describe(rules: list[Rule]) -> list[str]:
    """The rules as text, in order."""
    return [" and ".join(f"{c.statistic} {'>' if c.above else '<='} {c.threshold:g}" for c in rule) + " -> poor"
            for rule in rules]


def kept_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The documents that pass the base filter and the rules learned from ``labels``.

    ``docs`` has ``doc_id`` and ``text``; all its columns are returned as they are.
    """
    known = broadcast_if_small(labels.where("quality is not null").select("doc_id"))
    labelled = docs.select("doc_id", "text").join(known, "doc_id", "left_semi")
    counted = labelled.select("doc_id", text_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
    rules = fit_rules(counted, labels, max_rows)
    judged = docs.withColumn("_counts", text_counts(F.col("text")))
    return judged.where(~base_failed("_counts.") & verdict(rules, "_counts.")).drop("_counts")
