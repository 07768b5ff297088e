"""Readable quality rules learned from labelled documents.

``learn_rules`` covers the documents marked bad one rule after another: it grows
a conjunction of thresholds that singles them out, prunes it on rows it has not
seen, keeps it if it stays precise, and goes on with what is left.  The ordered
rules become one Spark CASE expression over document statistics.

A NULL or empty text has all statistics 0.  Repeated rows get equal verdicts.
Without labels there are no rules, and every document is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts
from cdclake.llm.boosting import cut_points
from cdclake.llm.labelled import labelled_sample, one_row_each
from cdclake.llm.textstats import BYTE_CLASSES, Texts, rule_statistics

#: Labelled documents used for learning, at most.
TRAINING_ROWS = 20_000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_shouts")

#: What rules may compare with a threshold, as SQL over the statistics.
MEASURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        column = x[:, names.index(self.measure)]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure > self.threshold if self.above else measure <= self.threshold

    def text(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if all its conditions hold."""

    conditions: tuple[Condition, ...]

    def holds(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        out = np.ones(len(x), bool)
        for c in self.conditions:
            out &= c.holds(x, names)
        return out

    def text(self) -> str:
        return " and ".join(c.text() for c in self.conditions)


def cover(x: np.ndarray, bad: np.ndarray, names: list[str], cuts: int = 48, max_conditions: int = 4,
          precision: float = 0.9, min_rows: int = 5, max_rules: int = 20) -> list[Rule]:
    """Ordered rules for the rows marked ``bad``; every third row serves for pruning only."""
    prune = np.arange(len(x)) % 3 == 2
    thresholds = [cut_points(column, cuts) for column in x.T]
    left, rules = np.ones(len(x), bool), []
    while len(rules) < max_rules and (left & bad & ~prune).sum() >= min_rows:
        rule = _prune(_grow(x[left & ~prune], bad[left & ~prune], names, thresholds, max_conditions),
                      x[left & prune], bad[left & prune], names)
        hit = left & rule.holds(x, names)
        if not rule.conditions or (hit & bad).sum() < min_rows or (hit & bad).sum() < precision * hit.sum():
            break
        if (hit & bad & prune).sum() < precision * (hit & prune).sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _grow(x: np.ndarray, bad: np.ndarray, names: list[str], thresholds: list[np.ndarray], most: int) -> Rule:
    """Add the condition that gains most information about ``bad`` until only bad rows are covered."""
    conditions: list[Condition] = []
    while len(conditions) < most and bad.any() and not bad.all():
        before, best, choice = np.log2(bad.mean()), 1e-9, None
        for f, name in enumerate(names):
            place = np.searchsorted(thresholds[f], x[:, f], side="left")  # thresholds below the value
            size = len(thresholds[f]) + 1
            hits, rows = (np.bincount(place, w, size)[::-1].cumsum()[::-1] for w in (bad, None))
            for above, p, n in ((True, hits[1:], rows[1:]), (False, hits[0] - hits[1:], rows[0] - rows[1:])):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before), 0)
                if len(gain) and gain.max() > best:
                    equal = np.flatnonzero(gain == gain.max())  # the middle one leaves most room on both sides
                    best, choice = gain.max(), Condition(name, above, float(thresholds[f][equal[len(equal) // 2]]))
        if choice is None:
            break
        conditions.append(choice)
        kept = choice.holds(x, names)
        x, bad = x[kept], bad[kept]
    return Rule(tuple(conditions))


def _prune(rule: Rule, x: np.ndarray, bad: np.ndarray, names: list[str]) -> Rule:
    """The shortest start of the rule that is worth most on rows it was not grown on."""
    def worth(n: int) -> float:
        hit = Rule(rule.conditions[:n]).holds(x, names)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1)

    sizes = range(1, len(rule.conditions) + 1)
    return Rule(rule.conditions[:max(sizes, key=lambda n: (worth(n), -n))]) if rule.conditions else rule


def with_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``STATISTICS`` of each whole text, all bigint."""
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        t = Texts(texts)
        made = rule_statistics(texts) | {"n_upper": t.per_doc(BYTE_CLASSES["upper"][t.data]), "n_shouts": t.per_doc(BYTE_CLASSES["shout"][t.data])}
        return {name: pa.array(made[name], pa.int64()) for name in STATISTICS}

    return map_texts(docs, "text", compute, T.StructType([T.StructField(n, T.LongType()) for n in STATISTICS]), keep)


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules that reject documents whose ``label`` is 0, from at most ``max_rows`` labelled documents."""
    sample = with_statistics(labelled_sample(docs, labels, label, max_rows), ["doc_id", "label"])
    rows = one_row_each(sample).selectExpr("label", *[f"double({sql}) AS {name}" for name, sql in MEASURES.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns)).reset_index(drop=True)
    return cover(rows[list(MEASURES)].to_numpy(dtype=np.float64), (rows["label"] == 0).to_numpy(), list(MEASURES))


def rejects(rule: Rule) -> Column:
    """Whether ``rule`` rejects a document; needs the columns of ``with_statistics``."""
    return reduce(and_, (c.column() for c in rule.conditions))


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, as one ordered CASE expression."""
    return _first(rules, lambda rule: F.lit(False), F.lit(True))


def fired_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that rejects a document, or NULL."""
    return _first(rules, lambda rule: F.lit(rule.text()), F.lit(None).cast("string"))


def _first(rules: list[Rule], then: Callable[[Rule], Column], otherwise: Column) -> Column:
    if not rules:
        return otherwise
    cases = F.when(rejects(rules[0]), then(rules[0]))
    for rule in rules[1:]:
        cases = cases.when(rejects(rule), then(rule))
    return cases.otherwise(otherwise)
