"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees find which statistics part good texts from bad ones. Every path in
them is a rule, a conjunction of bounds. A logistic model with a lasso penalty
then weighs the rules and drops most. What remains is one column
expression, so scoring needs neither Python nor the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.columns import let

# Labelled rows that the model is fitted on, taken by the hash of their id.
SAMPLE_ROWS = 20_000

TREES = 24
DEPTH = 3
LEAST_LEAF = 10
PENALTY = 0.002
STEPS = 400

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#$%&*|!<>{}[]=_~^@+\\/"
DIGITS = "0123456789"

# A rule is a set of bounds: (statistic, whether above it, bound).
Rule = frozenset[tuple[str, bool, float]]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; those of a null text are those of an empty one."""
    text = F.coalesce(text, F.lit(""))
    share = lambda signs: 1 - F.length(F.translate(text, signs, "")) / F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    count = F.regexp_count(text, F.lit(r"\S+"))
    distinct = lambda parts: let(parts, lambda p: F.size(F.array_distinct(p)) / F.size(p))
    return {"stat_symbols": share(SYMBOLS), "stat_upper": share(UPPER_CASE), "stat_digits": share(DIGITS),
            "stat_words": F.log1p(count.cast("double")), "stat_word_length": F.length(text) / F.greatest(count, F.lit(1)),
            "stat_distinct_words": distinct(words), "stat_distinct_lines": distinct(lines)}


STATISTICS = ("stat_symbols", "stat_upper", "stat_digits", "stat_words", "stat_word_length", "stat_distinct_words",
              "stat_distinct_lines")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and what a text scores by none of them."""

    base: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """The chance of label 1 of a text; its statistics are worked out once for all rules."""
        return let(F.struct(*(c.alias(n) for n, c in text_statistics(text).items())), self.score_of)

    def score_of(self, statistics: Column) -> Column:
        """The same from a struct of statistics."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            holds = F.lit(True)
            for name, above, bound in sorted(rule):
                holds &= (statistics[name] > bound) if above else (statistics[name] <= bound)
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def best_split(values: np.ndarray, target: np.ndarray) -> tuple[float, int, float]:
    """Gain, statistic and bound of the split that leaves the least squared error."""
    found = (0.0, -1, 0.0)
    mean, n = target.mean(), len(target)
    for column in range(values.shape[1]):
        order = np.argsort(values[:, column], kind="stable")
        ranked = values[order, column]
        left = np.arange(1, n)
        beyond = np.cumsum(target[order] - mean)[:-1]
        gain = beyond ** 2 * n / (left * (n - left))
        gain[(ranked[1:] == ranked[:-1]) | (np.minimum(left, n - left) < LEAST_LEAF)] = 0
        at = int(gain.argmax()) if len(gain) else 0
        if len(gain) and gain[at] > found[0] + 1e-9:
            found = (float(gain[at]), column, float((ranked[at] + ranked[at + 1]) / 2))
    return found


def grow(values: np.ndarray, target: np.ndarray, rule: Rule, rules: set[Rule], everywhere: np.ndarray,
         inside: np.ndarray, out: np.ndarray) -> None:
    """Split a node, note the rules of both sides, and write the leaves' means to ``out``.

    ``values`` and ``target`` are the rows that the tree learns from; ``inside`` marks the rows of
    ``everywhere`` that belong to the node.
    """
    gain, column, bound = best_split(values, target) if len(rule) < DEPTH and len(target) > 1 else (0, -1, 0)
    if column < 0:
        out[inside] = target.mean()
        return
    for above in (False, True):
        side = frozenset({*rule, (STATISTICS[column], above, bound)})
        rules.add(side)
        own = (values[:, column] > bound) == above
        grow(values[own], target[own], side, rules, everywhere, inside & ((everywhere[:, column] > bound) == above), out)


def tree_rules(values: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Rules of trees that each correct the ones before, on a random half of the rows."""
    chance = np.random.default_rng(0)
    rules: set[Rule] = set()
    total = np.zeros(len(labels))
    for _ in range(TREES):
        rows = chance.random(len(labels)) < 0.5
        if not rows.any():
            continue
        missed = labels - 1 / (1 + np.exp(-total))
        step = np.zeros(len(labels))
        grow(values[rows], missed[rows], frozenset(), rules, values, np.ones(len(labels), bool), step)
        total += 2 * step
    return sorted(rules, key=lambda rule: (len(rule), sorted(rule)))


def lasso(held: np.ndarray, labels: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Base and weights of a penalised logistic model, by accelerated proximal steps; the base is free."""
    design = np.column_stack([np.ones(len(labels)), held])
    rate = 4 * len(labels) / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    free = np.append(0.0, np.full(held.shape[1], penalty))
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(STEPS):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - labels) / len(labels)
        moved = ahead - rate * slope
        following = np.sign(moved) * np.maximum(np.abs(moved) - rate * free, 0)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = following + (momentum - 1) / grown * (following - weights)
        weights, momentum = following, grown
    return float(weights[0]), weights[1:]


def fit_rules(values: np.ndarray, labels: np.ndarray) -> RuleModel:
    """A model from rows of statistics and their labels, 0 or 1. With one kind of label, a constant near it."""
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return RuleModel(float(np.log(share / (1 - share))), {})
    rules = tree_rules(values, labels)
    at = {name: column for column, name in enumerate(STATISTICS)}
    held = np.array([np.all([(values[:, at[name]] > bound) == above for name, above, bound in rule], axis=0)
                     for rule in rules], float).reshape(len(rules), len(labels)).T
    base, weights = lasso(held, labels, PENALTY)
    return RuleModel(base, {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6})


def is_held_out(doc_id: Column) -> Column:
    """Documents kept from learning: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> RuleModel:
    """Fit on at most ``most`` labelled documents that aren't held out. Null labels are no labels."""
    sample = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = known.select("quality", *(c.cast("double").alias(n) for n, c in text_statistics(F.col("text")).items())).toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["quality"].to_numpy(float))


def with_quality(documents: DataFrame, model: RuleModel, score: str = "score") -> DataFrame:
    """Add the score of each whole text, from 0 to 1; null and empty texts have that of no words.

    A column that already has the name ``score`` is replaced.
    """
    kept = [name for name in documents.columns if name.lower() != score.lower()]
    return documents.select(*kept, model.score(F.col("text")).alias(score))


def quality_scores(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Score every document with a model learned from the labels that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
