"""A quality classifier of weighted rules over text statistics.

Boosted trees suggest rules: the conditions on the way to each of their nodes.  A
lasso logistic regression keeps the few that matter, and the result is one Spark
column expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import word_count
from .learning import boost, held_out, labelled_sample, lasso_logistic, tidy

#: Statistics that rules may use.  Counts are per word; a text without words has zeros.
#: None of them drifts with a text's length, so very long texts are judged like others.
STATISTICS = ("word_length", "capitals", "exclamations", "symbols", "digits", "stops", "doubled_words", "repeated_lines")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` of a text as one struct column ``stat``; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("stat", F.struct(
        word_count(whole).alias("n"), F.length(whole).alias("chars"),
        F.split(whole, "\n").alias("lines"),
        *(F.regexp_count(whole, F.lit(p)).alias(name) for name, p in (
            ("capitals", r"\p{Lu}"), ("exclamations", "[!?]"), ("symbols", r"[#*$%&|<>{}=~^_@+\\]"), ("digits", r"\p{Nd}"), ("stops", r"[.,;:]"),
            ("doubled", r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++\1(?![^\x20\x09-\x0D])")))))
    s, n = F.col("stat"), F.greatest(F.lit(1), F.col("stat.n"))
    rates = {"word_length": s["chars"] / n, "capitals": s["capitals"] / n, "exclamations": s["exclamations"] / n,
             "symbols": s["symbols"] / n, "digits": s["digits"] / n, "stops": s["stops"] / n, "doubled_words": s["doubled"] / n,
             "repeated_lines": 1 - F.size(F.array_distinct(s["lines"])) / F.size(s["lines"])}
    return counted.withColumn("stat", F.struct(*(rates[k].cast("double").alias(k) for k in STATISTICS)))


def condition(path: tuple[tuple[int, bool, float], ...], statistics: tuple[str, ...], of: Column) -> Column:
    """A conjunction of thresholds as a Spark condition."""
    tests = (of[statistics[f]] > cut if above else of[statistics[f]] <= cut for f, above, cut in path)
    return reduce(lambda a, b: a & b, tests)


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[tuple[tuple[tuple[int, bool, float], ...], float]]

    def column(self, stat: Column) -> Column:
        """The probability of label 1."""
        votes = (F.when(condition(path, STATISTICS, stat), F.lit(w)).otherwise(F.lit(0.0)) for path, w in self.rules)
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, votes, F.lit(self.intercept))))


def covered(x: np.ndarray, path: tuple[tuple[int, bool, float], ...]) -> np.ndarray:
    return np.logical_and.reduce([x[:, f] > cut if above else x[:, f] <= cut for f, above, cut in path])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Rules and weights from statistics and 0/1 labels; without both labels a constant."""
    start, grown = boost(x, y, trees, depth, rate=0.3, share=0.5)
    paths = list(dict.fromkeys(tidy(p) for t in grown for p in t.paths()))
    columns = [covered(x, p) for p in paths]
    different = {c.tobytes(): i for i, c in reversed(list(enumerate(columns)))}  # of rules that cover the same rows, one
    paths = [paths[i] for i in sorted(different.values())]
    if not paths:
        return RuleEnsemble(start, [])
    b, w = lasso_logistic(np.stack([covered(x, p) for p in paths], 1).astype(float), y, penalty)
    return RuleEnsemble(float(b), [(p, float(v)) for p, v in zip(paths, w, strict=True) if abs(v) > 1e-3])


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> RuleEnsemble:
    """Fit on at most ``most`` labelled documents; without any, every score is one half."""
    rows = with_statistics(labelled_sample(docs, labels, "quality", most)).select("stat.*", "label").toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: RuleEnsemble, good: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("stat")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good).cast("int"))


def good_documents(docs: DataFrame, model: RuleEnsemble, good: float = 0.7) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    rows = with_statistics(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")))
    # A filter on a generated column isn't pushed below the statistics, which it would compute anew for every rule.
    scored = rows.select("row", F.explode(F.array(model.column(F.col("stat")))).alias("score"))
    return scored.where(F.col("score") >= good).select("row.*")
