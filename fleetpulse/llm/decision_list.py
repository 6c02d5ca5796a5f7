"""Quality rules learned from labelled text statistics.

Sequential covering writes a decision list: a rule grows by the threshold that best
separates the bad texts still uncovered, is pruned on rows it wasn't grown on, and is
kept while it is right there.  The ordered rules become one Spark conditional
expression, which anyone can read and edit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD
from .learning import labelled_sample, tidy
from .quality import condition, covered

WORDS = re.compile(WORD).findall
SYMBOLS = re.compile(r"[#*$%&|<>]").findall
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_distinct_words", "n_doubled_words")
RATES = ("word_length", "symbols", "dup_lines", "repeat_words", "capitals", "exclamations", "distinct_words", "doubled_words")
WINDOW, BLOCK = 8, 64


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; null or a text without words has zeros.

    ``n_repeat_words`` counts words inside windows of eight words that occur again in the text;
    ``n_distinct_words`` counts anew in each block of 64 words, so it doesn't fade in long texts.
    """
    words = WORDS(text or "")
    if not words:
        return (0, 0, len(SYMBOLS(text or "")), *(0,) * (len(COUNTS) - 3))
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeated = 0
    if len(words) >= WINDOW:
        # Numbering pairs, then fours, then eights compares whole windows exactly.
        code = ids
        for step in (1, 2, 4):
            _, code = np.unique(code[:-step] * (len(words) + 1) + code[step:], return_inverse=True)
        again = np.flatnonzero(np.bincount(code)[code] > 1)
        edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1)[: len(words) + 1]
        repeated = int((np.cumsum(edges) > 0).sum())
    lines = [line for line in text.split("\n") if WORDS(line)] if "\n" in text else [text]
    return (len(words), sum(map(len, words)), len(SYMBOLS(text)), len(lines) - len(set(lines)), repeated,
            sum(map(str.isupper, text)), text.count("!") + text.count("?"), 
            len(np.unique(np.arange(len(words)) // BLOCK * len(numbers) + ids)), int((ids[1:] == ids[:-1]).sum()))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column ``text``) without the text, with the ``COUNTS`` and their ``rate`` per word."""
    rest = [f for f in docs.schema if f.name != "text"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([text_counts(t) for t in b["text"]], columns=COUNTS, index=b.index)
            yield pd.concat([b[[f.name for f in rest]], found], axis=1)

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rest), *(f"{c} bigint" for c in COUNTS)])
    n = F.greatest("n_words", F.lit(1))
    rates = dict(zip(RATES, ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_distinct_words", "n_doubled_words"), strict=True))
    return docs.mapInPandas(count, schema).withColumn("rate", F.struct(*((F.col(c) / n).alias(r) for r, c in rates.items())))


def _best_test(x: np.ndarray, bad: np.ndarray, cuts: int = 64) -> tuple[float, tuple[int, bool, float] | None]:
    """The threshold with the largest information gain for the bad rows it keeps."""
    before, best = np.log2(max(bad.mean(), 1e-9)), (0.0, None)
    for f in range(x.shape[1]):
        values = np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts), method="nearest"))
        for cut in (values[1:] + values[:-1]) / 2:
            for above in (True, False):
                kept = x[:, f] > cut if above else x[:, f] <= cut
                if (hits := (kept & bad).sum()) >= 3:
                    gain = hits * (np.log2(hits / kept.sum()) - before)
                    if gain > best[0] + 1e-9:
                        best = gain, (f, above, float(cut))
    return best


def learn_list(x: np.ndarray, bad: np.ndarray, most_rules: int = 12, precision: float = 0.9, seed: int = 3) -> list[tuple[tuple[int, bool, float], ...]]:
    """Conjunctions that mark bad rows, in the order found; none if nothing can be told apart."""
    grow = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left, rules = np.ones(len(x), bool), []
    value = lambda path, rows: ((c := covered(x[rows], path)) & bad[rows]).sum() / max(1, c.sum()) if path else 0.0
    while len(rules) < most_rules and (left & grow & bad).sum() >= 3:
        path, rows = (), np.flatnonzero(left & grow)
        while len(path) < 5 and not bad[rows].all():
            _, test = _best_test(x[rows], bad[rows])
            if test is None:
                break
            path, rows = (*path, test), rows[covered(x[rows], (test,))]
        held = np.flatnonzero(left & ~grow)
        while len(path) > 1 and value(path[:-1], held) >= value(path, held):
            path = path[:-1]
        if not path or value(path, held) < precision:
            break
        rules.append(tidy(path))
        left &= ~covered(x, path)
    return rules


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> list[tuple[tuple[int, bool, float], ...]]:
    """Learn the list from at most ``most`` labelled documents."""
    rows = with_counts(labelled_sample(docs, labels, "quality", most)).select("rate.*", "label").toPandas()
    return learn_list(rows[list(RATES)].to_numpy(float), rows["label"].to_numpy() == 0)


def verdict(rules: list[tuple[tuple[int, bool, float], ...]], rate: Column) -> Column:
    """The number of the first rule that marks a text as bad, or 0."""
    chain = [(condition(path, RATES, rate), F.lit(i)) for i, path in enumerate(rules, 1)]
    return F.lit(0) if not chain else reduce(lambda c, r: c.when(*r), chain[1:], F.when(*chain[0])).otherwise(0)


def judge_documents(docs: DataFrame, rules: list[tuple[tuple[int, bool, float], ...]]) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: under 20 words, or over 30% of them in repeated windows.  ``rule`` is
    the learned rule that the text breaks, 0 if none.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (with_counts(docs.select("doc_id", "text")).withColumn("base_failed", failed).withColumn("rule", verdict(rules, F.col("rate")))
            .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule"))
