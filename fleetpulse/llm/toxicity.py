"""Toxicity scores from boosted trees over a few dense features.

The features are the density of words from a lexicon, how near they stand to a second
person, and the rates of capitals, exclamations and disguised words.  The lexicon is
learned as well: word beginnings that labelled toxic texts have far more often than
others.  Isotonic regression on rows that the trees haven't seen turns their output
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .learning import Tree, boost, held_out, isotonic, labelled_sample, sigmoid

WORDS = re.compile(r"\w+(?:['’@$*!.\-]\w+)*").findall
LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][\d@$*!]+[^\W\d_]|^(?:\w[.\-*]){2,}\w$")
LEET = str.maketrans("013457@$!", "oieastasi")
#: Second-person words of the languages at hand.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer sie ti tú tus usted ustedes vosotros vuestro".split())
SHORTEST, LONGEST, NEAR = 4, 9, 5
FEATURES = ("log_words", "strong_density", "strong_count", "weak_density", "weak_count", "near_second_person", "capitals", "exclamations", "disguised")


def beginnings(word: str) -> list[str]:
    return [word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)]


def plain(word: str) -> str:
    """Lower case, with digits and signs inside a word read as the letters they stand for."""
    word = word.lower()
    return word if word.isalpha() else re.sub(r"[\W_]+", "", word.translate(LEET))


def learn_lexicon(texts: list[str], toxic: np.ndarray, most: int = 5_000) -> dict[str, int]:
    """Word beginnings that mark toxic texts: 2 for strong ones, 1 for weak ones.

    At most ``most`` of them, those in the most toxic texts first.
    """
    with_it, without = Counter(), Counter()
    for text, bad in zip(texts, toxic, strict=True):
        (with_it if bad else without).update({b for w in set(WORDS(text or "")) for b in beginnings(plain(w))})
    n, m = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    odds = {b: (c / n) / ((without[b] + 0.5) / m) for b, c in with_it.most_common() if c >= max(3, 0.01 * n)}
    return {b: 2 if o >= 30 else 1 for b, o in [(b, o) for b, o in odds.items() if o >= 5][:most]}


class FeatureReader:
    """The ``FEATURES`` of texts; ``known`` remembers each distinct word's class and is emptied when full."""

    def __init__(self, lexicon: dict[str, int], most: int = 500_000):
        self.lexicon, self.most, self.known = lexicon, most, {}

    def _class(self, word: str) -> int:
        """0 none, 1 weak, 2 strong, 4 second person; 8 is added for a disguised word."""
        word_ = plain(word)
        kind = max((self.lexicon.get(b, 0) for b in beginnings(word_)), default=0) or 4 * (word_ in SECOND_PERSON)
        return kind + 8 * bool(DISGUISED.search(word))

    def read(self, text: str | None) -> tuple[float, ...]:
        words = WORDS(text or "")
        if not words:
            return (0.0,) * len(FEATURES)
        if len(self.known) > self.most:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = self._class(w)
        kinds, n = np.fromiter(map(self.known.__getitem__, words), np.int8, len(words)), len(words)
        strong, weak, second = (np.flatnonzero(kinds & 7 == k) for k in (2, 1, 4))
        near = 0
        if len(second) and len(strong):
            at = np.searchsorted(second, strong)
            gap = np.minimum(np.abs(second[np.minimum(at, len(second) - 1)] - strong), np.abs(second[np.maximum(at - 1, 0)] - strong))
            near = int((gap <= NEAR).sum())
        return (np.log1p(n), len(strong) / n, len(strong), len(weak) / n, len(weak), near / n,
                sum(map(str.isupper, text)) / len(text), (text.count("!") + text.count("?")) / n, int((kinds >= 8).sum()) / n)


@dataclass
class ToxicityModel:
    lexicon: dict[str, int]
    start: float
    trees: list[Tree]
    points: tuple[np.ndarray, np.ndarray]

    def raw(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.start + sum((t.predict(x) for t in self.trees), np.zeros(len(x))))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability; without calibration rows the trees' own."""
        raw = self.raw(x)
        return np.interp(raw, *self.points) if len(self.points[0]) else raw


def fit(texts: list[str], toxic: np.ndarray, trees: int = 60, depth: int = 3, seed: int = 5) -> ToxicityModel:
    """A third of the rows gives the lexicon, a third the trees and a third the calibration, and
    in a second turn the first two swap, so that trees meet densities of words not picked on their own rows."""
    part = np.random.default_rng(seed).integers(0, 3, len(texts))
    rows = lambda k: [t for t, p in zip(texts, part, strict=True) if p == k]
    first, second = (learn_lexicon(rows(k), toxic[part == k]) for k in (0, 1))
    features = lambda lexicon, k: np.array([FeatureReader(lexicon).read(t) for t in rows(k)], float).reshape(-1, len(FEATURES))
    x, y = np.concatenate([features(first, 1), features(second, 0)]), np.concatenate([toxic[part == 1], toxic[part == 0]]).astype(float)
    start, grown = boost(x, y, trees, depth, rate=0.15)
    model = ToxicityModel(first | {b: max(k, first.get(b, 0)) for b, k in second.items()}, start, grown, (np.array([]), np.array([])))
    if len(calibration := features(model.lexicon, 2)):
        model.points = isotonic(model.raw(calibration), toxic[part == 2])
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000, most_chars: int = 50_000_000) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents that together have at most ``most_chars`` characters.

    They are taken in the order of their ids' hashes; a text that no longer fits is passed over.
    """
    rows, texts, toxic, held = labelled_sample(docs, labels, "toxic", most), [], [], 0
    for row in rows.orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        size = len(row["text"] or "")
        if held + size > most_chars:
            continue
        held += size
        texts.append(row["text"] or "")
        toxic.append(row["label"] == 1)
    return fit(texts, np.array(toxic, bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, bad: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document; a text without
    words has all features at zero."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = FeatureReader(model.lexicon)
        for b in batches:
            x = np.array([reader.read(t) for t in b["text"]], float).reshape(-1, len(FEATURES))
            yield b[["doc_id", "held_out"]].assign(score=model.score(x))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInPandas(score, f"doc_id {id_type}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= bad).cast("int")))
