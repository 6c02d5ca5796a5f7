"""Finding stretches of a text that repeat themselves with a fixed period.

A run is a maximal stretch of words in which words one period apart are equal and the
period, the smallest such distance, fits at least twice.  Periods are searched scale by
scale, each scale up to twice as long as the last.  A run of a scale contains a whole
block of it whose copy stands one period later, so every block is slid over the window
that follows.  The sum of squared differences at every distance comes from one
convolution, taken exactly in integers by a number-theoretic transform; where it is
zero the block recurs.  Adjacent blocks that recur at the same distance are joined,
compared word by word and extended to a maximal stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD

WORDS = re.compile(WORD).findall
LEAST = 12  # words of the shortest run
PRIME, ROOT = 998_244_353, 3  # the prime is 119 * 2**23 + 1 and has ROOT as a generator


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of one."""
    root = pow(ROOT, (PRIME - 1) // size * (PRIME - 2 if inverse else 1), PRIME)
    powers = np.ones(max(1, size // 2), np.int64)
    done = 1
    while done < len(powers):
        powers[done : 2 * done] = powers[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, a power of two long; results stand in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a - b) * _powers(2 * half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(count, size)


def _inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _powers(2 * half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], 2)
        half *= 2
    return rows.reshape(count, size) * pow(size, PRIME - 2, PRIME) % PRIME


def recurring_blocks(words: np.ndarray, low: int, lags: int, block: int, cells: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of ``block`` words that recur ``low`` to ``low + lags - 1`` words later, as block numbers and distances.

    Differences are summed modulo a prime, so a match in a great many may be false; callers compare the words.
    """
    span = lags + block - 1
    size = 1 << (span - 1).bit_length()
    count = len(words) // block
    # What follows the end differs from every word.
    values = np.r_[words, np.arange(low + span + block) - (1 << 40)] * 48_271 % PRIME
    squares = np.r_[0, np.cumsum(values * values % PRIME)]
    windows = np.lib.stride_tricks.sliding_window_view(values[low:], span)[::block]
    found = []
    for at in range(0, count, max(1, cells // size)):
        end = min(count, at + max(1, cells // size))
        blocks, following = np.zeros((end - at, size), np.int64), np.zeros((end - at, size), np.int64)
        blocks[:, (-np.arange(block)) % size] = values[at * block : end * block].reshape(-1, block)
        following[:, :span] = windows[at:end]
        products = _inverse(_transform(blocks) * _transform(following) % PRIME)[:, :lags]
        first = np.arange(at, end)[:, None] * block
        later = first + low + np.arange(lags)
        differences = squares[first + block] - squares[first] + squares[later + block] - squares[later] - 2 * products
        i, lag = np.nonzero(differences % PRIME == 0)
        found.append((i + at, lag + low))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _equal_words(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` (after it) on, going forwards or backwards."""
    total, width = 0, 64
    while True:
        if step > 0:
            one, other = words[a + total : a + total + width], words[b + total : b + total + width]
            one = one[: len(other)]
        else:
            one, other = words[max(0, a - total - width) : max(0, a - total)][::-1], words[max(0, b - total - width) : b - total][::-1]
            other = other[: len(one)]
        differ = np.flatnonzero(one != other)
        if len(differ) or len(one) < width:
            return total + int(differ[0] if len(differ) else len(one))
        total, width = total + width, 2 * width


def runs_in(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and ``period`` of all runs of a sequence of word numbers.

    ``words`` holds stretches of the given ``lengths``, longest first, each followed by a number
    that occurs nowhere else, so that no run reaches from one to the next.
    """
    runs: dict[tuple[int, int], int] = {}
    ends = np.cumsum(lengths + 1)
    low, lags, block = 1, 7, 3
    while (fitting := int((lengths >= max(LEAST, 2 * low)).sum())):
        part = words[: ends[fitting - 1]]
        i, lag = recurring_blocks(part, low, lags, block)
        order = np.lexsort((i, lag))
        i, lag = i[order], lag[order]
        first = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(lag) != 0)]) if len(i) else i
        last = np.r_[first[1:], len(i)] - 1 if len(i) else i
        start, end, lag = i[first] * block, (i[last] + 1) * block, lag[first]
        if runs and len(start):
            # A distance that is a multiple of the period of a run around both copies adds nothing.
            known = np.array(sorted((a, z, p) for (a, z), p in runs.items()))
            longest = np.maximum.accumulate(known[:, 1])
            owner = np.maximum.accumulate(np.where(known[:, 1] == longest, np.arange(len(known)), 0))
            at = np.searchsorted(known[:, 0], start, "right") - 1
            inside = (at >= 0) & (longest[at] >= end + lag) & (lag % known[owner[at], 2] == 0)
            start, end, lag = start[~inside], end[~inside], lag[~inside]
        for a, z, q in zip(start.tolist(), end.tolist(), lag.tolist(), strict=True):
            z = min(z, len(part) - q)
            edges = np.flatnonzero(np.diff(np.r_[False, part[a:z] == part[a + q : z + q], False]))
            for u, v in zip(edges[::2], edges[1::2], strict=True):
                begin = a + int(u) - _equal_words(part, a + int(u), a + int(u) + q, -1)
                stop = a + int(v) + q + _equal_words(part, a + int(v), a + int(v) + q, 1)
                if stop - begin >= max(LEAST, 2 * q):
                    runs[begin, stop] = min(q, runs.get((begin, stop), q))
        low = 8 if low == 1 else 2 * low
        lags, block = low, low // 2
    return [(a, z, p) for (a, z), p in runs.items()]


def _recurring_stretches(words: np.ndarray, text: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places (start and length) of stretches in which every word may belong to a run.

    Each word of a run occurs in it twice, so one that occurs once in its stretch splits it.  More
    rounds would only make the search shorter.
    """
    place, stretch = np.arange(len(words)), text
    for _ in range(rounds):
        if not len(place):
            break
        _, number, count = np.unique(stretch * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        keep = count[number] > 1
        place, stretch = place[keep], stretch[keep]
        stretch = np.cumsum(np.r_[False, (np.diff(place) != 1) | (np.diff(stretch) != 0)]) if len(place) else stretch
        long = np.bincount(stretch)[stretch] >= LEAST if len(place) else keep[:0]
        place, stretch = place[long], stretch[long]
    first = np.flatnonzero(np.r_[True, np.diff(stretch) != 0]) if len(place) else place
    return place[first], np.diff(np.r_[first, len(place)])


def runs_of_texts(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: ``start``, ``length`` and ``period``, by start and period."""
    numbers: dict[str, int] = {}
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(sizes.sum()))
    start, length = _recurring_stretches(words, np.repeat(np.arange(len(texts)), sizes))
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    pieces = [x for i, (a, n) in enumerate(zip(start.tolist(), length.tolist(), strict=True)) for x in (words[a : a + n], [-1 - i])]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if pieces:
        begins, text_begins = np.r_[0, np.cumsum(length + 1)], np.r_[0, np.cumsum(sizes)]
        for a, z, p in runs_in(np.concatenate(pieces), length):
            i = int(np.searchsorted(begins, a, "right")) - 1
            at = int(start[i]) + a - int(begins[i])
            text = int(np.searchsorted(text_begins, at, "right")) - 1
            found[text].append((at - int(text_begins[text]), z - a, p))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def find_runs(docs: DataFrame, group_words: int = 200_000) -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and
    period) and ``collapsed``, the text's words without the repeats: of each run its first period stays.

    Texts are searched together in groups of about ``group_words`` words, which bounds memory and never
    changes a result.  A null text has no runs and collapses to an empty one; repeated rows and ids each
    keep their row; further columns are ignored.
    """

    def describe(ids: list, texts: list[list[str]]) -> pd.DataFrame:
        rows = []
        for words, runs in zip(texts, runs_of_texts(texts), strict=True):
            if runs:
                gone = np.zeros(len(words) + 1, np.int64)
                for start, length, period in runs:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                words = np.array(words, object)[np.cumsum(gone[:-1]) == 0]
            rows.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], " ".join(words)))
        return pd.DataFrame({"doc_id": pd.Series(ids, dtype=object), "runs": [r for r, _ in rows], "collapsed": [c for _, c in rows]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(WORDS(text or ""))
                held += len(texts[-1])
                if held >= group_words:
                    yield describe(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield describe(ids, texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        search, f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``n_runs``, its longest run (``start``, ``length``, ``period`` and
    ``exponent_milli``, a thousand times the repeats; ties go to the first, then the shortest period; null
    without runs), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return (find_runs(docs, **options).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
                    (-F.col("longest.short")).alias("period"),
                    F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
