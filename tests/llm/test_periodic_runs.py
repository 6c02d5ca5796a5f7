"""Periodic runs against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from fleetpulse.llm import periodic_runs


def brute_force(words):
    """Every run, found by comparing all words at every distance."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(12, 2 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted(((a, z - a, q) for (a, z), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(3)
    texts = [[], ["a"] * 11, ["a"] * 12, ["a"] * 500, ["a", "b"] * 9, [str(i) for i in range(40)] * 2, [str(i) for i in range(40)] * 3 + ["7"]]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abcxyz") for _ in range(rng.randint(1, 70))]
            words += (unit * 6)[: rng.randint(len(unit), 5 * len(unit))]
            words += [rng.choice("abc") for _ in range(rng.randint(0, 6))]
        texts.append(words)
    return texts


def test_runs_match_brute_force():
    texts = made_up_texts()
    expected = [brute_force(t) for t in texts]
    assert periodic_runs.runs_of_texts(texts) == expected
    assert [periodic_runs.runs_of_texts([t])[0] for t in texts] == expected
    assert sum(map(len, expected)) > 100


def test_transform_finds_every_recurring_block():
    words = np.random.default_rng(1).integers(0, 3, 300)
    i, lag = periodic_runs.recurring_blocks(words, 8, 8, 4)
    expected = {(b, q) for b in range(75) for q in range(8, 16) if np.array_equal(words[4 * b : 4 * b + 4], words[4 * b + q : 4 * b + q + 4])}
    assert set(zip(i.tolist(), lag.tolist(), strict=True)) == expected


def test_report_and_collapsed_texts(spark):
    texts = [None, "", "x " * 30, "one two three " + "a b c " * 10 + "end", "no repeats here"]
    docs = spark.createDataFrame([(i, t, 5, "r") for i, t in enumerate(texts)] + [(None, texts[3], 5, "r")], "doc_id long, text string, period int, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs.run_report(docs, group_words=4).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(rows) == 6
    assert tuple(rows[3])[1:] == (1, 3, 30, 3, 10_000, sha("3,30,3\n"), sha("one two three a b c end"))
    assert tuple(rows[None])[1:] == tuple(rows[3])[1:]
    assert tuple(rows[2])[1:6] == (1, 0, 30, 1, 30_000) and rows[2]["collapsed_sha256"] == sha("x")
    assert tuple(rows[0])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_very_long_text_of_one_word():
    assert periodic_runs.runs_of_texts([["a"] * 300_000]) == [[(0, 300_000, 1)]]
