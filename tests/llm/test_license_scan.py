"""Licence phrases against brute force, and edited notices.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from fleetpulse.llm import license_scan

DOCS = "doc_id long, text string, label string, key string, n_words int"


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x", "k", 7) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def expected(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for label, phrase in license_scan.PHRASES for w in [phrase.split()]
              for i in range(len(words)) if words[i : i + len(w)] == w]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    pool = ["under", "the", "MIT", "license", "License,", "apache", "version", "2", "2.0", "cc", "CC-BY-NC", "by", "nc", "é", "\n", "x\x00y", "İ", "K"]
    texts = [None, "", " ", "cc by nc", "under the mit license", "CC BY NC", "cc by nc " * 4000, "cc by licenſe nc", "under the mit K license"]
    texts += [" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(200)]
    texts += texts[:60]
    rows = license_scan.license_labels(table(spark, texts)).toPandas().sort_values("doc_id")
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows.itertuples(), strict=True):
        got = [row.n_words, row.n_base, *(None if x != x else x for x in (row.first_word, row.last_word)), row.base_labels]
        assert tuple(got) == expected(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_an_edited_notice_is_found_and_a_related_one_is_not(spark):
    mit = dict(license_scan.NOTICES)["mit"]
    edited = "Copyright. " + mit.replace("free of charge", "entirely free of any charge").upper()
    texts = [edited, "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "software with permission to use it",
             "under the terms of the GNU Lesser General Public License", " ".join(reversed(mit.split()))]
    rows = {r["doc_id"]: r for r in license_scan.license_labels(table(spark, texts)).collect()}
    assert [rows[i]["labels"] for i in range(5)] == ["mit", "cc-by-nc", "", "lgpl", ""]
    assert rows[0]["base_labels"] == "" and 0.8 <= rows[0]["score"] < 1


def test_repeated_missing_and_absent_rows(spark):
    docs = table(spark, ["cc by nc", "cc by nc", None], [None, None, 4])
    assert sorted((r["doc_id"] or 0, r["n_base"]) for r in license_scan.license_labels(docs).collect()) == [(0, 1), (0, 1), (4, 0)]
    assert license_scan.license_labels(docs.limit(0)).count() == 0
