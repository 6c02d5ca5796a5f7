"""The whole corpus pipeline against a plain one on a small corpus that is made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

import corpus_pipeline

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_corpus():
    """Rows of (doc_id, text, source, good): prose, copies with other white space, near copies and strings of symbols."""
    rng, rows = random.Random(4), []
    names = [f"{a}{b}{c}" for a in ("bar", "mel", "tor", "sin", "lu") for b in ("an", "ile", "o", "eta") for c in ("", "s", "ra", "den", "ly")]
    for i in range(240):
        source = "a" if i % 8 == 0 else "b" if i % 2 else None
        if i % 4 == 3:
            rows.append((i, " ".join("#$%|<>*&"[rng.randrange(8)] * rng.randint(2, 9) for _ in range(rng.randint(60, 90))), source, 0))
            continue
        old = rng.choice([r for r in rows if r[3]]) if i > 40 and i % 5 == 0 else None
        words = old[1].split() if old else [rng.choice(names) for _ in range(rng.randint(60, 90))]
        if old and i % 10:
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, ("\n " if old else " ").join(words), source, 1))
    return rows


def without_copies(rows):
    """Of rows that chains of equal or near-equal texts connect, the first."""
    def shingles(text):
        words = WORD.findall(text)
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets, first = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and first[a] != first[b]:
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = [new if f == old else f for f in first]
    return [r for i, r in enumerate(rows) if first[i] == i]


def targets(sizes):
    """Words per source for weights 5, 2, 1, at most three times its size; ``sizes`` is in the order of the sources."""
    weights, capped = dict(zip(sizes, (5, 2, 1), strict=True)), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        found = {s: 3 * sizes[s] if s in capped else left * w / open_weight for s, w in weights.items()}
        over = {s for s in sizes if found[s] > 3 * sizes[s]}
        if not over:
            return found
        capped |= over


def test_pipeline_matches_a_plain_one(spark, scratch):
    import sentencepiece

    rows = made_up_corpus()
    spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string").write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([(r[0], r[3], 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(str(scratch / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(scratch)).toPandas()

    kept = {r[0]: r for r in without_copies([r for r in rows if r[3]])}
    assert len(kept) < sum(r[3] for r in rows)
    assert set(got["doc_id"]) <= set(kept)
    size = {i: len(WORD.findall(r[1])) for i, r in kept.items()}
    sizes = {s: sum(size[i] for i, r in kept.items() if r[2] == s) for s in ("a", "b", None)}
    for source, target in targets(sizes).items():
        taken = sum(size[i] for i in got["doc_id"] if kept[i][2] == source)
        assert abs(taken - target) <= max(size.values())
    assert got["doc_id"].value_counts().max() <= 3

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in got.itertuples():
        ids = library.encode(kept[row.doc_id][1], add_bos=True, add_eos=True)
        assert list(row.ids) == ids
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
