"""Token alignment against brute force over the tokenizers' own libraries.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from fleetpulse.llm import token_alignment

TEXTS = [None, "", " ", "a", "  two  spaces ", "Überraschung, l'été œuvre 東京 😀\n\n", "<|endoftext|> <s> </s> <0x41> <unk>", "kept▁apart", "\x00\x01 x",
         "aaaa" * 50, "The licence's terms don't apply: 1234567, ok?\tYes\r\n", "é́ 1½ …—"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, byte_file, piece_file):
    import sentencepiece
    from tokenizers import Tokenizer

    letters = token_alignment._byte_letters()
    first = Tokenizer.from_file(byte_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a, bytes_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or b"".join(bytes_a) != b" " + text.encode() or b"".join(bytes_b) != b" " + text.encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = dict(zip(accumulate(map(len, bytes_a)), a)), dict(zip(accumulate(map(len, bytes_b)), b))
        cuts = sorted(ends_a.keys() & ends_b.keys())
        groups = [",".join(str(i) for e, i in ends_a.items() if low < e <= cut) + "|" + ",".join(str(i) for e, i in ends_b.items() if low < e <= cut)
                  for low, cut in zip([0, *cuts], cuts)]
        links.append([(ends_a[c], ends_b[c]) for c in cuts])
        rows.append([len(a), len(b), len(cuts), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    count = Counter(p for x in links for p in x)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    return [(*r[:4], sum(count[p] == best[p[1]] for p in x), sum(count[p] for p in x), r[4]) for r, x in zip(rows, links, strict=True)]


def test_alignment_matches_brute_force(spark, files):
    rng = random.Random(8)
    texts = [*TEXTS, *("".join(rng.choices(["the ", " ", "\n", "Haus", "é", "ing ", "12", "x", "'s ", "日", "…", "▁" if rng.random() < 0.1 else "s"], k=60)) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, pairs string")
    for most in (1_000_000, 100):
        rows = token_alignment.align_tokens(docs, *files, with_groups=True, most_chars=most).toPandas().sort_values("doc_id")
        assert [tuple(r)[1:8] for r in rows.itertuples(index=False)] == brute_force(texts, *files)
    assert rows["groups"].iloc[3].count("|") == rows["n_groups"].iloc[3] == 1


def test_repeated_ids_long_texts_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "x" * 100_000), (3, "word " * 50_000)], "doc_id long, text string")
    rows = token_alignment.align_tokens(docs, *files).toPandas()
    assert len(rows) == 4 and rows["doc_id"].isna().sum() == 2 and (rows["n_a"] > 0).all()
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
