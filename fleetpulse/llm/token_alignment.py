"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text cut the same bytes.  An as-of merge finds for the start of
every token the other side's token that covers it; both directions together give all pairs
that overlap.  Where the two tokens of a pair end together a group ends: the smallest
stretches of tokens on either side that stand for the same bytes.  Pairs that end together
are also counted over the corpus, which tells for a token its usual counterpart.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary from a ``tokenizers`` file; special tokens are left out."""

    def __init__(self, text: str):
        spec, letters = json.loads(text), _byte_letters()
        special = {t["id"] for t in spec.get("added_tokens", ()) if t["special"]}
        split = spec["pre_tokenizer"] or {}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][a + b] for a, b in merges]
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or order != sorted(order):
            raise ValueError("this vocabulary isn't a plain byte-level one in the order of its merges")
        self.ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.bytes[i] = token
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece vocabulary, which adds the space in front of a text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _spans(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """The tokens of several texts set one behind the other: text, id, first byte and end."""
    flat = np.fromiter((i for x in ids for i in x), np.int64, sum(map(len, ids)))
    end = np.cumsum(lengths[flat])
    return pd.DataFrame({"text": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat, "start": end - lengths[flat], "end": end})


def overlapping(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Row numbers ``a`` and ``b`` of all tokens that share a byte, in the order of the text."""
    a, b = (x[["text", "start"]].assign(row=np.arange(len(x))) for x in (a, b))
    of_a = pd.merge_asof(a, b, on="start", by="text", suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b, a, on="start", by="text", suffixes=("_b", "_a"), allow_exact_matches=False)
    # Tokens that start together are found from both sides; the second search leaves them out.
    starts_inside = ~b["start"].isin(a["start"])
    pairs = pd.concat([of_a[["start", "row_a", "row_b"]], of_b.loc[starts_inside, ["start", "row_a", "row_b"]]])
    return pairs.sort_values("start", kind="stable").rename(columns={"row_a": "a", "row_b": "b"})[["a", "b"]].astype(np.int64)


def _listed(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, names: np.ndarray) -> str:
    """The groups of one text as ``a1,a2|b1;a3|b2,b3``; ``names`` holds every id followed by a comma, a bar and a semicolon."""
    out = np.empty(len(a) + len(b), object)
    ends_a, ends_b = np.r_[np.diff(group_a) > 0, True], np.r_[np.diff(group_b) > 0, True]
    out[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = names[np.where(ends_a, 1, 0), a]
    out[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = names[np.where(ends_b, 2, 0), b]
    return "".join(out)[:-1]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool = False, most_chars: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens that end
    together), ``n_best`` and ``count_sum``, ``groups_sha256``, and on demand ``groups``, ids as ``a1,a2|b1;a3|b2,b3``.

    Token ids of a pair are counted over all links of the corpus.  ``count_sum`` adds up the counts of a
    document's links, ``n_best`` says for how many no other ``a`` is linked to their ``b`` more often.

    A document whose text is null or empty, or which either vocabulary can't reproduce byte for byte, has no
    tokens: zeros and empty strings.  Texts are aligned together up to ``most_chars``, which bounds memory.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        # Two vocabulary files, whatever the size of the input.
        files = context.broadcast((f.read(), g.read()))
    ones, others = ByteTokens(files.value[0]), PieceTokens(files.value[1])
    width, longest = len(others.bytes), sum(map(len, ones.bytes)) + sum(map(len, others.bytes))
    pair_type = "int" if len(ones.bytes) * width < 1 << 31 else "bigint"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        lengths = [np.array([len(x) for x in side.bytes]) for side in sides]
        most = max(map(len, lengths))
        names = np.array([[f"{i}{end}" for i in range(most)] for end in ",|;"], object)

        def rows(part: pd.DataFrame) -> pd.DataFrame:
            texts = [t or "" for t in part["text"]]
            ids = [side.encode(texts) for side in sides]
            for i, t in enumerate(texts):
                whole = b" " + t.encode()
                if not t or any(b"".join(map(side.bytes.__getitem__, found[i])) != whole for side, found in zip(sides, ids, strict=True)):
                    ids[0][i] = ids[1][i] = []
            a, b = (_spans(found, length) for found, length in zip(ids, lengths, strict=True))
            pairs = overlapping(a, b)
            links = pairs[a["end"].to_numpy()[pairs["a"]] == b["end"].to_numpy()[pairs["b"]]]
            cuts = a["end"].to_numpy()[links["a"]]
            group_a, group_b = np.searchsorted(cuts, a["end"]), np.searchsorted(cuts, b["end"])
            pair = a["id"].to_numpy()[links["a"]] * width + b["id"].to_numpy()[links["b"]]
            edges = [np.searchsorted(x, np.arange(len(texts) + 1)) for x in (a["text"], b["text"], a["text"].to_numpy()[links["a"]])]
            out = []
            for i in range(len(texts)):
                (p, q), (r, s), (u, v) = ((e[i], e[i + 1]) for e in edges)
                groups = _listed(a["id"].to_numpy()[p:q], b["id"].to_numpy()[r:s], group_a[p:q], group_b[r:s], names) if q > p else ""
                digest = hashlib.sha256(groups.encode()).hexdigest() if q > p else ""
                out.append((q - p, s - r, v - u, digest, groups if with_groups else "", pair[u:v]))
            table = pd.DataFrame(out, columns=["n_a", "n_b", "n_links", "groups_sha256", "groups", "pairs"])
            return pd.concat([part[["doc_id"]].reset_index(drop=True), table], axis=1)

        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // most_chars
            for _, part in batch.groupby(size):
                yield rows(part)

    shape = f"doc_id bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, groups string, pairs array<{pair_type}>"
    aligned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(align, shape), "alignment")

    # Of two tokens that end together one ends with the other, so there are no more pairs than the
    # vocabularies have bytes, and their counts fit the driver and every task.
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy(F.col("pair").cast("long").alias("pair")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    if len(counts) > longest:
        raise ValueError("more pairs than two vocabularies can have")
    pair, n = (counts[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    best = np.zeros(width, np.int64)
    np.maximum.at(best, pair % width, n)
    known = context.broadcast((pair, n, n == best[pair % width]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n, is_best = known.value
        for batch in batches:
            at = [np.searchsorted(pair, x) for x in batch.pop("pairs")]
            yield batch.assign(n_best=[int(is_best[x].sum()) for x in at], count_sum=[int(n[x].sum()) for x in at])

    counted = aligned.mapInPandas(count, shape.rsplit(",", 1)[0] + ", n_best bigint, count_sum bigint")
    return counted.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256",
                          *["groups"] * with_groups)
