"""Similarity join of documents by the Jaccard similarity of their word n-grams.

A forest of prefix tries finds candidates: each tree has a row of minimum hashes for every
text, its path.  All trees are climbed together from the leaves, one hash at a time, until
pairs at the threshold meet in some tree with the target recall; since that depends on the
threshold alone, all paths are cut at one level, and two texts meet where they share what is left.
What meets is joined to candidate groups, and inside these every pair is verified exactly.
Large groups are cut into bounded blocks along the sorted paths, and two blocks are compared
only if texts of theirs meet, so neither a task nor the output grows with the square of a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, stored
from .components import connected_components
from .exact_dedup import normalised

WORDS = re.compile(WORD).findall


class WordHashes(dict):
    """Hashes of words, each computed once; emptied by the caller when it grows too large."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes, n: int = 5) -> np.ndarray:
    """Distinct hashes of the word n-grams; a shorter text is one n-gram, a text without words has none."""
    words = WORDS(text)
    if len(hashes) > 500_000:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(h))
    if not width:
        return h
    total = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - width + 1 + i]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ (total >> np.uint64(32)))


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest prefix with which pairs at ``similarity`` meet in some tree with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def text_key(text: Column) -> Column:
    """A 128-bit key that texts share exactly when they have the same words in the same order."""
    # The key is never null; saying so lets every join on it share one shuffle of the texts.
    return F.coalesce(F.unhex(F.md5(F.trim(normalised(text)))), F.lit(b""))


def _prefixes(texts: DataFrame, trees: int, depth: int, length: int, n: int) -> DataFrame:
    """One row per ``key``: for each tree the hash of the first ``length`` minimum hashes, and these of the
    first tree as bytes that sort like them, ``path``.

    Texts are hashed where they lie, and only the short rows of hashes are shuffled to drop copies.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, numbers = WordHashes(), np.random.default_rng(11)
        factors = (numbers.integers(1, 1 << 31, trees * depth, np.uint32) * np.uint32(2) + np.uint32(1)).reshape(trees, depth)[:, :length].ravel()
        mix = numbers.integers(1, 1 << 62, length, np.uint64) * np.uint64(2) + np.uint64(1)
        of_tree = np.arange(trees, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        seen: set[bytes] = set()  # a copy of a text that this task has met adds nothing
        for b in batches:
            b = b[[not (key in seen or seen.add(key)) for key in b["key"]]]
            rows, paths = [], []
            for text in b["text"]:
                found = shingles(text or "", hashes, n).astype(np.uint32)
                if not len(found):
                    rows.append([])
                    paths.append(b"")
                    continue
                least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
                for at in range(0, len(found), 256):
                    np.minimum(least, (found[at : at + 256, None] * factors).min(0), out=least)
                total = (least.reshape(trees, length).astype(np.uint64) * mix).sum(1) + of_tree
                rows.append(((total ^ (total >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)).view(np.int64))
                paths.append(least[:length].astype(">u4").tobytes())
            yield pd.DataFrame({"key": b["key"], "prefixes": rows, "path": paths})

    found = texts.select("key", "text").mapInPandas(sketch, "key binary, prefixes array<bigint>, path binary")
    return found.groupBy("key").agg(F.first(F.struct("prefixes", "path")).alias("s")).select("key", "s.*")


def _blocks(members: DataFrame, block_texts: int, block_chars: int) -> DataFrame:
    """``component``, ``key`` and ``block``: each group cut along its sorted paths into blocks of bounded size.

    Range partitions hold the sorted paths.  Each sums up its texts' shares of a block, and the sums of the
    partitions before it, one for each group, turn these into shares since the start of the group.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last, total = TaskContext.get().partitionId(), None, 0.0
        for b in batches:
            upto = []
            for component, chars in zip(b["component"], b["chars"], strict=True):
                total = (total if component == last else 0.0) + max(1 / block_texts, chars / block_chars)
                upto.append(total)
                last = component
            yield b[["component", "key"]].assign(part=part, upto=upto)

    order = ["component", "path", "key"]
    sums = stored(members.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        add_up, "component binary, key binary, part int, upto double"), "block-sums")
    parts = sums.groupBy("component", "part").agg(F.max("upto").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("component").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("component", "part", F.coalesce(before, F.lit(0.0)).alias("before"))
    return sums.join(parts, ["component", "part"]).select("component", "key", F.floor(F.col("before") + F.col("upto")).alias("block"))


def verified_links(sets: list[np.ndarray], first: int, similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets reach ``similarity``, as a symmetric matrix.

    With ``first`` above 0, only pairs of one of the first sets and one of the others count.
    """
    sizes, m = np.array([len(s) for s in sets]), len(sets)
    grams, number = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(number, minlength=len(grams)) > 1
    column, owner = np.cumsum(shared)[number] - 1, np.repeat(np.arange(m), sizes)
    keep = shared[number]
    column, owner, common = column[keep], owner[keep], np.zeros((m, m), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner, width = column[order], owner[order], max(256, 4_000_000 // m)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            part = np.zeros((m, min(width, int(column[b - 1]) - i * width + 1)), np.float32)
            part[owner[a:b], column[a:b] - i * width] = 1
            common += part @ part.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    near &= common > 0
    np.fill_diagonal(near, False)
    if first:
        near[:first, :first] = near[first:, first:] = False
    return near


def _smallest_reachable(near: np.ndarray) -> np.ndarray:
    """For every row the smallest row that it is linked to over any path."""
    label = np.arange(len(near))
    while True:
        linked = np.where(near, label[None, :], len(near)).min(1)
        new = np.minimum(label, linked)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(members: DataFrame, similarity: float, n: int) -> DataFrame:
    """``a``, ``b`` and ``links``: a text, one that it is connected to, and its links in this unit."""

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        held: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            ids = list(zip(batch["component"], batch["i"], batch["j"], strict=True))
            starts = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if a < b:
                    if last is not None and ids[a] != last:
                        yield last, pd.concat(held)
                        held = []
                    last = ids[a]
                    held.append(batch.iloc[a:b])
        if held:
            yield last, pd.concat(held)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, out, rows = WordHashes(), [], 0
        for (_, i, j), unit in units(batches):
            unit = unit.sort_values("block", kind="stable")
            first = int((unit["block"] == i).sum()) if i != j else 0
            if len(unit) < 2 or i != j and first in (0, len(unit)):
                continue
            near = verified_links([shingles(t or "", hashes, n) for t in unit["text"]], first, similarity)
            links, keys = near.sum(1), unit["key"].to_numpy()
            at = np.flatnonzero(links)
            out.append(pd.DataFrame({"a": keys[at], "b": keys[_smallest_reachable(near)[at]], "links": links[at]}))
            rows += len(at)
            if rows > 10_000:
                yield pd.concat(out)
                out, rows = [], 0
        if out:
            yield pd.concat(out)

    spread = members.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    return spread.mapInPandas(verify, "a binary, b binary, links bigint")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, trees: int = 32, depth: int = 8, recall: float = 0.999,
                    block_texts: int = 500, block_chars: int = 4_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` (equal for texts of the same words), ``class_key``,
    ``class_id``, ``class_size`` and ``n_links``.

    A class holds the documents that links of at least ``similarity`` connect; its id is its
    smallest doc_id.  Where ids are missing or occur more than once, classes may share an id;
    ``class_key`` always tells them apart.  ``n_links`` counts the different texts that a text
    is linked to; copies share theirs.  Texts without words have no links and form one class; a null text is one.
    ``class_id`` is null only where no document of a class has an id.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    sketches = stored(_prefixes(keyed, trees, depth, prefix_length(trees, depth, similarity, recall), n), "forest")

    # Texts that share a prefix hang on the smallest of them, so a crowded prefix costs one edge a text.
    spots = sketches.select("key", F.explode("prefixes").alias("prefix"))
    shared = spots.groupBy("prefix").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    met = spots.join(shared, "prefix").where("key <> least").select(F.col("key").alias("a"), F.col("least").alias("b"))
    groups = connected_components(met).withColumnRenamed("node", "key")

    # Copies are dropped before the join, so a text with very many of them is no hot key in it.
    texts = keyed.groupBy("key").agg(F.first("text").alias("text"))
    members = stored(texts.join(groups, "key").withColumn("chars", F.length("text")), "candidates")
    crowded = (members.groupBy("component").agg(F.count(F.lit(1)).alias("texts"), F.sum("chars").alias("all_chars"))
               .where((F.col("texts") > block_texts) | (F.col("all_chars") > block_chars)).select("component"))
    crowded = stored(crowded, "crowded")
    whole = members.join(crowded, "component", "left_anti").select("component", "key", "text", *[F.lit(0).cast("long").alias(c) for c in ("block", "i", "j")])

    # Blocks of a crowded group are compared where they share a prefix; each goes to every pair that it is in.
    blocks = stored(_blocks(members.join(crowded, "component", "left_semi").drop("text").join(sketches.select("key", "path"), "key"),
                            block_texts, block_chars), "blocks")
    there = spots.join(blocks, "key").select("component", "prefix", "block").distinct()
    pairs = (there.withColumnRenamed("block", "i").join(there.withColumnRenamed("block", "j"), ["component", "prefix"])
             .where("i <= j").select("component", "i", "j").distinct()
             .select("component", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block")))
    cut = members.drop("component").join(blocks.join(pairs, ["component", "block"]), "key").select(*whole.columns)
    units = whole.union(cut)
    links = stored(_verify(units, similarity, n), "links")

    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("n_links"))
    copies = keyed.groupBy("key").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    placed = stored(copies.join(classes, "key", "left").join(counts, "key", "left").withColumn("component", F.coalesce("component", "key")), "classes")
    whole = placed.groupBy("component").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    found = placed.join(whole, "component").select("key", F.col("component").alias("class_key"), "class_id", "class_size",
                                                   F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return keyed.select("doc_id", "key").join(found, "key").select("doc_id", "key", "class_key", "class_id", "class_size", "n_links")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays,
    with the columns of ``docs``; one without an id stays only where no document of its class has one."""
    found = near_duplicates(docs, **options).where("class_size > 1").select("doc_id", "key", "class_key").distinct()
    found = stored(found, "near-copies")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = found.groupBy("class_key").agg(F.min(rank).alias("first")).select("first.doc_id", "first.key")
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key")).alias("d")
    same = F.expr("d.key = g.key AND d.row.doc_id <=> g.doc_id")
    alone = rows.join(found.alias("g"), same, "left_anti").select("row.*")
    # Copies may share their id too, so the document that stays is picked from its rows.
    kept = rows.join(first.alias("g"), same, "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    return alone.union(kept)
