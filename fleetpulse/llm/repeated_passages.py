"""Removal of long passages that occur more than once in a corpus.

A suffix array over the whole corpus would order all suffixes; for passages of a fixed
length it is enough to order, column by column, those that can match.  In every window
of that length the smallest hash of a few bytes is its anchor, so equal windows have
equal anchors at the same place.  The surroundings of anchors that occur again are
aligned on them, and a table of such strings is built from the last column to the first:
each round inserts one symbol per string, re-sorts the order of the suffixes by it, and
updates the common prefix of neighbours.  A window is repeated where that prefix covers it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

GRAM = 32
PLACE_BITS = np.uint64(28)
SECTION = 1 << 24  # bytes of a text that are looked at together; must fit in PLACE_BITS
PAD = 0xFF  # never occurs in UTF-8
CODES = np.random.default_rng(23).integers(0, 1 << 63, 256, np.uint64)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows: hash, place, and the first and last window that each stands for.

    Long texts are taken in sections that share ``length - 1`` bytes, so each window lies in exactly one.
    An anchor on an edge then stands twice, for different windows.
    """
    starts = range(0, max(len(data) - length, 0) + 1, SECTION - length + 1)
    found = [(start, _section_anchors(data[start : start + SECTION], length)) for start in starts]
    parts = [(h, at + start, first + start, last + start) for start, (h, at, first, last) in found]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _section_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    span = length - GRAM + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    h, factor = CODES[np.frombuffer(data, np.uint8)], 0x9E3779B97F4A7C15
    for width in (1, 2, 4, 8, 16):
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor = factor * factor % (1 << 64)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = (h >> PLACE_BITS << PLACE_BITS) | np.arange(len(h), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(data) - length + 1], least[span - width :])
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1]
    at = place[first]
    return h[at].view(np.int64), at, first, np.r_[first[1:] - 1, len(place) - 1]


def repeated_windows(table: np.ndarray, length: int) -> np.ndarray:
    """For a table with one aligned string per column of ``table`` and one row per symbol, whether the
    window that starts at each symbol is equal to that of another string."""
    width, n = table.shape
    order, common = np.arange(n), np.full(n, 0, np.int32)
    out = np.zeros((width - length + 1, n), bool)
    for c in range(width - 1, -1, -1):
        symbols = table[c][order]
        new = np.argsort(symbols, kind="stable")
        prefix = common[new]
        # Between neighbours that weren't neighbours before, the shortest common prefix counts.
        apart = np.flatnonzero(new[1:] - new[:-1] != 1) + 1
        if c == width - 1:
            prefix[:] = 0
        elif len(apart):
            a, b = new[apart - 1], new[apart]
            same = (symbols[a] == symbols[b]) & (a < b)
            if same.any():
                pairs = np.stack([a[same] + 1, b[same] + 1], 1).ravel()
                prefix[apart[same]] = np.minimum.reduceat(np.append(common, 0), pairs)[::2]
        sorted_symbols = symbols[new]
        equal = np.r_[False, sorted_symbols[1:] == sorted_symbols[:-1]]
        common, order = np.where(equal, prefix + 1, 0).astype(np.int32), order[new]
        if c <= width - length:
            long = common >= length
            out[c, order] = long | np.r_[long[1:], False]
    return out


def _spans(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The repeated stretches, as bytes ``a`` to ``b`` of text ``key``, among aligned surroundings."""
    before = length - GRAM
    table = np.full((before + length, len(rows)), PAD, np.uint8)
    left = (before - (rows["at"] - rows["first"])).to_numpy()
    for i, (start, part) in enumerate(zip(left, rows["part"], strict=True)):
        table[start : start + len(part), i] = np.frombuffer(part, np.uint8)
    again = repeated_windows(table, length).T
    column = np.arange(again.shape[1])
    again &= (column >= left[:, None]) & (column <= (left + (rows["last"] - rows["first"]).to_numpy())[:, None])
    edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (i, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    offset = (rows["first"].to_numpy() - left)[i]
    return pd.DataFrame({"key": rows["key"].to_numpy()[i], "a": a + offset, "b": b - 1 + length + offset})


def _find_spans(parts: DataFrame, length: int, most: int) -> DataFrame:
    """Spans of all units; small ones share a table of up to about ``most`` strings."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n, last, alone = [], 0, None, False
        for batch in batches:
            new = (batch[["hash", "i", "j"]] != batch[["hash", "i", "j"]].shift()).any(axis=1).to_numpy()
            starts = [*np.flatnonzero(new), len(batch)]
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                unit = batch.iloc[a:b]
                name = tuple(unit.iloc[0][["hash", "i", "j"]])
                # A string that stands in several units must not meet itself.
                if held and name != last and (n >= most or alone or unit["blocks"].iloc[0] > 1):
                    yield _spans(pd.concat(held), length)
                    held, n = [], 0
                last, alone = name, unit["blocks"].iloc[0] > 1
                held.append(unit)
                n += len(unit)
        if held:
            yield _spans(pd.concat(held), length)

    spread = parts.repartition("hash", "i", "j").sortWithinPartitions("hash", "i", "j")
    return spread.mapInPandas(find, "key binary, a bigint, b bigint")


def remove_repeats(docs: DataFrame, length: int = 400, block: int = 10_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` text.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else in
    the corpus, in the same document or another.  Null counts as empty; shorter texts stay whole.
    ``kept`` is binary, because a cut may fall inside a character.
    """
    keyed = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data")).withColumn("key", F.unhex(F.md5("data")))
    # The condition keeps both columns in every use, so that one plan shuffles the texts once.
    texts = keyed.groupBy("key").agg(F.first("data").alias("data"), F.count(F.lit(1)).alias("copies")).where("copies > 0")

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()  # a copy of a text that this task has met adds nothing
        for b in batches:
            b = b[[not (key in seen or seen.add(key)) for key in b["key"]]]
            if b.empty:
                continue
            found = [anchors(data, length) for data in b["data"]]
            h, at, first, last = (np.concatenate(column) for column in zip(*found, strict=True))
            owner = np.repeat(np.arange(len(b)), [len(x[0]) for x in found])
            texts = b["data"].to_numpy()
            same = [xxhash.xxh3_128_digest(texts[o][f : z + length], seed=p - f) for o, p, f, z in zip(owner.tolist(), at.tolist(), first.tolist(), last.tolist(), strict=True)]
            yield pd.DataFrame({"key": b["key"].to_numpy()[owner], "hash": h, "at": at, "first": first, "last": last, "same": same})

    found = stored(keyed.select("key", "data").mapInPandas(
        find_anchors, "key binary, hash bigint, at bigint, first bigint, last bigint, same binary"), "anchors")

    # Most anchors stand in one place only.  Copies of a text stand in the same place of the same text.
    place = F.xxhash64("key", "at")
    repeated = stored(found.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one < other").select("hash"), "repeated-hashes")
    found = stored(found.join(repeated, "hash", "left_semi"), "repeated-anchors")

    # Surroundings that are equal as a whole need no comparison, and one of them stands for all in the tables.
    kinds = stored(found.groupBy("hash", "same").agg((F.min(place) < F.max(place)).alias("several"), F.min(F.struct("key", "at", "first", "last")).alias("one")), "surroundings")
    equal = (found.join(kinds.where("several").select("hash", "same"), ["hash", "same"])
             .select("key", F.col("first").alias("a"), (F.col("last") + length).alias("b")))
    again = kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    places = (kinds.join(again, "hash").select("one.key", F.struct("hash", "one.at", "one.first", "one.last", "blocks").alias("place"))
              .groupBy("key").agg(F.collect_list("place").alias("places")))
    parts = (texts.join(places, "key").select("key", "data", F.explode("places").alias("p"))
             .select("key", "p.*", F.expr(f"substring(data, cast(p.first + 1 as int), cast(p.last - p.first + {length} as int))").alias("part"))
             .withColumn("own", F.pmod(F.xxhash64("key", "at"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other"))
    spans = _find_spans(parts, length, block).union(equal).groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for data, copies, cuts in zip(b["data"], b["copies"], b["spans"], strict=True):
                pairs = [(0, len(data))] if copies > 1 and len(data) >= length else sorted((c["a"], c["b"]) for c in cuts) if cuts is not None else []
                kept, end, n = [], 0, 0
                for a, z in pairs:
                    if a > end or not n:
                        kept.append(data[end:a])
                        n += 1
                    end = max(end, z)
                whole = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(whole), n, hashlib.sha256(whole).hexdigest(), whole))
            yield pd.concat([b[["key"]], pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"], index=b.index)], axis=1)

    results = texts.join(spans, "key", "left").mapInPandas(cut, "key binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return keyed.select("doc_id", "key").join(results, "key").drop("key")
