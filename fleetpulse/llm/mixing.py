"""Mixing the sources of a corpus to target weights.

Every source's documents are dealt into blocks by a hash of their id.  A source
takes all of its blocks once per whole epoch and, for the rest of its target, its
next blocks in that random order; the last few are split by document to meet the
target.  A splitting tree then deals the blocks to output shards: at each node the
exact number of blocks per source is divided between two halves by a multivariate
hypergeometric draw, so every shard is a fair sample of the mix.  Inside a shard
the documents are shuffled.

All of this is DataFrame expressions.  The plan works on blocks, whose number is
set by ``shards`` and ``blocks_per_shard``; documents are only ever joined to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, word_count

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   most_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``target`` and a number ``src`` per source.

    ``share`` of all words is divided by weight; a target stops at ``most_epochs``
    times its source's size and the excess is divided again among the others.  With
    sources ordered by limit over weight, the level to which the others fill up is
    the highest that any tail of that order would reach.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fill", "src")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    named = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("src", F.row_number().over(by_name))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("src") - 1) % len(weights) + 1))
             .withColumn("limit", F.col("source_size") * float(most_epochs))
             .withColumn("fill", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = named.withColumn("level", left / F.sum("weight").over(after))
    return level.select("source", "source_size", "src",
                        F.greatest(F.lit(0.0), F.least("limit", F.max("level").over(everything) * F.col("weight"))).alias("target"))


def _uniform(*key: Column | str) -> Column:
    """A repeatable number from 0 up to 1 for a key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def _halves(node: Column, seed: int) -> Column:
    """Deal the blocks of a node to its two halves, one after the other without replacement:
    the numbers per source on the left then follow the multivariate hypergeometric law."""
    total = F.aggregate(node["quota"], F.lit(0).cast("long"), lambda a, q: a + q["n"])

    def deal(state: Column, q: Column) -> Column:
        def one(s: Column, i: Column) -> Column:
            left = _uniform(F.lit(seed), node["shard"], q["src"], i) * s["rest"] < s["room"]
            return F.struct((s["rest"] - 1).alias("rest"), F.when(left, s["room"] - 1).otherwise(s["room"]).alias("room"))

        end = F.aggregate(F.sequence(F.lit(1).cast("long"), q["n"]), F.struct(state["rest"].alias("rest"), state["room"].alias("room")), one)
        return F.struct(end["rest"].alias("rest"), end["room"].alias("room"),
                        F.concat(state["got"], F.array(state["room"] - end["room"])).alias("got"))

    start = F.struct(total.alias("rest"), F.floor(total / 2).alias("room"), F.array().cast("array<bigint>").alias("got"))
    got = F.aggregate(node["quota"], start, deal, lambda s: s["got"])

    def half(shard: Column, count) -> Column:
        quota = F.zip_with(node["quota"], got, lambda q, g: F.struct(q["src"].alias("src"), count(q, g).alias("n")))
        return F.struct(shard.alias("shard"), F.filter(quota, lambda q: q["n"] > 0).alias("quota"))

    return F.array(half(node["shard"] * 2, lambda q, g: g), half(node["shard"] * 2 + 1, lambda q, g: q["n"] - g))


def shard_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``src``, ``shard``, ``n``: how many of a source's block copies each shard gets.

    ``blocks`` has a row per source with their number ``n``; ``shards`` is a power of two.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    quota = F.array_sort(F.collect_list(F.struct("src", F.col("n").cast("long").alias("n"))))
    tree = blocks.where("n > 0").agg(F.struct(F.lit(0).cast("long").alias("shard"), quota.alias("quota")).alias("node"))
    for level in range(shards.bit_length() - 1):
        tree = tree.select(F.explode(_halves(F.col("node"), seed + level)).alias("node"))
    return tree.select("node.shard", F.inline("node.quota"))


def enough_shards(words: int, shard_words: int = 50_000_000, least: int = 64) -> int:
    """A power of two of shards that hold about ``shard_words`` words at most."""
    return max(least, 1 << max(0, -(-words // shard_words) - 1).bit_length())


def mixing_plan(docs: DataFrame, shards: int | None = None, blocks_per_shard: int = 16, split_blocks: int = 32, seed: int = 7,
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most_epochs: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` (times the mix takes it), ``taken`` (words of those copies) and ``shards``
    (one entry per copy).  The number of shards follows from the words, unless it is given.

    Documents are taken whole.  A document without words is never taken.  Repeated ids
    are separate documents; rows equal in id, source and size share their fate except in
    the blocks that are split.  An empty table gives an empty plan.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = stored(source_targets(sizes, weights, share, most_epochs), "mix-sources")
    shards = shards or enough_shards(int(sources.agg(F.sum("target")).first()[0] or 0))
    total = F.sum("source_size").over(Window.partitionBy())
    parts = F.greatest(F.lit(1), F.ceil(F.col("source_size") / total * (shards * blocks_per_shard))).cast("long")
    dealt = (sizes.alias("d").join(sources.withColumn("parts", F.coalesce(parts, F.lit(1))).alias("s"),
                                   F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.*", "src", "source_size", "target",
                     F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), "parts").alias("block")))

    # Whole epochs, then whole blocks; the blocks about the end of the target are split by document.
    order, of = Window.partitionBy("src").orderBy("block"), Window.partitionBy("src")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    near = F.col("source_size") / F.count(F.lit(1)).over(of) * (split_blocks / 2)
    blocks = (dealt.groupBy("src", "block")
              .agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
              .withColumn("epochs", epochs)
              .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
              .withColumn("end", F.sum("words").over(order)).withColumn("near", near)
              .withColumn("extra", F.when(F.col("end") <= F.col("rest") - F.col("near"), "all")
                          .when((F.col("rest") > 0) & (F.col("end") - F.col("words") < F.col("rest") + F.col("near")), "some").otherwise("none"))
              .withColumn("room", F.col("rest") - F.sum(F.when(F.col("extra") == "all", F.col("words")).otherwise(0)).over(of))
              .select("src", "block", "epochs", "room", "extra"))
    blocks = stored(blocks, "mix-blocks")

    # Each copy of a block is one place in its source's order; the shards' quotas share out the places.
    copies = blocks.select("src", "block", F.explode(F.sequence(F.lit(0), F.col("epochs").cast("int"))).alias("epoch"), "epochs", "extra") \
                   .where("epoch < epochs OR extra <> 'none'")
    places = copies.select("src", "block", "epoch", F.row_number().over(
        Window.partitionBy("src").orderBy(F.xxhash64(F.lit(seed), "block", "epoch"), "block", "epoch")).alias("place"))
    quotas = shard_quotas(copies.groupBy("src").agg(F.count(F.lit(1)).alias("n")), shards, seed)
    upto = F.sum("n").over(Window.partitionBy("src").orderBy("shard"))
    owners = (quotas.withColumn("upto", upto)
              .select("src", "shard", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"))).alias("place")))
    shards_of = (places.join(owners, ["src", "place"]).groupBy("src", "block")
                 .agg(F.transform(F.array_sort(F.collect_list(F.struct("epoch", "shard"))), lambda x: x["shard"]).alias("shards")))

    plan = dealt.join(blocks.join(shards_of, ["src", "block"], "left"), ["src", "block"])
    partly = _fill(plan.where("extra = 'some'"), seed)
    whole = plan.where("extra <> 'some'").withColumn("more", (F.col("extra") == "all").cast("int"))
    both = whole.unionByName(partly.select(whole.columns))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("more")).otherwise(0).cast("int")
    return (both.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"),
                    F.slice(F.coalesce("shards", F.array().cast("array<bigint>")), F.lit(1), F.col("copies")).alias("shards")))


def _narrowed(part: DataFrame, seed: int, most: int, cells: int = 256) -> tuple[DataFrame, list[DataFrame]]:
    """Decide on most documents of the split blocks by cells of them, until at most ``most`` of a source are open.

    Cells are taken whole in their order while they surely fit the room, and left out where they surely
    don't; only those about the end stay open.  Documents are only counted and joined, never sorted.
    Returns the open documents, with the room that is left, and the decided ones.
    """
    decided, before = [], None
    while True:
        now = part.groupBy("src").count().agg(F.max("count")).first()[0] or 0
        if now <= most or now == before:  # rows that repeat an id and a size can't be told apart
            return part, decided
        before = now
        part = part.withColumn("cell", F.pmod(F.xxhash64(F.lit(seed + len(decided)), "doc_id", "size", F.lit("cell")), F.lit(cells)))
        of = Window.partitionBy("src")
        end = F.sum("words").over(of.orderBy("cell"))
        sums = part.groupBy("src", "cell").agg(F.sum("size").alias("words"), F.first("room").alias("cell_room"))
        near = 8 * F.max("words").over(of)
        sums = (sums.withColumn("fate", F.when(end <= F.col("cell_room") - near, 1).when(end - F.col("words") >= F.col("cell_room") + near, 0))
                .withColumn("used", F.coalesce(F.sum(F.when(F.col("fate") == 1, F.col("words"))).over(of), F.lit(0)))
                .select("src", "cell", "fate", "used"))
        part = stored(part.join(sums, ["src", "cell"]).withColumn("room", F.col("room") - F.col("used")).drop("cell", "used"), "mix-split")
        decided.append(part.where("fate IS NOT NULL").withColumnRenamed("fate", "more"))
        part = part.where("fate IS NULL").drop("fate")


def _fill(part: DataFrame, seed: int, passes: int = 6, most: int = 5_000) -> DataFrame:
    """Take documents of a source's split blocks in random order until the room is used up.

    What the first pass leaves is smaller than the next document, so further passes go
    on with those that still fit; every pass only narrows the gap, which stays below the size
    of the smallest document that was left out or, after the last pass, of one that still fits.
    At most about ``most`` documents of a source are ordered, whatever its size.
    """
    part, decided = _narrowed(stored(part, "mix-split"), seed, most)
    of = Window.partitionBy("src")
    order = of.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    part = part.withColumn("more", F.lit(0))
    for _ in range(passes):
        gap = F.col("room") - F.sum(F.col("more") * F.col("size")).over(of)
        part = part.withColumn("gap", gap).withColumn("fits", (F.col("more") == 0) & (F.col("size") <= F.col("gap")))
        used = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(order)
        part = part.withColumn("used", used).withColumn("more", F.when(F.col("fits") & (F.col("used") <= F.col("gap")), 1).otherwise(F.col("more")))
    for rows in decided:
        part = part.unionByName(rows, allowMissingColumns=True)
    return part


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, with the columns of
    ``docs``, shard after shard and shuffled inside each shard.

    Rows that repeat an id, source and size are counted once in the plan's lookup, each
    row then follows the first of them.
    """
    plan = mixing_plan(docs, seed=seed, **options).where("copies > 0")
    taken = plan.groupBy("doc_id", "source", "size").agg(F.max("shards").alias("shards")).alias("p")
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size")).alias("d")
    same = [F.col(f"d.{a}").eqNullSafe(F.col(f"p.{b}")) for a, b in (("row.doc_id", "doc_id"), ("row.source", "source"), ("size", "size"))]
    shuffled = (rows.join(taken, reduce(lambda a, b: a & b, same))
                .select("row", F.posexplode("shards").alias("epoch", "shard"))
                .repartition("shard")
                .sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 2), "row.doc_id", "epoch")))
    return shuffled.select("row.*")
