"""Finding licence phrases and notices in documents by diagonal voting.

Every rolling n-gram of words of a document is joined by its hash to the places where
known notices have it.  A hit votes for a diagonal, the distance between the two
places: a phrase that stands in a document word for word gets all of its votes on one
diagonal, an edited notice spreads them over neighbouring ones.  Neighbours are merged,
and a span counts as a notice when it has most of the notice's n-grams.

All of this is DataFrame expressions.  The notices are a fixed list, so they fit every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Short phrases that name a licence wherever their words stand one after the other.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Passages from common licence notices.  An edited copy counts too.
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def _grams(text: Column, n: int) -> Column:
    """The rolling n-grams of a text's words, each as its words joined by spaces."""
    def rolling(words: Column) -> Column:
        whole = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.concat_ws(" ", *[words[i + j] for j in range(n)]))
        return F.when(F.size(words) >= n, whole).otherwise(F.array().cast("array<string>"))

    # An array of one keeps the words from being found again for every n-gram.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), rolling)[0]


def _lowered(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.translate(text, UPPER, LOWER)


def notice_grams(spark: SparkSession, phrases: tuple = PHRASES, notices: tuple = NOTICES, n: int = 3) -> DataFrame:
    """``gram``, ``at`` (its place in the notice), ``notice`` (a number), ``label``, ``exact`` and ``grams`` (of the notice)."""
    listed = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(i < len(phrases)).alias("exact"), F.lit(text).alias("text"))
              for i, (label, text) in enumerate([*phrases, *notices])]
    rows = spark.range(1).select(F.inline(F.array(*listed))).withColumn("all", _grams(_lowered(F.col("text")), n))
    return rows.select("notice", "label", "exact", F.size("all").alias("grams"), F.posexplode("all").alias("at", "gram"))


def find_notices(docs: DataFrame, share: float = 0.8, slack: int = 3, n: int = 3,
                 phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """The phrases and notices of every different text: ``key`` (the text's hash), ``label``, ``exact``,
    ``start`` and ``end`` (word numbers, the end excluded) and ``share``, the part of the notice's n-grams found.

    A phrase counts only word for word.  Of a notice, hits whose diagonals lie up to ``slack`` words
    apart belong together, and at least ``share`` of its n-grams must be found.
    """
    known = notice_grams(docs.sparkSession, phrases, notices, n).withColumn("hash", F.xxhash64("gram"))
    # lower() is fast but changes letters beyond ASCII as well, so what it finds is compared with A to Z alone lowered.
    found = docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("key"), F.posexplode(_grams(F.col("text"), n)).alias("place", "said"))
    hits = (found.join(F.broadcast(known), F.xxhash64(F.lower("said")) == F.col("hash"))
            .where(_lowered(F.col("said")) == F.col("gram")))
    # Copies of a text vote alike; the set leaves one vote for each place of the notice.
    lines = (hits.groupBy("key", "notice", "label", "exact", "grams", (F.col("place") - F.col("at")).alias("line"))
             .agg(F.collect_set("at").alias("at")))
    order = Window.partitionBy("key", "notice").orderBy("line")
    apart = F.col("exact") | (F.col("line") - F.lag("line", 1).over(order) > slack)
    spans = (lines.withColumn("first", F.when(F.coalesce(apart, F.lit(True)), F.col("line")))
             .withColumn("first", F.last("first", ignorenulls=True).over(order))
             .groupBy("key", "notice", "label", "exact", "grams", "first")
             .agg(F.min(F.col("line") + F.array_min("at")).alias("start"), F.max(F.col("line") + F.array_max("at") + n).alias("end"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("votes")))
    part = F.col("votes") / F.col("grams")
    return spans.where(part >= F.when(F.col("exact"), 1.0).otherwise(share)).select("key", "label", "exact", "start", "end", part.alias("share"))


def license_labels(docs: DataFrame, salts: int = 16, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (the first and last of them, null if none), ``base_labels`` (of phrases), ``labels`` (of notices too) and ``score``,
    the largest share of a phrase or notice that was found.

    Labels are distinct, sorted and joined by commas.  A null text is empty and has none.  Repeated
    documents each get their row; further columns are ignored.
    """
    exact = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = find_notices(docs, **options).groupBy("key").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    # A text that very many documents share would meet its labels in one task; salts spread it.
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                       F.md5(F.coalesce("text", F.lit(""))).alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    return rows.join(found, ["key", "salt"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
