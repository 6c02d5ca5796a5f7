"""Skew-safe sequence operators agree with a plain per-key sort, across bucket edges.

The input is made up for the test: random times for a few keys, one of them very
hot, plus a null key, with repeated values; bucket widths are tiny so that nearly
every row sits next to a bucket edge.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import BUCKET, fill_forward, newest_two, running_max_before, split_hot_keys, with_previous


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        t = rnd.randrange(0, 5_000)
        rows.append((i, key, t, rnd.choice([1, 2, None])))
    return rows


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("bucket", [1, 7, 100, 10_000])
def test_with_previous_matches_sort(spark, bucket):
    rows = _rows(bucket)
    df = spark.createDataFrame(rows, "i long, k string, t long, v int")
    got = {r["i"]: (r["prev_t"], r["prev_i"]) for r in
           with_previous(df, ["k"], ["t", "i"], ["t", "i"], "t", bucket_ms=bucket, null_keys=True).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        prev = (None, None)
        for r in sorted(key_rows, key=lambda r: (r[2], r[0])):
            want[r[0]] = prev
            prev = (r[2], r[0])
    assert got == want


@pytest.mark.parametrize("bucket", [1, 13, 10_000])
def test_fill_forward_matches_sort(spark, bucket):
    rows = _rows(100 + bucket)
    df = spark.createDataFrame(rows, "i long, k string, t long, v int")
    marked = df.withColumn("m", F.when(F.col("v") == 1, F.col("i")))
    got = {r["i"]: r["run"] for r in fill_forward(marked, ["k"], ["t", "i"], "t", "m", "run", bucket_ms=bucket, null_keys=True).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        last = None
        for r in sorted(key_rows, key=lambda r: (r[2], r[0])):
            if r[3] == 1:
                last = r[0]
            want[r[0]] = last
    assert got == want


@pytest.mark.parametrize("bucket", [1, 50, 100_000])
def test_running_max_before_matches_scan(spark, bucket):
    rows = _rows(200 + bucket)
    df = spark.createDataFrame(rows, "i long, k string, t long, v int")
    got = {r["i"]: r["mx"] for r in running_max_before(df, ["k"], "i", "t", "mx", bucket, null_keys=True).collect()}
    want = {}
    for key_rows in _by_key(rows).values():
        best = None
        for r in sorted(key_rows):
            want[r[0]] = best
            best = r[2] if best is None else max(best, r[2])
    assert got == want


def test_newest_two_distinct(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "i long, k string, t long, v int").where(F.col("k").isNotNull())
    got = {r["k"]: (r["newest"], r["previous"]) for r in newest_two(df, "k", "t").collect()}
    want = {}
    for key, key_rows in _by_key(rows).items():
        if key is None:
            continue
        ts = sorted({r[2] for r in key_rows}, reverse=True)
        want[key] = (ts[0], ts[1] if len(ts) > 1 else None)
    assert got == want


@pytest.mark.parametrize("bucket", [3, 10_000])
def test_non_null_keys_path_matches(spark, bucket):
    rows = [r for r in _rows(300 + bucket) if r[1] is not None]
    df = spark.createDataFrame(rows, "i long, k string, t long, v int")
    a = {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["t"], "t", bucket_ms=bucket).collect()}
    b = {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["t"], "t", bucket_ms=bucket, null_keys=True).collect()}
    assert a == b


@pytest.mark.parametrize("growth", [1, 8])
def test_hot_keys_get_narrower_buckets_and_equal_results(spark, growth):
    # More rows in the same span of time: unsplit, the largest bucket would hold about 60 times ``growth``.
    data = [(1000 * g + i, k, t, v) for g in range(growth) for i, k, t, v in _rows(400 + g)]
    df = spark.createDataFrame(data, "i long, k string, t long, v int").withColumn("m", F.when(F.col("v") == 1, F.col("i")))
    split = split_hot_keys(df, ["k"], "t", bucket_ms=1_000, most_rows=40, null_keys=True)
    assert split.groupBy("k", BUCKET).count().agg(F.max("count")).first()[0] <= 60
    assert split.where("k = 'a'").select(BUCKET).distinct().count() <= 5 * growth  # quiet keys keep wide buckets
    order = ["t", "i"]
    plain, narrow = (
        {tuple(r) for r in fill_forward(with_previous(x, ["k"], order, order, "t", bucket_ms=1_000, null_keys=True),
                                        ["k"], order, "t", "m", "run", bucket_ms=1_000, null_keys=True).drop(BUCKET).collect()}
        for x in (df, split))
    assert plain == narrow and len(plain) == len(data)
