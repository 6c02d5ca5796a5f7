"""Corpus operators against brute force, the tokenizer library and exact round trips.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time

import numpy as np
import pytest

from fleetpulse.llm import decision_list, exact_dedup, html_text, mixing, near_duplicates, pieces, quality, repeated_passages, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, key string"


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, None, source, None, 7, "k") for i, t in enumerate(texts)], DOCS)


def test_copies_keep_the_smallest_id(spark):
    rows = exact_dedup.copy_groups(documents(spark, ["a  b", "a b", None, "", "c", "a\nb"])).toPandas().sort_values("doc_id")
    assert list(rows["keep_id"]) == [0, 0, 2, 2, 4, 0]
    assert list(rows["group_size"]) == [3, 3, 2, 2, 1, 3]
    assert list(rows["kept"]) == [True, False, True, False, True, False]
    assert rows["text_sha256"].iloc[5] == hashlib.sha256(b"a b").hexdigest()
    repeated = documents(spark, ["x"]).union(documents(spark, ["x"]))
    assert exact_dedup.copy_groups(repeated).where("kept").count() == 1
    assert exact_dedup.distinct_texts(repeated).columns == repeated.columns


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    docs = None
    for source, n in (("a", 30), ("b", 200), ("c", 200), (None, 80)):
        part = documents(spark, ["w " * rng.randint(0, 40) for _ in range(n)], source)
        docs = part if docs is None else docs.union(part)
    plan = mixing.mixing_plan(docs, shards=4).toPandas()
    by = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert by["target"]["a"] == pytest.approx(3 * by["size"]["a"])
    assert (abs(by["taken"] - by["target"]) <= 0.03 * by["target"] + 2).all()
    assert (plan["taken"] <= 3 * plan["size"]).all() and (plan["shards"].map(len) == plan["copies"]).all()
    again = mixing.mixing_plan(docs, shards=4).toPandas()
    order = ["source", "doc_id"]
    assert plan.sort_values(order)["taken"].tolist() == again.sort_values(order)["taken"].tolist()


def test_a_large_source_is_narrowed_before_it_is_ordered(spark, monkeypatch):
    rng = random.Random(6)
    texts = ["w " * rng.randint(1, 30) for _ in range(6000)]
    docs = documents(spark, texts[:5000], "a").union(documents(spark, texts[5000:], "b"))
    open_rows, narrowed = [], mixing._narrowed

    def watched(part, seed, most):
        left, decided = narrowed(part, seed, 100)
        open_rows.append((left.groupBy("src").count().agg({"count": "max"}).first()[0], len(decided)))
        return left, decided

    monkeypatch.setattr(mixing, "_narrowed", watched)
    plan = mixing.mixing_plan(docs, weights=(1.0, 3.0)).toPandas()
    assert open_rows[0][0] <= 100 and open_rows[0][1] >= 1
    assert len(plan) == 6000
    by = plan.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 5).all()


def test_encoding_equals_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  a  b ", "a\n\n b\r\n", "▁a▁▁", "\x00", "é́ 😀 x", "<s> hi </s>", "word " * 3000]
    rows = pieces.encode_documents(documents(spark, texts), path, most_bytes=100).toPandas().sort_values("doc_id")
    for text, row in zip(texts, rows.itertuples(), strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert list(row.ids) == ids
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_archives_round_trip_in_any_split(spark, scratch):
    big = "<p>" + "x" * 1200
    pages = spark.createDataFrame([(1, "http://a/", big), (2, None, big), (5, "u", big), (3, "u", None), (4, "u", "small"), (6, "u", "small"),
                                   (7, "u", "".join(map(chr, range(32, 9000))))], "page_id long, url string, html string")
    path = str(scratch / "archives")
    warc.write_archives(pages, path)
    for split in (97, 1 << 20):
        rows = {r["page_id"]: r for r in warc.read_archives(spark, path, split).collect()}
        assert len(rows) == 7
        assert [rows[i]["refers_to"] for i in (1, 2, 5, 4, 6)] == [5, 5, None, None, None]
        assert rows[1]["record_type"] == "revisit" and rows[1]["payload_bytes"] == len(big)
        assert rows[3]["payload_digest"] == hashlib.sha1(b"").hexdigest()
    first = next(p for p in sorted((scratch / "archives").glob("part-*")) if p.stat().st_size)
    assert gzip.open(first).read(8) == b"WARC/1.1"


def test_page_text_drops_everything_but_the_article(spark):
    page = ("<body><header><h1>Site</h1></header><div class='cookie-notice'>We</div><main><h1>T &amp; x</h1><p>One <b>two</b>,<br>three"
            "<ul><li>a<li>b</ul><aside>rel</aside><section class=comments><p>c</section><p>x<span class='ad'>buy</span> y</main><footer>f")
    assert html_text.main_text(page) == "T & x\nOne two, three\na\nb\nx y"
    # A box without a telling name is found because the site repeats it.
    pages = spark.createDataFrame([(i, "http://h.example/", f"<div><div>Read our terms</div><p>Story {i}</p></div>") for i in range(12)] + [(99, None, None)],
                                  "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert texts[3] == "Story 3" and texts[99] == ""


STORY = "<h1>Tides</h1><p>They rise twice a day, and fall as often, wherever the sea is wide.</p>"


@pytest.mark.parametrize("page", [
    f"<div class='has-sidebar'><article>{STORY}</article><div class='sidebar'>More</div></div>",
    f"<div class='layout sidebar-right'><article>{STORY}</article><div class='sidebar'>More</div></div>",
    f"<div class='page sidebar-right'><div>{STORY}</div></div>",
    f"<form id='aspnetForm'><nav>Home</nav><div>{STORY}</div></form>",
    f"<article class='post no-comments category-promo'>{STORY}</article>",
    f"<div>{STORY}</div><article>Next: moons</article>",
    f"<article>{STORY}</article><section class='comments'><article class='comment'>{'So true. ' * 40}</article></section>",
    f"<article>{STORY}</article><div class='related'><article>Next: moons</article></div><form>Your name</form>",
])
def test_the_article_is_found_in_common_layouts(page):
    assert html_text.main_text(f"<body>{page}</body>") == "Tides\nThey rise twice a day, and fall as often, wherever the sea is wide."


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert html_text.main_text("<div>a" * 50_000) == "\n".join("a" * 50_000)
    assert html_text.main_text("<div>" * 50_000 + "a" + "</span></p></b>" * 50_000) == "a"
    assert time.process_time() - start < 20


def test_an_article_on_many_pages_of_a_site_is_kept(spark):
    article = "<article><div><h2>Tides</h2><p>They rise.</p></div><table><tr><td>9:40</table></article>"
    rows = [(i, "http://h.example/", f"<div><div>Read our terms</div><div>Offer {i}</div><div>{article}</div></div>") for i in range(12)]
    # Without a marked article, text on 12 of 200 pages isn't the site's template, but text on all of them is.
    rows += [(100 + i, "http://big.example/", f"<div>Read our terms</div><div>{'Tides rise' if i < 12 else f'Story {i}'}</div><div>Offer {i}</div>")
             for i in range(200)]
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {texts[i] for i in range(12)} == {"Tides\nThey rise.\n9:40"}
    assert texts[103] == "Tides rise\nOffer 3" and texts[150] == "Story 50\nOffer 50"


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(9)
    word = lambda: "w" + str(rng.randint(0, 5000))
    bases, texts = [[word() for _ in range(80)] for _ in range(5)], [None, "", "one two", "one  two", "a b c d e"]
    for _ in range(60):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(80)] = word()
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    keys, parent = [" ".join((t or "").split()) for t in texts], list(range(len(texts)))
    near = lambda a, b: keys[a] == keys[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and bool(sets[a])
    for a in range(len(texts)):
        for b in range(a):
            if near(a, b) and parent[a] != parent[b]:
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = [new if p == old else p for p in parent]
    for block in (500, 7):
        rows = near_duplicates.near_duplicates(documents(spark, texts), block_texts=block).toPandas().sort_values("doc_id")
        assert rows["class_id"].tolist() == parent
        links = [len({keys[b] for b in range(len(texts)) if keys[b] != keys[a] and near(a, b)}) for a in range(len(texts))]
        assert rows["n_links"].tolist() == links


def test_pairs_close_to_the_threshold_are_found(spark):
    rng, texts = random.Random(12), []
    for i in range(600):
        words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        other = list(words)
        start = rng.randrange(0, 105)
        other[start : start + rng.randint(10, 16)] = [f"v{i}"]  # leaves 0.79 to 0.85 of the n-grams in common
        texts += [" ".join(words), " ".join(other)]
    grams = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    near = [len(a & b) >= 0.8 * len(a | b) for a, b in zip(grams[::2], grams[1::2], strict=True)]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).toPandas().sort_values("doc_id")
    found = rows["n_links"].to_numpy()[::2] == 1
    assert sum(near) > 300 and not (found & ~np.array(near)).any()
    assert found.sum() >= 0.99 * sum(near)


@pytest.mark.parametrize("ids", [[None] * 7, [1, 2, 1, 3, 1, 1, 4], [5, None, 5, 5, None, None, None]])
def test_one_document_of_each_class_stays_whatever_its_ids(spark, ids):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    texts = [one, one + " end", two, two + " end", two, three, three]
    docs = spark.createDataFrame([(i, t, None, "s", None, 7, "k") for i, t in zip(ids, texts, strict=True)], DOCS)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"][0] for r in kept.collect()) == ["a", "b", "c"]
    classes = near_duplicates.near_duplicates(docs).groupBy("class_key").count().toPandas()
    assert sorted(classes["count"]) == [2, 2, 3]


def test_whole_rows_are_shuffled_once_to_drop_near_copies(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    text = " ".join(f"w{i}" for i in range(60))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = near_duplicates.one_of_each(documents(spark, [text, text + " end", "alone"]))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange [row#" in plan


@pytest.mark.parametrize(("block", "section"), [(10_000, 1 << 24), (4, 1 << 24), (10_000, 150)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, block, section):
    monkeypatch.setattr(repeated_passages, "SECTION", section)
    rng, length = random.Random(2), 60
    base = ["".join(rng.choice("abcdé \n") for _ in range(300)) for _ in range(6)]
    texts = [None, "", "ab" * 200]
    for _ in range(40):
        texts.append("".join(b[i : i + rng.randint(20, 150)] + rng.choice(["", "x"]) for b in rng.choices(base, k=3) for i in [rng.randint(0, 200)]))
    data, count = [(t or "").encode() for t in [*texts, *texts[:8]]], {}
    for t in data:
        for i in range(len(t) - length + 1):
            count[t[i : i + length]] = count.get(t[i : i + length], 0) + 1
    rows = repeated_passages.remove_repeats(documents(spark, [*texts, *texts[:8]]), length, block).toPandas().sort_values("doc_id")
    for t, kept in zip(data, rows["kept"], strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            gone[i : i + length] |= count[t[i : i + length]] > 1
        assert bytes(kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_learned_models_hold_on_unseen_documents(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{n}.parquet")) for n in ("documents", "labels"))
    good = quality.score_quality(docs, quality.train(docs, labels)).where("held_out").join(labels, "doc_id").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.98
    bad = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("held_out").join(labels, "doc_id").toPandas()
    assert (bad["predicted"] == bad["toxic"]).mean() > 0.97
    judged = decision_list.judge_documents(docs, decision_list.train(docs, labels)).where("NOT base_failed").join(labels, "doc_id").toPandas()
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.98


def test_long_texts_do_not_end_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: texts)
    docs = documents(spark, ["long " * 500 if i % 3 == 0 else f"text {i}" for i in range(60)])
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    texts = toxicity.train(docs, labels, most_chars=1000)
    short = [r["text"] for r in docs.where(~toxicity.held_out(docs["doc_id"])).collect() if len(r["text"]) < 1000]
    assert sorted(texts) == sorted(short)
    assert toxicity.train(docs.repartition(5), labels, most_chars=1000) == texts


def test_empty_tables_give_empty_results(spark):
    docs, labels = documents(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_dedup.copy_groups(docs), exact_dedup.distinct_texts(docs), mixing.mixing_plan(docs), near_duplicates.near_duplicates(docs),
                   repeated_passages.remove_repeats(docs), html_text.extract_text(pages), quality.score_quality(docs, quality.train(docs, labels)),
                   toxicity.score_toxicity(docs, toxicity.train(docs, labels)), decision_list.judge_documents(docs, decision_list.train(docs, labels))):
        assert result.count() == 0
