"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwise.llm import decontamination, minhash, mixing, near_duplicates, quality, sharding, suffixes, urls, weak_labels
from stockwise.llm.scorer import Scorer, train

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "tü", "vé", "zo") for b in ("n", "rt", "lim", "s", "dar", "que")]
SCHEMA = "doc_id long, text string, source string, shard string, `copy` int, kept string, key int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, NULLs, an empty and a very long text, repeated rows, clashing names."""
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(1, 250)) for _ in range(60)]
    passage = prose(rng, 60)
    texts += [texts[5], texts[5], passage + "\n" + prose(rng, 30), prose(rng, 20) + "\n" + passage, prose(rng, 20000)]
    for i in range(6):
        words = texts[7 + i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += ["", "  \n ", None, None, "ab" * 400, "one two three"]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 7, "k", 1) for i, t in enumerate(texts)]
    rows += [(None, "no id " * 30, None, None, None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def keyed(rows, *columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def test_repeated_passages_equal_brute_force(corpus):
    docs = [(r.doc_id, (r.text or "").encode()) for r in corpus.collect()]
    seen = Counter(b[p : p + 200] for _, b in docs for p in range(len(b) - 199))
    expected = Counter()
    for i, b in docs:
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        expected[i, bytes(x for x, g in zip(b, gone) if not g), sum(gone)] += 1
    got = suffixes.remove_repeats(corpus).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in got) == expected


def test_two_sorts_around_an_anchor_find_every_repeated_string():
    rng = np.random.default_rng(6)
    rows = rng.choice(np.array([0, 97, 98], np.uint8), (3, suffixes.REACH + suffixes.LENGTH))[rng.integers(0, 3, 80)]
    changed = rng.integers(0, rows.shape[1], (80, 2))
    rows[np.arange(80)[:, None], changed] = 99
    group = np.sort(rng.integers(0, 9, 80))
    starts = np.arange(suffixes.REACH + 1)
    inside = (starts >= rng.integers(0, 40, 80)[:, None]) & (starts <= rng.integers(60, 101, 80)[:, None])
    strings = {(i, s): (group[i], s, rows[i, s : s + suffixes.LENGTH].tobytes()) for i, s in np.argwhere(inside).tolist()}
    seen = Counter(strings.values())
    expected = [place for place, string in strings.items() if seen[string] > 1]
    assert 0 < len(expected) < len(strings)
    assert [tuple(p) for p in np.argwhere(suffixes.repeated_starts(rows, group, inside)).tolist()] == expected

    order, shared = suffixes.sorted_suffixes(rows, group)
    ordered = [(group[i], rows[i].tobytes()) for i in order]
    assert ordered == sorted(ordered)
    for (g, a), (h, b), n in zip(ordered, ordered[1:], shared[1:]):
        assert n == (-1 if g != h else next((k for k in range(len(a)) if a[k] != b[k]), len(a)))


def test_copies_of_a_passage_do_not_add_to_what_is_sorted(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    texts = [passage + " " + prose(rng, 40)] * 30 + [prose(rng, 40) + " " + passage]
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "text_key long, text binary")
    occurrences = suffixes._occurrences(docs)
    plan = occurrences._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)
    found = occurrences.where("open").collect()
    assert found and {r.members for r in found} == {2}
    assert set(Counter(r.anchor for r in found).values()) == {2}


def test_near_duplicates_equal_brute_force(corpus):
    rows = corpus.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    linked = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = near_duplicates.near_duplicates(corpus).collect()
    assert keyed(got, "doc_id", "n_links") == Counter((r.doc_id, len(l)) for r, l in zip(rows, linked))
    kept = near_duplicates.keep_one_of_each(corpus)
    assert kept.columns == corpus.columns
    classes = {r.class_id for r in got if r.keeper is not None}
    assert kept.where(F.btrim("text", F.lit(" \n")) != "").count() == len(classes)


def test_word_counts_equal_a_plain_count(corpus):
    model = Scorer(train([], None).weights, offset=10.0)
    got = quality.quality_rules(corpus, model)
    assert set(corpus.columns) <= set(got.columns)
    for r in got.collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
        worded = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(worded) - len(set(worded)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and r.kept == (not r.base_failed)


@pytest.mark.parametrize("job,least", [(quality.quality_rules_job, 0.95), (weak_labels.classify_quality_job, 0.93)])
def test_quality_on_documents_the_model_has_not_seen(spark, data_root, job, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trained = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.TRAINING_ROWS)
    held = labels.join(trained, "doc_id", "left_anti").select("doc_id", F.col("quality").alias("label"))
    right = job(spark, folder).join(held, "doc_id").agg(F.avg(((F.col("label") == 1) == F.col("kept")).cast("int"))).first()[0]
    assert right >= least


def test_edited_benchmark_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (14, 22, 35, 59, 3)]
    docs, planted = [], set()
    for i in range(200):
        words = prose(rng, 80).split(" ")
        if i % 4 == 0:
            k = i // 4 % 4
            item = items[k].split(" ")
            item[rng.randrange(len(item))] = "edited"
            words[40:40] = [w.upper() + "," for w in item]
            planted.add((i, k))
        docs.append((i, " ".join(words)))
    docs += [(900, None), (901, ""), (902, "x")]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got <= planted and len(got) >= 0.95 * len(planted)


def test_short_benchmark_items_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in range(3, 20)]
    docs, planted = [], set()
    for k, item in enumerate(items):
        for at in (0, 17, 40):
            for edited in (False, True)[: 1 + (k + 3 >= 10)]:
                words, own = prose(rng, 40).split(" "), item.split(" ")
                if edited:
                    own[rng.randrange(len(own))] = "edited"
                words[at:at] = own
                planted.add((len(docs), k))
                docs.append((len(docs), " ".join(words)))
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted


def test_items_at_the_edit_limit_are_found_with_the_stated_recall(spark):
    rng = random.Random(10)
    items = [prose(rng, 20) for _ in range(600)]
    docs = []
    for i, item in enumerate(items):
        own = item.split(" ")
        for at in rng.sample(range(20), 2):
            own[at] = "edited"
        docs.append((i, " ".join([prose(rng, 15), *own, prose(rng, 15)])))
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got <= {(i, i) for i in range(600)} and len(got) >= (decontamination.TARGET_RECALL - 0.01) * 600


def test_shards_are_even_and_slots_gapless(spark, corpus):
    wide = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(10 + id % 50 as int)) || id % 900 AS text")
    got = sharding.shard_slots(wide, 7).groupBy("shard").agg(F.sum("size").alias("b"), F.max("slot").alias("m"), F.countDistinct("slot").alias("n")).collect()
    assert len(got) == 7 and all(r.m == r.n - 1 for r in got) and max(r.b for r in got) < 1.02 * min(r.b for r in got)
    placed = sharding.shard_documents(corpus, 3)
    assert keyed(placed.collect(), "doc_id", "text") == keyed(corpus.collect(), "doc_id", "text")
    assert sharding.shard_slots(corpus.limit(0), 3).count() == 0


def test_mixing_reaches_the_target_weights(spark, corpus):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text", "if(id % 10 = 0, null, 'big') AS source", "1 AS `copy`")
    weights = spark.createDataFrame([(None, 3.0), ("big", 1.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(got[None] - 15000) < 700 and abs(got["big"] - 5000) < 400
    assert mixing.mix_sources(corpus, mixing.tempered_weights(corpus)).count() > 20
    assert mixing.mix_sources(corpus.limit(0), mixing.tempered_weights(corpus.limit(0))).count() == 0


def test_the_longest_fitting_rule_decides(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "a.com", "/en/"), urls.Rule("allow", "www.a.com", "/en/")]
    known = spark.sql("SELECT * FROM VALUES ('http://good.org/x', 0), ('http://casino.org/x', 1), ('http://casino.net/y', 1), ('http://fine.net/y', 0) AS t(url, blocked)")
    pages = spark.createDataFrame([("HTTP://WWW.A.com/en/1?q",), ("x://A.com/en/",), ("x://ba.com/en/",), ("http://casino.org",), (None,), ("nothing",)], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules, urls.train_url_model(known)).collect()}
    assert got["HTTP://WWW.A.com/en/1?q"] == ("www.a.com", "/en/1", "www.a.com/en/", "allow")
    assert got["x://A.com/en/"] == ("a.com", "/en/", "a.com/en/", "block") and got["x://ba.com/en/"][2:] == ("com/", "allow")
    assert got["http://casino.org"] == ("casino.org", "", None, "block") and got[None][:3] == got["nothing"][:3] == ("", "", None)


def test_shingles_of_many_small_groups_are_made_at_once():
    """Groups of one, two and twelve made-up sets, with repeated rows, give the links of a pairwise comparison."""
    rng = np.random.default_rng(5)
    sets = {}
    for node in range(150):
        whole = rng.choice(1 << 40, 60, replace=False).astype(np.uint64)
        for _ in range(12 if node == 40 else 1 + (node % 9 > 0)):
            sets[len(sets) * 7 % 1009] = node, np.sort(rng.choice(whole, rng.integers(48, 61), replace=False))
    keys = sorted([*sets, *list(sets)[::5]], key=lambda k: sets[k][0])
    zeros = np.zeros(len(keys), np.int64)
    table = pa.table({
        "set_key": keys, "node": [sets[k][0] for k in keys], "copies": zeros + 1, "paths": pa.array([b""] * len(keys), pa.binary()),
        **dict.fromkeys(("low", "high", "block", "tree"), zeros),
    })
    made = []

    def sets_of(rows):
        made.append(len(rows))
        return [sets[k][1] for k in rows["set_key"].to_pylist()]

    found = np.concatenate(list(near_duplicates._compare_all(table, 0.8, sets_of)), 1)
    links = Counter()
    for a, (node, one) in sets.items():
        links[a] += sum(a != b and node == other and len(np.intersect1d(one, two)) >= 0.8 * len(np.union1d(one, two)) for b, (other, two) in sets.items())
    assert 20 < found.shape[1] < len(sets) and dict(found[:2].T.tolist()) == {k: n for k, n in links.items() if n}
    assert len(made) == 1


def test_sketches_tell_unrelated_sets_from_similar_ones():
    rng = np.random.default_rng(4)
    most = minhash.most_differences(0.8, 70)

    def apart(shared: int, own: int) -> np.ndarray:
        sets = rng.integers(0, 1 << 63, (2, 2000, shared + own), np.uint64) * np.uint64(2)
        sets[1, :, :shared] = sets[0, :, :shared]
        starts = np.arange(2000) * (shared + own)
        a, b = (minhash.signatures(s.ravel(), starts, starts + shared + own, 14, 5)[1] for s in sets)
        return minhash.differences(a, b)

    assert (apart(160, 20) <= most).mean() >= 0.998
    assert (apart(50, 150) > most).mean() >= 0.998
