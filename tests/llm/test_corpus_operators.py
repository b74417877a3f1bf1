"""Search, mixing, sharding, toxicity and licences on small made-up tables."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import mixing, sharding, topk_search, toxicity


def test_top_matches_equal_brute_force(spark, monkeypatch):
    # Made-up vectors with ties, a repeated row, a null, an infinite component and another length.
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(topk_search, "SHARD_VECTORS", 10)
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) for _ in range(4)]) for i in range(60)]
    odd = [(60, None), (61, [0.1, None, 0.2, 0.3]), (62, [float("inf"), 0.0, 0.0, 0.0]), (63, [9.0]), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", topk_search.whole_numbers(F.col("embedding")).alias("vector"))
    got = {}
    for r in topk_search.top_matches(vectors, F.col("vec_id") % 5 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    for q in range(0, 60, 5):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert set(got) == set(range(0, 60, 5))


def test_large_scores_stay_exact():
    big = np.array([[2**28, 3], [2**28, 2]])
    row, col, score = topk_search.tile_best(np.array([9]), big[:1], np.array([1, 2]), big, 1)
    assert (row.tolist(), col.tolist(), score) == ([0], [0], [2**56 + 9])


def test_huge_components_and_shared_ids_are_searched(spark):
    # Made-up vectors: components beyond a bigint, and two vectors under one id.
    rows = [(0, [1.0, 0.0]), (1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.5, 0.0]), (3, [0.25, 0.0]), (3, [0.25, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", topk_search.whole_numbers(F.col("embedding")).alias("vector"))
    got = topk_search.top_matches(vectors, F.col("vec_id") < 2).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got) if r["query_id"] == 0] == [
        (1, 2**63 - 1), (3, 256 * 128), (3, 256 * 64), (2, -(2**63))]
    # Scores beyond the range are equal, so the smaller id comes first.
    assert [r["vec_id"] for r in sorted(got) if r["query_id"] == 1] == [0, 3, 3, 2]


def test_smallest_capacity_is_least():
    rng = random.Random(2)
    for _ in range(50):
        sizes = np.array([rng.randrange(0, 9) for _ in range(rng.randrange(4, 8))])
        shards = rng.randrange(1, 5)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        least = min(max(int(sizes[a:b].sum()) for a, b in zip([0, *c], [*c, len(sizes)])) for c in cuts)
        ends = sharding.balanced_ends(sizes, shards)
        loads = [int(sizes[a:b].sum()) for a, b in zip([0, *ends], ends)]
        assert sharding.smallest_capacity(sizes, shards) == least == max(loads)
        assert ends[-1] == len(sizes)


def test_shards_keep_equal_texts_together(spark):
    # Made-up texts: one holds a third of all rows.
    texts = ["hot"] * 100 + [f"text {i} " * (i % 7) for i in range(198)] + [None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.assign_shards(df, shards=5).collect()
    assert len(rows) == 300 and len({r["shard"] for r in rows if texts[r["doc_id"]] == "hot"}) == 1
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert sharding.assign_shards(df.limit(0), shards=5).count() == 0


def test_mixture_meets_its_targets(spark):
    shares = np.array([0.7, 0.2, 0.1])
    assert abs(mixing.passes(shares, mixing.fitted_exponent(shares, max_passes=2.0)).max() - 2) < 1e-6
    exponent = mixing.fitted_exponent(shares, min_entropy=1.0)
    assert abs(mixing.entropy(mixing.tempered(shares, exponent)) - 1.0) < 1e-6
    # Made-up documents: one large source, one small, one null and one without words.
    rows = [(i, "w " * 10, "big", 0.5) for i in range(4000)] + [(i, "w " * 10, "small", 0.5) for i in range(4000, 5000)]
    rows += [(5000, "w", None, 0.5), (5001, None, "empty", 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, position double")
    used = mixing.mixture(df.where("source IN ('big', 'small')"), max_passes=1.5).groupBy("source").count()
    assert {r["source"]: round(r["count"] / 100) for r in used.collect()} == {"big": 40, "small": 15}
    everything = mixing.mixed_documents(df)
    assert everything.columns == df.columns
    assert everything.select("doc_id").distinct().count() == len(rows)
    assert mixing.mixture(df.limit(0)).count() == 0


def test_documents_of_a_mixture_have_places_of_their_own(spark):
    # Made-up documents, many to a block: a large source, a small one, and one whose texts are null.
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 6 > 0, "one two three").alias("text"),
        F.when(F.col("id") % 6 == 0, "empty").when(F.col("id") % 6 == 1, "small").otherwise("big").alias("source"))
    used = mixing.mixture(rows, max_passes=2.5)
    places = {r["source"]: r for r in used.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("places"), F.min("position").alias("low"),
        F.max("position").alias("high"), F.avg("position").alias("middle"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert {source: r["ids"] for source, r in places.items()} == {"big": 40_000, "small": 10_000, "empty": 10_000}
    assert places["big"]["n"] == 40_000 and places["empty"]["n"] == 10_000 and abs(places["small"]["n"] - 25_000) < 100
    for r in places.values():
        assert r["places"] > 0.999 * r["n"] and r["low"] >= 0 and r["high"] <= 1 and abs(r["middle"] - 0.5) < 0.01


def test_both_limits_of_a_mixture_hold():
    shares = np.array([1 - 1e-5, 1e-5])
    assert mixing.passes(shares, mixing.fitted_exponent(shares, min_entropy=0.69)).max() > 10_000
    assert abs(mixing.passes(shares, mixing.fitted_exponent(shares, 2.0, 0.69)).max() - 2) < 1e-6
    # An entropy that the shares already have leaves them as they are.
    assert mixing.fitted_exponent(shares, 2.0, 0.0) == 1.0


def test_words_of_scripts_without_spaces_are_counted(spark):
    texts = ["two words", "\u4f60\u597d\u4e16\u754c", "x \u4f60\u597d", "\U00020000\U00020001", "caf\u00e9 don't", " \n", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(mixing.word_count(F.col("text"))).collect()] == [2, 4, 3, 2, 2, 0, 0]


def test_any_number_of_sources_is_mixed(spark):
    # Made-up documents: one source of eight words and 120,000 of one or two.
    n = 120_000
    totals = spark.range(n).select(F.col("id").cast("string").alias("source"), F.when(F.col("id") == 0, 8).otherwise(1 + F.col("id") % 2).alias("n"))
    shares = np.array([8, *(1 + i % 2 for i in range(1, n))]) / (8 + sum(1 + i % 2 for i in range(1, n)))
    for target in ({"max_passes": 2.0, "min_entropy": None}, {"max_passes": None, "min_entropy": 11.66}):
        reads = mixing.passes(shares, mixing.fitted_exponent(shares, **target))
        got = {r["source"]: r["reads"] for r in mixing.source_reads(totals, **target).collect()}
        assert np.allclose([got[str(i)] for i in range(n)], reads, rtol=1e-6)
    docs = totals.select(F.col("source").cast("long").alias("doc_id"), F.repeat(F.lit("w "), F.col("n").cast("int")).alias("text"), "source")
    assert mixing.mixture(docs).select("doc_id").distinct().count() == n


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up texts, toxic only if an insult stands next to a group's name.
    rng = random.Random(4)
    rows = []
    for i in range(2000):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(300)}" for _ in range(20)] + ["dolts"] * insult + ["martians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(df.drop("label"), df.where("doc_id < 1500").select("doc_id", "label"))
    odd = spark.createDataFrame([(9000, None), (9001, ""), (None, "x")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(model, df.select("doc_id", "text").union(odd)).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[1500:]]
    assert sum(right) > 0.97 * len(right)
    assert all(0 <= scores[i] <= 1 for i in (9000, 9001, None))
    assert toxicity.score(model, odd.limit(0)).count() == 0
    # Each row is judged by its own text, whatever its id.
    shared = spark.createDataFrame([(None, "dolts martians"), (1, "dolts martians"), (1, "w1 w2"), (None, None)], "doc_id long, text string")
    assert {tuple(r) for r in toxicity.drop_toxic(model, shared).collect()} == {(1, "w1 w2"), (None, None)}


def test_toxicity_catches_many_different_pairs(spark):
    # Made-up texts with 30 insults and 30 group names, toxic only where one of each stands together.
    rng = random.Random(5)
    rows = []
    for i in range(10_000):
        insult, group = rng.random() < 0.28, rng.random() < 0.28
        words = [f"w{rng.randrange(1000)}" for _ in range(30)] + [f"dolt{rng.randrange(30)}"] * insult + [f"martian{rng.randrange(30)}"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(df.drop("label"), df.where("doc_id < 8500").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(model, df.where("doc_id >= 8500")).collect()}
    caught = [scores[i] >= toxicity.TOXIC for i, _, label in rows[8500:] if label]
    alarms = [scores[i] >= toxicity.TOXIC for i, _, label in rows[8500:] if not label]
    assert sum(caught) >= 0.9 * len(caught) and sum(alarms) <= 0.02 * len(alarms)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.drop_toxic(model, docs).count() == 2
