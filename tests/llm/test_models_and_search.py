"""Fitted models on held-out labels; near duplicates and nearest neighbours against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from crashcube.llm import kmeans_tree, near_duplicates, quality_rules, queries, toxicity
from crashcube.llm.probminhash import signatures, similarity, weighted


def test_sketches_estimate_the_exact_similarity():
    random = np.random.default_rng(5)
    sets = [dict(zip(random.choice(300, 150, replace=False).tolist(), random.integers(1, 5, 150).tolist())) for _ in range(6)]
    sets[1] = {**sets[0], 7: 3, 8: 1}
    owner = np.repeat(np.arange(6), [len(s) for s in sets])
    elements = np.concatenate([np.array(list(s), np.uint64) for s in sets])
    weights = np.concatenate([np.array(list(s.values()), float) for s in sets])
    sketch = signatures(owner, elements, weights, 6, 4000)
    for a, b in combinations(range(6), 2):
        x, y = sets[a], sets[b]
        exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())
        both = [(np.array(sorted(s), np.uint64), np.array([s[k] for k in sorted(s)], float)) for s in (x, y)]
        assert abs(similarity(*both) - exact) < 1e-9
        assert abs((sketch[a] == sketch[b]).mean() - exact) < 0.04


def test_weights_count_repeats():
    owner, elements, weights = weighted(np.array([1, 0, 0, 0]), np.array([5, 9, 5, 9], np.uint64))
    assert list(zip(owner, elements, weights)) == [(0, 5, 1), (0, 9, 2), (1, 5, 1)]


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    rows, words = [], [f"w{k}" for k in range(500)]
    for _ in range(12):
        base = random.choice(words, 120)
        for edits in (0, 0, 1, 1, 2, 2, 3, 6):
            copy = base.copy()
            copy[random.choice(120, edits, replace=False)] = [f"e{k}" for k in random.integers(0, 10**6, edits)]
            rows.append(" ".join(copy))
    rows += [None, "", "", "?!", "?!", "one two", "One, two!", "one three", "again " * 3000, "again " * 3000]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(rows)], "doc_id long, text string, class_id string, copies int")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(documents).collect()}
    expected = _classes_of_all_pairs(rows[:96]) + list(range(96, len(rows)))
    for a, b in ((99, 100), (101, 102), (104, 105)):
        expected[b] = expected[a]
    assert found == dict(enumerate(expected))


def _classes_of_all_pairs(texts):
    """The least position in each text's class, from comparing every text with every other."""
    words = [t.split() for t in texts]
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]
    least = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if k == high else k for k in least]
    return least


def test_near_copies_without_a_common_original_equal_all_pairs(spark, monkeypatch):
    # Copies that differ from each other by about the threshold: few are linked to any one of them.
    random = np.random.default_rng(8)
    base = [f"w{k}" for k in range(300)]
    texts = []
    for k in range(90):
        copy = list(base)
        for at in random.choice(300, random.integers(3, 7), replace=False):
            copy[at] = f"e{k}x{at}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    found = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _classes_of_all_pairs(texts)
    assert 5 < len(set(expected)) < 85
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(expected))


def test_no_documents_have_no_classes(spark):
    assert near_duplicates.classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 100), (95, 90)]
    found = {tuple(r) for r in near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(k, 1) for k in range(1, 41)} | {(90, 90), (95, 90), (100, 90)}


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 8)).astype(np.float32)
    vectors[100:160] = vectors[0]  # equal vectors, whose ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0] * 7 + [None]), (1080, [1.0])]
    found = kmeans_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20, count=10).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    answers = {}
    for r in sorted(found):
        assert abs(exact[r["query_id"], r["vec_id"]] - r["score"]) < 1e-12
        answers.setdefault(r["query_id"], []).append(r["vec_id"])
    assert list(answers) == list(range(0, 600, 20)) and all(len(a) == 10 for a in answers.values())
    truth = {q: [k for k in np.lexsort((np.arange(600), -exact[q].round(12))) if k != q][:10] for q in answers}
    assert answers[100] == truth[100]
    assert np.mean([len({*answers[q]} & {*truth[q]}) / 10 for q in answers]) >= 0.9


def test_recall_holds_where_the_sample_is_a_small_part(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(20_000, 16))
    monkeypatch.setattr(kmeans_tree, "SAMPLE_NUMBERS", 16 * 1_000)
    found = kmeans_tree.nearest(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), every=100)
    answers = {}
    for r in found.collect():
        answers.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = vectors[::100] @ vectors.T
    scores[np.arange(200), np.arange(0, 20_000, 100)] = -np.inf
    truth = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(answers[100 * k] & {*near}) / 20 for k, near in enumerate(truth.tolist())]) >= 0.93


def test_tight_groups_give_whole_results(spark, monkeypatch):
    # A tree fitted on a few vectors, tight groups of many and far ones of few: some leaves hold almost nothing.
    random = np.random.default_rng(6)
    centres, sizes = random.normal(size=(60, 8)) * 3, random.choice([3, 4, 60], 60)
    vectors = np.concatenate([c + random.normal(size=(n, 8)) / 100 for c, n in zip(centres, sizes)])
    monkeypatch.setattr(kmeans_tree, "PART_VECTORS", 40)
    monkeypatch.setattr(kmeans_tree, "LEAF_VECTORS", 4)
    rows = list(enumerate(random.permutation(vectors).tolist()))
    found = kmeans_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=5).collect()
    whole = np.array([v for _, v in rows])
    answers = {}
    for r in found:
        answers.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert len(answers) == len(whole[::5]) and all(sorted(a) == list(range(1, 21)) and q not in a.values() for q, a in answers.items())
    truth = {q: [k for k in np.argsort(-whole @ whole[q]) if k != q][:20] for q in answers}
    assert np.mean([len({*answers[q].values()} & {*truth[q]}) / 20 for q in answers]) >= 0.9


def test_few_vectors_return_all_others(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in kmeans_tree.nearest(few, every=20).orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert kmeans_tree.nearest(few.limit(0), every=20).count() == 0


def _area(score, label):
    rank = np.argsort(np.argsort(score))
    return (rank[label == 1].mean() - (label.sum() - 1) / 2) / (label == 0).sum()


def test_models_hold_on_labels_they_have_not_seen(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    for found, name in ((queries.toxic_documents(spark, folder), "toxic"), (queries.document_quality(spark, folder), "quality")):
        seen = found.where("held_out").join(queries.table(spark, folder, "labels"), "doc_id").select("score", name).toPandas()
        assert _area(seen["score"].to_numpy(), seen[name].to_numpy()) > 0.9


def test_odd_texts_are_scored(spark, odd):
    texts = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 200_000), (None, "word")], "doc_id long, text string")
    model = queries.toxicity_model(spark, odd)
    assert texts.count() == toxicity.score(texts, model).where("score between 0 and 1").count()
    assert toxicity.with_scores(texts, model, "toxic").where(F.col("toxic").isNotNull()).count() == 5
    rule = quality_rules.RuleModel(((((("words", 1.0, True)),), 2.0),), -1.0)
    assert [round(r["good"], 3) for r in quality_rules.with_scores(texts, rule, "good").collect()] == [0.269] * 5


def test_labels_that_tell_nothing_apart(spark):
    texts = spark.createDataFrame([(k, f"text {k}") for k in range(6)], "doc_id long, text string")
    for marks, score in (([], 0), ([0, 0, 0], 0), ([1, 1, 1], 1), ([None, 7], 0)):
        labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, label int")
        assert {round(r["score"], 6) for r in toxicity.score(texts, toxicity.fit(texts, labels)).collect()} == {score}
        assert {round(r["score"], 6) for r in quality_rules.with_scores(texts, quality_rules.fit(texts, labels)).collect()} == {score}
    same = spark.createDataFrame([(k, "same") for k in range(6)], texts.schema)
    half = spark.createDataFrame([(k, int(k < 2)) for k in range(4)], "doc_id long, label int")
    assert {round(r["score"], 6) for r in quality_rules.with_scores(same, quality_rules.fit(same, half)).collect()} == {0.5}


def test_paths_of_a_printed_tree():
    tree = "tree\n  If (feature 0 <= 1.5)\n   If (feature 1 > 2.0)\n    Predict: 1\n   Else (feature 1 <= 2.0)\n    Predict: 0\n  Else (feature 0 > 1.5)\n   Predict: 0\n"
    a, b = ("a", 1.5, False), ("b", 2.0, True)
    assert quality_rules.paths(tree, ["a", "b"]) == {(a,), (a, b), (a, ("b", 2.0, False)), (("a", 1.5, True),)}


def test_best_vectors_in_opened_leaves():
    random = np.random.default_rng(5)
    leaf, ids = np.repeat([2, 4, 7], [3, 30, 9]), random.permutation(42)
    vectors, points = random.integers(-2, 3, (42, 3)).astype(float), random.integers(-2, 3, (6, 3)).astype(float)  # many ties
    opened = [np.array(x) for x in ([4], [2, 7], [2, 4, 7], [9], [7], [2])]
    row, near, score = kmeans_tree.best_in_leaves(leaf, ids, vectors, points, opened, 5)
    for k, leaves in enumerate(opened):
        expected = sorted((-float(points[k] @ v), int(i)) for o, i, v in zip(leaf, ids, vectors) if o in leaves)[:5]
        assert [(-s, i) for s, i in zip(score[row == k].tolist(), near[row == k].tolist())] == expected
