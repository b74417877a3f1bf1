"""Model jobs: laws, brute-force checks and held-out quality floors on whole tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import bayes, clustering
from quarry.operators.ranking import rank_within
from quarry.operators.splits import random_split
from quarry.plans import  libsvm, numeric


def check_kmeans_laws(report, pts):
    assert 1 <= len(report) <= 3
    x = np.array(pts)
    assert sum(r["size"] for r in report) == report[0]["rows"] == len(pts)
    centres = {r["cluster"]: np.array(r["centre"]) for r in report}
    order = sorted(centres)
    d = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in order], axis=1)
    nearest = np.array(order)[d.argmin(axis=1)]
    assert math.isclose(report[0]["cost"], d.min(axis=1).sum(), rel_tol=1e-9)
    span = x.max(axis=0) - x.min(axis=0)
    for r in report:
        members = x[nearest == r["cluster"]]
        assert len(members) == r["size"]
        assert np.all(np.abs(members.mean(axis=0) - centres[r["cluster"]]) <= 0.001 * span + 1e-9)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_kmeans_laws(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    report = numeric.kmeans_breath_clusters(spark, folder).collect()
    pts = [r["features"] for r in numeric.numeric_csv_vectors(spark, folder).collect()]
    check_kmeans_laws(report, pts)


def test_kmeans_assignments_are_nearest(spark, sf0001):
    got = {r["line_id"]: r for r in numeric.kmeans_assignments(spark, sf0001).collect()}
    points = {r["line_id"]: r["features"] for r in numeric.numeric_csv_vectors(spark, sf0001).collect()}
    assert got.keys() == points.keys()
    ids = sorted(points)
    x, cluster = np.array([points[i] for i in ids]), np.array([got[i]["cluster"] for i in ids])
    # Centres are their members' means to within 0.1% of the range, so distances agree nearly.
    means = np.stack([x[cluster == c].mean(axis=0) for c in range(3)])
    away = np.sqrt(((x[:, None] - means[None]) ** 2).sum(axis=2))
    slack = 0.002 * np.linalg.norm(x.max(axis=0) - x.min(axis=0))
    assert np.all(away[np.arange(len(ids)), cluster] <= away.min(axis=1) + slack)
    assert np.allclose(np.sqrt([got[i]["distance"] for i in ids]), away.min(axis=1), atol=slack)


def test_kmeans_counts_the_lines_it_leaves_out(spark):
    # Made-up lines, two of them without six numbers.
    values = ["0,1,0,2,35,4", "1,0,1,3,70,2", "2,3,0,5,0,1", "0,1,0,2,n/a,4", ""]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    assert numeric.fit_numeric_kmeans(lines, k=2)[1] == {True: 3, False: 2}


def test_unsettled_centres_raise_an_error(spark):
    points = spark.createDataFrame([([0.0],), ([1.0],), ([10.0],)], "features array<double>")
    with pytest.raises(RuntimeError):
        clustering.settle_centres(points, [[0.0], [4.0]], max_rounds=0)
    assert clustering.settle_centres(points, [[0.0], [4.0]], max_rounds=3) == [[0.5], [10.0]]


def test_assign_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([([1.0, 0.0],)], "features array<double>")
    r = clustering.assign(df, [[0.0, 0.0], [2.0, 0.0]]).first()
    assert r["cluster"] == 0 and r["distance"] == 1.0


def test_naive_bayes_maps_positions_back_to_labels(spark):
    # Made-up counts with labels that have gaps.
    train = spark.createDataFrame(
        [(0.0, [5.0, 0.0]), (0.0, [4.0, 1.0]), (99.0, [0.0, 5.0]), (7.0, [2.0, 2.0])], "label double, features array<double>"
    )
    fit = bayes.fit_naive_bayes(train)
    assert fit.labels == [0.0, 7.0, 99.0]
    pred = {tuple(r["features"]): r["prediction"] for r in bayes.predict(fit, train).collect()}
    assert pred[(0.0, 5.0)] == 99.0 and pred[(5.0, 0.0)] == 0.0
    table = bayes.model_table(spark, fit).where("label = 99.0 AND feature = 1").first()
    assert math.isclose(table["log_prior"], math.log(2 / 7))
    assert math.isclose(table["log_likelihood"], math.log(6 / 7))


def test_naive_bayes_libsvm_quality(spark, sf001):
    r = libsvm.naive_bayes_libsvm(spark, sf001).first()
    assert r["train_rows"] + r["test_rows"] == r["points"]
    assert abs(r["test_rows"] - 0.3 * r["points"]) <= 0.02 * r["points"]
    assert r["accuracy_percent"] >= 80


def test_naive_bayes_labelled_csv_splits_by_key_hash(spark, sf001):
    import hashlib

    points = [r for r in numeric.labelled_csv_points(spark, sf001).collect() if min(r["features"]) >= 0]
    train = sum(int(hashlib.md5(f"13:{r['line_id']}".encode()).hexdigest()[:8], 16) / 2**32 < 0.7 for r in points)
    r = numeric.naive_bayes_labelled_csv(spark, sf001).first()
    assert (r["train_rows"], r["test_rows"]) == (train, len(points) - train)


def test_random_split_is_complete_and_near_weights(spark, sf001):
    sizes = {r["split"]: r["rows"] for r in libsvm.random_split_sizes(spark, sf001).collect()}
    p = sum(sizes.values())
    assert p == libsvm.libsvm_points(spark, sf001).count()
    assert abs(sizes["train"] - 0.7 * p) <= 4 * math.sqrt(0.21 * p) + 1


def test_random_split_assigns_each_row_once(spark):
    df = spark.range(1000)
    s = random_split(df, (0.6, 0.4), 1234, key="id")
    assert s.count() == 1000 and s.select("id").distinct().count() == 1000


def test_rank_within_matches_row_number(spark):
    names = [f"f{i}" for i in range(200)] + ["10", "2", "_x", ".y"]
    df = spark.createDataFrame([(i, "a" if i % 3 else "b", n) for i, n in enumerate(names)], "id bigint, g string, n string")
    got = {r["id"]: r["label"] for r in rank_within(df, "g", "n", slices=5).collect()}
    for g in ("a", "b"):
        members = sorted((n, i) for i, n in enumerate(names) if ("a" if i % 3 else "b") == g)
        for rank, (_, i) in enumerate(members):
            assert got[i] == rank


def test_perceptron_libsvm_holdout_quality(spark, sf001):
    r = libsvm.perceptron_libsvm_holdout(spark, sf001).first()
    pts = libsvm.libsvm_label_counts(spark, sf001).collect()
    total = sum(p["points"] for p in pts)
    assert abs(r["test_rows"] - 0.4 * total) <= 0.02 * total
    assert r["accuracy"] >= max(p["points"] for p in pts) / total - 0.05


def test_silhouette_equals_all_pairs(spark):
    import random

    from quarry.operators import clustering

    # Made-up points with copies, and one far away that is alone in its cluster.
    rng = random.Random(8)
    points = [[rng.choice([0, 1, 9, 10]) + rng.random() * rng.choice([0, 1]), float(rng.randrange(3))] for _ in range(60)] + [[500.0, 0.0]]
    centres = [[0.5, 1.0], [9.5, 1.0], [500.0, 0.0], [-900.0, 0.0]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    clusters = [min(range(4), key=lambda c: gap(p, centres[c])) for p in points]
    scores = []
    for p, own in zip(points, clusters):
        away = {c: [gap(p, q) for q, d in zip(points, clusters) if d == c] for c in set(clusters)}
        b = min(sum(v) / len(v) for c, v in away.items() if c != own)
        a = sum(away[own]) / max(1, len(away[own]) - 1)
        scores.append((b - a) / max(a, b) if len(away[own]) > 1 else 0.0)
    df = spark.createDataFrame([(p,) for p in points], "features array<double>")
    used, cost, score = clustering.silhouette(df, centres)
    assert used == [0, 1, 2]
    assert cost == pytest.approx(sum(gap(p, centres[c]) for p, c in zip(points, clusters)))
    assert score == pytest.approx(sum(scores) / len(scores))


def test_cluster_count_finds_separate_groups(spark):
    from quarry.operators import clustering

    # Made-up points in three tight groups.
    points = [([c + i * 0.01, c * 2.0],) for c in (0.0, 50.0, 100.0) for i in range(20)]
    rows = clustering.compare_cluster_counts(spark.createDataFrame(points, "features array<double>"), range(2, 6)).collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5]
    assert [r["k"] for r in rows if r["best"]] == [3]
    assert clustering.compare_cluster_counts(spark.createDataFrame([], "features array<double>"), range(2, 4)).count() == 0


def test_preview_shows_ten_points_of_the_tail(spark, sf0001):
    from quarry.plans.libsvm import libsvm_preview, libsvm_tail_features

    shown = {r["line_id"]: r for r in libsvm_preview(spark, sf0001).collect()}
    whole = {r["line_id"]: r for r in libsvm_tail_features(spark, sf0001).collect()}
    assert len(shown) == 10 and all(whole[i] == r for i, r in shown.items())


def test_chosen_features_alone_decide_the_accuracy(spark):
    from quarry.operators.feature_choice import accuracy_with

    # Feature 2 tells the labels apart, feature 4 misleads about the first test point; one point has no entries.
    rows = [(1.0, "train", [2, 5], [3.0, 1.0]), (2.0, "train", [4, 5], [3.0, 1.0]), (1.0, "train", [], []),
            (1.0, "test", [2, 4], [2.0, 9.0]), (2.0, "test", [4, 5], [5.0, 4.0])]
    points = spark.createDataFrame(rows, "label double, split string, indices array<int>, values array<double>")
    assert [accuracy_with(points, 5, kept) for kept in ([2, 5], [4, 5], [1, 2, 3, 4, 5])] == [100.0, 50.0, 50.0]
    assert accuracy_with(points.where("split = 'train'"), 5, [2, 5]) is None
