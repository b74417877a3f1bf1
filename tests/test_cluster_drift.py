"""Clusters that are moved from month to month."""

import random

import pytest

from quarry.operators import cluster_drift
from quarry.plans.breath import lines_of
from quarry.session import new_path


def next_month(clusters, points):
    """The same step row by row: cluster -> (size, weight, centre)."""
    members = {c: [] for c in clusters}
    for p in points:
        away = {c: sum((a - b) ** 2 for a, b in zip(p, centre)) for c, (_, _, centre) in clusters.items()}
        members[min(away, key=lambda c: (away[c], c))].append(p)
    out = {}
    for c, (_, weight, centre) in clusters.items():
        total = weight / 2 + len(members[c])
        sums = [sum(column) for column in zip(*members[c])] or [0.0] * len(centre)
        out[c] = (len(members[c]), total, [(x * weight / 2 + s) / total for x, s in zip(centre, sums)])
    return out


def by_month(rows):
    months = {}
    for r in rows:
        months.setdefault((r["year"], r["month"]), {})[r["cluster"]] = (r["size"], r["weight"], list(r["centre"]))
    return dict(sorted(months.items()))


def check(found, records):
    """Every month of ``found`` follows from the month before it."""
    assert list(found) == sorted(records)
    before = None
    for month, clusters in found.items():
        assert sorted(clusters) == [0, 1, 2]
        if before is None:
            assert sum(size for size, _, _ in clusters.values()) == len(records[month])
            assert all(size == weight for size, weight, _ in clusters.values())
        else:
            for c, (size, weight, centre) in next_month(before, records[month]).items():
                assert clusters[c][:2] == (size, pytest.approx(weight)) and clusters[c][2] == pytest.approx(centre)
        before = clusters


def test_a_stopped_run_goes_on_and_a_replay_changes_nothing(spark):
    rng = random.Random(5)
    months = {(2019, 12): 0, (2020, 1): 1, (2020, 3): 2}
    rows = [(*m, [rng.gauss(20 * (i % 3), 2) + shift, float(i % 3)]) for m, shift in months.items() for i in range(60)]
    rows += [(None, None, [1.0, 1.0])]
    schema = "year int, month int, features array<double>"
    path = new_path(spark, "test-drift")
    first = by_month(cluster_drift.follow_clusters(spark.createDataFrame(rows[:120], schema), path).collect())
    found = by_month(cluster_drift.follow_clusters(spark.createDataFrame(rows, schema), path).collect())
    assert {m: found[m] for m in first} == first
    check(found, {m: [r[2] for r in rows if r[:2] == m] for m in months})
    again = cluster_drift.follow_clusters(spark.createDataFrame(rows[:60], schema), path)
    assert by_month(again.collect()) == found
    with pytest.raises(ValueError):
        cluster_drift.follow_clusters(spark.createDataFrame([(2020, 2, [0.0, 0.0])], schema), path)


def test_too_few_different_records(spark):
    rows = [(2020, 1, [1.0, 1.0])] * 4 + [(2020, 2, [3.0, 1.0])]
    found = cluster_drift.follow_clusters(spark.createDataFrame(rows, "year int, month int, features array<double>"), new_path(spark, "test-drift"))
    found = by_month(found.collect())
    assert [size for size, _, _ in found[2020, 1].values()] == [4, 0, 0]
    assert found[2020, 2][0] == (1, 3.0, pytest.approx([5 / 3, 1.0]))
