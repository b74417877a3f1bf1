"""k-means clustering with ``pyspark.ml`` and exact per-row assignment.

Spark's ``KMeansModel`` has no cost for arbitrary rows, and its training cost is measured
before the last centre update. Here the fitted centres become literal column expressions,
so the nearest centre, its squared distance and the cost are computed in one JVM pass with
no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import with_computed
from quarry.session import persisted


def fit_kmeans(points: DataFrame, features_col: str = "features", k: int = 3, max_iter: int = 50,
               tol: float = 1e-4, seed: int = 1) -> KMeansModel:
    """Fit Euclidean k-means (k-means|| start, no scaling) on an ``array<double>`` column."""
    data = points.select(array_to_vector(F.col(features_col)).alias("features"))
    km = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||", initSteps=2,
                distanceMeasure="euclidean", featuresCol="features")
    return km.fit(data)


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an ``array<double>`` to a fixed centre."""
    terms = [(F.get(features, i) - F.lit(v)) * (F.get(features, i) - F.lit(v)) for i, v in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def assign(points: DataFrame, centres: Sequence[Sequence[float]], features_col: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and ``distance`` (squared)."""
    dists = [squared_distance(F.col(features_col), c) for c in centres]
    out = points
    for i, d in enumerate(dists):
        out = out.withColumn(f"_d{i}", d)
    best = F.least(*[F.col(f"_d{i}") for i in range(len(centres))]) if len(centres) > 1 else F.col("_d0")
    cluster = None
    for i in range(len(centres)):
        cond = F.col(f"_d{i}") == F.col("_dmin")
        cluster = F.when(cond, F.lit(i)) if cluster is None else cluster.when(cond, F.lit(i))
    out = out.withColumn("_dmin", best).withColumn("cluster", cluster.cast("int")).withColumn("distance", F.col("_dmin"))
    return out.drop(*[f"_d{i}" for i in range(len(centres))], "_dmin")


def cluster_report(assigned: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row per non-empty cluster: ``cluster``, ``size``, ``centre``, ``rows``, ``cost``."""
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("_cost"))
    whole = Window.partitionBy()
    return per.select(
        "cluster",
        "size",
        F.element_at(lit_centres, F.col("cluster") + 1).alias("centre"),
        F.sum("size").over(whole).cast("bigint").alias("rows"),
        F.sum("_cost").over(whole).alias("cost"),
    )


def settle_centres(points: DataFrame, centres: Sequence[Sequence[float]], features_col: str = "features",
                   tolerance: float = 1e-3, max_rounds: int = 20) -> list[list[float]]:
    """Make the centres agree with their members.

    A fit can stop while a boundary row would still change cluster, so a centre need not be
    the mean of the rows nearest to it. Each round assigns the rows, compares every centre
    with its members' mean (one aggregation), and replaces the centres by the means until
    each differs by at most ``tolerance`` times that dimension's range. Usually the centres
    agree at once, costing one pass. Centres that still disagree after ``max_rounds``
    replacements raise an error.
    """
    dims = len(centres[0])
    x = [F.get(F.col(features_col), i) for i in range(dims)]
    spans = points.agg(*[(F.max(c) - F.min(c)).alias(f"s{i}") for i, c in enumerate(x)]).first()
    limit = [tolerance * float(spans[f"s{i}"] or 0.0) for i in range(dims)]
    current = [list(c) for c in centres]
    for _ in range(max_rounds + 1):
        means = {
            r["cluster"]: [r[f"m{i}"] for i in range(dims)]
            for r in assign(points, current, features_col)
            .groupBy("cluster")
            .agg(*[F.avg(F.get(F.col(features_col), i)).alias(f"m{i}") for i in range(dims)])
            .collect()
        }
        if all(abs(m[i] - current[c][i]) <= limit[i] for c, m in means.items() for i in range(dims)):
            return current
        for c, m in means.items():
            current[c] = [float(v) for v in m]
    raise RuntimeError("k-means centres still differ from their members' means; allow more iterations")


def kmeans_centres(points: DataFrame, features_col: str = "features", k: int = 3, max_iter: int = 50,
                   tol: float = 1e-4, seed: int = 1) -> list[list[float]]:
    """Fit k-means on ``points`` and return centres that agree with their members.

    The fit and the settling rounds share ``max_iter`` iterations. Cache ``points`` if they
    are costly to compute: several passes read them.
    """
    model = fit_kmeans(points, features_col, k, max_iter, tol, seed)
    return settle_centres(points, centres_of(model), features_col, max_rounds=max_iter - model.summary.numIter)


def silhouette(points: DataFrame, centres: Sequence[Sequence[float]], features_col: str = "features") -> tuple[list[int], float, float]:
    """The clusters that have rows, the cost, and the mean silhouette by squared distance.

    The summed squared distance from a row to a cluster of m rows is m times its squared distance
    to their mean plus their own spread around it. So each cluster's size, mean and spread, from
    one pass, give every row's score in a second one, and no two rows are ever compared.
    """
    dims = range(len(centres[0]))
    stats = assign(points, centres, features_col).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("cost"),
        *[F.avg(F.get(F.col(features_col), i)).alias(f"m{i}") for i in dims]).orderBy("cluster").collect()
    mean = {r["cluster"]: [r[f"m{i}"] for i in dims] for r in stats}
    # The spread around the mean is the cost less what the centre is off the mean.
    spread = {r["cluster"]: max(0.0, r["cost"] - r["n"] * sum((m - c) ** 2 for m, c in zip(mean[r["cluster"]], centres[r["cluster"]])))
              for r in stats}
    cost = sum(r["cost"] for r in stats)
    if len(stats) < 2:
        return list(mean), cost, 0.0
    # Each row's mean squared distance to the rows of every cluster, its own position among them, and its size.
    away = F.array(*[squared_distance(F.col(features_col), mean[r["cluster"]]) + spread[r["cluster"]] / r["n"] for r in stats])
    place = F.array_position(F.array(*[F.lit(r["cluster"]) for r in stats]), F.col("cluster")).cast("int") - 1
    size = F.get(F.array(*[F.lit(r["n"]) for r in stats]), F.col("place"))
    rows = with_computed(assign(points, centres, features_col), away=away, place=place)
    own = F.get("away", F.col("place")) * F.col("size") / F.greatest(F.col("size") - 1, F.lit(1))
    other = F.array_min(F.filter("away", lambda _, i: i != F.col("place")))
    rows = with_computed(with_computed(rows, size=size), own=own, other=other)
    larger = F.greatest("own", "other")
    score = F.when((F.col("size") > 1) & (larger > 0), (F.col("other") - F.col("own")) / larger).otherwise(0.0)
    return list(mean), cost, rows.agg(F.avg(score)).first()[0]


def compare_cluster_counts(points: DataFrame, counts: Sequence[int], max_iter: int = 50, seed: int = 1, parallelism: int = 4) -> DataFrame:
    """One row per number of clusters in ``counts``: k, centres (of clusters with rows), cost,
    silhouette, and best for the highest silhouette (ties: the fewest clusters)."""
    with persisted(points.select("features")) as rows:

        def fitted(k: int) -> tuple:
            centres = centres_of(fit_kmeans(rows, k=k, max_iter=max_iter, seed=seed))
            centres = settle_centres(rows, centres, max_rounds=max_iter)
            used, cost, score = silhouette(rows, centres)
            return k, [centres[c] for c in used], cost, score

        found = []
        if not rows.isEmpty():
            with ThreadPoolExecutor(parallelism) as pool:
                found = list(pool.map(fitted, sorted(counts)))
    best = max(found, key=lambda r: (r[3], -r[0]), default=None)
    return points.sparkSession.createDataFrame(
        [(*r, r is best) for r in found], "k int, centres array<array<double>>, cost double, silhouette double, best boolean")
