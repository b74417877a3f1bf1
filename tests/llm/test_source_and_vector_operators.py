"""Source divergences, vector codes and near-duplicate vectors against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm import divergence, near_vectors, vector_codes


def expected_divergences(rows, least_docs, smoothing, most_terms):
    """The divergences of (lang, source, text) rows by plain loops."""
    langs = defaultdict(lambda: defaultdict(Counter))
    docs = defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        langs[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergences_equal_brute_force(spark, monkeypatch):
    # Made-up documents: a hot source, nulls, non-ASCII letters, an empty text, and small tiles and stripes.
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 4)
    monkeypatch.setattr(divergence, "HELD_ENTRIES", 50)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 9)
    rng = random.Random(5)
    vocabulary = ["The", "the", "über", "ÜBER", "naïve", "漢字", "a1b", "x-y", "don't", "zebra", "é"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(rng.choice(["en", "de"]), rng.choice(["hot"] * 9 + [f"s{i}" for i in range(9)]), " ".join(rng.choices(vocabulary, k=rng.randrange(12))))
            for _ in range(300)]
    rows += [(None, None, "The the"), ("en", "silent", None), ("en", "", ""), ("fr", "a", "rare"), ("fr", "b", None)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, rank int")
    got = [tuple(r) for r in divergence.source_divergences(df, least_docs=5, smoothing=5, most_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_divergences(rows, 5, 5, 4)
    assert ("fr", "a", "pair", "b", 0, 1) in got
    assert divergence.source_divergences(df.limit(0)).count() == 0


def expected_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks of (id, vector) rows by full scans in every round."""
    ids = sorted(rows)
    x = np.floor(np.array([rows[i] for i in ids], float) * scale).astype(np.int64).reshape(len(ids), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        gaps = ((x[:, :, None] - books[None]) ** 2).sum(3)
        best = gaps.argmin(2)
        for p in range(0 if last else parts):
            for e in set(best[:, p].tolist()):
                own = x[best[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes = {i: ("".join(f"{e:02x}" for e in best[n]), int(gaps[n].min(1).sum())) for n, i in enumerate(ids)}
    return codes, hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def test_vector_codes_equal_full_scans(spark):
    # Made-up vectors on a coarse grid, so that ties are common; odd rows take no part.
    rng = random.Random(6)
    rows = {i: [rng.choice([-0.75, -0.3, 0.0, 0.25, 0.5]) for _ in range(8)] for i in range(400)}
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1e30] * 8, 1), (904, [0.1], 1), (-1, [], 1)]
    labels = {i: None if i % 3 == 0 else i % 2 for i in rows}
    df = spark.createDataFrame([(i, v, labels[i]) for i, v in rows.items()] + odd, "vec_id long, embedding array<float>, label int")
    got = vector_codes.vector_codes(df.repartition(3), entries=40, rounds=4, scale=16).collect()
    codes, digest = expected_codes({i: np.float32(v) for i, v in rows.items()}, 4, 40, 4, 16)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes and len(got) == len(codes)
    assert {r["codebooks_sha256"] for r in got} == {digest}
    totals = Counter()
    for i, (_, error) in codes.items():
        totals[labels[i]] += error
    assert all(r["label_error"] == totals[labels[r["vec_id"]]] for r in got)
    assert vector_codes.vector_codes(df.limit(0)).count() == 0
    assert vector_codes.vector_codes(df.where("vec_id < 3")).count() == 3


def test_nearest_is_exact_beyond_doubles():
    # Both entries are at squared distances that round to the same double.
    parts, entries = np.array([[2**27, 0]]), np.array([[-(2**27), 1], [-(2**27), 0]])
    distance, entry = vector_codes.nearest(parts, entries)
    assert (distance.tolist(), entry.tolist()) == ([2**56], [1])


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    # Made-up clusters around random directions, with copies, scaled copies and odd rows; small tiles.
    monkeypatch.setattr(near_vectors, "TILE", 20)
    monkeypatch.setattr(near_vectors, "STRIP", 7)
    monkeypatch.setattr(near_vectors, "PAIRS", 11)
    rng = np.random.default_rng(7)
    rows = []
    for spread, size in ((0.0, 12), (0.01, 60), (0.02, 60), (0.025, 60), (0.3, 60)):
        centre = rng.normal(size=32) / 32**0.5
        rows += [(centre + rng.normal(size=32) * spread) * rng.choice([1, 1, 5]) for _ in range(size)]
    rows = [np.float32(r) for r in rows]
    labels = [i % 2 for i in range(len(rows))]
    order = rng.permutation(len(rows)).tolist()
    odd = [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan")] * 32, 1), (1003, rows[0].tolist(), None), (1004, [2.0], 0), (1005, [3.0], 0)]
    data = [(order[i], rows[i].tolist(), labels[i]) for i in range(len(rows))]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.mark_near_vectors(df).collect()}

    x = np.array(rows, float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    component = np.array(order)
    for _ in rows:
        component = np.minimum(component, np.where(near, component, len(rows)).min(1))
    want = {order[i]: (int(near[i].sum()), int(component[i]), bool(component[i] == order[i])) for i in range(len(rows))}
    want |= {i: (0, i, True) for i in (1000, 1001, 1002, 1003)} | {1004: (1, 1004, True), 1005: (1, 1004, False)}
    assert got == want
    assert 0 < near.sum() < near.size / 4
    assert near_vectors.mark_near_vectors(df.limit(0)).count() == 0
