"""Nearest and near-duplicate vectors against all pairs compared by brute force."""

import numpy as np
import pytest

from tablescope.llm import crosspolytope, hamming, jobs

from .helpers import stored

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, node string, key string"


def usable(v):
    return v is not None and len(v) > 0 and all(c is not None and np.isfinite(c) for c in v) and any(v)


def cosines(vectors):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    return x @ x.T


def groups_by_hand(rows, least=0.98):
    root, n_links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for kind in {(label, len(v)) for _, v, label in rows if usable(v) and label is not None}:
        at = [i for i, (_, v, label) in enumerate(rows) if usable(v) and (label, len(v)) == kind]
        near = cosines([rows[i][1] for i in at]) >= least
        for a, b in zip(*np.nonzero(near)):
            if a != b:
                n_links[at[a]] += 1
                root[find(at[a])] = find(at[b])
    ids = {}
    for i, (vec_id, *_) in enumerate(rows):
        if vec_id is not None:
            ids[find(i)] = min(vec_id, ids.get(find(i), vec_id))
    return [(r[0], n_links[i], ids.get(find(i)), r[0] == ids.get(find(i))) for i, r in enumerate(rows)]


def nearest_by_hand(rows, k=5, step=50):
    rows = [(i, v) for i, v, *_ in rows if usable(v)]
    near, out = cosines([v for _, v in rows]), {}
    for a, (query_id, _) in enumerate(rows):
        if query_id % step == 0:
            best = sorted((-near[a, b].round(12), i) for b, (i, _) in enumerate(rows) if i != query_id)[:k]
            out[query_id] = [i for _, i in best]
    return out


def odd_vectors(rng):
    """Invented vectors: groups of copies, near copies and chains, and ones that can't be compared."""
    rows = [(None, None, 1), (1, None, 1), (2, [0.0] * 12, 1), (3, [NAN] + [1.0] * 11, 1), (4, [INF] + [1.0] * 11, 1), (5, [None] + [1.0] * 11, 1), (6, [], 1), (7, [1.0, 2.0], 1), (8, [1.0, 2.0], 1), (9, [1.0, 2.0], None)]
    base = rng.normal(size=(40, 12))
    for i in range(400):
        v = base[i % 40] * 2 ** (i % 3) + rng.normal(size=12) * (0.12 if i % 4 else 0)
        rows.append((1000 - i, v.astype(np.float32).tolist(), i % 40 % 3))
    rows += [(2000 + i, base[0].astype(np.float32).tolist(), 0) for i in range(30)]
    return rows


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicates_of_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(crosspolytope, "BLOCK", block)
    rows = odd_vectors(np.random.default_rng(2))
    got = crosspolytope.near_duplicate_vectors(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(groups_by_hand(rows), key=repr)


def test_nearest_of_odd_vectors(spark):
    rows = [r for r in odd_vectors(np.random.default_rng(3)) if r[0] is not None and r[0] not in (7, 8, 9)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    want, got = nearest_by_hand(rows), {}
    for r in sorted(hamming.nearest(table, table.where("vec_id % 50 = 0")).collect(), key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [-1.0, 0.0], 2)], "vec_id long, embedding array<float>, label int")
    assert [(r.query_id, r.rank, r.vec_id) for r in hamming.nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    for table in (few.where("vec_id < 0"), few.where("vec_id < 0").withColumn("embedding", few.embedding)):
        assert hamming.nearest(table, table).count() == 0
        assert crosspolytope.near_duplicate_vectors(table).count() == 0
    assert hamming.nearest(few.where("vec_id = 0"), few.where("vec_id = 0")).count() == 0


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 8), dtype=np.uint8)
    for radius in (0, 5, 20, 29):
        index = hamming.MultiIndex(codes, radius)
        for code in codes[:20]:
            apart = np.bitwise_count(codes ^ code).sum(axis=1)
            assert index.within(code).tolist() == np.flatnonzero(apart <= radius).tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [(r.vec_id, r.embedding, r.label) for r in stored(spark, path, "embeddings")]
    assert sorted(map(tuple, jobs.near_duplicate_vectors(spark, path).collect()), key=repr) == sorted(groups_by_hand(rows), key=repr)
    want, got = nearest_by_hand(rows), {}
    for r in jobs.nearest_vectors(spark, path).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert got.keys() == want.keys()
    assert sum(len(got[q] & set(want[q])) for q in want) >= 0.9 * sum(map(len, want.values()))
