"""Hard negatives against all rows scored by brute force."""

import math
import random

import pytest

from tablescope.llm import hardnegatives

from .helpers import stored

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string, positives string"


def by_hand(rows, is_anchor, positives=5, negatives=5, least=80, most=100):
    kept = [(i, [math.floor(256 * c) for c in v], label) for i, v, label in rows
            if None not in (i, v, label) and v and all(c is not None and math.isfinite(c) for c in v)]
    lengths = [len(v) for _, v, _ in kept]
    length = max(sorted(set(lengths)), key=lengths.count, default=0)
    kept, out = [r for r in kept if len(r[1]) == length], set()
    for anchor_id, q, label in kept:
        if is_anchor(anchor_id):
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, v, other in kept)
            for s, p in [(-s, i) for s, i, other in scored if other == label and i != anchor_id][:positives]:
                near = [(i, -t) for t, i, other in scored if other != label and least * s <= -100 * t <= most * s][:negatives]
                out |= {(anchor_id, p, rank + 1, i, s, t) for rank, (i, t) in enumerate(near)}
    return sorted(out)


def odd_vectors(seed=3, n=600, d=6):
    """Invented vectors: copies, near copies under other labels, negative and zero ones, and ones that take no part."""
    rng = random.Random(seed)
    base = [[rng.gauss(0, 0.4) for _ in range(d)] for _ in range(40)]
    rows = [(i, [c + rng.choice([0, 0, 0.01, 0.1]) * rng.gauss(0, 1) for c in rng.choice(base)], rng.choice([0, 0, 0, 1, 2])) for i in range(n)]
    rows += [(n, [0.0] * d, 1), (n + 1, None, 1), (n + 2, [NAN] * d, 1), (n + 3, [INF] + [0.0] * (d - 1), 1), (n + 4, [None] + [0.0] * (d - 1), 1),
             (n + 5, base[0], None), (n + 6, [], 0), (n + 7, [1.0], 0), (None, base[1], 0), (n + 10, [-c for c in base[2]], 7)]
    return [(i, v if v is None else [c if c is None else float.fromhex((c).hex()) for c in v], label) for i, v, label in rows]


def found(spark, rows, is_anchor="vec_id % 10 = 0", **options):
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)
    got = hardnegatives.hard_negatives(table, table.where(is_anchor), **options).collect()
    return sorted(map(tuple, got)), [(r.vec_id, r.embedding, r.label) for r in table.collect()]


@pytest.mark.parametrize("values", [1 << 22, 400])
def test_equals_brute_force(spark, monkeypatch, values):
    monkeypatch.setattr(hardnegatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hardnegatives, "BLOCK_ANCHORS", 25)
    got, stored_rows = found(spark, odd_vectors())
    assert got == by_hand(stored_rows, lambda i: i % 10 == 0)
    assert len(got) > 200


def test_scores_too_large_for_doubles(spark):
    rows = [(i, [3e6 + i, float(i % 5), -7.0], i % 2) for i in range(30)]
    got, stored_rows = found(spark, rows)
    assert got == by_hand(stored_rows, lambda i: i % 10 == 0) and got


def test_stops_before_the_end_of_the_lists():
    import numpy as np

    x = np.zeros((5000, 4))
    x[:, 0] = np.arange(5000)
    lists = hardnegatives.SortedLists(np.arange(5000), np.zeros(5000), x)

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ other

    lists.x = x.view(Counted)
    (rows, scores), = lists.best(np.array([2.0, 0, 0, 0]), np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    assert rows.tolist() == [4999, 4998, 4997, 4996, 4995] and Counted.scored < 100


def test_empty_tables(spark):
    assert found(spark, [])[0] == []
    assert found(spark, [(1, None, 1)])[0] == []
    assert found(spark, odd_vectors(), "false")[0] == []


def test_odd_table(spark, odd_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in stored(spark, odd_dir, "embeddings")]
    got, _ = found(spark, rows, "vec_id % 20 = 0")
    assert got == by_hand(rows, lambda i: i % 20 == 0)
