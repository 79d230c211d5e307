"""Association rules of each group against all itemsets counted by brute force."""

import math
import random
from itertools import combinations

import pytest

from tablescope.operators import itemsets


def rules_by_hand(baskets, min_support, min_confidence):
    need = math.ceil(round(min_support * len(baskets), 9))
    items = sorted({i for b in baskets for i in b})
    freq = {}
    for size in range(1, 5):
        for s in combinations(items, size):
            n = sum(set(s) <= set(b) for b in baskets)
            if n >= need:
                freq[s] = n
    out = {}
    for s, n in freq.items():
        for b in s if len(s) > 1 else ():
            a = tuple(i for i in s if i != b)
            if n / freq[a] >= min_confidence:
                out[a, b] = (n / freq[a], n / len(baskets), n / freq[a] / (freq[b,] / len(baskets)))
    return out


def test_rules_by_group_are_complete(spark):
    rng = random.Random(4)
    groups = {g: [[i for i in "abcd" if rng.random() < p] for _ in range(n)] for g, n, p in (("north", 60, 0.5), ("south", 9, 0.3), ("one", 1, 1.0))}
    df = spark.createDataFrame([(g, b) for g, bs in groups.items() for b in bs], "region string, items array<string>")
    got = {}
    for r in itemsets.association_rules_by_group(df, "region", 0.1, 0.3).collect():
        got.setdefault(r.region, {})[tuple(r.antecedent), r.consequent] = (r.confidence, r.support, r.lift)
    for g, bs in groups.items():
        want = rules_by_hand(bs, 0.1, 0.3)
        assert got.get(g, {}).keys() == want.keys()
        assert all(got[g][k] == pytest.approx(v) for k, v in want.items())
