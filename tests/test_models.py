"""Models checked against independent calculations: brute-force itemsets, NumPy least squares, k-means groups."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablescope.operators import itemsets, prepare, regression
from tablescope.plans.tables import read_table


def brute_force_itemsets(baskets, min_support):
    n = len(baskets)
    need = max(1, math.ceil(round(min_support * n, 9)))
    counts = Counter()
    for b in baskets:
        items = sorted(set(b), key=lambda x: (x is None, x or ""))
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return {c: f for c, f in counts.items() if f >= need}


def mined(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_itemsets_with_null_items_and_repeats(spark):
    # Made-up baskets: a NULL item, repeated values and one item shared by two columns.
    rows = [("a", "a", None), ("a", "b", None), ("b", None, None), ("a", "b", "c"), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    baskets = prepare.build_transactions(df)
    got = mined(itemsets.frequent_itemsets(baskets, min_support=0.4))
    want = brute_force_itemsets([r["items"] for r in baskets.collect()], 0.4)
    assert got == want
    assert got[(None,)] == 4


def test_rare_items_never_reach_the_miner(spark, monkeypatch):
    rows = [(["all", None, f"only {i}"],) for i in range(40)] + [(["once"],)]
    seen, fit = [], itemsets.FPGrowth.fit
    monkeypatch.setattr(itemsets.FPGrowth, "fit", lambda self, df: seen.append((df.storageLevel.useMemory, df.collect())) or fit(self, df))
    got = mined(itemsets.frequent_itemsets(spark.createDataFrame(rows, "items array<string>"), min_support=0.5))
    assert got == {("all",): 40, (None,): 40, ("all", None): 40}
    (cached, baskets), = seen
    assert cached and sorted(len(b["items"]) for b in baskets) == [0] + [2] * 40


def test_support_threshold_uses_exact_decimal():
    assert itemsets.support_count(60, 0.05) == 3
    assert itemsets.support_count(61, 0.05) == 4


def test_regression_matches_numpy(spark, sf_small):
    readings = read_table(spark, sf_small, "sensor_readings")
    coefs = {r["term"]: r["coefficient"] for r in regression.regression_fit(readings).collect()}
    rows = prepare.assemble_features(readings).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    # Centred columns keep the identifier-like feature well conditioned for the SVD solver.
    centred = np.column_stack([x - x.mean(axis=0), np.ones(len(x))])
    beta, *_ = np.linalg.lstsq(centred, y, rcond=None)
    beta[-1] -= beta[:-1] @ x.mean(axis=0)
    design = np.column_stack([x, np.ones(len(x))])
    names = ["reading_id", "temperature", "humidity", "pressure", "wind_speed", "pm25", "intercept"]
    for name, b in zip(names, beta):
        assert coefs[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    m = regression.regression_metrics(readings).first()
    resid = y - design @ beta
    assert m["n_rows"] == len(y)
    assert m["rmse"] == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-6)
    assert m["r2"] == pytest.approx(1 - np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)


@pytest.mark.parametrize("partitions", [1, 4])
def test_regression_on_repeated_columns(spark, partitions):
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 300))
    y = 3 * a - b + rng.normal(size=300)
    df = spark.createDataFrame(np.c_[a, b, a, y].tolist(), "a double, b double, again double, y double").repartition(partitions)
    got = [r["coefficient"] for r in regression.regression_fit(df).collect()]
    want = np.linalg.lstsq(np.c_[a, b, a] - np.c_[a, b, a].mean(axis=0), y - y.mean(), rcond=None)[0]
    assert np.allclose(got[:3], want, rtol=1e-9) and math.isclose(got[3], y.mean() - np.c_[a, b, a].mean(axis=0) @ want, rel_tol=1e-9)


def test_regression_constant_label_gives_nan_r2(spark):
    df = spark.createDataFrame([(float(i), 5.0) for i in range(10)], "x double, y double")
    assert math.isnan(regression.regression_metrics(df).first()["r2"])


def test_itemsets_by_group_with_uneven_groups_match_brute_force(spark):
    # Made-up baskets: groups whose thresholds fall in different size classes,
    # a NULL group, NULL items, repeated baskets and empty baskets.
    import random
    rng = random.Random(3)
    rows = []
    for g, n in [("big", 900), ("mid", 120), ("tiny", 7), (None, 30)]:
        for _ in range(n):
            k = rng.randint(0, 5)
            rows.append((g, list({rng.choice(["a", "b", "c", "d", "e", "f", None]) for _ in range(k)})))
    df = spark.createDataFrame(rows, "grp string, items array<string>")
    got = {}
    for r in itemsets.frequent_itemsets_by_group(df, "grp", min_support=0.05).collect():
        got.setdefault(r["grp"], {})[tuple(r["items"])] = r["freq"]
        assert r["size"] == len(r["items"])
    by_group = {}
    for g, items in rows:
        by_group.setdefault(g, []).append(items)
    assert set(got) == set(by_group)
    for g, bs in by_group.items():
        assert got[g] == brute_force_itemsets(bs, 0.05)
