"""Budgets against hand-made trees, and the chosen documents against their budgets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablescope.llm import jobs, mixture

from .helpers import ODD_TEXTS, documents


def budgets(spark, leaves, total, weights):
    rows = spark.createDataFrame([(list(path), float(n)) for path, n in leaves.items()], "path array<string>, capacity double")
    found = mixture.budgets(rows, total, weights, len(next(iter(leaves)))).collect()
    return {tuple(r.leaf.split(mixture.SEPARATOR)): round(r.budget, 6) for r in found}


def test_budgets_follow_weights_and_shortages_stay_in_the_family(spark):
    leaves = {("web", "en", "a"): 1000, ("web", "en", "b"): 10, ("web", "de", "c"): 1000, ("books", "en", "d"): 1000}
    assert budgets(spark, leaves, 400, {}) == {("web", "en", "a"): 90, ("web", "en", "b"): 10, ("web", "de", "c"): 100, ("books", "en", "d"): 200}
    assert budgets(spark, leaves, 400, {("web",): 3, ("web", "en"): 2}) == {("web", "en", "a"): 190, ("web", "en", "b"): 10, ("web", "de", "c"): 100, ("books", "en", "d"): 100}
    # The whole family of books is short: the other domain takes the rest.
    leaves[("books", "en", "d")] = 50
    assert budgets(spark, leaves, 400, {}) == {("web", "en", "a"): 165, ("web", "en", "b"): 10, ("web", "de", "c"): 175, ("books", "en", "d"): 50}
    assert budgets(spark, leaves, 9999, {("web", "de"): 0}) == {("web", "en", "a"): 1000, ("web", "en", "b"): 10, ("books", "en", "d"): 50}


@pytest.mark.parametrize("epochs", [1, 3])
def test_chosen_documents_fill_their_budgets(spark, epochs):
    rows = [(i, "x" * (i % 90), "en" if i % 3 else None, f"s{min(i % 10, 4)}") for i in range(4000)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, lang string, source string, epoch string, leaf string")
    got = mixture.mix(docs, {("", "en"): 4}, 0.5, epochs, seed=1).withColumn("tokens", mixture.about_tokens()).collect()
    available, chosen, times = defaultdict(int), defaultdict(int), defaultdict(list)
    for _, text, lang, source in rows:
        available["", lang or "", source] += len(text) // 4 + 1
    for r in got:
        chosen["", r.lang or "", r.source] += r.tokens
        times[r.doc_id].append(r.epoch)
    want = budgets(spark, {k: n * epochs for k, n in available.items()}, 0.5 * sum(available.values()), {("", "en"): 4})
    assert all(0 <= chosen[k] - want[k] < 23 for k in available)
    assert all(sorted(t) == list(range(len(t))) and len(t) <= epochs for t in times.values())
    again = mixture.mix(docs, {("", "en"): 4}, 0.5, epochs, seed=1).select("doc_id", "epoch")
    assert sorted(map(tuple, again.collect())) == sorted((r.doc_id, r.epoch) for r in got)


def test_no_source_with_a_budget_is_empty(spark):
    rows = [(0, "x" * 4000, "single"), *((i, "x" * (40_000 if i == 1 else 40), "uneven") for i in range(1, 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        assert {r.source for r in mixture.mix(docs, share=0.05, seed=seed).collect()} == {"single", "uneven"}
    assert {r.source for r in mixture.mix(docs, {("", "", "single"): 0}, 0.05).collect()} == {"uneven"}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, source="one")
    assert sorted(map(str, mixture.mix(docs).drop("epoch").collect())) == sorted(map(str, docs.collect()))
    assert mixture.mix(documents(spark, [])).count() == 0


def test_job_reaches_its_weights(spark, sf_mid):
    n = {r.lang: r.n for r in jobs.mixture(spark, sf_mid).groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert n["en"] / sum(n.values()) == pytest.approx(0.5, abs=0.02)
