"""The stages of the corpus pipeline."""

from collections import Counter

import corpus_pipeline


def test_mixing_keeps_every_document_and_repeats_small_sources(spark):
    sizes = {("en", "large"): 60, ("en", "middle"): 40, ("en", "small"): 5, ("de", "even"): 20, ("de", "as even"): 20, ("fr", "single"): 1, (None, None): 3}
    rows = [(lang, source) for (lang, source), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "x" * 399, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    times = Counter(r.doc_id for r in mixed.collect())
    assert set(times) == set(range(len(rows))) and max(times.values()) == 2
    got = Counter()
    for i, n in times.items():
        got[rows[i]] += n
    assert got == sizes | {("en", "middle"): 60, ("en", "small"): 10}


def test_mixing_without_documents(spark):
    assert corpus_pipeline.mixed(spark, spark.createDataFrame([], "doc_id long, text string, lang string, source string"), "").count() == 0
