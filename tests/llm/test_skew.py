"""A key that holds most rows is split over several tasks when it is joined."""

import pytest

from tablescope.llm import components, minhash, passages
from tablescope.sources.workspace import written

from .helpers import documents

# Limits under which the few rows of a test count as a skewed partition.
SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def split(spark, monkeypatch):
    """Names of the written tables that came from a join with a split key."""
    found = set()

    def watched(df, job):
        df.collect()
        if "skew=true" in df._jdf.queryExecution().executedPlan().toString():
            found.add(job)
        return written(df, job)
    for module in (components, minhash, passages):
        monkeypatch.setattr(module, "written", watched)
    before = {name: spark.conf.get(name, None) for name in SMALL_LIMITS}
    for name, value in SMALL_LIMITS.items():
        spark.conf.set(name, value)
    yield found
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_node_with_most_links(spark, split):
    star = spark.range(1, 20000, numPartitions=4).selectExpr("0L as a", "id as b")
    assert components.components(star).where("component_id != 0").isEmpty()
    assert "larger-links" in split


def test_common_passage_and_signature(spark, split):
    # Made-up texts: all share one passage, and differ in one word at its end.
    shared = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(i, f"{shared} own{i}") for i in range(3000)]).repartition(4)
    assert passages.cut_repeated_passages(docs).where("n_removed != 60").isEmpty()
    assert "shared-blocks" in split
    assert minhash.near_duplicates(docs).where("component_id != 0").isEmpty()
    assert "signature-buckets" in split
