"""A table kept by upserts holds one row per key, whatever is repeated or interrupted."""

import os
import uuid

import pytest

from tablescope.sources import upserts
from tablescope.sources.workspace import shared_dir

FAR = 5 * upserts.KEYS_PER_PART


@pytest.fixture
def table(spark):
    target = os.path.join(shared_dir(spark), "test upsert", uuid.uuid4().hex)

    def put(*rows):
        upserts.upsert(spark.createDataFrame(rows, "k long, v string"), target, "k")

    def rows():
        return sorted(((r.k, r.v) for r in upserts.current_rows(spark, target).collect()), key=repr)
    return target, put, rows


def test_changed_keys_replace_their_rows(table):
    target, put, rows = table
    put((1, "a"), (2, None), (-7, "n"), (FAR, "far"), (None, "x"))
    far = os.path.join(target, "rows", "part=5")
    before = os.listdir(far)
    for _ in range(2):
        put((2, "b"), (3, "c"), (None, "y"))
        assert rows() == sorted([(1, "a"), (2, "b"), (3, "c"), (-7, "n"), (FAR, "far"), (None, "y")], key=repr)
    assert os.listdir(far) == before
    assert os.listdir(os.path.join(target, "merged")) == []


def test_no_changes_leave_the_table_alone(spark, table):
    target, put, rows = table
    put((1, "a"))
    upserts.upsert(spark.createDataFrame([], "k long, v string"), target, "k")
    assert rows() == [(1, "a")]


def test_interrupted_publication_is_completed(spark, table, monkeypatch):
    target, put, rows = table
    put((1, "a"), (2, "b"), (FAR, "far"))

    def stop(spark, merged, rows):
        # The worst moment: the old partition is gone and the new one not yet in place.
        os.rename(os.path.join(rows, "part=0"), os.path.join(os.path.dirname(rows), "gone"))
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(upserts, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            put((2, "c"))
    put((2, "c"))
    assert rows() == [(1, "a"), (2, "c"), (FAR, "far")]
    put((1, "d"))
    assert rows() == [(1, "d"), (2, "c"), (FAR, "far")]
