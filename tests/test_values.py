"""Small and large values, late files and column types keep their meaning."""

import datetime as dt
import os
import uuid

import pytest
from tablescope.sources import ingest, readers
from tablescope.sources.workspace import new_output_dir, shared_dir
from tablescope.streaming import jobs


def test_a_delayed_file_is_loaded_and_a_late_copy_is_not(spark):
    base = os.path.join(shared_dir(spark), "test-late", uuid.uuid4().hex)
    schema = "line_id bigint, invoice_date timestamp, quantity int, loaded_at timestamp"
    late, new = (dt.datetime(2024, 5, d, tzinfo=dt.timezone.utc) for d in (1, 20))
    # Made-up lines: the second file is older than the first, the third repeats both.
    for i, wave in enumerate([[(1, new, 5, new)], [(2, late, 7, late)], [(1, new, 5, new), (2, late, 7, late)]]):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{base}/in/w{i}")
        for job, name in ((jobs.invoice_incremental_load, "load"), (jobs.invoice_stream_monthly, "months")):
            jobs.run(job(jobs.read_feed(spark, f"{base}/in/*", schema, max_files=1), f"{base}/{name}", f"{base}/{name}-state"))
    assert sorted(r.line_id for r in jobs.all_batches(spark, f"{base}/load").collect()) == [1, 2]
    assert [(r.n_lines, r.quantity_total) for r in jobs.newest_batch(spark, f"{base}/months").collect()] == [(2, 12)]


def written_text(spark, lines):
    path = new_output_dir(spark, "test-text")
    spark.createDataFrame([(7, line) for line in lines], "file_id long, value string").coalesce(1).write.partitionBy("file_id").text(path)
    return path


def test_named_columns_keep_their_type(spark):
    path = written_text(spark, ["id,n", "1,2"])
    assert readers.scan_csv(spark, path, types={"id": "bigint"}).select("id", "n").dtypes == [("id", "bigint"), ("n", "int")]


def test_carriage_return_before_a_line_separator_stays(spark):
    assert [r.value for r in readers.scan_text(spark, written_text(spark, ["a\r ", "b\r"])).collect()] == ["a\r ", "b"]


def test_json_lines_are_kept_or_quarantined_never_both(spark):
    # Made-up lines, some deliberately broken.
    bad = ['{"a": 2} trailing', '{"a": 3}{"b": 4}', '[{"a": 6}]', '{"a": ']
    target = new_output_dir(spark, "test-json")
    records = ingest.ingest_json(spark, written_text(spark, ['{"a": 1}', *bad, "", ' {"a": 5, "n": {"x": [1]}}\r']), target)
    assert sorted(r.a for r in records.collect()) == [1, 5]
    assert sorted(r.raw for r in spark.read.parquet(f"{target}/quarantine").collect()) == sorted(bad)
