"""Streaming jobs survive a stop and restart without losing or repeating rows."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tablescope.sources.workspace import shared_dir
from tablescope.sources.upserts import current_rows
from tablescope.streaming import jobs

RUN_SCHEMA = "run_id bigint, event string, job string, file_id bigint, workers int, seconds double, logged_at timestamp"


def _events():
    # Made-up run log: a copied event, a run that never ends, a failed run without seconds.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    return [
        [(1, "started", "profile", 10, 2, None, t0), (2, "started", "kmeans", 11, 4, None, t0 + h)],
        [(1, "finished", "profile", 10, 2, 3.5, t0 + 2 * h), (1, "finished", "profile", 10, 2, 3.5, t0 + 2 * h),
         (3, "started", "regression", 12, 1, None, t0 + 3 * h)],
        [(3, "failed", "regression", 12, 1, None, t0 + 30 * h), (4, "started", "timeseries", 13, 8, None, t0 + 31 * h),
         (4, "finished", "timeseries", 13, 8, 0.0, t0 + 32 * h)],
    ]


def test_run_pairing_restarts_without_loss(spark):
    base = os.path.join(shared_dir(spark), "test-stream", uuid.uuid4().hex)
    source, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/cp"
    waves = _events()
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, RUN_SCHEMA).coalesce(1).write.parquet(f"{source}/w{i}")
        feed = jobs.read_feed(spark, f"{source}/*", RUN_SCHEMA, max_files=1)
        jobs.run(jobs.run_log_stream_pairing(feed, target, checkpoint))
    # A restart with nothing new changes nothing.
    jobs.run(jobs.run_log_stream_pairing(jobs.read_feed(spark, f"{source}/*", RUN_SCHEMA), target, checkpoint))
    rows = current_rows(spark, target).collect()
    runs = {r["run_id"]: r for r in rows}
    assert len(rows) == 4 and set(runs) == {1, 2, 3, 4}
    assert (runs[1]["outcome"], runs[1]["seconds"]) == ("finished", 3.5)
    assert (runs[2]["outcome"], runs[2]["ended_at"], runs[2]["seconds"]) == ("open", None, None)
    assert (runs[3]["outcome"], runs[3]["seconds"]) == ("failed", None)
    assert (runs[4]["outcome"], runs[4]["seconds"], runs[4]["workers"]) == ("finished", 0.0, 8)


def test_incremental_load_merges_redelivered_lines(spark):
    base = os.path.join(shared_dir(spark), "test-load", uuid.uuid4().hex)
    schema = "line_id bigint, quantity int, loaded_at timestamp"
    t0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    # Made-up lines; line 2 is delivered twice across two files.
    waves = [[(1, 5, t0), (2, -1, t0 + m)], [(2, -1, t0 + m), (3, None, t0 + 2 * m)], [(4, 2, t0 + 3 * m)]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{base}/in/w{i}")
        feed = jobs.read_feed(spark, f"{base}/in/*", schema, max_files=1)
        jobs.run(jobs.invoice_incremental_load(feed, f"{base}/out", f"{base}/cp"))
    rows = jobs.all_batches(spark, f"{base}/out").orderBy("line_id").collect()
    assert [(r["line_id"], r["quantity"]) for r in rows] == [(1, 5), (2, -1), (3, None), (4, 2)]


def test_monthly_stream_counts_late_lines(spark):
    base = os.path.join(shared_dir(spark), "test-monthly", uuid.uuid4().hex)
    schema = "line_id bigint, invoice_date timestamp, quantity int, loaded_at timestamp"
    jan = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
    mar = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    # Made-up lines; the last one arrives two months after its invoice date.
    waves = [[(1, jan, 2, jan), (2, None, 1, jan)], [(3, mar, -1, mar), (3, mar, -1, mar)], [(4, jan, 5, mar)]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{base}/in/w{i}")
        feed = jobs.read_feed(spark, f"{base}/in/*", schema, max_files=1)
        jobs.run(jobs.invoice_stream_monthly(feed, f"{base}/out", f"{base}/cp"))
    got = {r["month"]: (r["n_lines"], r["quantity_total"]) for r in jobs.newest_batch(spark, f"{base}/out").collect()}
    assert got == {dt.date(2024, 1, 1): (2, 7), dt.date(2024, 3, 1): (1, -1)}
