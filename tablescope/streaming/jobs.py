"""Streaming jobs: landing manifest, sensor and invoice rollups, run pairing and invoice loading.

Every job reads a folder of arriving Parquet files with Structured Streaming,
keeps its state (seen keys, partial aggregates) in a checkpoint under the
caller's folder and writes each micro-batch with ``foreachBatch`` into its own
``batch_id=<n>`` folder, replacing that folder if the batch is replayed. A job
stopped at any point and restarted on the same checkpoint therefore neither
loses nor repeats rows: the checkpoint says which batches are committed, a
replayed batch rewrites exactly the folder it wrote before, and the state
remembers every key already emitted, for good: a delayed file or a backfill is
never dropped as too late. That state grows with the stream, so a long-running
session should keep it on disk (the RocksDB state store).

Jobs whose result is a small rollup (stations by day, months) emit the whole
rollup each batch and the newest batch is the answer. The run table is keyed by
run: each batch emits the runs that changed and puts them in place of their
stored rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions import day_of, mean_of, trunc_month
from tablescope.operators.runs import END_EVENTS
from tablescope.sources.landing import ACCEPTED_EXTENSIONS, extension_of
from tablescope.sources.upserts import upsert

BATCH = "batch_id"


def read_feed(spark: SparkSession, source: str, schema: T.StructType | str, max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet files arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")
    return write


def _start(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a stream started with ``available_now`` to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_batch(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the newest written batch (for jobs that emit their whole result each batch).

    The newest batch is found by the names of the folders; no other batch's files are listed or read.
    """
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/{BATCH}=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    last = max(int(f.getPath().getName().split("=")[1]) for f in found)
    return spark.read.parquet(f"{target}/{BATCH}={last}")


def all_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every row written by any batch (for jobs that emit each row once)."""
    return spark.read.parquet(target).drop(BATCH)


# ---- landing manifest ---------------------------------------------------------------------


def watch_landing_zone(notifications: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the manifest (one row per file_id) up to date from upload notifications.

    Re-sent notifications are exact copies; the first one of each file_id is
    kept and the set of seen ids lives in the checkpoint, so a copy in a later
    batch or after a restart adds nothing.
    """
    ext = extension_of(F.col("file_name"))
    manifest = notifications.dropDuplicates(["file_id"]).select(
        "file_id", "file_name", ext.alias("extension"), "size_bytes",
        F.coalesce(ext.isin(*ACCEPTED_EXTENSIONS), F.lit(False)).alias("accepted"),
    )
    return _start(manifest, _batch_writer(target), checkpoint, "append", available_now, "watch_landing_zone")


# ---- sensor readings ----------------------------------------------------------------------


def sensor_stream_daily(readings: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per station and UTC day of reading: distinct readings and mean temperature, late rows included.

    A gateway re-send repeats every column but ``reading_id``, including the
    arrival stamp, and is counted once however late it comes. Readings that
    are late, or land in a delayed file, still update their day: neither the
    seen readings nor the days ever expire.
    """
    others = [c for c in readings.columns if c != "reading_id"]
    unique = readings.dropDuplicates(others)
    daily = unique.groupBy("station_code", day_of(unique, "read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        mean_of(F.col("temperature"), T.DoubleType()).alias("temperature_avg"),
    )
    return _start(daily, _batch_writer(target), checkpoint, "complete", available_now, "sensor_stream_daily")


# ---- invoices -----------------------------------------------------------------------------


def invoice_stream_monthly(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per UTC month of invoice date: distinct lines and total quantity, late lines included.

    Re-delivered lines are exact copies (same ``line_id`` and arrival stamp)
    and are counted once however late they come.
    """
    unique = lines.dropDuplicates(["line_id", "loaded_at"])
    dated = unique.where(F.col("invoice_date").isNotNull())
    monthly = dated.groupBy(trunc_month(day_of(dated, "invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity_total"),
    )
    return _start(monthly, _batch_writer(target), checkpoint, "complete", available_now, "invoice_stream_monthly")


def invoice_incremental_load(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load invoice lines in arrival order into a table with one row per ``line_id``.

    Each batch appends only lines not seen before; re-delivered copies are
    merged away by the de-duplication state, and the committed batches in
    the checkpoint record the progress a restart resumes from.
    """
    unique = lines.dropDuplicates(["line_id", "loaded_at"])
    return _start(unique, _batch_writer(target), checkpoint, "append", available_now, "invoice_incremental_load")


# ---- run log ------------------------------------------------------------------------------


def _end(c: Column) -> Column:
    return F.when(F.col("event").isin(*END_EVENTS), c)


def run_log_stream_pairing(events: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pair the start and end events of each run into one row as they arrive.

    Copies of an event change no maximum. The per-run state keeps runs whose end has not arrived yet, for
    as long as it takes; each batch emits the runs it changed, which
    replace their rows in the run table (outcome ``open`` until a run ends). Read it with ``current_rows``.
    """
    runs = events.groupBy("run_id").agg(
        F.max("job").alias("job"),
        F.max("file_id").alias("file_id"),
        F.max("workers").alias("workers"),
        F.max(F.when(F.col("event") == "started", F.col("logged_at"))).alias("started_at"),
        F.max(_end(F.col("logged_at"))).alias("ended_at"),
        F.max(_end(F.col("event"))).alias("_end_event"),
        F.max(_end(F.col("seconds"))).alias("seconds"),
    ).select("run_id", "job", "file_id", "workers", "started_at", "ended_at",
             F.coalesce(F.col("_end_event"), F.lit("open")).alias("outcome"), "seconds")
    return _start(runs, lambda changed, _: upsert(changed, target, "run_id"), checkpoint, "update", available_now, "run_log_stream_pairing")
