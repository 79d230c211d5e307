"""Ingesting uploaded files into tables: CSV exports, JSON Lines and text files.

Each job reads the files with Spark's file sources (split across tasks),
writes the result under the session's shared folder and returns the written
table read back, so later work starts from stored data rather than from the
files and their lineage.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators import jsonlines
from tablescope.sources import readers
from tablescope.sources.workspace import located, new_output_dir, written


def ingest_csv(spark: SparkSession, path: str, target: str | None = None, types: dict[str, str] | None = None, **options) -> DataFrame:
    """CSV exports with a header row, types inferred but for those in ``types``, written as one Parquet table.

    Quoted fields may hold commas, quotes, line breaks and edge blanks; blanks
    are kept and an empty quoted field stays an empty string.
    """
    opts = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"} | options
    df = readers.scan_csv(spark, path, types=types, **opts)
    target = target or new_output_dir(spark, "ingest_csv")
    df.write.parquet(target)
    return spark.read.parquet(target)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based position of each line within its file.

    Spark reads each split of a file in order, so the position is the line's
    index inside its split plus the lines of the file's earlier splits. The
    per-split counts (one row per split) are summed with a window per file
    and joined back; no file is ever gathered into one task. The files are opened
    once: the lines are stored with their places before they are counted.
    """
    tagged = written(lines.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    ), "placed-lines")
    blocks = tagged.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(blocks, ["_path", "_block"])
    line_no = (F.col("_off") + F.col("_rid") - F.col("_first") + 1).cast("int")
    return numbered.select(*[c for c in lines.columns], line_no.alias("line_no"), F.col("_path").alias("source_path"))


def _file_id(lines: DataFrame, key: str) -> Column:
    """The upload's id: the folder's ``key`` where there is one, else the file's name up to its first dot."""
    name = F.substring_index(F.substring_index("source_path", "/", -1), ".", 1)
    return (F.col(key) if key in lines.columns else name).cast("bigint").alias(key)


def ingest_text(spark: SparkSession, path: str, target: str | None = None, key: str = "file_id") -> DataFrame:
    """Text files named ``<id>.txt``, or laid out as ``<key>=<id>/...``, written as one table of (key, line_no, value).

    Blank lines are rows; a line ends at a line feed, and a carriage return
    before it is dropped.
    """
    lines = number_lines(readers.scan_text(spark, path))
    target = target or new_output_dir(spark, "ingest_text")
    lines.select(_file_id(lines, key), "line_no", "value").write.parquet(target)
    return spark.read.parquet(target)


def _write_tables(folder: str, key: str):
    """Writes rows that are sorted by ``key`` as Parquet, those of each key in a folder ``<key>=<id>``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = located(folder)
        part, attempt = f"part-{TaskContext.get().partitionId():05d}.parquet", uuid.uuid4().hex
        current, table, n = None, None, 0

        def finish() -> None:
            # Readers pass over names that start with an underscore, so they never see half a file.
            if table is not None:
                table.close()
                store.move(f"{base}/{key}={current}/_{attempt}", f"{base}/{key}={current}/{part}")

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            ids, rows = rows[key].to_numpy(), rows.drop_columns([key])
            starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)] if len(ids) else [0]
            for start, stop in zip(starts, starts[1:]):
                if table is None or ids[start] != current:
                    finish()
                    current, n = ids[start], n + 1
                    store.create_dir(f"{base}/{key}={current}", recursive=True)
                    table = pq.ParquetWriter(f"{base}/{key}={current}/_{attempt}", rows.schema, filesystem=store)
                table.write_table(rows.slice(start, stop - start))
        finish()
        yield pa.record_batch({"n": pa.array([n], pa.int64())})
    return run


def ingest_json(spark: SparkSession, path: str, target: str | None = None, key: str = "file_id") -> DataFrame:
    """JSON Lines files named ``<id>.json``, or laid out as ``<key>=<id>/...``, one table per file plus a quarantine of bad lines.

    Every line is classified once. Lines that are not one JSON object (blank lines
    excepted) go to ``<target>/quarantine`` with their file and line number. The
    valid ones are parsed with one inferred nested schema and written partitioned by
    ``key``, so each file's records form their own table under
    ``<target>/records/<key>=<id>``. Returns the records read back. The store of ``target``
    must be one that PyArrow can write to: uploads are many and mostly small, and Spark's own
    writer takes far longer to open a file than to fill it.
    """
    target = target or new_output_dir(spark, "ingest_json")
    value = jsonlines.trimmed(F.col("value"))
    lines = number_lines(readers.scan_text(spark, path))
    lines = lines.select(_file_id(lines, key), "line_no", "value", jsonlines.line_status(F.col("value")).alias("status"))
    lines.write.partitionBy("status").parquet(f"{target}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{target}/lines")
    lines.where("status = 'corrupt'").select(key, "line_no", F.col("value").alias("raw")).write.parquet(f"{target}/quarantine")
    valid = lines.where("status = 'valid'").select(key, value.alias("value"))
    schema = readers.inferred_schema(valid.select("value"), jsonlines.STRICT_JSON)
    record = F.from_json("value", schema, jsonlines.STRICT_JSON)
    fields = [F.col("_record").getField(f.name).alias(f.name) for f in schema.fields if f.name.lower() != key.lower()]
    # The folder name by which Spark knows a missing id.
    file_id = F.coalesce(F.col(key).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias(key)
    records = valid.select(key, record.alias("_record")).select(*fields, file_id).sortWithinPartitions(key)
    folder = f"{target}/records"
    folder = folder if re.match("[a-z0-9]+:", folder) else os.path.abspath(folder)
    records.mapInArrow(_write_tables(folder, key), "n long").agg(F.sum("n")).collect()
    return spark.read.parquet(folder)
