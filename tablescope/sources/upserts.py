"""Tables of plain Parquet that hold one row per key and take changes in batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
KEYS_PER_PART = 1 << 17


def _publish(spark: SparkSession, merged: str, rows: str) -> None:
    """Put the partitions in ``merged`` in place of those in ``rows``; doing it again changes nothing."""
    parts = spark.read.parquet(merged).repartition(PART)
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(rows)


def upsert(changes: DataFrame, target: str, key: str) -> None:
    """Put ``changes``, one row per changed ``key``, in place of the rows that ``target`` holds for these keys.

    ``key`` is a whole number. The table is partitioned by ranges of it, and only the partitions
    of changed keys are read and overwritten; for keys that grow with time these are the newest.
    A partition holds no more than ``KEYS_PER_PART`` rows, however large the table is.

    The merged partitions are first written apart and then published. A call that stopped in
    between is completed by the next one, and repeated changes replace themselves, so no row is
    lost or doubled. Only one writer at a time may change a table, and readers should wait for it.
    """
    spark, path = changes.sparkSession, changes.sparkSession._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    rows = f"{target}/rows"
    for complete in files.globStatus(path(f"{target}/merged/*/_SUCCESS")) or []:
        stopped = complete.getPath().getParent()
        if not files.exists(path(stopped, "_PUBLISHED")):
            _publish(spark, stopped.toString(), rows)
            files.createNewFile(path(stopped, "_PUBLISHED"))

    changes = changes.withColumn(PART, F.coalesce(F.floor(F.col(key) / KEYS_PER_PART), F.lit(0)).cast("long")).persist()
    try:
        touched = [r[PART] for r in changes.select(PART).distinct().collect()]
        if not touched:
            return
        result = changes
        if files.exists(path(rows)):
            stored = spark.read.schema(changes.schema).parquet(rows).where(F.col(PART).isin(touched))
            changed = changes.select(F.col(key).alias("_changed"))
            result = stored.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti").unionByName(changes)
        merged = f"{target}/merged/{uuid.uuid4().hex}"
        result.write.parquet(merged)
    finally:
        changes.unpersist()
    _publish(spark, merged, rows)
    # The mark of a complete merge goes first: a folder that is only partly removed is never published.
    files.delete(path(f"{merged}/_SUCCESS"), False)
    files.delete(path(merged), True)


def current_rows(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``upsert`` keeps in ``target``: the newest row of every key."""
    return spark.read.parquet(f"{target}/rows").drop(PART)
