"""The folder shared by the whole cluster, where jobs put the tables they write."""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or stream state put them here, so that
    every executor sees them and they survive the loss of any machine. Raises
    ``RuntimeError`` when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a folder shared by the cluster")
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "tablescope", job, uuid.uuid4().hex)


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, blanks and per cent signs unescaped, and the path in that store."""
    local = re.fullmatch("(?:file:)?(?://)?(/.*)", path, re.DOTALL)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(quote(path, safe=":/@"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later steps start from the stored rows: they are computed once, every reader
    sees the same rows, and losing an executor costs no recomputation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
