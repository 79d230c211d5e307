"""Identifying documents across steps that look at the same table more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``id0`` and ``text_key`` name a text within a table. Rows with the same id and
# text share them; what is decided from the text alone holds for all such rows.
KEY = ["id0", "text_key"]


def key_columns() -> list[Column]:
    """The values of ``KEY`` for a row with ``doc_id`` and ``text``."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.xxhash64(F.coalesce(F.col("text"), F.lit("")))]


def keyed(docs: DataFrame) -> DataFrame:
    """``id0, text_key, doc_id, text`` of every document; a null text counts as empty."""
    key = [c.alias(name) for c, name in zip(key_columns(), KEY)]
    return docs.select(*key, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def without(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without its own columns of these names, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, a number, in batches where equal values follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        value = batch[column].to_numpy()
        cuts = np.flatnonzero(np.diff(value)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(value)]):
            if held and held[-1][column][0].as_py() != value[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
