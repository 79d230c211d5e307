"""Small tables for the tests, with odd rows."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts: null, empty, blank, ties, repeated rows, one long text.
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000))
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (4, "two words"), (None, "no id\nat all"), (None, None), (5, LONG), (6, "É\x0b1. 中文 \x85 ﬁn\r\n\n  end")]


def documents(spark, rows, **extra):
    """``doc_id, text`` and further columns of one value each."""
    names = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame([(*r, *extra.values()) for r in rows], f"doc_id long, text string{names}")


def stored(spark, folder, name="documents"):
    """A table of the test data as a list of rows."""
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()
