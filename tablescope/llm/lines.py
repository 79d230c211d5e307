"""Line de-duplication with levelled sorted runs of line hashes.

Documents arrive in batches. Of each batch the number of documents per line is
counted by hash and stored as a run sorted by hash. Lines already known to be
repeated are anti-joined out first, so a run holds only lines still undecided.
When a level is full its runs are merged into one run of the next level, and
lines that have reached the threshold move to the repeated lines for good.
Everything is DataFrame code: a line found in every document is summed per task
before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.rows import KEY, key_columns, keyed, without
from tablescope.sources.workspace import written

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Two hashes with different seeds: 128 bits keep different lines apart at any size.
HASH = ["h1", "h2"]


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as compared: ASCII white space stripped, A-Z in lower case."""
    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def hashed(line: str) -> list[Column]:
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")]


class LineRuns:
    """How many documents hold each line, over all batches added so far.

    ``min_docs``: a line in as many documents is repeated. ``min_chars``: shorter
    keys never are. ``fanout``: runs per level before they are merged.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, min_chars: int = 1, fanout: int = 4):
        self.spark, self.min_docs, self.min_chars, self.fanout = spark, min_docs, min_chars, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.repeated: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents. Each row is a document, also one delivered twice."""
        lines = docs.select(F.explode(F.array_distinct(line_keys(F.coalesce(F.col("text"), F.lit(""))))).alias("line"))
        counts = lines.where(F.length("line") >= self.min_chars).select(*hashed("line")).groupBy(HASH).agg(F.count("*").alias("n_docs"))
        for settled in self.repeated:
            counts = counts.join(settled, HASH, "left_anti")
        self.levels[0].append(written(counts.sortWithinPartitions(HASH), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._merge(level)
            level += 1

    def _merge(self, level: int) -> None:
        """Merge the runs of a level into one run of the next."""
        if level + 1 == len(self.levels):
            self.levels.append([])
        merged = written(self._sums(self.levels[level]).sortWithinPartitions(HASH), "line-run")
        self.levels[level] = []
        self.repeated.append(written(merged.where(F.col("n_docs") >= self.min_docs).select(HASH), "repeated-lines"))
        self.levels[level + 1].append(merged.where(F.col("n_docs") < self.min_docs))

    def _sums(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(HASH).agg(F.sum("n_docs").alias("n_docs"))

    def repeated_lines(self) -> DataFrame:
        """``h1, h2`` of every line found in at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        parts = list(self.repeated)
        if runs:
            parts.append(self._sums(runs).where(F.col("n_docs") >= self.min_docs).select(HASH))
        if not parts:
            return self.spark.createDataFrame([], "h1 long, h2 long")
        return written(reduce(DataFrame.union, parts).distinct(), "repeated-lines")


def drop_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the ``repeated`` lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and comes back empty. Other columns
    are kept; own columns named like the two counts are replaced. ``doc_id`` may
    be null or repeated.
    """
    docs = without(docs, "n_lines", "n_dropped", "id0", "text_key", "dropped")
    found = (
        keyed(docs)
        .select(*KEY, F.posexplode(line_keys(F.col("text"))).alias("pos", "line"))
        .where(F.col("line") != "")
        .select(*KEY, "pos", *hashed("line"))
        .join(repeated, HASH, "left_semi")
        .groupBy(KEY)
        .agg(F.collect_set("pos").alias("dropped"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), F.col("dropped"))
    out = docs.withColumns(dict(zip(KEY, key_columns())))
    out = out.join(found, KEY, "left").withColumn("n_lines", F.size(lines).cast("long"))
    return out.withColumns({
        "text": F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }).drop("dropped", *KEY)


def deliveries(docs: DataFrame, count: int = 4) -> list[DataFrame]:
    """The table behind ``docs`` as up to ``count`` batches of whole files, each file read once in all.

    ``docs`` must be a plain read of Parquet files; anything else is one batch.
    """
    files = sorted(map(unquote, docs.inputFiles()))  # listed as URLs
    groups = [files[i::count] for i in range(min(count, len(files)))]
    return [docs.sparkSession.read.schema(docs.schema).parquet(*group) for group in groups] or [docs]


def drop_repeated_lines(docs: DataFrame, batches: list[DataFrame] | None = None, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold; see :func:`drop_lines`.

    ``batches``: the same documents as they arrived; default: all at once.
    """
    runs = LineRuns(docs.sparkSession, min_docs, min_chars)
    for batch in batches or [docs]:
        runs.add(batch)
    return drop_lines(docs, runs.repeated_lines())
