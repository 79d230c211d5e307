"""From a table of documents to packed training sequences.

Toxic documents go, lines that many documents share are cut, one document of each group
of near duplicates stays, small sources are repeated, and all of it is packed. Every stage
takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm import jobs, lines, minhash, mixture, packing, toxicity
from tablescope.plans.tables import read_table
from tablescope.sources.workspace import written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score under 0.7 by the lexicon learned from ``labels``."""
    return toxicity.score(docs, jobs.fitted_lexicon(spark, sf_dir)).where("score < 0.7").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    return lines.drop_repeated_lines(docs, lines.deliveries(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once or twice: sources with less text than the largest of their language are repeated to come closer to it."""
    epochs = 2
    source = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    has = docs.groupBy(*source).agg(F.sum(mixture.about_tokens()).alias("has")).withColumn("largest", F.max("has").over(Window.partitionBy("lang")))
    languages = has.groupBy("lang").agg(F.sum("has").alias("has"), F.sum(F.least(F.col("has") * epochs, "largest")).alias("wanted")).collect()
    share = sum(r.wanted for r in languages) / max(1, sum(r.has for r in languages))
    return mixture.mix(docs, {("", r.lang): float(r.wanted) for r in languages}, share, epochs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each one's result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
