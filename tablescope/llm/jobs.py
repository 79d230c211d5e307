"""Ready-made jobs ``(spark, folder)`` over the tables ``<folder>/<table>.parquet`` of a text corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import crosspolytope, hamming, lines, minhash, packing, passages, tokencounts, tokenfiles, toxicity
from tablescope.llm import languages as language_id
from tablescope.llm import mixture as mixing
from tablescope.plans.tables import read_table


# English is to be half of the mixture, the other languages share the rest.
LANGUAGE_WEIGHTS = {("", "en"): 3.0}


def tokenizer_file(name: str) -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, picked by the CRC-32 of their id, which no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def fitted_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where("toxic is not null").where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit_lexicon(_documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; 0.7 and more counts as toxic."""
    scored = toxicity.score(_documents(spark, folder).select("doc_id", "text"), fitted_lexicon(spark, folder))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = _documents(spark, folder)
    model = language_id.fit_languages(docs.where(~is_held_out()))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "narrow")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.digest(packing.pack(_documents(spark, folder), tokenizer_file("word_bpe_49k.json")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as Arrow stream files of token ids, and read back."""
    return tokenfiles.read_documents(tokenfiles.write_token_files(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether they are more than 512."""
    return tokencounts.count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 words and more that occur elsewhere."""
    return passages.digest(passages.cut_repeated_passages(_documents(spark, folder)))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten documents or more share."""
    docs = _documents(spark, folder)
    kept = lines.drop_repeated_lines(docs.select("doc_id", "text"), lines.deliveries(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near duplicates by two-word shingles."""
    return minhash.near_duplicates(_documents(spark, folder), size=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    rows = read_table(spark, folder, "embeddings")
    return hamming.nearest(rows, rows.where("vec_id % 50 = 0"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links to near duplicates of the same label."""
    return crosspolytope.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that languages have their weights and the sources of a language are even, in up to two epochs."""
    mixed = mixing.mix(_documents(spark, folder), LANGUAGE_WEIGHTS, max_epochs=2)
    return mixed.select("doc_id", "lang", "source", mixing.about_tokens().alias("n_tokens"), "epoch")
