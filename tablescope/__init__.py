"""tablescope: automatic analysis of uploaded tables on Spark.

Given any DataFrame (or a CSV, JSON Lines, text or Parquet source), the
library works out each column's analysis role, profiles the table and runs the
analyses the columns allow: least-squares regression, k-means clustering,
frequent itemsets and daily and monthly summaries. Every result is a
DataFrame computed on the caller's own ``SparkSession``.
"""
