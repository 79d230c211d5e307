"""Ready-made jobs over the landing-zone tables.

Each job is a function ``(spark, folder)`` that reads the tables it needs from
``folder`` (one Parquet dataset per table, ``<folder>/<table>.parquet``) and
returns its result as a DataFrame.
"""
