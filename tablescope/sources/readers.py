"""Reading uploaded files by format: CSV with a header, JSON Lines, text and Parquet.

Reading is Spark's own file sources, so files are split across tasks and
every format is read in parallel. A caller that knows the schema can pass it
and skip the inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescope.functions import col_of
from tablescope.operators import jsonlines
from tablescope.sources.workspace import written

# Declared formats the loader knows, each mapped to Spark's source name.
READERS = {"csv": "csv", "json": "json", "txt": "text", "text": "text", "parquet": "parquet"}


def scan_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             types: dict[str, str] | None = None, **options) -> DataFrame:
    """CSV files with a header row: names from the header, types inferred from the values unless ``schema`` is given.

    ``types`` names columns whose type is known, such as ids that happen to be
    small: they are read as that type, the others as inferred.
    """
    reader = spark.read.option("header", "true").options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.withColumns({name: col_of(name).cast(t) for name, t in types.items()}) if types else df


def inferred_schema(strings: DataFrame, options: dict[str, str]) -> StructType:
    """The schema that unites the JSON texts of a one-column table."""
    spark = strings.sparkSession
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark.read.options(**options)._jreader.json(getattr(strings._jdf, "as")(encoder)), spark).schema


def scan_json(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
              corrupt_column: str = "_corrupt_record", **options) -> DataFrame:
    """JSON Lines files with one schema that unites all records' fields (nested values kept).

    Lines that are not exactly one JSON object keep their text in ``corrupt_column``, which
    exists only if there are such lines, and have no part in the schema. Blank lines are no rows.
    The files are read and checked once; their lines are stored under the shared folder, from
    where the schema and the records are taken.
    """
    line_sep = options.pop("lineSep", "\n")
    options = jsonlines.STRICT_JSON | options
    lines = spark.read.option("lineSep", line_sep).text(path)
    # Blank lines go by their text: a filter on the status would parse every line once more.
    lines = lines.withColumns({"_json": jsonlines.trimmed(F.col("value")), "_status": jsonlines.line_status(F.col("value"))}).where("_json != ''")
    lines = written(lines.withColumn("value", F.when(F.col("_status") == "corrupt", F.col("value"))), "json-lines")
    valid = F.col("_status") == "valid"
    if schema is None:
        schema = inferred_schema(lines.where(valid).select("_json"), options)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    folders = [F.col(c) for c in lines.columns if c not in ("value", "_json", "_status")]
    corrupt = [] if lines.where(~valid).isEmpty() else [F.when(~valid, F.col("value")).alias(corrupt_column)]
    record = F.when(valid, F.from_json("_json", schema, options))
    fields = [F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    return lines.withColumn("_record", record).select(*corrupt, *fields, *folders)


def scan_text(spark: SparkSession, path: str | list[str], line_sep: str = "\n", **options) -> DataFrame:
    """Text files as one ``value`` row per line, blank lines kept.

    Lines end at ``line_sep`` (a line feed by default, so a lone carriage
    return inside a line does not split it); a carriage return just before
    the line feed belongs to the line break and is removed.
    """
    df = spark.read.option("lineSep", line_sep).options(**options).text(path)
    if line_sep == "\n":
        df = df.withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    return df


def reader_for(declared_format: str | None, fallback: str | None = "text") -> str:
    """Spark source name for a declared format, ignoring case and surrounding blanks.

    An unknown or missing format reads as ``fallback``; with no fallback it raises.
    """
    key = (declared_format or "").strip().lower()
    if key in READERS:
        return READERS[key]
    if fallback is None:
        raise ValueError(f"unknown format: {declared_format!r}")
    return fallback


def load_data(spark: SparkSession, path: str | list[str], declared_format: str | None,
              fallback: str | None = "text", **options) -> DataFrame:
    """Read ``path`` with the reader its declared format names."""
    fmt = reader_for(declared_format, fallback)
    if fmt == "csv":
        return scan_csv(spark, path, **options)
    if fmt == "json":
        return scan_json(spark, path, **options)
    if fmt == "text":
        return scan_text(spark, path, **options)
    return spark.read.options(**options).format(fmt).load(path)
