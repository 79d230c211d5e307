"""Writing results as JSON files that any JSON reader accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON Lines under ``path``, keeping NULL fields; NaN and infinities are written quoted."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path
