"""Language identification by compression.

For each language a piece of its text serves as a raw-content zstandard dictionary.
A text is compressed with every dictionary; the language whose dictionary makes it
smallest is chosen, and the choice is marked as narrow when the next one is about as
small. Long texts are compressed in pieces, so that the dictionary counts throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.rows import without

UNKNOWN = "und"
PIECE_BYTES = 4096
SNIPPET_CHARS = 400

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_NO_LETTERS = bytes(c for c in range(33, 128) if not chr(c).isalpha())


def letters(text: str) -> bytes:
    """The text as compressed: ASCII signs and digits cut, line breaks as spaces, lower case."""
    return text.lower().encode().translate(_LOWER, _NO_LETTERS).replace(b"\n", b" ")


def fit_languages(docs: DataFrame, snippets: int = 200) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``docs``, from ``text``.

    Each holds at most ``snippets`` pieces of 400 characters from different texts,
    so the model takes about 80 KB per language, however large the table. Rows with a
    null text or language are left out.
    """
    known = docs.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("h"))
    begin = 1 + F.pmod(F.col("h"), F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1)))
    known = known.select("lang", F.pmod(F.shiftright("h", 20), F.lit(snippets)).alias("slot"), "h", F.substr("text", begin.cast("int"), F.lit(SNIPPET_CHARS)).alias("snippet"))
    slots = known.groupBy("lang", "slot").agg(F.min_by("snippet", "h").alias("snippet"))
    rows = slots.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("slot", "snippet"))).alias("all")).orderBy("lang").collect()
    return {r.lang: letters(" ".join(s.snippet for s in r.all)) for r in rows}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=16, strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=3,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _predict(dictionaries: dict[str, bytes], least_margin: float):
    result = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "narrow": pa.bool_()})

    def one(text: str | None, languages: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
        if not languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = letters(text)
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in languages.items())
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin < least_margin

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = {lang: _compressor(d) for lang, d in dictionaries.items()}
        for texts in columns:
            rows = [one(t.as_py(), languages) for t in texts]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), result)], fields=list(result)) if rows else pa.array([], result)
    return run


def predict(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``narrow``; own columns of these names are replaced.

    ``score`` is the share by which the chosen language's size is below the next one's.
    ``narrow`` marks shares under ``least_margin``, where the choice should be rejected.
    A text that is null or has no letter is ``und`` with score 0, and so is every text
    when no language was learned. Equal sizes go to the first language by name.
    """
    found = F.arrow_udf(_predict(dictionaries, least_margin), "struct<lang_pred string, score double, narrow boolean>")
    docs = without(docs, "lang_pred", "score", "narrow", "found")
    return docs.withColumn("found", found(F.col("text"))).select(*[F.col(f"`{c}`") for c in docs.columns], "found.*")
