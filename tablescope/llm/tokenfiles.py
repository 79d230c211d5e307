"""Token ids of a corpus in Arrow stream files of equal-length sequences.

The documents are sorted by id across the files and their ids run on from one
sequence to the next. Every record batch holds ``ids`` and ``mask`` as fixed-size
lists, so a sequence is found by position in the mapped file and read without
copying; ``mask`` is false on the padding at the end of a file. Ids take two bytes
when the vocabulary allows it, otherwise four. ``ends`` lists the
documents that end in a sequence, with the place after their last id. A document
lies in one file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.encoding import encoder
from tablescope.sources.workspace import located, new_output_dir, written

BATCH_SEQUENCES = 1024
FILES_SCHEMA = "path string, first_id long, n_docs long, n_tokens long"
DOCS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def stream_schema(length: int, kind: pa.DataType) -> pa.Schema:
    """The columns of a file with sequences of ``length`` ids of type ``kind``."""
    end = pa.struct([pa.field("doc_id", pa.int64()), pa.field("end", pa.int32())])
    return pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length), "ends": pa.list_(end)})


def _batch(ids: np.ndarray, ends: list[tuple[int | None, int]], schema: pa.Schema) -> pa.RecordBatch:
    """Sequences from ``ids``, the last one padded; ``ends`` count from the first id."""
    length, kind = schema.field("ids").type.list_size, schema.field("ids").type.value_type
    rows = -(-len(ids) // length)
    padded, mask = np.zeros(rows * length, kind.to_pandas_dtype()), np.arange(rows * length) < len(ids)
    padded[:len(ids)] = ids
    in_row: list[list[dict]] = [[] for _ in range(rows)]
    for doc_id, end in ends:
        row = (end - 1) // length
        in_row[row].append({"doc_id": doc_id, "end": end - row * length})
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                            pa.FixedSizeListArray.from_arrays(pa.array(mask), length), pa.array(in_row, schema.field("ends").type)], schema=schema)


def _write(folder: str, tokenizer: str, end_id: int, length: int):
    last, block = np.array([end_id], "<u4").tobytes(), 4 * length * BATCH_SEQUENCES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first_id, n_docs, total = encoder(tokenizer), None, 0, 0
        schema = stream_schema(length, pa.uint16() if max(encode.size, end_id + 1) <= 1 << 16 else pa.uint32())
        store, base = located(folder)
        store.create_dir(base, recursive=True)
        # A name of its own for every attempt: only files of attempts that ended well are listed.
        name = f"{uuid.uuid4().hex}.arrows"
        held, ends = bytearray(), []
        with store.open_output_stream(f"{base}/{name}") as sink, pa.ipc.new_stream(sink, schema) as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    held += encode(text.as_py() or "") + last
                    ends.append((doc_id, len(held) // 4))
                    first_id = doc_id if not n_docs else first_id
                    n_docs += 1
                    if len(held) >= block:
                        cut = len(held) // (4 * length) * length
                        out.write_batch(_batch(np.frombuffer(bytes(held[:4 * cut]), "<u4"), [e for e in ends if e[1] <= cut], schema))
                        ends = [(d, e - cut) for d, e in ends if e > cut]
                        total += cut
                        del held[:4 * cut]
            if held:
                out.write_batch(_batch(np.frombuffer(bytes(held), "<u4"), ends, schema))
                total += len(held) // 4
        if n_docs:
            yield pa.record_batch({"path": [f"{folder}/{name}"], "first_id": pa.array([first_id], pa.int64()), "n_docs": [n_docs], "n_tokens": [total]})
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048) -> DataFrame:
    """Write the corpus under the shared folder and return one row per file, in the order of ``first_id``.

    Reads ``doc_id`` and ``text``. A document is its text's ids by the tokenizer file
    ``tokenizer`` and ``end_id``, so a null or empty text has one token. Documents are
    in ascending order of ``doc_id``, null first; repeated rows are written as often as
    they occur. An empty table gives no file. The folder's store must be one that
    PyArrow can write to.
    """
    folder = new_output_dir(docs.sparkSession, "token-files")
    folder = folder if re.match("[a-z0-9]+:", folder) else os.path.abspath(folder)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(_write(folder, tokenizer, end_id, length), FILES_SCHEMA), "token-file-list")


def _opened(path: str) -> pa.NativeFile:
    store, name = located(path)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_stream(name)


class Sequences:
    """The sequences of one file by position, each as its ids and mask.

    A local file is mapped and only the sequences asked for are read; from another
    store the file is loaded whole.
    """

    def __init__(self, path: str):
        with _opened(path) as source, pa.ipc.open_stream(source) as batches:
            self._batches = list(batches)
        self._starts = np.cumsum([0, *(b.num_rows for b in self._batches)])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= position < len(self):
            raise IndexError(position)
        i = int(np.searchsorted(self._starts, position, "right")) - 1
        row = self._batches[i].slice(position - int(self._starts[i]), 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False)


def _documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of a file with its ids, read one record batch at a time."""
    with _opened(path) as source, pa.ipc.open_stream(source) as batches:
        begun: list[np.ndarray] = []
        for batch in batches:
            ids, mask = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
            length, at = batch["ids"].type.list_size, 0
            for row, ends in enumerate(batch["ends"].to_pylist()):
                for e in ends:
                    stop = row * length + e["end"]
                    yield e["doc_id"], np.concatenate([*begun, ids[at:stop]])
                    begun, at = [], stop
            begun.append(ids[at:][mask[at:]])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            rows = []
            for doc_id, ids in _documents(path):
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """Per document its place, length and the CRC-32 of its ids, read back from ``files``."""
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(_read, DOCS_SCHEMA)
