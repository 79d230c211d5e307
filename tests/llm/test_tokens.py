"""Token ids, packing and token files against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescope.llm import jobs, packing, tokenfiles
from tablescope.llm.encoding import Encoder

from .helpers import LONG, ODD_TEXTS, documents, stored

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def plain_tokenizer(name):
    return Tokenizer.from_file(jobs.tokenizer_file(name))


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_tokenizer(name):
    rng = random.Random(3)
    alphabet = [" ", " ", "\n", "\t", "\x1c", " ", "　", "a", "The", "É", "́", "'s", "'", ".", "!!", "_", "1", "½", "中", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(5000)] + [t or "" for _, t in ODD_TEXTS]
    encoder, tokenizer = Encoder(jobs.tokenizer_file(name)), plain_tokenizer(name)
    for text in texts:
        assert np.frombuffer(encoder(text), "<u4").tolist() == ids_of(tokenizer, text), repr(text)


def check_pieces(pieces, rows, name, end_id, length):
    """Each token lies in one piece, and sequences have neither gaps nor too many tokens."""
    tokenizer = plain_tokenizer(name)
    sequences, docs = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        docs.setdefault(p.doc_id, []).append((p.start, ids))
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    for doc_id, parts in docs.items():
        want = sorted((i, ids[i:i + length]) for d, t in rows if d == doc_id for ids in [ids_of(tokenizer, t) + [end_id]] for i in range(0, len(ids), length))
        assert sorted(parts) == want
    return len(sequences)


def test_packing_odd_rows(spark):
    rows = ODD_TEXTS + [(i, LONG[:i * 37]) for i in range(10, 150)]
    for length in (1, 7, 2048):
        pieces = packing.pack(documents(spark, rows, start="clash").repartition(3), jobs.tokenizer_file(FILES[1]), 1, length).collect()
        check_pieces(pieces, rows, FILES[1], 1, length)
    assert packing.pack(documents(spark, []), jobs.tokenizer_file(FILES[1])).count() == 0


def test_packing_leaves_little_padding(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    pieces = packing.pack(docs, jobs.tokenizer_file(FILES[1])).collect()
    n = check_pieces(pieces, [(r.doc_id, r.text) for r in docs.collect()], FILES[1], 1, 2048)
    assert sum(p.length for p in pieces) > 0.98 * 2048 * n


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit([6, 5, 4, 3, 2], 10)
    assert (window, offset) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_token_files_round_trip(spark):
    tokenizer = plain_tokenizer(FILES[0])
    rows = ODD_TEXTS + [(i, LONG[:i * 37]) for i in range(149, 9, -1)]
    for length in (1, 16, 2048):
        files = tokenfiles.write_token_files(documents(spark, rows).repartition(3), jobs.tokenizer_file(FILES[0]), 0, length)
        got, want, start = sorted(tokenfiles.read_documents(files).collect(), key=lambda r: r.start), [], 0
        for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
            ids = ids_of(tokenizer, text) + [0]
            want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert [tuple(r) for r in got] == want
    assert tokenfiles.read_documents(tokenfiles.write_token_files(documents(spark, []), jobs.tokenizer_file(FILES[0]))).count() == 0


def test_token_files_hold_equal_sequences(spark):
    import pyarrow as pa

    files = tokenfiles.write_token_files(documents(spark, ODD_TEXTS), jobs.tokenizer_file(FILES[0]), 0, 64).collect()
    for f in files:
        with pa.memory_map(f.path.removeprefix("file://").removeprefix("file:")) as source:
            table = pa.ipc.open_stream(source).read_all()
        assert table.schema == tokenfiles.stream_schema(64, pa.uint16())
        assert sum(map(sum, table["mask"].to_pylist())) == f.n_tokens


def test_sequences_by_position(spark):
    rows = [(i, LONG[i:50_000]) for i in range(6)]
    files = tokenfiles.write_token_files(documents(spark, rows).coalesce(1), jobs.tokenizer_file(FILES[0]), 0, 16)
    path, n_tokens = files.orderBy("first_id").select("path", "n_tokens").first()
    sequences, tokenizer = tokenfiles.Sequences(path), plain_tokenizer(FILES[0])
    want = [i for _, text in rows for i in [*ids_of(tokenizer, text), 0]][:n_tokens]
    assert len(sequences) == -(-n_tokens // 16) > tokenfiles.BATCH_SEQUENCES
    for at in random.Random(5).sample(range(len(sequences)), 200) + [0, len(sequences) - 1]:
        ids, mask = sequences[at]
        assert len(ids) == len(mask) == 16
        assert ids[mask].tolist() == want[16 * at:16 * at + 16]
    for outside in (-1, len(sequences)):
        with pytest.raises(IndexError):
            sequences[outside]


@pytest.mark.parametrize("folder", ["odd"])
def test_token_job(spark, data_root, folder):
    tokenizer = plain_tokenizer(FILES[0])
    rows = stored(spark, os.path.join(data_root, folder))
    want = sorted((r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for r in rows for ids in [ids_of(tokenizer, r.text) + [0]])
    got = jobs.token_files(spark, os.path.join(data_root, folder)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
