"""Token counts against the tokenizers, with pieces small enough that texts are cut and spliced."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablescope.llm import jobs, tokencounts

from .helpers import LONG, ODD_TEXTS, documents, stored

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def n_tokens(name):
    path = jobs.tokenizer_file(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    return lambda text, tokenizer=Tokenizer.from_file(path): tokenizer.encode(text, add_special_tokens=False).ids


def invented_texts():
    """Texts made up to be cut in awkward places: contractions, runs of blanks, special tokens, very long words."""
    rng = random.Random(11)
    parts = ["It's ", "we're ", "  ", "\n\n\n", " \t ", "naïve ", "été ", "中文字 ", "12345", "!!! ", "<|endoftext|>", " the end", "'", "<s> ", "🙂🙂 ", "a" * 90]
    mixed = ["".join(rng.choices(parts, k=600)) for _ in range(12)]
    return mixed + ["x" * 9_000, " " * 9_000, "ab " * 3_000, "word " + "y" * 5_000 + " word " * 900, LONG]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("piece, overlap", [(700, 120), (1 << 16, 1 << 9)])
def test_counts_equal_whole_texts(spark, name, piece, overlap):
    rows = ODD_TEXTS + [(100 + i, t) for i, t in enumerate(invented_texts())] + [(100, invented_texts()[0])]
    encode = n_tokens(name)
    want = sorted((-1 if i is None else i, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 512) for i, t in rows)
    docs = documents(spark, rows, n_tokens="clash", seam="clash", text_key="clash").repartition(3)
    got = tokencounts.count_tokens(docs, jobs.tokenizer_file(name), 512, piece, overlap).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got) == want


def test_empty_table(spark):
    got = tokencounts.count_tokens(documents(spark, []), jobs.tokenizer_file(FILES[0]))
    assert got.count() == 0
    assert got.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]


@pytest.mark.parametrize("folder", ["odd"])
def test_token_count_job(spark, data_root, folder):
    encode = n_tokens(FILES[0])
    rows = stored(spark, os.path.join(data_root, folder))
    want = sorted((r.doc_id, len((r.text or "").encode()), len(encode(r.text or ""))) for r in rows)
    assert sorted(tuple(r)[:3] for r in jobs.token_counts(spark, os.path.join(data_root, folder)).collect()) == want
