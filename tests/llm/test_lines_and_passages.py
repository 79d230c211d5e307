"""Repeated lines and passages against brute force."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tablescope.llm import jobs, lines, passages

from .helpers import LONG, ODD_TEXTS, WORD, documents, stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lines_by_hand(rows, min_docs=10, min_chars=1):
    keys = [[line.strip("\t\n\x0b\f\r ").translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    found = Counter(k for doc in keys for k in set(doc))
    out = []
    for (doc_id, text), doc in zip(rows, keys):
        kept = [line for line, k in zip((text or "").split("\n"), doc) if len(k) < min_chars or found[k] < min_docs]
        out.append((doc_id, len(doc), len(doc) - len(kept), "\n".join(kept)))
    return out


def passages_by_hand(rows, length):
    words = [WORD.findall(text or "") for _, text in rows]
    found = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if found[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def same(got, want):
    return sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_lines_of_odd_rows(spark):
    shared = [(i, f" Shared\tLINE \r\nown {i}\n\n" + ("SHARED\tline" if i % 2 else "")) for i in range(20, 40)]
    rows = ODD_TEXTS + shared + [(50, "Éa"), (51, "éa")]
    docs = documents(spark, rows, n_lines="clash", Dropped="clash", h1="clash")
    for batches in (None, [docs.where("doc_id < 25"), docs.where("doc_id >= 25"), docs.where("doc_id is null")], [docs.where(f"coalesce(doc_id, 7) % 7 = {i}") for i in range(7)]):
        for min_docs, min_chars in ((10, 1), (2, 4)):
            got = lines.drop_repeated_lines(docs, batches, min_docs, min_chars)
            assert {"h1", "n_lines", "n_dropped", "text", "doc_id"} <= set(got.columns)
            assert same(got.select("doc_id", "n_lines", "n_dropped", "text").collect(), lines_by_hand(rows, min_docs, min_chars))


def test_passages_of_odd_rows(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    rows = ODD_TEXTS + [(i, f"own{i} text {shared[i:]} tail{i}") for i in range(10, 30)]
    rows += [(40, "a b " * 40), (41, " ".join(LONG.split()[500:900])), (42, "x " * 5 + shared + " " + shared)]
    for length in (3, 12, 35):
        assert same(passages.cut_repeated_passages(documents(spark, rows, first="clash"), length).collect(), passages_by_hand(rows, length))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert lines.drop_repeated_lines(docs).count() == 0
    assert passages.cut_repeated_passages(docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [(r.doc_id, r.text) for r in stored(spark, path)]
    assert same(jobs.repeated_lines(spark, path).collect(), [(d, n, m, sha(t)) for d, n, m, t in lines_by_hand(rows)])
    assert same(jobs.repeated_passages(spark, path).collect(), [(d, n, m, sha(t)) for d, t, n, m in passages_by_hand(rows, 35)])
