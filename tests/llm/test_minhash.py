"""Near-duplicate groups against all pairs compared by brute force."""

import random

import pytest

from tablescope.llm import jobs, minhash

from .helpers import ODD_TEXTS, WORD, documents, stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups_by_hand(rows, size, percent=80):
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    distinct = {}
    for i, s in enumerate(sets):
        if s:
            root[i] = distinct.setdefault(frozenset(s), i)
    nodes = list(distinct.items())
    for n, (a, i) in enumerate(nodes):
        for b, j in nodes[:n]:
            if min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                both = len(a & b)
                if both * 100 >= percent * (len(a) + len(b) - both):
                    root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(d, len(s), least.get(find(i)), d == least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def same(got, want):
    return sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def drifting_copies(rng, n, words=60, edits=3):
    """Invented texts, each a slightly changed copy of an earlier one, so that distant ones differ much."""
    texts = [[f"w{rng.randrange(5000)}" for _ in range(words)]]
    for _ in range(n - 1):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"w{rng.randrange(5000)}"
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("size", [2, 5])
def test_odd_rows_and_drifting_copies(spark, size):
    rng = random.Random(size)
    texts = drifting_copies(rng, 150) + drifting_copies(rng, 60, 12, 1) + [f"alone{i} x{i} y{i}" for i in range(10)]
    rows = ODD_TEXTS + [(1000 - i, t.upper() if i % 3 else t) for i, t in enumerate(texts)]
    docs = documents(spark, rows, node="clash", component_id="clash")
    want = groups_by_hand(rows, size)
    assert same(minhash.near_duplicates(docs, size).collect(), want)
    kept = minhash.drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    assert same(kept.select("doc_id", "text").collect(), [row for row, w in zip(rows, want) if w[3]])


def test_empty_table(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert same(jobs.near_duplicate_documents(spark, path).collect(), groups_by_hand([(r.doc_id, r.text) for r in stored(spark, path)], 2))
