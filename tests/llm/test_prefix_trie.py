"""The prefix trie against one built in memory, and list positions against the list."""

import hashlib
import random

import pytest

from tablescope.llm import listranking, ordering, prefixtrie

from .helpers import WORD, stored

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def by_hand(conversations):
    """``conversations``: id to list of (role, text)."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = []
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, who in members.items():
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((min(who), len(node), parent, len(who), children[node], leaves[node], saved[node], sha))
    return sorted(out, key=lambda r: r[:2])


def built(spark, rows, more=None):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    found = prefixtrie.digest(prefixtrie.prefix_trie(table, more))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


def as_turns(conversations):
    return [(c, i or None, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("short", [1 << 17, 40])
def test_equals_trie_in_memory(spark, monkeypatch, short):
    monkeypatch.setattr(listranking, "SHORT", short)
    monkeypatch.setattr(ordering, "BLOCK", 64)
    monkeypatch.setattr(prefixtrie, "IDS_PER_ROW", 7)
    rng = random.Random(4)
    # Made-up chat turns: many copies of one conversation, shared beginnings, empty texts, one very deep conversation.
    says = [("user", "hello there"), ("user", ""), ("", "a b c"), ("assistant", "hello there"), ("assistant", "x " * 50)]
    conversations = {i: [rng.choice(says) for _ in range(rng.randrange(1, 5))] for i in range(200)}
    conversations |= {i: says[:3] for i in range(200, 260)} | {300: says * 30, 301: says * 29, -5: [("user", "é\x0b中 ok")]}
    assert built(spark, as_turns(conversations)) == by_hand(conversations)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "no id"), (7, 2, "b", "y"), (7, None, "a", "x"), (8, None, "a", "x"), (9, 1, None, None), (9, 1, None, None)]
    more = spark.createDataFrame([(3,), (8,), (None,)], "conv_id long")
    want = by_hand({3: [], 7: [("a", "x"), ("b", "y")], 8: [("a", "x")], 9: [("", ""), ("", "")]})
    assert built(spark, rows, more) == want
    assert built(spark, [], more) == by_hand({3: [], 8: []})
    assert built(spark, []) == []


def test_odd_table(spark, odd_dir):
    rows = [r for r in stored(spark, odd_dir, "conversations") if r.turn is not None]
    kept = {(r.conv_id, r.turn): r for r in rows}  # one turn per place: the order of others is not fixed
    conversations = {}
    for (c, _), r in sorted(kept.items()):
        conversations.setdefault(c, []).append((r.role or "", r.text or ""))
    assert built(spark, [(r.conv_id, r.turn, r.role, r.text) for r in kept.values()]) == by_hand(conversations)


@pytest.mark.parametrize("n", [1, 2, 3000])
def test_positions(spark, monkeypatch, n):
    monkeypatch.setattr(listranking, "SHORT", 300)
    ids = random.Random(n).sample(range(10 * n), n)
    links = spark.createDataFrame(list(zip(ids, ids[1:] + [None])), "id long, next long").repartition(3)
    assert sorted(map(tuple, listranking.positions(links).collect()), key=lambda r: r[1]) == list(zip(ids, range(n)))
