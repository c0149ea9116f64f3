"""The trie equals one built conversation by conversation; tours are ranked alike in pieces of any size."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from ledgerline.llm.conversation_trie import conversation_trie, ranked

SCHEMA = "conv_id long, turn int, role string, text string, a string"


def _expected(rows, silent):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()} | {c: () for c in silent if c not in turns}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, own in members.items():
        spared = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += spared
    return sorted(
        (
            (
                own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node],
                saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
            )
            for node, own in list(members.items())
        ),
        key=str,
    )


def test_trie_equals_prefixes_of_every_conversation(spark):
    """Chat turns are made up for the test."""
    pick = random.Random(3)
    rows = [
        (conv, turn, pick.choice(["user", "assistant"]), pick.choice(["hi", "été", "no"]), "x")
        for conv in range(200, 260) for turn in range(pick.randrange(1, 7))
    ]
    rows += [(300 + i, turn, "user", "same", None) for i in range(40) for turn in (2, None, 1)]  # copies
    rows += [(400, 1, "user", "b", None), (400, 1, "user", "a", None), (400, 1, "user", "a", None), (400, 1, None, None, None)]
    rows += [(500, turn, "user", f"{turn % 3}", None) for turn in range(1200)] + [(None, 1, "user", "hi", None)]
    rows += [(501, 0, "user", "0", None), (501, 1, "user", "long " * 100_000, None)]
    silent = [1, 70_000, 70_001, 300]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows, silent)


def test_tour_is_ranked_in_pieces(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    follows = dict(zip(order, [*order[1:], -1]))
    arcs = spark.createDataFrame([(i, follows[i], i % 3, i) for i in order], "id long, after long, leaves long, saved long")
    sums, leaves, saved = {}, 0, 0
    for i in order:
        sums[i] = (leaves, saved)
        leaves, saved = leaves + i % 3, saved + i
    assert {r.id: (r.leaves, r.saved) for r in ranked(arcs, bits=4, joined_bits=2).collect()} == sums


def test_no_conversation_has_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
