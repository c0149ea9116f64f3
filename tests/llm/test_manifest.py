"""The manifest equals a tree hashed row by row, and finds every row that came back changed."""

from __future__ import annotations

import hashlib

from ledgerline.llm import manifest

SCHEMA = "doc_id long, source string, text string, received string, other string"
COLUMNS = ["doc_id", "source", "text"]


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The top of a tree over ``nodes``, and for each node the digits beside it on the way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        higher, above = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j in range(len(run)):
                for m in members[i + j]:
                    paths[m].append(("".join(run[:j]), "".join(run[j + 1 :])))
            higher.append(_digest(*run))
            above.append([m for group in members[i : i + 3] for m in group])
        nodes, members = higher, above
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:3])))
        trees.append((own, *_tree([_leaf(*r[:3]) for r in own])))
    root, upper = _tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), rest in zip(trees, upper):
        for row, path in zip(own, paths):
            node = _leaf(row[0], row[1], row[3])
            for left, right in path + rest:
                node = _digest(left, node, right)
            proof = _digest(*(left + right for left, right in path + rest))
            out.append((row[0], _leaf(*row[:3]), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def _checked(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in manifest.verified_copy(docs, COLUMNS, {"text": "received"}).collect()), key=str)


def test_equals_a_tree_hashed_row_by_row(spark):
    # One source needs a second level of blocks; others have one row, no name, or letters beyond ASCII.
    rows = [(i, "big", f"text {i}", f"text {i}" if i % 7 else "changed", "x") for i in range(manifest.BLOCK * 3 + 5)]
    rows += [(5000, "lone", "a", "a", None), (5001, "été", None, "", None), (5002, "été", "", "", None)]
    rows += [(n, None, "b\nb", "bb", None) for n in (None, 6000, 6000, 6001)]
    rows += [(7000 + i, f"s{i:03}", "long " * 20_000 if i == 3 else "c", "c", None) for i in range(manifest.BLOCK + 9)]
    got = _checked(spark, rows)
    assert got == _expected(rows)
    assert {r[0] for r in got if not r[-1]} == {
        *range(0, manifest.BLOCK * 3 + 5, 7), 5001, 7003, None, 6000, 6001
    }


def test_one_row_is_its_own_root(spark):
    (row,) = _checked(spark, [(1, "s", "a", "a", None)])
    assert row[1] == row[2] == row[3] == row[5] and row[4] == _digest() and row[6]


def test_empty_table_has_no_rows(spark):
    assert _checked(spark, []) == []
