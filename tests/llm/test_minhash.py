"""Groups of similar documents equal those of comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerline.llm.minhash_dedup import document_copies, similar_documents

SCHEMA = "key string, body string, key_count int"


def _expected(rows):
    """The smallest identifier reachable from each, over all pairs; copies of (identifier, text)."""
    sets = {}
    for key, body, _ in rows:
        words = (body or "").lower().split()
        sets[key] = {*zip(words, words[1:])} if len(words) > 1 else {*words}
    links = [
        (a, b) for (a, x), (b, y) in combinations(sets.items(), 2) if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    least = {key: key for key in sets}
    for _ in range(20):  # no chain of links is longer
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {key: (len(sets[key]), least[key]) for key in sets}


def _rows():
    """Chains of texts that differ in a few words, and rows at the edges (all made up for the test)."""
    pick = random.Random(7)
    rows = []
    for group in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(60)]
        for i in range(8):
            rows.append((f"{group:02}-{i}", " ".join(words), i))
            for at in pick.sample(range(60), 3):
                words[at] = f"w{pick.randrange(400)}"
    rows += [("e1", None, 0), ("e2", "", 0), ("e3", " \n", 0), ("one1", "Word", 0), ("one2", "word ", 0)]
    rows += [("two1", "a b", 0), ("two2", "a\tB", 0), ("two3", "b a", 0), ("two3", "b a", 0)]
    long = " ".join(f"v{i}" for i in range(150_000))
    return rows + [("long1", long, 0), ("long2", "start " + long, 0)]


@pytest.mark.parametrize("part_shingles", [4_000_000, 100])
def test_groups_equal_all_pairs(spark, part_shingles):
    """Also where a cluster is too large for one task and is compared in pairs of parts."""
    rows = _rows() if part_shingles > 100 else _rows()[:-2]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), "key", "body", part_shingles=part_shingles).collect()
    assert len(found) == len(rows)
    assert {r.key: (r.n_shingles, r.component_id) for r in found} == _expected(rows)
    assert len({r.component_id for r in found}) < len(found) - 20


def test_rows_without_identifier_follow_their_copies(spark):
    rows = [(None, "a b c", 0), ("k", "a b c", 0), (None, "x y z", 0), (None, None, 0)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), "key", "body").collect()
    assert sorted(((r.key, r.n_shingles, r.component_id) for r in found), key=str) == [
        ("k", 2, "k"), (None, 0, None), (None, 2, "k"), (None, 2, None)
    ]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA), "key", "body").count() == 0


def test_documents_keep_the_first_of_each_group(spark, sf_dir):
    found = document_copies(spark, sf_dir).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.component_id for r in found} == {r.doc_id for r in found if r.kept}
