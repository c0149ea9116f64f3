"""Names with one planted misspelling are found; names alike by chance in other places are not."""

from __future__ import annotations

import random

from ledgerline.plans.pipelines import probable_same_customers
from ledgerline.schema import TABLES


def _misspelled(pick, name):
    at = pick.randrange(len(name))
    return pick.choice([name[:at] + name[at + 1 :], name[:at] + "q" + name[at:], name[:at] + "q" + name[at + 1 :]])


def test_planted_misspellings_are_found(spark, scratch):
    """Names and addresses are made up for the test."""
    pick = random.Random(9)
    names = ["".join(pick.choices("abcdefghij", k=7)) + " " + "".join(pick.choices("klmnoprst", k=7)) for _ in range(60)]
    rows, planted = [], set()
    for i, name in enumerate(names):
        town = f"Town{i % 7} - {1000 + i}"
        other = _misspelled(pick, name.replace(" ", "_")).replace("_", " ")
        rows.append((name, f"{i} Road, {town}"))
        rows.append((other.upper() if i % 2 else " ".join(reversed(other.split())), f"{i} Road, {town}" if i % 3 else f"9{i} Lane, {town}"))
        planted.add(frozenset(x.upper() for x in (rows[-1][0], name)))
    rows += [(names[0] + "x", "1 Road, Elsewhere - 1"), (names[1] + "x", None), (None, "1 Road, Town1 - 1001"), ("", "a"), ("ab", "a"), ("ac", "a")]
    accounts = [(i, name, address, "BR1", "SB", None, None, None, "O") for i, (name, address) in enumerate(rows)]
    path = f"{scratch}/misspelled"
    spark.createDataFrame(accounts, TABLES["accounts"]).write.parquet(f"{path}/accounts.parquet")
    found = probable_same_customers(spark, path).collect()
    pairs = {frozenset((r.name, r.other)) for r in found}
    assert pairs <= planted and len(pairs) >= 0.9 * len(planted)  # an edit of the space joins or splits words
    assert all(r.person <= r.name < r.other for r in found) and {r.evidence for r in found} == {"ADDRESS", "TOWN"}
