"""Operators on documents against brute-force versions, over small rows that include odd ones.

All texts, addresses and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_id,
    language_model,
    license_scan,
    line_quality,
    packing,
    secrets,
    simhash_dedup,
    substring_dedup,
)

SCHEMA = "doc_id long, text string, lang string, score string"  # the last clashes with result columns
WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "mi") for b in ("r", "st", "n", "lle", "k")]
KEY = "0123456789abcdef0123456789abcdef"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 3000)
    shared = prose(2, 60)
    texts = [
        prose(3, 80), prose(3, 80), long, long + " tail", f"{prose(4, 40)} {shared}", f"{shared}\n{prose(5, 50)}",
        None, "", " \t\n", "one", "été 你好   x", "go " * 200, f'token = "{KEY}" and password: {KEY}',
    ]
    rows = [(i, t, "x" if i % 2 else "y", "s") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, prose(6, 50), None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_simhash_groups(docs, rows, empty):
    got = simhash_dedup.near_duplicates(docs).collect()
    prints = [simhash_dedup.simhash((r[1] or "").encode()) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    want = []
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        want.append((r[0], f"{prints[i]:016x}", min(ids, default=None)))
    assert Counter(map(tuple, got)) == Counter(want)
    assert simhash_dedup.near_duplicates(empty).count() == 0
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 1 and kept.where("doc_id = 1").count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_variants_meet(distance):
    pick = random.Random(distance)
    for _ in range(50):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), distance):
            b ^= 1 << bit
        seen = [{int(v[i]) for v in simhash_dedup.variants_of(np.array([a, b], np.uint64), distance)} for i in (0, 1)]
        assert seen[0] & seen[1]


@pytest.mark.parametrize("frequent", [10_000, 2])
def test_repeated_windows_go(docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    window = 35
    starts = Counter(tuple(w[i : i + window]) for r in rows for w in [words_of(r[1])] for i in range(len(w) - window + 1))
    want = []
    for r in rows:
        words = words_of(r[1])
        gone = {j for i in range(len(words) - window + 1) if starts[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
        want.append((r[0], len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == Counter(want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_windows_of_one_minimiser_are_counted_in_passes(monkeypatch):
    words = [b"%d" % (i % 50) for i in range(200)]
    strings = [b" ".join(words[i : i + 69]) for i in (0, 3, 60, 110)]
    at_once = substring_dedup.repeated_windows(strings, [1, 1, 2, 1], 35)
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 20)
    assert substring_dedup.repeated_windows(strings, [1, 1, 2, 1], 35) == at_once and any(at_once.values())


def test_a_passage_in_every_document_travels_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    monkeypatch.setattr(substring_dedup, "FREQUENT", 300)
    passage = " ".join(f"shared{i}" for i in range(40))
    own = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.concat_ws("x", "id", i)))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own, F.lit(passage), own).alias("text"))
    # The words around the passage occur twice in each document, so nothing is left.
    assert {(r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()} == {(120, 120)}
    blocks = docs.mapInArrow(substring_dedup._read_blocks, substring_dedup._PARTS).checkpoint()
    frequent = substring_dedup.frequent_runs(blocks, 5)
    assert len(frequent) == 36
    assert substring_dedup.repeated_common(blocks, 35, 5, frequent).count() == 6 * blocks.count()


def test_a_common_phrase_does_not_gather_its_surroundings():
    pick = np.random.default_rng(1)
    docs = pick.integers(1, 1 << 60, (500, 75)).astype(np.uint64)
    docs[:, 35:40] = [1, 2, 3, 4, 5]
    phrase = substring_dedup.window_hashes(docs[0, 35:40], 5)
    while phrase[0] > 1 << 58:  # a phrase with a low hash, so that it is the minimiser of many windows
        docs[:, 35] += np.uint64(1)
        phrase = substring_dedup.window_hashes(docs[0, 35:40], 5)

    def largest(frequent):
        _, counts, keys = substring_dedup.super_kmers(docs.ravel(), [75] * 500, 35, 5, frequent)
        assert counts.sum() == 500 * 41
        return np.unique(keys, return_counts=True)[1].max()

    assert largest(phrase[:0]) > 400 and largest(phrase) == 1


def test_scores(docs, rows, empty):
    held_out = F.col("doc_id") == 3
    got = language_model.score_documents(docs, held_out).collect()
    tokens = [(r[0], [*(w.lower() for w in words_of(r[1])), None]) for r in rows]
    known = Counter(t for i, ts in tokens if i != 3 for t in ts)
    total = sum(known.values())

    def base(ts):
        return round(sum(np.log10((known[t] + 1) / (total + len(known) + 1)) for t in ts), 6)

    want = Counter((i, len(ts), sum(t in known for t in ts), total, base(ts)) for i, ts in tokens)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert language_model.score_documents(empty, F.lit(False)).count() == 0


def test_weights_prefer_the_better_estimate():
    events = np.array([[4, -8, -80, 100], [4, 1, -80, 1]])
    weights = language_model.learn_weights(events, 1e-9)
    assert weights[4, 0] > 0.9 and np.allclose(weights.sum(axis=1), 1)


def test_languages(spark, empty):
    lines = [(i, f"{w} {prose(i, 30)}", "latin", "") for i, w in enumerate(WORDS)]
    lines += [(100 + i, "да нет мир " * (i + 1), "cyrillic", "") for i in range(9)]
    profiles = language_id.train_profiles(spark.createDataFrame(lines, SCHEMA))
    assert profiles.closest(prose(99, 20))[0] == "latin"
    assert profiles.closest("мир")[0] == "cyrillic"
    assert [profiles.closest(t)[0] for t in (None, "", "12 + 3")] == ["und"] * 3
    assert language_id.train_profiles(empty).closest("text") == ("und", 0.0)


def test_texts_in_unknown_scripts_go(spark):
    lines = [(i, prose(i, 30), "latin", "") for i in range(5)] + [(5, "go", None, ""), (6, "καλημέρα κόσμε", None, ""), (7, "12", None, "")]
    kept = language_id.keep_identified(spark.createDataFrame(lines, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == set(range(6))


def test_leaks(spark, docs, empty):
    item = prose(50, 30).split()
    tests = [(1, " ".join(item)), (2, "two words"), (3, None), (4, prose(51, 30)), (1, " ".join(item))]
    items = spark.createDataFrame(tests, "item_id long, text string")
    leaks = [(20, f"Intro. {' '.join(item).upper()}!", "", ""), (21, " ".join(["x", *item[15:], "y", *item[:15]]), "", "")]
    found = decontamination.contaminated(docs.union(spark.createDataFrame(leaks, SCHEMA)), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(20, 1, 1.0), (21, 1, 1.0)}
    assert {len(r.tiles) for r in found if r.doc_id == 21} == {2}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.drop_contaminated(empty, items).count() == 0


def test_leaks_in_capitals_and_other_punctuation(spark):
    item = "La canción «única» del niño llegó después, según la tradición de aquella región, straße"
    copies = [item.upper(), item.replace("«", "“").replace("»", "”…"), unicodedata.normalize("NFD", item)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(copies)], SCHEMA)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.coverage) for r in found} == {(0, 1.0), (1, 1.0), (2, 1.0)}
    assert decontamination.drop_contaminated(docs, items).count() == 0


def test_packing_round_trip(docs, rows, empty, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack_documents(docs.where("doc_id > 0"), tokenizer_file, length=256).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(rows[doc][1] or "", add_special_tokens=False).ids, 0]
        assert set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(own.length.sum())
        assert size <= 256 and size & (size - 1) == 0
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert packing.pack_documents(empty, tokenizer_file).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    place = packing.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_lines(docs, rows, empty):
    got = {(r.doc_id, r.n_words, r.n_repeat_words) for r in line_quality.judge_lines(docs).collect()}
    want = set()
    for r in rows:
        words = words_of(r[1])
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        often = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        want.add((r[0], len(words), len(often)))
    assert got == want and line_quality.judge_lines(empty).count() == 0
    assert line_quality.line_failure("Home | News | Sport | About") == "navigation"
    assert line_quality.line_failure("Please accept cookies.") == "boilerplate"
    assert line_quality.line_failure("no sentence here") == "punctuation"
    assert line_quality.line_failure("A sentence. And an unfinished") is None


def test_secrets(docs, rows, empty):
    found = Counter((r.doc_id, tuple(s.value for s in r.found)) for r in secrets.find_secrets(docs).collect())
    assert found[(12, (KEY, KEY, KEY, KEY))] == 1 and found[(6, ())] == 1
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert masked.where("doc_id = 12").first().text == '[SECRET]" and [SECRET]'
    assert secrets.find_secrets(empty).count() == 0


def test_random_strings_are_secrets(spark):
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = "".join(pick.choice(letters) for _ in range(40))
    texts = [(i, f"{prose(i, 30).replace(' ', '_')} end", "", "") for i in range(40)] + [(99, f"use {key} now", "", "")]
    found = secrets.find_secrets(spark.createDataFrame(texts, SCHEMA)).where("size(found) > 0").collect()
    assert [(r.doc_id, r.found[0].start, r.found[0].end) for r in found] == [(99, 4, 44)]


def test_verdicts_do_not_depend_on_the_size_of_the_corpus(spark):
    words = spark.createDataFrame([(w,) for i in range(40) for w in prose(i, 30).split()] + [(KEY,), (None,)], "text string")
    assert secrets.train_ratios(words) == secrets.train_ratios(words.crossJoin(spark.range(1000)).select("text"))


def test_ordinary_strings_are_learned_from_every_word(spark):
    words = [w for i in range(40) for w in prose(i, 30).split()] + ["Understanding", "long_identifier", "Understanding"]
    one_each = spark.createDataFrame([(w,) for w in words] + [(None,)], "text string")
    together = spark.createDataFrame([(" ".join(words),)], "text string")
    assert secrets.train_ratios(secrets.ordinary_words(one_each)) == secrets.train_ratios(secrets.ordinary_words(together))
    long_ones = sorted(w for w in words if len(w) >= 8)
    assert sorted(r.text for r in secrets.ordinary_words(together).collect()) == long_ones


def test_random_strings_of_any_encoding_and_ordinary_ones(spark):
    pick = random.Random(8)
    keys = ["".join(pick.choice(e) for _ in range(40)) for e in secrets.ENCODINGS for _ in range(20)]  # made-up keys
    plain = [c * 20 for c in secrets.CHARACTERS] + ["-=" * 15, "+------------+------------+", "abcdefghijklmnopqrstuvwxyz"]
    plain += ["src/main/java/com/example/OrderService2", "release-notes-for-version-2024-01-31", "MAX_RETRY_COUNT_V2_DEFAULT"]
    hexes = [(1000 + i, f"{prose(i, 30)} {random.Random(i).randbytes(20).hex()}", "", "") for i in range(200)]
    texts = spark.createDataFrame([*((i, f"see {t} here", "", "") for i, t in enumerate(keys + plain)), *hexes], SCHEMA)
    found = {r.doc_id for r in secrets.find_secrets(texts).where("size(found) > 0 AND doc_id < 1000").collect()}
    assert found == set(range(len(keys)))
    assert secrets.mask_secrets(texts).where(F.col("doc_id") == len(keys)).first().text == f"see {plain[0]} here"


def test_licenses(spark, docs):
    text = "é Code. Licensed under the new Apache License, Version 2.0. Released under the MIT License."
    found = license_scan.find_licenses(docs.union(spark.createDataFrame([(30, text, "", "")], SCHEMA))).collect()
    assert {(r.doc_id, r.license, text[r.start : r.end]) for r in found} == {
        (30, "Apache-2.0", "Licensed under the new Apache License, Version 2.0"),
        (30, "MIT", "Released under the MIT License"),
    }


def test_standard_headers_and_whole_licenses():
    index = license_scan.TemplateIndex(license_scan.license_templates(), license_scan.MIN_COVERAGE)
    headers = {
        "GPL-3": "# This file is part of Foo.\n# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
        "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "LGPL-2.1": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "EPL-2.0": "are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    }
    assert {name: [f["license"] for f in index.scan(text.encode())] for name, text in headers.items()} == {name: [name] for name in headers}
    for name in license_scan.FULL_TEXTS:
        text = license_scan.shipped_text(f"licenses/{name}.txt").strip()
        start = len("“Foo” é, (c) Bar. ")
        (found,) = index.scan(f"“Foo” é, (c) Bar. {text} Code.".encode())
        assert found["license"] == name and found["start"] - start < 5 and found["end"] >= start + len(text) - 5


def test_items_that_share_a_phrase_are_not_all_tiled(monkeypatch):
    phrase = "answer the following question with one word"
    items = [f"{phrase} " + " ".join(f"w{i}x{j}" for j in range(20)) for i in range(2000)]
    items.append("again and again and again and again and again and again")
    index, tiled, tiles = decontamination.ItemIndex(items, 5, 0.5), [], decontamination.greedy_tiles
    monkeypatch.setattr(decontamination, "greedy_tiles", lambda *a: tiled.append(1) or tiles(*a))
    assert [f["item"] for f in index.search(f"so {items[7]} and {phrase}".encode())] == [7]
    assert [f["item"] for f in index.search(items[-1].encode())] == [2000]
    assert len(tiled) == 2
