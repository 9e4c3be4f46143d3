"""Benchmark items in documents: copies and paraphrases are found, other texts left alone."""

from __future__ import annotations

import random

import pytest

from kestrel.llm import leaks


def _longest(a, b):
    rows = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, rows[j + 1] = rows[j + 1], last + 1 if x == y else max(rows[j], rows[j + 1])
    return rows[-1]


def test_common_subsequence():
    pick = random.Random(1)
    for _ in range(200):
        a, b = ([pick.randint(0, 5) for _ in range(pick.randint(1, 40))] for _ in range(2))
        assert leaks.common_subsequence(leaks.Items.places(a), len(a), b) == _longest(a, b)


@pytest.mark.parametrize("items_per_scan", [2000, 15])
def test_leaks(spark, monkeypatch, items_per_scan):
    monkeypatch.setattr(leaks, "ITEMS_PER_SCAN", items_per_scan)
    pick = random.Random(8)
    rare = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    prose = lambda n: [pick.choice(rare) if pick.random() < 0.6 else pick.choice(["the", "of", "and", "in", "to"]) for _ in range(n)]
    items = [prose(pick.randint(15, 60)) for _ in range(40)]
    rows, expected = [], set()
    for doc_id in range(300):
        words = prose(pick.randint(0, 200))
        if doc_id % 3 == 0:
            item = pick.randrange(len(items))
            copy = list(items[item])
            if doc_id % 2:  # a paraphrase: every seventh word replaced, but not in the answer
                copy = [pick.choice(rare) if k % 7 == 3 and k < len(copy) - leaks.ANSWER_WORDS else w for k, w in enumerate(copy)]
            at = pick.randint(0, len(words))
            words[at:at] = copy
            expected.add((doc_id, item))
        rows.append((doc_id, " ".join(words).upper() if doc_id % 5 == 0 else " ".join(words), 1))
    rows += [(None, None, 1), (None, "", 1), (400, " ".join(items[0]), 1), (400, "the other text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tag int").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (None, "the of"), (91, "and")], "item_id long, text string")
    found = {(r.id, r.item_id) for r in leaks.leaked_items(docs, benchmark).collect()}
    assert found == expected | {(400, 0)}
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    gone = {d for d, _ in expected}
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id is not None) == sorted(
        [(d, t) for d, t, _ in rows if d is not None and d not in gone and d != 400] + [(400, "the other text")]
    )
    assert kept.where("doc_id is null").count() == 2
    assert leaks.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert leaks.leaked_items(docs.limit(0), benchmark).count() == 0
