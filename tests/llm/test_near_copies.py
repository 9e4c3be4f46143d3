"""Near copies against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from kestrel.llm import near_copies
from kestrel.llm.components import connected_components

LAST = (1 << 63) - 1


def _set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def _roots(count, links):
    root = list(range(count))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    return [find(i) for i in range(count)]


def _expected(rows):
    sets = [_set(t) for _, t in rows]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    roots = _roots(len(rows), links)
    ids = [LAST if i is None else i for i, _ in rows]
    least = {r: min(i for i, x in zip(ids, roots) if x == r) for r in set(roots)}
    return sorted((i, len(s), least[r]) for i, s, r in zip(ids, sets, roots))


@pytest.fixture(scope="module")
def near_rows():
    """Made-up texts with chains of edits, shared passages and odd rows."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(1, 6)))
    passage = [word() for _ in range(30)]
    texts = [None, "", "  \n", "one", "One", "a b c d", "a b c D", "x " * 500]
    for _ in range(60):
        words = [word() for _ in range(pick.randint(1, 200))]
        if pick.random() < 0.5:
            words[5:5] = passage
        for _ in range(pick.choice([1, 1, 2, 6])):
            texts.append(" ".join(words).upper() if pick.random() < 0.2 else "\n".join(words))
            for _ in range(max(1, len(words) // pick.choice([25, 40, 100]))):
                words[pick.randrange(len(words))] = word()
    ids = pick.sample(range(1000), len(texts))
    return [*zip(ids, texts), (None, texts[20]), (ids[30], texts[30])]


@pytest.mark.parametrize("tile_rows", [2000, 8])
def test_components(spark, monkeypatch, near_rows, tile_rows):
    monkeypatch.setattr(near_copies, "TILE_ROWS", tile_rows)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in near_rows], "doc_id long, text string, tile int, content string").repartition(5)
    found = near_copies.similar_documents(docs).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in found) == _expected(near_rows)
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns
    expected = {i for i, _, c in _expected(near_rows) if i == c}
    assert {r.doc_id for r in kept.collect()} == {None if i == LAST else i for i in expected}
    assert near_copies.similar_documents(docs.limit(0)).count() == 0


def test_connected_components(spark):
    pick = random.Random(6)
    names = [pick.getrandbits(62) - (1 << 61) for _ in range(400)]
    links = [(i, i + 1) for i in range(150)] + [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(90)]
    found = dict(map(tuple, connected_components(spark.createDataFrame([(names[a], names[b]) for a, b in links], "a long, b long")).collect()))
    roots = _roots(400, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert set(found) == {names[i] for i in linked}
    same = {}
    for i in linked:
        assert same.setdefault(roots[i], found[names[i]]) == found[names[i]]
    assert len(set(same.values())) == len(same)
