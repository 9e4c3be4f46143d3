"""Repeated words and bytes against brute force over every window."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kestrel.llm import repeats, suffix_arrays, suffix_trees

LAST = (1 << 63) - 1


def _covered(units, starts, length):
    return [any(s <= i < s + length for s in starts) for i in range(len(units))]


def _expected_words(corpus, length):
    first: dict[tuple, int] = {}
    split = [(LAST if i is None else i, i, (t or "").encode().split()) for i, t in corpus]
    for key, _, words in split:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, LAST), key)
    out = []
    for key, doc_id, words in split:
        starts = [at for at in range(len(words) - length + 1) if first[tuple(words[at : at + length])] < key]
        removed = _covered(words, starts, length)
        kept = b" ".join(w for w, gone in zip(words, removed) if not gone)
        out.append((doc_id, len(words), sum(removed), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return sorted(out, key=str)


def _expected_bytes(corpus, length):
    first: dict[bytes, tuple] = {}
    texts = [(LAST if i is None else i, i, (t or "").encode()) for i, t in corpus]
    for key, _, text in texts:
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            first[window] = min(first.get(window, (LAST, LAST)), (key, at))
    out = []
    for key, doc_id, text in texts:
        edges = np.zeros(len(text) + 1, int)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < (key, at):
                edges[at] += 1
                edges[at + length] -= 1
        removed = np.cumsum(edges)[:-1] > 0
        kept = bytes(np.frombuffer(text, np.uint8)[~removed])
        spans = int(np.sum(removed & ~np.append(False, removed[:-1]))) if text else 0
        out.append((doc_id, len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=str)


@pytest.fixture(params=["usual", "crowded", "small blocks"])
def group_size(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(suffix_arrays, "GROUP_ROWS", 2)
        monkeypatch.setattr(suffix_trees, "GROUP_ROWS", 2)
    if request.param == "small blocks":
        monkeypatch.setattr(repeats, "COMBINE_ROWS", 50)


@pytest.mark.parametrize("length", [13, 5])
def test_repeated_sequences(documents, corpus, length, group_size):
    found = suffix_trees.remove_repeated_sequences(documents, length).collect()
    assert sorted((tuple(r) for r in found), key=str) == _expected_words(corpus, length)


@pytest.mark.parametrize("length", [100, 30])
def test_repeated_strings(documents, corpus, length, group_size):
    found = suffix_arrays.remove_repeated_strings(documents, length).collect()
    assert sorted((tuple(r[:5]) + (bytes(r.kept),) for r in found), key=str) == _expected_bytes(corpus, length)


@pytest.mark.parametrize("module, length", [(suffix_trees, 13), (suffix_arrays, 100)])
def test_common_passage_fills_no_task(spark, monkeypatch, module, length):
    """A passage that most texts hold amid different words is found without gathering its copies."""
    pick = np.random.default_rng(4)
    prose = lambda: " ".join(f"w{x}" for x in pick.integers(0, 10**9, 12))
    passage = " ".join(f"common{i:03}" for i in range(13))
    corpus = [(i, f"{prose()} {passage} {prose()}") for i in range(150)]
    for place in (repeats, module):
        monkeypatch.setattr(place, "CROWDED_ROWS", 20)
    gathered = spark.sparkContext.accumulator(0)
    compare = module.find_repeats

    def counted(batches, length):
        def seen():
            for batch in batches:
                gathered.add(batch.num_rows)
                yield batch
        return compare(seen(), length)

    monkeypatch.setattr(module, "find_repeats", counted)
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    if module is suffix_trees:
        found, expected = suffix_trees.remove_repeated_sequences(docs, length), _expected_words(corpus, length)
    else:
        found, expected = suffix_arrays.remove_repeated_strings(docs, length), _expected_bytes(corpus, length)
    rows = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in found.collect()]
    assert sorted(rows, key=str) == expected
    assert gathered.value < 150


def test_empty_table(documents):
    none = documents.limit(0)
    assert suffix_trees.remove_repeated_sequences(none).count() == 0
    assert suffix_arrays.remove_repeated_strings(none).count() == 0


@pytest.mark.parametrize("size, letters", [(1, 1), (60, 1), (300, 2), (800, 5)])
def test_suffix_array_order(size, letters):
    text = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    plain = text.tobytes()
    assert list(suffix_arrays.suffix_array(text, size + 1)) == sorted(range(size), key=lambda i: plain[i:])
