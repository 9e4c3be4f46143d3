"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import phrases


def plain_collocations(rows, least, longest, contained, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for longer, b in frequent.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * b >= contained * f[longer[i : i + size]]:
                        covered.add(longer[i : i + size])
        rows = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up phrases among made-up words, in three languages, with odd separators, repeats and empty texts."""
    pick = random.Random(4)
    words = [*"abcdefgh", "É", "ß", "the", "The", "x y", " "]
    phrases_ = ["new york city", "a b", "The end of The", "é ß é", "a a a a"]
    rows = [("en", None), (None, ""), ("de", " \t "), ("und", "a b"), ("en", "solo")]
    for _ in range(150):
        parts = [pick.choice(words) if pick.random() < 0.6 else pick.choice(phrases_) for _ in range(pick.randint(1, 60))]
        rows.append((pick.choice(["en", "de", None]), "".join(p + pick.choice([" "] * 9 + ["\t", ". ", ",", "\r\n", "  "]) for p in parts)))
    return rows + rows[:20]


@pytest.mark.parametrize("numbered", [1 << 20, 9])
def test_equal_to_plain_counts(spark, texts, numbered):
    docs = spark.createDataFrame(texts, "lang string, text string").withColumns({"word": F.lit(1), "n": F.lit("x")}).repartition(3)
    found = phrases.collocations(docs, least=5, top=40, most_numbered=numbered).collect()
    assert sorted(map(tuple, found)) == plain_collocations(texts, 5, 4, 80, 40)


def test_long_texts_are_cut_between_pieces(texts, monkeypatch):
    langs, all_texts = zip(*texts)
    batch = pa.record_batch({"lang": pa.array(langs, pa.string()), "text": pa.array(all_texts, pa.string())})

    def counts():
        total = Counter()
        for part in phrases.count_words([batch]):
            total.update({(r["lang"], r["word"]): r["n"] for r in part.to_pylist()})
        return total

    whole = counts()
    for size in (1, 50, 700):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
        assert counts() == whole


def test_full_and_sparse_tiles():
    pick = np.random.default_rng(1)
    first, second = pick.zipf(1.3, (2, 400_000)).clip(0, 100_000) - 1
    first[:50] |= np.int64(-1 << 63)
    expected = Counter(zip(first.tolist(), second.tolist()))
    found = [(a, b, n) for part in phrases.count_tiles(first, second) for a, b, n in zip(*(x.tolist() for x in part))]
    assert {(a, b): n for a, b, n in found} == expected and len(found) == len(expected)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
