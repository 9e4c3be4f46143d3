"""Quality rules and importance resampling: exact statistics, and accuracy on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import importance, perplexity, word_pairs


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_statistics(spark, documents):
    odd = spark.createDataFrame([(900, "a # b <c> |\na # b <c> |\n\n \n" * 20), (901, "é é é\x0bé")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(odd).selectExpr("*", "if(doc_id % 7 = 0, null, 'x') as lang", "1 as middle")
    found = perplexity.judge_quality(docs).collect()
    expected = [(d, *_statistics(t)) for d, t in docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r[:7]) for r in found), key=str) == sorted(expected, key=str)
    assert not any(r.kept and r.base_failed for r in found)
    assert perplexity.judge_quality(docs.limit(0)).count() == 0


def test_model_is_a_distribution():
    pick = np.random.default_rng(3)
    grams, counts = np.unique(pick.zipf(1.3, 5000) % (1 << 24), return_counts=True)
    model = perplexity.KneserNeyModel(grams.astype(np.int32), counts)
    for context in (0, int(grams[5] >> 6), 12345):
        assert np.exp(model.log_probability((context << 6) + np.arange(64))).sum() == pytest.approx(1, abs=0.02)


def _prose(pick, count, noise=0.0):
    parts = ["the", "on", "er", "ing", "an", "tion", "re", "st", "ea", "ou"]
    words = ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(count)]
    return " ".join(w + pick.choice("*%$") * 3 if pick.random() < noise else w for w in words)


@pytest.fixture(scope="module")
def labelled(spark):
    pick = random.Random(11)
    rows = [(i, _prose(pick, pick.randint(60, 400), 0.8 * (i % 10 == 0)), "en", int(i % 10 != 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(3)


def test_perplexity_bands_find_noise(labelled):
    kept = {r.doc_id for r in perplexity.judge_quality(labelled.drop("quality")).where("kept").collect()}
    assert len([i for i in range(600) if i % 10 and i in kept]) >= 530
    assert len([i for i in range(0, 600, 10) if i in kept]) <= 3


def _sentences(pick, words, count):
    """Made-up prose in which each word has few successors."""
    at, text = pick.randrange(len(words)), []
    for _ in range(count):
        text.append(words[at])
        at = (at * 7 + pick.randint(1, 4)) % len(words)
    return text


@pytest.mark.parametrize("spaced", [True, False])
def test_words_in_senseless_order_are_dropped(spark, spaced):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=5)) if spaced else chr(0x4E00 + i) for i in range(500)]
    rows = []
    for i in range(400):
        text = _sentences(pick, words, pick.randint(100, 300))
        if i % 20 == 0:
            pick.shuffle(text)
        rows.append((i, " ".join(text if spaced else map("".join, zip(text[::2], text[1::2]))), "x"))
    kept = {r.doc_id for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)).where("kept").collect()}
    assert not [i for i in range(0, 400, 20) if i in kept]
    assert len(kept) >= 360


def test_pair_surprise_counts_other_texts(spark, monkeypatch):
    monkeypatch.setattr(word_pairs, "RANGE_PAIRS", 50)
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abcdefghijklmnopqrst", k=pick.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    own = [set(zip(t.split(), t.split()[1:])) for t in texts]
    held, total = Counter(p for x in own for p in x), sum(map(len, own))
    found = {r.id: r for r in word_pairs.pair_surprise(docs).collect()}
    assert len(found) == len(texts)
    for i, pairs in enumerate(own):
        assert found[i].n_pairs == len(pairs)
        mean = sum(np.log(held[p] - 0.5) for p in pairs) / max(1, len(pairs))
        assert found[i].pair_surprise == pytest.approx(np.log(total) - mean, abs=1e-4)


def test_resampling_prefers_good_documents(labelled):
    labels = labelled.selectExpr("doc_id", "quality", "0 as toxic").where("doc_id < 300")
    drawn = {r.doc_id for r in importance.sample_good_documents(labelled.selectExpr("*", "1 as example"), labels).collect()}
    assert len(drawn) == 540
    held_out_noise = [i for i in range(300, 600, 10) if i in drawn]
    assert len(held_out_noise) <= 2
    again = {r.doc_id for r in importance.sample_good_documents(labelled.repartition(7), labels).collect()}
    assert drawn == again


def test_resampling_odd_tables(spark, documents):
    labels = spark.createDataFrame([(None, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    assert importance.sample_good_documents(documents, labels).count() == documents.count()
    assert importance.sample_good_documents(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("count", [1, 17, 250, 999, 1000])
def test_cut_for_top(spark, monkeypatch, count):
    monkeypatch.setattr(importance, "FETCHED_ROWS", 20)
    values = [float(int(x)) for x in np.random.default_rng(1).normal(0, 300, 1000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert importance.cut_for_top(rows, "v", count) == sorted(values, reverse=True)[count - 1]
