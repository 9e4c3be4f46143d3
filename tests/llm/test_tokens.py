"""Token counts and piece numbers against the libraries that define them."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from kestrel.llm import byte_pairs, sentence_pieces


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_texts():
    """Random characters, runs, byte fallbacks and strings that look like special tokens; all made up."""
    pick = random.Random(5)
    letters = [*"etaoins hr\n", *"    '0189.,!?▁é中😀\t \u0085", "<|endoftext|>", "'re"]
    texts = ["".join(pick.choices(letters, k=pick.randint(1, 120))) for _ in range(400)]
    return [None, "", " ", " " * 70, " " * 19 + "é", "x" * 3000, "the " * 3000, "</s><s>", *texts]


def test_token_counts(spark, documents, odd_texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = [(i, t) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    found = byte_pairs.count_tokens(docs, path, limit=100).collect()
    expected = []
    for doc_id, text in docs.collect():
        size = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), size, size > 100))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_every_character_is_classed_as_in_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, counter = tokenizers.Tokenizer.from_file(path), byte_pairs.TokenCounter(byte_pairs.read_vocabulary(path))
    for start in range(0, 0x110000, 1 << 16):
        characters = [chr(c) for c in range(start, start + (1 << 16)) if not 0xD800 <= c < 0xE000]
        texts = [f"{c}'s {c}!!" for c in characters]  # letters, numbers and signs are parted at different places
        found = library.encode_batch_fast(texts, add_special_tokens=False)
        assert [c for c, t, e in zip(characters, texts, found) if counter.count(t) != len(e.ids)] == []


def test_other_vocabularies_are_refused(folder):
    with pytest.raises(ValueError):
        byte_pairs.read_vocabulary(os.path.join(folder, "word_bpe_49k.json"))


def test_pieces_and_round_trip(spark, documents, odd_texts, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    encoded = sentence_pieces.encode(docs, path).cache()
    texts = docs.collect()
    expected = [(d, len(ids := library.encode(t or "")), ids) for d, t in texts]
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(expected, key=str)
    decoded = sentence_pieces.decode(encoded, path).collect()
    # the vocabulary's sign for a space reads as a space
    assert sorted(map(tuple, decoded), key=str) == sorted(((d, (t or "").replace("▁", " ")) for d, t in texts), key=str)


def test_empty_tables(documents, folder):
    none = documents.limit(0)
    path = os.path.join(folder, "piece_bpe_32k.model")
    assert byte_pairs.count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert sentence_pieces.decode(sentence_pieces.encode(none, path), path).count() == 0
