"""Record files against the tokenizers library and a plain bitwise checksum."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from kestrel.llm import record_files, word_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(seed: int, count: int) -> list[str]:
    """Random signs that tokenizers treat in special ways, and strings that look like special tokens."""
    pick = random.Random(seed)
    parts = [*"aeBst'.,;:!? \ńéÉßŞ×÷中0١<|>", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "İ", "Σ", "ͅ", "ﬁ", "가", " ", " ", "🙂"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(count)]


def plain_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return (crc >> 15 | crc << 17 & 0xFFFFFFFF) + 0xA282EAD8 & 0xFFFFFFFF


def test_checksums():
    pick = np.random.default_rng(2)
    counts = pick.integers(2, 40, 200)
    units = pick.integers(0, 1 << 16, counts.sum(), np.uint16)
    expected = [plain_checksum(x.tobytes()) for x in np.split(units, np.cumsum(counts)[:-1])]
    assert record_files.masked_checksums(units, counts).tolist() == expected
    assert record_files.END_OF_BLOCK == bytes(8) + plain_checksum(bytes(8)).to_bytes(4, "little") + plain_checksum(b"").to_bytes(4, "little")


@pytest.mark.parametrize("remembered", [6_000_000, 50])
def test_ids_equal_the_library(path, monkeypatch, remembered):
    monkeypatch.setattr(word_ids, "REMEMBERED_IDS", remembered)
    with open(path, encoding="utf-8") as file:
        encoder = word_ids.TextEncoder(file.read())
    assert encoder.by_word
    for seed in range(4):
        texts = made_up_texts(seed, 2000)
        data = [x.encode() for x in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])])
        ids, counts = encoder.encode(np.frombuffer(b"".join(data), np.uint8), offsets)
        found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [x.ids for x in encoder.library.encode_batch_fast(texts, add_special_tokens=False)]


@pytest.mark.parametrize(("name", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)])
def test_written_files(spark, documents, path, scratch_dir, name, end_id):
    path = os.path.join(os.path.dirname(path), name)
    docs = spark.createDataFrame(list(enumerate(made_up_texts(9, 300), 1000)), "doc_id long, text string")
    docs = docs.unionByName(documents.select("doc_id", "text")).withColumnsRenamed({"text": "Text"}).selectExpr("*", "1 as n_tokens", "'x' as file")
    index = record_files.write_records(docs, path, end_id, scratch_dir, text="Text").collect()
    library = tokenizers.Tokenizer.from_file(path)
    expected = sorted(((i is None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, end_id]) for i, t, *_ in docs.collect()))
    found, first = [], 0
    for row in sorted(index, key=lambda r: r.first_token):
        with open(f"{scratch_dir}/records/{row.file}", "rb") as file:
            doc_id, ids = record_files.read_record(file, row.offset)
        assert (doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), first) == (row.doc_id, row.n_tokens, row.ids_crc32, row.first_token)
        first += len(ids)
        found.append((doc_id is None, doc_id or 0, ids.tolist()))
    assert [x[:2] for x in found] == [x[:2] for x in expected] and sorted(found) == expected


def test_damage_is_noticed(spark, path, scratch_dir):
    row = record_files.write_records(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), path, 2, scratch_dir).first()
    with open(f"{scratch_dir}/records/{row.file}", "rb") as file:
        content = bytearray(file.read())
    content[row.offset + 30] ^= 1
    with open(f"{scratch_dir}/damaged", "wb") as file:
        file.write(content)
    with open(f"{scratch_dir}/damaged", "rb") as file, pytest.raises(ValueError):
        record_files.read_record(file, row.offset)


def test_empty_table(spark, path, scratch_dir):
    assert record_files.write_records(spark.createDataFrame([], "doc_id long, text string"), path, 2, scratch_dir).count() == 0
