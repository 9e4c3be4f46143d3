"""Messages count once in any order of delivery, and what is kept of them grows with the gaps only."""

from __future__ import annotations

import random

import pytest

from kestrel.streaming import offsets
from kestrel.streaming.offsets import SEEN, add_messages, each_message_once, merge_ranges, seen_folder, unseen_messages
from kestrel.streaming.runner import batch_folder, read_batches

MESSAGE = "topic string, partition int, offset long, value string"


def _messages(spark, numbers, topic="t", partition=0):
    return spark.createDataFrame([(topic, partition, n, str(n)) for n in numbers], MESSAGE)


def test_ranges_that_touch_or_overlap_become_one(spark):
    rows = [("a", 0, 3), ("a", 3, 5), ("a", 7, 9), ("a", 7, 8), ("a", 1, 2), ("b", 4, 6), ("b", 0, 9), ("b", 10, 11)]
    merged = merge_ranges(spark.createDataFrame(rows, "k string, first long, next long"), "k")
    assert sorted(map(tuple, merged.collect())) == [("a", 0, 5), ("a", 7, 9), ("b", 0, 9), ("b", 10, 11)]


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_redelivery_in_any_order(spark, monkeypatch, block):
    # Made-up deliveries: every offset but three arrives, many again, in random order and batches.
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", block)
    pick = random.Random(block)
    arriving = [n for n in range(60) if n not in (7, 8, 31)]
    arriving += pick.choices(arriving, k=40)
    pick.shuffle(arriving)
    seen, had = spark.createDataFrame([], SEEN), set()
    for at in range(0, len(arriving), 25):
        batch = arriving[at : at + 25]
        new = unseen_messages(_messages(spark, batch), seen)
        assert sorted(r.offset for r in new.collect()) == sorted(set(batch) - had)
        assert new.columns == ["topic", "partition", "offset", "value"]
        seen = spark.createDataFrame(add_messages(seen, new).collect(), SEEN)
        had |= set(batch)
    assert sorted((r.first, r.next) for r in seen.collect()) == [(0, 7), (9, 31), (32, 60)]


def test_topics_and_partitions_are_apart(spark):
    seen = spark.createDataFrame([("t", 0, 0, 5)], SEEN)
    batch = _messages(spark, [3]).union(_messages(spark, [3], partition=1)).union(_messages(spark, [3, 3], topic="u"))
    assert sorted((r.topic, r.partition) for r in unseen_messages(batch, seen).collect()) == [("t", 1), ("u", 0)]


def test_a_batch_that_failed_is_repeated_whole(spark, scratch_dir):
    # The second batch fails after its rows are written, and once more after its ranges are.
    store = lambda batch, n: batch.write.mode("overwrite").parquet(batch_folder(f"{scratch_dir}/out", n))

    def failing(batch, n):
        store(batch, n)
        raise OSError("made up for the test")

    once = each_message_once(store, scratch_dir)
    once(_messages(spark, [0, 1, 2]), 0)
    second = _messages(spark, [2, 3, 4, 4])
    with pytest.raises(OSError):
        each_message_once(failing, scratch_dir)(second, 1)
    once(second, 1)
    once(second, 1)
    once(_messages(spark, [4, 0, 5]), 2)
    found = read_batches(spark, f"{scratch_dir}/out").select("batch_id", "offset").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 4), (2, 5)]
    kept = spark.read.parquet(seen_folder(scratch_dir, 2)).collect()
    assert [(r.first, r.next) for r in kept] == [(0, 6)]
