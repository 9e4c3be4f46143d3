"""Removal of repeated word sequences with suffix trees that are built one prefix at a time.

Suffixes that begin with the same words go to the same task, as one subtree of
the suffix tree of the whole corpus.  Where many suffixes share a prefix it is
made longer, which splits the subtree.  Prefixes that even more share get no
subtree: their windows are compared by hash, combined before the shuffle.
Internal nodes as deep as the window are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.repeats import CROWDED_ROWS, Windows, crowded_repeats, range_lists, repeated_ranges, whole_groups, window_runs, with_ranges
from kestrel.llm.text_arrays import RangeHasher, Words, covered, text_blocks
from kestrel.sources.tables import read_table

#: Suffixes that may share a prefix of one anchor's length before longer prefixes part them.
GROUP_ROWS = 2_000

SUFFIXES = "prefix long, id long, tag int, start int, words binary"
FOUND = "id long, tag int, start int, n int"


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, offsets)
    return words.hashes, words.offsets


def word_windows(length: int) -> Windows:
    return Windows(_word_units, length, max(1, length * 2 // 5), other_documents_only=True)


def cut_suffixes(batches: Iterable[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """One row for each window left to compare: its words' hashes and the hash of its prefix.

    The prefix grows from an anchor's length towards the whole window as more
    segments meet at the window's anchor.  Equal windows have the same anchor,
    so their prefixes are equally long.
    """
    for batch, data, offsets in text_blocks(b for b in batches if b.column("ranges").null_count < len(b)):
        row, ranges = range_lists(batch)
        if not len(row):
            continue
        words, of_text = windows.units(data, offsets)
        of = np.repeat(np.arange(len(row)), ranges["n"])
        before = np.cumsum(ranges["n"]) - ranges["n"]
        start = ranges["start"][of] + np.arange(len(of)) - before[of]
        at = of_text[row[of]] + start
        growth = np.ceil(np.log2(np.maximum(ranges["load"], 1) / GROUP_ROWS)).clip(0).astype(np.int64)
        prefix = np.minimum(windows.size, windows.gram + 2 * growth)[of]
        content = np.lib.stride_tricks.sliding_window_view(words, windows.size)[at]
        width = 8 * windows.size
        for first in range(0, len(of), 100_000):
            part = slice(first, first + 100_000)
            count = len(of[part])
            yield pa.RecordBatch.from_pydict({
                "prefix": RangeHasher(words).ranges(at[part], (at + prefix)[part]).view(np.int64),
                "id": batch.column("id").to_numpy()[row[of[part]]],
                "tag": batch.column("tag").to_numpy()[row[of[part]]],
                "start": start[part].astype(np.int32),
                "words": pa.Array.from_buffers(
                    pa.binary(), count, [None, pa.py_buffer(np.arange(0, width * (count + 1), width, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(content[part]))]
                ),
            })


def subtree_nodes(suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of a subtree in order, and for each the internal node at ``depth`` words that it hangs below.

    ``suffixes`` has a row of word hashes for each leaf.  Neighbouring leaves hang
    below the same node as long as their common prefix is that deep.
    """
    keys = suffixes.view(f"S{8 * suffixes.shape[1]}").ravel()
    leaves = np.argsort(keys, kind="stable")
    ordered = suffixes[leaves]
    common = np.cumprod(ordered[1:] == ordered[:-1], axis=1).sum(axis=1)
    return leaves, np.cumsum(np.append(0, common < depth))


def find_repeats(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that also start in a document with a smaller id, from the subtrees of whole prefixes."""
    for table in whole_groups(batches, "prefix"):
        words = table.column("words").combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        first = np.frombuffer(words.buffers()[1], np.int32)[words.offset]
        suffixes = np.frombuffer(words.buffers()[2], np.uint64, len(words) * length, first).reshape(-1, length)
        ids, tags, starts = (table.column(k).to_numpy() for k in ("id", "tag", "start"))
        leaves, node = subtree_nodes(suffixes, length)
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        least = np.minimum.reduceat(ids[leaves], heads)
        later = leaves[ids[leaves] > least[node]]
        later = later[np.lexsort((starts[later], tags[later], ids[later]))]
        runs, counts = window_runs([ids[later], tags[later]], starts[later])
        at = later[runs]
        yield pa.RecordBatch.from_pydict({"id": ids[at], "tag": tags[at], "start": starts[at], "n": counts.astype(np.int32)})


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def drop_ranges(batches: Iterable[pa.RecordBatch], length: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        row, ranges = range_lists(batch)
        texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
        counts = np.array([len(x) for x in texts])
        of_text = np.append(0, np.cumsum(counts))
        begins = of_text[row] + ranges["start"] if len(row) else row
        removed = covered(of_text[-1], begins, begins + ranges["n"] - 1 + length) if len(row) else np.zeros(of_text[-1], bool)
        sums = np.append(0, np.cumsum(removed))
        n_removed = sums[of_text[1:]] - sums[of_text[:-1]]
        kept = [
            b" ".join(compress(words, (~removed[a : a + len(words)]).tolist()) if cut else words)
            for words, a, cut in zip(texts, of_text, n_removed)
        ]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_words": counts,
            "n_removed": n_removed,
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
            "kept": pa.array([x.decode() for x in kept] if with_text else [None] * len(kept), pa.string()),
        })


def remove_repeated_sequences(docs: DataFrame, length: int = 13, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that also starts in a document with a smaller id.

    Words are runs of characters other than space, tab, line feed, vertical tab,
    form feed and carriage return.  Sequences are judged on the input.  One row for
    each input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``,
    the remaining words joined by one space (null unless ``with_text``).

    A null text has no words.  A null id counts as larger than any other.  Rows
    that share an id count as one document, so they remove nothing from each
    other.  Other columns are ignored.
    """
    windows = word_windows(length)
    stored = repeated_ranges(docs, windows, doc_id, text)
    suffixes = with_ranges(docs, stored.where(F.col("load").between(1, CROWDED_ROWS)), doc_id, text).mapInArrow(lambda b: cut_suffixes(b, windows), SUFFIXES)
    found = suffixes.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(lambda b: find_repeats(b, length), FOUND)
    repeated = stored.where("load = 0").select("id", "tag", "start", "n").unionByName(found).unionByName(crowded_repeats(docs, stored, windows, doc_id, text))
    return with_ranges(docs, repeated, doc_id, text).mapInArrow(lambda b: drop_ranges(b, length, with_text), RESULT)


def documents_without_repeated_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many of its words 13-word sequences repeat and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_sequences(docs, with_text=False).drop("kept")
