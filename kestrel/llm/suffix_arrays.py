"""Removal of repeated byte strings with suffix arrays built by two-stage sorting.

Only the suffixes smaller than their successor are sorted directly.  All
others follow from them in one scan over the buckets of first bytes, and
common prefixes of neighbours in the finished order show what repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.repeats import CROWDED_ROWS, Windows, crowded_repeats, range_lists, repeated_ranges, whole_groups, window_runs, with_ranges
from kestrel.llm.text_arrays import BYTE_VALUES, covered, mix, owners, text_blocks
from kestrel.sources.tables import read_table

#: Rows that may meet at one anchor before its windows are dealt out by their offset to it.
GROUP_ROWS = 2_000
#: Bytes of segments that one suffix array covers; a larger group still gets one array.
ARRAY_ROWS = 15_000


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (uint8), in the order of their first ``depth`` bytes or more."""
    size = len(text)
    if not size:
        return np.empty(0, np.int64)
    wide = np.append(text.astype(np.int16), np.int16(-1))
    changes = np.flatnonzero(wide[1:] != wide[:-1])
    rises = wide[changes + 1] > wide[changes]
    small = np.repeat(rises, np.diff(changes, prepend=-1))
    direct = np.flatnonzero(small)
    padded = np.append(text, np.zeros(depth, np.uint8))
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    small_ends = np.searchsorted(text[direct], np.arange(257))

    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order: list[np.ndarray] = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Queue the larger predecessors of suffixes just placed; those in the same bucket are returned."""
        before = found[found > 0] - 1
        before = before[~small[before]]
        first = text[before]
        by_bucket = np.argsort(first, kind="stable")
        before, first = before[by_bucket], first[by_bucket]
        edges = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for part in np.split(before, edges) if len(before) else []:
            if text[part[0]] == byte:
                same = part
            else:
                queues[text[part[0]]].append(part)
        return same

    queues[text[-1]].append(np.array([size - 1]))
    for byte in range(256):
        wave = np.concatenate(queues[byte]) if queues[byte] else direct[:0]
        while len(wave):
            order.append(wave)
            wave = induce(wave, byte)
        placed = direct[small_ends[byte] : small_ends[byte + 1]]
        if len(placed):
            order.append(placed)
            induce(placed, byte)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """The length of the prefix each suffix shares with the one before it, counted up to ``depth``."""
    shared = np.zeros(len(order), np.int64)
    padded = np.append(text, np.zeros(depth, np.uint8))
    left = np.arange(1, len(order))
    for at in range(depth):
        left = left[padded[order[left] + at] == padded[order[left - 1] + at]]
        if not len(left):
            break
        shared[left] += 1
    return shared


def _byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def byte_windows(length: int) -> Windows:
    return Windows(_byte_units, length, max(1, length // 3), other_documents_only=False)


PIECES = "key long, id long, tag int, start int, n int, piece binary"
FOUND = "id long, tag int, start int, n int"


def cut_pieces(batches: Iterable[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """The bytes of segments to compare; at a crowded anchor, windows with another offset get another key."""
    for batch, data, offsets in text_blocks(b for b in batches if b.column("ranges").null_count < len(b)):
        row, ranges = range_lists(batch)
        if not len(row):
            continue
        step = np.maximum(1, windows.offsets * GROUP_ROWS // np.maximum(ranges["load"], GROUP_ROWS))
        # an anchor's offset falls by one from window to window, so each class of offsets is one run of windows
        high, low = ranges["at"] // step, (ranges["at"] - ranges["n"] + 1) // step
        parts = high - low + 1
        of = np.repeat(np.arange(len(row)), parts)
        kind = high[of] - (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
        begin = ranges["at"][of] - np.minimum(ranges["at"][of], (kind + 1) * step[of] - 1)
        end = ranges["at"][of] - np.maximum(ranges["at"][of] - ranges["n"][of] + 1, kind * step[of]) + 1
        start = ranges["start"][of] + begin
        owner = row[of]
        at = offsets[owner] + start
        sizes = end - begin - 1 + windows.size
        ends = np.cumsum(sizes)
        content = data[np.repeat(at - ends + sizes, sizes) + np.arange(ends[-1])]
        key = mix(ranges["anchor"][of].view(np.uint64) + mix(kind.astype(np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "key": key,
            "id": batch.column("id").to_numpy()[owner],
            "tag": batch.column("tag").to_numpy()[owner],
            "start": start.astype(np.int32),
            "n": (end - begin).astype(np.int32),
            "piece": pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(content)]),
        })


def find_repeats(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that also start earlier, from one suffix array for each set of whole groups."""
    for table in whole_groups(batches, "key", ARRAY_ROWS):
        pieces = table.column("piece").combine_chunks()
        pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        text = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        ids, tags, starts, n = (table.column(k).to_numpy() for k in ("id", "tag", "start", "n"))
        is_window = covered(len(text), offsets[:-1], offsets[:-1] + n)
        owner = owners(offsets)
        order = suffix_array(text, length)
        order = order[is_window[order]]
        kind = np.cumsum(common_prefixes(text, order, length) < length)
        row = owner[order]
        place = starts[row] + order - offsets[row]
        sizes = np.bincount(kind)
        shared = np.flatnonzero(sizes[kind] > 1)
        shared = shared[np.lexsort((place[shared], ids[row[shared]], kind[shared]))]
        new = np.ones(len(shared), bool)
        new[1:] = kind[shared][1:] != kind[shared][:-1]
        first = shared[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(shared) else shared
        later = shared[(ids[row[shared]] > ids[row[first]]) | (place[shared] > place[first])]
        later = later[np.lexsort((place[later], tags[row[later]], ids[row[later]]))]
        heads, counts = window_runs([ids[row[later]], tags[row[later]]], place[later])
        at = later[heads]
        yield pa.RecordBatch.from_pydict({
            "id": ids[row[at]], "tag": tags[row[at]], "start": place[at].astype(np.int32), "n": counts.astype(np.int32),
        })


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def drop_ranges(batches: Iterable[pa.RecordBatch], length: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        row, ranges = range_lists(batch)
        begins = offsets[row] + ranges["start"] if len(row) else row
        removed = covered(len(data), begins, begins + ranges["n"] - 1 + length) if len(row) else np.zeros(len(data), bool)
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        opens[offsets[:-1][offsets[:-1] < len(data)]] = removed[offsets[:-1][offsets[:-1] < len(data)]]
        sums, spans = (np.append(0, np.cumsum(x)) for x in (removed, opens))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": np.diff(offsets),
            "n_removed": sums[offsets[1:]] - sums[offsets[:-1]],
            "n_spans": spans[offsets[1:]] - spans[offsets[:-1]],
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
            "kept": pa.array(kept if with_text else [None] * len(kept), pa.binary()),
        })


def remove_repeated_strings(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Strings are judged on the input and never cross documents.
    One row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and ``kept``, the remaining bytes (null unless
    ``with_text``).  They are bytes because a cut may fall inside a character.

    A null text is empty.  A null id counts as larger than any other.  Rows
    repeated with the same id and text are alike, so neither is earlier.  Other
    columns are ignored.
    """
    windows = byte_windows(length)
    stored = repeated_ranges(docs, windows, doc_id, text)
    pieces = with_ranges(docs, stored.where(F.col("load").between(1, CROWDED_ROWS)), doc_id, text).mapInArrow(lambda b: cut_pieces(b, windows), PIECES)
    found = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: find_repeats(b, length), FOUND)
    repeated = stored.where("load = 0").select("id", "tag", "start", "n").unionByName(found).unionByName(crowded_repeats(docs, stored, windows, doc_id, text))
    return with_ranges(docs, repeated, doc_id, text).mapInArrow(lambda b: drop_ranges(b, length, with_text), RESULT)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how much of it 100-byte strings repeat and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_strings(docs, with_text=False).drop("kept")
