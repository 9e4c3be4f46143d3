"""Candidate search for repeated windows: content-picked anchors split texts into segments that can be compared.

A window is a fixed number of consecutive units (words or bytes).  In every
window the gram with the least hash is its anchor, so equal windows have
equal anchors at equal offsets.  Consecutive windows with one anchor form a
segment; a text of n units has about ``2 n / (window - gram + 2)`` of them, and
only segments meet in a shuffle, never single windows.

Segments that occur again as a whole are settled here.  Where segments share
an anchor but differ elsewhere, single windows may still repeat: those
segments are handed on, with the number of rows that meet at their anchor,
for a suffix structure to compare.  Anchors that more than ``CROWDED_ROWS`` rows share
would overfill a task; hashes of their windows are compared by Spark, which
combines equal ones before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import RangeHasher, covered, document_key, mix, owners, text_blocks
from kestrel.session import work_path

SEGMENTS = "anchor long, segment long, id long, tag int, start int, n int, at int, settled boolean"
RANGES = "anchor long, id long, tag int, start int, n int, at int, load int"
COMBINE_ROWS = 1_000_000
#: Rows at one anchor that a suffix structure may still compare.
CROWDED_ROWS = 16_000
WINDOW_HASHES = "window long, id long, tag int, start int"


@dataclass(frozen=True)
class Windows:
    """``units`` turns a block's bytes and offsets into unit values and offsets; see the fields' users for the rest."""

    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    size: int
    gram: int
    #: Whether a window counts as repeated only if an earlier copy stands in another document.
    other_documents_only: bool

    @property
    def offsets(self) -> int:
        """The number of places an anchor can have in a window."""
        return self.size - self.gram + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    onwards = np.minimum.accumulate(rows, axis=1).ravel()
    backwards = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:count], onwards[width - 1 : width - 1 + count])


def segments(values: np.ndarray, offsets: np.ndarray, windows: Windows) -> dict[str, np.ndarray]:
    """All segments of a block of texts: owner, start, number of windows, anchor offset and hashes."""
    count = len(values) - windows.size + 1
    if count <= 0:
        return {}
    hasher = RangeHasher(values)
    grams = hasher.grams(windows.gram)
    place = np.uint64((1 << 28) - 1)
    least = sliding_minimum((grams & ~place) | np.arange(len(grams), dtype=np.uint64), windows.offsets)
    anchors = (least & place).astype(np.int64)
    long_enough = np.diff(offsets) >= windows.size
    valid = covered(count, offsets[:-1][long_enough], offsets[1:][long_enough] - windows.size + 1)
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
    ends = valid.copy()
    ends[:-1] &= ~valid[1:] | (anchors[1:] != anchors[:-1])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    at = anchors[starts] - starts
    content = hasher.ranges(starts, ends - 1 + windows.size)
    return {
        "owner": owner,
        "start": starts - offsets[owner],
        "n": ends - starts,
        "at": at,
        "anchor": grams[anchors[starts]],
        "segment": mix(content + at.astype(np.uint64)),
    }


def settle(rows: dict[str, np.ndarray], other_documents_only: bool) -> dict[str, np.ndarray]:
    """Combine before the shuffle: later copies within these rows are settled and merged into long ranges."""
    key = mix(rows["anchor"]) ^ rows["segment"]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared = np.zeros(len(key), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    at = np.flatnonzero(shared)
    at = at[np.lexsort((rows["start"][at], rows["id"][at], key[at]))]
    again = at[later_copies(key[at], rows["id"][at], rows["start"][at], other_documents_only)]
    settled = np.zeros(len(key), bool)
    settled[again] = True
    left = {k: v[~settled] for k, v in rows.items()} | {"settled": np.zeros(len(key) - len(again), bool)}
    if not len(again):
        return left
    again = again[np.lexsort((rows["start"][again], rows["tag"][again], rows["id"][again]))]
    done = {k: rows[k][again] for k in rows}
    first = np.ones(len(again), bool)
    end = done["start"] + done["n"]
    first[1:] = (done["id"][1:] != done["id"][:-1]) | (done["tag"][1:] != done["tag"][:-1]) | (done["start"][1:] > end[:-1])
    heads = np.flatnonzero(first)
    lasts = np.append(heads[1:], len(again)) - 1
    merged = {k: v[heads] for k, v in done.items()}
    merged["n"] = end[lasts] - merged["start"]
    merged["anchor"] = mix(merged["id"].astype(np.uint64) ^ mix(merged["start"].astype(np.uint64)))  # spreads them over all tasks
    merged["settled"] = np.ones(len(heads), bool)
    return {k: np.concatenate([left[k], merged[k]]) for k in left}


def later_copies(key: np.ndarray, ids: np.ndarray, starts: np.ndarray, other_documents_only: bool) -> np.ndarray:
    """For rows sorted by key, id and start: whether an earlier row of the key counts against this one."""
    if not len(key):
        return np.zeros(0, bool)
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = ids > ids[first]
    return later if other_documents_only else later | (starts > starts[first])


def _to_batch(rows: dict[str, np.ndarray], schema: str) -> pa.RecordBatch:
    kinds = {"long": np.int64, "int": np.int32, "boolean": bool}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_pydict(
        {name: pa.array(rows[name].view(np.int64) if rows[name].dtype == np.uint64 else rows[name].astype(kinds[kind])) for name, kind in fields}
    )


def find_segments(batches: Iterable[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    held: list[dict[str, np.ndarray]] = []

    def combined() -> Iterator[pa.RecordBatch]:
        if held:
            rows = {k: np.concatenate([x[k] for x in held]) for k in held[0]}
            held.clear()
            yield _to_batch(settle(rows, windows.other_documents_only), SEGMENTS)

    for batch, data, offsets in text_blocks(batches):
        found = segments(*windows.units(data, offsets), windows)
        if found:
            owner = found.pop("owner")
            held.append(found | {k: batch.column(k).to_numpy(zero_copy_only=False)[owner] for k in ("id", "tag")})
        if sum(len(x["id"]) for x in held) >= COMBINE_ROWS:
            yield from combined()
    yield from combined()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 100_000) -> Iterator[pa.Table]:
    """Sorted rows in tables of ``least_rows`` or more that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        if rows >= least_rows and values[-1] != (last := held[-1].column(key)[-1].as_py()):
            # rows up to the last key's first row are complete
            cut = int(np.searchsorted(values != last, True)) if values[0] == last else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            batch, held, rows = batch.slice(cut), [], 0
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def compare_segments(batches: Iterable[pa.RecordBatch], other_documents_only: bool) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, segment, id and start: repeated ranges (load 0) and segments left to compare."""
    for table in whole_groups(batches, "anchor"):
        rows = {k: table.column(k).to_numpy() for k in table.column_names}
        anchor, segment = rows["anchor"], rows["segment"]
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_segment = new_anchor.copy()
        new_segment[1:] |= segment[1:] != segment[:-1]
        group = np.cumsum(new_anchor) - 1
        later = later_copies(np.cumsum(new_segment), rows["id"], rows["start"], other_documents_only) | rows["settled"]
        kinds = np.bincount(group, weights=new_segment & ~rows["settled"])
        load = np.bincount(group, weights=~later).astype(np.int64)
        rows["load"] = np.where(later, 0, load[group])
        wanted = later | (kinds[group] > 1)
        if wanted.any():
            yield _to_batch({k: v[wanted] for k, v in rows.items()}, RANGES)


def repeated_ranges(docs: DataFrame, windows: Windows, doc_id: str, text: str) -> DataFrame:
    """Segments of ``docs`` that repeat (load 0) or share an anchor with others, stored in the shared folder."""
    spark = docs.sparkSession
    other = windows.other_documents_only
    path = work_path(spark, "repeated-ranges")
    (
        docs.select(*document_key(doc_id, text), F.col(text).alias("text"))
        .mapInArrow(lambda batches: find_segments(batches, windows), SEGMENTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "segment", "id", "start")
        .mapInArrow(lambda batches: compare_segments(batches, other), RANGES)
        .write.parquet(path)
    )
    return spark.read.schema(RANGES).parquet(path)


def with_ranges(docs: DataFrame, ranges: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each document with the list of its ranges; the texts' shuffle is the same in every use, so it runs once."""
    texts = docs.select(*document_key(doc_id, text), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    by_document = ranges.groupBy("id", "tag").agg(F.collect_list(F.struct(*(c for c in ranges.columns if c not in ("id", "tag")))).alias("ranges"))
    return texts.join(by_document, ["id", "tag"], "left")


def range_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each listed range, and the ranges' fields."""
    lists = batch.column("ranges")
    counts = np.asarray(lists.value_lengths().fill_null(0))
    values = lists.flatten()
    return owners(np.append(0, np.cumsum(counts))), {f.name: values.field(i).to_numpy() for i, f in enumerate(values.type)}


def window_runs(keys: list[np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted window starts of equal keys into runs: the index of each run's first window, and run lengths."""
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > starts[:-1] + 1
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    heads = np.flatnonzero(new)
    lasts = np.append(heads[1:], len(starts)) - 1
    return heads, (starts[lasts] - starts[heads] + 1) if len(starts) else heads


def hash_windows(batches: Iterable[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """One row for each window of the listed ranges."""
    for batch, data, offsets in text_blocks(b for b in batches if b.column("ranges").null_count < len(b)):
        row, ranges = range_lists(batch)
        if not len(row):
            continue
        values, of_text = windows.units(data, offsets)
        of = np.repeat(np.arange(len(row)), ranges["n"])
        start = ranges["start"][of] + np.arange(len(of)) - (np.cumsum(ranges["n"]) - ranges["n"])[of]
        yield pa.RecordBatch.from_pydict({
            "window": RangeHasher(values).grams(windows.size)[of_text[row[of]] + start].view(np.int64),
            "id": batch.column("id").to_numpy()[row[of]],
            "tag": batch.column("tag").to_numpy()[row[of]],
            "start": start.astype(np.int32),
        })


def crowded_repeats(docs: DataFrame, stored: DataFrame, windows: Windows, doc_id: str, text: str) -> DataFrame:
    """Repeated windows (``id``, ``tag``, ``start``, ``n``) at anchors that too many rows share for one task."""
    crowded = with_ranges(docs, stored.where(F.col("load") > CROWDED_ROWS), doc_id, text)
    found = crowded.mapInArrow(lambda batches: hash_windows(batches, windows), WINDOW_HASHES)
    first = found.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = F.col("id") > F.col("first.id")
    if not windows.other_documents_only:
        later |= F.col("start") > F.col("first.start")
    return found.join(first, "window").where(later).select("id", "tag", "start", F.lit(1).alias("n"))
