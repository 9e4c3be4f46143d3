"""How familiar the word order of texts is: word pairs looked up among the pairs of all other texts.

The table of pairs grows with the corpus, so no task holds it whole.  Pairs are dealt
out by ranges of their hash; each range counts the texts that hold a pair and sends
back sums for each text.  Pairs that stand in a good part of all texts would crowd their range.
They are few, so they are counted first and known to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.repeats import whole_groups
from kestrel.llm.text_arrays import BYTE_VALUES, IS_SEPARATOR, KnownHashes, RangeHasher, Words, covered, distinct, document_key, fold_case, owners, text_blocks

#: Texts whose pairs are dealt out together; their numbers take 14 bits.
PART_TEXTS = 1 << 14
#: Pairs after which a part is closed although it could take more texts.
PART_PAIRS = 2_000_000
#: Pairs in one hash range, roughly.
RANGE_PAIRS = 500_000
#: Pairs in one of so many texts of a block may be frequent, if one of so many blocks has them.
FREQUENT_TEXTS, FREQUENT_BLOCKS = 50, 100
PAIR_BITS = np.uint64(48)


def words_or_signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, and of single characters in scripts that set no spaces between words."""
    words = Words(data, offsets)
    if not (data >= 0xE0).any():
        return words.hashes, words.offsets
    first = np.flatnonzero(data & 0xC0 != 0x80)
    lead = data[first].astype(np.int32) << 8 | np.append(data, 0)[first + 1]
    alone = lead >= 0xE300  # Chinese, Japanese, Korean
    for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F)):  # Thai and Lao, Burmese, Khmer
        alone |= (lead >= low) & (lead <= high)
    opens = np.zeros(len(data), bool)
    opens[first[alone]] = True
    opens[first[1:][alone[:-1]]] = True
    opens &= ~IS_SEPARATOR[data]
    opens[words.starts] = True
    starts = np.flatnonzero(opens)
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[np.searchsorted(words.starts, starts, side="right") - 1])
    return RangeHasher(BYTE_VALUES[data]).ranges(starts, ends), np.searchsorted(starts, offsets)


def pairs_of_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, pairs, texts): hashes of neighbouring words without case, each once a text, by text."""
    for batch, data, offsets in text_blocks(b.slice(at, PART_TEXTS) for b in batches for at in range(0, b.num_rows, PART_TEXTS)):
        words, of_text = words_or_signs(fold_case(data), offsets)
        pairs = RangeHasher(words).grams(2)
        long = np.diff(of_text) >= 2
        inside = covered(len(pairs), of_text[:-1][long], of_text[1:][long] - 1)
        found = distinct(owners(of_text)[: len(pairs)][inside].astype(np.uint64) << PAIR_BITS | pairs[inside] >> np.uint64(16))
        yield batch, found & np.uint64((1 << 48) - 1), (found >> PAIR_BITS).astype(np.int64)


COUNTS = "pair long, n long"


def often_in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that many texts of a block hold; pair -1 counts the blocks, -2 all pairs."""
    for batch, pairs, _ in pairs_of_texts(batches):
        own, n = np.unique(pairs, return_counts=True)
        often = own[n >= max(10, len(batch) // FREQUENT_TEXTS)].astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": np.append(often, [-1, -2]), "n": np.append(np.ones(len(often) + 1, np.int64), len(pairs))})


def count_known(batches: Iterable[pa.RecordBatch], known: KnownHashes) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(known.hashes), np.int64)
    for _, pairs, _ in pairs_of_texts(batches):
        counts += np.bincount(known.find(pairs << np.uint64(16))[1], minlength=len(counts))
    yield pa.RecordBatch.from_pydict({"pair": known.hashes.view(np.int64), "n": counts})


def familiarity(counts: np.ndarray) -> np.ndarray:
    """The logarithm of how many other texts hold a pair, half a text for none."""
    return np.log(counts - 0.5)


DEALT = "range int, part long, texts binary, pairs binary"
SUMS = "part long, texts binary, sums binary"
FAMILIAR = "id long, tag int, n_pairs long, familiarity double"


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers as their differences, low bytes first and high bytes, mostly zeros, after them."""
    return np.diff(numbers, prepend=0).astype(np.uint16).view(np.uint8).reshape(-1, 2).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, np.uint8).reshape(2, -1).astype(np.int64)
    return np.cumsum(low + (high << 8))


TEXT = np.dtype([("id", np.int64), ("tag", np.int32), ("n", np.int32), ("sum", np.float64)])


def deal_pairs(batches: Iterable[pa.RecordBatch], known: KnownHashes, known_counts: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Pairs by range; a row without a range lists the part's texts with their sums over frequent pairs."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    part = TaskContext.get().partitionId() << 32
    values = familiarity(known_counts)

    def dealt() -> pa.RecordBatch:
        first = np.cumsum([0, *(len(x[0]) for x in held)])
        texts = np.concatenate([x[0] for x in held])
        pairs = np.concatenate([x[1] for x in held])
        owner = np.concatenate([x[2] + at for x, at in zip(held, first)])
        kind = (pairs >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(32)
        order = np.argsort(kind.astype(np.uint16) if ranges < 1 << 16 else kind, kind="stable")
        kind, pairs, owner = kind[order], pairs[order].astype(np.uint32), owner[order]
        heads = np.flatnonzero(np.diff(kind.astype(np.int64), prepend=-1))
        cuts = list(zip(heads, [*heads[1:], len(kind)]))
        return pa.RecordBatch.from_pydict({
            "range": pa.array([-1 - part % 9973, *kind[heads].tolist()], pa.int32()),
            "part": pa.array([part] * (len(cuts) + 1), pa.int64()),
            "texts": pa.array([texts.tobytes(), *(_packed(owner[a:b]) for a, b in cuts)], pa.binary()),
            "pairs": pa.array([None, *(pairs[a:b].tobytes() for a, b in cuts)], pa.binary()),
        })

    for batch, pairs, owner in pairs_of_texts(batches):
        if held and (sum(len(x[0]) for x in held) + len(batch) > PART_TEXTS or sum(len(x[1]) for x in held) + len(pairs) > PART_PAIRS):
            yield dealt()
            held, part = [], part + 1
        texts = np.zeros(len(batch), TEXT)
        texts["id"], texts["tag"] = (batch.column(k).to_numpy() for k in ("id", "tag"))
        texts["n"] = np.bincount(owner, minlength=len(batch))
        at, number = known.find(pairs << np.uint64(16))
        texts["sum"] = np.bincount(owner[at], weights=values[number], minlength=len(batch))
        rare = np.ones(len(pairs), bool)
        rare[at] = False
        held.append((texts, pairs[rare], owner[rare]))
    if held:
        yield dealt()


def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts of each pair in whole ranges, and add up what that gives for each text."""
    for table in whole_groups(batches, "range", 1):
        kinds, parts, texts, pairs = (table.column(k).to_pylist() for k in ("range", "part", "texts", "pairs"))
        lists = [(p, t, None) for p, t, x in zip(parts, texts, pairs) if x is None]
        rows = [i for i, x in enumerate(pairs) if x is not None]
        if rows:
            sizes = [len(pairs[i]) // 4 for i in rows]
            codes = np.frombuffer(b"".join(pairs[i] for i in rows), np.uint32) | np.repeat(np.array([kinds[i] for i in rows], np.uint64) << np.uint64(32), sizes)
            _, place, counts = np.unique(codes, return_inverse=True, return_counts=True)
            values = familiarity(counts)[place]
            # the texts of a row ascend, so what belongs to one text stands together
            own = np.repeat(np.arange(len(rows)), sizes) * PART_TEXTS + np.concatenate([_unpacked(texts[i]) for i in rows])
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            sums, own = np.add.reduceat(values, heads).astype(np.float32), own[heads]
            cuts = np.searchsorted(own, np.arange(len(rows) + 1) * PART_TEXTS)
            for i, first, last in zip(rows, cuts, cuts[1:]):
                lists.append((parts[i], _packed(own[first:last] % PART_TEXTS), sums[first:last].tobytes()))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([x[0] for x in lists], pa.int64()), "texts": pa.array([x[1] for x in lists], pa.binary()), "sums": pa.array([x[2] for x in lists], pa.binary()),
        })


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of whole parts."""
    for table in whole_groups(batches, "part", 1):
        sums: dict[int, np.ndarray] = {}
        texts: dict[int, np.ndarray] = {}
        for part, numbers, own in zip(*(table.column(k).to_pylist() for k in ("part", "texts", "sums"))):
            if own is None:
                texts[part] = np.frombuffer(numbers, TEXT)
            else:
                sums.setdefault(part, np.zeros(PART_TEXTS))[_unpacked(numbers)] += np.frombuffer(own, np.float32)
        for part, rows in texts.items():
            total = rows["sum"] + (sums[part][: len(rows)] if part in sums else 0)
            yield pa.RecordBatch.from_pydict({"id": rows["id"].copy(), "tag": rows["tag"].copy(), "n_pairs": rows["n"].astype(np.int64), "familiarity": total})


def pair_surprise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text (``id`` and ``tag`` as in ``document_key``) ``n_pairs`` and ``pair_surprise``.

    That is the mean negative log probability of its different word pairs, by how
    many other texts of ``docs`` hold each.
    """
    texts = docs.select(*document_key(doc_id, text), F.col(text).alias("text"))
    often = texts.mapInArrow(often_in_blocks, COUNTS).groupBy("pair").agg(F.sum("n").alias("n"))
    totals = {r.pair: r.n for r in often.where("pair < 0").collect()}
    blocks, total = totals.get(-1, 0), totals.get(-2, 0)
    pairs = often.where((F.col("pair") >= 0) & (F.col("n") * FREQUENT_BLOCKS >= blocks)).select("pair").toArrow().column("pair").to_numpy()
    known = KnownHashes(pairs.astype(np.uint64) << np.uint64(16))
    counted = texts.mapInArrow(lambda b: count_known(b, known), COUNTS).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(known.hashes), np.int64)
    counts[np.searchsorted(known.hashes, counted.column("pair").to_numpy().view(np.uint64))] = counted.column("n").to_numpy()
    ranges = 1 + total // RANGE_PAIRS
    return (
        texts.mapInArrow(lambda b: deal_pairs(b, known, counts, ranges), DEALT)
        .repartition("range").sortWithinPartitions("range").mapInArrow(look_up, SUMS)
        .repartition("part").sortWithinPartitions("part").mapInArrow(add_up, FAMILIAR)
        .groupBy("id", "tag").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("familiarity").alias("familiarity"))
        .select("id", "tag", "n_pairs", (F.log(F.lit(float(max(total, 1)))) - F.col("familiarity") / F.greatest("n_pairs", F.lit(1))).alias("pair_surprise"))
    )
