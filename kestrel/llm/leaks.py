"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages.  A randomised singular value
decomposition of their TF-IDF matrix, summed up by Spark, gives a latent space
in which passages near a benchmark item are candidates.  The longest common subsequence of
words then tells copies and paraphrases from texts that only share a topic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import NULL_ID, KnownHashes, Words, document_key, fold_case, mix, text_blocks
from kestrel.sources.tables import read_table

#: A passage is two neighbouring strides.
STRIDE = 20
#: Rows of the random sketch that stands for all passages, and dimensions of the latent space.
SKETCH_ROWS = 192
DIMENSIONS = 96
#: Benchmark items searched for in one scan of the documents.
ITEMS_PER_SCAN = 2_000
ANSWER_WORDS = 6

SKETCH = "part int, sums binary"
FOUND = "id long, tag int, item_id long, overlap double, answer_overlap double"
#: Bits of the word sets that bound an overlap from above before it is computed.
SET_BITS = 512


class Strides:
    """The strides of a block of texts and the known words in each.

    Known are the words of benchmark items; others cannot bring a passage closer to one.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, vocabulary: KnownHashes):
        self.words = Words(fold_case(data), offsets)
        per_text = np.maximum(-(-self.words.counts() // STRIDE), 1)
        self.offsets = np.append(0, np.cumsum(per_text))
        place, self.number = vocabulary.find(self.words.hashes)
        text = np.searchsorted(self.words.offsets, place, side="right") - 1
        of_text, self.slot = np.divmod(place - self.words.offsets[text], STRIDE)
        self.stride = self.offsets[text] + of_text
        self.is_last = np.zeros(self.offsets[-1], bool)
        self.is_last[self.offsets[1:] - 1] = True


def sketch_passages(batches: Iterable[pa.RecordBatch], vocabulary: KnownHashes) -> Iterator[pa.RecordBatch]:
    """Random signed sums of the passages' word counts, and in row 0 in how many strides each word stands.

    Each stride goes with its content's random sign to one row of the sketch, which keeps the
    passages' row space.  Weights by rarity are put on the summed columns later.
    """
    size = len(vocabulary.hashes)
    sums = np.zeros((SKETCH_ROWS + 1) * size)
    for _, data, offsets in text_blocks(batches):
        strides = Strides(data, offsets, vocabulary)
        if not len(strides.number):
            continue
        content = np.zeros(strides.offsets[-1], np.uint64)
        np.add.at(content, strides.stride, vocabulary.hashes[strides.number])
        content = mix(content)
        row = 1 + (content % np.uint64(SKETCH_ROWS)).astype(np.int64)
        sign = np.where(content >> np.uint64(63), 1.0, -1.0)
        sums += np.bincount(row[strides.stride] * size + strides.number, weights=sign[strides.stride], minlength=len(sums))
        present = np.unique(strides.stride * size + strides.number) % size
        sums[:size] += np.bincount(present, minlength=size)
    yield pa.RecordBatch.from_pydict({
        "part": np.arange(SKETCH_ROWS + 1, dtype=np.int32),
        "sums": pa.array([x.tobytes() for x in sums.reshape(-1, size)], pa.binary()),
    })


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
            values = np.frombuffer(sums.as_buffer(), float)
            totals[part] = totals[part] + values if part in totals else values
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(list(totals), pa.int32()), "sums": pa.array([x.tobytes() for x in totals.values()], pa.binary()),
    })


def latent_space(texts: DataFrame, vocabulary: KnownHashes) -> np.ndarray:
    """A vector for each word of the vocabulary: its rarity times its place on the passages' main axes.

    Axes are scaled to equal variance, so that frequent words, which make up the first
    ones, don't hide the others.
    """
    summed = texts.select("text").mapInArrow(lambda b: sketch_passages(b, vocabulary), SKETCH).repartition("part").mapInArrow(add_up, SKETCH).toArrow()
    sketch = np.zeros((SKETCH_ROWS + 1, len(vocabulary.hashes)))
    for part, sums in zip(summed.column("part").to_pylist(), summed.column("sums").to_pylist()):
        sketch[part] = np.frombuffer(sums, float)
    in_strides, sketch = sketch[0], sketch[1:]
    rarity = np.log((in_strides.max() + 1) / (in_strides + 1)) + 0.1
    _, strength, axes = np.linalg.svd(sketch * rarity, full_matrices=False)
    kept = strength[:DIMENSIONS] > 1e-9 * max(strength[0], 1e-9)
    axes, strength = axes[:DIMENSIONS][kept], strength[:DIMENSIONS][kept]
    return np.ascontiguousarray((axes / strength[:, None] * rarity).T.astype(np.float32))


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20)


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """The length of the longest common subsequence, with a bit for each word of the item."""
    everything = (1 << size) - 1
    open_places = everything
    for word in words:
        if word in masks:
            matches = open_places & masks[word]
            open_places = (open_places + matches | open_places - matches) & everything
    return size - open_places.bit_count()


class Items:
    """Benchmark items as word hashes, with what the comparisons need."""

    def __init__(self, ids: list[int | None], hashes: list[np.ndarray], vocabulary: KnownHashes):
        self.ids = ids
        self.sizes = np.array([len(h) for h in hashes])
        self.masks = [self.places(h.tolist()) for h in hashes]
        self.answers = [self.places(h[-ANSWER_WORDS:].tolist()) for h in hashes]
        self.numbers = [vocabulary.find(h)[1] for h in hashes]
        owner = np.repeat(np.arange(len(hashes)), self.sizes)
        self.sets = word_sets(owner, np.concatenate(self.numbers), len(hashes))
        #: words of an item beyond one for each bit of its set
        self.doubled = self.sizes - np.bitwise_count(self.sets).sum(axis=1)

    @staticmethod
    def places(words: list[int]) -> dict[int, int]:
        masks: dict[int, int] = {}
        for at, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << at
        return masks


def word_sets(owner: np.ndarray, numbers: np.ndarray, count: int) -> np.ndarray:
    """The hashed set of words of each owner, as rows of 64-bit integers."""
    bits = np.zeros(count * SET_BITS, bool)
    bits[owner * SET_BITS + numbers % SET_BITS] = True
    return np.packbits(bits.reshape(count, SET_BITS), axis=1).view(np.uint64)


def near_passages(strides: Strides, vectors: np.ndarray, item_vectors: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Passages and items whose latent vectors point the same way."""
    sums = np.zeros((strides.offsets[-1] + 1, vectors.shape[1]), np.float32)
    by_slot = np.argsort(strides.slot.astype(np.uint8), kind="stable")
    for part in np.split(by_slot, np.cumsum(np.bincount(strides.slot, minlength=STRIDE))[:-1]):
        sums[strides.stride[part]] += vectors[strides.number[part]]  # each stride at most once
    passages = sums[:-1] + np.where(strides.is_last[:, None], 0, sums[1:])
    return np.nonzero(normalised(passages) @ item_vectors >= least_cosine)


def find_leaks(
    batches: Iterable[pa.RecordBatch], items: Items, vocabulary: KnownHashes, vectors: np.ndarray, least_cosine: float, least_overlap: float
) -> Iterator[pa.RecordBatch]:
    """Candidates from the latent space whose words largely stand in the document in the item's order."""
    item_vectors = normalised(np.stack([vectors[n].sum(axis=0) for n in items.numbers])).T
    reach = int(items.sizes.max()) // 2
    for batch, data, offsets in text_blocks(batches):
        strides = Strides(data, offsets, vocabulary)
        passage, item = near_passages(strides, vectors, item_vectors, least_cosine)
        # an item may begin before its nearest passage or end after it
        sets = word_sets(strides.stride, strides.number, strides.offsets[-1])
        around = sets.copy()
        for step in range(1, 3 + reach // STRIDE):
            around[:-step] |= sets[step:]
            around[step:] |= sets[:-step]
        shared = np.zeros(len(item), np.int64)
        for column in range(sets.shape[1]):
            shared += np.bitwise_count(around[passage, column] & items.sets[item, column])
        possible = shared + items.doubled[item] >= least_overlap * items.sizes[item]
        passage, item = passage[possible], item[possible]

        text = np.searchsorted(strides.offsets, passage, side="right") - 1
        start = strides.words.offsets[text] + (passage - strides.offsets[text]) * STRIDE
        found: list[tuple[int, int, float, float]] = []
        for t, i, at in zip(text, item, start):
            size = int(items.sizes[i])
            begin, end = max(strides.words.offsets[t], at - size // 2), min(strides.words.offsets[t + 1], at + 2 * STRIDE + size // 2)
            words = strides.words.hashes[begin:end].tolist()
            overlap = common_subsequence(items.masks[i], size, words) / size
            if overlap >= least_overlap:
                answer = min(size, ANSWER_WORDS)
                found.append((t, i, overlap, common_subsequence(items.answers[i], answer, words) / answer))
        rows = [t for t, *_ in found]
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id").take(pa.array(rows, pa.int64())),
            "tag": batch.column("tag").take(pa.array(rows, pa.int64())),
            "item_id": pa.array([items.ids[i] for _, i, *_ in found], pa.int64()),
            "overlap": pa.array([x[2] for x in found], pa.float64()),
            "answer_overlap": pa.array([x[3] for x in found], pa.float64()),
        })


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    least_cosine: float = 0.3,
    least_overlap: float = 0.6,
    sure_overlap: float = 0.8,
    least_words: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Benchmark items found in documents, copied or paraphrased: ``id``, ``tag``, ``item_id``, ``overlap``, ``answer_overlap``.

    ``id`` and ``tag`` tell documents apart as in ``document_key``.  ``overlap`` is the
    share of the item's words that the document has nearby in the same order.  From
    ``sure_overlap`` on that is enough; from ``least_overlap`` on, the item's last words, where
    its answer stands, must be there too.  Case of A-Z is ignored.

    Items (``item_id``, ``text``) are searched for in blocks, each with one scan of all
    documents for the latent space and one for the search.  Items under
    ``least_words`` words, null ones included, are too short to tell and are skipped.
    """
    spark = docs.sparkSession
    texts = docs.select(*document_key(doc_id, text), F.col(text).alias("text"))
    blocks = -(-benchmark.count() // ITEMS_PER_SCAN)
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = benchmark.where(block_of == block).select(F.col("item_id").cast("long"), "text").toArrow().combine_chunks()
        ids: list[int | None] = []
        hashes: list[np.ndarray] = []
        for batch, data, offsets in text_blocks(rows.to_batches()):
            words = Words(fold_case(data), offsets)
            for item_id, a, b in zip(batch.column("item_id").to_pylist(), words.offsets[:-1], words.offsets[1:]):
                if b - a >= least_words:
                    ids.append(item_id)
                    hashes.append(words.hashes[a:b])
        if not ids:
            continue
        vocabulary = KnownHashes(np.concatenate(hashes))
        items = Items(ids, hashes, vocabulary)
        vectors = latent_space(texts, vocabulary)
        search = lambda b, i=items, v=vocabulary, x=vectors: find_leaks(b, i, v, x, least_cosine, least_overlap)
        found = found.unionByName(texts.mapInArrow(search, FOUND))
    answer_stands = (F.col("overlap") >= sure_overlap) | (F.col("answer_overlap") >= sure_overlap)
    return found.where(answer_stands).groupBy("id", "tag", "item_id").agg(F.max("overlap").alias("overlap"), F.max("answer_overlap").alias("answer_overlap"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that no benchmark item has leaked into."""
    leaked = leaked_items(docs, benchmark, doc_id=doc_id, text=text).select("id", "tag").distinct()
    keyed = docs.select(*document_key(doc_id, text), F.struct("*").alias("row"))
    return keyed.join(leaked, ["id", "tag"], "left_anti").select("row.*")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that has leaked into a document, with how much of it stands there."""
    found = leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    doc_id = F.when(F.col("id") != NULL_ID, F.col("id")).alias("doc_id")
    return found.select(doc_id, "item_id", "overlap", "answer_overlap")
