"""A quality classifier by importance resampling.

Two bag-of-n-grams models with hashed features are estimated: one of texts like those wanted,
one of the whole corpus.  The ratio of a document's probabilities under them is its
weight, and Gumbel noise on the log weights turns a plain top-k into
sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import Words, mix, owners, text_blocks
from kestrel.session import work_path
from kestrel.sources.tables import read_table

FEATURE_BITS = 20
#: Rows that may be fetched to find the exact place of a cut among them.
FETCHED_ROWS = 10_000

COUNTS = "feature int, corpus long, wanted long"
WEIGHTS = "doc_id long, log_weight double"


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a block of texts, and the text of each."""
    words = Words(data, offsets)
    owner = owners(words.offsets)
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[owner[1:] == owner[:-1]]
    hashes = np.concatenate([words.hashes, pairs]) >> np.uint64(64 - FEATURE_BITS)
    return hashes.astype(np.int64), np.concatenate([owner, owner[:-1][owner[1:] == owner[:-1]]])


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, wanted = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch, data, offsets in text_blocks(batches):
        found, owner = features(data, offsets)
        np.add.at(corpus, found, 1)
        np.add.at(wanted, found[batch.column("wanted").to_numpy(zero_copy_only=False)[owner]], 1)
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_pydict({"feature": used.astype(np.int32), "corpus": corpus[used], "wanted": wanted[used]})


def weigh(batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        found, owner = features(data, offsets)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "log_weight": np.bincount(owner, weights=log_ratios[found], minlength=len(batch)).astype(float),
        })


def importance_weights(docs: DataFrame, examples: DataFrame, shrinkage: float = 20.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; ``examples`` has the ids (``doc_id``) of wanted documents.

    ``examples`` must be small enough to broadcast; see ``wanted_examples``.  Counts
    are shrunk towards the corpus by ``shrinkage`` pseudo-counts, so rare words
    carry no weight.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marks = F.broadcast(examples.select(F.col("doc_id").cast("long").alias("example")).distinct())
    marked = texts.join(marks, F.col("doc_id") == F.col("example"), "left").select("text", F.col("example").isNotNull().alias("wanted"))
    # at most one row for each of the 2 ** FEATURE_BITS features
    counts = marked.mapInArrow(count_features, COUNTS).groupBy("feature").agg(F.sum("corpus").alias("corpus"), F.sum("wanted").alias("wanted")).toArrow()
    corpus, wanted = np.zeros((2, 1 << FEATURE_BITS))
    at = counts.column("feature").to_numpy()
    corpus[at], wanted[at] = counts.column("corpus").to_numpy(), counts.column("wanted").to_numpy()
    expected = corpus * (wanted.sum() / max(corpus.sum(), 1))
    log_ratios = np.log((wanted + shrinkage) / (expected + shrinkage)).astype(np.float32) if wanted.any() else np.zeros(len(corpus), np.float32)
    return texts.mapInArrow(lambda batches: weigh(batches, log_ratios), WEIGHTS)


def wanted_examples(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Ids of up to ``most`` documents labelled good and not toxic, picked by hash so that every run takes the same."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def cut_for_top(rows: DataFrame, column: str, count: int) -> float | None:
    """The ``count``-th largest value, by histograms over ever narrower ranges; null if ``count`` is 0."""
    if count <= 0:
        return None
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    above = 0
    while total > FETCHED_ROWS and low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        bins = {r.place: r for r in rows.where(F.col(column).between(low, high)).groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()}
        for place in sorted(bins, reverse=True):
            if above + bins[place].n >= count:
                break
            above += bins[place].n
        low, high, total = bins[place].low, bins[place].high, bins[place].n
    if low == high:
        return low
    values = sorted((r[0] for r in rows.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)
    return values[min(count - above, len(values)) - 1] if values else None


def resample(weights: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """Draw ``share`` of the rows without replacement, in proportion to their weights.

    The noise depends only on id and seed, so a repeated run draws the same rows.
    Rows that tie at the cut are all drawn.
    """
    spark = weights.sparkSession
    path = work_path(spark, "importance-weights")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    weights.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))).write.parquet(path)
    stored = spark.read.parquet(path)
    cut = cut_for_top(stored, "sampling_key", round(share * stored.count()))
    return stored.where(F.lit(False) if cut is None else F.col("sampling_key") >= cut)


def good_share(labels: DataFrame) -> float:
    """The share of labelled documents that are labelled good; all if there are no labels."""
    share = labels.where("quality is not null").agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return 1.0 if share is None else share


def sample_good_documents(docs: DataFrame, labels: DataFrame, examples: int = 20_000) -> DataFrame:
    """Documents drawn for training: ``doc_id``, ``log_weight`` and ``sampling_key`` of each.

    As large a share is drawn as is good among the labelled documents.  Null and
    empty texts weigh as much as an average text; ids may be null or repeat;
    other columns are ignored.  Without labels every document is drawn.
    """
    return resample(importance_weights(docs, wanted_examples(labels, examples)), good_share(labels))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents to train on, drawn by their likeness to documents labelled good."""
    return sample_good_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
