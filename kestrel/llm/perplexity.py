"""Quality rules: plain text statistics, and bands of perplexity under language models of the whole corpus.

Spelling is judged by an interpolated modified Kneser-Ney model over characters,
folded to 64 symbols, which bound its size: there are at most 64 ** ORDER n-grams.
Spark counts them over all documents; tasks combine their counts before the shuffle.
Word order is judged by the word pairs of all other documents, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import (
    BYTE_VALUES, IS_SEPARATOR, RangeHasher, Words, covered, document_key, mix, owners, runs_outside, text_blocks,
)
from kestrel.llm.word_pairs import pair_surprise
from kestrel.session import work_path
from kestrel.sources.tables import read_table

ORDER = 4
SYMBOL_MARKS = b"#*$%&|<>"


def _symbols() -> np.ndarray:
    """The symbol of each byte: letters without case, digits as one, marks apart, other bytes by their last bits."""
    table = np.zeros(256, np.uint32)
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            table[byte] = 40 + byte % 24
        elif char.isalpha():
            table[byte] = 1 + ord(char.lower()) - ord("a")
        elif char.isdigit():
            table[byte] = 27
        elif byte > 32:
            table[byte] = 28 + ".,;:!?'\"()-/".find(char) % 12 if char in ".,;:!?'\"()-" else 39
    return table


SYMBOLS = _symbols()


def gram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams that lie within one text, and their texts.

    Runs of white space, digits or one mark count once, so that long ornaments
    don't make a text look predictable.
    """
    symbols = SYMBOLS[data]
    again = np.zeros(len(symbols) + 1, bool)
    again[1:-1] = (symbols[1:] == symbols[:-1]) & ((symbols[1:] == 0) | (symbols[1:] > 26) & (symbols[1:] < 40))
    again[offsets] = False
    again = again[:-1]
    symbols = symbols[~again]
    offsets = offsets - np.append(0, np.cumsum(again))[offsets]
    codes = np.zeros(max(0, len(symbols) - ORDER + 1), np.uint32)
    for at in range(ORDER):
        codes = codes << np.uint32(6) | symbols[at : at + len(codes)]
    long = np.diff(offsets) >= ORDER
    inside = covered(len(codes), offsets[:-1][long], offsets[1:][long] - ORDER + 1)
    return codes[inside], owners(offsets)[: len(codes)][inside]


GRAMS = "gram int, n long"


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each n-gram of this task's documents."""
    grams, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for _, data, offsets in text_blocks(batches):
        own, n = np.unique(gram_codes(data, offsets)[0], return_counts=True)
        both, place = np.unique(np.concatenate([grams, own]), return_inverse=True)
        grams, counts = both, np.bincount(place, weights=np.concatenate([counts, n]), minlength=len(both)).astype(np.int64)
    yield pa.RecordBatch.from_pydict({"gram": grams.astype(np.int32), "n": counts})


class KneserNeyModel:
    """Log probabilities in sorted arrays, one for each order.

    The longest n-grams have their counts; shorter ones count the different
    symbols that stand before them.  Three discounts for each order are
    estimated from how many n-grams were counted once to four times.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order].astype(np.int64), counts[order].astype(float)
        levels = [(grams, counts)]
        for length in range(ORDER - 1, 0, -1):
            shorter = grams_of = levels[0][0] & ((1 << 6 * length) - 1)
            shorter, n = np.unique(grams_of, return_counts=True)
            levels.insert(0, (shorter, n.astype(float)))
        self.grams: list[np.ndarray] = []
        self.logs: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.backoffs: list[np.ndarray] = []
        lower = None
        for keys, n in levels:
            ones, twos, threes, fours = (max(1.0, float((n == k).sum())) for k in (1, 2, 3, 4))
            share = ones / (ones + 2 * twos)
            discounts = np.clip([0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes], 0, [0, 0.9, 1.8, 2.7])
            discount = discounts[np.minimum(n, 3).astype(int)]
            contexts, at = np.unique(keys >> 6, return_inverse=True)
            totals = np.bincount(at, weights=n)
            backoff = np.bincount(at, weights=discount) / totals
            base = np.full(len(keys), 1 / 64) if lower is None else lower(keys)
            self.grams.append(keys)
            self.logs.append(np.log((n - discount) / totals[at] + backoff[at] * base).astype(np.float32))
            self.contexts.append(contexts)
            self.backoffs.append(np.log(np.maximum(backoff, 1e-9)).astype(np.float32))
            level = len(self.grams)
            lower = lambda codes, level=level: np.exp(self.log_probability(codes & ((1 << 6 * level) - 1), level))

    def log_probability(self, codes: np.ndarray, level: int = ORDER) -> np.ndarray:
        """Of the last symbol of each n-gram of ``level`` symbols, after the others."""
        if not level:
            return np.full(len(codes), -np.log(64), np.float32)
        keys, contexts = self.grams[level - 1], self.contexts[level - 1]
        if not len(keys):
            return np.full(len(codes), -np.log(64), np.float32)
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out = self.logs[level - 1][at]
        missing = np.flatnonzero(keys[at] != codes)
        if len(missing):
            rest = codes[missing]
            context = np.minimum(np.searchsorted(contexts, rest >> 6), len(contexts) - 1)
            weight = np.where(contexts[context] == rest >> 6, self.backoffs[level - 1][context], 0)
            out[missing] = weight + self.log_probability(rest & ((1 << 6 * (level - 1)) - 1), level - 1)
        return out


def corpus_model(docs: DataFrame, text: str = "text") -> KneserNeyModel:
    """The model of all texts.  At most 64 ** ORDER counts reach the driver."""
    counted = docs.select(F.col(text).alias("text")).mapInArrow(count_grams, GRAMS).groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return KneserNeyModel(counted.column("gram").to_numpy(), counted.column("n").to_numpy())


STATISTICS = (
    "doc_id long, tag int, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_grams long, log_perplexity double"
)


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes stand twice or more in one text, and which repeat an earlier one there."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def text_statistics(batches: Iterable[pa.RecordBatch], model: KneserNeyModel) -> Iterator[pa.RecordBatch]:
    is_mark = np.isin(np.arange(256), np.frombuffer(SYMBOL_MARKS, np.uint8))
    for batch, data, offsets in text_blocks(batches):
        texts = len(batch)
        per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
        words = Words(data, offsets)
        # three-word windows
        triples = RangeHasher(words.hashes).grams(3)
        inside = covered(len(triples), words.offsets[:-1][long := words.counts() >= 3], words.offsets[1:][long] - 2)
        at = np.flatnonzero(inside)
        twice, _ = _repeated(triples[at], owners(words.offsets)[at])
        in_repeat = covered(len(words.starts), at[twice], at[twice] + 3)
        # lines with a word
        line_starts, line_ends, _ = runs_outside(data == ord("\n"), offsets)
        has_word = np.append(0, np.cumsum(~IS_SEPARATOR[data]))
        full = has_word[line_ends] > has_word[line_starts]
        line_starts, line_ends = line_starts[full], line_ends[full]
        line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
        _, later = _repeated(RangeHasher(BYTE_VALUES[data]).ranges(line_starts, line_ends), line_owner)
        codes, owner = gram_codes(data, offsets)
        n_grams = np.bincount(owner, minlength=texts)
        # in order within each text, which makes looking them up much faster
        sorted_codes = np.sort(owner << 6 * ORDER | codes) & ((1 << 6 * ORDER) - 1)
        logs = np.bincount(owner, weights=model.log_probability(sorted_codes), minlength=texts)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "tag": batch.column("tag"),
            "lang": batch.column("lang"),
            "n_words": words.counts(),
            "word_chars": per_text(~IS_SEPARATOR[data] & (data & 0xC0 != 0x80)),
            "n_symbols": per_text(is_mark[data]),
            "n_dup_lines": np.bincount(line_owner[later], minlength=texts),
            "n_repeat_words": np.diff(np.append(0, np.cumsum(in_repeat))[words.offsets]),
            "n_grams": n_grams,
            "log_perplexity": -logs / np.maximum(n_grams, 1),
        })


def band_limits(measured: DataFrame, spreads: float) -> DataFrame:
    """Each language's middle log perplexities and the usual distances from them, of texts that pass the plain rules.

    Averages over longer texts scatter less, so distances are taken times the
    square root of the length.
    """
    judged = measured.where("not base_failed and n_grams > 0")
    middle = lambda value: F.percentile_approx(value, 0.5, 10_000)
    middles = judged.groupBy(F.col("lang").alias("of")).agg(middle("log_perplexity").alias("middle"), middle("pair_surprise").alias("pair_middle"))
    far = F.abs(F.col("log_perplexity") - F.col("middle")) * F.sqrt("n_grams")
    pairs_far = F.abs(F.col("pair_surprise") - F.col("pair_middle")) * F.sqrt("n_pairs")
    return (
        judged.join(middles, F.col("lang").eqNullSafe(F.col("of")))
        .groupBy(F.col("lang").alias("band_lang"), "middle", "pair_middle")
        .agg((middle(far) * spreads).alias("reach"), (middle(pairs_far) * spreads).alias("pair_reach"))
    )


def judge_quality(
    docs: DataFrame,
    spreads: float = 6.0,
    least_width: float = 0.05,
    least_pair_width: float = 0.5,
    least_words: int = 50,
    most_repeated: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """One row for each document with its statistics and whether quality rules keep it.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of the words lie in three-word windows found twice or more in the text.
    ``kept`` is false for those, and for texts whose perplexity per character lies
    outside their language's band: too low for filler, too high for noise.  The band reaches
    ``spreads`` median distances from the language's median, narrower for longer
    texts but never under ``least_width`` (in log perplexity).  ``kept`` is also false for
    texts whose word pairs are that much less familiar from other texts than usual in
    their language (``least_pair_width`` at least): words in senseless order.  More
    familiar pairs are no fault, as every copied text has them.

    A null text has no words and fails; a null language is one of its own; ids may
    be null or repeat; other columns are ignored.  ``tag`` is that of ``document_key``.
    """
    spark = docs.sparkSession
    model = corpus_model(docs, text)
    path = work_path(spark, "text-statistics")
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), document_key(doc_id, text)[1], F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    (
        texts.mapInArrow(lambda batches: text_statistics(batches, model), STATISTICS)
        .withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
        .write.parquet(path)
    )
    surprise_path = work_path(spark, "pair-surprise")
    pair_surprise(docs, doc_id, text).write.parquet(surprise_path)
    key = [document_key("doc_id", "doc_id")[0], "*"]
    measured = spark.read.parquet(path).select(*key).join(spark.read.parquet(surprise_path), ["id", "tag"])
    bands = band_limits(measured, spreads)
    distance = F.abs(F.col("log_perplexity") - F.col("middle"))
    in_band = distance <= F.greatest(F.col("reach") / F.sqrt("n_grams"), F.lit(float(least_width)))
    pair_limit = F.greatest(F.col("pair_reach") / F.sqrt("n_pairs"), F.lit(float(least_pair_width)))
    in_band &= F.col("pair_surprise") - F.col("pair_middle") <= pair_limit
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(in_band, F.lit(True))).alias("kept"),
        "lang", F.exp("log_perplexity").alias("perplexity"), F.exp("pair_surprise").alias("pair_perplexity"), "tag",
    )


def good_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents, with all their columns, that the quality rules keep."""
    kept = judge_quality(docs, doc_id=doc_id, text=text, lang=lang).where("kept")
    keys = kept.select(document_key("doc_id", "doc_id")[0], "tag").distinct()
    return docs.select(*document_key(doc_id, text), F.struct("*").alias("row")).join(keys, ["id", "tag"], "left_semi").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of the quality rules."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop("tag")
