"""Collocations: phrases whose words stand together far more often than apart.

Words that are frequent enough get numbers by falling frequency, and the corpus is stored once as
those numbers.  Neighbouring numbers are counted in square tiles of the number plane: a tile that a
block of text fills well is counted by direct addressing, the rest as sorted coordinates.  Frequent
pairs are then numbered in the same way, and two that overlap make a longer phrase, which is counted
as a pair again.

Only the ``most_numbered`` most frequent words and phrases of a length get such numbers, so what each
task holds is bounded.  The others are told apart by their hashes, and a bitmap of fixed size tells
tasks which hashes may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import BYTE_VALUES, KnownHashes, RangeHasher, fold_case, mix, owners, runs_outside, take_ranges
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import stored
from kestrel.sources.tables import read_table

#: Text that one step of a task looks at, and symbols that it counts at a time.
BLOCK_BYTES = 1_000_000
BLOCK_SYMBOLS = 400_000
#: Side of a tile, and the numbers that make direct addressing worth its cells.
TILE = 256
FULL_TILE = TILE * TILE // 8
#: Bits of the map that says which hashes without a number may be frequent.
MAP_BITS = 1 << 26
#: Stands between words that don't form a phrase.
BREAK = -1
UNKNOWN_LANGUAGE = "und"

ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))

WORDS = "lang string, word binary, hash long, n long"
SYMBOLS = "symbols binary, wide boolean"
PAIRS = "first long, second long, n long"
LEVEL = "first long, second long, n long, symbol long"


@lru_cache(maxsize=10_000)
def language_value(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64))


class Numbers:
    """Numbers of the frequent words or phrases, found by their hashes.

    ``ranked`` lists the hashes of the most frequent ones.  Any other hash that ``others`` (a bitmap)
    lets through is its own number, made negative.
    """

    def __init__(self, ranked: np.ndarray, others: np.ndarray | None):
        self.known = KnownHashes(ranked)
        self.rank = np.argsort(ranked).astype(np.int64)
        self.others = others

    def of(self, hashes: np.ndarray) -> np.ndarray:
        numbers = np.full(len(hashes), BREAK, np.int64)
        if self.others is not None:
            bits = hashes & np.uint64(MAP_BITS - 1)
            maybe = self.others[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 > 0
            numbers[maybe] = ((hashes[maybe] | np.uint64(1 << 63)) & ~np.uint64(1)).view(np.int64)
        if len(self.rank):
            place, number = self.known.find(hashes)
            numbers[place] = self.rank[number]
        return numbers


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """(languages, bytes in lower case, offsets) of parts of a few megabytes; long texts are cut between pieces."""
    texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
    languages = pc.fill_null(batch.column("lang"), UNKNOWN_LANGUAGE).to_pylist()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = min(at + BLOCK_BYTES, last)
        while end < last:  # back to the last border, or on until there is one
            text = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            borders = np.flatnonzero(ENDS_PIECE[data[at:end]])
            border = max(text, at + int(borders[-1]) + 1 if len(borders) else at)
            if border > at:
                end = border
                break
            end = min(end + BLOCK_BYTES, last)
        first, beyond = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, end)
        yield languages[first:beyond], fold_case(data[at:end]), np.clip(offsets[first : beyond + 1], at, end) - at
        at = end


def words_of(languages: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, hashes and texts of the words; a word has another hash in another language."""
    starts, ends, first = runs_outside(ENDS_WORD[data], offsets)
    text = owners(first)
    values = np.array([language_value(x) for x in languages], np.uint64)
    return starts, ends, mix(RangeHasher(BYTE_VALUES[data]).ranges(starts, ends) ^ values[text]), text


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's words with their counts, and for each language all its words together as a null word."""
    for batch in batches:
        for languages, data, offsets in text_slices(batch):
            starts, ends, hashes, text = words_of(languages, data, offsets)
            hashes, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            words = take_ranges(data, starts[at], ends[at]).cast(pa.binary())
            langs = pa.array(languages, pa.string()).dictionary_encode()
            code = langs.indices.to_numpy()[text]
            totals = np.bincount(code, minlength=len(langs.dictionary))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([langs.dictionary.take(pa.array(code[at])), langs.dictionary]),
                pa.concat_arrays([words, pa.nulls(len(totals), pa.binary())]),
                pa.array(np.concatenate([hashes.view(np.int64), np.zeros(len(totals), np.int64)])),
                pa.array(np.concatenate([counts, totals])),
            ], names=["lang", "word", "hash", "n"])


def number_words(batches: Iterable[pa.RecordBatch], numbers: Numbers) -> Iterator[pa.RecordBatch]:
    """The texts as numbers of their frequent words, with breaks for all others and between pieces."""
    for batch in batches:
        for languages, data, offsets in text_slices(batch):
            starts, _, hashes, text = words_of(languages, data, offsets)
            symbols = numbers.of(hashes)
            piece = np.cumsum(ENDS_PIECE[data])[starts] + text if len(starts) else starts
            breaks = np.flatnonzero(np.diff(piece)) + 1
            symbols = np.insert(symbols, breaks, BREAK)
            apart = symbols == BREAK
            alone = np.concatenate([[True], apart[:-1]]) & np.concatenate([apart[1:], [True]])
            symbols = np.append(symbols[~alone], BREAK)
            wide = bool(symbols.min() < BREAK)  # hashes need 64 bits, numbers 32
            yield pa.RecordBatch.from_pydict({"symbols": [symbols.astype(np.int64 if wide else np.int32).tobytes()], "wide": [wide]})


def symbol_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    waiting, size = [], 0
    for batch in batches:
        for row, wide in zip(batch.column("symbols"), batch.column("wide").to_pylist()):
            waiting.append(np.frombuffer(row.as_buffer(), np.int64 if wide else np.int32).astype(np.int64))
            size += len(waiting[-1])
            if size >= BLOCK_SYMBOLS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def count_tiles(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first, second, count) of the pairs: full tiles by direct addressing, the others as sorted coordinates."""
    numbered = (first >= 0) & (second >= 0)
    row, column = first // TILE, second // TILE
    near = numbered & (row < TILE) & (column < TILE)
    tile = np.where(near, row * TILE + column, TILE * TILE)
    full = np.bincount(tile, minlength=TILE * TILE + 1) >= FULL_TILE
    full[-1] = False
    direct = full[tile]
    order = np.argsort(tile[direct], kind="stable")
    cells, tiles = ((first % TILE) * TILE + second % TILE)[direct][order], tile[direct][order]
    for part in np.split(np.arange(len(tiles)), np.flatnonzero(np.diff(tiles)) + 1):
        if len(part):
            counts = np.bincount(cells[part], minlength=TILE * TILE)
            cell = np.flatnonzero(counts)
            top, left = divmod(int(tiles[part[0]]), TILE)
            yield top * TILE + cell // TILE, left * TILE + cell % TILE, counts[cell]
    short = numbered & ~direct & (first < 1 << 31) & (second < 1 << 31)
    keys, counts = np.unique(first[short] << 32 | second[short], return_counts=True)
    yield keys >> 32, keys & 0xFFFFFFFF, counts
    pairs, counts = np.unique(np.stack([first, second], 1)[~direct & ~short], axis=0, return_counts=True)
    yield pairs[:, 0], pairs[:, 1], counts


def count_pairs(batches: Iterable[pa.RecordBatch], levels: list[Numbers]) -> Iterator[pa.RecordBatch]:
    """Counts of overlapping neighbours, after joining words to frequent phrases once for each of ``levels``."""
    for symbols in symbol_blocks(batches):
        for numbers in (*levels, None):
            together = np.flatnonzero((symbols[:-1] != BREAK) & (symbols[1:] != BREAK))
            if numbers is not None:
                longer = np.full(max(len(symbols) - 1, 0), BREAK, np.int64)
                longer[together] = numbers.of(pair_hashes(symbols[together], symbols[together + 1]))
                symbols = longer
        for first, second, counts in count_tiles(symbols[together], symbols[together + 1]):
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (first, second, counts)], names=["first", "second", "n"])


def with_pair_numbers(batches: Iterable[pa.RecordBatch], numbers: Numbers | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = pair_hashes(batch.column("first").to_numpy(), batch.column("second").to_numpy())
        yield batch.append_column("symbol", pa.array(hashes.view(np.int64) if numbers is None else numbers.of(hashes)))


def numbers_by_frequency(frequent: DataFrame, most: int) -> Numbers:
    """Numbers for a table with ``hash`` and ``n``; at most ``most`` hashes and one bitmap come to Spark's driver."""
    top = frequent.orderBy(F.desc("n"), "hash").limit(most + 1).toArrow().column("hash").to_numpy().view(np.uint64)
    if len(top) <= most:
        return Numbers(top, None)
    bit = F.col("hash").bitwiseAND(MAP_BITS - 1) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    others = np.zeros((MAP_BITS >> 15, 4096), np.uint8)
    for row in parts.collect():  # one for each 32,768 bits
        others[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return Numbers(top[:most], others.ravel())


def frequent_phrases(docs: DataFrame, least: int, longest: int, most_numbered: int) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals by language, and for each length the phrases found ``least`` times or more.

    A phrase has its ``words``, its count ``n``, and the counts of what it begins with (``heads``) and
    ends with (``tails``), by their lengths.  ``first`` and ``second`` number the two phrases one word shorter.
    """
    counted = docs.mapInArrow(count_words, WORDS).groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))
    words = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()), "frequent-words")
    totals, words = words.where("word is null").select("lang", F.col("n").alias("total")), words.where("word is not null")
    numbers = numbers_by_frequency(words, most_numbered)
    texts = stored(docs.mapInArrow(lambda b: number_words(b, numbers), SYMBOLS), "numbered-words")

    def name_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("symbol", pa.array(numbers.of(batch.column("hash").to_numpy().view(np.uint64))))

    alone = F.array("n")
    phrases = [stored(
        words.mapInArrow(name_words, f"{WORDS}, symbol long")
        .select("lang", F.array(F.col("word").cast("string")).alias("words"), "n", alone.alias("heads"), alone.alias("tails"), "symbol"),
        "phrases",
    )]
    levels: list[Numbers] = []
    for size in range(2, longest + 1):
        known = list(levels)
        pairs = texts.mapInArrow(lambda b, known=known: count_pairs(b, known), PAIRS).groupBy("first", "second").agg(F.sum("n").alias("n"))
        pairs = stored(pairs.where(F.col("n") >= least), "frequent-pairs")
        named = pairs.withColumn("symbol", F.lit(None).cast("long"))
        if size < longest:
            hashed = pairs.mapInArrow(lambda b: with_pair_numbers(b, None), LEVEL).withColumnRenamed("symbol", "hash")
            levels.append(numbers_by_frequency(hashed, most_numbered))
            named = pairs.mapInArrow(lambda b, own=levels[-1]: with_pair_numbers(b, own), LEVEL)
        left = phrases[-1].select(F.col("symbol").alias("first"), "lang", F.col("words").alias("begin"), "heads")
        right = phrases[-1].select(F.col("symbol").alias("second"), F.element_at("words", -1).alias("last"), "tails")
        phrases.append(stored(
            named.join(left, "first").join(right, "second").select(
                "lang", F.concat("begin", F.array("last")).alias("words"), "n",
                F.concat("heads", alone).alias("heads"), F.concat("tails", alone).alias("tails"), "symbol", "first", "second",
            ), "phrases",
        ))
    return totals, phrases


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, contained: int = 80, top: int = 2000,
    most_numbered: int = 1 << 20, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``longest`` words, stands ``least`` times or more (``a``) and crosses none of ``. , ; : ! ?``
    and line ends; A-Z count as a-z.  Cut in two at its weakest place, its parts are found ``l`` and ``r``
    times, and the score is 2,000,000 a / (l + r), rounded down: 1,000,000 means that neither part is ever seen
    without the other.  ``n`` is the number of words in the language.  A phrase goes if a longer
    one that contains it has ``contained`` percent of its count or more.

    Null and empty texts have no words; a null language is ``und``.  Repeated rows count each time; ids and other
    columns are ignored.  Ties in score go by count, then by the phrase.  Words and phrases are told apart by 64-bit hashes.
    """
    totals, phrases = frequent_phrases(docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")), least, longest, most_numbered)
    scored = None
    whole = lambda c: F.col(c).cast("decimal(20,0)")  # products may pass 64 bits
    for size in range(2, longest + 1):
        rows = phrases[size - 1]
        if size < longest:
            longer = phrases[size].select(F.explode(F.array_distinct(F.array("first", "second"))).alias("symbol"), F.col("n").alias("within"))
            rows = rows.join(longer.groupBy("symbol").agg(F.max("within").alias("within")), "symbol", "left")
            rows = rows.where(F.col("within").isNull() | (100 * whole("within") < contained * whole("n")))
        cuts = F.transform(F.sequence(F.lit(1), F.lit(size - 1)), lambda k: F.struct(
            k.alias("k"), F.element_at("heads", k).alias("l"), F.element_at("tails", F.lit(size) - k).alias("r"),
        ))
        rows = rows.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.explode(cuts).alias("cut"))
        score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(cut.l as decimal(20,0)) + cut.r)")
        rows = rows.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut.k", "cut.l", "cut.r")).alias("cut"))
        scored = rows if scored is None else scored.unionByName(rows)
    best = top_k_per_group(
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top,
    )
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long").alias("score"),
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set phrases of each language in the documents, for word lists and for spotting boilerplate."""
    return collocations(read_table(spark, tables_dir, "documents"))
