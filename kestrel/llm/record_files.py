"""Tokenized texts as files of length-delimited binary records, with a separate index for shuffled reads.

A record is framed as in TFRecord files: the payload's length (8 bytes), the masked CRC-32C of these
bytes (4), the payload, and the masked CRC-32C of the payload (4); all numbers are little-endian.  The
payload holds the document's id (8 bytes), its number of tokens (4) and the tokens, in 2 bytes each if the
vocabulary allows, else in 4.  Records stand in order of their ids, in files that are read in order of
their names.  An empty record ends each block of records.

Spark's text writer puts the blocks into files, so failed tasks are repeated without trace and any
file system will do; the empty record is its line separator.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from struct import Struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import text_blocks
from kestrel.llm.word_ids import text_encoder
from kestrel.session import work_path
from kestrel.sources.tables import read_table

BLOCK_BYTES = 1_000_000
#: Blocks in a file; files stay below some 30 MB, unless a text alone is longer.
FILE_BLOCKS = 32
#: A frame's length and its checksum; a payload's document id and number of tokens.
FRAME, HEAD = Struct("<QI"), Struct("<qI")
#: The id under which texts without one are kept.
NO_ID = -(1 << 63)

INDEX = "doc_id long, file string, offset long, size long, first_token long, n_tokens long, ids_crc32 long"


@cache
def advance_tables(power: int) -> np.ndarray:
    """What 32 * 2 ** power zero bits make of each byte of a CRC-32C register (polynomial 0x1EDC6F41, bits reversed)."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if power:
        bits = advance(advance(bits, power - 1), power - 1)
    else:
        for _ in range(32):
            bits = (bits >> np.uint32(1)) ^ (bits & np.uint32(1)) * np.uint32(0x82F63B78)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        tables[:, np.arange(256) >> bit & 1 > 0] ^= bits[bit::8, None]
    return tables


def advance(registers: np.ndarray, power: int) -> np.ndarray:
    tables = advance_tables(power)
    out = tables[0][registers & np.uint32(255)]
    for byte in (1, 2, 3):
        out ^= tables[byte][registers >> np.uint32(8 * byte) & np.uint32(255)]
    return out


def padded(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of values with a zero put before those of odd length, and the new lengths."""
    odd = counts & 1
    if not odd.any():
        return values, counts
    out = np.zeros(len(values) + int(odd.sum()), values.dtype)
    out[np.arange(len(values)) + np.repeat(np.cumsum(odd), counts)] = values
    return out, counts + odd


def masked_checksums(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each group of 16-bit units; a group has two at least.

    Zeros in front don't change a register that starts empty, so neighbouring words of all groups are
    joined in pairs until each group is one word.
    """
    units = units.copy()
    first = np.cumsum(counts) - counts
    units[first] ^= 0xFFFF
    units[first + 1] ^= 0xFFFF
    units, counts = padded(units, counts)
    words, counts, power = units.view(np.uint32), counts >> 1, 0
    while len(words) > len(counts):
        words, counts = padded(words, counts)
        words = advance(words[::2], power) ^ words[1::2]
        counts, power = counts >> 1, power + 1
    crc = ~advance(words, 0)
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(0xA282EAD8)


def frame_records(payloads: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The payloads (16-bit units in a row) with lengths and checksums around each."""
    lengths = (counts * 2).astype(np.uint64).view(np.uint16).reshape(-1, 4)
    heads = np.concatenate([lengths, masked_checksums(lengths.ravel(), np.full(len(counts), 4)).view(np.uint16).reshape(-1, 2)], 1)
    ends = np.cumsum(counts + 8)
    starts = ends - counts - 8
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint16)
    out[starts[:, None] + np.arange(6)] = heads
    out[np.arange(len(payloads)) + np.repeat(8 * np.arange(len(counts)) + 6, counts)] = payloads
    out[ends[:, None] + np.arange(-2, 0)] = masked_checksums(payloads, counts).view(np.uint16).reshape(-1, 2)
    return out


#: An empty payload has the checksum 0 before masking.
END_OF_BLOCK = np.concatenate([np.zeros(4, np.uint16), masked_checksums(np.zeros(4, np.uint16), np.array([4])).view(np.uint16), np.array([0xA282EAD8], np.uint32).view(np.uint16)]).tobytes()


def records_of_texts(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, wide: bool) -> Iterator[pa.RecordBatch]:
    """One block of records for each block of texts."""
    encoder = text_encoder(tokenizer)
    units = 2 if wide else 1
    for batch, data, offsets in text_blocks(batches, block_bytes=BLOCK_BYTES):
        ids, counts = encoder.encode(data, offsets)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32 if wide else np.uint16).view(np.uint16)
        counts = counts + 1
        heads = np.empty((len(counts), 6), np.uint16)
        heads[:, :4] = batch.column("doc_id").fill_null(NO_ID).to_numpy().view(np.uint16).reshape(-1, 4)
        heads[:, 4:] = counts.astype(np.uint32).view(np.uint16).reshape(-1, 2)
        sizes = counts * units
        starts = np.cumsum(sizes) - sizes + 6 * np.arange(len(sizes))
        payloads = np.empty(len(ids) + heads.size, np.uint16)
        payloads[starts[:, None] + np.arange(6)] = heads
        payloads[np.arange(len(ids)) + np.repeat(6 * np.arange(1, len(sizes) + 1), sizes)] = ids
        yield pa.RecordBatch.from_pydict({"records": pa.array([frame_records(payloads, sizes + 6).tobytes()], pa.binary())})


def tokens_of(payload: memoryview | bytes) -> tuple[int | None, np.ndarray]:
    """A payload's document id and tokens."""
    doc_id, count = HEAD.unpack_from(payload)
    wide = len(payload) - HEAD.size > 2 * count
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, np.uint32 if wide else np.uint16, offset=HEAD.size)


def check_frames(content: memoryview, frames: list[tuple[int, int]], name: str) -> None:
    """Compare the checksums of frames (place and payload size) that lie one after another."""
    begin, end = frames[0][0], frames[-1][0] + frames[-1][1] + 16
    sizes = np.array([size for _, size in frames]) // 2
    payloads = np.concatenate([np.frombuffer(content, np.uint16, size // 2, at + 12) for at, size in frames])
    if frame_records(payloads, sizes).tobytes() != content[begin:end]:
        raise ValueError(f"{name} has damaged records between bytes {begin} and {end}")


def index_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read record files whole, check every checksum, and tell where each record stands."""
    for batch in batches:
        for path, whole in zip(batch.column("path").to_pylist(), batch.column("content")):
            content, name = memoryview(whole.as_buffer()).cast("B"), path.rsplit("/", 1)[-1]
            at, begin, tokens, frames, rows = 0, 0, 0, [], []
            while at < len(content):
                size, _ = FRAME.unpack_from(content, at)
                if size == 0:
                    if content[at : at + 16] != END_OF_BLOCK:
                        raise ValueError(f"{name} has a damaged record at byte {at}")
                    if frames:
                        check_frames(content, frames, name)
                    frames = []
                elif size % 2 or at + size + 16 > len(content):
                    raise ValueError(f"{name} has a damaged record at byte {at}")
                else:
                    frames.append((at, size))
                    doc_id, ids = tokens_of(content[at + 12 : at + 12 + size])
                    rows.append((doc_id, name, at, size, tokens, len(ids), zlib.crc32(ids.astype(np.uint32))))
                    tokens += len(ids)
                at += size + 16
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i == 1 else pa.int64()) for i, x in enumerate(zip(*rows) if rows else [()] * 7)], names=[c.split()[0] for c in INDEX.split(", ")])


def read_record(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """The document id and tokens of the record at a place that the index names."""
    file.seek(offset)
    size, _ = FRAME.unpack(head := file.read(FRAME.size))
    frame = head + file.read(size + 4)
    check_frames(memoryview(frame), [(0, size)], getattr(file, "name", "the file"))
    return tokens_of(frame[12:-4])


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the tokens of every text, each followed by ``end_id``, to ``folder``/records, and return the index.

    The index is stored in ``folder``/index, made by reading the written files again: ``doc_id``, ``file``,
    ``offset`` and ``size`` of each record (:func:`read_record`), ``first_token`` (tokens before it in all
    files), ``n_tokens``, and ``ids_crc32`` of the tokens as 32-bit numbers.

    Whole texts are encoded as the tokenizers library does without special tokens.  A null or empty text has the
    end token only.  Ids may repeat; texts without an id come last.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    wide = max(end_id, text_encoder(tokenizer).library.get_vocab_size() - 1) >= 1 << 16
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    blocks = ordered.mapInArrow(lambda b: records_of_texts(b, tokenizer, end_id, wide), "records binary")
    options = {"encoding": "ISO-8859-1", "lineSep": END_OF_BLOCK.decode("latin-1"), "maxRecordsPerFile": FILE_BLOCKS}
    blocks.select(F.col("records").cast("string")).write.options(**options).text(f"{folder}/records")

    files = spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")
    files.mapInArrow(index_files, INDEX).write.parquet(f"{folder}/read")
    found = spark.read.schema(INDEX).parquet(f"{folder}/read")
    # one row for each file; names hold the numbers of the part and of the file within it
    numbers = [F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", i).cast("int") for i in (1, 2)]
    before = F.sum("n").over(Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1))
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    index = found.join(F.broadcast(sizes), "file").withColumn("first_token", F.col("first_token") + F.col("before"))
    index.select(*found.columns).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def documents_as_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as record files for training, and where each document's tokens stand in them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_records(read_table(spark, tables_dir, "documents"), path, end_id=2, folder=work_path(spark, "token-records"))
    return index.select("doc_id", F.col("first_token").alias("start"), "n_tokens", "ids_crc32", "file", "offset")
