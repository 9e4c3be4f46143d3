"""Documents joined by the Jaccard similarity of their word n-grams.

Keys that similar documents have in common link documents loosely into
neighbourhoods.  Each neighbourhood is compared in tiles of documents of like size.  Hashed bitmaps bound the overlap of two documents from
above, and only pairs within the bound have their sorted n-grams intersected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.repeats import whole_groups
from kestrel.llm.text_arrays import NULL_ID, RangeHasher, Words, document_key, fold_case, mix, text_blocks
from kestrel.session import work_path
from kestrel.sources.tables import read_table

SHINGLE_WORDS = 5
#: Percent of the joint n-grams that two documents must share.
LEAST_SHARED = 75
#: Keys of a document, each of the least hashes under several functions.  Two documents that share
#: 75 % have no key in common with a chance of (1 - 0.75 ** 4) ** 60, about 1 in 10 billion.
KEYS, KEY_FUNCTIONS = 60, 4
#: Documents that one tile compares with each other.
TILE_ROWS = 2_000

DOCUMENTS = "id long, tag int, n_shingles int, content long, keys array<long>"
LINKS = "a long, b long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of five words; a shorter text is one run."""
    words = Words(fold_case(data), offsets)
    hasher = RangeHasher(words.hashes)
    counts = words.counts()
    grams = hasher.grams(SHINGLE_WORDS)
    whole = hasher.ranges(words.offsets[:-1], words.offsets[1:])
    return [
        np.unique(grams[a : a + n - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else whole[i : i + (n > 0)]
        for i, (a, n) in enumerate(zip(words.offsets[:-1], counts))
    ]


def content_of(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


_FACTORS = (mix(np.arange(1, KEYS * KEY_FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_BAND = mix(np.arange(1, KEYS + 1, dtype=np.uint64) << np.uint64(32))


def neighbourhood_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that similar sets are all but certain to have in common and others unlikely to."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(short), 1024):
        least = np.minimum(least, (short[first : first + 1024, None] * _FACTORS).min(axis=0))
    keys = _BAND
    for column in least.reshape(KEYS, KEY_FUNCTIONS).T:
        keys = mix(keys + column)
    return keys


def describe_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set in brief; keys stand only with the first of equal sets met here."""
    seen: set[int] = set()
    for batch, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets)
        contents = [content_of(s) for s in sets]
        keys = []
        for shingles, content in zip(sets, contents):
            new = len(shingles) and content not in seen
            seen.add(content)
            keys.append(neighbourhood_keys(shingles).view(np.int64) if new else None)
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"),
            "tag": batch.column("tag"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int32()),
            "content": pa.array(contents, pa.int64()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        })


def loose_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by key and content, a link from each set to the first one with that key."""
    key, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, contents = batch.column("key").to_numpy(), batch.column("content").to_numpy()
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = contents[np.flatnonzero(new)]
        if keys[0] == key:
            heads = np.append(first, heads[1:])
        centers = heads[np.cumsum(new) - 1]
        key, first = keys[-1], centers[-1]
        pairs = np.unique(np.stack([centers, contents])[:, centers != contents], axis=1)
        yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A hashed bitmap for each set, with twice as many bits as the largest has members."""
    size = 1 << int(np.clip(2 * max(map(len, sets)) - 1, 255, 1 << 16)).bit_length()
    bits = np.zeros((len(sets), size), bool)
    for row, shingles in zip(bits, sets):
        row[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def link_similar(sets: list[np.ndarray], contents: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets of a tile which are similar, directly or through others."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets, contents = [sets[i] for i in order], contents[order]
    sizes = np.array([len(s) for s in sets])
    maps = bitmaps(sets)
    group = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        first = int(np.searchsorted(sizes[:i] * 100, LEAST_SHARED * sizes[i]))
        only_here = np.bitwise_count(maps[i] & ~maps[first:i]).sum(axis=1)
        only_there = np.bitwise_count(maps[first:i] & ~maps[i]).sum(axis=1)
        most = np.minimum(sizes[i] - only_here.astype(int), sizes[first:i] - only_there.astype(int))
        near = first + np.flatnonzero(100 * most >= LEAST_SHARED * (sizes[i] + sizes[first:i] - most))
        while len(near):
            j, near = near[-1], near[:-1]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= LEAST_SHARED * (sizes[i] + sizes[j] - shared):
                links.append((contents[i], contents[j]))
                near = near[group[near] != group[j]]
                group[group == group[i]] = group[j]
    return links


def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "tile", least_rows=1):
        tiles = table.column("tile").to_numpy()
        sets = [s for batch in table.combine_chunks().to_batches() for _, data, offsets in text_blocks([batch]) for s in shingle_sets(data, offsets)]
        contents = table.column("content").to_numpy()
        edges = np.append(np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1)), len(tiles))
        links = [x for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for x in link_similar(sets[a:b], contents[a:b])]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def with_tiles(members: DataFrame) -> DataFrame:
    """Deal each neighbourhood's sets (``component``, ``content``, ``n_shingles``) to tiles, so that all pairs of like size meet.

    A small neighbourhood is one tile.  A large one is cut into bands, each a third larger than
    the last, and bands into parts; similar sets lie in the same band or in neighbouring ones, so
    a part meets all parts of its own and the next band.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / LEAST_SHARED)) + 1e-9).alias("band")
    sizes = members.groupBy("component", band).agg(F.count("*").alias("n")).groupBy("component").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("n") * 2 / TILE_ROWS)))).alias("parts")
    )
    part = "pmod(content, parts[band])"
    dealt = f"""if(total <= {TILE_ROWS}, array(component), array_distinct(concat(
        transform(sequence(0, parts[band] - 1), p -> xxhash64(component, band, band, least(p, {part}), greatest(p, {part}))),
        if(parts[band + 1] is null, array(), transform(sequence(0, parts[band + 1] - 1), p -> xxhash64(component, band, band + 1, {part}, p))),
        if(parts[band - 1] is null, array(), transform(sequence(0, parts[band - 1] - 1), p -> xxhash64(component, band - 1, band, p, {part}))))))"""
    return members.withColumn("band", band).join(sizes, "component").select("id", "tag", "content", F.explode(F.expr(dealt)).alias("tile"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``id``, ``tag`` (as in ``document_key``), ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of five words, with A-Z in lower case; fewer words
    are one run.  Documents whose sets share at least 75 % of their joint members are linked, and
    ``component_id`` is the smallest id that links lead to.  Links are exact; a similar pair stays
    unseen with a chance of about 1 in 10 billion (see ``KEYS``).

    A null text or one without words has an empty set and is linked with nothing.
    A null id counts as larger than any other.  Rows that share an id and text are one document.
    """
    spark = docs.sparkSession
    texts = docs.select(*document_key(doc_id, text), F.col(text).alias("text"))
    path = work_path(spark, "shingle-sets")
    texts.mapInArrow(describe_sets, DOCUMENTS).write.parquet(path)
    described = spark.read.schema(DOCUMENTS).parquet(path)
    sets = described.drop("keys")
    loose = (
        described.select(F.explode("keys").alias("key"), "content")
        .repartition("key").sortWithinPartitions("key", "content").mapInArrow(loose_links, LINKS)
    )
    neighbourhoods = connected_components(loose).withColumnRenamed("node", "content")
    one_each = sets.where("n_shingles > 0").groupBy("content").agg(F.min(F.struct("id", "tag", "n_shingles")).alias("d")).select("content", "d.*")
    tiles = with_tiles(one_each.join(neighbourhoods, "content"))
    links = (
        texts.join(tiles, ["id", "tag"]).select("tile", "content", "text")
        .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare_tiles, LINKS)
    )
    components = connected_components(links).withColumnRenamed("node", "content")
    grouped = sets.join(components, "content", "left").withColumn("component", F.coalesce("component", "content"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "id", "tag", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that have the smallest id among those similar to them."""
    kept = similar_documents(docs, doc_id, text).where("id = component_id").select("id", "tag").distinct()
    return docs.select(*document_key(doc_id, text), F.struct("*").alias("row")).join(kept, ["id", "tag"], "left_semi").select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    known = lambda column: F.when(F.col(column) != NULL_ID, F.col(column))
    return found.select(known("id").alias("doc_id"), "n_shingles", known("component_id").alias("component_id"))
