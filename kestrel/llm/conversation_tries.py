"""The prefix tree of all conversations: where they share their first turns, and what that saves.

Conversations are sorted by their turns and dealt out in ranges, so each range holds whole subtrees
except along its two edges.  A range becomes double-array tries of bounded size: for a node at cell s, the
child that follows turn t lies at cell ``BASE[s] + t``, whose ``CHECK`` is s.  Conversations are walked
through these arrays to gather what each node needs.  Nodes on an edge, such as the root, can lie in several
tries; they carry a key, and Spark adds up what the tries know of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored

#: Turns in one trie; a single longer conversation still makes one.
TRIE_TURNS = 500_000
#: Ids that are written as one text on their way to a node's digest.
LISTED_IDS = 2_000
#: Free cells that are tried before a node's children go behind all others.
TRIED_CELLS = 50

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, key binary, parent_key binary, length long, trie long, last boolean, ids string"
)
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def pack(parents: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BASE, CHECK and each node's cell.  Node 0 is the root; edge i leads from ``parents[i]`` by ``turns[i]`` to node i + 1.

    Edges of one parent stand together.
    """
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(starts, append=len(parents))
    cells = np.zeros(len(parents) + 1, np.int64)
    taken = bytearray(2 * len(parents) + int(turns.max(initial=0)) + 2)
    taken[0] = 1
    free, beyond = 1, 1
    branching = np.flatnonzero(sizes > 1)
    for group in branching[np.argsort(-sizes[branching], kind="stable")].tolist():
        own = turns[starts[group] : starts[group] + sizes[group]]
        offsets = (own - own.min()).tolist()
        widest, cell, tried = max(offsets), free, 0
        while True:
            if tried > TRIED_CELLS:
                cell = max(cell, beyond)
            if cell + widest >= len(taken):
                taken.extend(bytes(len(taken) + widest))
            if not any(taken[cell + x] for x in offsets):
                break
            cell, tried = taken.index(0, cell + 1), tried + 1
        for x in offsets:
            taken[cell + x] = 1
        beyond = max(beyond, cell + widest + 1)
        free = taken.index(0, free)
        cells[starts[group] + 1 : starts[group] + sizes[group] + 1] = cell + own - own.min()
    single = starts[sizes == 1]
    cells[single + 1] = np.flatnonzero(np.frombuffer(taken, np.uint8) == 0)[: len(single)]
    base, check = np.zeros((2, int(cells.max()) + 1), np.int64)
    base[cells[parents]] = cells[1:] - turns
    check[:] = -1
    check[cells[1:]] = cells[parents]
    return base, check, cells


def edges_of(turns: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parents and turns of all edges, level by level, for sorted sequences of turns."""
    sizes, node, count = np.diff(offsets), np.zeros(len(offsets) - 1, np.int64), 1
    parents, labels = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    active, depth = np.flatnonzero(sizes > 0), 0
    while len(active):
        parent, turn = node[active], turns[offsets[active] + depth]
        new = np.ones(len(active), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
        parents.append(parent[new])
        labels.append(turn[new])
        node[active] = count - 1 + np.cumsum(new)
        count += int(new.sum())
        depth += 1
        active = active[sizes[active] > depth]
    return np.concatenate(parents), np.concatenate(labels)


def listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def trie_nodes(conv_ids: np.ndarray, offsets: np.ndarray, digests: np.ndarray, lengths: np.ndarray, trie: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations; see ``NODES``.  Nodes on the edges have a key and no digest of ends."""
    _, turns = np.unique(digests, return_inverse=True)
    base, check, _ = pack(*edges_of(turns, offsets))
    size, count = np.diff(offsets), len(conv_ids)
    n_convs, n_children, n_leaves, saved, length, depth_of = np.zeros((6, len(base)), np.int64)
    least = np.full(len(base), np.iinfo(np.int64).max)
    cell, active, depth, levels = np.zeros(count, np.int64), np.arange(count), 0, []
    paths: tuple[list[int], list[int]] = [], []
    while len(active):
        if depth:
            here = base[cell[active]] + turns[offsets[active] + depth - 1]
            assert (check[here] == cell[active]).all()
            cell[active] = here
            length[here] = lengths[offsets[active] + depth - 1]
        here = cell[active]
        np.add.at(n_convs, here, 1)
        np.minimum.at(least, here, conv_ids[active])
        own = here[np.flatnonzero(np.diff(here, prepend=-1))]
        depth_of[own] = depth
        levels.append(own)
        for path, at in zip(paths, (0, count - 1)):
            if size[at] >= depth:
                path.append(int(cell[at]))
        depth += 1
        active = active[size[active] >= depth]
    for own in reversed(levels):
        n_leaves[own] += n_children[own] == 0
        saved[own] += (n_convs[own] - 1) * length[own]
        if own is not levels[0]:
            for values, more in ((n_children, 1), (n_leaves, n_leaves[own]), (saved, saved[own])):
                np.add.at(values, check[own], more)

    keys: dict[int, bytes] = {}
    for path, at in zip(paths, (0, count - 1)):
        state = blake2b(digest_size=16)
        for depth, own in enumerate(path):
            if depth:
                state.update(digests[offsets[at] + depth - 1].ljust(16, b"\0"))
            keys[own] = state.digest()
    last = set(paths[1])
    # conversations with the same turns stand together, in order of their ids
    ends: dict[int, str] = {}
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    for begin, end in zip(first.tolist(), [*first[1:].tolist(), count]):
        own = int(cell[begin])
        if own not in keys:
            ends[own] = sha256(listed(conv_ids[begin:end]).encode()).hexdigest()
            continue
        for at in range(begin, end, LISTED_IDS):
            part = conv_ids[at : min(at + LISTED_IDS, end)]
            yield pa.RecordBatch.from_pylist([{"conv_id": int(part[0]), "key": keys[own], "ids": listed(part)}], schema=ARROW_NODES)

    for own in levels:
        for part in np.split(own, range(10_000, len(own), 10_000)):
            cells, above = part.tolist(), check[part]
            parents = above.tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array(least[part]), pa.array(depth_of[part]), pa.array(least[above], mask=above < 0), pa.array(n_convs[part]),
                pa.array(n_children[part]), pa.array(n_leaves[part]), pa.array(saved[part]), pa.array([ends.get(x) for x in cells], pa.string()),
                pa.array([keys.get(x) for x in cells], pa.binary()), pa.array([keys.get(x) for x in parents], pa.binary()),
                pa.array(length[part]), pa.array(np.full(len(part), trie)), pa.array([x in last for x in cells]), pa.nulls(len(part), pa.string()),
            ], schema=ARROW_NODES)


ARROW_NODES = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[kind]) for name, kind in (c.split() for c in NODES.split(", "))])


def build_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of the sorted conversations of one partition, a bounded number of turns at a time."""
    waiting: list[pa.RecordBatch] = []
    context = TaskContext.get()
    trie = (context.partitionId() if context else 0) << 32

    def build() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        turns = pa.concat_arrays(rows.column("turns").chunks)
        values = turns.flatten()
        digests = np.array(values.field("digest").to_pylist(), "S16")
        offsets = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())]).astype(np.int64)
        yield from trie_nodes(rows.column("conv_id").to_numpy(), offsets, digests, values.field("length").to_numpy(), trie)

    held = 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch) + len(batch.column("turns").flatten())
        if held >= TRIE_TURNS:
            yield from build()
            waiting, held, trie = [], 0, trie + 1
    if held:
        yield from build()


def digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's id lists, joined by commas; the rows are sorted by key, then by their first id."""
    key, state = None, sha256()
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if own != key:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = own, sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends": pa.array([e for _, e in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [state.hexdigest()]})


def merge_edges(edges: DataFrame) -> DataFrame:
    """One row for each node that lies on the edge of a trie, from what all tries know of it."""
    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.first("length").alias("length"),
        *(F.sum(c).alias(c) for c in added), F.count("*").alias("tries"),
        F.count_if(F.col("n_children") == 0).alias("seen_childless"), F.min(F.when(F.col("last"), F.col("trie"))).alias("home"),
    )
    twice = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.sum(F.col("tries") - 1).alias("twice"))
    merged = merged.join(twice, "key", "left").withColumn("n_children", F.col("n_children") - F.coalesce("twice", F.lit(0)))
    # what each trie counted for itself is put right once, on one path that the node shares with all nodes above it
    wrong = merged.where("home is not null").select(
        "key", F.col("home").alias("trie"), ((F.col("n_children") == 0).cast("long") - F.col("seen_childless")).alias("leaves"),
        ((F.col("tries") - 1) * F.col("length")).alias("saved"),
    )
    path = edges.where("last").select("key", "trie", "depth").join(wrong, ["key", "trie"], "left")
    below = Window.partitionBy("trie").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    right = path.select("key", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"))
    right = right.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    return merged.join(right, "key", "left").withColumns({
        "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)), "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
    })


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation (role and text of its first turns), from the empty one on.

    ``conv_id`` is the least id of the conversations that begin so, ``depth`` their shared turns, ``parent_conv_id`` the
    ``conv_id`` of the beginning one turn shorter, ``n_convs`` the number of conversations, ``n_children`` how many ways they
    go on, ``n_leaves`` the ends of the tree below, ``saved_tokens`` the characters that need not be stored or computed again
    when shared beginnings are kept once, and ``ends_sha256`` the digest of the ids of conversations that end here.

    Turns go by number, null first; those of equal number by role, then in a fixed order that depends on their text.  A null role or text is empty; rows without a conversation's id are left
    out.  ``conversations`` may list ids without turns.  Other columns are ignored.  One conversation's turns must fit into a
    task as digests of 16 bytes.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))
    # equal turns in another order would be another conversation, so ties go by content
    hashed = rows.select("conv_id", F.struct("turn", "role", digest.alias("digest"), F.length("text").cast("long").alias("length")).alias("t"))
    lists = hashed.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["length"].alias("length"))).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        lists = ids.join(lists, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.expr("cast(array() as array<struct<digest: binary, length: bigint>>)")))
    found = stored(lists.select("conv_id", "turns").orderBy("turns", "conv_id").mapInArrow(build_tries, NODES), "conversation-tries")

    nodes = found.where("ids is null")
    edges = merge_edges(nodes.where("key is not null"))
    ends = found.where("ids is not null").repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ids").mapInArrow(digest_lists, "key binary, ends string")
    edges = stored(edges.join(ends, "key", "left").select("key", "parent_key", "conv_id", "depth", *RESULT[3:], "ends"), "shared-nodes")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    below_edge = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(edges, allowMissingColumns=True)
    columns = [*RESULT, F.coalesce("ends", F.lit(sha256().hexdigest())).alias("ends_sha256")]
    return inner.where("parent_key is null").select(columns).unionByName(below_edge.drop("parent_conv_id").join(parents, "parent_key", "left").select(columns))
