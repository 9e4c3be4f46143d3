"""SentencePiece encoding and decoding as a Viterbi search over many words at once.

Distinct words of equal length advance together, one character at a time.  All
pieces that may end at the character are found by probing the sorted hashes of
the vocabulary with hashes of substrings.  The best of them is kept with a
pointer back to where it starts.

The vocabularies are trained by merging pairs.  A path is therefore only
open where merging would leave its neighbouring pieces apart, which makes the
best path the very encoding that merging gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from kestrel.llm.text_arrays import KnownHashes, mix
from kestrel.sources.tables import read_table

SPACE = "▁"
#: Memory for the encoded words that a worker keeps, whole lines in scripts without spaces; when full it starts over.
REMEMBERED_BYTES = 200_000_000
#: What an entry of the word table takes beside the word and its pieces.
ENTRY_BYTES = 90
BATCH_WORDS = 4_096
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_STEP = np.uint64(0x100000001B3)


def merge_pieces(symbols: list[str], scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Join the neighbours with the best joint score, leftmost first, until none can; with the last two joined."""
    last = None
    while True:
        at = max(range(len(symbols) - 1), key=lambda i: (scores.get(symbols[i] + symbols[i + 1], -np.inf), -i), default=None)
        if at is None or symbols[at] + symbols[at + 1] not in scores:
            return symbols, last
        last = symbols[at], symbols[at + 1]
        symbols = [*symbols[:at], "".join(last), *symbols[at + 2 :]]


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of equally long rows of code points."""
    out = np.zeros(codes.shape[:-1], np.uint64)
    for at in range(codes.shape[-1]):
        out = out * _STEP + codes[..., at].astype(np.uint64) + np.uint64(1)
    return mix(out)


class PieceModel:
    """A vocabulary as arrays: sorted hashes of its pieces, and how each piece was merged."""

    def __init__(self, serialized: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        if trainer.model_type != trainer.BPE or norm.precompiled_charsmap or norm.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("only merged (BPE) vocabularies that leave texts unchanged are supported")
        self.prefix = " " if norm.add_dummy_prefix else ""
        kinds = [p.type for p in spec.pieces]
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or kinds.count(_BYTE) != 256:
            raise ValueError("the vocabulary needs a piece for each byte and no pieces of its user's own")
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces)}
        self.byte_ids = np.array([self.ids[f"<0x{b:02X}>"] for b in range(256)], np.int32)
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("a piece spans several words")
        #: characters that no piece joins to others part words, beside spaces
        self.words = regex.compile(" *[^ ]+| +" if any("\n" in p for p in self.scores) else " *[^ \n]+| +|\n").findall

        # pieces are numbered by rank; letters come first, as nothing merges into them
        joined = sorted((p for p in self.scores if len(p) > 1 and p.strip(SPACE)), key=lambda p: -self.scores[p])
        letters = sorted({c for p in joined for c in p} | {p for p in self.scores if len(p) == 1})
        merged = [(p, parts) for p in joined if (result := merge_pieces(list(p), self.scores))[0] == [p] and (parts := result[1])]
        self.pieces = letters + [p for p, _ in merged]
        rank = {p: i for i, p in enumerate(self.pieces)}
        self.n_letters = len(letters)
        self.left, self.right = (np.array([*range(len(letters)), *(rank[parts[k]] for _, parts in merged)]) for k in (0, 1))
        pairs = self.left[len(letters) :] * len(self.pieces) + self.right[len(letters) :]
        order = np.argsort(pairs)
        self.pairs, self.pair_rank = pairs[order], order + len(letters)
        self.piece_ids = np.array([self.ids.get(p, -1) for p in self.pieces], np.int32)
        self.longest = max(map(len, self.pieces))
        self.steps = np.multiply.accumulate(np.append(np.uint64(1), np.full(self.longest, _STEP)))
        hashes = np.concatenate([_hash(np.array([[ord(c) for c in p] for p in group])) for _, group in groupby(self.pieces, len)])
        self.by_hash = np.argsort(hashes)
        self.known = KnownHashes(hashes)
        self.lengths = np.array([len(p) for p in self.pieces])

        contents = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in spec.pieces]
        for value, i in enumerate(self.byte_ids):
            contents[i] = bytes([value])
        self.sizes = np.array([len(c) for c in contents])
        self.contents = np.frombuffer(b"".join(contents), np.uint8)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.remembered: dict[str, bytes] = {}
        self.remembered_bytes = 0

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives those two again.

        The merges inside both are undone, latest first.  At each stage the
        symbols that touch must not have a merge that would have come earlier.
        """
        apart = np.ones(len(left), bool)
        active = np.arange(len(left))
        never = len(self.pieces)
        until_left = until_right = np.full(len(left), never)
        while len(active):
            pair = left * len(self.pieces) + right
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == pair, self.pair_rank[at], never)
            crossed = (rank < until_left) & (rank <= until_right) & (rank < never)
            apart[active[crossed]] = False
            more = ~crossed & (np.maximum(left, right) >= self.n_letters)
            active, left, right, until_left, until_right = (x[more] for x in (active, left, right, until_left, until_right))
            undo_left = left > right
            until_left, until_right = np.where(undo_left, left, until_left), np.where(undo_left, until_right, right)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return apart

    def best_paths(self, codes: np.ndarray) -> np.ndarray:
        """For rows of equally many code points, the piece that ends the best path to each character (-1: unknown)."""
        rows, length = codes.shape
        best = np.full((rows, length + 1), -1)
        reached = np.zeros((rows, length + 1), np.int64)
        for end in range(1, length + 1):
            widths = np.arange(1, min(self.longest, end) + 1)
            hashes = np.zeros((rows, len(widths)), np.uint64)
            running = np.zeros(rows, np.uint64)
            for k in range(len(widths)):
                running = running + (codes[:, end - 1 - k].astype(np.uint64) + np.uint64(1)) * self.steps[k]
                hashes[:, k] = running
            hashes = mix(hashes)
            place, number = self.known.find(hashes.ravel())
            row, k = np.divmod(place, len(widths))
            piece = self.by_hash[number]
            before = best[row, end - widths[k]]
            is_open = np.ones(len(row), bool)
            inner = (end > widths[k]) & (before >= 0)
            is_open[inner] = self.stay_apart(before[inner], piece[inner])
            # the least-merged path is a letter by itself; an open longer piece always beats it
            value = np.full((rows, len(widths)), -1, np.int64)
            value[row[is_open], k[is_open]] = reached[row[is_open], end - widths[k[is_open]]] + widths[k[is_open]]
            found = np.full((rows, len(widths)), -1)
            found[row, k] = piece
            choice = value.argmax(axis=1)
            everyone = np.arange(rows)
            known = value[everyone, choice] >= 0
            best[:, end] = np.where(known, found[everyone, choice], -1)
            reached[:, end] = np.where(known, value[everyone, choice], reached[:, end - 1])
        return best[:, 1:]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece numbers (int32) of words: spaces, then other characters."""
        out: list[bytes] = [b""] * len(words)
        bodies = [w.lstrip(" ") for w in words]
        order = sorted(range(len(words)), key=lambda i: len(bodies[i]))
        for length, same in groupby(order, key=lambda i: len(bodies[i])):
            same = list(same)
            for first in range(0, len(same), BATCH_WORDS):
                part = same[first : first + BATCH_WORDS]
                for spaced, own in groupby(sorted(part, key=lambda i: words[i][:1] == " "), key=lambda i: words[i][:1] == " "):
                    own = list(own)
                    if length:
                        text = "".join(SPACE * spaced + bodies[i] for i in own)
                        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(own), length + spaced)
                        for i, ids in zip(own, self.trace_back(codes)):
                            out[i] = ids if words[i][1:2] != " " else self.with_spaces(len(words[i]) - length, ids)
                    else:
                        for i in own:
                            out[i] = self.spaces(len(words[i]))
        return out

    def trace_back(self, codes: np.ndarray) -> list[bytes]:
        """Follow the pointers of all rows from their ends; unknown characters become bytes."""
        rows, length = codes.shape
        best = self.best_paths(codes)
        on_path = np.zeros((rows, length), bool)
        at = np.full(rows, length - 1)
        live = np.arange(rows)
        while len(live):
            piece = best[live, at[live]]
            on_path[live, at[live]] = True
            at[live] -= np.where(piece < 0, 1, self.lengths[piece])
            live = live[at[live] >= 0]
        numbers = np.where(best >= 0, self.piece_ids[best], -1)
        flat = numbers[on_path].tobytes()
        ends = (4 * np.cumsum(on_path.sum(axis=1))).tolist()
        result = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for row in np.flatnonzero(((numbers < 0) & on_path).any(axis=1)):
            steps = np.flatnonzero(on_path[row])
            parts = [self.byte_ids[list(chr(codes[row, c]).encode())] if numbers[row, c] < 0 else numbers[row, c : c + 1] for c in steps]
            result[row] = np.concatenate(parts).astype(np.int32).tobytes()
        return result

    def with_spaces(self, count: int, ids: bytes) -> bytes:
        """Put the spaces before a word's first one in front; the first one joins them if no piece took it in."""
        if count <= 1:
            return ids
        if ids[:4] == self.spaces(1):
            return self.spaces(count) + ids[4:]
        return self.spaces(count - 1) + ids

    @lru_cache(maxsize=10_000)
    def spaces(self, count: int) -> bytes:
        """Long runs halve the work: merging goes from the left, so full pieces of the longest run come first."""
        longest = max(len(p) for p in self.scores if not p.strip(SPACE))
        full = max(0, count // longest - 2)
        pieces, _ = merge_pieces([SPACE] * (count - full * longest), self.scores)
        return np.array([self.ids[p] for p in [SPACE * longest] * full + pieces], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece numbers (int32) of whole texts; an empty text has none."""
        split = [self.words(self.prefix + text.replace(SPACE, " ")) if text else [] for text in texts]
        known = self.remembered
        new = list({w for words in split for w in words if w not in known})
        if self.remembered_bytes > REMEMBERED_BYTES:
            known.clear()
            self.remembered_bytes = 0
            new = list({w for words in split for w in words})
        found = self.encode_words(new)
        self.remembered_bytes += sum(map(getsizeof, new)) + sum(map(getsizeof, found)) + ENTRY_BYTES * len(new)
        known.update(zip(new, found))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts whose piece numbers lie between the offsets, and where each text begins."""
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        data = self.contents[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
        return data, ends[offsets]


@lru_cache(maxsize=2)
def piece_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


ENCODED = "doc_id long, n_tokens int, token_ids array<int>"
DECODED = "doc_id long, text string"
CHUNK_CHARACTERS = 4_000_000


def _chunks(batches: Iterable[pa.RecordBatch], sizes: str) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a bounded amount of text, or one row."""
    for batch in batches:
        totals = np.cumsum(np.asarray(batch.column(sizes).fill_null(0)))
        first = 0
        while first < batch.num_rows:
            before = totals[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(totals, before + CHUNK_CHARACTERS, side="right")))
            yield batch.slice(first, last - first)
            first = last


def encode_batches(batches: Iterable[pa.RecordBatch], serialized: bytes) -> Iterator[pa.RecordBatch]:
    model = piece_model(serialized)
    for batch in _chunks(batches, "size"):
        encoded = model.encode([x or "" for x in batch.column("text").to_pylist()])
        counts = np.array([len(x) // 4 for x in encoded], np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(counts.sum()), [None, pa.py_buffer(b"".join(encoded))])
        offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": counts, "token_ids": pa.ListArray.from_arrays(offsets, values)})


def decode_batches(batches: Iterable[pa.RecordBatch], serialized: bytes) -> Iterator[pa.RecordBatch]:
    model = piece_model(serialized)
    for batch in _chunks(batches, "size"):
        lists = batch.column("token_ids")
        offsets = np.append(0, np.cumsum(np.asarray(lists.value_lengths().fill_null(0))))
        data, begins = model.decode(lists.flatten().to_numpy(), offsets)
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begins[:-1], begins[1:])]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array([x.removeprefix(model.prefix) for x in texts], pa.string())})


def _read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``doc_id``, ``n_tokens`` and ``token_ids``, the numbers that the sentencepiece library gives.

    Whole texts are encoded, without begin or end marks.  A null or empty text has
    no tokens; ids may be null or repeat; other columns are ignored.
    """
    serialized = _read_model(model_path)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.length(text).alias("size"))
    return texts.mapInArrow(lambda batches: encode_batches(batches, serialized), ENCODED)


def decode(encoded: DataFrame, model_path: str, doc_id: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """The texts (``doc_id``, ``text``) of ``token_ids``; a null or empty list gives an empty text."""
    serialized = _read_model(model_path)
    lists = encoded.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(token_ids).alias("token_ids"), F.size(token_ids).alias("size"))
    return lists.mapInArrow(lambda batches: decode_batches(batches, serialized), DECODED)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the 32k vocabulary of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode(docs, os.path.join(folder, "piece_bpe_32k.model"))


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece numbers, ready to be packed into training sequences."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
