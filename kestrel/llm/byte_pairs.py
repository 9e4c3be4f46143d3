"""Token counts of byte-level BPE vocabularies, without producing any token.

Merging always joins the adjacent pair of least rank, so a word has as many
tokens as it has bytes, less the merges that apply to it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: How the vocabulary's words are split off before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Letters and numbers, by first and last code point, that the tokenizers library still takes for other signs: they are newer than its tables.
NEW_LETTERS = (
    "558-558 58B-58C 88F-88F C5C-C5C CDC-CDC 208F-208F 209D-209F A7CE-A7CF A7D2-A7D2 A7D4-A7D4 A7DD-A7DD A7E2-A7E2 A7F1-A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A-11B0A 11DB0-11DDB 11DE0-11DE9 11DF1-11DF1 1246F-1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168-1B168 "
    "1D6A6-1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF "
    "2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
#: Words whose counts a worker remembers; when full it starts over.
REMEMBERED_WORDS = 1_000_000


def word_pattern_with_new_letters() -> str:
    """``WORD_PATTERN`` with the new letters among the other signs; slower, as it looks at many ranges."""
    new = "".join("-".join(f"\\U{int(x, 16):08x}" for x in pair.split("-")) for pair in NEW_LETTERS.split())
    pattern = WORD_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{new}])")
    return pattern.replace(r"?\p{L}", rf"?[^\P{{L}}{new}]").replace(r"?\p{N}", rf"?[^\P{{N}}{new}]")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> str:
    """The parts of a tokenizer file that counting needs, as JSON text; other kinds of tokenizer are refused."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec["pre_tokenizer"] or {}
    plain = not (spec["normalizer"] or model.get("ignore_merges") or model.get("dropout") or splitter.get("add_prefix_space"))
    if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in text around them")
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return json.dumps({"merges": merges, "added": [t["content"] for t in spec["added_tokens"]]})


class TokenCounter(dict):
    """Counts by word, filled on demand."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        numbers = {letter: value for letter, value in letters.items()}
        #: (left << 32 | right) of each pair that merges, with its rank and the number of what it becomes
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(spec["merges"]):
            joined = numbers.setdefault(left + right, len(numbers))
            self.merges[numbers[left] << 32 | numbers[right]] = rank, joined
        self.words = regex.compile(WORD_PATTERN).findall
        self.words_with_new_letters = regex.compile(word_pattern_with_new_letters()).findall
        self.may_have_new_letters = re.compile(f"[\\u{int(NEW_LETTERS[:3], 16):04x}-\U0010ffff]").search
        added = sorted(spec["added"], key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merged_length(word.encode())
        return count

    def merged_length(self, word: bytes) -> int:
        """Symbols left when no pair merges any more; ``after`` and ``before`` link the symbols still there."""
        merges, size = self.merges, len(word)
        symbols = list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for at in range(size - 1):
            pair = symbols[at] << 32 | symbols[at + 1]
            if pair in merges:
                heap.append((merges[pair][0], at, pair))
        heapify(heap)
        count = size
        while heap:
            _, at, pair = heappop(heap)
            right = after[at]
            if right >= size or symbols[at] << 32 | symbols[right] != pair:
                continue  # one of the two has merged since
            symbols[at] = merges[pair][1]
            symbols[right] = -1
            end = after[at] = after[right]
            count -= 1
            if end < size:
                before[end] = at
                pair = symbols[at] << 32 | symbols[end]
                if pair in merges:
                    heappush(heap, (merges[pair][0], at, pair))
            start = before[at]
            if start >= 0:
                pair = symbols[start] << 32 | symbols[at]
                if pair in merges:
                    heappush(heap, (merges[pair][0], start, pair))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's string in it is one token."""
        words = self.words_with_new_letters if self.may_have_new_letters(text) else self.words
        if self.added is None or not self.added.search(text):
            return sum(map(self.__getitem__, words(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, words(part))) for part in parts)


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


COUNTS = "doc_id long, n_bytes long, n_tokens long"


def count_batches(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    counter = token_counter(vocabulary)
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": [len(x.encode()) for x in texts],
            "n_tokens": [counter.count(x) for x in texts],
        })


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Whole texts are counted, as the tokenizers library would encode them without
    adding special tokens.  A null text is empty; ids may be null or repeat; other
    columns are ignored.  The file is read once, where the query is planned.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    counted = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: count_batches(batches, vocabulary), COUNTS
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, to plan context lengths and training budgets."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
