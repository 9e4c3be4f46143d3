"""Token ids of whole texts from the tokenizers library, which is asked once for each word.

Vocabularies that drop white space give a word the same ids wherever it stands.  Each worker
remembers the ids of the words it has met in a table of fixed size.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tokenizers

from kestrel.llm.text_arrays import BYTE_VALUES, IS_SEPARATOR, RangeHasher, runs_outside, take_ranges

#: How such vocabularies split texts: runs of letters, single digits and runs of other signs, all without white space.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Places for remembered words, and the ids kept for them; when these are full, a worker starts over.
PLACES_BITS = 21
REMEMBERED_IDS = 6_000_000

IS_ASCII_LETTER = np.zeros(256, bool)
IS_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
ENDS_CLAUSE = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


def other_than_letters(data: np.ndarray) -> np.ndarray:
    """Bytes that don't belong to a letter of A-Z, a-z or U+00C0 to U+00FF."""
    before = np.concatenate([[0], data[:-1]])
    after_c3 = (before == 0xC3) & (data >= 0x80) & (data != 0x97) & (data != 0xB7)  # these two are the signs for times and divided
    return ~(IS_ASCII_LETTER[data] | (data == 0xC3) | after_c3)


class TextEncoder:
    """Ids of texts under one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer: str):
        self.library = tokenizers.Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(tokenizer)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        normal = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (
            normal == ["NFC", "Replace", "Lowercase"] and len(steps) == 2 and steps[1]["type"] == "ByteLevel"
            and steps[0].get("pattern") == {"Regex": LETTERS_APART} and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"])
        )
        if self.by_word:
            # composing and splitting leave plain letters as they are, so these need the other steps only
            self.for_letters = tokenizers.Tokenizer.from_str(json.dumps(spec | {"normalizer": {"type": "Lowercase"}, "pre_tokenizer": steps[1]}))
            self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(1 << PLACES_BITS, np.uint64)
        self.start = np.zeros(1 << PLACES_BITS, np.int32)
        self.size = np.zeros(1 << PLACES_BITS, np.int32)
        self.ids, self.used = np.zeros(REMEMBERED_IDS, np.uint32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and how many each text has."""
        if not self.by_word:
            texts = [x.decode() for x in take_ranges(data, offsets[:-1], offsets[1:]).to_pylist()]
            found = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        starts, ends, first = self.words(data, offsets)
        keys = RangeHasher(BYTE_VALUES[data]).ranges(starts, ends) | np.uint64(1)
        start, size = self.look_up(keys, data, starts, ends)
        places = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - places[:-1], size) + np.arange(places[-1])]
        return ids, np.diff(places[first])

    @staticmethod
    def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words between white space, with the signs that follow a letter cut off."""
        starts, ends, _ = runs_outside(IS_SEPARATOR[data], offsets)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ENDS_CLAUSE[data[1:]] & IS_ASCII_LETTER[data[:-1]]
        cut[offsets] = False
        cuts = np.flatnonzero(cut)
        starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (starts, ends))
        return starts, ends, np.searchsorted(starts, offsets)

    def look_up(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start, and their number; unknown words are encoded first."""
        place = (keys >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != keys)
        place[missed] = (keys[missed] >> np.uint64(8)).astype(np.int64) & ((1 << PLACES_BITS) - 1)  # the second place of a word
        missed = missed[self.keys[place[missed]] != keys[missed]]
        start, size = self.start[place].astype(np.int64), self.size[place].astype(np.int64)
        if len(missed):
            new, at, number = np.unique(keys[missed], return_index=True, return_inverse=True)
            at = missed[at]
            ids, sizes = self.encode_words(data, starts[at], ends[at])
            if self.used + len(ids) > len(self.ids) and self.used:
                self.forget()
                return self.look_up(keys, data, starts, ends)
            if len(ids) > len(self.ids):  # a single block of long words
                self.ids = np.zeros(len(ids), np.uint32)
            begin = self.used + np.concatenate([[0], np.cumsum(sizes)[:-1]])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            start[missed], size[missed] = begin[number], sizes[number]
            home = (new >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
            taken = self.keys[home] != 0
            home[taken] = (new[taken] >> np.uint64(8)).astype(np.int64) & ((1 << PLACES_BITS) - 1)
            home, last = np.unique(home, return_index=True)  # of words that share a place one is remembered
            self.keys[home], self.start[home], self.size[home] = new[last], begin[last], sizes[last]
        return start, size

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = take_ranges(data, starts, ends)
        others = np.concatenate([[0], np.cumsum(other_than_letters(data))])
        plain = others[ends] == others[starts]
        found: list[list[int]] = [[]] * len(words)
        for library, own in ((self.for_letters, np.flatnonzero(plain)), (self.library, np.flatnonzero(~plain))):
            texts = [x.decode() for x in words.take(own).to_pylist()]
            for i, encoded in zip(own.tolist(), library.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)
