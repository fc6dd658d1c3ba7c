"""Benchmark passages found in documents, also where words were changed, added or left out."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnmart.llm.frames import add_columns, read_table
from churnmart.llm.words import HashIndex, byte_classes, hashed_words, mix, run_hashes

#: A passage is found if its words can be reached with edits of at most this share of the item's words.
EDIT_SHARE = 0.2
#: Edited versions of shorter items are everyday phrases, which prove no leak; such items are searched for verbatim only.
LEAST_WORDS = 8
#: Items that are searched for in one pass over the documents.
ITEMS_A_PASS = 20_000
#: Words around possible passages that are looked at at once.
WORDS_A_STEP = 1 << 20
FOUND = "array<struct<item_id: bigint, edits: int, first_word: int>>"


def _ranges(low: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` on, ``length`` of them, one range after the other."""
    return np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())


def _owned(items: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(words + mix(items.astype(np.uint64)))


@dataclass
class Pieces:
    """Pieces of items that have the same number of words: their hashes in order, and where they stand."""

    there: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


@dataclass
class PassageIndex:
    """Items of a benchmark, cut into pieces by which they are found.

    An item is cut into one piece more than edits are allowed in it. An edit
    changes one piece at most, so every passage within the limit has a whole
    piece of its item, wherever the edits are.
    """

    ids: list[int]
    words: list[np.ndarray]
    most: np.ndarray
    pieces: dict[int, Pieces]
    owned: HashIndex

    @classmethod
    def build(cls, ids: list[int], words: list[np.ndarray], edit_share: float) -> PassageIndex:
        most = np.array([min(int(edit_share * len(w)), len(w) - 1) if len(w) >= LEAST_WORDS else 0 for w in words])
        cut: dict[int, list[tuple[int, int, int]]] = {}
        for item, (text, edits) in enumerate(zip(words, most.tolist())):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                cut.setdefault(b - a, []).append((int(run_hashes(text[a:b], b - a)[0]), item, a))
        pieces = {}
        for size, rows in cut.items():
            keys, items, offsets = zip(*sorted(rows))
            keys = np.array(keys, np.uint64)
            there = np.zeros(1 << 20, bool)
            there[keys >> np.uint64(44)] = True
            pieces[size] = Pieces(there, keys, np.array(items), np.array(offsets))
        owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
        return cls(ids, words, most, pieces, HashIndex(np.unique(_owned(owners, np.concatenate(words)))))

    def windows(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """(row, item, first word, last word + 1) of all windows that have a piece and enough words of an item."""
        found = [np.empty((0, 3), np.int64)]
        for size, piece in self.pieces.items():
            runs = run_hashes(words, size)
            at = np.flatnonzero(piece.there[runs >> np.uint64(44)])
            low = np.searchsorted(piece.keys, runs[at])
            many = np.searchsorted(piece.keys, runs[at], "right") - low
            place, at = _ranges(low, many), np.repeat(at, many)
            row = np.searchsorted(starts, at, "right") - 1
            found.append(np.stack([row, piece.items[place], at - piece.offsets[place]], axis=1))
        row, item, at = np.unique(np.concatenate(found), axis=0).T
        lengths = np.array([len(w) for w in self.words])[item]
        low = np.maximum(starts[row], at - self.most[item])
        high = np.minimum(starts[row + 1], at + lengths + self.most[item])
        enough = np.zeros(len(row), bool)
        step = np.cumsum(high - low) // WORDS_A_STEP
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(step)) + 1):
            size = high[part] - low[part]
            known = self.owned.find(_owned(np.repeat(item[part], size), words[_ranges(low[part], size)])) >= 0
            sums = np.append(0, np.cumsum(known))
            ends = np.cumsum(size)
            enough[part] = sums[ends] - sums[ends - size] >= lengths[part] - self.most[item[part]]
        return np.stack([row, item, low, high], axis=1)[enough]

    def search(self, column: pa.Array) -> list[list[dict]]:
        """For each text, the items found in it, with the fewest edits seen and where."""
        out: list[list[dict]] = []
        for first, last, words, starts in hashed_words(column, byte_classes(punctuation=True), fold=True):
            joined: list[list[int]] = []
            for row, item, low, high in self.windows(words, starts).tolist():
                if joined and joined[-1][:2] == [row, item] and low <= joined[-1][3]:
                    joined[-1][3] = max(high, joined[-1][3])
                else:
                    joined.append([row, item, low, high])
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for row, item, low, high in joined:
                if best.get((row, item), (1, 0))[0] == 0:
                    continue
                edits, at = closest_run(self.words[item], words[low:high])
                if edits <= self.most[item] and edits < best.get((row, item), (edits + 1, 0))[0]:
                    best[row, item] = edits, int(low + at - starts[row])
            texts: list[list[dict]] = [[] for _ in range(last - first)]
            for (row, item), (edits, at) in best.items():
                texts[row].append({"item_id": self.ids[item], "edits": edits, "first_word": at})
            out += texts
        return out


def closest_run(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest words to change, add or leave out to turn ``pattern`` into some run of words of ``text``, and its start."""
    place, text = np.arange(len(text) + 1), text[::-1]
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(pattern[::-1]):
        after = np.append(i + 1, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(after - place) + place
    start = int(row[::-1].argmin())
    return int(row[len(text) - start]), start


def passage_indexes(items: DataFrame, edit_share: float = EDIT_SHARE) -> Iterator[PassageIndex]:
    """Indexes over ``items`` (item_id, text), each of at most ITEMS_A_PASS items, so memory is bounded."""
    named = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    parts = max(1, -(-named.count() // ITEMS_A_PASS))
    for part in range(parts):
        ids, words = [], []
        table = named.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().combine_chunks()
        for column, keys in zip(table.column(1).chunks, table.column(0).chunks):
            for first, last, hashes, starts in hashed_words(column, byte_classes(punctuation=True), fold=True):
                for key, a, b in zip(keys[first:last].to_pylist(), starts[:-1], starts[1:]):
                    if b > a:
                        ids.append(key)
                        words.append(hashes[a:b])
        if ids:
            yield PassageIndex.build(ids, words, edit_share)


def mark_passages(docs: DataFrame, items: DataFrame, column: str = "passages",
                  edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` with an array of the benchmark items that each whole text contains.

    Words are compared without case (Latin letters) and ASCII punctuation. Every
    passage that differs from an item of at least LEAST_WORDS words by edits of
    at most ``edit_share`` of them is found, and each hit is checked by exact
    edit distance, so clean documents stay unmarked. Shorter items are found
    verbatim.
    Null and empty texts contain nothing. Items are taken in blocks, each a
    pass over the documents, so a benchmark of any size fits in memory.
    """
    plain = docs.columns
    for number, index in enumerate(passage_indexes(items, edit_share)):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32())]))
        docs = add_columns(docs, "text", f"_part{number} {FOUND}",
                           lambda c, shared=shared, kind=kind: [pa.array(shared.value.search(c), kind)])
    parts = [c for c in docs.columns if c not in plain]
    every = F.concat(*parts) if parts else F.array().cast(FOUND)
    return docs.select(*plain, every.alias(column))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item in every row of ``documents``: doc_id, item_id, edits, first_word."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("passages"))
