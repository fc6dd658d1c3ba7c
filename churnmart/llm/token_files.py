"""Token ids of documents in compact binary files that answer look-ups without being unpacked."""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from churnmart.llm.frames import read_table
from churnmart.llm.words import span_hasher, text_slices
from churnmart.session import scratch_path

#: Ids of one shard; a longer document makes a longer shard.
SHARD_TOKENS = 2_000_000
#: The id that ends each document.
END_ID = 0
MAGIC = b"WMTOKENS"
#: Magic, shard's part and number in it, documents, ids, bit-planes.
HEADER = "<8sqqqqq"
#: Bits for which one running count of ones is stored.
RANK_BITS = 512


class WaveletMatrix:
    """A sequence of ids as bit-planes, from the highest bit to the lowest.

    After each plane the ids are dealt anew: those with a 0 first, then those
    with a 1, both in their old order. Running counts of ones let a position
    be followed from plane to plane.
    """

    def __init__(self, length: int, planes: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, counts, rest = [], [], ids
        for level in range(bits - 1, -1, -1):
            ones = (rest >> rest.dtype.type(level)) & rest.dtype.type(1) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            counts.append(cls._running(planes[-1]))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes, counts)

    @staticmethod
    def _running(plane: np.ndarray) -> np.ndarray:
        """Ones before each block of RANK_BITS, and in all."""
        wide = np.zeros(-(-len(plane) * 8 // RANK_BITS) * RANK_BITS // 8, np.uint8)
        wide[:len(plane)] = plane
        each = np.bitwise_count(wide).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.uint32)
        return np.append(np.uint32(0), np.cumsum(each, dtype=np.uint32))

    def ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block, plane = at // RANK_BITS, self.planes[level]
        start = block * RANK_BITS // 8
        count = int(self.counts[level][block]) + int(np.bitwise_count(plane[start:at // 8]).sum())
        return count + (int(plane[at // 8]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> at % 8 & 1
            ones = self.ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value * 2 + bit
        return value

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        """Where the token's occurrences in [low, high) stand after the last plane."""
        for level in range(len(self.planes)):
            a, b = self.ones(level, low), self.ones(level, high)
            one = token >> (len(self.planes) - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """Occurrences of a token in [low, high)."""
        if token >> len(self.planes):
            return 0
        a, b = self._range(token, low, self.length if high is None else high)
        return b - a

    def select(self, token: int, number: int) -> int:
        """The position of the token's occurrence ``number`` (from 0)."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        at = self._range(token, 0, self.length)[0] + number
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted, low, high = at - self.zeros[level] * one, 0, self.length
            while high - low > 1:  # the last position with ``wanted`` such bits before it
                middle = (low + high) // 2
                before = self.ones(level, middle)
                low, high = (middle, high) if (before if one else middle - before) <= wanted else (low, middle)
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            back = np.empty_like(ids)
            back[~ones] = ids[:self.zeros[level]]
            back[ones] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = back
        return ids


def pack_shard(part: int, number: int, docs: list[int | None], lengths: np.ndarray, ids: np.ndarray, bits: int) -> bytes:
    """One shard's file: header, document ids, which of them are null, lengths, then each plane and its counts."""
    matrix = WaveletMatrix.build(ids, bits)
    known = np.array([d is not None for d in docs], np.uint8)
    pieces = [struct.pack(HEADER, MAGIC, part, number, len(docs), len(ids), bits),
              np.array([d or 0 for d in docs], "<i8").tobytes(), known.tobytes(), lengths.astype("<i8").tobytes()]
    for plane, counts in zip(matrix.planes, matrix.counts):
        pieces += [counts.astype("<u4").tobytes(), plane.tobytes()]
    return b"".join(pieces)


def open_shard(data: bytes) -> tuple[int, int, list[int | None], np.ndarray, WaveletMatrix]:
    """Part, number, document ids, lengths in ids, and the ids of a shard's file."""
    magic, part, number, docs, length, bits = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = struct.calcsize(HEADER)

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    keys, known, lengths = take("<i8", docs), take("u1", docs), take("<i8", docs)
    planes, counts = [], []
    for _ in range(bits):
        size = -(-length // 8)
        counts.append(take("<u4", -(-size * 8 // RANK_BITS) + 1))
        planes.append(take("u1", size))
    return part, number, [k if f else None for k, f in zip(keys.tolist(), known)], lengths, WaveletMatrix(
        length, planes, counts)


class Encoder:
    """Token ids of whole texts. Each distinct piece is encoded once and then looked up.

    Texts are cut where the byte-level vocabularies always start a new piece,
    so the ids are those of the whole text: before white space, after a single
    line end, and between letters, digits and other signs, except within the
    name of a special token and after an apostrophe. Of the characters beyond
    ASCII, only the accented letters of U+00C0 to U+00FF are told apart.
    """

    MOST_WORDS = 200_000  # then the words start anew, which bounds memory

    def __init__(self, model: str, plain_names: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = plain_names
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [] if plain_names else [token.content.encode() for token in added]
        # 0 for white space, then digits, letters and other signs; 4 for bytes beyond ASCII.
        self.kinds = np.array([4 if b > 127 else 0 if chr(b).isspace() else 1 if chr(b).isdigit() else 2 if chr(b).isalpha() else 3
                               for b in range(256)], np.uint8)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in signs]
        # Byte-level vocabularies write each byte as a letter: printable ones as they are, the others from 256 on.
        self.letters = {b: chr(b) for b in signs} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.starts, self.ids, self.used = array("q", [0]), np.empty(1 << 16, np.uint32), 0

    def _encode(self, word: bytes) -> list[int]:
        text = word.decode()
        bare = text.removeprefix(" ")
        if bare.isalpha() or bare.isdecimal():  # one piece, which needs no further cutting
            return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word)))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _cuts(self, part: np.ndarray) -> np.ndarray:
        """Where a new piece starts in any case: True for its first byte."""
        kinds, cut = self.kinds[part], np.zeros(len(part) + 1, bool)
        accented = np.flatnonzero((part[:-1] == 0xC3) & (part[1:] != 0x97) & (part[1:] != 0xB7))
        kinds[accented] = kinds[accented + 1] = 2
        before, after = kinds[:-1], kinds[1:]
        known = (before > 0) & (before < 4)
        cut[1:-1] = known & (after < 4) & (before != after) & ~((part[:-1] == ord("'")) & (after == 2))
        # Other signs that can't be white space, which starts with these bytes.
        other = kinds == 4
        other[1:] &= part[:-1] != 0xC2
        other[2:] &= (part[:-2] < 0xE1) | (part[:-2] > 0xE3)
        cut[1:-1] |= other[:-1] & (after == 0)
        cut[2:-1] |= known[:-1] & (part[1:-1] == ord("\n")) & (after[1:] > 0) & (after[1:] < 4)
        raw = part.tobytes() if self.names else b""
        for name in self.names:
            at = raw.find(name)
            while at >= 0:
                cut[at + 1:at + len(name)] = False
                at = raw.find(name, at + len(name))
        return cut

    def encode(self, part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts part[bounds[i]:bounds[i + 1]], each with END_ID after it, and their numbers of ids."""
        cut = self._cuts(part)
        full = bounds[:-1][bounds[:-1] < bounds[1:]]
        cut[full] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(part)) if len(starts) else starts
        hashes, first, inverse = np.unique(span_hasher(part)(starts, ends), return_index=True, return_inverse=True)
        if len(self.places) > self.MOST_WORDS:
            self.clear()
        places, raw = np.empty(len(hashes), np.int64), part.tobytes()
        for i, key in enumerate(hashes.tolist()):
            place = self.places.get(key)
            if place is None:
                found = self._encode(raw[starts[first[i]]:ends[first[i]]])
                if self.used + len(found) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.empty(len(self.ids) + len(found), np.uint32)])
                self.ids[self.used:self.used + len(found)] = found
                self.used += len(found)
                place = self.places[key] = len(self.starts) - 1
                self.starts.append(self.used)
            places[i] = place
        known = np.array(self.starts)  # a copy, as the array still grows
        sizes = np.diff(known)[places[inverse]]
        # Each word's ids go behind those before it, and one place is left after each text for its end.
        rows = np.searchsorted(bounds, starts, "right") - 1
        before = np.append(0, np.cumsum(sizes))
        counts = np.diff(before[np.searchsorted(starts, bounds)]) + 1
        out = np.full(int(counts.sum()), END_ID, np.uint32)
        steps = np.arange(before[-1])
        source = np.repeat(known[places[inverse]] - before[:-1], sizes) + steps
        out[np.repeat(rows, sizes) + steps] = self.ids[source]
        return out, counts


_encoders: dict[tuple[int, bool], Encoder] = {}


def worker_encoder(model: str, plain_names: bool) -> Encoder:
    """This process's encoder; workers live on from task to task, and so do the words they know."""
    key = zlib.crc32(model.encode()), plain_names
    if key not in _encoders:
        _encoders[key] = Encoder(model, plain_names)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS, plain_names: bool = False) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) as token files under ``path``.

    Files are ordered by ascending doc_id, nulls first; equal ids stand next to
    each other in the order of their texts' hashes. A null or empty text is its
    end id alone. ``tokenizer`` is the file of a byte-level vocabulary. The name
    of a special token in a text becomes that token, as the tokenizer has it;
    with ``plain_names`` it is ordinary text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = worker_encoder(model.value, plain_names), TaskContext.get().partitionId(), 0
        kind = np.uint16 if encoder.bits <= 16 else np.uint32
        keys, lengths, ids, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            data = pack_shard(part, number, keys, np.concatenate(lengths), np.concatenate(ids), encoder.bits)
            return pa.record_batch([pa.array([data], pa.binary())], ["file"])

        for batch in batches:
            for first, last, text, bounds in text_slices(batch.column(1)):
                found, counts = encoder.encode(text, bounds)
                keys += batch.column(0)[first:last].to_pylist()
                lengths.append(counts)
                ids.append(found.astype(kind))
                held += len(found)
                if held >= shard_tokens:
                    yield packed()
                    keys, lengths, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield packed()

    dealt = docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", F.xxhash64("text"))
    dealt = dealt.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    # The text writer stores the bytes as they are, followed by one line end, which readers of a file skip.
    files = dealt.mapInArrow(shards, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files, in their order: doc_id, start, n_tokens, ids_crc32."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "number", "doc_id", "offset", "n_tokens", "ids_crc32"]
        for batch in batches:
            for content in batch.column(0):
                part, number, keys, lengths, matrix = open_shard(content.as_buffer())
                ids, ends = matrix.decode().astype("<u4"), np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.record_batch([pa.array([part] * len(keys), pa.int64()), pa.array([number] * len(keys), pa.int64()),
                                       pa.array(keys, pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                                       pa.array(sums, pa.int64())], names)

    files = spark.read.format("binaryFile").load(path)
    docs = files.select("content").mapInArrow(
        documents, "part long, number long, doc_id long, offset long, n_tokens long, ids_crc32 long")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [struct.unpack_from(HEADER, c.as_buffer()) for c in batch.column(0)]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 4)], ["part", "number", "ids"])

    shards = files.select("content").mapInArrow(heads, "part long, number long, ids long")
    # Two levels of sums: of the shards of a part, and of the parts.
    ahead = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(ahead(Window.orderBy("part"))), F.lit(0)).alias("before"))
    starts = shards.withColumn("inside", F.coalesce(F.sum("ids").over(
        ahead(Window.partitionBy("part").orderBy("number"))), F.lit(0))).join(parts, "part").select(
        "part", "number", (F.col("before") + F.col("inside")).alias("before"))
    return docs.join(F.broadcast(starts), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and list the documents as read back from them."""
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = out or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, file)
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of ``documents`` in its token file: where its ids start, how many, and their checksum."""
    return tokenize_documents(read_table(spark, folder, "documents"))
