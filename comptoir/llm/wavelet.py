"""Token ids of a corpus in wavelet-matrix shards.

A shard holds the ids of a run of documents as one compressed file: a bit-plane per id bit, from
the highest down, each in the order that the planes above it have sorted the ids into. Rank and
select on the planes answer, without unpacking the ids, which token stands at a place, how often
a token occurs before a place, and where it occurs. Spark writes the shards as binary values of
a Parquet table, so a rerun task or a lost executor never leaves half a file.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.words import owners, slices, split_words
from comptoir.session import run_folder
from comptoir.sources.tables import read_table

#: Ids after which a shard is closed; a document is never split.
SHARD_TOKENS = 1 << 19
#: Distinct words whose ids a task's process remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
#: Words that the tokenizer gets as one text: a call for each word costs more than the word itself.
RUN_WORDS = 32

SHARD_SCHEMA = "part int, before long, n_tokens long, doc_ids array<long>, data binary"
_HEAD = struct.Struct("<4sBxxxqq")
_MAGIC = b"WVM1"


class _Plane:
    """Bits with rank and select."""

    def __init__(self, packed: bytes, size: int):
        self.words = np.frombuffer(packed.ljust(-(-size // 64) * 8 + 8, b"\0"), "<u8")
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.size = size
        self.zeros = size - int(self.ones[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[places >> 6] + np.bitwise_count(self.words[places >> 6] & below)

    def select(self, numbers: np.ndarray, bit: int) -> np.ndarray:
        """Place of the one (or zero) with each number, counted from 0."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, numbers, side="right") - 1
        found = self.words[word] if bit else ~self.words[word]
        bits = np.unpackbits(np.ascontiguousarray(found).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) == (numbers - before[word] + 1)[:, None], axis=1)


class TokenShard:
    """The ids of a run of documents, read from one shard file."""

    def __init__(self, data: bytes):
        magic, self.depth, self.size, n_docs = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        at, parts = _HEAD.size, []
        for _ in range(self.depth + 1):
            (length,) = struct.unpack_from("<q", data, at)
            parts.append(memoryview(data)[at + 8 : at + 8 + length])
            at += 8 + length
        self.starts = np.frombuffer(_unpack(parts[0], 8 * (n_docs + 1)), "<i8")
        self._parts, self._planes = parts[1:], {}

    def __len__(self) -> int:
        return self.size

    def _plane(self, level: int) -> _Plane:
        if level not in self._planes:
            self._planes[level] = _Plane(_unpack(self._parts[level], -(-self.size // 8)), self.size)
        return self._planes[level]

    def access(self, places: Iterable[int]) -> np.ndarray:
        """Ids at the given places."""
        places = np.asarray(places, np.int64)
        ids = np.zeros(len(places), np.int64)
        for level in range(self.depth):
            plane = self._plane(level)
            bit, ones = plane.at(places), plane.rank(places)
            ids = ids * 2 + bit
            places = np.where(bit, plane.zeros + ones, places - ones)
        return ids

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` stand below the last plane."""
        if token < 0 or token >> self.depth:
            return 0, 0
        ends = np.array([0, stop], np.int64)
        for level in range(self.depth):
            plane = self._plane(level)
            ones = plane.rank(ends)
            ends = plane.zeros + ones if token >> (self.depth - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of ``token``, or those before the place ``stop``."""
        low, high = self._range(token, self.size if stop is None else stop)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        places = np.arange(*self._range(token, self.size))
        for level in reversed(range(self.depth)):
            plane, bit = self._plane(level), token >> (self.depth - 1 - level) & 1
            places = plane.select(places - plane.zeros * bit, bit)
        return places

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint16 if self.depth <= 16 else np.uint32)
        for level in reversed(range(self.depth)):
            bits = self._plane(level).bits()
            above = np.empty_like(ids)
            zeros = self._planes.pop(level).zeros
            above[np.flatnonzero(~bits)] = ids[:zeros]
            above[np.flatnonzero(bits)] = ids[zeros:] | ids.dtype.type(1 << (self.depth - 1 - level))
            ids = above
        return ids


def _pack(data: np.ndarray) -> bytes:
    packed = pa.compress(data.tobytes(), "zstd", asbytes=True)
    return struct.pack("<q", len(packed)) + packed


def _unpack(packed: memoryview, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True)


def write_shard(ids: np.ndarray, starts: np.ndarray, depth: int) -> bytes:
    """Shard file of ``ids`` below ``2 ** depth``; document ``i`` has ``ids[starts[i]:starts[i + 1]]``."""
    parts = [_HEAD.pack(_MAGIC, depth, len(ids), len(starts) - 1), _pack(np.asarray(starts, "<i8"))]
    ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
    for level in range(depth):
        bits = (ids >> (depth - 1 - level) & 1).astype(bool)
        parts.append(_pack(np.packbits(bits, bitorder="little")))
        ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
    return b"".join(parts)


class _WordEncoder:
    """Ids of whole texts from the ids of their words.

    Meant for tokenizers that drop white space and never join text across it: the ids of a text
    are then those of its words in a row, and each distinct word is encoded once.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.depth = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.known, self.pool, self.ends = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has: a run's ids are cut where each word's first character begins."""
        found, sizes = [np.zeros(0, np.uint32)], []
        runs = [words[i : i + RUN_WORDS] for i in range(0, len(words), RUN_WORDS)]
        for run, whole in zip(runs, self.tokenizer.encode_batch([" ".join(r) for r in runs], add_special_tokens=False), strict=True):
            ids = whole.ids
            edges = [*map(whole.char_to_token, accumulate((len(w) + 1 for w in run[:-1]), initial=0)), len(ids)]
            if edges[0] != 0 or None in edges:  # the tokenizer drops the beginning of a word
                single = [x.ids for x in self.tokenizer.encode_batch_fast(run, add_special_tokens=False)]
                ids, edges = list(chain.from_iterable(single)), [*accumulate(map(len, single), initial=0)]
            found.append(np.array(ids, np.uint32))
            sizes += map(sub, edges[1:], edges)
        return np.concatenate(found), np.array(sizes, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` after each, and where each text starts."""
        codes, starts, words = split_words(texts)
        words = words.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        if new := [w for w in words if w not in self.known]:
            ids, sizes = self._encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.pool = np.concatenate([self.pool, ids])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        first, sizes = self.ends[at][codes], np.diff(self.ends)[at][codes]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(stops[-1]) + np.repeat(first - stops[:-1], sizes)
        doc_stops = stops[starts]
        return np.insert(self.pool[places], doc_stops[1:], end_id), doc_stops + np.arange(len(doc_stops))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _WordEncoder:
    return _WordEncoder(tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write their shards to ``path``.

    Each document's ids end with ``end_id``; a null or empty text has that id alone. Rows with
    equal doc_id are all written, ordered by text; null doc_ids come first. Other columns are
    not read. The tokenizer must drop white space. Documents are dealt out by ranges of doc_id,
    so each task writes a run of consecutive documents and holds one shard at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, list]] = []

        def close() -> pa.RecordBatch:
            nonlocal before
            ids = np.concatenate([x[0] for x in held])
            sizes = np.concatenate([np.diff(x[1]) for x in held])
            data = write_shard(ids, np.concatenate([[0], np.cumsum(sizes)]), encoder.depth)
            row = [[part], [before], [len(ids)], [[d for x in held for d in x[2]]], [data]]
            before += len(ids)
            held.clear()
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, types, strict=True)], names=names)

        names = ["part", "before", "n_tokens", "doc_ids", "data"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for rows in slices(batch, max_bytes=2 * shard_tokens):
                held.append((*encoder.encode(rows["text"], end_id), rows["doc_id"].to_pylist()))
                if sum(len(x[0]) for x in held) >= shard_tokens:
                    yield close()
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at ``path`` with ``start``, the ids of all documents before the shard's first."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # one row per writing task, so the running sum over all of them stays small
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("part_start"))
    return shards.join(parts, "part").select((F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "doc_ids", "data")


def document_digests(shards: DataFrame) -> DataFrame:
    """Per document of ``shards``: doc_id, start, n_tokens and the crc32 of its ids as 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, data in zip(batch["start"].to_pylist(), batch["doc_ids"], batch["data"], strict=True):
                shard = TokenShard(data.as_py())
                ids, starts = memoryview(shard.tokens().astype("<u4")).cast("B"), shard.starts
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                columns = [doc_ids.values, pa.array(start + starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("start", "doc_ids", "data").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of ``token``: doc_id and its place in the document, read from the bit-planes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, data in zip(batch["doc_ids"], batch["data"], strict=True):
                shard = TokenShard(data.as_py())
                places = shard.occurrences(token)
                row = owners(shard.starts)[places]
                yield pa.record_batch([doc_ids.values.take(pa.array(row)), pa.array(places - shard.starts[row])], names=["doc_id", "place"])

    return shards.select("doc_ids", "data").mapInArrow(find, "doc_id long, place long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token shards and return each document's place, size and checksum in them."""
    path = run_folder(spark, "token-shards")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return document_digests(read_shards(spark, path))
