"""Language-model scores by deleted interpolation.

The probability of a word mixes its relative frequency after the word before it, its relative
frequency anywhere and a uniform floor. The weights of the three depend on how often the word
before it occurs; they are learned by expectation-maximisation on documents whose own counts are
deleted from the model. Counts cover all training documents, and every token is scored with exact
counts.

The corpus is cut into blocks of texts. A block asks for the counts of its distinct words and word
pairs in one request per range of their hashes; the task of a range adds up what all blocks
contribute and answers each of them. Words thus travel once per block, packed, not once per
occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.folds import fold
from comptoir.llm.words import hash_words, join_hashes, owners, slices, split_words
from comptoir.sources.tables import read_table, stored

#: Text bytes whose distinct words and pairs one counting task holds.
RANGE_BYTES = 24 << 20
#: Contexts are grouped by the binary logarithm of their frequency.
BUCKETS = 24
#: Steps per doubling in which probabilities are told apart while the weights are learned.
STEPS = 4
#: Weights of pair, word and floor for a context frequency that no deleted document shows.
DEFAULT_WEIGHTS = (0.3, 0.6, 0.1)

_START, _END = np.uint64(0x243F6A8885A308D2), np.uint64(0x13198A2E03707344)
_ONE = np.uint64(1)
_BLOCK = "block long, doc_ids array<long>, roles binary, starts binary, codes binary, words binary"
_ANSWER = "block long, part int, counts binary, rest binary, n_words long"
#: What a document's counts are for: scored only, model, or model and learning the weights.
_SCORED, _MODEL, _DELETED = 0, 1, 2


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte by byte, so that high bytes, mostly equal, take no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, dtype: str) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()


def _blocks(docs: DataFrame, role: Column) -> DataFrame:
    """Texts as numbers: every block has its distinct words' hashes, and its texts as places in these."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch):
                codes, starts, words = split_words(rows["text"], lower=True)
                codes = np.insert(codes.astype(np.uint32), starts[1:], len(words))  # the last word is the end of a text
                hashes = np.append(hash_words(words), _END) & ~_ONE
                row = [[block], [rows["doc_id"].to_pylist()], [rows["role"].to_numpy().astype(np.int8).tobytes()]]
                row += [[_pack(starts + np.arange(len(starts)))], [_pack(codes)], [_pack(hashes)]]
                block += 1
                yield pa.record_batch([pa.array(v, t) for v, t in zip(row, types, strict=True)], names=names)

    names = [x.split()[0] for x in _BLOCK.split(", ")]
    types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), role.cast("int").alias("role"))
    return rows.mapInArrow(number, _BLOCK)


@dataclass
class _Tokens:
    """All tokens of a block: their words and pairs as places in the sorted distinct ``keys`` (words even, pairs odd)."""

    starts: np.ndarray
    roles: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Tokens:
        starts, codes, words = _unpack(row["starts"], "<i8"), _unpack(row["codes"], "<u4"), _unpack(row["words"], "<u8")
        words = np.append(words, _START & ~_ONE)
        before = np.concatenate([[0], codes[:-1]]).astype(np.int64)
        before[starts[:-1]] = len(words) - 1
        pairs = join_hashes(words[before], words[codes]) | _ONE
        keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        return cls(starts, np.frombuffer(row["roles"], np.int8), keys, places[codes], places[before], places[len(words) :])

    def counts(self, role: int) -> np.ndarray:
        """Occurrences of each key in the documents of a role; a text's start counts as a word."""
        own = (self.roles == role)[owners(self.starts)]
        found = np.bincount(self.word[own], minlength=len(self.keys)) + np.bincount(self.pair[own], minlength=len(self.keys))
        found[np.searchsorted(self.keys, _START & ~_ONE)] += int((self.roles == role).sum())
        return found.astype(np.uint32)


def _count(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block and hash range: the model's counts of the block's keys, in all documents and without the deleted ones."""
    edges = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _Tokens.of(row)
                ends = [0, *np.searchsorted(tokens.keys, edges).tolist(), len(tokens.keys)]
                model, deleted = tokens.counts(_MODEL), tokens.counts(_DELETED)
                packed = [[_pack(v[a:b]) for a, b in zip(ends, ends[1:], strict=False)] for v in (np.diff(tokens.keys, prepend=np.uint64(0)), model, deleted)]
                first = [int(tokens.keys[a - 1]) if a else 0 for a in ends[:-1]]
                columns = [pa.array([row["block"]] * parts), pa.array(range(parts), pa.int32()), pa.array(np.array(first, np.uint64).view(np.int64))]
                yield pa.record_batch([*columns, *(pa.array(x, pa.binary()) for x in packed)], names=["block", "part", "first", "keys", "model", "deleted"])

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        keys = [np.cumsum(_unpack(r["keys"], "<u8"), dtype=np.uint64) + np.uint64(r["first"] % (1 << 64)) for r in rows]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        rest, deleted = (np.bincount(places, np.concatenate([_unpack(r[c], "<u4") for r in rows]), len(distinct)).astype(np.int64) for c in ("model", "deleted"))
        words = int(((rest + deleted > 0) & (distinct & _ONE == 0) & (distinct != _START & ~_ONE)).sum())
        stops, found = np.cumsum([len(k) for k in keys])[:-1], [(rest + deleted)[places], rest[places]]
        packed = [[_pack(x) for x in np.split(v, stops)] for v in found]
        columns = [asked["block"], asked["part"], *(pa.array(x, pa.binary()) for x in packed), pa.array([words] + [0] * (len(rows) - 1))]
        return pa.table(columns, names=["block", "part", "counts", "rest", "n_words"])

    asked = blocks.mapInArrow(ask, "block long, part int, first long, keys binary, model binary, deleted binary")
    return asked.groupBy("part").applyInArrow(answer, _ANSWER)


def _per_block(blocks: DataFrame, answers: DataFrame, use, schema: str) -> DataFrame:
    """``use(row, tokens, counts, rest)`` for every block with the counts of its keys."""

    def gather(rows: pa.Table) -> pa.Table:
        rows = sorted(rows.to_pylist(), key=lambda r: -1 if r["part"] is None else r["part"])
        counts, rest = (np.concatenate([_unpack(r[c], "<i8") for r in rows[1:]]) for c in ("counts", "rest"))
        return use(rows[0], _Tokens.of(rows[0]), counts, rest)

    return blocks.unionByName(answers, allowMissingColumns=True).groupBy("block").applyInArrow(gather, schema)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1)), BUCKETS - 1).astype(np.int64)


def _learn(seen: dict[str, np.ndarray], floor: float) -> np.ndarray:
    """Weights per bucket by expectation-maximisation on tokens counted by bucket and probabilities."""
    weights = np.tile(DEFAULT_WEIGHTS, (BUCKETS, 1))
    weights[0] = [0, DEFAULT_WEIGHTS[0] + DEFAULT_WEIGHTS[1], DEFAULT_WEIGHTS[2]]  # nothing follows an unseen word
    parts = np.column_stack([*(np.where(seen[c] < 0, 0, floor * 2.0 ** (seen[c] / STEPS)) for c in ("pair", "word")), np.full(len(seen["n"]), floor)])
    for _ in range(200):
        share = weights[seen["bucket"]] * parts
        share *= (seen["n"] / share.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(seen["bucket"], x, BUCKETS) for x in share.T])
        known = sums.sum(axis=1) > 0
        changed = sums[known] / sums[known].sum(axis=1, keepdims=True)
        moved = np.abs(changed - weights[known]).max(initial=0)
        # the floor keeps some weight, or a word never seen would have no probability
        weights[known] = (changed + [0, 0, 1e-6]) / (1 + 1e-6)
        if moved < 1e-5:
            break
    return weights


def score(docs: DataFrame, training: Column, deleted: Column) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text) with a model of those where ``training`` holds.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space, and each text ends
    with one more token; a null text has only that. ``deleted`` chooses the training documents that
    the weights are learned on. Returns doc_id, n_tokens, n_known (tokens whose word occurs in
    training), train_tokens, base_score (log10 probability with add-one word frequencies) and
    score (log10 probability of the text under the mixture). Repeated rows count and are scored
    as often as they occur. Without training documents every word has the same probability.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    role = F.when(F.coalesce(training, F.lit(False)), F.when(F.coalesce(deleted, F.lit(False)), _DELETED).otherwise(_MODEL)).otherwise(_SCORED)
    blocks = stored(_blocks(docs, role), "lm-blocks")
    answers = stored(_count(blocks, math.ceil(size / RANGE_BYTES) or 1), "lm-counts")
    vocabulary = answers.agg(F.sum("n_words")).first()[0] or 0
    floor = 1 / (vocabulary + 1)

    def tally(row: dict, tokens: _Tokens, counts: np.ndarray, rest: np.ndarray) -> pa.Table:
        sizes = np.diff(tokens.starts)
        trained = int(sizes[tokens.roles != _SCORED].sum())
        own = (tokens.roles == _DELETED)[owners(tokens.starts)]
        context = rest[tokens.context[own]]
        pair, word = rest[tokens.pair[own]] / np.maximum(context, 1), rest[tokens.word[own]]
        # the number of remaining tokens is known only once all blocks are added up
        step = np.where(pair > 0, np.rint(STEPS * np.log2(np.maximum(pair, 1e-300) / floor)), -1)
        columns = {"bucket": _bucket(context), "pair": np.maximum(step, -1).astype(np.int64), "word": np.rint(STEPS * np.log2(word + 0.5)).astype(np.int64)}
        columns["word"] = np.where(word > 0, columns["word"], -STEPS * 8)
        found = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")]).rename_columns([*columns, "n"])
        sums = pa.table({"bucket": [-1, -2], "pair": [0, 0], "word": [0, 0], "n": [trained, int(sizes[tokens.roles == _MODEL].sum())]})
        return pa.concat_tables([found.select(["bucket", "pair", "word", "n"]), sums])

    tallied = _per_block(blocks, answers, tally, "bucket long, pair long, word long, n long")
    seen = {k: np.array(v, np.int64) for k, v in tallied.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow().to_pydict().items()}
    train_tokens, rest_tokens = (int(seen["n"][seen["bucket"] == kind].sum()) for kind in (-1, -2))
    seen = {k: v[seen["bucket"] >= 0] for k, v in seen.items()}
    shift = STEPS * math.log2(1 / (max(rest_tokens, 1) * floor))
    seen["word"] = np.where(seen["word"] == -STEPS * 8, -1, np.maximum(seen["word"] + shift, 0))
    weights = _learn(seen, floor)

    def judge(row: dict, tokens: _Tokens, counts: np.ndarray, rest: np.ndarray) -> pa.Table:
        word, context = counts[tokens.word], counts[tokens.context]
        mixed = weights[_bucket(context)]
        chance = mixed[:, 0] * counts[tokens.pair] / np.maximum(context, 1) + mixed[:, 1] * word / max(train_tokens, 1) + mixed[:, 2] * floor
        if not train_tokens:
            chance = np.full(len(word), floor)
        begins = tokens.starts[:-1]
        columns = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_tokens": np.diff(tokens.starts),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), begins),
            "train_tokens": np.full(len(begins), train_tokens),
            "base_score": np.add.reduceat(np.log10((word + 1) / (train_tokens + vocabulary + 1)), begins),
            "score": np.add.reduceat(np.log10(chance), begins),
        }
        return pa.table(columns)

    return _per_block(blocks, answers, judge, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in seven is held out of the model, another teaches the weights."""
    part = fold("doc_id", 7)
    found = score(read_table(spark, tables_dir, "documents"), part != 2, part == 5)
    return found.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
