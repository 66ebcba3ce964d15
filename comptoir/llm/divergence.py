"""Audit of how the sources of each language differ in their words.

The first pass over the texts finds the terms that enough documents of a language hold. These are
dealt into shards of bounded size, each with a minimal perfect hash: a table without gaps that gives
every kept term its own slot, and that stores the terms to tell others apart. The second pass counts
with these tables: each task has an array of slots per source and shard, and looks a term's slot up
instead of exchanging the term. Shares and divergences are whole numbers, so the audit is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.words import hash_words, mix, owners, slices, split_words, text_bytes
from comptoir.sources.tables import read_table, stored

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Shares are counted in steps of one in so many, after adding this to every count.
STEPS, ADDED = 1_000_000_000, 2
#: Terms of a shard, and counters that one task compares at once; with very many sources, shards are smaller.
SHARD_TERMS, CELLS = 1 << 16, 1 << 22
#: Shards sent to all tasks for one pass over the texts; a larger vocabulary takes more passes.
PASS_SHARDS = 64
#: Counters that a task holds before it passes them on.
HELD_CELLS = 1 << 24

# letters in lower case and all bytes of other characters make up terms; the rest separates them
_TERM = np.full(256, 0x20, np.uint8)
_TERM[0x80:] = np.arange(0x80, 0x100)
_TERM[ord("a") : ord("z") + 1] = _TERM[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Terms of each text, as :func:`split_words` gives words: runs of letters and of characters beyond ASCII, A-Z in lower case."""
    data, starts = text_bytes(texts)
    return split_words(pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(_TERM[data])))


class PerfectHash:
    """A slot, 0 to n - 1, for each of n terms.

    Terms that have a place of their own in the first bitmap get its number among the set bits;
    the others go on to the next, smaller bitmap. Terms whose hashes are equal share a place in every
    bitmap; they come last, in a list. ``terms`` are stored in order of their slots.
    """

    LEVELS = 24

    def __init__(self, terms: pa.Array, bitmaps: list[bytes]):
        self.terms, self.levels, before = terms, [], 0
        for bits in bitmaps:
            taken = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
            self.levels.append((taken, before + np.cumsum(taken, dtype=np.int32) - 1))
            before += int(taken.sum())
        self.listed = before

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, terms: pa.Array) -> PerfectHash:
        """The table of distinct ``terms``."""
        hashes, left, order, bitmaps = hash_words(terms), np.arange(len(terms)), [], []
        while len(left) and len(bitmaps) < cls.LEVELS:
            size = 8 * (len(left) // 4 + 1)
            at = cls._places(hashes[left], len(bitmaps), size)
            alone = np.bincount(at, minlength=size) == 1
            placed = alone[at]
            order.append(left[placed][np.argsort(at[placed])])
            left = left[~placed]
            bitmaps.append(np.packbits(alone).tobytes())
        return cls(terms.take(pa.array(np.concatenate([*order, left]).astype(np.int64))), bitmaps)

    def bitmaps(self) -> list[bytes]:
        return [np.packbits(taken).tobytes() for taken, _ in self.levels]

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, or -1 if it is not among the terms."""
        slots, left = np.full(len(words), -1, np.int64), np.arange(len(words))
        for level, (taken, slot) in enumerate(self.levels):
            at = self._places(hashes[left], level, len(taken))
            hit = taken[at]
            slots[left[hit]] = slot[at[hit]]
            left = left[~hit]
        if self.listed < len(self.terms) and len(left):
            found = pc.index_in(words.take(pa.array(left)), self.terms.slice(self.listed))
            slots[left] = pc.fill_null(found, -1 - self.listed).to_numpy() + self.listed
        hit = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[hit])), words.take(pa.array(hit))).to_numpy(zero_copy_only=False)
        slots[hit[~same]] = -1
        return slots


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms (lang, term) that at least ``min_documents`` documents of a language hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                codes, starts, words = split_terms(rows["text"])
                langs, n = rows["lang"].dictionary_encode(), max(len(words), 1)
                once = np.unique(owners(starts) * n + codes)  # a term counts once in a document
                found, documents = np.unique(langs.indices.to_numpy()[once // n] * np.int64(n) + once % n, return_counts=True)
                columns = [langs.dictionary.take(pa.array(found // n)), words.take(pa.array(found % n)).cast(pa.string()), pa.array(documents)]
                yield pa.record_batch(columns, names=["lang", "term", "documents"])

    found = _texts(docs).select("lang", "text").mapInArrow(count, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select("lang", "term")


def build_shards(terms: DataFrame, shards: int) -> DataFrame:
    """Perfect hashes of all ``terms`` (lang, term): lang, shard, its terms in order of their slots, and its bitmaps."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = (hash_words(batch["term"]) % np.uint64(shards)).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.array(shard)], names=["lang", "term", "shard"])

    def build(rows: pa.Table) -> pa.Table:
        table = PerfectHash.build(rows["term"].combine_chunks().cast(pa.large_string()))
        columns = [pa.array([table.terms.to_pylist()], pa.list_(pa.string())), pa.array([table.bitmaps()], pa.list_(pa.binary()))]
        return pa.table([rows["lang"][:1], rows["shard"][:1], *columns], names=["lang", "shard", "terms", "bitmaps"])

    dealt = terms.mapInArrow(deal, "lang string, term string, shard int")
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, terms array<string>, bitmaps array<binary>")


_SLOTS = "lang string, source string, shard int, part int, total long, slots binary, counts binary"


def _slot_rows(keys: list[tuple], arrays: list[np.ndarray]) -> pa.RecordBatch:
    """One row per key (lang, source, shard, part) with the slots that are not zero."""
    used = [np.flatnonzero(a) for a in arrays]
    columns = [pa.array(c, t) for c, t in zip(zip(*keys, strict=True), (pa.string(), pa.string(), pa.int32(), pa.int32()), strict=True)]
    slots = pa.array([u.astype("<i4").tobytes() for u in used], pa.binary())
    counts = pa.array([a[u].astype("<i8").tobytes() for a, u in zip(arrays, used, strict=True)], pa.binary())
    total = pa.array([int(a.sum()) for a in arrays], pa.int64())
    return pa.record_batch([*columns, total, slots, counts], names=["lang", "source", "shard", "part", "total", "slots", "counts"])


def recount(docs: DataFrame, tables: pa.Table, shards: int) -> DataFrame:
    """Occurrences per source of the terms in ``tables`` (rows of :func:`build_shards`), summed within each task."""
    sent = docs.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = {
            (lang.as_py(), shard.as_py()): PerfectHash(terms.values.cast(pa.large_string()), bitmaps.as_py())
            for b in sent.value.to_batches()
            for lang, shard, terms, bitmaps in zip(b["lang"], b["shard"], b["terms"], b["bitmaps"], strict=True)
        }
        held: dict[tuple, np.ndarray] = {}
        cells = 0
        for batch in batches:
            for rows in slices(batch):
                codes, starts, words = split_terms(rows["text"])
                hashes, n = hash_words(words), max(len(words), 1)
                shard = (hashes % np.uint64(shards)).astype(np.int64)
                groups = pa.StructArray.from_arrays([rows["lang"], rows["source"]], ["lang", "source"]).to_pylist()
                names = sorted({(g["lang"], g["source"]) for g in groups})
                number = {name: i for i, name in enumerate(names)}
                group = np.array([number[g["lang"], g["source"]] for g in groups], np.int64)
                found, times = np.unique(group[owners(starts)] * n + codes, return_counts=True)
                word, group = found % n, found // n
                order = np.lexsort((shard[word], group))
                word, group, times = word[order], group[order], times[order]
                runs = group * shards + shard[word]
                ends = np.append(np.flatnonzero(np.diff(runs, prepend=-1)), len(runs))
                known: dict[str, np.ndarray] = {}  # slots of the words looked up so far; -2: not yet
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    lang, source = names[group[a]]
                    key = (lang, int(shard[word[a]]))
                    if key not in hashed:
                        continue
                    slots = known.setdefault(lang, np.full(n, -2))
                    new = word[a:b][slots[word[a:b]] == -2]
                    if len(new):
                        slots[new] = hashed[key].find(words.take(pa.array(new)), hashes[new])
                    at = slots[word[a:b]]
                    kept = at >= 0
                    if not kept.any():
                        continue
                    name = (lang, source, key[1], 0)
                    if name not in held:
                        held[name] = np.zeros(len(hashed[key].terms), np.int64)
                        cells += len(held[name])
                    held[name][at[kept]] += times[a:b][kept]
                if cells > HELD_CELLS:
                    yield _slot_rows(list(held), list(held.values()))
                    held, cells = {}, 0
        if held:
            yield _slot_rows(list(held), list(held.values()))

    return _texts(docs).mapInArrow(count, _SLOTS)


def _summed(counts: DataFrame, size: int) -> DataFrame:
    """Counts added up per lang, source, shard and part, one array of slots at a time."""
    keys = ["lang", "source", "shard", "part"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(size, np.int64)
        for batch in batches:
            for *key, slots, counts in zip(*(batch[c].to_pylist() for c in (*keys, "slots", "counts")), strict=True):
                if now not in (None, key):
                    yield _slot_rows([tuple(now)], [total])
                    total[:] = 0
                now = key
                total[np.frombuffer(slots, "<i4")] += np.frombuffer(counts, "<i8")
        if now is not None:
            yield _slot_rows([tuple(now)], [total])

    return counts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(add, _SLOTS)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(STEPS * (counts + ADDED) / total), three decimal places at a time so that no product leaves 64 bits."""
    left, share = np.broadcast_arrays(counts + ADDED, total)[0].copy(), np.zeros(np.broadcast_shapes(np.shape(counts), np.shape(total)), np.int64)
    for _ in range(3):
        left *= 1000
        share = share * 1000 + left // total
        left %= total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)), a triangular distance of two shares."""
    return (p - q) ** 2 // (p + q)


def _compare(terms: pa.Table, counts: pa.Table, top: int) -> pa.Table:
    """Differences over one shard: summed for each pair of sources, and for the ``top`` terms that stand out in a source."""
    lang, terms, sources, vocabulary = (terms[c][0].as_py() for c in ("lang", "terms", "sources", "vocabulary"))
    names, totals = [s["source"] for s in sources], np.array([s["total"] for s in sources], np.int64)
    number, dense = {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(terms)), np.int64)
    for source, slots, n in zip(*(counts[c].to_pylist() for c in ("source", "slots", "counts")), strict=True):
        dense[number[source], np.frombuffer(slots, "<i4")] = np.frombuffer(n, "<i8")
    found = []
    if terms:
        p = shares(dense, (totals + ADDED * vocabulary)[:, None])
        q = shares(dense.sum(axis=0), np.array(totals.sum() + ADDED * vocabulary))
    for i, name in enumerate(names):
        value = divergence(p[i], p[i + 1 :]).sum(axis=1) if terms else np.zeros(len(names) - i - 1, np.int64)
        for other, v in zip(names[i + 1 :], value.tolist(), strict=True):
            found += [(lang, name, "pair", other, v), (lang, other, "pair", name, v)]
        if terms:
            above = np.flatnonzero((dense[i] > 0) & (p[i] > q))
            value = divergence(p[i, above], q[above])
            if len(above) > top:  # all that tie with the last one stay
                some = value >= np.partition(value, -top)[-top]
                above, value = above[some], value[some]
            found += [(lang, name, "term", terms[t], v) for t, v in zip(above.tolist(), value.tolist(), strict=True)]
    types = [("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]
    return pa.table([pa.array([f[i] for f in found], t) for i, (_, t) in enumerate(types)], names=[c for c, _ in types])


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far every source of a language is from the others, and the terms that mark it.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source of the
    language with their divergence over all kept terms; part ``term`` has the ``top`` terms that are
    more frequent in the source than in its language. Ranks start from 1, the largest value first,
    ties in order of the item.

    Null languages, sources and texts count as empty ones; repeated rows count each time. A source
    without terms is compared all the same; an empty table has an empty result.
    """
    terms = stored(kept_terms(docs, min_documents), "kept-terms")
    groups = stored(_texts(docs.withColumn("text", F.lit(""))).select("lang", "source").distinct(), "sources")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    shards = math.ceil(terms.count() / max(1, min(SHARD_TERMS, CELLS // most))) or 1
    tables = stored(build_shards(terms, shards), "term-shards")
    largest = tables.agg(F.max(F.size("terms"))).first()[0] or 0

    counted = None
    for first in range(0, shards, PASS_SHARDS):
        some = recount(docs, tables.where(F.col("shard").between(first, first + PASS_SHARDS - 1)).toArrow(), shards)
        counted = some if counted is None else counted.unionByName(some)
    # a hot source has a row from every task: these are added up in several parts first
    counted = _summed(counted.withColumn("part", F.spark_partition_id() % 16), largest)
    counted = stored(_summed(counted.withColumn("part", F.lit(0)), largest), "term-counts")

    totals = groups.join(counted.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left")
    totals = totals.select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("of"))
    langs = totals.groupBy("lang").agg(F.sort_array(F.collect_list("of")).alias("sources"))
    langs = langs.join(terms.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left").na.fill(0, ["vocabulary"])
    # a shard without terms for every language, so that languages that keep none have their pairs too
    none = langs.select("lang", F.lit(-1).alias("shard"), F.array().cast("array<string>").alias("terms"))
    sides = tables.select("lang", "shard", "terms").unionByName(none).join(langs, "lang")
    compared = sides.groupBy("lang", "shard").cogroup(counted.groupBy("lang", "shard"))
    compared = compared.applyInArrow(lambda a, b: _compare(a, b, top), "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return audit(read_table(spark, tables_dir, "documents"))
