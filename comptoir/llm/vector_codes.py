"""Compression of embedding vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by ball k-means. An entry and the parts assigned to it form a ball, whose
radius is the distance of its farthest member. Only entries within twice the radius can take a
member over; those are the ball's neighbours. A member closer to its entry than half the way to
the nearest neighbour stays without any comparison (the stable core). Any other member lies in one
of the rings that the half-way distances to the neighbours mark, and is compared only with the
neighbours up to its ring. All distances are whole numbers, so results are exact and the same
whatever the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.joins import bounded_broadcast
from comptoir.sources.tables import read_table, stored

#: Parts of a vector, entries of a part's codebook, and rounds in which the entries are moved.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest absolute component that can be coded; sums of squares of larger ones leave 64 bits.
LARGEST = 1 << 17
#: Vectors that a task handles at once.
BLOCK = 8192

_VECTORS = "vec_id long, label string, vector binary"
_SUMS = "part int, entry int, n long, total array<long>"


def ball_assign(vectors: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each vector (the lowest of equally near ones) and the squared distance to it.

    ``own`` is the ball each vector lies in so far; it decides only how much is compared.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    near_first = np.argsort(between, axis=1, kind="stable")
    distance = ((vectors - entries[own]) ** 2).sum(axis=1)
    order = np.argsort(own, kind="stable")
    ends = np.searchsorted(own[order], np.arange(len(entries) + 1))
    own = own.copy()
    for ball in np.flatnonzero(np.diff(ends)):
        members = order[ends[ball] : ends[ball + 1]]
        radius = distance[members].max()
        # a farther entry than twice a member's distance cannot be nearer to it; squares hold the factor four
        gaps = between[ball, near_first[ball]]
        neighbours = near_first[ball, : np.searchsorted(gaps, 4 * radius, side="right")]
        ring = np.searchsorted(gaps[: len(neighbours)], 4 * distance[members], side="right")
        moving = ring > 1  # the rest is the stable core: no entry but its own is within reach
        members, ring = members[moving], ring[moving]
        if not len(members):
            continue
        starts = np.cumsum(ring) - ring
        tried = neighbours[np.arange(ring.sum()) - np.repeat(starts, ring)]
        squared = ((vectors[np.repeat(members, ring)] - entries[tried]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(squared * len(entries) + tried, starts)
        own[members], distance[members] = best % len(entries), best // len(entries)
    return own, distance


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors`` (vec_id, label, embedding), each component multiplied and rounded down to an integer.

    A vector is left out if it is null or empty, or holds a component that is null, not finite, or larger
    than ``LARGEST`` either way.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            usable = lists.is_valid().to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes nan
            good = np.abs(values) <= LARGEST
            owner = np.repeat(np.arange(len(lists)), sizes)
            usable &= (sizes > 0) & (np.bincount(owner[~good], minlength=len(lists)) == 0)
            whole = np.floor(np.where(good, values, 0) * scale).astype("<i4").tobytes()
            ends = 4 * np.cumsum(sizes)
            packed = [whole[b - 4 * n : b] if u else None for b, n, u in zip(ends.tolist(), sizes.tolist(), usable, strict=True)]
            rows = pa.record_batch([batch["vec_id"], batch["label"], pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])
            yield rows.filter(pa.array(usable))

    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")]
    return vectors.select(*columns).mapInArrow(convert, _VECTORS)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in blocks, with their vectors as one array (vector, part, place in the part)."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            values = np.frombuffer(b"".join(rows["vector"].to_pylist()), "<i4").astype(np.int64)
            yield rows, values.reshape(len(rows), -1, width)


def _assigned(rows: pa.RecordBatch, vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries and squared distances of all parts of a block, starting from the codes that the rows carry, if any."""
    parts = codebooks.shape[0]
    if "code" in rows.schema.names:
        own = np.frombuffer(b"".join(rows["code"].to_pylist()), "<i4").reshape(-1, parts).astype(np.int64)
    else:
        own = np.zeros((len(rows), parts), np.int64)
    found = [ball_assign(vectors[:, p], codebooks[p], own[:, p]) for p in range(parts)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _round(vectors: DataFrame, codebooks: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Assign all parts, then move each entry to the mean of its parts; returns the coded vectors and the new codebooks.

    A task adds up its own parts per entry, so that only one small row per entry and task is exchanged.
    """
    parts, entries, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for rows, values in _blocks(batches, width):
            codes, _ = _assigned(rows, values, codebooks)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(totals[p], codes[:, p], values[:, p])
            packed = [c.tobytes() for c in codes.astype("<i4")]
            blank = [pa.nulls(len(rows), t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.record_batch([rows["vec_id"], rows["label"], rows["vector"], pa.array(packed, pa.binary()), *blank], names=names)
        part, entry = np.nonzero(counts)
        blank = [pa.nulls(len(part), t) for t in (pa.int64(), pa.string(), pa.binary(), pa.binary())]
        sums = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))]
        yield pa.record_batch([*blank, *sums], names=names)

    names = ["vec_id", "label", "vector", "code", "part", "entry", "n", "total"]
    found = stored(vectors.mapInArrow(assign, f"{_VECTORS}, code binary, {_SUMS}"), "vector-codes")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
    moved = codebooks.copy()
    for part, entry, n, *total in found.where("part is not null").groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        moved[part, entry] = [t // n for t in total]
    return found.where("part is null").select("vec_id", "label", "vector", "code"), moved


def learn_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook per part of the ``vectors`` made by :func:`whole_vectors`.

    Returns the vectors with the codes of the last round, from which :func:`encode` starts, and the
    codebooks as an array (part, entry, place). A codebook begins as the parts of the vectors with
    the smallest vec_id; with fewer vectors than ``entries`` it is shorter. An entry that no part is
    nearest to stays as it is. Vectors as long as the first one count; others are left out.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).select("vector").collect()
    size = len(first[0].vector) // 4 if first else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.octet_length("vector") == 4 * size)
    seeds = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.frombuffer(b"".join(s.vector for s in seeds), "<i4").astype(np.int64).reshape(len(seeds), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if seeds else 0):
        vectors, codebooks = _round(vectors, codebooks)
    return vectors, codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per vector: vec_id, label, its ``codes`` (an entry per part) and the ``error``, the squared distance to what they stand for."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _blocks(batches, width):
            codes, distances = _assigned(rows, values, codebooks)
            yield pa.record_batch([rows["vec_id"], rows["label"], pa.array(list(codes), pa.list_(pa.int32())), pa.array(distances.sum(axis=1))], names=["vec_id", "label", "codes", "error"])

    return vectors.mapInArrow(assign, "vec_id long, label string, codes array<int>, error long")


def decode(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for, in the scale of the original components."""
    parts = np.arange(codebooks.shape[0])
    return codebooks[parts, codes].reshape(len(codes), -1) / SCALE


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Compress all usable ``vectors`` (vec_id, embedding, label) with codebooks learnt from them.

    Per vector: vec_id; ``code``, two hex digits per part; ``error``, its squared distance in whole
    steps; ``label_error``, the sum of errors over its label (nulls form one label); and the
    codebooks' checksum. Repeated rows count as often as they occur. Without usable vectors the
    result is empty. Other columns are not read.
    """
    coded, codebooks = learn_codes(whole_vectors(vectors))
    coded = stored(encode(coded, codebooks), "vector-errors")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    joined = coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", digits.alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of the whole ``embeddings`` table."""
    return compress(read_table(spark, tables_dir, "embeddings"))
