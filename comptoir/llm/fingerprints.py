"""Context-triggered piecewise hashing of documents.

A hash of the last few bytes decides where a chunk ends, so chunk boundaries move with the text
and an edit changes only the chunks it touches. Each chunk adds one letter to the document's
signature. A fingerprint holds two signatures, for chunks of about ``size`` and ``2 * size`` bytes,
written ``size:signature:signature``; two fingerprints can be compared where a size is common.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.words import slices, text_bytes
from comptoir.sources.tables import read_table, stored

#: Bytes whose hash decides whether a chunk ends.
WINDOW = 7
#: Chunks a text has at least on average, if it is long enough, and at most twice as many. One that repeats itself can have far more.
CHUNKS = 64
#: Letters in a row that two longer signatures must share to be alike at all.
COMMON_RUN = 4

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 32, 256, np.uint32)

RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _window_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the last ``WINDOW`` bytes at every place, never reaching into the text before."""
    values = _BYTE_HASH[data]
    total = values.copy()
    begins = starts[:-1]
    for back in range(1, WINDOW):
        values = values * np.uint32(0x01000193)
        part = values[:-back].copy() if back < len(values) else values[:0]
        for step in range(back):  # the first bytes of a text have fewer before them
            at = begins + step - back
            part[at[(at >= 0) & (at < len(part)) & (begins + step < np.append(begins[1:], len(data)))]] = 0
        total[back:] += part
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B)
    return total ^ (total >> np.uint32(13))


def _signatures(hashes: np.ndarray, starts: np.ndarray, masks: np.ndarray) -> list[str]:
    """One letter per chunk; a chunk of text ``i`` ends where its hash has no bit of ``masks[i]``."""
    sizes = np.diff(starts)
    last = starts[1:][sizes > 0] - 1
    ends = (hashes & np.repeat(masks, sizes)) == 0
    ends[last] = True
    places = np.flatnonzero(ends)
    first = np.searchsorted(places, starts)  # index of each text's first chunk
    if not len(places):
        return [""] * len(sizes)
    sums = np.add.reduceat(hashes, np.concatenate([[0], places[:-1] + 1]), dtype=np.uint32)
    letters = _LETTERS[(sums * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode("ascii")
    return [letters[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; a null or empty one has ``1::``."""
    data, starts = text_bytes(texts)
    hashes = _window_hashes(data, starts)
    powers = np.floor(np.log2(np.maximum(np.diff(starts) / CHUNKS, 1))).astype(np.uint32)
    masks = (np.uint32(1) << powers) - np.uint32(1)
    fine, coarse = _signatures(hashes, starts, masks), _signatures(hashes, starts, 2 * masks + np.uint32(1))
    return [f"{mask + 1}:{a}:{b}" for mask, a, b in zip(masks.tolist(), fine, coarse, strict=True)]


def _likeness(left: str, right: str) -> float:
    """1 less the share of letters to insert or delete to turn one signature into the other."""
    if left == right:
        return 1.0
    if min(len(left), len(right)) >= 2 * COMMON_RUN:
        runs = {left[i : i + COMMON_RUN] for i in range(len(left) - COMMON_RUN + 1)}
        if not any(right[i : i + COMMON_RUN] in runs for i in range(len(right) - COMMON_RUN + 1)):
            return 0.0
    same = len(os.path.commonprefix([left, right]))
    short, long = sorted((left[same:], right[same:]), key=len)
    places: dict[str, int] = {}
    for i, letter in enumerate(short):
        places[letter] = places.get(letter, 0) | 1 << i
    # longest common subsequence, a row of its table in the bits of one integer
    row = whole = (1 << len(short)) - 1
    for letter in long:
        match = row & places.get(letter, 0)
        row = (row + match | row - match) & whole
    common = same + len(short) - row.bit_count()
    return 2 * common / (len(left) + len(right))


def compare(left: str, right: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 0 if their chunk sizes differ by more than a factor of two."""
    (a, a1, a2), (b, b1, b2) = left.split(":"), right.split(":")
    if a == b:
        return max(_likeness(a1, b1), _likeness(a2, b2))
    if int(a) == 2 * int(b):
        return _likeness(a1, b2)
    return _likeness(a2, b1) if int(b) == 2 * int(a) else 0.0


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _judged(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
    """Results for all texts but the last, each against the one after it."""
    edited = [half_replaced(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    columns = {
        "doc_id": pa.array(doc_ids[: len(edited)], pa.int64()),
        "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": own[:-1],
        "edited_fingerprint": pa.array(changed, pa.string()),
        "near_edited": pa.array([compare(a, b) for a, b in zip(own, changed, strict=False)], pa.float64()),
        "near_next": pa.array([compare(a, b) for a, b in zip(own, own[1:], strict=False)], pa.float64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its half-replaced form, and compare both ways.

    The next document is the one with the next doc_id; the last is followed by the first. A null
    text counts as empty; rows with equal doc_id stand in text order; a null doc_id comes first.
    Columns other than doc_id and text are not read.

    Documents are dealt out by ranges of doc_id, so a document's successor is in the same task.
    Only the first and last text of each task are kept aside and matched afterwards.
    """
    names = [*(x.split()[0] for x in RESULT.split(", ")), "part", "head", "tail"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, head = [], [], None
        for batch in batches:
            for rows in slices(batch):
                ids, texts = ids[-1:] + rows["doc_id"].to_pylist(), texts[-1:] + [x or "" for x in rows["text"].to_pylist()]
                head = texts[0] if head is None else head
                if len(texts) > 1:
                    done = _judged(ids, texts)
                    blank = [pa.nulls(len(done), t) for t in (pa.int32(), pa.string(), pa.string())]
                    yield pa.record_batch([*done.columns, *blank], names=names)
        if texts:
            part = TaskContext.get().partitionId()
            blank = [pa.nulls(1, f.type) for f in _judged([0], ["", ""]).schema][1:]
            edge = [pa.array([part], pa.int32()), pa.array([head]), pa.array([texts[-1]])]
            yield pa.record_batch([pa.array(ids[-1:], pa.int64()), *blank, *edge], names=names)

    def judge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, tail, head in zip(*(batch[c].to_pylist() for c in ("doc_id", "tail", "head")), strict=True):
                yield _judged([doc_id], [tail, head])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(rows.mapInArrow(judge, f"{RESULT}, part int, head string, tail string"), "fingerprints")
    edges = found.where("part is not null")
    # one row per task: which task's first text follows which task's last
    order, everything = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = edges.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(everything)).alias("next"))
    heads = edges.select(F.col("part").alias("next"), "head")
    pairs = edges.select("part", "doc_id", "tail").join(after, "part").join(heads, "next")
    return found.where("part is null").select(*names[:-3]).unionByName(pairs.select("doc_id", "tail", "head").mapInArrow(judge_edges, RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, with their likeness to an edited copy and to the next document."""
    return fingerprint_neighbours(read_table(spark, tables_dir, "documents"))
