"""SentencePiece BPE encoding of many texts at once, by suffix-array matching.

The distinct words of a batch are concatenated and indexed by a suffix array. Every piece of the
vocabulary is then looked up by binary search, which gives all places where it occurs. These
matches are edges from one text position to another; sorted by position, they are relaxed from the
left: an edge extends the encoding that ends at its start if merging would really leave the two
pieces side by side. Each position is so reached by the one piece that ends there in the encoding
of everything before it, which is exactly what merging pair by pair gives.

Supports models without text normalisation whose pieces contain a space mark only in front.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from comptoir.llm.words import slices, text_bytes
from comptoir.sources.tables import read_table

_MARK = "▁"
_SPACE, _BREAK = 0x20, 0xFF
_NEVER = np.iinfo(np.int32).max


@dataclass
class Pieces:
    """A vocabulary: the bytes of every piece with plain spaces (empty for control pieces), its score, and the id of byte 0.

    Of two possible merges, the one that makes the piece with the higher score comes first.
    """

    texts: list[bytes]
    scores: list[float]
    first_byte: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a ``.model`` file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(model.get_piece_size())]
        texts = [model.id_to_piece(i).replace(_MARK, " ").encode() if ok else b"" for i, ok in enumerate(plain)]
        return cls(texts, [model.get_score(i) for i in range(len(texts))], model.piece_to_id("<0x00>"))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.texts])

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rank, left and right half of each piece, and the pairs of pieces that merge, with what they become."""
        ids = {t: i for i, t in enumerate(self.texts) if t}
        single = {t: len(t.decode()) == 1 for t in ids}
        turn = np.empty(len(self.texts), np.int64)
        turn[np.argsort(-np.array(self.scores), kind="stable")] = np.arange(len(self.texts))
        rank = np.array([-1 if not t or single[t] else turn[i] for i, t in enumerate(self.texts)])
        pairs, merged = [], []
        for text, i in ids.items():
            for cut in range(1, len(text)):
                if text[:cut] in ids and text[cut:] in ids:
                    pairs.append(ids[text[:cut]] * len(self.texts) + ids[text[cut:]])
                    merged.append(i)
        order = np.argsort(pairs)
        pairs, merged = np.array(pairs)[order], np.array(merged)[order]
        become = dict(zip(pairs.tolist(), merged.tolist(), strict=True))
        halves = np.full((2, len(self.texts)), -1)
        for text, i in ids.items():
            parts = [ids.get(c.encode(), -1) for c in text.decode()]
            while len(parts) > 1:
                found = [become.get(a * len(self.texts) + b, -1) if min(a, b) >= 0 else -1 for a, b in zip(parts, parts[1:], strict=False)]
                at = min(range(len(found)), key=lambda k: turn[found[k]] if found[k] >= 0 else _NEVER)
                best = found[at]
                if best < 0:
                    break  # merging never makes this piece, so no text has it
                if len(parts) == 2:
                    halves[:, i] = parts
                parts[at : at + 2] = [best]
        return rank, halves[0], halves[1], pairs, merged

    def side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces leaves just these two.

        Undoes the merges inside both, latest first. At every moment the two parts that meet must not
        have been the next to merge.
        """
        rank, first, second, pairs, merged = self._merges
        ok, active = np.ones(len(left), bool), np.arange(len(left))
        a, b = left.copy(), right.copy()
        until_a, until_b = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(active):
            code = a * len(self.texts) + b
            at = np.minimum(np.searchsorted(pairs, code), len(pairs) - 1)
            joined = np.where(pairs[at] == code, rank[merged[at]], _NEVER)
            crossed = (joined < until_a) & (joined <= until_b) & (joined != _NEVER)
            ok[active[crossed]] = False
            go = ~crossed & ((rank[a] >= 0) | (rank[b] >= 0))
            active, a, b, until_a, until_b = active[go], a[go], b[go], until_a[go], until_b[go]
            undo = rank[a] > rank[b]
            until_a, until_b = np.where(undo, rank[a], until_a), np.where(undo, until_b, rank[b])
            a, b = np.where(undo, second[a], a), np.where(undo, b, first[b])
        return ok

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all ids stand for, one id after the other, and where each id's begin."""
        texts = list(self.texts)
        texts[self.first_byte : self.first_byte + 256] = [bytes([i]) for i in range(256)]
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    @cached_property
    def usable(self) -> np.ndarray:
        """Pieces that merging can make."""
        rank, first, *_ = self._merges
        return np.flatnonzero((self.sizes > 0) & ((rank < 0) | (first >= 0)))


class _SuffixArray:
    """Positions of a text sorted by the bytes that follow, up to ``8 * 2 ** levels`` of them."""

    def __init__(self, data: np.ndarray, longest: int):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        ranks = np.zeros(len(data), np.uint64)
        for i in range(8):
            ranks = ranks << np.uint64(8) | padded[i : i + len(data)]
        self.levels = []
        distinct, ranks = np.unique(ranks, return_inverse=True)
        self.levels.append(distinct)
        width = 8
        while width < longest:
            later = np.concatenate([ranks[width:] + 1, np.zeros(min(width, len(ranks)), ranks.dtype)])[: len(ranks)]
            distinct, ranks = np.unique(ranks.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64), return_inverse=True)
            self.levels.append(distinct)
            width *= 2
        self.order = np.argsort(ranks, kind="stable")
        self.sorted = ranks[self.order]

    def _ranks(self, level: int, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """First rank that begins with each word, and the one after the last, at a level."""
        distinct = self.levels[level]
        if level == 0:
            low, high = (np.array([int.from_bytes(w.ljust(8, fill), "big") for w in words], np.uint64) for fill in (b"\0", b"\xff"))
            return np.searchsorted(distinct, low), np.searchsorted(distinct, high, side="right")
        half = 4 << level
        low, high = self._ranks(level - 1, [w[:half] for w in words])
        begin, end = low.astype(np.uint64) << np.uint64(32), high.astype(np.uint64) << np.uint64(32)
        long = np.array([i for i, w in enumerate(words) if len(w) > half], np.int64)
        if len(long):
            rest_low, rest_high = self._ranks(level - 1, [words[i][half:] for i in long])
            # ranks of what follows are stored one higher, to leave 0 for the end of the text
            end[long] = np.where(high[long] > low[long], begin[long] + (rest_high + 1).astype(np.uint64), begin[long])
            begin[long] += (rest_low + 1).astype(np.uint64)
        return np.searchsorted(distinct, begin), np.searchsorted(distinct, np.maximum(begin, end))

    def occurrences(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All places of all words: the place, and the word's index."""
        low, high = (np.searchsorted(self.sorted, r) for r in self._ranks(len(self.levels) - 1, words))
        counts = high - low
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + counts, counts)
        return self.order[at], np.repeat(np.arange(len(words)), counts)


def _encode_words(pieces: Pieces, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that follow each other in ``data``, each ended by a break; and where each word's ids start."""
    usable = pieces.usable
    places, found = _SuffixArray(data, int(pieces.sizes.max())).occurrences([pieces.texts[i] for i in usable])
    piece, unknown = usable[found], len(pieces.texts)
    ends = places + pieces.sizes[piece]
    # characters without a piece stand for themselves and merge with nothing
    width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0, data < 0xF8], [1, 0, 2, 3, 4], 0)
    known = np.zeros(len(data), bool)
    known[places[pieces.sizes[piece] == width[places]]] = True
    strange = np.flatnonzero((width > 0) & ~known)
    places, piece, ends = np.append(places, strange), np.append(piece, np.full(len(strange), unknown)), np.append(ends, strange + width[strange])

    offset = places - np.repeat(starts[:-1], np.diff(starts))[places]
    if offset.max(initial=0) < 1 << 16:
        offset = offset.astype(np.uint16)  # sorted much faster
    order = np.argsort(offset, kind="stable")
    places, piece, ends = places[order], piece[order], ends[order]
    steps = np.searchsorted(offset[order], np.arange(int(offset.max(initial=0)) + 2))
    last = np.full(len(data) + 1, -1)  # the piece that ends at a position
    begun = np.zeros(len(data) + 1, np.int64)
    last[starts[:-1]] = unknown
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
        before = last[places[a:b]]
        live = np.flatnonzero(before >= 0) + a
        left, right = last[places[live]], piece[live]
        free = (left == unknown) | (right == unknown)
        fits = free.copy()
        codes, back = np.unique(left[~free] * (unknown + 1) + right[~free], return_inverse=True)
        fits[~free] = pieces.side_by_side(codes // (unknown + 1), codes % (unknown + 1))[back]
        live = live[fits]
        last[ends[live]], begun[ends[live]] = piece[live], places[live]

    used = np.zeros(len(data) + 1, bool)
    at, stop = starts[1:] - 1, starts[:-1]
    while len(at):
        go = at > stop
        at, stop = at[go], stop[go]
        used[at] = True
        at = begun[at]
    used = np.flatnonzero(used)
    ids, sizes = last[used], np.ones(len(used), np.int64)
    strange = ids == unknown
    sizes[strange] = used[strange] - begun[used[strange]]
    stops = np.cumsum(sizes)
    result = np.repeat(ids, sizes)
    fill = np.flatnonzero(np.repeat(strange, sizes))
    result[fill] = pieces.first_byte + data[(np.arange(len(result)) + np.repeat(used - stops, sizes))[fill]]
    return result, np.concatenate([[0], stops])[np.searchsorted(used, starts)]


def encode(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and where each text starts; a null or empty text has none."""
    data, starts = text_bytes(pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), _MARK, " "))
    filled = starts[:-1][np.diff(starts) > 0]
    starts = starts + np.searchsorted(filled, starts, side="left")
    data = np.insert(data, filled, _SPACE)  # a text begins like a word after a space
    blank = data == _SPACE
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    first[starts[:-1][np.diff(starts) > 0]] = True
    offsets = np.append(np.flatnonzero(first), len(data)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    codes = words.indices.to_numpy()
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    _, ends, distinct = words.dictionary.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(words.dictionary) + 1]
    distinct = np.insert(np.frombuffer(distinct, np.uint8)[: ends[-1]], ends[1:], _BREAK)
    ids, begins = _encode_words(pieces, distinct, ends + np.arange(len(ends)))
    sizes = np.diff(begins)[codes]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(stops[-1]) + np.repeat(begins[codes] - stops[:-1], sizes)
    return ids[places], stops[np.searchsorted(offsets, starts)]


def decode(pieces: Pieces, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts of ids, each from its start on; bytes that are no UTF-8 become replacement characters."""
    spelled, begins = pieces.spelled
    sizes = np.diff(begins)[ids]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    data = spelled[np.arange(stops[-1]) + np.repeat(begins[ids] - stops[:-1], sizes)]
    starts = stops[starts]
    filled = starts[:-1][np.diff(starts) > 0]
    added = filled[data[filled] == _SPACE]  # the space that encoding puts before a text
    data, starts = np.delete(data, added), starts - np.searchsorted(added, starts)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def _with_pieces(pieces: Pieces, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for rows in slices(batch, max_bytes=2 << 20):
        ids, starts = encode(pieces, rows["text"])
        column = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.record_batch([*rows.columns, column], names=[*rows.schema.names, "pieces"])


def _with_decoded(pieces: Pieces, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for rows in slices(batch, "pieces", max_bytes=1 << 18):
        ids, sizes = rows["pieces"].flatten().to_numpy(), pc.fill_null(pc.list_value_length(rows["pieces"]), 0)
        texts = decode(pieces, ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
        column = pc.if_else(rows["pieces"].is_valid(), texts, pa.scalar(None, pa.string()))
        yield pa.record_batch([*rows.columns, column], names=[*rows.schema.names, "decoded"])


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the ids of its ``text`` in a new last column ``pieces`` (replacing one of that name)."""
    pieces = Pieces.load(model_file)
    pieces.usable  # prepared once, then sent along
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_pieces(sent.value, batch)

    docs = docs.drop("pieces").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(work, StructType([*docs.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with its ``pieces`` turned back into a column ``decoded`` (null: null)."""
    sent = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _with_decoded(sent.value, batch)

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(work, StructType([*encoded.schema, StructField("decoded", StringType())]))


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document doc_id, its ``pieces`` and the text that these are ``decoded`` to, in one pass.

    One Python process per task does both; with one for each, twice as many would need memory.
    """
    pieces = Pieces.load(model_file)
    pieces.usable  # prepared once, then sent along
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _with_pieces(sent.value, batch):
                yield from _with_decoded(sent.value, rows.select(["doc_id", "pieces"]))

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(work, StructType([docs.schema["doc_id"], StructField("pieces", ArrayType(IntegerType())), StructField("decoded", StringType())]))


def model_path(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    return round_trip(read_table(spark, tables_dir, "documents"), model_path(tokenizer_dir))
