"""Columnar helpers over batches of texts: slicing, word splitting and stable hashes.

Words are maximal runs of characters other than ASCII white space. Everything here works on
one Arrow batch inside a Spark task; nothing keeps state between batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once by the batch operators; bounds their working memory per task.
SLICE_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``max_bytes`` (one row at least); of lists, each element counts as one."""
    size = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    sizes = pc.fill_null(size(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text as codes into the batch's distinct words.

    Returns (codes, starts, words): text ``i`` has the words ``words[codes[starts[i]:starts[i + 1]]]``.
    A null text has no words. ``lower`` folds A-Z only.
    """
    data, text_starts = text_bytes(texts)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = text_starts[:-1][text_starts[:-1] < len(data)]
    first[edges] = inside[edges]  # a word ends with its text
    packed = data[inside]
    offsets = np.append(np.flatnonzero(first[inside]), len(packed)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(first)])[text_starts]
    if lower:
        packed = _LOWER[packed]
    words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(packed))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), starts, coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task and run."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and that of its next word."""
    return mix(left * _MIX + right)


def owners(starts: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, for rows that begin at ``starts``."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
