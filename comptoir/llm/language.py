"""Language identification with string kernels.

Two texts are as alike as the sets of byte n-grams they contain: the kernel counts the n-grams
present in both, for all lengths up to ``LONGEST`` together, over the geometric mean of the two
sets' sizes. A few training texts serve as landmarks (the Nyström method): a text is described
by its kernel values to them, and one ridge regression per language is fitted on these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.folds import fold, sample_by
from comptoir.llm.words import owners, slices, text_bytes
from comptoir.sources.tables import read_table

#: Longest n-gram; one table of ``SLOTS`` hashed places for each length.
LONGEST = 3
SLOTS = 1 << 13
#: Training passages in all, shared out evenly over the languages, and landmarks among them.
PASSAGES = 2_000
LANDMARKS = 160
#: Characters of the training passages; short ones teach the model short documents.
PASSAGE_CHARS = (30, 80, 300, 1200)
RIDGE = 1e-2


def present_grams(texts: pa.Array) -> np.ndarray:
    """One row per text: 1 where one of its n-grams, in lower case, falls into the slot."""
    data, starts = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    rows = (len(starts) - 1, LONGEST * SLOTS)
    found = np.zeros(rows, np.uint8)
    if not len(data):
        return found.astype(np.float32)
    row, flat, grams = owners(starts) * rows[1], found.reshape(-1), data.astype(np.uint32)
    for length in range(1, LONGEST + 1):
        places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        inside = slice(length - 1, None)  # the gram that ends at a byte must begin in the same text
        same = row[inside] == row[: len(row) - length + 1]
        flat[(row[inside] + (length - 1) * SLOTS + places[inside])[same]] = 1
        grams[length:] = grams[length - 1 : -1] * np.uint32(256) + data[length:] if length < len(data) else 0
    return found.astype(np.float32)


def _unit(grams: np.ndarray) -> np.ndarray:
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Languages, landmark n-grams and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A value per text and language: about 1 for its own, about 0 for the others."""
        return np.clip(_unit(present_grams(texts)) @ self.landmarks.T @ self.weights, 0, 1)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on a small set of labelled texts."""
    known = sorted(set(languages))
    grams = _unit(present_grams(pa.array(texts, pa.large_string())))
    chosen = np.random.default_rng(3).permutation(len(texts))[:LANDMARKS]
    landmarks = grams[chosen]
    kernel = (grams @ landmarks.T).astype(np.float64)
    own = np.array(languages)[:, None] == np.array(known)[None, :]
    balance = (len(texts) / (len(known) * own.sum(axis=0)) * own).sum(axis=1)[:, None]
    # ridge regression in the landmarks' feature space: its penalty is the landmarks' own kernel
    penalty = (landmarks @ landmarks.T).astype(np.float64) + 1e-6 * np.eye(len(landmarks))
    weights = np.linalg.solve(kernel.T @ (balance * kernel) + RIDGE * len(texts) / 100 * penalty, kernel.T @ (balance * own))
    return LanguageModel(known, landmarks.astype(np.float32), weights.astype(np.float32))


def training_passages(docs: DataFrame, size: int = PASSAGES) -> tuple[list[str], list[str]]:
    """At most about ``size`` passages of labelled documents (text, lang) and their languages."""
    rows = docs.where("lang is not null and length(trim(text)) > 0").select("doc_id", "text", "lang")
    n_languages = rows.select("lang").distinct().count()
    if not n_languages:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20))
    sizes = F.element_at(F.array(*map(F.lit, PASSAGE_CHARS)), (draw % len(PASSAGE_CHARS) + 1).cast("int"))
    begin = (draw % F.greatest(F.length("text") - sizes, F.lit(1)) + 1).cast("int")
    found = sample_by(rows, "lang", size // n_languages).select(F.substring("text", begin, sizes).alias("text"), "lang").toArrow()
    return found["text"].to_pylist(), found["lang"].to_pylist()


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document: doc_id, lang_pred and score; ``und`` with score 0 for a null text, one without
    letters, or where there is no model. The whole text counts; no column but doc_id and text is read."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 20):
                for at in range(0, len(part), 256):
                    rows = part.slice(at, 256)
                    names, best = np.full(len(rows), "und", object), np.zeros(len(rows))
                    if model:
                        scores = model.scores(rows["text"])
                        lettered = pc.fill_null(pc.match_substring_regex(rows["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
                        names[lettered] = np.array(model.languages, object)[scores.argmax(axis=1)][lettered]
                        best[lettered] = scores.max(axis=1)[lettered]
                    yield pa.record_batch([rows["doc_id"], pa.array(names, pa.string()), pa.array(best)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; one fold in three is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    texts, languages = training_passages(docs.where(fold("doc_id", 3) != 1))
    found = predict_languages(docs, fit(texts, languages) if texts else None)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
