"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models are word bigrams that count an expression by how many different words it follows, so
copies of a document add nothing. An absolute discount takes the first few of these from every
expression; the mass backs off from pairs of words to single words, from words to their stems, and
from there to the counts that both classes share. A rare expression therefore says nothing about
toxicity until one class uses it, or words like it, in various places.

A document's evidence is the difference of its two log-likelihoods per word, over the whole text
and in its most toxic passage. A logistic regression on documents that neither model has seen
turns these two numbers into a probability.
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
from comptoir.llm.words import hash_words, join_hashes, owners, slices, split_words
from comptoir.operators.joins import bounded_broadcast
from comptoir.sources.tables import read_table, stored

#: Labelled documents of each class that the counts are taken from, and that the scores are calibrated on.
TEXTS_PER_CLASS = 8_000
CALIBRATION_TEXTS_PER_CLASS = 2_000
#: Words of a passage: long enough for a phrase, short enough for one insult to stand out.
PASSAGE = 5

#: Different preceding words that an expression of a class loses to the shared counts.
DISCOUNT = 4

#: Letters at the beginning of a word that stand for all its forms.
STEM_CHARS = 5

_EDGES = ".,;:!?\"'()[]{}*#$%&|<>-"
_START = np.uint64(0x5BD1E9955BD1E995)


@dataclass
class _Words:
    """Hashes of a batch's distinct words and of their stems, without case and punctuation at their ends;
    each word of the texts as a place in these, and where each text starts."""

    hashes: np.ndarray
    stems: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        codes, starts, words = split_words(texts, lower=True)
        words = pc.utf8_lower(pc.ascii_trim(words, characters=_EDGES))
        return cls(hash_words(words), hash_words(pc.utf8_slice_codeunits(words, 0, STEM_CHARS)), codes, starts)

    def before(self, hashes: np.ndarray) -> np.ndarray:
        """For the hashes of all words in order: that of the word before, or of a text's start."""
        result = np.concatenate([[_START], hashes[:-1]]).astype(np.uint64)[: len(hashes)]
        result[self.starts[:-1][self.starts[:-1] < len(hashes)]] = _START
        return result


@dataclass
class ToxicityModel:
    """Tables by hash with a value for each class, toxic first. ``stems`` and ``words``: probability of
    a stem, and of a word that has counts of its own; ``pairs``: what a word pair adds to its second
    word; ``contexts``: how much of the second word's own probability counts after the first.
    ``backoff``: mass that words leave to stems, and stems to the shared counts."""

    stems: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]
    pairs: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]
    backoff: np.ndarray
    calibration: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: log-likelihood difference per word over the text and in its most toxic passage, and the logarithm of its length."""
        words = _Words.of(texts)
        now, starts = words.hashes[words.codes], words.starts
        sizes = np.diff(starts)
        result = np.column_stack([np.zeros((len(sizes), 2)), np.log1p(sizes)])
        if not len(now):
            return result
        # what is unknown to both classes has the same shared probability in both, so any value will do
        stem = _look_up(self.stems, words.stems, self.backoff[1] * 1e-7)
        single = _look_up(self.words, words.hashes, self.backoff[0] * stem * 1e-3)[words.codes]
        before = words.before(now)
        weight = _look_up(self.contexts, words.hashes, np.ones(2))[np.concatenate([[0], words.codes[:-1]])]
        weight[starts[:-1][sizes > 0]] = _look_up(self.contexts, np.array([_START]), np.ones(2))
        both = _look_up(self.pairs, join_hashes(before, now), np.zeros(2)) + weight * single
        gain = np.log(both[:, 0]) - np.log(both[:, 1])
        gain[now == before] = 0  # a word said again at once tells nothing new
        total = np.concatenate([[0.0], np.cumsum(gain)])
        result[:, 0] = (total[starts[1:]] - total[starts[:-1]]) / np.maximum(sizes, 1)
        at = np.arange(len(now))
        passages = (total[np.minimum(at + PASSAGE, starts[1:][owners(starts)])] - total[at]) / PASSAGE
        result[sizes > 0, 1] = np.maximum.reduceat(passages, starts[:-1][sizes > 0])
        return result

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return _logistic(self.evidence(texts), self.calibration)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.broadcast_to(otherwise, (len(keys), 2))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[at] == keys)[:, None], values[at], otherwise)


def _logistic(evidence: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ calibration[:-1] + calibration[-1], -30, 30)))


def _fit_logistic(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge, which keeps separable classes finite."""
    x, found = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(evidence.shape[1] + 1)
    for _ in range(50):
        p = _logistic(evidence, found)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(found)), x.T @ (weight * (toxic - p)) - 1e-2 * found)
        found = found + step
        if np.abs(step).max() < 1e-6:
            break
    return found


def _pair_counts(labelled: DataFrame) -> DataFrame:
    """How many different words each word pair follows in toxic and in ordinary texts, by the hashes of its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                words = _Words.of(rows["text"])
                now = words.hashes[words.codes]
                before = words.before(now)
                hashes = {"earlier": words.before(before), "before": before, "word": now, "stem": words.stems[words.codes]}
                columns = {k: v.view(np.int64) for k, v in hashes.items()}
                columns["toxic"] = rows["toxic"].to_numpy(zero_copy_only=False)[owners(words.starts)]
                yield from pa.table(columns).group_by(list(columns)).aggregate([]).to_batches()

    found = labelled.select("text", "toxic").mapInArrow(count, "earlier long, before long, word long, stem long, toxic long")
    found = found.repartition("before", "word").distinct()  # one exchange serves both groupings
    return found.groupBy("before", "word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def _sampled(labelled: DataFrame, size: int) -> DataFrame:
    """About ``size`` documents of each class. Their ids are drawn first, so that joined labels exchange no other texts."""
    drawn = stored(sample_by(labelled.select("doc_id", "toxic"), "toxic", size).distinct(), "drawn-documents")
    drawn = bounded_broadcast(drawn.select(F.col("doc_id").alias("drawn_id"), F.col("toxic").alias("drawn_class")))
    same_id = F.col("doc_id").eqNullSafe(F.col("drawn_id"))
    return labelled.join(drawn, same_id, "left_semi").join(drawn, same_id & (F.col("toxic") == F.col("drawn_class")), "left_semi")


def _table(rows: DataFrame, *keys: str, values: tuple[str, ...] = ("toxic", "ordinary")) -> tuple[np.ndarray, np.ndarray]:
    """Collect key hashes and values as arrays sorted by key."""
    found = rows.select(*keys, *values).toArrow()
    columns = [found[k].to_numpy().astype(np.int64).view(np.uint64) for k in keys]
    key = columns[0] if len(keys) == 1 else join_hashes(*columns)
    order = np.argsort(key)
    return key[order], np.column_stack([found[v].to_numpy() for v in values]).astype(float)[order]


def fit(labelled: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """Fit on documents (doc_id, text) with ``toxic`` 1 or 0; None unless both classes occur.

    Counts come from at most about ``texts_per_class`` documents of each class, which bounds the
    model that every task holds; rows with a null label or text teach nothing.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("doc_id", "text", F.col("toxic").cast("long").alias("toxic"))
    apart = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(5)) == 0
    pairs = stored(_pair_counts(_sampled(labelled.where(~apart), texts_per_class)), "toxicity-pairs")
    classes = ("toxic", "ordinary")
    followed = pairs.groupBy("word", "stem").agg(*(F.sum((F.col(c) > 0).cast("long")).alias(c) for c in classes))
    stems = followed.groupBy("stem").agg(*(F.sum(c).alias(c) for c in classes))
    kept = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0)) for c in classes}
    sums = [x.agg(*(F.sum(c) for c in classes), *(F.sum(kept[c]) for c in classes), F.count("*")).first() for x in (followed, stems)]
    if not (sums[0][0] and sums[0][1]):
        return None
    totals = np.array(sums[0][:2], dtype=float)
    backoff = np.array([1 - np.array(x[2:4]) / totals for x in sums])
    some = " or ".join(f"{c} > {DISCOUNT}" for c in classes)

    stem_hashes, counts = _table(stems, "stem")
    shared = (counts.sum(axis=1, keepdims=True) + 1) / (totals.sum() + len(counts) + 1)
    by_stem = (stem_hashes, np.maximum(counts - DISCOUNT, 0) / totals + backoff[1] * shared)
    own = followed.where(some).join(stems.select("stem", *(F.col(c).alias(f"{c}_stem") for c in classes)), "stem")
    words, counts = _table(own, "word", values=(*classes, *(f"{c}_stem" for c in classes)))
    of_stem = np.maximum(counts[:, 2:] - DISCOUNT, 0) / totals + backoff[1] * (counts[:, 2:].sum(axis=1, keepdims=True) + 1) / (totals.sum() + len(stem_hashes) + 1)
    in_stem = (counts[:, :2].sum(axis=1, keepdims=True) + 1) / (counts[:, 2:].sum(axis=1, keepdims=True) + 1)
    single = np.maximum(counts[:, :2] - DISCOUNT, 0) / totals + backoff[0] * of_stem * in_stem

    contexts = pairs.groupBy("before").agg(*(F.sum(c).alias(f"{c}_all") for c in classes), *(F.sum(kept[c]).alias(f"{c}_kept") for c in classes))
    contexts = contexts.where("toxic_kept > 0 or ordinary_kept > 0")
    left = [(1 - F.coalesce(F.try_divide(f"{c}_kept", f"{c}_all"), F.lit(0.0))).alias(c) for c in classes]
    frequent = pairs.where(some).join(contexts, "before")
    mass = [F.coalesce(F.try_divide(kept[c], F.col(f"{c}_all")), F.lit(0.0)).alias(c) for c in classes]
    model = ToxicityModel(
        by_stem, (words, single), _table(frequent.select("before", "word", *mass), "before", "word"), _table(contexts.select("before", *left), "before"), backoff, np.zeros(4)
    )

    unseen = labelled.where(apart)
    sizes = {r[0]: r[1] for r in unseen.groupBy("toxic").count().collect()}
    if len(sizes) == 2:
        judged = _with_evidence(_sampled(unseen, CALIBRATION_TEXTS_PER_CLASS), model).toArrow()
        toxic = judged["toxic"].to_numpy()
        share = np.array([sizes[0], sizes[1]]) / np.maximum(np.bincount(toxic, minlength=2), 1)
        model.calibration = _fit_logistic(np.column_stack([judged[c].to_numpy() for c in ("whole", "peak", "size")]), toxic, share[toxic])
    else:
        model.calibration = np.array([1.0, 1.0, 0.0, -1.0])
    return model


def _with_evidence(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = sent.value.evidence(rows["text"])
                yield pa.record_batch([rows["toxic"], *map(pa.array, found.T)], names=["toxic", "whole", "peak", "size"])

    return labelled.select("text", "toxic").mapInArrow(judge, "toxic long, whole double, peak double, size double")


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Per document: doc_id and its ``score`` from 0 to 1, from the whole text and nothing else.

    Null and empty texts get the score of a text without evidence. Without a model every score is 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = sent.value.scores(rows["text"]) if sent.value else np.zeros(len(rows))
                yield pa.record_batch([rows["doc_id"], pa.array(found)], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, score double")


def leave_out_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents that score below 0.5, with their own columns; texts stay in their task."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.filter(pa.array(sent.value.scores(rows["text"]) < 0.5)) if sent.value else rows

    return docs.mapInArrow(select, docs.schema)


def with_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Text of the labelled documents with their label; rows of ``labels`` that agree count once."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label).distinct()
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in five of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    found = score(docs, fit(with_labels(docs, labels, "toxic")))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
