"""Word-level operators over lines of text.

Tokens are the pieces between single spaces, empty pieces dropped; case and punctuation are
kept. Counting is a grouped count with map-side partial aggregation, so very frequent words
do not concentrate rows in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.strings import comma_space_tokens, space_tokens


def split_words(lines: DataFrame, text: str = "value", lower: bool = False) -> DataFrame:
    """Add ``words``: the array of space-separated tokens of each line (lower-cased if asked)."""
    value = F.lower(F.col(text)) if lower else F.col(text)
    return lines.withColumn("words", space_tokens(value))


def word_occurrences(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (``token``), with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(space_tokens(F.col(text))).alias("token"))


def explode_words(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row ``(texte, valeur=1)`` per token occurrence."""
    return word_occurrences(lines, text).select(
        F.col("token").alias("texte"), F.lit(1).alias("valeur")
    )


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each distinct token: ``texte``, ``valeur``."""
    return (
        word_occurrences(lines, text)
        .groupBy(F.col("token").alias("texte"))
        .agg(F.count(F.lit(1)).alias("valeur"))
    )


def file_word_weights(lines: DataFrame, file: str = "file_name", text: str = "value") -> DataFrame:
    """How strongly each token marks each file: ``texte``, ``occurrences``, ``files``, ``weight``.

    ``files`` counts the files that contain the token. The weight is occurrences x ln(N / files) for N
    files in all, those without tokens included; a token of every file has weight 0.
    """
    counts = word_occurrences(lines, text, (file,)).groupBy(file, F.col("token").alias("texte")).agg(F.count(F.lit(1)).alias("occurrences"))
    files = counts.groupBy("texte").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select(file).distinct().count()
    weight = F.col("occurrences") * F.log(F.lit(float(all_files)) / F.col("files"))
    return counts.join(files, "texte").select(file, "texte", "occurrences", "files", weight.alias("weight"))


def tokens_containing(lines: DataFrame, needle: str, text: str = "value", key: str = "line_id") -> DataFrame:
    """Token occurrences that contain ``needle`` (case-sensitive), with their line's key.

    Only lines that contain the needle can hold such a token, so other lines are dropped
    before they are split.
    """
    candidates = lines.where(F.col(text).contains(needle))
    words = word_occurrences(candidates, text, keep=(key,))
    return words.where(F.col("token").contains(needle))


def tokens_starting_with(lines: DataFrame, prefix: str, text: str = "value", key: str = "line_id") -> DataFrame:
    """Token occurrences that start with ``prefix`` (case-sensitive), with their line's key.

    Only lines that contain the prefix can hold such a token, so other lines are dropped
    before they are split.
    """
    candidates = lines.where(F.col(text).contains(prefix))
    words = word_occurrences(candidates, text, keep=(key,))
    return words.where(F.col("token").startswith(prefix))


def comma_space_tokens_of(lines: DataFrame, text: str = "value", key: str = "line_id") -> DataFrame:
    """Token occurrences between single commas or spaces, with their line's key."""
    return lines.select(key, F.explode(comma_space_tokens(F.col(text))).alias("token"))


def line_profile(lines: DataFrame, keyword: str = "banane", text: str = "value", key: str = "line_id") -> DataFrame:
    """Each line lower-cased, its length and whether the original line contains ``keyword``."""
    value = F.col(text)
    return lines.select(
        key,
        F.lower(value).alias("value_lower"),
        F.length(value).alias("length"),
        value.contains(keyword).alias("has_keyword"),
    )


def line_profile_upper(lines: DataFrame, keyword: str = "banane", text: str = "value", key: str = "line_id") -> DataFrame:
    """Each line upper-cased (full case mapping), its keyword flag and its original length."""
    value = F.col(text)
    return lines.select(
        key,
        F.upper(value).alias("value_upper"),
        value.contains(keyword).alias("has_keyword"),
        F.length(value).alias("length"),
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by token in code-point order, ranked 1..k.

    The ordered limit runs as a per-task top-k and a merge; only the ``k`` survivors are
    numbered.
    """
    order = [F.col("valeur").desc(), F.col("texte").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "texte", "valeur"
    )


def counts_as_lines(counts: DataFrame) -> DataFrame:
    """Each count written as ``(word,count)`` text, without escaping."""
    return counts.select(
        F.concat(F.lit("("), F.col("texte"), F.lit(","), F.col("valeur").cast("string"), F.lit(")")).alias("line")
    )


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.0001, text: str = "value") -> DataFrame:
    """Tokens whose share of all token occurrences is at least ``support``, with their counts.

    Two passes in bounded memory, planned as one query. The first keeps, per task, a fixed
    number of counters (Spark's frequent-items summary, a Misra-Gries style sketch of
    ``1 / (support - error)`` counters that never misses a token above that share) and merges
    them into a candidate list of bounded length, which is broadcast. The second counts only
    those candidates, so state never grows with the vocabulary. Estimates are exact counts of
    the candidates; the share test against the total number of occurrences (a scalar
    subquery) is done in integers, so a token at exactly ``support`` is kept.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    words = word_occurrences(lines, text).select("token")
    total = lines.agg(F.sum(F.size(space_tokens(F.col(text))))).scalar()
    candidates = words.stat.freqItems(["token"], support - error).select(
        F.explode("token_freqItems").alias("token")
    )
    counted = (
        words.join(F.broadcast(candidates), "token", "left_semi")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("estimate"))
    )
    share = Fraction(str(support))
    return counted.where(F.col("estimate") * share.denominator >= total * share.numerator).select(
        F.col("token").alias("texte"), "estimate"
    )
