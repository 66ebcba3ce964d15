"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects a document when one of its shares (symbols, repeated lines, ...) exceeds a
cutoff. For every stratum, such as a language, the strictest cutoff is chosen for which labelled
good documents prove, by an exact binomial bound, that at most a given share of good documents is
rejected. The error probability is divided by the number of strata and rules tested; the cutoffs
of one rule are tried from the most lenient on, which needs no further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.sources.tables import read_table, stored

#: Share of good documents of a stratum that all rules together may reject, and how sure that must be.
MAX_FALSE_REJECTION = 0.04
CONFIDENCE = 0.95
#: Cutoffs tried for every rule, most lenient first.
CUTOFFS = (0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
#: Shares that the rules limit: numerator over denominator of ``measures``.
RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "shout_share": ("n_shouts", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
MIN_WORDS = 50

_WORD = "[^ \\t-\\r]+"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated(words: Column) -> Column:
    """Words inside a run of three words that occurs more than once; runs are compared by a 64-bit hash."""

    def run(at: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, at + i) for i in range(3))).alias("hash"), at.alias("at"))

    def covered(runs: Column) -> Column:
        # equal runs are neighbours once sorted
        equal = F.filter(F.sequence(F.lit(1), F.size(runs) - 1), lambda i: F.get(runs, i)["hash"] == F.get(runs, i - 1)["hash"])
        starts = F.flatten(F.transform(equal, lambda i: F.array(F.get(runs, i - 1)["at"], F.get(runs, i)["at"])))
        return F.size(F.array_distinct(F.flatten(F.transform(F.array_distinct(starts), lambda p: F.array(p, p + 1, p + 2)))))

    runs = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), run))
    return F.when(F.size(words) > 3, _with(runs, covered)).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules are about in a struct column ``measures``.

    A null text counts as empty. Words are runs of characters other than ASCII white space; a
    repeated line is one that has a word and equals an earlier line of the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def counts(lines: Column, words: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated(words),
            "n_lines": F.size(lines),
            "n_shouts": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in named.items()))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return docs.withColumn("measures", _with(F.struct(lines.alias("lines"), words.alias("words")), lambda x: counts(x["lines"], x["words"])))


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them repeated."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _share(m: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))


def _log_factorial(n: Column) -> Column:
    """Exact to about 12 digits: Stirling's series from 21 on."""
    n = n.cast("double")
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n) + 1 / (1260 * n * n * n * n * n)
    return F.when(n > 20, series).otherwise(F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double")))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials; 1 where ``k`` is not below the mean."""
    log_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    # terms below k shrink at least geometrically; this many standard deviations hold all that counts
    steps = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 50)

    def add(done: Column, step: Column) -> Column:
        i = k - step
        term = done["term"] * i * ((1 - p) / p) / (n - i + 1)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), steps.cast("long")), start, add, lambda done: done["sum"])
    return F.when(k < n * p, F.least(F.lit(1.0), F.exp(log_term) * total)).otherwise(1.0)


def certified_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """Per stratum the strictest proven cutoff of each rule (null: none is proven, the rule stays off).

    ``good`` has a row per good document with its ``stratum`` and the shares named in ``RULES``.
    Documents count as independent draws from their stratum.
    """
    tests = len(RULES) * max(1, good.select("stratum").distinct().count())
    each = max_false_rejection / len(RULES)
    counts = [F.sum((F.col(rule) > cutoff).cast("long")).alias(f"{rule} {i}") for rule in RULES for i, cutoff in enumerate(CUTOFFS)]
    counted = good.groupBy("stratum").agg(F.count("*").alias("n"), *counts)

    def strictest(rule: str) -> Column:
        tried = F.array(*(F.struct(F.col(f"{rule} {i}").alias("k"), F.lit(cutoff).alias("cutoff")) for i, cutoff in enumerate(CUTOFFS)))
        proven = F.filter(tried, lambda x: binomial_at_most(x["k"], F.col("n"), each) <= (1 - confidence) / tests)
        return F.array_min(F.transform(proven, lambda x: x["cutoff"])).alias(f"max_{rule}")

    return counted.select("stratum", *map(strictest, RULES))


def learn_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Proven cutoffs per stratum from documents (doc_id, stratum, measures) and labels (doc_id, quality; 1: good).

    Only documents that pass the base rules count, as only these can still be rejected.
    """
    shares = [_share(F.col("measures"), rule).alias(rule) for rule in RULES]
    known = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where(~base_failed(F.col("measures"))).select("doc_id", "stratum", *shares).join(known, "doc_id").drop("doc_id")
    return stored(certified_cutoffs(stored(good, "quality-holdout")), "quality-cutoffs")


def with_verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a stratum without proven cutoffs has only the base rules."""
    failed = base_failed(F.col("measures"))
    within = [F.coalesce(_share(F.col("measures"), rule) <= F.col(f"limits.max_{rule}"), F.lit(True)) for rule in RULES]
    limits = cutoffs.select(F.struct("*").alias("limits"))
    judged = measured.join(limits, F.col("stratum") == F.col("limits.stratum"), "left")
    # one value, not a chain of conditions: Spark would test the first ones earlier, and measure each text twice for it
    return judged.withColumn("base_failed", failed).withColumn("kept", F.array_min(F.array(~failed, *within))).drop("limits")


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("stratum")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document: doc_id, stratum, measures, ``base_failed`` and ``kept``.

    Documents whose stratum column is null form a stratum of their own. Repeated rows are judged
    alike; an empty table has an empty result.
    """
    measured = stored(with_measures(docs.select("doc_id", "text", _stratum(stratum))).drop("text"), "quality-measures")
    return with_verdict(measured, learn_cutoffs(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    Texts are measured again rather than joined to their verdicts, so they are never shuffled.
    """
    measured = stored(with_measures(docs.select("doc_id", "text", _stratum(stratum))).drop("text"), "quality-measures")
    rows = with_measures(docs.select(F.struct("*").alias("document"), "text", _stratum(stratum)))
    return with_verdict(rows, learn_cutoffs(measured, labels)).where("kept").select("document.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; cutoffs are proven on the quality labels, per language."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("measures")[c].alias(c) for c in counts), "base_failed", "kept")
