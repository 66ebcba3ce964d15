"""Mixing a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting rakes the token counts of all (source, language, topic) cells until
each of the three margins has its target share, changing the cells' proportions no more than that
needs. A document is then kept with its cell's probability. No document can be kept more than once, so
a value that is rarer in the corpus than its target asks for keeps all its tokens, and the others
share the rest in proportion to their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.sources.tables import read_table, stored

MARGINS = ("source", "lang", "topic")
#: Power that turns natural shares into targets: 1 keeps them, 0 makes all values of a margin equal.
FLATTENING = 0.7
#: Share of the corpus's tokens that a sample is to have.
KEPT_TOKENS = 0.5
#: Raking ends when no value is further off than this part of the sample, or after so many rounds.
TOLERANCE = 1e-3
MAX_ROUNDS = 30

_DRAWS = 1 << 40


def topic(text: Column) -> Column:
    """What a text's form says it is about: the first sign that it shows."""
    return (
        F.when(text.contains(" | "), "tables")
        .when(text.contains("rights reserved") | text.contains("icense"), "licences")
        .when(text.contains("@"), "contacts")
        .when(text.contains("http"), "links")
        .otherwise("prose")
    )


def with_margins(docs: DataFrame, topics: Column | None = None) -> DataFrame:
    """The documents as ``document`` with their tokens (words) and the value of each margin; null counts as ''.

    ``topics`` tells a document's topic, such as a column of the table; by default its form does.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MARGINS[:-1]]
    about = topic(text) if topics is None else F.coalesce(topics.cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("document"), F.regexp_count(text, F.lit(r"\S+")).cast("double").alias("tokens"), *named, about.alias("topic"))


def flattened(cells: DataFrame, margin: str, power: float = FLATTENING) -> DataFrame:
    """Target shares of a margin: its natural shares to a power, brought to a sum of one."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return sums.join(sums.agg(F.sum("part").alias("whole")), F.lit(True)).select(margin, F.try_divide("part", "whole").alias("share"))


def goals(cells: DataFrame, margin: str, targets: DataFrame) -> DataFrame:
    """Every value of a margin with its target ``share`` (0 without one) and the tokens it ``has``."""
    shares = targets.groupBy(margin).agg(F.sum("share").cast("double").alias("share"))
    has = cells.groupBy(margin).agg(F.sum("tokens").alias("has"))
    return stored(has.join(shares, margin, "left").fillna(0.0, ["share"]), f"mixing-{margin}")


def within_reach(values: DataFrame, wanted: float) -> DataFrame:
    """``values`` with ``goal``: ``wanted`` tokens in proportion to the shares, but no more than a value has.

    What rare values lack is raised from the others; each pass finds those that this exhausts in turn.
    """
    level, raised = 0.0, wanted
    while raised > level * (1 + 1e-9):
        level = raised
        rare = F.col("share") * level >= F.col("has")
        used, left = values.where("share > 0").agg(F.sum(F.when(rare, F.col("has"))), F.sum(F.when(~rare, F.col("share")))).first()
        raised = (wanted - (used or 0.0)) / left if left else level
    return values.withColumn("goal", F.when(F.col("share") > 0, F.least(F.col("share") * level, F.col("has"))).otherwise(0.0))


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_tokens: float = KEPT_TOKENS) -> DataFrame:
    """``cells`` (a row per combination, with ``tokens``) with the ``probability`` that brings their margins to the targets.

    ``targets`` has a table (value, share) per margin; a value without a target is left out. About
    ``kept_tokens`` of all tokens remain, fewer where the values with targets have no more. A margin's sums
    are added up within tasks first, so a value with very many cells gathers nowhere. Where no mixture
    meets the goals of all margins at once, the last round stands; :func:`shares` shows what was reached.
    """
    values = {margin: goals(cells, margin, shares) for margin, shares in targets.items()}
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    wanted = min(kept_tokens * total, *(v.where("share > 0").agg(F.sum("has")).first()[0] or 0.0 for v in values.values()))
    aims = {margin: stored(within_reach(v, wanted).select(margin, "goal"), f"mixing-goal-{margin}") for margin, v in values.items()}
    cells = cells.withColumn("odds", F.lit(wanted / total if total else 0.0))
    kept = F.col("tokens") * F.least(F.lit(1.0), "odds")
    misses: list[float] = []
    # ends early where goals contradict each other: when three rounds take less than a fifth off the largest miss
    while len(misses) < MAX_ROUNDS and not (len(misses) > 3 and misses[-1] > 0.8 * misses[-4]):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin, aim in aims.items():
            now = cells.groupBy(margin).agg(F.sum(kept).alias("now")).join(aim, margin)
            change = now.select(margin, F.coalesce(F.try_divide("goal", "now"), F.lit(1.0)).alias("change"), F.abs(F.col("goal") - F.col("now")).alias("miss"))
            cells = cells.join(change, margin).withColumns({"odds": F.col("odds") * F.col("change"), "off": F.greatest("off", "miss")}).drop("change", "miss")
            # each margin's table is read twice by the next one, so unwritten plans would double with every margin
            cells = stored(cells, "mixing-round")
        misses.append(cells.agg(F.max("off")).first()[0] or 0.0)
        if misses[-1] <= TOLERANCE * wanted:
            break
    return cells.withColumn("probability", F.least(F.lit(1.0), "odds")).drop("odds", "off")


def mix(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, kept_tokens: float = KEPT_TOKENS, topics: Column | None = None, seed: int = 17
) -> DataFrame:
    """Every document as ``document`` with tokens, margins, ``probability`` and ``sampled``.

    ``targets`` gives a table (value, share) for any of 'source', 'lang' and 'topic'; the other margins
    aim at their flattened natural shares. The draw depends on doc_id and text alone, so a
    rerun takes the same documents; rows that are equal in both are taken or left together.
    Documents without words share the fate of their cell.
    """
    rows = with_margins(docs, topics)
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing-tokens")
    wanted = {m: (targets or {}).get(m) or flattened(cells, m) for m in MARGINS}
    drawn = stored(rake(cells, wanted, kept_tokens).select(*MARGINS, "probability"), "mixing-probabilities")
    draw = F.pmod(F.xxhash64(F.col("document.doc_id"), F.col("document.text"), F.lit(seed)), F.lit(_DRAWS)) / _DRAWS
    return rows.join(drawn, [*MARGINS], "left").withColumn("sampled", draw < F.col("probability"))


def shares(mixed: DataFrame, margin: str) -> DataFrame:
    """Per value of a margin its natural share of all tokens and the one expected in the sample."""
    kept = F.col("tokens") * F.col("probability")
    sums = mixed.groupBy(margin).agg(F.sum("tokens").alias("tokens"), F.sum(kept).alias("kept"))
    whole = sums.agg(F.sum("tokens").alias("all_tokens"), F.sum("kept").alias("all_kept"))
    return sums.join(whole, F.lit(True)).select(margin, F.try_divide("tokens", "all_tokens").alias("natural"), F.try_divide("kept", "all_kept").alias("sampled"))


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, kept_tokens: float = KEPT_TOKENS) -> DataFrame:
    """The sampled documents with their own columns; arguments as for :func:`mix`."""
    return mix(docs, targets, kept_tokens).where("sampled").select("document.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and draw of every document."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("document.doc_id", *MARGINS, F.col("tokens").cast("long").alias("tokens"), "probability", "sampled")
