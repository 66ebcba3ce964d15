"""Text jobs over lines of text files: tokens, word counts, filters, profiles and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import trimmed_length as trimmed_length_of
from ..operators import text as ops
from ..session import run_folder
from ..sources.sinks import text_sink
from ..sources.tables import read_table


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's array of space-separated words."""
    return ops.split_words(text_lines(spark, tables_dir)).select("line_id", "words")


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(texte, 1)`` row per word occurrence."""
    return ops.explode_words(text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return ops.word_count(text_lines(spark, tables_dir))


def file_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of every word in every text file, to find a file's keywords."""
    return ops.file_word_weights(text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked."""
    return ops.top_words(word_count(spark, tables_dir), k)


def frequent_words_approx(
    spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Words making up at least ``support`` of all occurrences, found in bounded memory."""
    return ops.frequent_words(text_lines(spark, tables_dir), support, error)


def token_contains_filter(spark: SparkSession, tables_dir: str, needle: str = "Banane") -> DataFrame:
    """Word occurrences containing ``needle``, case-sensitively."""
    found = ops.tokens_containing(text_lines(spark, tables_dir), needle)
    return found.select("line_id", F.col("token").alias("texte"), F.lit(1).alias("valeur"))


def prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = "L") -> DataFrame:
    """Word occurrences starting with ``prefix``, case-sensitively."""
    return ops.tokens_starting_with(text_lines(spark, tables_dir), prefix)


def line_profile(spark: SparkSession, tables_dir: str, keyword: str = "banane") -> DataFrame:
    """Each line lower-cased, with its length and keyword flag."""
    return ops.line_profile(text_lines(spark, tables_dir), keyword)


def line_profile_upper(spark: SparkSession, tables_dir: str, keyword: str = "banane") -> DataFrame:
    """Each line upper-cased, with its keyword flag and length."""
    return ops.line_profile_upper(text_lines(spark, tables_dir), keyword)


def trimmed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's length without surrounding blanks."""
    return text_lines(spark, tables_dir).select(
        "line_id", trimmed_length_of(F.col("value")).alias("trimmed_length")
    )


def comma_space_tokens_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the comma-or-space tokens as plain text, one per line; return them with line ids.

    ``path`` defaults to a new folder under the session's shared folder; an existing folder
    is never overwritten.
    """
    tokens = ops.comma_space_tokens_of(text_lines(spark, tables_dir))
    text_sink(tokens.select("token"), path or run_folder(spark, "tokens"))
    return tokens


def word_count_text_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the word counts as '(word,count)' text lines; return those lines."""
    lines = ops.counts_as_lines(word_count(spark, tables_dir))
    text_sink(lines, path or run_folder(spark, "word_counts"))
    return lines


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

_WORDS_SQL = "list_filter(string_split(value, ' '), lambda x: x <> '')"

SPLIT_WORDS_SQL = f"SELECT line_id, {_WORDS_SQL} AS words FROM text_lines"

EXPLODE_WORDS_SQL = f"SELECT unnest({_WORDS_SQL}) AS texte, 1 AS valeur FROM text_lines"

WORD_COUNT_SQL = f"""
SELECT texte, COUNT(*) AS valeur FROM (SELECT unnest({_WORDS_SQL}) AS texte FROM text_lines)
GROUP BY texte
"""

FILE_WORD_WEIGHTS_SQL = f"""
WITH counts AS (SELECT file_name, texte, COUNT(*) AS occurrences
                FROM (SELECT file_name, unnest({_WORDS_SQL}) AS texte FROM text_lines) GROUP BY ALL)
SELECT file_name, texte, occurrences, COUNT(*) OVER (PARTITION BY texte) AS files,
       occurrences * ln((SELECT COUNT(DISTINCT file_name) FROM text_lines) / files) AS weight
FROM counts
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY valeur DESC, texte) AS INTEGER) AS rank, texte, valeur
FROM ({WORD_COUNT_SQL})
ORDER BY valeur DESC, texte
LIMIT 100
"""

FREQUENT_WORDS_APPROX_SQL = f"""
SELECT texte, valeur AS estimate
FROM ({WORD_COUNT_SQL})
WHERE valeur >= ceil(0.001 * (SELECT SUM(valeur) FROM ({WORD_COUNT_SQL})))
"""

TOKEN_CONTAINS_FILTER_SQL = f"""
SELECT line_id, texte, 1 AS valeur
FROM (SELECT line_id, unnest({_WORDS_SQL}) AS texte FROM text_lines)
WHERE contains(texte, 'Banane')
"""

PREFIX_FILTER_SQL = f"""
SELECT line_id, token
FROM (SELECT line_id, unnest({_WORDS_SQL}) AS token FROM text_lines)
WHERE starts_with(token, 'L')
"""

LINE_PROFILE_SQL = """
SELECT line_id, lower(value) AS value_lower, CAST(length(value) AS INTEGER) AS length,
       contains(value, 'banane') AS has_keyword
FROM text_lines
"""

# The full upper case of 'ß' is 'SS'.
LINE_PROFILE_UPPER_SQL = """
SELECT line_id, upper(replace(value, 'ß', 'SS')) AS value_upper,
       contains(value, 'banane') AS has_keyword, CAST(length(value) AS INTEGER) AS length
FROM text_lines
"""

TRIMMED_LENGTH_SQL = """
SELECT line_id,
       CAST(length(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER)
         AS trimmed_length
FROM text_lines
"""

COMMA_SPACE_TOKENS_EXPORT_SQL = """
SELECT line_id, unnest(list_filter(string_split_regex(value, '[, ]'), lambda x: x <> '')) AS token
FROM text_lines
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT '(' || texte || ',' || CAST(valeur AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})
"""
