"""Jobs over list records: name filters, scaled numbers, stepped ranges, capitalised names.

Each works element by element with Spark's higher-order array functions, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import arrays
from ..sources.tables import read_table


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lists")


def names_ending_with(spark: SparkSession, tables_dir: str, suffix: str = "n") -> DataFrame:
    """Per list, the names ending with ``suffix`` and how many there are."""
    matches = arrays.ending_with(F.col("names"), suffix)
    return word_lists(spark, tables_dir).select(
        "list_id", matches.alias("matches"), F.array_size(matches).alias("match_count")
    )


def scaled_numbers(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """Per list, every number multiplied by ``factor``."""
    return word_lists(spark, tables_dir).select(
        "list_id", arrays.scaled(F.col("numbers"), factor).alias("scaled")
    )


def stepped_range_above(spark: SparkSession, tables_dir: str, bound: int = 5) -> DataFrame:
    """Per row, the values of its stepped range that exceed ``bound``."""
    above = arrays.stepped_range_above(
        F.col("range_start"), F.col("range_stop"), F.col("range_step"), bound
    )
    return word_lists(spark, tables_dir).select("list_id", above.alias("above"))


def capitalized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list, the names with their first character upper-cased."""
    return word_lists(spark, tables_dir).select(
        "list_id", arrays.capitalized(F.col("names")).alias("capitalized")
    )


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

NAMES_ENDING_WITH_SQL = """
SELECT list_id, list_filter(names, lambda x: ends_with(x, 'n')) AS matches,
       CAST(len(list_filter(names, lambda x: ends_with(x, 'n'))) AS INTEGER) AS match_count
FROM word_lists
"""

SCALED_NUMBERS_SQL = """
SELECT list_id, list_transform(numbers, lambda x: x * 2) AS scaled FROM word_lists
"""

STEPPED_RANGE_ABOVE_SQL = """
SELECT list_id,
       CAST(list_filter(range(range_start, range_stop, range_step), lambda x: x > 5) AS INTEGER[]) AS above
FROM word_lists
"""

# The upper case of 'ß' is two letters ('SS'), so a leading 'ß' stays as it is.
CAPITALIZED_NAMES_SQL = """
SELECT list_id,
       list_transform(names, lambda x: CASE WHEN substr(x, 1, 1) = 'ß' THEN x
                                       ELSE upper(substr(x, 1, 1)) || substr(x, 2) END) AS capitalized
FROM word_lists
"""
