"""Delimited and plain text file sources.

Raw files are read the way they are delivered: with a header line, every column as text unless
a schema is declared, and values kept exactly as written (no trimming). Declared schemas are
matched to the file's columns by position; a field that does not parse as its type becomes
null while its row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Reader options that keep text exactly as written and read quoted fields RFC 4180 style.
# An unquoted empty field is a missing value (null) while a quoted empty field ("") is the
# empty string; the null marker is set to a character that never occurs in text so that the
# two stay apart.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
}


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    header: bool = True,
    schema: StructType | None = None,
    infer_types: bool = False,
    **options: str,
) -> DataFrame:
    """Rows of one or more delimited files, appended by column position.

    Without ``schema`` every column is text named from the first file's header (a blank header
    cell reads as ``_c0``); with ``infer_types`` Spark makes an extra pass to guess types.
    With ``schema`` the header line is skipped and the schema applied by position. A large file is
    read by many tasks, which takes every line break for the end of a row; pass ``multiLine="true"``
    where quoted values may hold line breaks, at the price of one task per file, or use
    :func:`csv_scan_spanning`.
    """
    reader = spark.read.options(**EXACT_TEXT).options(**options)
    reader = reader.option("sep", sep).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def _whole_rows(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every row of headed delimited files as one text ``value``, line breaks within quotes included.

    A line with an odd number of quotes opens or closes a value that goes on over line breaks. These
    lines are counted per part of a file that a task reads, which tells each task whether its part
    begins within a value; the end of a row that reaches into the next part is fetched beforehand.
    """
    text = spark.read.text(path if isinstance(path, str) else list(path), lineSep="\n")
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    odd = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.select(F.xxhash64(file, start).alias("part"), (odd % 2 == 1).alias("odd"), "value", file.alias("file"), start.alias("start"))
    # one row per part, which is as large as a task's input
    parts = sorted(lines.groupBy("file", "start", "part").agg(F.count_if("odd").alias("odd")).collect())
    within, opened = {}, False
    for row in parts:
        opened = opened and row.start > 0
        within[row.part] = opened
        opened ^= row.odd % 2 == 1
    first = {row.part for row in parts if row.start == 0}
    lines = lines.select("part", "odd", "value")

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads: dict[int, list[str]] = {}
        closed = set()
        for batch in batches:
            for part, odd, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part not in closed:
                    heads.setdefault(part, []).append(value)
                    closed.update([part] if odd else [])
        yield pa.record_batch([pa.array(heads, pa.int64()), pa.array(["\n".join(h) for h in heads.values()], pa.string())], names=["part", "value"])

    begun = [part for part, inside in within.items() if inside]
    heads = {row.part: row.value for row in lines.where(F.col("part").isin(begun)).mapInArrow(head, "part long, value string").collect()} if begun else {}
    rest, following = {}, []
    for row in reversed(parts):  # what a row that is open at a part's end still lacks
        rest[row.part] = following
        following = [heads[row.part], *([] if row.odd else following)] if within[row.part] else []

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, skipping, header, row = None, False, False, []
        for batch in batches:
            rows = []
            for part, odd, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    if row:
                        rows.append("\n".join(row + rest[now]))
                    now, skipping, header, row = part, within[part], part in first, []
                if skipping:
                    skipping = not odd
                elif row or odd:
                    row.append(value)
                    if odd and len(row) > 1:
                        rows.append("\n".join(row))
                        row = []
                else:
                    rows.append(value)
                if header and rows and not row:
                    rows.pop()
                    header = False
            yield pa.record_batch([pa.array(rows, pa.string())], names=["value"])
        if row:
            yield pa.record_batch([pa.array(["\n".join(row + rest[now])], pa.string())], names=["value"])

    return lines.mapInArrow(join, "value string").where("value != ''")


def csv_scan_spanning(
    spark: SparkSession, path: str | Sequence[str], sep: str = ",", schema: StructType | None = None, **options: str
) -> DataFrame:
    """Headed delimited files whose quoted values may hold line breaks, each file read by many tasks.

    Values that hold quotes must be quoted, with the quotes doubled. Without ``schema`` every column is
    text named from the header.
    """
    header = spark.read.text(path if isinstance(path, str) else list(path), lineSep="\n").first()
    schema = schema or csv_scan(spark, path, sep=sep, **options).schema
    rows = _whole_rows(spark, path)
    if header and header.value.endswith("\r"):
        rows = rows.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    return rows.select(F.from_csv("value", schema.toDDL(), {**EXACT_TEXT, "sep": sep, "lineSep": "\n", "multiLine": "true", **options}).alias("row")).select("row.*")


def csv_scan_typed(
    spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ",", **options: str
) -> DataFrame:
    """A delimited file with a header line, read with a declared schema.

    With ``multiLine="true"`` quoted values may hold line breaks (see :func:`csv_scan_spanning`).
    """
    if options.get("multiLine") == "true":
        return csv_scan_spanning(spark, path, sep, schema, **options)
    return csv_scan(spark, path, sep=sep, header=True, schema=schema, **options)


def tsv_scan(spark: SparkSession, path: str | Sequence[str], **options: str) -> DataFrame:
    """A tab-separated file with a header line, every column as text; ``multiLine`` as for :func:`csv_scan_typed`."""
    if options.get("multiLine") == "true":
        return csv_scan_spanning(spark, path, "\t", **options)
    return csv_scan(spark, path, sep="\t", header=True, **options)


def csv_scan_inferred(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    """Comma files with a header, column types inferred from the data (a folder or a list)."""
    return csv_scan(spark, paths, sep=",", header=True, infer_types=True, **options)


def text_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line (``value``), without its line terminator; empty lines give ''."""
    return spark.read.text(path if isinstance(path, str) else list(path), lineSep="\n")


def text_glob_scan(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Lines of every file in ``folder`` whose base name matches the wildcard ``pattern``.

    Returns ``file`` (the base name) and ``value``; the file name comes from the scan's
    metadata, so no per-file job is run.
    """
    lines = spark.read.option("pathGlobFilter", pattern).text(folder, lineSep="\n")
    return lines.select(F.col("_metadata.file_name").alias("file"), "value")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Data files anywhere below ``folder`` with their sizes in bytes (``path``, ``length``).

    Directories, empty files and hidden or bookkeeping files (names starting with '_' or '.')
    are left out. The listing is a distributed scan of file metadata; file contents are not
    read because only the metadata columns are selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )
    return files.where((F.col("length") > 0) & ~F.substring_index("path", "/", -1).rlike("^[_.]"))
