"""Address jobs: label French street addresses and export them per department.

Each address gets its department (the first two digits of its zero-padded postal code) and a
readable label of its source. The export writes headed ';'-separated CSVs per department
in a folder named for the code, with the code kept as a column in the files, and delivers the
same export to a second location. Departments absent from a run keep their earlier files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.addresses import department_code, department_postal_codes, source_label
from ..operators.deliveries import compare_deliveries
from ..operators.nearest import degrees, nearest_points
from ..operators.relational import distinct_non_null, keep_equal, keep_not_null
from ..session import run_folder
from ..sources.files import csv_scan
from ..sources.schemas import ADDRESS_SCHEMA
from ..sources.sinks import csv_sink, publish
from ..sources.tables import read_table, stored

LABELLED_SCHEMA = StructType(
    ADDRESS_SCHEMA.fields
    + [StructField("code_department", StringType()), StructField("libelle_source", StringType())]
)
# Partition folders of an export are named department=<code>.
EXPORT_FOLDER_COLUMN = "department"


def label_addresses(addresses: DataFrame) -> DataFrame:
    """Add ``code_department`` and ``libelle_source`` to every address."""
    return addresses.withColumns(
        {
            "code_department": department_code(F.col("code_postal")),
            "libelle_source": source_label(F.col("code_source_bano")),
        }
    )


def export_departments(labelled: DataFrame, paths: Sequence[str], sep: str = ";") -> None:
    """Write one CSV per department to each of ``paths``; rows without a department are skipped."""
    publish(labelled, paths, "code_department", folder_column=EXPORT_FOLDER_COLUMN, sep=sep)


def read_department_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """All rows of a per-department export, read back with their declared types.

    Quoted values may span lines, so each export file is parsed as a whole (one task per
    file; adaptive execution bounds the files' size).
    """
    return csv_scan(
        spark, f"{path.rstrip('/')}/{EXPORT_FOLDER_COLUMN}=*", sep=sep, header=True,
        schema=LABELLED_SCHEMA, recursiveFileLookup="true", multiLine="true",
    )


def update_exports(old: DataFrame, new: DataFrame, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """Bring per-department exports of the delivery ``old`` up to the delivery ``new``; return the differences.

    Only departments that an added, removed or changed address is in, or was in, are exported again.
    One that has no address left becomes a file with nothing but the header.
    """
    commune = F.substring("id_bano", 1, 5)  # an id begins with the code of its commune
    compared = compare_deliveries(old, new, "id_bano", "code_postal", commune)
    changes = stored(compared.select(
        "id_bano", "change", "changed_columns",
        department_code(F.col("old_code_postal")).alias("old_department"), department_code(F.col("new_code_postal")).alias("new_department"),
    ), "address-changes")
    # two characters each, so this list stays short however many addresses differ
    concerned = changes.select(F.explode(F.array("old_department", "new_department")).alias("code")).where("code is not null").distinct()
    codes = [row.code for row in concerned.collect()]
    delivered = label_addresses(new).where(F.col("code_department").isin(codes))
    export_departments(delivered, paths, sep)
    left = {row.code_department for row in delivered.select("code_department").distinct().collect()}
    for code in sorted(set(codes) - left):
        for path in paths:
            csv_sink(delivered.limit(0), f"{path.rstrip('/')}/{EXPORT_FOLDER_COLUMN}={code}", sep)
    return changes


def export_address_file(
    spark: SparkSession, csv_path: str, paths: Sequence[str], sep: str = ","
) -> DataFrame:
    """The whole address pipeline from a delivered file: read the headed CSV with the declared
    schema, label every address, export one CSV per department to each of ``paths``; return
    the exported rows."""
    labelled = label_addresses(csv_scan(spark, csv_path, sep=sep, header=True, schema=ADDRESS_SCHEMA))
    export_departments(labelled, paths)
    return keep_not_null(labelled, "code_department")


# ---- named jobs -------------------------------------------------------------------------


def address_labelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with its department code and source label."""
    return label_addresses(read_table(spark, tables_dir, "addresses"))


def address_department_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct department codes present in the addresses."""
    return distinct_non_null(address_labelling(spark, tables_dir), "code_department")


def department_addresses(spark: SparkSession, tables_dir: str, department: str = "75") -> DataFrame:
    """The labelled addresses of one department.

    Beside the exact test on the department code, a range test on the stored postal code
    reaches the Parquet reader, which then skips row groups holding other departments.
    """
    addresses = read_table(spark, tables_dir, "addresses")
    postal_range = department_postal_codes(F.col("code_postal"), department)
    if postal_range is not None:
        addresses = addresses.where(postal_range)
    return keep_equal(label_addresses(addresses), "code_department", department)


def department_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses per department and source label, as the export would hold them."""
    labelled = address_labelling(spark, tables_dir)
    return (
        labelled.where(F.col("code_department").isNotNull())
        .groupBy("code_department", "libelle_source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def address_department_export(
    spark: SparkSession, tables_dir: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Export the labelled addresses per department to two locations; return the exported rows.

    ``paths`` default to two new folders under the session's shared folder.
    """
    labelled = address_labelling(spark, tables_dir)
    if paths is None:
        base = run_folder(spark, "addresses")
        paths = [f"{base}/delivery_1", f"{base}/delivery_2"]
    export_departments(labelled, paths)
    return keep_not_null(labelled, "code_department")


def cadastre_nearest_osm(
    spark: SparkSession, tables_dir: str, source: str = "CAD", other: str = "OSM"
) -> DataFrame:
    """For each cadastral address the nearest OpenStreetMap address and its distance in metres.

    Repeated rows count once. An address whose latitude or longitude is no number in range has no
    position and finds nothing, like all addresses if the other source has no position at all.
    """
    addresses = read_table(spark, tables_dir, "addresses").where(F.col("code_source_bano").isin(source, other))
    placed = addresses.select(
        "code_source_bano", F.col("id_bano").alias("id"),
        degrees(F.col("latitude"), 90).alias("latitude"), degrees(F.col("longitude"), 180).alias("longitude"),
    ).distinct()
    with_place = placed.where("latitude is not null and longitude is not null")
    found = nearest_points(keep_equal(with_place, "code_source_bano", source), keep_equal(with_place, "code_source_bano", other))
    return keep_equal(placed, "code_source_bano", source).select("id").join(found, "id", "left").withColumnRenamed("id", "id_bano")


# ---- the same jobs stated in DuckDB SQL over the raw table -------------------------------

ADDRESS_LABELLING_SQL = """
SELECT *, substr(lpad(CAST(code_postal AS VARCHAR), 5, '0'), 1, 2) AS code_department,
       CASE code_source_bano WHEN 'OSM' THEN 'OpenStreeMap' WHEN 'DD' THEN 'OpenData'
            WHEN 'O+O' THEN 'OpenData OSM' WHEN 'CAD' THEN 'Cadastre'
            WHEN 'C+O' THEN 'Cadastre OSM' END AS libelle_source
FROM addresses
"""

ADDRESS_DEPARTMENT_CODES_SQL = f"""
SELECT DISTINCT code_department FROM ({ADDRESS_LABELLING_SQL}) WHERE code_department IS NOT NULL
"""

DEPARTMENT_ADDRESSES_SQL = f"""
SELECT * FROM ({ADDRESS_LABELLING_SQL}) WHERE code_department = '75'
"""

DEPARTMENT_EXPORT_COUNTS_SQL = f"""
SELECT code_department, libelle_source, COUNT(*) AS n
FROM ({ADDRESS_LABELLING_SQL})
WHERE code_department IS NOT NULL
GROUP BY code_department, libelle_source
"""

ADDRESS_DEPARTMENT_EXPORT_SQL = f"""
SELECT * FROM ({ADDRESS_LABELLING_SQL}) WHERE code_department IS NOT NULL
"""
