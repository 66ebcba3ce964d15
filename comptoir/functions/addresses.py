"""Expressions that label French street addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable names of the address source codes; the spelling 'OpenStreeMap' is the delivered one.
SOURCE_LABELS = {
    "OSM": "OpenStreeMap",
    "DD": "OpenData",
    "O+O": "OpenData OSM",
    "CAD": "Cadastre",
    "C+O": "Cadastre OSM",
}


def department_code(postal_code: Column, pad: bool = True) -> Column:
    """Department of a postal code: its first two digits.

    Postal codes are stored as integers, so those of departments 01-09 lost their leading zero;
    ``pad`` restores it (1400 gives '01'). With ``pad=False`` the digits are read as stored.
    """
    text = postal_code.cast("string")
    if pad:
        text = F.lpad(text, 5, "0")
    return F.substring(text, 1, 2)


def department_postal_codes(postal_code: Column, department: str) -> Column | None:
    """A range test on the stored postal code that every address of ``department`` passes.

    Department 75 covers the codes 75000-75999, department 01 the codes 1000-1999 (stored
    without their leading zero); as only the first five characters of a longer code are
    read, codes of six or more digits may belong to any department from 10 up and are let
    through, and negative codes (padded as '00-99') may belong to department 00. Parquet readers can test the range against each row group's smallest and
    largest code, so a query for one department skips the row groups of others. The test is
    wider than the department (it is meant to sit beside the exact test); ``None`` for a
    code that is not two digits.
    """
    if not (len(department) == 2 and department.isdigit()):
        return None
    number = int(department)
    in_range = postal_code.between(number * 1000, number * 1000 + 999)
    if number == 0:
        return in_range | (postal_code < 0)
    return in_range | (postal_code >= 100_000) if number >= 10 else in_range


def source_label(code: Column, labels: dict[str, str] | None = None) -> Column:
    """Readable label of a source code, exact and case-sensitive; unknown codes give null."""
    labels = SOURCE_LABELS if labels is None else labels
    expr = None
    for key, label in labels.items():
        expr = (F if expr is None else expr).when(code == F.lit(key), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
