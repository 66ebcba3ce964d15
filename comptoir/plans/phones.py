"""Phone number checks on customer contacts."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import BLANKS, strip_blanks
from ..functions.validation import apply_validator, phone_is_valid
from ..operators.components import components
from ..operators.joins import bounded_broadcast
from ..sources.tables import read_table, stored


def _make_phone_rule() -> Callable[[str], bool]:
    # Built inside a function so the rule is shipped to Python workers by value, with its
    # pattern, and workers need not import this package.
    pattern = re.compile(r"0[0-9]{9}")
    blanks = BLANKS

    def french_phone_rule(phone: str) -> bool:
        """The phone rule written in Python: the form a caller's own rule takes."""
        return pattern.fullmatch(phone.strip(blanks)) is not None

    return french_phone_rule


french_phone_rule = _make_phone_rule()


def phone_number_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact with ``test_phone``: whether the number is a valid French number."""
    contacts = read_table(spark, tables_dir, "phone_contacts")
    return contacts.select(
        "contact_id", "customerid", "phones_numbers",
        phone_is_valid(F.col("phones_numbers")).alias("test_phone"),
    )


def group_by_phone(contacts: DataFrame) -> DataFrame:
    """Customers who share a valid number, directly or through others: customerid, group_id, group_size.

    ``group_id`` is the group's smallest customer; one without links is a group alone. A number links
    each of its customers to the smallest one, so a number that very many share makes no pairs.
    """
    valid = contacts.where(phone_is_valid(F.col("phones_numbers")))
    shared = stored(valid.select("customerid", strip_blanks(F.col("phones_numbers")).alias("number")).distinct(), "customer-numbers")
    first = shared.groupBy("number").agg(F.min("customerid").alias("a"), F.max("customerid").alias("last")).where("a < last").drop("last")
    linked = components(shared.join(first, "number").select("a", F.col("customerid").alias("b")))
    customers = contacts.select("customerid").distinct().join(linked.withColumnRenamed("node", "customerid"), "customerid", "left")
    grouped = customers.select("customerid", F.coalesce("component", "customerid").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return grouped.join(bounded_broadcast(sizes), "group_id", "left").select("customerid", "group_id", F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))


def customer_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households and double accounts: customers grouped by the phone numbers they share."""
    return group_by_phone(read_table(spark, tables_dir, "phone_contacts"))


def custom_validator(
    spark: SparkSession, tables_dir: str, rule: Callable[[str], bool] = french_phone_rule
) -> DataFrame:
    """Each contact with ``is_valid``: a caller-supplied rule applied to the phone number."""
    contacts = read_table(spark, tables_dir, "phone_contacts")
    check = apply_validator(rule)
    return contacts.select(
        "contact_id", "phones_numbers", check(F.col("phones_numbers")).alias("is_valid")
    )


def phone_validity_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and missing numbers per customer."""
    checked = phone_number_check(spark, tables_dir)
    valid = F.col("test_phone")
    return checked.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.count(F.when(F.col("phones_numbers").isNull(), 1)).alias("missing"),
    )


# ---- the same checks stated in DuckDB SQL over the raw table -----------------------------

_PHONE_VALID_SQL = (
    "regexp_full_match(regexp_replace(phones_numbers, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),"
    " '0[0-9]{9}')"
)

PHONE_NUMBER_CHECK_SQL = f"""
SELECT contact_id, customerid, phones_numbers, {_PHONE_VALID_SQL} AS test_phone
FROM phone_contacts
"""

CUSTOM_VALIDATOR_SQL = f"""
SELECT contact_id, phones_numbers, {_PHONE_VALID_SQL} AS is_valid FROM phone_contacts
"""

PHONE_VALIDITY_BY_CUSTOMER_SQL = f"""
SELECT customerid, COUNT(*) AS contacts,
       COUNT(*) FILTER (WHERE {_PHONE_VALID_SQL}) AS valid,
       COUNT(*) FILTER (WHERE NOT {_PHONE_VALID_SQL}) AS invalid,
       COUNT(*) FILTER (WHERE phones_numbers IS NULL) AS missing
FROM phone_contacts
GROUP BY customerid
"""
