"""Validation rules for identifiers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import strip_blanks

# A French phone number: '0' followed by exactly nine ASCII digits, nothing else.
FRENCH_PHONE = r"^0[0-9]{9}\z"


def phone_is_valid(phone: Column) -> Column:
    """True when the number, once surrounding blanks are removed, is a ten-digit French number.

    Null stays null; inner spaces or dots, '+33', full-width digits and extra digits are false.
    """
    return strip_blanks(phone).rlike(FRENCH_PHONE)


def has_digit_run(text: Column, run: int = 5) -> Column:
    """True when the text contains ``run`` consecutive ASCII digits anywhere."""
    return text.rlike(f"[0-9]{{{run}}}")


def exact_digits_or_empty(text: Column, digits: int = 9) -> Column:
    """True when the space-trimmed text is exactly ``digits`` ASCII digits, or is empty.

    An empty id passes on purpose: the rule compares the id with its first match of the digit
    pattern, and an id with no match compares equal to the empty match.
    """
    trimmed = F.trim(text)
    return trimmed.rlike(rf"^[0-9]{{{digits}}}\z") | (trimmed == F.lit(""))


def apply_validator(rule: Callable[[str], bool]) -> Callable[[Column], Column]:
    """Turn a caller's text-to-boolean rule into a column function.

    The rule runs in Python on Arrow batches; null values are answered with null and never
    passed to the rule.
    """

    def check(values: pd.Series) -> pd.Series:
        answers = [None if v is None else bool(rule(v)) for v in values]
        return pd.Series(answers, dtype="boolean")

    return F.pandas_udf(check, "boolean")
