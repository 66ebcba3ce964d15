"""String expressions shared by the text, product and phone jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the control characters and the space.
BLANKS = "".join(chr(code) for code in range(0x21))

# Greek letters with an iota below, whose only single-character upper case is the title form: three
# rows of eight with their upper case right after them, and three letters on their own.
IOTA_BELOW = "".join(chr(row + i) for row in (0x1F80, 0x1F90, 0x1FA0) for i in range(8)) + "ᾳῃῳ"
IOTA_BESIDE = "".join(chr(row + i) for row in (0x1F88, 0x1F98, 0x1FA8) for i in range(8)) + "ᾼῌῼ"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing characters whose code is at most U+0020 (tabs, newlines too)."""
    return F.btrim(text, F.lit(BLANKS))


def trimmed_length(text: Column) -> Column:
    """Number of code points once surrounding blanks are removed."""
    return F.length(strip_blanks(text))


def composite_key(*parts: Column, sep: str = "|") -> Column:
    """Join values with ``sep``; a null part is skipped together with its separator."""
    return F.concat_ws(sep, *parts)


def string_slice(text: Column, pos: int = 2, length: int = 2) -> Column:
    """``length`` characters starting at the 1-based position ``pos``."""
    return F.substring(text, pos, length)


def upper_first(text: Column) -> Column:
    """Upper-case the first character when its upper case is a single character.

    ``'aB cD'`` gives ``'AB cD'``; ``'ßen'`` stays as it is because the upper case of ``ß`` is
    two characters; ``'ᾳ'`` gives ``'ᾼ'``; an empty string stays empty and null stays null.
    """
    first = F.translate(F.substring(text, 1, 1), IOTA_BELOW, IOTA_BESIDE)
    upper = F.upper(first)
    head = F.when(F.length(upper) == 1, upper).otherwise(first)
    return F.concat(head, F.substring(text, 2, 2147483647))


def space_tokens(text: Column) -> Column:
    """Array of the tokens between single spaces; empty tokens are dropped, tabs stay inside."""
    return F.array_remove(F.split(text, " "), "")


def comma_space_tokens(text: Column) -> Column:
    """Array of the tokens between single commas or spaces; empty tokens are dropped."""
    return F.array_remove(F.split(text, "[, ]"), "")
