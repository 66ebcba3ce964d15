"""Column functions against plain Python versions on many generated values (one job per test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.functions import arrays, strings, validation
from comptoir.plans.phones import french_phone_rule

# Text mixing the characters the functions treat specially.
ALPHABET = st.sampled_from(list(" ,\t\n\r\x00\x01abcAB0123456789ßéÉ.+-😀") + ["０"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def column_of(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(TEXTS)
def test_tokens_match_python_split(spark, values):
    got = [r[0] for r in column_of(spark, values).select(strings.space_tokens(F.col("v"))).collect()]
    assert got == [None if v is None else [t for t in v.split(" ") if t] for v in values]


@SETTINGS
@given(TEXTS)
def test_comma_space_tokens_match_python(spark, values):
    import re

    got = [r[0] for r in column_of(spark, values).select(strings.comma_space_tokens(F.col("v"))).collect()]
    assert got == [None if v is None else [t for t in re.split("[, ]", v) if t] for v in values]


@SETTINGS
@given(TEXTS)
def test_trimmed_length_matches_python_strip(spark, values):
    blanks = "".join(chr(c) for c in range(0x21))
    got = [r[0] for r in column_of(spark, values).select(strings.trimmed_length(F.col("v"))).collect()]
    assert got == [None if v is None else len(v.strip(blanks)) for v in values]


@SETTINGS
@given(TEXTS)
def test_phone_rule_matches_python_rule(spark, values):
    got = [r[0] for r in column_of(spark, values).select(validation.phone_is_valid(F.col("v"))).collect()]
    assert got == [None if v is None else french_phone_rule(v) for v in values]


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(-60, 60), st.integers(-60, 60), st.integers(1, 5)), min_size=1, max_size=60),
    st.integers(-70, 70),
)
def test_stepped_range_matches_python_range(spark, cases, bound):
    df = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "i int, a int, b int, s int")
    above = arrays.stepped_range_above(F.col("a"), F.col("b"), F.col("s"), bound)
    got = {r.i: r.v for r in df.select("i", above.alias("v")).collect()}
    assert got == {i: [v for v in range(a, b, s) if v > bound] for i, (a, b, s) in enumerate(cases)}
