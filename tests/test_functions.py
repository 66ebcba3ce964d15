"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.functions import addresses, arrays, dates, numbers, strings, validation


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_threshold_discount(spark):
    df = one_column(spark, [14.99, 15.0, 15.01, 20.0, 20.01, None], "double")
    got = [r[0] for r in df.select(numbers.threshold_discount(F.col("v"))).collect()]
    assert got == [0, 0, 3, 3, 3, 0]


def test_banded_discount_gives_nothing_above_the_band(spark):
    df = one_column(spark, [14.99, 15.0, 15.01, 20.0, 20.01, None], "double")
    got = [r[0] for r in df.select(numbers.banded_discount(F.col("v"))).collect()]
    assert got == [0, 3, 3, 3, 0, None]


def test_exact_decimal_parses_numbers_only(spark):
    df = one_column(spark, ["12.7", "3.0", "-2", " 4 ", "1e2", "N/A", "2,55", "1 2", "two", "", None, "5\n"])
    got = [r[0] for r in df.select(numbers.exact_decimal(F.col("v")).cast("double")).collect()]
    assert got == [12.7, 3.0, -2.0, 4.0, 100.0, None, None, None, None, None, None, None]


def test_line_amount_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("1", "1.005"), ("-1", "1.005"), ("3", "0.335"), (None, "2")], "q string, p string")
    got = [r[0] for r in df.select(numbers.line_amount(F.col("q"), F.col("p")).cast("double")).collect()]
    assert got == [1.01, -1.01, 1.01, None]


def test_line_amount_rounds_the_exact_product_once(spark):
    rows = [("1", "0.0049999"), ("1", "0.005"), ("2.5e0", "0.0019999999"), ("1000000000000", "0.0000004"), ("5\n", "1"), ("1", "5\n"), ("12345678901234", "2")]
    df = spark.createDataFrame(rows, "q string, p string")
    got = [r[0] for r in df.select(numbers.line_amount(F.col("q"), F.col("p")).cast("double")).collect()]
    assert got == [0.0, 0.01, 0.0, 400000.0, None, None, 24691357802468.0]


def test_whole_number_rejects_decimals(spark):
    df = one_column(spark, ["77", " 77 ", "77X", "12.7", "", None])
    got = [r[0] for r in df.select(numbers.whole_number(F.col("v"))).collect()]
    assert got == [77, 77, None, None, None, None]


def test_department_code_pads_lost_zero(spark):
    df = one_column(spark, [1400, 14000, 75001, 97400, 20190, None], "int")
    padded = [r[0] for r in df.select(addresses.department_code(F.col("v"))).collect()]
    as_stored = [r[0] for r in df.select(addresses.department_code(F.col("v"), pad=False)).collect()]
    assert padded == ["01", "14", "75", "97", "20", None]
    assert as_stored[0] == "14"


def test_source_label_is_exact_and_case_sensitive(spark):
    df = one_column(spark, ["OSM", "DD", "O+O", "CAD", "C+O", "osm", "C+O ", "IGN", None])
    got = [r[0] for r in df.select(addresses.source_label(F.col("v"))).collect()]
    assert got == ["OpenStreeMap", "OpenData", "OpenData OSM", "Cadastre", "Cadastre OSM", None, None, None, None]


def test_phone_rule(spark):
    # Made-up numbers for the test.
    values = ["0612345678", " 0612345678 ", "\t0612345678\n", "", None, "612345678", "+33612345678",
              "06 12 34 56 78", "06.12.34.56.78", "06123456789", "０612345678", "06123a5678"]
    got = [r[0] for r in one_column(spark, values).select(validation.phone_is_valid(F.col("v"))).collect()]
    assert got == [True, True, True, False, None, False, False, False, False, False, False, False]


def test_custom_rule_matches_builtin_rule(spark):
    from comptoir.plans.phones import french_phone_rule

    values = ["0612345678", " 0612345678 ", "", None, "+33612345678", "06123456789"]
    df = one_column(spark, values)
    check = validation.apply_validator(french_phone_rule)
    got = df.select(check(F.col("v")).alias("a"), validation.phone_is_valid(F.col("v")).alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_digit_rules(spark):
    df = one_column(spark, ["1234", "12345", "A123456", "A1234", "100123456 ", "1001234567", " ", None])
    runs = [r[0] for r in df.select(validation.has_digit_run(F.col("v"))).collect()]
    nine = [r[0] for r in df.select(validation.exact_digits_or_empty(F.col("v"))).collect()]
    assert runs == [False, True, True, False, True, True, False, None]
    assert nine == [False, False, False, False, True, False, True, None]


def test_strip_blanks_and_trimmed_length(spark):
    df = one_column(spark, ["Le marché ouvre à huit heures .", "  \t a b \n", "", "   "])
    got = [r[0] for r in df.select(strings.trimmed_length(F.col("v"))).collect()]
    assert got == [31, 3, 0, 0]


def test_tokens_drop_empty_pieces(spark):
    df = one_column(spark, ["le bus part tard", "  la  banane\test,bonne ", "", None])
    got = [r[0] for r in df.select(strings.space_tokens(F.col("v"))).collect()]
    assert got == [["le", "bus", "part", "tard"], ["la", "banane\test,bonne"], [], None]
    split = [r[0] for r in df.select(strings.comma_space_tokens(F.col("v"))).collect()]
    assert split[1] == ["la", "banane\test", "bonne"]


def test_upper_first(spark):
    df = one_column(spark, ["nora", "aB cD", "élodie", "ßen", " x", "", None, "ᾳω", "ᾠ"])
    got = [r[0] for r in df.select(strings.upper_first(F.col("v"))).collect()]
    assert got == ["Nora", "AB cD", "Élodie", "ßen", " x", "", None, "ᾼω", "ᾨ"]


def test_array_functions(spark):
    df = spark.createDataFrame(
        [(["nora", "ivan", "tess", "omar", None], [4, 0, -7, 30, 8, None], 1, 15, 2)],
        "names array<string>, numbers array<int>, a int, b int, s int",
    )
    row = df.select(
        arrays.ending_with(F.col("names"), "n").alias("ends"),
        arrays.scaled(F.col("numbers"), 2).alias("scaled"),
        arrays.stepped_range_above(F.col("a"), F.col("b"), F.col("s"), 5).alias("above"),
        arrays.capitalized(F.col("names")).alias("cap"),
    ).first()
    assert row.ends == ["ivan"]
    assert row.scaled == [8, 0, -14, 60, 16, None]
    assert row.above == [7, 9, 11, 13]
    assert row.cap == ["Nora", "Ivan", "Tess", "Omar", None]


@pytest.mark.parametrize(
    "start,stop,step,bound,want",
    [(1, 15, 2, 5, [7, 9, 11, 13]), (5, 5, 1, 0, []), (9, 3, 1, 0, []), (-5, 8, 3, 5, [7]),
     (6, 20, 4, 5, [6, 10, 14, 18]), (0, 6, 1, 5, []), (-100, -90, 5, 5, [])],
)
def test_stepped_range_matches_python_range(spark, start, stop, step, bound, want):
    assert want == [v for v in range(start, stop, step) if v > bound]
    df = spark.createDataFrame([(start, stop, step)], "a int, b int, s int")
    got = df.select(arrays.stepped_range_above(F.col("a"), F.col("b"), F.col("s"), bound)).first()[0]
    assert got == want


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2011-12-31 23:30:00",), ("12/6/2010 8:26",), ("2011-02-28",), (None,)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        rows = {}
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            day = dates.parse_iso_date(F.col("t"))
            ts = dates.parse_utc_timestamp(F.col("t"))
            rows[zone] = df.select(
                day, dates.shift_months(day, 2), dates.epoch_seconds(day), dates.format_day(day),
                F.unix_seconds(ts), dates.utc_day(ts),
            ).collect()
        assert rows["UTC"] == rows["Asia/Tokyo"] == rows["America/Los_Angeles"]
        first = rows["UTC"][0]
        assert first[0] == dt.date(2011, 12, 31)
        assert first[1] == dt.date(2012, 2, 29)
        assert first[2] == 1325289600
        assert first[3] == "31-12-2011"
        assert first[4] == 1325374200
        assert rows["UTC"][2][1] == dt.date(2011, 4, 28)
        assert all(v is None for v in rows["UTC"][1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_bucket_bounds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 1, 1, 0, 9, 59),), (dt.datetime(2011, 1, 1, 0, 10, 0),), (None,)], "ts timestamp"
    )
    bucket = dates.time_bucket(F.col("ts"))
    got = df.select(F.unix_seconds(bucket.start), F.unix_seconds(bucket.end)).collect()
    base = int(dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    # A row without a time has no bucket and is dropped.
    assert [tuple(r) for r in got] == [(base, base + 600), (base + 600, base + 1200)]


def test_default_phone_rule_ships_without_the_package(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from comptoir.plans.phones import french_phone_rule

    blob = tmp_path / "rule.pkl"
    blob.write_bytes(cloudpickle.dumps(french_phone_rule))
    # A fresh interpreter outside the repository stands in for a Python worker.
    code = (
        "import pickle, sys; rule = pickle.loads(open(sys.argv[1], 'rb').read()); "
        "print(rule(' 0612345678\\n'), rule('+33612345678'))"
    )
    env = {"PATH": "/usr/bin:/bin"}
    out = subprocess.run([sys.executable, "-c", code, str(blob)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, check=True)
    assert out.stdout.split() == ["True", "False"]


def test_postal_range_admits_every_code_of_its_department(spark):
    codes = (
        list(range(-1200, 1200, 7))
        + list(range(1000, 100_000, 37))
        + [99_999, 100_000, 750_001, 1_999_999, 2**31 - 1, -(2**31), -99_999, None]
    )
    df = spark.createDataFrame([(c,) for c in codes], "code int")
    department = addresses.department_code(F.col("code"))
    admitted = None
    for number in range(100):
        name = f"{number:02d}"
        admitted = (admitted if admitted is not None else F).when(
            department == name, addresses.department_postal_codes(F.col("code"), name)
        )
    missed = df.where(department.rlike("^[0-9]{2}$") & ~admitted.otherwise(True))
    assert missed.collect() == []
    # The range is narrow where it can be: department 75 rejects codes of other departments.
    narrow = df.where(addresses.department_postal_codes(F.col("code"), "75") & (department != "75"))
    assert narrow.where(F.col("code") < 100_000).collect() == []
    assert addresses.department_postal_codes(F.col("code"), "2A") is None


def test_amounts_of_any_size_stay_exact(spark):
    df = spark.createDataFrame([("1234567890123", "1"), ("1000000", "0.0000004"), ("3", "2.335")], "q string, p string")
    assert [str(r[0]) for r in df.select(numbers.line_amount(F.col("q"), F.col("p"))).collect()] == ["1234567890123.00", "0.40", "7.01"]


def test_dates_take_only_a_time_after_the_day(spark):
    df = one_column(spark, ["2010-12-06 N/A", "2010-12-06 99:99:99", "2010-12-06 08:15:00", "12/6/2010 8:15", "12/6/2010 x"])
    assert [r[0] is not None for r in df.select(dates.parse_any_day(F.col("v"))).collect()] == [False, False, True, True, False]
