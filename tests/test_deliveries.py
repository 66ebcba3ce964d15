"""Updating a per-department export from one made-up delivery to the next."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from comptoir.operators.deliveries import compare_deliveries, unlike_groups
from comptoir.plans import addresses
from comptoir.sources.schemas import ADDRESS_SCHEMA


def delivery(spark, *rows):
    return spark.createDataFrame([(i, n, "rue A", code, "Ville", "OSM", None, "1") for i, n, code in rows], ADDRESS_SCHEMA)


def files_of(path, department):
    return sorted(glob.glob(f"{path}/department={department}/part-*"))


def test_only_departments_with_differences_are_exported_again(spark, scratch):
    old = delivery(spark, ("a", "1", 1400), ("b", "1", 13001), ("c", None, 13002), ("d", "4", 38000), ("e", "5", 75001), ("e", "5", 75001))
    new = delivery(spark, ("a", "1", 1400), ("b", "2", 69001), ("c", None, 13002), ("e", "5", 75001), ("f", "6", None))
    path = f"{scratch}/export"
    addresses.export_departments(addresses.label_addresses(old.distinct()), [path])
    before = {code: files_of(path, code) for code in ("01", "13", "38", "75")}
    changes = addresses.update_exports(old, new, [path])
    assert {tuple(r[:2]) + (r.changed_columns and tuple(r.changed_columns), r.old_department, r.new_department) for r in changes.collect()} == {
        ("b", "changed", ("numero_voie", "code_postal"), "13", "69"), ("d", "removed", None, "38", None), ("f", "added", None, None, None),
    }
    assert changes.count() == 3
    for untouched in ("01", "75"):
        assert files_of(path, untouched) == before[untouched]
    for renewed in ("13", "38"):
        assert not set(files_of(path, renewed)) & set(before[renewed])
    rows = addresses.read_department_export(spark, path)
    assert sorted((r.id_bano, r.code_department) for r in rows.where("id_bano != 'e'").collect()) == [("a", "01"), ("b", "69"), ("c", "13")]
    assert "id_bano" in open(files_of(path, "38")[0]).read()


def test_equal_deliveries_give_nothing(spark, scratch):
    same = delivery(spark, ("a", None, 1400), ("b", "1", None))
    assert addresses.update_exports(same, same, [f"{scratch}/export"]).count() == 0


@pytest.mark.parametrize("max_groups", [0, 1000])
def test_differences_match_a_plain_comparison(spark, max_groups):
    """Made-up rows of many groups, one of them large, with repeated rows and nulls; few groups differ."""
    rows = random.Random(7)
    old = {f"{rows.choice(['hot', *map(str, range(100, 140))])}_{i}": (rows.choice([None, "x", "y"]), rows.choice([None, "x", "y"]), i % 9) for i in range(600)}
    new = dict(old)
    for key in [k for k in old if k[:3] in ("hot", "105", "120")][::3]:
        change = rows.choice(["removed", "swapped", "other"])
        a, b, n = new.pop(key)
        if change != "removed":
            new[key] = (b, a, n) if change == "swapped" else (a, b, n + 1)
        new[f"{key}0000"] = (a, b, n)
    columns = ("a", "b", "n")
    frames = [spark.createDataFrame([(k, *v) for k, v in d.items() for _ in range(1 + (len(k) + i) % 2)], "k string, a string, b string, n int") for i, d in enumerate((old, new))]
    found = compare_deliveries(*frames, "k", "n", F.substring("k", 1, 3), max_groups).collect()
    expected = {
        (k, "added" if k not in old else "removed" if k not in new else "changed", tuple(c for c, x, y in zip(columns, old[k], new[k], strict=True) if x != y) if k in old and k in new else None, old.get(k, (None,))[-1], new.get(k, (None,))[-1])
        for k in old.keys() | new.keys() if old.get(k) != new.get(k)
    }
    assert {(r.k, r.change, r.changed_columns and tuple(r.changed_columns), r.old_n, r.new_n) for r in found} == expected and len(found) == len(expected)


def test_only_groups_that_differ_are_compared(spark):
    """Made-up rows: a value that moved to a column that was null, a repeated row that changed, and a new row of nulls."""
    kind = "k string, a string, b string"
    old = spark.createDataFrame([("a1", "x", None), ("b1", "x", "y"), ("b1", "x", "y"), ("c1", None, None), ("d1", "x", "y")], kind)
    new = spark.createDataFrame([("a1", None, "x"), ("b1", "x", "z"), ("b1", "x", "z"), ("c1", None, None), ("d1", "x", "y"), ("e1", None, None)], kind)
    assert sorted(r[0] for r in unlike_groups(old, new, F.substring("k", 1, 1)).collect()) == ["a", "b", "e"]


def test_a_null_key_has_no_counterpart(spark):
    same = spark.createDataFrame([(None, "x"), ("a", "x")], "k string, a string")
    found = compare_deliveries(same, same, "k", "a", F.substring("k", 1, 1)).collect()
    assert sorted((r.k, r.change) for r in found) == [(None, "added"), (None, "removed")]
