"""Writers and readers: exports read back exactly, partial re-exports, refusals to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from comptoir.plans import addresses, sales, text
from comptoir.sources import files, sinks

from .conftest import as_bag, tables_dir


def data_files(folder):
    return [p for p in glob.glob(f"{folder}/**/part-*", recursive=True)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_department_export_reads_back_exactly(spark, scratch, name):
    folder = tables_dir(name)
    paths = [f"{scratch}/one", f"{scratch}/two"]
    returned = addresses.address_department_export(spark, folder, paths)
    want = as_bag(returned.collect())
    for path in paths:
        assert as_bag(addresses.read_department_export(spark, path).collect()) == want
        codes = {r.code_department for r in returned.select("code_department").distinct().collect()}
        assert {os.path.basename(d) for d in glob.glob(f"{path}/department=*")} == {f"department={c}" for c in codes}
        # A small department is one file, with a header line naming the columns.
        for part in data_files(path):
            with open(part, encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n").split(";")[:3] == ["id_bano", "numero_voie", "nom_voie"]


def test_re_export_replaces_only_present_departments(spark, scratch):
    labelled = addresses.address_labelling(spark, tables_dir("sf0.01"))
    addresses.export_departments(labelled, [scratch])
    delivery = labelled.where(F.col("code_department") == "75").limit(3)
    addresses.export_departments(delivery, [scratch])
    back = addresses.read_department_export(spark, scratch)
    assert back.where(F.col("code_department") == "75").count() == 3
    others = labelled.where(F.col("code_department").isNotNull() & (F.col("code_department") != "75"))
    assert as_bag(back.where(F.col("code_department") != "75").collect()) == as_bag(others.collect())


@pytest.mark.parametrize("copies", [False, True])
def test_large_key_is_written_by_several_tasks(spark, scratch, copies):
    # Made-up rows: the hot key has two thirds of them, all different or all copies of one row.
    rows = [(0 if copies else i, "hot") for i in range(20_000)] + [(i, f"k{i % 7}") for i in range(10_000)]
    df = spark.createDataFrame(rows, "id long, key string").repartition(6)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        sinks.csv_sink_partitioned(df, scratch, "key", folder_column="part")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(data_files(f"{scratch}/part=hot")) > 1
    back = files.csv_scan(spark, f"{scratch}/part=*", sep=";", schema="id long, key string", recursiveFileLookup="true")
    assert as_bag(back.collect()) == as_bag(df.collect())


def test_export_exchanges_the_key_once(spark, scratch, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, key string")
    exchanged, hint = [], type(df).hint
    monkeypatch.setattr(type(df), "hint", lambda self, *args: exchanged.append(self.columns) or hint(self, *args))
    sinks.csv_sink_partitioned(df, scratch, "key", folder_column="part")
    assert exchanged == [["id", "key"]]
    assert [os.path.basename(os.path.dirname(p)) for p in data_files(scratch)] == ["part=a"]


def test_state_sales_folder_reads_back_and_is_replaced(spark, scratch):
    target = f"{scratch}/report"
    for name in ("sf0.01", "sf0.001"):
        rows = sales.state_sales_folder_export(spark, tables_dir(name), target)
        assert as_bag(files.csv_scan(spark, target, schema=rows.schema).collect()) == as_bag(rows.collect())


def test_text_exports_refuse_existing_folder(spark, scratch):
    target = f"{scratch}/counts"
    lines = text.word_count_text_export(spark, tables_dir("sf0.01"), target)
    back = spark.read.text(target)
    assert as_bag(back.collect()) == as_bag(lines.collect())
    with pytest.raises(Exception):
        text.word_count_text_export(spark, tables_dir("sf0.01"), target)


def test_token_export_writes_one_token_per_line(spark, scratch):
    target = f"{scratch}/tokens"
    tokens = text.comma_space_tokens_export(spark, tables_dir("odd"), target)
    back = spark.read.text(target)
    assert as_bag(back.collect()) == as_bag(tokens.select("token").collect())


def test_inventory_skips_bookkeeping_and_empty_files(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    for name, body in [("a/x.csv", "1"), ("a/b/y.csv", "22"), ("a/_SUCCESS", ""), ("a/.hidden", "3"), ("a/empty.csv", "")]:
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write(body)
    got = {os.path.relpath(r.path.replace("file:", ""), scratch): r.length for r in files.file_inventory(spark, scratch).collect()}
    assert got == {"a/x.csv": 1, "a/b/y.csv": 2}


def test_export_keeps_awkward_text(spark, scratch):
    from comptoir.sources.schemas import ADDRESS_SCHEMA

    # Made-up addresses with separators, quotes, blanks and a line break inside values.
    rows = [
        ("75001_0000000001", "2 bis", ' Rue "du" Bac; Nord ', 75001, "PARIS", "OSM", "48.1", "2.3"),
        ("75001_0000000002", None, "Quai\nde Seine", 75001, "Paris", "C+O ", None, ""),
        ("01400_0000000003", "", "Allée d'Été  ", 1400, "Châtillon", None, "46.1", "4.9"),
    ]
    labelled = addresses.label_addresses(spark.createDataFrame(rows, ADDRESS_SCHEMA))
    addresses.export_departments(labelled, [scratch])
    back = addresses.read_department_export(spark, scratch)
    assert as_bag(back.collect()) == as_bag(labelled.collect())


def test_address_file_to_department_exports(spark, scratch):
    # A made-up delivered address file.
    source = f"{scratch}/full.csv"
    with open(source, "w", encoding="utf-8") as fh:
        fh.write("id_bano,numero_voie,nom_voie,code_postal,nom_commune,code_source_bano,latitude,longitude\n")
        fh.write('75001_0000000001,2,"Rue du Bac, Nord",75001,Paris,OSM,48.1,2.3\n')
        fh.write("01400_0000000002,,Allée d'Été,1400,Châtillon,DD,,\n")
        fh.write("xx_0000000003,5,Sans code,,Nulle part,CAD,,\n")
    returned = addresses.export_address_file(spark, source, [f"{scratch}/a", f"{scratch}/b"])
    assert sorted(r.code_department for r in returned.collect()) == ["01", "75"]
    for target in ("a", "b"):
        assert as_bag(addresses.read_department_export(spark, f"{scratch}/{target}").collect()) == as_bag(returned.collect())


def test_rows_as_tuple_lines(spark, scratch):
    from comptoir.sources.sinks import as_tuple_lines, text_sink

    rows = spark.createDataFrame([("lamp", "desk", 4), ("rope", None, 9)], "n string, s string, m int")
    text_sink(as_tuple_lines(rows), f"{scratch}/t")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/t").collect()) == ["(lamp,desk,4)", "(rope,null,9)"]
