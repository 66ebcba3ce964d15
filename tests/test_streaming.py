"""Streams over small files written by the tests (made-up content): restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comptoir.operators.text import word_count
from comptoir.streaming import batches, invoices, orders, words


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def counts(df):
    return {r.texte: r.valeur for r in df.collect()}


def test_word_counts_survive_a_restart(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    write(f"{landing}/a.txt", "la banane  la\n\n")
    run(words.start_word_count_stream(spark, landing, table, ckpt))
    write(f"{landing}/b.txt", "Banane la\tbanane\n")
    # Restart on the same checkpoint: a.txt must not be counted again.
    run(words.start_word_count_stream(spark, landing, table, ckpt))
    run(words.start_word_count_stream(spark, landing, table, ckpt))
    assert counts(words.read_word_counts(spark, table)) == {"la": 2, "banane": 1, "Banane": 1, "la\tbanane": 1}
    # Each batch stores the new totals of the words it touched, and only those.
    stored = spark.read.parquet(table).collect()
    assert sorted(r.texte for r in stored if r.batch_id == max(s.batch_id for s in stored)) == ["Banane", "la\tbanane"]


def test_replayed_batch_replaces_its_own_rows(spark, scratch):
    lines = spark.createDataFrame([("a b a",)], "value string")
    batches.write_batch(word_count(lines), 0, scratch)
    batches.write_batch(word_count(lines), 0, scratch)
    batches.write_batch(word_count(lines.where(F.lit(False))), 1, scratch)
    assert counts(words.read_word_counts(spark, scratch)) == {"a": 2, "b": 1}


def test_late_orders_are_still_counted(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    schema = "orderid long, customerid long, campaignid int, orderdate timestamp, city string, state string, zipcode string, paymenttype string, totalprice double, numorderlines int, numunits int"
    t = dt.datetime(2011, 5, 1, 10, 3, 0)
    first = [(1, 1, None, t, "A", "NY", None, "VI", 10.10, 1, 1), (2, 1, None, t + dt.timedelta(days=90), "A", "NY", None, "VI", 1.0, 1, 1)]
    late = [(3, 1, None, t + dt.timedelta(minutes=5), "B", "FL", None, "MC", 0.2, 1, 1), (4, 1, None, None, "B", "FL", None, "MC", 5.0, 1, 1),
            (5, 1, None, t + dt.timedelta(minutes=6), "B", "FL", None, "MC", None, 1, 1)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/stage1")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{scratch}/stage2")
    os.makedirs(landing)
    for n, stage in enumerate(["stage1", "stage2"]):
        part = [f for f in os.listdir(f"{scratch}/{stage}") if f.startswith("part-")][0]
        os.rename(f"{scratch}/{stage}/{part}", f"{landing}/orders-{n}.parquet")
        run(orders.start_bucket_counts_stream(spark, landing, table, ckpt))
    got = {r.start: (r.orders, r.totalprice) for r in orders.read_bucket_counts(spark, table).collect()}
    assert got == {dt.datetime(2011, 5, 1, 10, 0): (3, 10.3), dt.datetime(2011, 7, 30, 10, 0): (1, 1.0)}


def test_invoice_files_ingested_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    header = ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    write(f"{landing}/2010-12-01.csv", header + "0,536365,85123A,LIGHT,6,2010-12-01 08:26:00,2.55,17850,France\n")
    run(invoices.start_invoice_ingest(spark, landing, table, ckpt))
    write(f"{landing}/2010-12-02.csv", header + '1,536366,22633,"WARMER, RED",3,2010-12-02 08:28:00,5.00,,USA\n')
    run(invoices.start_invoice_ingest(spark, landing, table, ckpt))
    run(invoices.start_invoice_ingest(spark, landing, table, ckpt))
    rows = invoices.read_ingested(spark, table).orderBy("file_name").collect()
    assert [(r.file_name, r.total_amount, r.reduction, r.Description) for r in rows] == [
        ("2010-12-01.csv", 15.3, 3, "LIGHT"), ("2010-12-02.csv", 15.0, 3, "WARMER, RED")]
    assert rows[0].Created_dt != rows[1].Created_dt


def test_batch_failing_after_its_write_is_replayed_once(spark, scratch, monkeypatch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    write(f"{landing}/a.txt", "x y x\n")
    real_write = batches.write_batch

    def write_then_fail(rows, batch_id, table_dir):
        real_write(rows, batch_id, table_dir)
        raise RuntimeError("made-up failure after the batch was written")

    monkeypatch.setattr(batches, "write_batch", write_then_fail)
    query = words.start_word_count_stream(spark, landing, table, ckpt)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    monkeypatch.setattr(batches, "write_batch", real_write)
    # The restarted stream replays the uncommitted batch; its rows replace the first attempt's.
    run(words.start_word_count_stream(spark, landing, table, ckpt))
    write(f"{landing}/b.txt", "x z\n")
    run(words.start_word_count_stream(spark, landing, table, ckpt))
    assert counts(words.read_word_counts(spark, table)) == {"x": 3, "y": 1, "z": 1}


def test_snapshot_holds_the_current_totals(spark, scratch):
    lines = spark.createDataFrame([("a b a",)], "value string")
    batches.write_batch(word_count(lines), 0, f"{scratch}/table")
    batches.write_batch(word_count(spark.createDataFrame([("a c",)], "value string")).withColumn("valeur", F.lit(3).cast("bigint")).where(F.col("texte") == "a"), 1, f"{scratch}/table")
    batches.snapshot(spark, f"{scratch}/table", ["texte"], ["valeur"], f"{scratch}/snap")
    assert counts(spark.read.parquet(f"{scratch}/snap")) == {"a": 3, "b": 1}
