"""Preparing text corpora for language-model training, as Spark jobs over a ``documents`` table.

Each module holds one operator with a general interface over DataFrames, and a thin function of
(spark, tables_dir) that applies it to the whole table it is meant for.
"""
