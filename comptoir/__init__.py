"""comptoir: retail, address and text analytics as composable Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  - column expressions (money, dates, strings, arrays, validation, addresses)
* ``operators``  - DataFrame-to-DataFrame building blocks (joins, aggregates, text, relational)
* ``sources``    - readers and writers (CSV, TSV, text, JDBC, file inventory, exports)
* ``plans``      - the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  - incremental versions of the ingest and counting jobs

Every function works on whatever session the caller owns; only the command-line runner
(``python -m comptoir``) creates one.
"""

__version__ = "0.1.0"
