"""Ready-to-run jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` per input table
(``trades``, ``books``, ``tickers``, ``quotes``, ``raw_frames``,
``log_records``, ``ticker_snapshots``, ``symbol_aliases``, ``exchange_fees``,
``usd_rates``).  Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
