"""Named jobs for the shop datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet extracts or a lakehouse root; see :mod:`cupel.shop.tables`.
Jobs that write tables also take ``lake_dir``, which defaults to a scratch directory.
"""
