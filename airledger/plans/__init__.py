"""Jobs: each reads warehouse tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)``; ``root`` holds one Parquet dataset per
table name (see :func:`airledger.sources.tables.read_table`).
"""
