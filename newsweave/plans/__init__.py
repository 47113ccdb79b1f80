"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job has the signature ``(spark, folder, **params)``; ``folder`` holds one
Parquet dataset per table (``articles.parquet``, ``feed_fetches.parquet``, ...).
"""
