"""Runnable jobs: each reads the source tables of a data folder and returns one result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``, where
``data_dir`` holds one Parquet table per source (``landing_postings.parquet``,
``job_sites.parquet`` and so on).  Jobs that write (loads, landings, sinks)
write below the session's checkpoint folder and return what they wrote, read
back.  Some jobs carry a DuckDB SQL text stating the same result over the
same source tables; the tests compare the two.
"""
