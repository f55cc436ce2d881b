"""Job-posting warehouse on Spark.

Stored search and posting pages, or CSV drops of posting records, become a
clean landing table and then a star schema (seven dimensions and one fact)
with stable, dense surrogate keys.  New batches load incrementally, key
integrity is checked by queries, and role-specific views serve the result.

Subpackages:

* ``functions``  column expressions: missing markers, salaries, calendar parts, URLs
* ``operators``  DataFrame operators: dense ids, dimensions, key maintenance,
  checks, page extraction, analytics
* ``sources``    object listings, CSV parsing, file and table sinks
* ``plans``      whole jobs: star build, role views, first and incremental loads
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
