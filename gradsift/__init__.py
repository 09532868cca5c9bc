"""gradsift: Spark jobs that turn fetched result pages and loose JSON records into a
clean, deduplicated admissions table, and answer cohort questions over it.

Subpackages:

* ``functions`` - column-expression builders (text cleaning, dates, JSON, rounding).
* ``sources``   - readers and writers (tables, JSON documents, JSON lines, JDBC).
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, extraction, matching,
  standardization, incremental loading, analytics).
* ``plans``     - ready-made jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and dedup jobs.
"""

__version__ = "0.1.0"
