"""wagerkit: batch ETL and data-quality building blocks for sportsbook tables on Apache Spark.

Every operator is a plain function over DataFrames or Columns, so jobs compose with
``DataFrame.transform`` and Catalyst sees one declarative plan per job.

Subpackages:

* ``functions``  -- Column expressions: name cleaning, keyword categories, ratios, audit columns.
* ``sources``    -- reading tables by logical name, declared schemas, tolerant scans, unions,
  recent-row samples and parameterised SQL.
* ``operators``  -- filters, grouped summaries, data-quality checks and keyed merges.
* ``sinks``      -- overwrite, append and staged (versioned, atomically swapped) publishing.
* ``plans``      -- the jobs: betting summary, exploration, ledger merges, channel loads.
* ``streaming``  -- Structured Streaming versions of the summary, ingest and ledger merge.
"""

__version__ = "0.1.0"
