"""tidewater: keyed analytics and restart-safe log ingestion on Spark DataFrames.

The package is a set of plain ``DataFrame -> DataFrame`` transforms that work the
same on batch and streaming frames, plus sources, sinks and Structured Streaming
runners built on them:

* ``sources``    -- message logs, text lines, keyed collections, JDBC tables
* ``functions``  -- column expressions: JVM split rule, UTF-8 repair, field parsing
* ``operators``  -- keyed aggregates, word counts, log profiles, offset bookkeeping
* ``sinks``      -- text lines, JDBC upsert and transactional append
* ``streaming``  -- micro-batch jobs with checkpoints and offset commits
* ``plans``      -- ready-made queries over a folder of Parquet tables
"""

__version__ = "0.1.0"
