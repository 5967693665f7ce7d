"""matchguard: player-abuse analytics on battle-royale match logs, built on Spark.

The package turns raw player, leaderboard and match API payloads into tables,
builds labeled training sets, trains and evaluates MLlib classifiers, and scores
every player at once to produce risk summaries, anomaly flags, population
percentiles, cohort statistics and reports.

Layout:

* ``sources``   - typed readers and writers (Parquet tables, JSON payloads, CSV, JSON lines).
* ``functions`` - column-level helpers (NaN handling, rounding, hashing, Student's t tail).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks, parameterised by thresholds,
  keys and feature lists.
* ``plans``     - end-to-end batch jobs of the collector, trainer and analyzer, each a
  function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs for incremental ingest and scoring on arrival.
"""

__version__ = "0.1.0"
