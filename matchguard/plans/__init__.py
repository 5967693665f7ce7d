"""End-to-end batch jobs. Each job is a function of ``(spark, tables_dir)`` that reads the
input tables it needs from ``tables_dir`` and returns the result as a DataFrame."""
