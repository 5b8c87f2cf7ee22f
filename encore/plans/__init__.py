"""End-to-end jobs. Each ``(spark, tables_dir)`` function reads a folder of
Parquet tables and returns its result as a DataFrame; jobs that write put their
output under the session's checkpoint folder (``spark.checkpoint.dir``)."""
