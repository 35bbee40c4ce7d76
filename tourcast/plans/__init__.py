"""End-to-end jobs, each runnable as ``job(spark, tables_dir)``."""
