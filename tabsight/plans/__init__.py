"""End-to-end jobs.  Each public ``*_job(spark, base_dir)`` reads the tables
it needs from ``base_dir`` (one Parquet folder per table) and returns a
DataFrame; nothing is collected except small per-column decisions."""
