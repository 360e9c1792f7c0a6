"""The jobs.  Each module holds DataFrame-level builders plus one job function per
query taking ``(spark, data_dir)`` with documented default parameters."""
