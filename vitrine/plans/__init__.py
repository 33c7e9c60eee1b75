"""Named jobs. Each public job takes ``(spark, table_dir)`` and returns a
DataFrame; ``table_dir`` is a folder holding the shop's Parquet tables."""
