"""End-to-end jobs over raw line tables. Each public job takes ``(spark, tables_dir)``."""
