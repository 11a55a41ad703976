"""Writers: text, JSON, CSV, single-file Parquet, date folders, catalog tables, JDBC, keyed indexes."""
