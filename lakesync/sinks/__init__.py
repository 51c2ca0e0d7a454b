"""Writers: Parquet folders, JDBC tables and message topics."""
