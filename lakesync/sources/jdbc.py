"""JDBC readers.

A plain table read uses one connection.  ``scan_jdbc_query`` wraps the query
as a derived table so it can be split into ``partitions`` range reads on a
numeric, date or timestamp column between ``lower`` and ``upper`` (rows
outside the bounds still land in the first or last range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: dict | None, fetch_size: int | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if fetch_size:
        r = r.option("fetchsize", fetch_size)
    return r


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None, fetch_size: int | None = None) -> DataFrame:
    """A whole database table."""
    return _reader(spark, url, properties, fetch_size).option("dbtable", table).load()


def scan_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    partitions: int = 10,
    fetch_size: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of a query the database runs, read over parallel range scans when a column is given."""
    reader = _reader(spark, url, properties, fetch_size)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", partitions)
        .load()
    )
