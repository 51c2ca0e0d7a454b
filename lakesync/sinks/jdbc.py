"""JDBC writers.

``append_jdbc`` adds rows; ``reload_jdbc`` truncates and inserts, keeping the
table's definition; ``bulk_copy_jdbc`` spreads a large copy over parallel
connections in big batches.  Connection settings are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _writer(df: DataFrame, url: str, table: str, properties: dict | None, batch_size: int | None):
    w = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    if batch_size:
        w = w.option("batchsize", batch_size)
    return w


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int | None = None) -> None:
    """Append rows; the table is created if absent."""
    _writer(df, url, table, properties, batch_size).mode("append").save()


def reload_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int | None = None) -> None:
    """Replace all rows but keep the table (truncate, then insert)."""
    _writer(df, url, table, properties, batch_size).mode("overwrite").option("truncate", "true").save()


def bulk_copy_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    writers: int = 200,
    batch_size: int = 500_000,
) -> None:
    """Copy through ``writers`` parallel connections in batches of ``batch_size`` rows.

    Rows are spread evenly with a round-robin repartition, so no writer gets
    a skewed share; each task inserts its rows in batches.
    """
    _writer(df.repartition(writers), url, table, properties, batch_size).option("numPartitions", writers).mode(
        "append"
    ).save()
