"""Running totals in one global order, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_above(df: DataFrame, order: str, values: Sequence[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over the rows with a greater ``order``.

    ``order`` must be unique and not NULL; the values are whole numbers.  Rows
    are put into ranges of ``order``, summed range by range, and each range
    continues from the sum of the ranges above it.  Only one row for each range
    reaches the driver.
    """
    # Stored, so that a repeated task finds the same rows in the same range.
    ranged = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values]).collect()
    above, start = [0] * len(values), {}
    for row in sorted(sums, key=lambda r: r["_range"], reverse=True):
        start[row["_range"]] = above
        above = [total + row[v] for total, v in zip(above, values)]
    higher = Window.partitionBy("_range").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.sparkSession.createDataFrame(
        [(number, *totals) for number, totals in start.items()], "_range int, " + ", ".join(f"_above_{v} long" for v in values)
    )
    joined = ranged.join(F.broadcast(starts), "_range")
    return joined.select(
        *[(F.coalesce(F.sum(c).over(higher), F.lit(0)) + F.col(f"_above_{c}")).cast("long").alias(c) if c in values else F.col(c) for c in df.columns]
    )
