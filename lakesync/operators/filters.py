"""Filters on expensive derived columns.

Catalyst pushes a ``Filter`` below the projections that compute its
columns, inlining their expressions.  For a column derived from a parsed
document that repeats the parse once per referenced field.  ``keep_rows``
instead selects rows inside the projection (a zero-or-one element array,
exploded), so the derived columns are computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated after ``df``'s projections."""
    cols = df.columns
    tagged = df.select(*cols, condition.alias("_keep"))
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in cols], F.col("_keep"))), lambda r: r["_keep"])
    return tagged.select(F.inline(packed)).select(*cols)
