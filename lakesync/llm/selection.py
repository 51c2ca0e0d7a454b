"""Take documents in or out by a table of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of ids up to this many rows are broadcast (a few MB); larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000
#: Tables of ids are packed into partitions of about this many rows.
PARTITION_ROWS = 50_000


def packed(ids: DataFrame) -> DataFrame:
    """``ids``, computed once, in as few partitions as its row count needs.

    A small table left in many partitions costs a file and a task for each in
    every later shuffle.
    """
    ids = ids.checkpoint()
    return ids.coalesce(ids.count() // PARTITION_ROWS + 1)


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, computed once, with a broadcast hint if its row count allows one."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``ids``; rows with a NULL doc_id stay."""
    return docs.join(sized(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)
