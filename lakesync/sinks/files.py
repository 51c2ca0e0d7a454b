"""File writers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakesync.sources.files import expand_paths

# Fields holding quotes, commas or line breaks are quoted and quotes doubled; NULL is an
# empty field, empty text is "".  Spark's writer trims white space unless told not to.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def overwrite_parquet(spark: SparkSession, path: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace a Parquet folder with a table computed from its old contents.

    Spark cannot overwrite a folder it is still reading.  The new table is
    first written in full beside the folder, below ``<path>.staged``; only then
    is ``path`` overwritten, from that copy.  If a run stops in between, the
    complete copy stays, and the next run, or ``finish_overwrite``, first puts
    it in place.  One run at a time may write to a folder.  Returns the
    folder's new contents.
    """
    finish_overwrite(spark, path)
    staged = f"{_staging(path)}/{uuid.uuid4().hex}"
    compute(spark.read.parquet(path)).write.mode("errorifexists").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    _remove_own_folder(spark, staged)
    return spark.read.parquet(path)


def finish_overwrite(spark: SparkSession, path: str) -> bool:
    """Finish an overwrite of ``path`` that stopped after its new contents were complete.

    Returns whether there was one.  The copy of the stopped run is marked as
    used and left to whoever owns the storage.
    """
    used = {p.rsplit("/", 2)[-2] for p in expand_paths(spark, [f"{_staging(path)}/*/{USED}"])}
    complete = [p.rsplit("/", 1)[0] for p in expand_paths(spark, [f"{_staging(path)}/*/_SUCCESS"])]
    waiting = [p for p in complete if p.rsplit("/", 1)[1] not in used]
    for staged in waiting:
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staged}/{USED}")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return bool(waiting)


#: Marks a staged copy that has been put in place.
USED = "_USED"


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staged"


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header, in the dialect that ``scan_csv`` reads back exactly."""
    df.write.mode(mode).options(**CSV_DIALECT).csv(path)
