"""File readers.

Paths are any Hadoop URI (local, HDFS, object stores).  Folder patterns are
expanded with the file system's glob before reading, so a pattern that
matches nothing is skipped instead of failing the whole read, and only the
folders of interest are ever listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def expand_paths(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Paths matching the glob patterns, in pattern order, each once."""
    found: list[str] = []
    for pattern in patterns:
        hpath, fs = _filesystem(spark, pattern)
        statuses = fs.globStatus(hpath)
        if statuses is None:
            continue
        for status in statuses:
            p = status.getPath().toString()
            if p not in found:
                found.append(p)
    return found


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def scan_existing_paths(
    spark: SparkSession, patterns: Sequence[str], schema: StructType, file_glob: str | None = None
) -> DataFrame:
    """Read whichever of the folder patterns exist, as one table.

    Patterns may hold ``*``.  When nothing matches, the result is an empty
    table with ``schema`` rather than an error.  ``file_glob`` (such as
    ``2*.parquet``) restricts which files of a folder are read.
    """
    paths = expand_paths(spark, patterns)
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("recursiveFileLookup", "true").parquet(*paths)


def scan_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    infer_types: bool = True,
    schema: StructType | None = None,
    escape: str = '"',
    multiline: bool = True,
) -> DataFrame:
    """CSV exports with a header line.

    Quoted fields may hold commas, line breaks and doubled quotes (the usual
    export dialect); an empty field is NULL and ``""`` is empty text.  With ``infer_types=False`` all
    columns are strings, which is what hashed key columns need.  Type
    inference costs an extra pass over the files; pass ``schema`` to skip it.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", escape)
        .option("quote", '"')
        .option("emptyValue", "")
        # A character that exports do not hold: no text of its own stands for NULL.
        .option("nullValue", "\u0001")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_types)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv(paths)


def scan_csv_multi(spark: SparkSession, paths: Sequence[str], infer_types: bool = True) -> DataFrame:
    """Several CSV exports, each with its own header, read as one table."""
    return scan_csv(spark, list(paths), infer_types=infer_types)


def scan_json_arrays(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Files each holding one JSON array: one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.json(paths)
