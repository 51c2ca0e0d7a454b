"""Reconcile a source export with a target export: source keys the target lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.operators.joins import missing_from_target
from lakesync.sources.files import scan_csv

TARGET_NAMES = ("custidtgt", "custnametgt", "custaddtgt")


def missing_customers(spark: SparkSession, source_csv: str, target_csv: str) -> DataFrame:
    """Source customers whose id no target row carries (a NULL id always counts as missing).

    Both exports are read as CSV with a header, every column as text; the
    target's columns are renamed by position.  Only the key is compared.
    """
    source = scan_csv(spark, source_csv, infer_types=False)
    target = scan_csv(spark, target_csv, infer_types=False).toDF(*TARGET_NAMES)
    return missing_from_target(source, target, [source.columns[0]], ["custidtgt"])
