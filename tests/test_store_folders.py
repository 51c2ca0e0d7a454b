"""Data folders of versioned tables: several files a bucket, and which folders old versions leave."""

import time
from datetime import datetime, timezone

from lakesync.plans.store import TableStore


def test_expired_folders_are_those_no_recent_version_needs(spark, workdir):
    store = TableStore(spark, workdir)
    rows = lambda n: spark.range(n).toDF("k")
    store.replace("t", rows(1), "snapshot", "0")
    orphan = store.write("t", rows(9))
    first = store.head("t")["paths"]
    store.replace("t", rows(2), "changes", "1")
    time.sleep(0.1)
    moment = datetime.now(timezone.utc)
    time.sleep(0.1)
    store.append("t", rows(3))

    def name(path):
        return path.rsplit("/", 1)[-1]

    assert sorted(map(name, store.expired_folders("t", moment))) == sorted(map(name, [*first, orphan]))
    assert store.expired_folders("t", datetime(2000, 1, 1)) == []
    assert store.expired_folders("missing", moment) == []
    assert store.read("t").count() == 5 and spark.read.parquet(orphan).count() == 9


def test_a_large_bucket_is_written_by_several_tasks(spark, workdir):
    store = TableStore(spark, workdir)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        paths = store.write_buckets("t", spark.range(0, 200_000, 1, 8).toDF("k"), ["k"], 2)
    finally:
        spark.conf.set(size, before)
    assert len(paths) == 2
    assert all(len(spark.read.parquet(p).inputFiles()) > 1 for p in paths)
    assert spark.read.parquet(*paths).distinct().count() == 200_000
