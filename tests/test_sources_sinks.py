"""File readers and writers: missing folders, CSV dialect, JSON arrays, safe overwrite."""

import os

import pytest

from pyspark.sql import types as T

from lakesync.sinks.files import finish_overwrite, overwrite_parquet, write_csv
from lakesync.sources.files import scan_csv, scan_existing_paths, scan_json_arrays


def test_missing_folders_give_an_empty_table(spark, workdir):
    schema = T.StructType([T.StructField("a", T.StringType())])
    df = scan_existing_paths(spark, [os.path.join(workdir, "nope/*"), os.path.join(workdir, "none")], schema)
    assert df.count() == 0 and df.schema == schema


def test_csv_round_trip_keeps_text_exactly(spark, workdir):
    # Store names and addresses made up for the test, with quotes, commas,
    # line breaks, outer spaces, accents, backslashes and texts that often stand for NULL.
    rows = [('Joe\'s "Best", Ltd', "1 Main St,\nApt 2", "  café  "), ("plain", None, ""), ("x\\", "\\N", "null"), ('\\"', "", " ")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(workdir, "out")
    write_csv(df, path)
    back = scan_csv(spark, path, infer_types=False)
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_json_array_files(spark, workdir):
    path = os.path.join(workdir, "docs")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as fh:
        fh.write('[\n {"x": "1", "n": {"y": 2}},\n {"x": null}\n]\n')
    schema = "x string, n struct<y: bigint>"
    rows = scan_json_arrays(spark, path, T._parse_datatype_string(schema)).collect()
    assert [(r.x, r.n.y if r.n else None) for r in rows] == [("1", 2), (None, None)]


def test_overwrite_computed_from_old_contents(spark, workdir):
    path = os.path.join(workdir, "table")
    spark.createDataFrame([(1,), (2,)], "n int").write.parquet(path)
    out = overwrite_parquet(spark, path, lambda old: old.selectExpr("n * 10 AS n"))
    assert sorted(r.n for r in out.collect()) == [10, 20]
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [10, 20]


def test_stopped_overwrite_is_finished_by_the_next_run(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "table")
    rows = lambda: sorted(r.n for r in spark.read.parquet(path).collect())
    spark.createDataFrame([(1,), (2,)], "n int").write.parquet(path)

    # Stopped while the new table is made: the old one stays.
    with pytest.raises(Exception, match="stopped"):
        overwrite_parquet(spark, path, lambda old: old.selectExpr("if(n = 2, raise_error('stopped'), n) AS n"))
    assert not finish_overwrite(spark, path) and rows() == [1, 2]

    # Stopped in the final write, with the target already empty.
    table = type(spark.range(1).write)
    with monkeypatch.context() as patch:
        mode = table.mode

        def stop(writer, name):
            if name == "overwrite":
                mode(spark.createDataFrame([], "n int").write, "overwrite").parquet(path)
                raise InterruptedError
            return mode(writer, name)

        patch.setattr(table, "mode", stop)
        with pytest.raises(InterruptedError):
            overwrite_parquet(spark, path, lambda old: old.selectExpr("n * 10 AS n"))
    assert rows() == []
    overwrite_parquet(spark, path, lambda old: old.selectExpr("n + 1 AS n"))
    assert rows() == [11, 21] and not finish_overwrite(spark, path)
