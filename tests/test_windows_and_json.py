"""Load windows after long gaps, and messages that are more than one JSON object."""

from datetime import datetime, timedelta, timezone
from fnmatch import fnmatch

import pytest
from pyspark.sql import functions as F

from lakesync.functions.calendar import load_window_patterns
from lakesync.functions.messages import json_object


@pytest.mark.parametrize("hours", [1, 23, 48, 49, 800, 9_000])
def test_hourly_window_covers_exactly_its_hours(hours):
    as_of = datetime(2027, 1, 8, 12, 30, tzinfo=timezone.utc)
    patterns = load_window_patterns(as_of, "hourly", hours)
    folder = lambda back: (as_of - timedelta(hours=back)).strftime("%Y/%m/%d/%H")
    for back in {0, 1, hours // 2, hours}:
        assert sum(fnmatch(folder(back), p) for p in patterns) == 1
    assert not any(fnmatch(folder(back), p) for p in patterns for back in (-1, hours + 1, hours + 9))
    assert len(patterns) < 120


def test_daily_and_monthly_windows_reach_over_year_ends():
    as_of = datetime(2027, 1, 1, 5, tzinfo=timezone.utc)
    assert load_window_patterns(as_of, "daily") == ["2026/12/31/*", "2027/01/01/*"]
    assert load_window_patterns(as_of, "monthly") == ["2026/12/*/*", "2027/01/*/*"]


def test_only_a_single_json_object_parses(spark):
    # Made-up messages for the test.
    texts = ['{"a": 1}', ' {"a": {"b": [1]}} ', '{"a": 1} garbage', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "[1]", "7", "", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = rows.where(json_object("t").isNotNull()).select(F.collect_set("i")).first()[0]
    assert sorted(good) == [0, 1]
