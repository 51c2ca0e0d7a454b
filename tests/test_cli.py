import json
import os
from datetime import datetime, timezone

from lakesync.__main__ import _schedule, main
from tests.test_store_and_sync import _lake


def test_schedule_steps_by_period():
    runs = _schedule(datetime(2027, 1, 1, 10, 30, tzinfo=timezone.utc), datetime(2027, 1, 1, 13, tzinfo=timezone.utc), "hourly")
    assert [r.hour for r in runs] == [11, 12, 13]


def test_cli_sync_and_status(spark, workdir, capsys):
    from lakesync.plans import tables

    tables.SPECS["thing"] = tables.TableSpec("thing", ("k",), ("k", "v"))
    try:
        lake = _lake(spark, os.path.join(workdir, "lake"))
        store = os.path.join(workdir, "store")
        assert main(["sync", "--lake", lake.root, "--store", store, "--table", "thing", "--as-of", "2027-01-01T12:00"]) == 0
        result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
        assert result["last_id"] == "007"
        assert main(["status", "--store", store]) == 0
        assert '"table": "thing"' in capsys.readouterr().out
    finally:
        tables.SPECS.pop("thing")
