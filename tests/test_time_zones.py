"""Results do not depend on the session time zone: folders and hours are UTC."""

import pytest

from lakesync.plans import audits
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "query,sql",
    [
        (audits.change_volume, audits.CHANGE_VOLUME_SQL),
        (audits.late_purchase_changes, audits.LATE_PURCHASE_CHANGES_SQL),
        (audits.landing_calendar, audits.LANDING_CALENDAR_SQL),
    ],
    ids=["volume", "late", "calendar"],
)
def test_other_session_zone(spark, sf001, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = query(spark, sf001)
        con = duck(sf001)
        if query is audits.landing_calendar:
            got = sorted(r.folder for r in df.collect())
            want = sorted(r[1] for r in con.execute(sql).fetchall())
            assert got == want
        else:
            assert_same(df.drop("landed_at", "PURCHASETIMESTAMP"), con, f"SELECT * EXCLUDE (landed_at, PURCHASETIMESTAMP) FROM ({sql})" if "late" in query.__name__ else sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
