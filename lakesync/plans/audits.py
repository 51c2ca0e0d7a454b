"""Change-log reports over the replicated tables in a folder of named tables.

Each function takes ``(spark, root)`` where ``root`` holds the tables
``<name>_snapshot.parquet`` and ``<name>_log.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.calendar import calendar_parts as _parts
from lakesync.functions.calendar import utc_hour_start
from lakesync.operators import audit
from lakesync.operators.cdc import filter_after_bookmark as _after
from lakesync.operators.cdc import latest_rows_per_key, merge_changes, merge_statements, usable_changes
from lakesync.plans.store import TableStore
from lakesync.plans.tables import PRODUCT, PURCHASE, SHOPPER, SPECS, STORE, read_table
from lakesync.session import scratch_dir

LOG_ORDER = (SHOPPER, STORE, PRODUCT, PURCHASE)


def _logs(spark: SparkSession, root: str):
    return [(spec, read_table(spark, root, spec.log_table)) for spec in LOG_ORDER]


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """The next bookmark of each change log: its highest id, NULL-key rows included."""
    return audit.union_tables(
        [(spec.log_table, log.agg(F.max(spec.seq).alias("last_id"))) for spec, log in _logs(spark, root)]
    )


def change_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows per change log, landing-hour folder and operation."""
    return audit.union_tables([(spec.log_table, audit.volume_per_folder(log)) for spec, log in _logs(spark, root)])


def duplicate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes delivered more than once, per change log."""
    return audit.union_tables(
        [(spec.log_table, audit.repeated_changes(log, spec.keys[0])) for spec, log in _logs(spark, root)]
    )


def tie_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest id is shared by differing changes, with the winning operation."""
    return audit.union_tables(
        [(spec.log_table, audit.tie_conflicts(log, spec.keys[0])) for spec, log in _logs(spark, root)]
    )


def purchase_staging(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The staging table of a purchase load: each order's rows with its highest id.

    The rows replace the store's ``purchase_staging`` table (a new version
    each run) and are returned as stored.
    """
    store = store or TableStore(spark, scratch_dir(spark, "staging"))
    staged = latest_rows_per_key(read_table(spark, root, PURCHASE.log_table), PURCHASE.keys, PURCHASE.columns)
    store.replace("purchase_staging", staged, "staging", None)
    return store.read("purchase_staging")


def purchase_changes_after(spark: SparkSession, root: str, bookmark: str = "00851000000000000000") -> DataFrame:
    """Purchase changes strictly after a saved bookmark."""
    return _after(read_table(spark, root, PURCHASE.log_table), bookmark)


def customer_order_history(spark: SparkSession, root: str, custid: str = "0000000007") -> DataFrame:
    """Every captured change of one customer's orders."""
    return read_table(spark, root, PURCHASE.log_table).where(F.col("CUSTID") == F.lit(custid))


def orphan_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders the log changes without the snapshot or an insert ever holding them."""
    return audit.orphan_changes(
        read_table(spark, root, PURCHASE.log_table), read_table(spark, root, PURCHASE.snapshot_table), "ORDERID"
    )


def late_purchase_changes(spark: SparkSession, root: str) -> DataFrame:
    """Purchase changes an hourly bookmark schedule silently drops."""
    return audit.late_changes(read_table(spark, root, PURCHASE.log_table), "ORDERID")


def late_changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Changes of every log that a daily bookmark schedule silently drops, to compare with an hourly one."""
    late = [(spec, audit.late_changes(log, spec.keys[0], period="day")) for spec, log in _logs(spark, root)]
    columns = lambda spec: [spec.op, spec.seq, F.col(spec.keys[0]).alias("key_value"), spec.landed, "bookmark"]
    return audit.union_tables([(spec.log_table, rows.select(*columns(spec))) for spec, rows in late])


def late_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per change log: rows an hourly bookmark schedule would apply and drop.

    ``late`` counts usable changes whose id is at most the highest id landed
    in an earlier hour (lost to an hourly schedule); ``usable`` counts all
    changes with a key and an id.
    """
    return audit.union_tables(
        [(spec.log_table, audit.late_change_summary(log, spec.keys[0])) for spec, log in _logs(spark, root)]
    )


def landing_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Folder labels of each purchase landing hour and of the periods before it."""
    hours = read_table(spark, root, PURCHASE.log_table).select(utc_hour_start("landed_at").alias("hour_start")).distinct()
    parts = _parts("hour_start")
    return hours.select("hour_start", *[parts[k].alias(k) for k in ("folder", "prev_hour", "prev_day", "prev_month", "prev_year")])


def purchase_max_ids(spark: SparkSession, root: str) -> DataFrame:
    """Highest transaction id of each order in the purchase log (NULL keys and ids left out)."""
    log = read_table(spark, root, PURCHASE.log_table)
    return usable_changes(log, PURCHASE.keys).groupBy("ORDERID").agg(F.max("TRANSACT_ID").alias("TRANSACT_ID"))


def shopper_merge(spark: SparkSession, root: str) -> DataFrame:
    """The whole shopper log merged into the snapshot (one row per key; replays are harmless)."""
    spec = SPECS["shopper"]
    return merge_changes(
        read_table(spark, root, spec.snapshot_table).select(*spec.columns),
        read_table(spark, root, spec.log_table), spec.keys, spec.columns, landed=spec.landed,
    )


def shopper_merge_statements(spark: SparkSession, root: str) -> DataFrame:
    """The whole shopper log merged by the four warehouse statements, repeats kept."""
    spec = SPECS["shopper"]
    staged = latest_rows_per_key(read_table(spark, root, spec.log_table), spec.keys, spec.columns)
    return merge_statements(read_table(spark, root, spec.snapshot_table), staged, spec.keys, spec.columns)


def _per_log(template: str) -> str:
    parts = [
        template.format(
            log=spec.log_table, key=spec.keys[0], cols=", ".join(spec.columns),
            lcols=", ".join(f"l.{c}" for c in spec.columns),
        )
        for spec in LOG_ORDER
    ]
    return "\nUNION ALL\n".join(parts)


# Highest id per change log; NULL ids are ignored by max().
HIGH_WATER_MARKS_SQL = _per_log("SELECT '{log}' AS table_name, max(TRANSACT_ID) AS last_id FROM {log}")

# Rows per change log, UTC landing-hour folder and operation.
CHANGE_VOLUME_SQL = _per_log(
    "SELECT '{log}' AS table_name, strftime(landed_at AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS folder, Op, "
    "count(*) AS changes FROM {log} GROUP BY 2, 3"
)

# Groups of rows equal in everything but landed_at.
DUPLICATE_CHANGES_SQL = _per_log(
    "SELECT '{log}' AS table_name, Op, TRANSACT_ID, {key} AS key_value, count(*) AS copies, "
    "min(landed_at) AS first_landed, max(landed_at) AS last_landed "
    "FROM {log} GROUP BY Op, TRANSACT_ID, {cols} HAVING count(*) >= 2"
)

# Keys whose highest-id rows differ in Op or values.
TIE_CONFLICTS_SQL = _per_log(
    "SELECT '{log}' AS table_name, l.{key} AS key_value, l.TRANSACT_ID, "
    "array_to_string(list_sort(list_distinct(list(l.Op))), '') AS ops, "
    "CASE WHEN list_contains(list(l.Op), 'D') THEN 'D' WHEN list_contains(list(l.Op), 'U') THEN 'U' ELSE 'I' END AS winner "
    "FROM {log} l JOIN (SELECT {key}, max(TRANSACT_ID) AS mx FROM {log} "
    "WHERE {key} IS NOT NULL AND TRANSACT_ID IS NOT NULL GROUP BY {key}) m "
    "ON l.{key} = m.{key} AND l.TRANSACT_ID = m.mx "
    "GROUP BY l.{key}, l.TRANSACT_ID HAVING count(DISTINCT (l.Op, {lcols})) > 1"
)

# Every purchase change row carrying its order's highest id.
PURCHASE_STAGING_SQL = """
SELECT l.Op, l.ORDERID, l.CUSTID, l.PRODUCTID, l.PURCHASETIMESTAMP
FROM purchase_log l JOIN (SELECT ORDERID, max(TRANSACT_ID) AS mx FROM purchase_log
  WHERE ORDERID IS NOT NULL AND TRANSACT_ID IS NOT NULL GROUP BY ORDERID) m
ON l.ORDERID = m.ORDERID AND l.TRANSACT_ID = m.mx
"""

PURCHASE_CHANGES_AFTER_SQL = "SELECT * FROM purchase_log WHERE TRANSACT_ID > '00851000000000000000'"

CUSTOMER_ORDER_HISTORY_SQL = "SELECT * FROM purchase_log WHERE CUSTID = '0000000007'"

ORPHAN_ORDER_CHANGES_SQL = """
SELECT ORDERID, count(*) AS changes, min(TRANSACT_ID) AS first_id, max(TRANSACT_ID) AS last_id
FROM purchase_log
WHERE ORDERID IS NOT NULL AND TRANSACT_ID IS NOT NULL
  AND ORDERID NOT IN (SELECT ORDERID FROM purchase_snapshot)
GROUP BY ORDERID
HAVING count(*) FILTER (WHERE Op = 'I') = 0
"""

LATE_PURCHASE_CHANGES_SQL = """
WITH h AS (
  SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hr, max(TRANSACT_ID) AS mx
  FROM purchase_log GROUP BY 1
), r AS (
  SELECT hr, max(mx) OVER (ORDER BY hr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark FROM h
)
SELECT p.*, r.bookmark
FROM purchase_log p JOIN r ON date_trunc('hour', p.landed_at AT TIME ZONE 'UTC') = r.hr
WHERE p.ORDERID IS NOT NULL AND p.TRANSACT_ID IS NOT NULL AND p.TRANSACT_ID <= r.bookmark
"""

LATE_CHANGES_BY_DAY_SQL = _per_log(
    "SELECT '{log}' AS table_name, Op, TRANSACT_ID, {key} AS key_value, landed_at, bookmark FROM {log} p JOIN "
    "(SELECT day, max(mx) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark FROM "
    "(SELECT date_trunc('day', landed_at AT TIME ZONE 'UTC') AS day, max(TRANSACT_ID) AS mx FROM {log} GROUP BY 1)) "
    "ON date_trunc('day', p.landed_at AT TIME ZONE 'UTC') = day "
    "WHERE {key} IS NOT NULL AND TRANSACT_ID <= bookmark"
)

LATE_CHANGE_COUNTS_SQL = _per_log(
    "SELECT '{log}' AS table_name, "
    "(SELECT count(*) FROM {log} WHERE {key} IS NOT NULL AND TRANSACT_ID IS NOT NULL) AS usable, "
    "(SELECT count(*) FROM {log} p JOIN (SELECT hr, max(mx) OVER (ORDER BY hr ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS bm FROM (SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hr, "
    "max(TRANSACT_ID) AS mx FROM {log} GROUP BY 1)) r ON date_trunc('hour', p.landed_at AT TIME ZONE 'UTC') = r.hr "
    "WHERE p.{key} IS NOT NULL AND p.TRANSACT_ID IS NOT NULL AND p.TRANSACT_ID <= r.bm) AS late"
)

PURCHASE_MAX_IDS_SQL = """
SELECT ORDERID, max(TRANSACT_ID) AS TRANSACT_ID FROM purchase_log
WHERE ORDERID IS NOT NULL AND TRANSACT_ID IS NOT NULL GROUP BY ORDERID
"""

LANDING_CALENDAR_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hr FROM purchase_log)
SELECT hr AT TIME ZONE 'UTC' AS hour_start,
       strftime(hr, '%Y/%m/%d/%H') AS folder,
       strftime(hr - INTERVAL 1 HOUR, '%Y/%m/%d/%H') AS prev_hour,
       strftime(hr - INTERVAL 1 DAY, '%Y/%m/%d') AS prev_day,
       strftime(hr - INTERVAL 1 MONTH, '%Y/%m') AS prev_month,
       strftime(hr - INTERVAL 1 YEAR, '%Y') AS prev_year
FROM h
"""
