"""Row versions, as-of prices, item pairs and the threshold curve."""

import collections
import json
import random

import pytest

from lakesync.operators import history as versions
from lakesync.plans import cards, documents, history
from tests.oracle import assert_same, duck

VERSIONS_OF = [
    (history.customer_versions, history.CUSTOMER_VERSIONS_SQL),
    (history.orders_at_their_price, history.ORDERS_AT_THEIR_PRICE_SQL),
    (documents.products_bought_together, documents.ITEM_PAIRS_SQL),
]


@pytest.mark.parametrize("query, sql", VERSIONS_OF, ids=["versions", "prices", "pairs"])
def test_reports_equal_their_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.fixture(scope="module")
def busy_log(spark):
    """A made-up price log in which one product has most changes; prices repeat, end with deletes or are NULL."""
    rng = random.Random(7)
    snapshot = [(p, rng.choice([1, 2, None])) for p in ("busy", "calm", "gone")]
    log = []
    for i in range(600):
        product = rng.choice(["busy"] * 8 + ["calm", "new", None])
        log.append((rng.choice("IUUD"), f"{rng.randrange(400):020d}" if i % 50 else None, product, rng.choice([3, 4, 5, None]), i))
    log += log[:20]
    orders = [(i, rng.choice(["busy"] * 5 + ["calm", "gone", "new", "none", None]), rng.choice([None, f"{rng.randrange(420):020d}"])) for i in range(500)]
    return (
        spark.createDataFrame(snapshot, "id string, price int").withColumnRenamed("id", "product"),
        spark.createDataFrame(log, "Op string, TRANSACT_ID string, product string, price int, landed int"),
        spark.createDataFrame(orders + orders[:5], "n int, product string, at string"),
    )


def deciding_changes(log):
    """The change of each product and id: D over U over I, then the later landing."""
    best = {}
    for r in log.collect():
        if r.product is not None and r.TRANSACT_ID is not None:
            rank = ("IUD".index(r.Op), r.landed)
            best[r.product, r.TRANSACT_ID] = max(best.get((r.product, r.TRANSACT_ID), ((-1, -1), None)), (rank, r), key=lambda x: x[0])
    return {key: r for key, (_, r) in best.items()}


def test_histories_of_a_busy_key_equal_a_plain_version(spark, busy_log):
    snapshot, log, orders = busy_log
    spans = versions.plan_spans(log, "product", share=0.3)
    assert spans.busy == ("busy",) and len(spans.cuts) > 30
    events = versions.row_events(snapshot, log, "product", ["price"], landed="landed").checkpoint()
    plain = collections.defaultdict(list)
    for r in snapshot.collect():
        plain[r.product].append(("0", r.price, True))
    for (product, change), r in sorted(deciding_changes(log).items()):
        plain[product].append((change, r.price, r.Op != "D"))

    wanted = collections.Counter()
    for product, changes in plain.items():
        for (start, price, there), end in zip(changes, [c[0] for c in changes[1:]] + [None]):
            wanted[product, price, start, end] += there
    for cut in (spans, versions.Spans()):
        assert collections.Counter(map(tuple, versions.row_versions(events, "product", ["price"], cut).collect())) == +wanted

    def price_at(product, at):
        known = [(price, there) for change, price, there in plain.get(product, []) if change <= (at or "0")]
        return known[-1][0] if known and known[-1][1] else None

    wanted = collections.Counter((r.n, r.product, r["at"], price_at(r.product, r["at"])) for r in orders.collect())
    for cut in (spans, versions.Spans()):
        found = versions.values_as_of(orders, events, "product", "at", ["price"], cut)
        assert collections.Counter(map(tuple, found.collect())) == wanted


def test_open_versions_are_the_current_table(spark, sf0001):
    from lakesync.plans.current import current_customers

    found = history.customer_versions(spark, sf0001).where("to_id IS NULL").drop("from_id", "to_id")
    current = current_customers(spark, sf0001)
    assert found.exceptAll(current).isEmpty() and current.exceptAll(found).isEmpty()


def test_pairs_count_copies_and_repeated_items_once(spark):
    docs = [("1", ["b", "a", "a", None]), ("1", ["b", "a", "a", None]), ("2", ["a", "b", "c"]), ("3", []), ("4", None), ("5", ["a"])]
    table = spark.createDataFrame([(t, None if i is None else [(x,) for x in i]) for t, i in docs], "transaction_id string, items array<struct<item_id: string>>")
    assert sorted(map(tuple, documents.item_pairs(table).collect())) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_threshold_curve_equals_a_plain_version(spark):
    """Made-up amounts and labels."""
    rng = random.Random(9)
    rows = [(rng.choice([None, *[x / 4 for x in range(90)]]), rng.choice([True, False, False, None])) for _ in range(800)]
    records = spark.createDataFrame(rows, "transactionAmount float, isFraud boolean").repartition(5)
    curve = cards.threshold_curve(records)
    known = [(amount, fraud) for amount, fraud in rows if amount is not None and fraud is not None]
    wanted = {(t, sum(a > t for a, _ in known), sum(a > t and fraud for a, fraud in known)) for t, _ in known}
    assert {tuple(r) for r in curve.collect()} == wanted and curve.count() == len(wanted)
    assert cards.threshold_curve(records.limit(0)).count() == 0
    plan = curve._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("], [_range" in line for line in windows)


def test_threshold_curve_reads_messages(spark, sf0001):
    found = {r.threshold: r for r in cards.fraud_threshold_curve(spark, sf0001).collect()}
    known = []
    for r in spark.read.parquet(f"{sf0001}/card_messages.parquet").collect():
        try:
            card = json.loads(bytes(r.value))
        except ValueError:
            continue
        amount, fraud = (card.get(k) for k in ("transactionAmount", "isFraud")) if isinstance(card, dict) else (None, None)
        if isinstance(amount, (int, float)) and not isinstance(amount, bool) and isinstance(fraud, bool):
            known.append(fraud)
    lowest = found[min(found)]
    assert found[max(found)].flagged == 0 and lowest.flagged < len(known) and lowest.caught <= sum(known)
    assert len(found) > 100 and lowest.flagged > len(known) * 0.9
