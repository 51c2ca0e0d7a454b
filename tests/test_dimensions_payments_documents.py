from decimal import Decimal

import pytest
from pyspark.sql import Row

from lakesync.functions.keys import surrogate_key
from lakesync.functions.money import discount_amount, hashed_discount, price_from_text
from lakesync.plans import customers, dimensions, documents, payments
from tests.oracle import assert_same, duck

CASES = [
    (dimensions.export_store_keys, dimensions.STORE_KEYS_SQL),
    (dimensions.export_product_keys, dimensions.PRODUCT_KEYS_SQL),
    (dimensions.export_price_conflicts, dimensions.PRICE_CONFLICTS_SQL),
    (payments.hashed_discount_amounts, payments.HASHED_DISCOUNT_AMOUNTS_SQL),
    (payments.snapshot_order_prices, payments.SNAPSHOT_ORDER_PRICES_SQL),
    (documents.document_address_lines, documents.ADDRESS_LINES_SQL),
    (documents.customer_address_lists, documents.CUSTOMER_ADDRESS_LISTS_SQL),
    (documents.customers_with_repeat_orders, documents.REPEAT_CUSTOMERS_SQL),
    (customers.message_json_text, customers.MESSAGE_JSON_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder, sf001, odd):
    root = {"sf0.01": sf001, "odd": odd}[folder]
    assert_same(query(spark, root), duck(root), sql)


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([("abc", ""), ("Café 1 Main", " St"), (None, "x")], "a string, b string")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert got == ["ba7816bf8f", "0971f1701b", None]
    nullsafe = df.select(surrogate_key("a", "b", null_text="null")).collect()[2][0]
    import hashlib

    assert nullsafe == hashlib.sha256(b"nullx").hexdigest()[:10]


def test_price_text_rounds_half_up(spark):
    df = spark.createDataFrame([("12.50",), ("12.5",), ("12",), ("1.005",), ("",), (None,), ("x",)], "p string")
    got = [r[0] for r in df.select(price_from_text("p")).collect()]
    assert got == [Decimal("12.50"), Decimal("12.50"), Decimal("12.00"), Decimal("1.01"), None, None, None]


def test_discount_amount_exact(spark):
    df = spark.createDataFrame([(Decimal("10.05"), Decimal("5.00")), (None, Decimal("1.00"))], "p decimal(10,2), d decimal(6,2)")
    got = [r[0] for r in df.select(discount_amount("p", "d")).collect()]
    assert got == [Decimal("0.50"), None]
    h = spark.createDataFrame([("1", None)], "o string, p string").select(hashed_discount("o", "p")).first()[0]
    assert h is None


def test_random_discount_distribution_and_repeatability(spark, sf001):
    a = payments.order_discounts(spark, sf001)
    rows = a.collect()
    values = [r.DISCOUNT for r in rows]
    assert all(0 <= v <= 30 and round(v, 2) == v for v in values)
    assert abs(sum(values) / len(values) - 15) < 0.5
    for band in range(10):
        lo, hi = band * 3, band * 3 + 3
        share = sum(1 for v in values if lo <= v < hi or (band == 9 and v == 30)) / len(values)
        assert 0.08 <= share <= 0.12
    assert sorted(rows) == sorted(payments.order_discounts(spark, sf001).collect())


def test_payment_report_amount_is_discount(spark, sf001):
    for r in payments.payment_report(spark, sf001).limit(200).collect():
        if r.PRODUCTPRICE is None:
            assert r.SELLPRICE is None
        else:
            expect = (r.PRODUCTPRICE * Decimal(str(r.DISCOUNT)) / 100).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            assert Decimal(str(r.SELLPRICE)) == expect


def test_new_store_rows_insert_only(spark):
    feed = spark.createDataFrame(
        [("S1", "addr 1", "p", None, "1"), ("S1", "addr 1", "q", "c", "2"), ("S2", "addr\n2", "p", "c", None)],
        "storename string, storeaddress string, productname string, productCategory string, productprice string",
    )
    existing = spark.createDataFrame([Row(STOREID=dimensions.store_keys(feed).first().storeid, STORENAME="old", STOREADD="old")])
    added = dimensions.new_stores(feed, existing).collect()
    assert len(added) == 1
    again = dimensions.new_stores(feed, existing.unionByName(spark.createDataFrame(added))).count()
    assert again == 0


def test_address_line_and_flatten(spark):
    docs = spark.createDataFrame(
        [
            ("t1", "c1", "x", [("i1", 12.0, "p", 2)], ("delivered", "d", ("City", None, "1 St", "01234"))),
            ("t2", None, "x", [], None),
            ("t3", "c1", "x", None, ("Delivered", None, None)),
        ],
        documents.ORDER_DOCUMENT,
    )
    assert [r.address for r in documents.address_lines(docs).orderBy("transaction_id").collect()] == [
        "1 St, City, 01234", "", ""
    ]
    items = documents.item_rows(docs).collect()
    assert [(r.transaction_id, r.price, r.quantity) for r in items] == [("t1", 12.0, 2)]
    text = documents.item_rows_as_text(docs).collect()
    assert [(r.price, r.quantity) for r in text] == [("12.0", "2")]
    lists = {r.customer_id: r.addresses for r in documents.addresses_per_customer(docs).collect()}
    assert lists == {"c1": ["", "1 St, City, 01234"], None: [""]}


def test_null_store_name_fails_clearly(spark):
    feed = spark.createDataFrame(
        [(None, "addr", "p", None, "1")],
        "storename string, storeaddress string, productname string, productCategory string, productprice string",
    )
    existing = spark.createDataFrame([], "STOREID string, STORENAME string, STOREADD string")
    with pytest.raises(Exception, match="without a key"):
        dimensions.new_stores(feed, existing).collect()


def test_long_prices_are_rounded_once(spark):
    prices = {"4.594999999999999": "4.59", "4.595": "4.60", " 4.5949999999999999999999999 ": "4.59", "-4.5950000001": "-4.60", ".005": "0.01", "1.23456e3": "1234.56", "4.59.1": None}
    df = spark.createDataFrame([(p,) for p in prices], "p string")
    assert [str(r[0]) if r[0] is not None else None for r in df.select(price_from_text("p")).collect()] == list(prices.values())


def test_every_line_adds_a_row_without_dedupe(spark, sf001):
    from lakesync.plans import dimensions
    from tests.oracle import assert_same, duck

    feed, stores, products = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("catalog_feed", "store_snapshot", "product_snapshot"))
    added = [
        dimensions.rows_added(old, old.unionByName(new(feed, old, dedupe=False)), key).selectExpr(f"'{name}' AS table_name", "*")
        for name, key, old, new in (("store", "STOREID", stores, dimensions.new_stores), ("product", "PRODUCTID", products, dimensions.new_products))
    ]
    assert_same(added[0].unionByName(added[1]), duck(sf001), dimensions.EVERY_LINE_SQL)
