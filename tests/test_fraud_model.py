from pyspark.sql import functions as F

from lakesync.plans.fraud_model import fraud_scores


def test_scores_later_messages_only(spark, sf001):
    scores = fraud_scores(spark, sf001)
    rows = scores.collect()
    assert rows and all(0.0 <= r.fraud_score <= 1.0 for r in rows)
    assert scores.columns == ["partition", "offset", "fraud_score"]
    msgs = spark.read.parquet(f"{sf001}/card_messages.parquet")
    times = {(r.partition, r.offset): r.timestamp for r in msgs.select("partition", "offset", "timestamp").collect()}
    import datetime as dt

    cutoff = dt.datetime(2027, 1, 1)
    assert all(times[(r.partition, r.offset)] >= cutoff for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    assert msgs.where(F.col("timestamp") >= F.lit("2027-01-01")).count() >= len(rows)


def test_account_features_ignore_messages_after_the_cutoff(spark, sf001):
    from datetime import datetime, timezone

    from lakesync.plans.fraud_model import card_features, labelled_cards

    cutoff = datetime(2027, 1, 1, tzinfo=timezone.utc)
    records = labelled_cards(spark.read.parquet(f"{sf001}/card_messages.parquet"))
    # An empty date is made up here: it counts as missing.
    records = records.withColumn("accountOpenDate", F.lit(""))
    before = F.col("timestamp") < F.lit(cutoff)
    columns = ["partition", "offset", "amount_vs_account", "account_txns", "merchant_txns_for_account", "account_age_days"]

    def features(rows):
        return sorted(map(tuple, card_features(rows, cutoff).where(before).select(*columns).collect()))

    found = features(records)
    assert found == features(records.where(before))
    assert all(row[-1] == -1.0 for row in found)


def test_scores_rank_fraud_above_other_transactions(spark):
    import os

    from lakesync.plans.fraud_model import labelled_cards

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = labelled_cards(spark.read.parquet(f"{root}/card_messages.parquet")).select("partition", "offset", "isFraud")
    rows = fraud_scores(spark, root).join(labels, ["partition", "offset"]).toPandas()
    ranks, fraud = rows["fraud_score"].rank(), rows["isFraud"]
    n = fraud.sum()
    assert (ranks[fraud].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.75
