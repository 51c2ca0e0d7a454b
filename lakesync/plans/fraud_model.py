"""A fraud score learned from labelled card transactions.

Features come from each transaction (amount, limits, balances, security
code match, card presence, transaction type, merchant category, entry mode,
hour) and from its account: how the amount compares with the account's
usual amounts, how busy the account is and whether the merchant is new to
it.  Account features count messages before the cutoff only and use
transaction fields, never labels.  A random forest is
fitted with Spark ML on messages before a cutoff, saved, loaded back and
applied to later messages.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.filters import keep_rows
from lakesync.operators.joins import hot_keys, split_hot_left_join
from lakesync.plans.cards import card_records
from lakesync.plans.tables import read_table
from lakesync.session import scratch_dir

CATEGORICAL = ("transactionType", "merchantCategoryCode", "posEntryMode", "posConditionCode")
NUMERIC = (
    "amount", "credit_limit", "available", "balance", "amount_to_limit", "amount_to_available",
    "cvv_mismatch", "card_present", "exp_match", "foreign", "hour", "account_age_days",
    "address_age_days", "amount_vs_account", "account_txns", "merchant_txns_for_account",
)


def labelled_cards(messages: DataFrame) -> DataFrame:
    """Card messages that parse to one JSON object with a label, with position and time."""
    recs = card_records(messages, keep=("partition", "offset", "timestamp"))
    return keep_rows(recs, F.col("isFraud").isNotNull())


def card_features(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Model features per transaction; account features come from the messages before ``cutoff``.

    A malformed date counts as missing.
    """
    amount = F.col("transactionAmount").cast("double")
    limit = F.col("creditLimit").cast("double")
    avail = F.col("availableMoney").cast("double")
    when = F.try_to_timestamp("transactionDateTime", F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    base = records.select(
        "*",
        amount.alias("amount"),
        limit.alias("credit_limit"),
        avail.alias("available"),
        F.col("currentBalance").cast("double").alias("balance"),
        (amount / F.greatest(limit, F.lit(1.0))).alias("amount_to_limit"),
        (amount / F.greatest(avail, F.lit(1.0))).alias("amount_to_available"),
        (F.col("cardCVV") != F.col("enteredCVV")).cast("double").alias("cvv_mismatch"),
        F.col("cardPresent").cast("double").alias("card_present"),
        F.col("expirationDateKeyInMatch").cast("double").alias("exp_match"),
        (F.col("acqCountry") != F.col("merchantCountryCode")).cast("double").alias("foreign"),
        F.hour(when).cast("double").alias("hour"),
        F.datediff(when, F.try_to_timestamp("accountOpenDate")).cast("double").alias("account_age_days"),
        F.datediff(when, F.try_to_timestamp("dateOfLastAddressChange")).cast("double").alias("address_age_days"),
    )
    # Account statistics are partial aggregates joined back, so a very busy
    # account is combined map-side instead of sorted into one task.
    history = base.where(F.col("timestamp") < F.lit(cutoff))
    per_account = history.groupBy("accountNumber").agg(
        F.avg("amount").alias("_acct_avg"), F.count(F.lit(1)).cast("double").alias("account_txns")
    )
    per_merchant = history.groupBy("accountNumber", "merchantName").agg(
        F.count(F.lit(1)).cast("double").alias("merchant_txns_for_account")
    )
    # One account may hold a large share of all messages.
    busy = hot_keys(base, "accountNumber")
    known = split_hot_left_join(base, per_account, "accountNumber", hot=busy)
    with_account = (
        split_hot_left_join(known, per_merchant, "accountNumber", hot=busy, also=["merchantName"])
        .withColumn("amount_vs_account", F.col("amount") / F.greatest(F.col("_acct_avg"), F.lit(1.0)))
        .drop("_acct_avg")
    )
    # Trees need numbers everywhere: a missing or unusable value becomes -1.
    return with_account.fillna(-1.0, subset=list(NUMERIC)).replace(float("nan"), -1.0, subset=list(NUMERIC))


def fraud_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_idx" for c in CATEGORICAL]], outputCol="features", handleInvalid="keep"
    )
    # A random forest grows all its trees together, one pass over the data per
    # tree level, so training takes a handful of distributed jobs.
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=100, maxDepth=6,
        minInstancesPerNode=5, featureSubsetStrategy="sqrt", seed=7,
    )
    return Pipeline(stages=[*indexers, assembler, forest])


def train_and_score(
    records: DataFrame, cutoff: datetime, model_path: str, scores_path: str
) -> DataFrame:
    """Fit on records before ``cutoff``, save the model, score the records from ``cutoff`` on.

    Scores are written to ``scores_path`` and read back, so the cached
    inputs can be released before returning.
    """
    # Parsing messages is the costly step and training makes many passes, so
    # the parsed records and their features are kept (memory, then disk)
    # for the length of the job; a lost block is recomputed from lineage.
    parsed = records.persist(StorageLevel.MEMORY_AND_DISK)
    feats = card_features(parsed, cutoff).withColumn("label", F.col("isFraud").cast("double"))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    model = fraud_pipeline().fit(feats.where(F.col("timestamp") < F.lit(cutoff)))
    model.write().overwrite().save(model_path)
    later = feats.where(F.col("timestamp") >= F.lit(cutoff)).drop("label")
    scored = PipelineModel.load(model_path).transform(later)
    scored.select("partition", "offset", vector_to_array("probability")[1].alias("fraud_score")).write.parquet(
        scores_path
    )
    feats.unpersist()
    parsed.unpersist()
    return records.sparkSession.read.parquet(scores_path)


def fraud_scores(spark: SparkSession, root: str, cutoff: datetime = datetime(2027, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Scores for card messages from ``cutoff`` on, from a model trained on earlier ones."""
    records = labelled_cards(read_table(spark, root, "card_messages"))
    return train_and_score(records, cutoff, scratch_dir(spark, "fraud-model"), scratch_dir(spark, "fraud-scores"))
