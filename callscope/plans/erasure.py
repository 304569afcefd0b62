"""Erasing customers' data from all stored call tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def erase_customers(
    spark: SparkSession, requests: DataFrame, records: DataFrame, amendments: DataFrame, scores: DataFrame, path: str
) -> DataFrame:
    """Store the three tables without the data of customers who asked for it, and return a receipt per request.

    `requests` has customer_id, compared exactly as stored. Rows of the call
    log and of its amendments go with their customer, scores with the calls of
    an erased row; copies count one by one. All other rows stay as they are,
    those without a customer too.

    The new folder `path` receives call_records, call_amendments, call_scores
    and the receipts. No file in it ever holds an erased row. The former tables
    are only read: put the new ones in their place, then delete the old files
    and any copies, since those still hold the data.
    """
    asked = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    logs = {"call_records": records, "call_amendments": amendments}

    def erased(rows):
        return rows.join(asked, "customer_id", "left_semi")

    calls = erased(records).select("customer_id", "call_id").unionByName(erased(amendments).select("customer_id", "call_id")).distinct()
    for name, rows in logs.items():
        rows.join(asked, "customer_id", "left_anti").select(*rows.columns).write.parquet(os.path.join(path, f"{name}.parquet"))
    scores.join(calls.select("call_id").distinct(), "call_id", "left_anti").select(*scores.columns).write.parquet(
        os.path.join(path, "call_scores.parquet"))

    def counted(rows, name):
        return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))

    names = ["calls_erased", "amendments_erased", "scores_erased"]
    parts = [erased(records), erased(amendments), scores.select("call_id").join(calls, "call_id")]
    receipts = asked
    for rows, name in zip(parts, names):
        receipts = receipts.join(counted(rows, name), "customer_id", "left")
    receipts.fillna(0, names).orderBy("customer_id").write.parquet(os.path.join(path, "receipts"))
    return spark.read.parquet(os.path.join(path, "receipts"))
