"""What customers still owe on their invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import clean_text, dec, dec_lit, parse_api_timestamp
from storeledger.operators.normalize import CANCELLED
from storeledger.operators.reconcile import latest_invoices

HEAD = ["fetched_at", "file_name", "record_pos", "code", "status", "customerCode", "customerId", "purchaseDate", "total", "totalPayment"]


def receivables_aging(records: DataFrame, as_of: dt.date) -> DataFrame:
    """The unpaid part of each customer's invoices, split by the invoices' age in days.

    Only the latest version of an invoice counts, and none that was cancelled. Overpaid
    invoices don't reduce what is owed on others. Invoices without a readable date are
    ``due_undated``, and those without a customer are owed by ``UNKNOWN``.
    """
    owed = F.col("total") - F.coalesce("totalPayment", dec_lit(0, 15, 2))
    customer = F.coalesce(clean_text(F.col("customerCode")), clean_text(F.col("customerId")), F.lit("UNKNOWN"))
    age = F.datediff(F.lit(as_of), F.to_date(parse_api_timestamp(F.col("purchaseDate"))))
    unpaid = latest_invoices(records.select(*HEAD)).where(F.col("status").isNull() | (F.col("status") != CANCELLED)).select(
        customer.alias("customer_id"), owed.alias("owed"), age.alias("age")).where("owed > 0")
    groups = {"due_0_30": F.col("age") <= 30, "due_31_60": F.col("age").between(31, 60), "due_61_90": F.col("age").between(61, 90),
              "due_over_90": F.col("age") > 90, "due_undated": F.col("age").isNull()}
    none = dec_lit(0, 27, 2)
    return unpaid.groupBy("customer_id").agg(
        F.count("*").alias("open_invoices"), dec(F.sum("owed"), 27, 2).alias("open_amount"),
        *[dec(F.coalesce(F.sum(F.when(inside, F.col("owed"))), none), 27, 2).alias(name) for name, inside in groups.items()])
