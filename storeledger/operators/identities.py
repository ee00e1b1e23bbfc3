"""Accounts that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import blank_to_null
from storeledger.session import cut_lineage


def groups_of(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node that it is linked to through any chain.

    ``links`` has the columns ``a`` and ``b``. Every round hangs each node's neighbours on
    its smallest neighbour, first the larger ones and then the smaller ones, until each
    group is a star around its smallest node. The number of rounds grows with the
    logarithm of the longest chain. Nodes without a link to another one are left out.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a").select(F.col("b").alias("node"), "a", "least")
        if larger:
            return moved.where("node > a").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
        own = least.select("a", F.col("least").alias("b"))
        return moved.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).unionByName(own).distinct()

    pairs = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("first"))
        state, pairs = now, cut_lineage(hang(hang(pairs, larger=True), larger=False))


def _account(value: Column) -> Column:
    """The account's text after a digit that puts accounts of digits only last."""
    text = blank_to_null(F.btrim(value.cast("string"), F.lit(" \t\r\n")))
    return F.concat(F.when(text.rlike(r"\A[0-9]+\z"), "1").otherwise("0"), text)


def _phone(value: Column) -> Column:
    digits = F.regexp_replace(F.regexp_replace(value, "[^0-9]", ""), "^84", "0")
    return F.when(F.length(digits) >= 9, digits)


def customer_identities(customers: DataFrame, lines: DataFrame, most_accounts: int = 10) -> DataFrame:
    """One row per account with the ``customer_id`` that its group shares and the number
    of ``accounts`` in it.

    Accounts are the ids and codes of landed ``customers`` and the customer ids of order
    ``lines``. They belong together if a record holds both or if they share a phone. A
    phone of more than ``most_accounts`` accounts is a placeholder and links none.
    """
    registered = customers.select(_account(F.col("id")).alias("id"), _account(F.col("code")).alias("code"), _phone(F.col("contactNumber")).alias("phone"))
    used = registered.select(F.explode(F.array("id", "code")).alias("account"), "phone").unionByName(
        lines.select(_account(F.col("customer_id")).alias("account"), _phone(F.col("customer_phone")).alias("phone")))
    used = cut_lineage(used.where("account is not null").distinct())
    # Counted first, so that the accounts of a placeholder are never gathered.
    phones = used.where("phone is not null").groupBy("phone").agg(F.count("*").alias("n"), F.min("account").alias("b"))
    shared = used.join(phones.where(F.col("n").between(2, most_accounts)), "phone").select(F.col("account").alias("a"), "b")
    pairs = registered.where("id is not null and code is not null").select(F.col("id").alias("a"), F.col("code").alias("b"))
    accounts = used.select("account").distinct().join(groups_of(shared.unionByName(pairs)), F.col("account") == F.col("node"), "left")
    grouped = accounts.select("account", F.coalesce("first", "account").alias("first"))
    sizes = grouped.groupBy("first").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "first").select(F.substr("account", F.lit(2)).alias("account"), F.substr("first", F.lit(2)).alias("customer_id"), "accounts")
