"""Every version of a product, of which the catalogue keeps only the last."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import parse_api_timestamp
from storeledger.operators.merge import previous_rows
from storeledger.operators.normalize import last_per_key, normalize_products

ATTRIBUTES = ["product_name", "category_l1", "category_l2", "brand", "unit", "cost_price", "list_price", "is_active"]


def product_versions(records: DataFrame) -> DataFrame:
    """One row per version with its period, from landed product records.

    A record's time is its modification time, else its fetch time; of records with the
    same time the last to arrive counts. A version begins with a record whose attributes
    differ from those before it, so changes of stock begin none. The current version has
    no ``valid_to``.
    """
    timed = records.withColumn("valid_from", F.coalesce(parse_api_timestamp(F.col("modifiedDate")), F.col("fetched_at")))
    states = last_per_key(normalize_products(timed, keep=["valid_from"]), ["product_code", "valid_from"],
                          ["product_code", "valid_from", *ATTRIBUTES])
    before = previous_rows(states, ["product_code"], ATTRIBUTES, "valid_from", states.columns)
    differs = reduce(lambda a, c: a | ~F.col(c).eqNullSafe(F.col(f"_p_{c}")), ATTRIBUTES, ~F.col("_has_prev"))
    following = F.lead("valid_from").over(Window.partitionBy("product_code").orderBy("valid_from"))
    return before.where(differs).select("product_code", "valid_from", following.alias("valid_to"), *ATTRIBUTES)
