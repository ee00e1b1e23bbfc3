"""Staging models: clean and type the loaded sales and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import dec, dec_lit, pct
from storeledger.functions.rules import DEFAULT_UNIT, UNCATEGORISED, UNKNOWN_BRAND

STAGED_LINE_COLUMNS = [
    "order_id", "product_code", "customer_id", "order_date", "order_date_day", "order_year",
    "order_month", "order_dow", "product_name", "qty_sold", "selling_price", "cost_price",
    "discount_amount", "revenue", "gross_profit", "payment_method", "order_type", "source_system",
    "staff_id", "notes", "ingested_at", "gross_margin_pct", "order_line_key",
]


def valued_lines(raw: DataFrame) -> DataFrame:
    """Lines with an id, a date, quantity > 0 and price > 0, with their ``revenue``:
    quantity x price - discount."""
    qty, price = F.col("qty_sold"), F.col("selling_price")
    kept = raw.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull() & (qty > 0) & (price > 0))
    discount = F.coalesce(F.col("discount_amount"), dec_lit(0, 15, 2))
    return kept.withColumns({"discount_amount": dec(discount, 15, 2), "revenue": dec(qty * price - discount, 20, 4)})


def stg_orders(raw: DataFrame) -> DataFrame:
    """Valid order lines with defaults, revenue, profit, margin and date parts.

    Keeps lines with an id, a date, quantity > 0 and price > 0. Revenue is
    quantity x price - discount; profit subtracts quantity x cost (NULL cost
    counts as 0); margin is profit / revenue in percent, 0 unless revenue > 0.
    Weekday runs Sunday = 0 .. Saturday = 6.
    """
    profit = dec(F.col("revenue") - F.col("qty_sold") * F.coalesce(F.col("cost_price"), dec_lit(0, 15, 2)), 20, 4)
    day = F.to_date(F.col("order_date"))
    return (
        valued_lines(raw)
        .withColumn("gross_profit", profit)
        .select(
            "order_id", "product_code",
            F.coalesce(F.col("customer_id"), F.lit("UNKNOWN")).alias("customer_id"),
            "order_date",
            day.alias("order_date_day"),
            F.year(day).alias("order_year"),
            F.month(day).alias("order_month"),
            (F.dayofweek(day) - 1).alias("order_dow"),
            "product_name", "qty_sold", "selling_price", "cost_price", "discount_amount",
            "revenue", "gross_profit",
            F.coalesce(F.col("payment_method"), F.lit("unknown")).alias("payment_method"),
            F.coalesce(F.col("order_type"), F.lit("retail")).alias("order_type"),
            F.coalesce(F.col("source_system"), F.lit("unknown")).alias("source_system"),
            "staff_id", "notes", "ingested_at",
            dec(F.when(F.col("revenue") > 0, pct(F.col("gross_profit"), F.col("revenue"))).otherwise(0), 12, 2)
            .alias("gross_margin_pct"),
            F.md5(F.concat(F.col("order_id"), F.lit("|"), F.col("product_code"))).alias("order_line_key"),
        )
    )


def has_unique_ids(lines: DataFrame) -> bool:
    """Whether no two lines share an ``order_id``. Only hashes are compared: if they all
    differ, so do the ids. Two ids with the same hash, which is rare, count as repeated."""
    rows, hashes = lines.agg(F.count("*"), F.count_distinct(F.xxhash64("order_id"))).first()
    return rows == hashes


def stg_products(raw: DataFrame) -> DataFrame:
    """Catalogue rows with a code, label defaults and catalogue margin.

    Margin is (list - cost) / list in percent when list > 0 (NULL cost gives
    NULL), else 0.
    """
    lst, cost = F.col("list_price"), F.col("cost_price")
    margin = F.when(lst > 0, pct(lst - cost, lst)).otherwise(0)
    return raw.filter(F.col("product_code").isNotNull()).select(
        "product_code", "product_name",
        F.coalesce(F.col("category_l1"), F.lit(UNCATEGORISED)).alias("category_l1"),
        F.coalesce(F.col("category_l2"), F.lit(UNCATEGORISED)).alias("category_l2"),
        F.coalesce(F.col("brand"), F.lit(UNKNOWN_BRAND)).alias("brand"),
        F.coalesce(F.col("unit"), F.lit(DEFAULT_UNIT)).alias("unit"),
        "cost_price", "list_price",
        dec(margin, 12, 2).alias("catalog_margin_pct"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "supplier_code", "ingested_at",
    )
