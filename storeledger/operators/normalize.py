"""POS API records to the stored table layouts.

Text fields are stripped (blanks, tabs, newlines) with blank as NULL. Sale
lines are numbered by their 1-based position before invalid lines drop, so
a line keeps its id when a neighbour is removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import clean_text, dec, dec_lit, parse_api_timestamp, parse_plain_decimal
from storeledger.functions.rules import DEFAULT_UNIT
from storeledger.sources.api_pages import record_seq

LINE_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_phone", "product_code", "product_name", "qty_sold",
    "selling_price", "cost_price", "discount_amount", "payment_method", "order_type", "staff_id", "notes",
    "source_system",
]
PRODUCT_COLUMNS = ["product_code", "product_name", "category_l1", "category_l2", "brand", "unit", "cost_price",
                   "list_price", "supplier_code", "is_active"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "phone", "address", "customer_type", "first_order_date"]
STOCK_COLUMNS = ["snapshot_date", "product_code", "qty_on_hand", "qty_reserved", "warehouse_loc"]

# POS payment codes and their stored labels (exact case on input).
PAYMENT_CODES = {"Cash": "cash", "Card": "card", "Transfer": "transfer", "Voucher": "voucher", "Debt": "debt"}
CONTRACTOR_TOTAL = 50_000_000
CANCELLED = 2


def classify_order_type(customer_type: Column, total: Column) -> Column:
    """Company customers buy wholesale; large tickets are contractors."""
    return (
        F.when(customer_type == 1, F.lit("wholesale"))
        .when(F.coalesce(total, dec_lit(0, 15, 2)) >= CONTRACTOR_TOTAL, F.lit("contractor"))
        .otherwise(F.lit("retail"))
    )


def payment_method(payments: Column) -> Column:
    """Label of the first payment's method; anything unlisted is ``unknown``."""
    codes = F.create_map(*[F.lit(x) for kv in PAYMENT_CODES.items() for x in kv])
    method = F.get(payments, 0).getField("method")
    return F.coalesce(F.try_element_at(codes, method), F.lit("unknown"))


def sale_lines(records: DataFrame, lines_field: str, order_date: Column, source_system: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """One order line per valid line item of valid sale records.

    Skips records with no code, cancelled status or no lines, and lines with
    no product code or quantity <= 0. Keeps the record's arrival order
    (``_seq``) for last-wins merges, and the record's fields in ``keep``.
    """
    code = clean_text(F.col("code"))
    valid = records.withColumn("_code", code).filter(
        F.col("_code").isNotNull()
        & (F.col("status").isNull() | (F.col("status") != CANCELLED))
        & (F.size(F.col(lines_field)) > 0)
    )
    heads = valid.select(
        record_seq().alias("_seq"),
        "_code",
        order_date.alias("order_date"),
        F.coalesce(clean_text(F.col("customerCode")), clean_text(F.col("customerId"))).alias("customer_id"),
        clean_text(F.col("customerPhone")).alias("customer_phone"),
        payment_method(F.col("payments")).alias("payment_method"),
        classify_order_type(F.col("customerType"), F.col("total")).alias("order_type"),
        clean_text(F.col("soldById")).alias("staff_id"),
        clean_text(F.col("description")).alias("_description"),
        *keep,
        F.posexplode(F.col(lines_field)).alias("_pos", "_l"),
    )
    zero = dec_lit(0, 15, 2)
    lines = heads.withColumn("_product", clean_text(F.col("_l.productCode"))).filter(
        F.col("_product").isNotNull() & (F.col("_l.quantity") > 0)
    )
    return lines.select(
        "_seq",
        F.format_string("%s_%03d", F.col("_code"), F.col("_pos") + 1).alias("order_id"),
        "order_date", "customer_id", "customer_phone",
        F.col("_product").alias("product_code"),
        clean_text(F.col("_l.productName")).alias("product_name"),
        dec(F.col("_l.quantity"), 10, 2).alias("qty_sold"),
        dec(F.coalesce(F.col("_l.price"), zero), 15, 2).alias("selling_price"),
        dec(F.coalesce(F.col("_l.costPrice"), zero), 15, 2).alias("cost_price"),
        dec(F.coalesce(F.col("_l.discount"), zero), 15, 2).alias("discount_amount"),
        "payment_method", "order_type", "staff_id",
        F.coalesce(clean_text(F.col("_l.note")), F.col("_description")).alias("notes"),
        F.lit(source_system).alias("source_system"),
        *keep,
    )


def invoice_lines(records: DataFrame, source_system: str = "kiotviet", keep: Sequence[str] = ()) -> DataFrame:
    """Order lines of invoice records (``invoiceDetails``, ``purchaseDate``)."""
    return sale_lines(records, "invoiceDetails", parse_api_timestamp(F.col("purchaseDate")), source_system, keep)


def preorder_lines(records: DataFrame, source_system: str = "kiotviet_order") -> DataFrame:
    """Order lines of POS orders (``orderDetails``; purchase date, else creation date)."""
    date = F.coalesce(parse_api_timestamp(F.col("purchaseDate")), parse_api_timestamp(F.col("createdDate")))
    return sale_lines(records, "orderDetails", date, source_system)


def last_per_key(rows: DataFrame, key: list[str], columns: list[str], seq: str = "_seq") -> DataFrame:
    """The last row per key in arrival order. An aggregate (``max_by``), so
    a key repeated many times is combined map-side instead of sorted whole."""
    packed = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in columns if c not in key]), F.col(seq)).alias("_v"))
    return packed.select(*key, "_v.*").select(*columns)


def split_category(category: Column) -> tuple[Column, Column]:
    """First two non-blank levels of a ``>``-separated category path."""
    parts = F.filter(F.transform(F.split(category, ">"), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", "")),
                     lambda p: p != "")
    return F.get(parts, 0), F.get(parts, 1)


def normalize_products(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows from product records; cost is the base price (0 when
    missing); list price is a numeric, non-zero order template, else the base
    price, and NULL without a base price. The record's fields in ``keep`` stay."""
    base = F.col("basePrice")
    template = parse_plain_decimal(F.col("orderTemplate"), 15, 2)
    list_price = F.when(base.isNull(), F.lit(None)).when(template.isNotNull() & (template != 0), template).otherwise(base)
    l1, l2 = split_category(F.col("categoryName"))
    return records.withColumn("_code", clean_text(F.col("code"))).filter(F.col("_code").isNotNull()).select(
        record_seq().alias("_seq"),
        F.col("_code").alias("product_code"),
        clean_text(F.col("name")).alias("product_name"),
        l1.alias("category_l1"), l2.alias("category_l2"),
        clean_text(F.col("tradeMarkName")).alias("brand"),
        F.coalesce(clean_text(F.col("unit")), F.lit(DEFAULT_UNIT)).alias("unit"),
        dec(F.coalesce(base, dec_lit(0, 15, 2)), 15, 2).alias("cost_price"),
        dec(list_price, 15, 2).alias("list_price"),
        F.lit(None).cast("string").alias("supplier_code"),
        F.coalesce(F.col("isActive"), F.lit(True)).alias("is_active"),
        *keep,
    )


def normalize_customers(records: DataFrame) -> DataFrame:
    """Customer rows: company for type 1, else individual; first order date
    is the date of the record's creation time."""
    return records.withColumn("_code", clean_text(F.col("code"))).filter(F.col("_code").isNotNull()).select(
        record_seq().alias("_seq"),
        F.col("_code").alias("customer_id"),
        clean_text(F.col("name")).alias("customer_name"),
        clean_text(F.col("contactNumber")).alias("phone"),
        clean_text(F.col("address")).alias("address"),
        F.when(F.col("type") == 1, F.lit("company")).otherwise(F.lit("individual")).alias("customer_type"),
        F.to_date(parse_api_timestamp(F.col("createdDate"))).alias("first_order_date"),
    )


def flatten_inventory(records: DataFrame, branch_ids: list[int] | None = None) -> DataFrame:
    """One row per product record and branch stock entry (records without a
    code drop), quantities NULL as 0, optionally for listed branches only."""
    coded = records.withColumn("_code", clean_text(F.col("code"))).filter(F.col("_code").isNotNull())
    rows = coded.select(
        record_seq().alias("_seq"), "file_name", "record_pos", F.col("_code").alias("product_code"),
        F.posexplode("inventories").alias("stock_pos", "_s"),
    )
    zero = dec_lit(0, 10, 2)
    out = rows.select(
        "_seq", "file_name", "record_pos", F.col("stock_pos").cast("int").alias("stock_pos"), "product_code",
        F.col("_s.branchId").alias("branch_id"),
        F.col("_s.branchName").alias("branch_name"),
        dec(F.coalesce(F.col("_s.onHand"), zero), 10, 2).alias("qty_on_hand"),
        dec(F.coalesce(F.col("_s.reserved"), zero), 10, 2).alias("qty_reserved"),
    )
    if branch_ids is not None:
        out = out.filter(F.col("branch_id").isin(*branch_ids))
    return out


def inventory_snapshot(stock_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock rows dated ``as_of``; per product the last branch entry in
    arrival order wins (branches are not summed)."""
    seq = F.struct(F.col("_seq"), F.col("stock_pos"))
    rows = stock_rows.select(
        seq.alias("_seq2"), "product_code", "qty_on_hand", "qty_reserved",
        F.coalesce(clean_text(F.col("branch_name")), F.lit("main")).alias("warehouse_loc"),
    )
    last = rows.groupBy("product_code").agg(F.max_by(F.struct("qty_on_hand", "qty_reserved", "warehouse_loc"),
                                                     F.col("_seq2")).alias("_v"))
    return last.select(F.lit(as_of).alias("snapshot_date"), "product_code", "_v.*")


def stock_summed(records: DataFrame) -> DataFrame:
    """Stock per product summed over branches, from each product's latest
    record only."""
    coded = records.withColumn("_code", clean_text(F.col("code"))).filter(F.col("_code").isNotNull())
    latest = coded.groupBy("_code").agg(F.max_by(F.col("inventories"), record_seq()).alias("_inv"))
    zero = dec_lit(0, 20, 2)
    inv = F.col("_inv")

    def total(field):
        summed = F.aggregate(inv, zero, lambda acc, s: dec(acc + F.coalesce(s.getField(field), dec_lit(0, 10, 2)), 20, 2))
        return F.coalesce(summed, zero)

    return latest.select(
        F.col("_code").alias("product_code"),
        total("onHand").alias("qty_on_hand"),
        total("reserved").alias("qty_reserved"),
        F.coalesce(F.when(inv.isNotNull(), F.size(inv)), F.lit(0)).cast("int").alias("branch_count"),
    )
