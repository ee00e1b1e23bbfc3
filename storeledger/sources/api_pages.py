"""Landed POS API pages: one row per page file with a ``data`` array of
records. Unwrapping keeps each record's origin (file, fetch time, position),
which later orders "last version wins" merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import parse_api_timestamp

_LINE = ("struct<productId:bigint,productCode:string,productName:string,quantity:decimal(10,2),"
         "price:decimal(15,2),discount:decimal(15,2),costPrice:decimal(15,2),note:string>")
_PAYMENT = "struct<method:string,amount:decimal(15,2)>"
_SALE_HEAD = ("id:bigint,code:string,purchaseDate:string,modifiedDate:string,{extra}branchId:bigint,status:int,"
              "customerId:string,customerCode:string,customerName:string,customerPhone:string,customerType:int,"
              "soldById:string,total:decimal(15,2),totalPayment:decimal(15,2),description:string,")
INVOICE_RECORD = "struct<" + _SALE_HEAD.format(extra="") + f"invoiceDetails:array<{_LINE}>,payments:array<{_PAYMENT}>>"
ORDER_RECORD = ("struct<" + _SALE_HEAD.format(extra="createdDate:string,")
                + f"orderDetails:array<{_LINE}>,payments:array<{_PAYMENT}>>")
PRODUCT_RECORD = (
    "struct<id:bigint,code:string,name:string,categoryName:string,tradeMarkName:string,unit:string,"
    "basePrice:decimal(15,2),orderTemplate:string,isActive:boolean,modifiedDate:string,"
    "inventories:array<struct<branchId:bigint,branchName:string,onHand:decimal(10,2),reserved:decimal(10,2),"
    "actualReserved:decimal(10,2)>>>"
)
CUSTOMER_RECORD = ("struct<id:bigint,code:string,name:string,contactNumber:string,address:string,type:int,"
                   "createdDate:string,modifiedDate:string>")
RECORD_TYPES = {"invoices": INVOICE_RECORD, "orders": ORDER_RECORD, "products": PRODUCT_RECORD,
                "customers": CUSTOMER_RECORD}


def page_schema(entity: str) -> str:
    """DDL of a landed page file for ``entity``."""
    return (f"file_name string, fetched_at timestamp_ntz, page_no int, total bigint, page_size int, "
            f"data array<{RECORD_TYPES[entity]}>")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` (NULL or empty pages give none), with
    ``file_name``, ``fetched_at``, ``page_no``, 0-based ``record_pos`` and the
    record's fields at top level."""
    exploded = pages.select("file_name", "fetched_at", "page_no", F.posexplode("data").alias("record_pos", "_r"))
    return exploded.select("file_name", "fetched_at", "page_no", F.col("record_pos").cast("int").alias("record_pos"), "_r.*")


def record_order() -> list:
    """Arrival order of records: fetch time, file, position in the page."""
    return [F.col("fetched_at"), F.col("file_name"), F.col("record_pos")]


def record_seq() -> F.Column:
    """A sortable struct of the arrival order, for ``max_by`` merges."""
    return F.struct(*record_order())


def _size_or_null(col: str) -> F.Column:
    return F.when(F.col(col).isNotNull(), F.size(F.col(col)))


def invoice_record_summary(pages: DataFrame) -> DataFrame:
    """Invoice records with their origin, raw identifying fields and the
    number of lines and payments."""
    return page_records(pages).select(
        "file_name", "record_pos", "id", "code", "status",
        F.col("purchaseDate").alias("purchase_date"), F.col("modifiedDate").alias("modified_date"),
        _size_or_null("invoiceDetails").alias("line_count"),
        _size_or_null("payments").alias("payment_count"),
    )


def changed_since(records: DataFrame, since: dt.datetime, branch_ids: list[int] | None = None) -> DataFrame:
    """Records modified at or after ``since`` (records without a parsable
    modification time are kept), optionally only for ``branch_ids``."""
    modified = parse_api_timestamp(F.col("modifiedDate"))
    out = records.withColumn("modified_at", modified).filter(
        F.col("modified_at").isNull() | (F.col("modified_at") >= F.lit(since).cast("timestamp_ntz"))
    )
    if branch_ids is not None:
        out = out.filter(F.col("branchId").isin(*branch_ids))
    return out
