"""Order spreadsheets.

``sheet_rows`` holds each data row of each sheet of each workbook as an
array of ``{header, value}`` cells in column order. ``workbook_rows`` builds
that layout from ``.xlsx`` files, parsed inside the tasks; the rest turns rows
into order lines with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import clean_text, dec_lit, parse_plain_decimal, parse_sheet_timestamp
from storeledger.session import ship_by_value
from storeledger.sources import xlsx

# Lower-cased header aliases (Vietnamese and English) of each order-line column.
HEADER_ALIASES = {
    "order_id": ["mã đơn"],
    "order_date": ["ngày bán", "ngày", "date"],
    "customer_id": ["mã khách"],
    "customer_phone": ["sdt", "sđt", "số điện thoại", "phone"],
    "product_code": ["mã sp", "mã hàng"],
    "product_name": ["tên sp", "tên hàng"],
    "qty_sold": ["số lượng", "sl", "qty", "quantity"],
    "selling_price": ["đơn giá", "giá bán", "price"],
    "cost_price": ["giá vốn", "cost"],
    "discount_amount": ["chiết khấu", "ck", "discount"],
    "payment_method": ["thanh toán", "payment"],
    "order_type": ["loại đơn", "loại"],
    "staff_id": ["nhân viên", "nv"],
    "notes": ["ghi chú"],
}
TARGETS = list(HEADER_ALIASES)
REQUIRED = ["order_id", "order_date", "product_code", "qty_sold", "selling_price"]
# Words that mark the order sheet of a workbook (lower-cased name contains one).
ORDER_SHEET_WORDS = ["order", "đơn", "bán", "sale", "hóa đơn"]
DEFAULTED = ["cost_price", "discount_amount", "order_type", "source_system"]


def _alias_map() -> Column:
    pairs = {t: t for t in TARGETS}
    for target, aliases in HEADER_ALIASES.items():
        for a in aliases:
            pairs[a] = target
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])


def normalized_header(header: Column) -> Column:
    return F.lower(F.regexp_replace(header, r"(?U)^\s+|\s+$", ""))


def choose_order_sheets(rows: DataFrame) -> DataFrame:
    """Per file, the lowest sheet index whose lower-cased name contains an
    order word, else sheet 0."""
    name = F.lower(F.col("sheet_name"))
    is_order = F.lit(False)
    for w in ORDER_SHEET_WORDS:
        is_order = is_order | name.contains(w)
    sheets = rows.select("file_name", "sheet_index", "sheet_name").distinct()
    return sheets.groupBy("file_name").agg(
        F.coalesce(F.min(F.when(is_order, F.col("sheet_index"))), F.lit(0)).alias("sheet_index")
    )


def map_headers(rows: DataFrame) -> DataFrame:
    """Per file: chosen sheet, mapped target columns, dropped headers, missing
    required columns and whether the file is accepted."""
    chosen = choose_order_sheets(rows)
    sheet = rows.join(chosen, ["file_name", "sheet_index"], "left_semi")
    first = sheet.groupBy("file_name", "sheet_index").agg(F.min_by(F.col("cells"), F.col("row_num")).alias("cells"))
    first = chosen.join(first, ["file_name", "sheet_index"], "left")
    aliases = _alias_map()
    empty = F.array().cast("array<struct<header:string,value:string>>")
    pairs = first.select(
        "file_name", "sheet_index",
        F.transform(F.coalesce(F.col("cells"), empty), lambda c: F.struct(
            normalized_header(c.getField("header")).alias("h"),
            F.try_element_at(aliases, normalized_header(c.getField("header"))).alias("t"),
        )).alias("_pairs"),
    )
    mapped = F.array_sort(F.array_distinct(F.filter(F.transform(F.col("_pairs"), lambda p: p.getField("t")),
                                                    lambda t: t.isNotNull())))
    dropped = F.array_sort(F.array_distinct(F.transform(F.filter(F.col("_pairs"), lambda p: p.getField("t").isNull()),
                                                        lambda p: p.getField("h"))))
    out = pairs.select("file_name", F.col("sheet_index").cast("int").alias("sheet_index"),
                       mapped.alias("mapped"), dropped.alias("dropped"))
    missing = F.filter(F.array(*[F.lit(r) for r in sorted(REQUIRED)]), lambda r: ~F.array_contains(F.col("mapped"), r))
    return out.withColumn("missing", missing).withColumn("accepted", F.size(F.col("missing")) == 0)


def _cell(target: str) -> Column:
    hit = F.filter(F.col("_cells"), lambda c: c.getField("target") == target)
    return clean_text(F.get(hit, 0).getField("value"))


def sheet_order_rows(rows: DataFrame) -> DataFrame:
    """Cleaned order lines of accepted files' order sheets, one per kept row,
    with ``file_name``, ``row_num`` and ``_supplied`` (the columns the file
    carries, plus the defaulted ones). Rows lacking id, date, quantity or price,
    or with quantity or price <= 0, drop.

    Work is staged in projections (targets per cell, then one cleaned text per
    column, then parsing) so each step runs once per row.
    """
    headers = map_headers(rows).filter(F.col("accepted"))
    # One header row per file: AQE broadcasts it when its measured size allows.
    sheet = rows.join(headers.select("file_name", "sheet_index", "mapped"), ["file_name", "sheet_index"], "inner")
    aliases = _alias_map()
    tagged = sheet.select("file_name", "row_num", "sheet_index", "mapped", F.transform(F.col("cells"), lambda c: F.struct(
        F.try_element_at(aliases, normalized_header(c.getField("header"))).alias("target"),
        c.getField("value").alias("value"),
    )).alias("_cells"))
    values = tagged.select(
        "file_name", "row_num", "sheet_index", "mapped",
        *[F.when(F.array_contains(F.col("mapped"), t), _cell(t)).alias(f"_v_{t}") for t in TARGETS],
    )
    v = {t: F.col(f"_v_{t}") for t in TARGETS}
    has = {t: F.array_contains(F.col("mapped"), t) for t in TARGETS}
    zero = dec_lit(0, 15, 2)
    parsed = values.select(
        "file_name", "row_num", "sheet_index",
        v["order_id"].alias("order_id"),
        parse_sheet_timestamp(v["order_date"]).alias("order_date"),
        v["customer_id"].alias("customer_id"),
        v["customer_phone"].alias("customer_phone"),
        v["product_code"].alias("product_code"),
        v["product_name"].alias("product_name"),
        parse_plain_decimal(v["qty_sold"], 10, 2).alias("qty_sold"),
        parse_plain_decimal(v["selling_price"], 15, 2).alias("selling_price"),
        F.coalesce(parse_plain_decimal(v["cost_price"], 15, 2), zero).alias("cost_price"),
        F.coalesce(parse_plain_decimal(v["discount_amount"], 15, 2), zero).alias("discount_amount"),
        v["payment_method"].alias("payment_method"),
        F.when(has["order_type"], v["order_type"]).otherwise(F.lit("retail")).alias("order_type"),
        v["staff_id"].alias("staff_id"),
        v["notes"].alias("notes"),
        F.lit("excel").alias("source_system"),
        F.array_distinct(F.concat(F.col("mapped"), F.array(*[F.lit(c) for c in DEFAULTED]))).alias("_supplied"),
    )
    return parsed.filter(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
        & (F.col("qty_sold") > 0) & (F.col("selling_price") > 0)
    )


def sheet_load_counts(rows: DataFrame) -> DataFrame:
    """Per file: data rows of the order sheet, rows kept and rows dropped
    (all of them for a rejected file)."""
    chosen = choose_order_sheets(rows)
    read = rows.join(chosen, ["file_name", "sheet_index"], "left_semi").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"))
    kept = sheet_order_rows(rows).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
    files = chosen.select("file_name").join(read, "file_name", "left").join(kept, "file_name", "left")
    read_n = F.coalesce(F.col("rows_read"), F.lit(0).cast("long"))
    kept_n = F.coalesce(F.col("rows_kept"), F.lit(0).cast("long"))
    return files.select("file_name", read_n.alias("rows_read"), kept_n.alias("rows_kept"),
                        (read_n - kept_n).alias("rows_dropped"))


def workbook_rows(files: DataFrame) -> DataFrame:
    """Parse workbooks (``file_name``, ``content``) into the ``sheet_rows`` layout
    plus ``error``, which is set on the single row of a file that can't be read.

    Each task parses its own workbooks, so none passes through the driver.
    """
    ship_by_value(xlsx)
    return files.select("file_name", "content").mapInPandas(xlsx.rows_of_batches, schema=xlsx.PARSED_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """``workbook_rows`` of all ``.xlsx`` files under ``path``, named by their full path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return workbook_rows(files.load(path).withColumnRenamed("path", "file_name"))
