"""Order workbooks and sheet rows. All workbooks and orders are made up for the test."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

from storeledger.sources import sheets

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = ('<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="#,##0&quot; day&quot;"/>'
          '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')


def workbook(sheet_parts, shared=()):
    """An .xlsx file of ``(sheet name, sheetData XML)`` pairs."""
    def part(tag, body):
        return f'<{tag} xmlns="{MAIN}" xmlns:r="{LINKS}">{body}</{tag}>'

    def links(targets):
        return "<Relationships>" + "".join(
            f'<Relationship Id="{i}" Type="{LINKS}/{kind}" Target="{target}"/>' for i, kind, target in targets) + "</Relationships>"

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("_rels/.rels", links([("r1", "officeDocument", "xl/workbook.xml")]))
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="s{i}"/>' for i, (n, _) in enumerate(sheet_parts))
        z.writestr("xl/workbook.xml", part("workbook", f"<sheets>{names}</sheets>"))
        z.writestr("xl/_rels/workbook.xml.rels", links(
            [(f"s{i}", "worksheet", f"/xl/worksheets/part{i}.xml") for i in range(len(sheet_parts))]
            + [("st", "styles", "styles.xml"), ("ss", "sharedStrings", "sharedStrings.xml")]))
        z.writestr("xl/styles.xml", part("styleSheet", STYLES))
        z.writestr("xl/sharedStrings.xml", part("sst", "".join(f"<si>{s}</si>" for s in shared)))
        for i, (_, rows) in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/part{i}.xml", part("worksheet", f"<sheetData>{rows}</sheetData>"))
    return out.getvalue()


def parsed(spark, **files):
    df = spark.createDataFrame([(n, bytearray(b)) for n, b in files.items()], "file_name string, content binary")
    return sheets.workbook_rows(df).orderBy("file_name", "sheet_index", "row_num").collect()


def test_cells_read_the_same_however_they_are_stored(spark):
    referenced = workbook([("Ghi chú", '<row r="1"/>'), ("Đơn", (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>9</v></c><c r="C3" s="1"><v>45959</v></c><c r="D3"><v>4.5E4</v></c></row>'
        '<row r="4"><c r="B4"><v>7</v></c></row>'))],
        ["<t>Mã đơn</t>", "<t> Ngày </t>", "<r><t>BX</t></r><r><t> 1 </t></r><rPh><t>note</t></rPh>"])
    inline = workbook([("Ghi chú", ""), ("Đơn", (
        '<row><c t="inlineStr"><is><t>Mã đơn</t></is></c><c/><c t="inlineStr"><is><t> Ngày </t></is></c><c t="str"><v> Ngày </v></c></row>'
        '<row r="3"><c t="str"><f>A1</f><v>BX 1 </v></c><c><v>9</v></c><c t="d"><v>2025-10-29T00:00:00</v></c><c s="3"><v>45000.0</v></c></row>'))])
    want = [("Mã đơn", "BX 1 "), (" Ngày ", "29/10/2025"), (" Ngày ", "45000")]
    rows = parsed(spark, a=referenced, b=inline)
    assert [(r.file_name, r.sheet_name, r.sheet_index, r.row_num, [tuple(c) for c in r.cells]) for r in rows] == [
        ("a", "Đơn", 1, 3, want), ("b", "Đơn", 1, 3, want)]


def test_times_round_to_the_minute_and_damaged_files_are_reported(spark):
    values = ["45602.51736111111", "45602.9999", "0.1", "1E-7", "-0"]
    cells = "".join(f'<c s="{2 if i < 2 else 0}"><v>{v}</v></c>' for i, v in enumerate(values))
    header = "".join(f'<c t="str"><v>h{i}</v></c>' for i in range(5))
    good = workbook([("S", f"<row>{header}</row><row>{cells}</row>")])
    damaged, ok, text = parsed(spark, a=good[:200], b=good, c=b"not a workbook")
    assert [c.value for c in ok.cells] == ["06/11/2024 12:25", "07/11/2024", "0.1", "0.0000001", "0"]
    assert ok.error is None and damaged.error and text.error and damaged.cells is None


def sheet_table(spark):
    def row(file, sheet, index, number, **cells):
        return (file, sheet, index, number, [(k.replace("_", " "), v) for k, v in cells.items()])

    good = {"MÃ_ĐƠN": " BL1 ", "Ngày": "05/03/2025 14:30", "mã_sp": "P1", "SL": "2.005", "giá_bán": "1000", "màu": "đỏ"}
    return spark.createDataFrame([
        row("a", "Ghi chú", 0, 2, x="y"),
        row("a", "Bán hàng", 1, 2, **good),
        row("a", "Bán hàng", 1, 3, **{**good, "SL": "0"}),
        row("a", "Bán hàng", 1, 4, **{**good, "Ngày": "31/02/2025"}),
        row("a", "Đơn cũ", 2, 2, **good),
        row("b", "Tờ 1", 0, 2, **{"mã_đơn": "BL2", "ghi_chú": "n"}),
    ], "file_name string, sheet_name string, sheet_index int, row_num int, cells array<struct<header:string,value:string>>")


def test_header_mapping(spark):
    a, b = sheets.map_headers(sheet_table(spark)).orderBy("file_name").collect()
    assert (a.sheet_index, a.mapped, a.dropped, a.missing, a.accepted) == (
        1, ["order_date", "order_id", "product_code", "qty_sold", "selling_price"], ["màu"], [], True)
    assert (b.sheet_index, b.mapped, b.missing, b.accepted) == (
        0, ["notes", "order_id"], ["order_date", "product_code", "qty_sold", "selling_price"], False)


def test_order_rows_and_counts(spark):
    (r,) = sheets.sheet_order_rows(sheet_table(spark)).collect()
    assert (r.file_name, r.row_num, r.order_id, r.order_date) == ("a", 2, "BL1", dt.datetime(2025, 3, 5, 14, 30))
    assert (r.qty_sold, r.cost_price, r.order_type, r.customer_id, r.source_system) == (
        Decimal("2.01"), Decimal("0.00"), "retail", None, "excel")
    counts = sheets.sheet_load_counts(sheet_table(spark)).orderBy("file_name").collect()
    assert [tuple(c) for c in counts] == [("a", 3, 1, 2), ("b", 1, 0, 1)]
