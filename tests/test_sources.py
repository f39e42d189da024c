"""Round trips through real files: JSON orders, product CSV, workbooks and landed-file increments."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from salesmart.session import scratch_dir
from salesmart.sources import schemas, workbooks
from salesmart.sources.files import read_csv_file, read_json_files


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_json_orders_with_declared_schema(spark):
    root = local(scratch_dir(spark, "json"))
    os.makedirs(f"{root}/2024/01", exist_ok=True)
    # Made-up order lines: a NaN profit, a NULL discount and a nested note.
    with open(f"{root}/2024/01/a.json", "w") as f:
        f.write('{"row_id": 1, "order_id": "ORD-1", "line_no": 1, "profit": NaN, "discount": null}\n')
        f.write('{"row_id": 2, "order_id": "ORD-1", "line_no": 2, "profit": 1.5, "order_note": "x, \\"y\\""}\n')
    declared = type(schemas.ORDER_ROWS)([f for f in schemas.ORDER_ROWS.fields if f.name != "source_file"])
    df = read_json_files(spark, root, declared, root=root).orderBy("row_id")
    rows = df.collect()
    assert [r.source_file for r in rows] == ["2024/01/a.json", "2024/01/a.json"]
    assert rows[0].profit != rows[0].profit and rows[0].discount is None
    assert rows[1].order_note == 'x, "y"'


def test_csv_doubled_quote_is_literal(spark):
    root = local(scratch_dir(spark, "csv"))
    os.makedirs(root, exist_ok=True)
    # Made-up product rows: a quoted name with a doubled quote before a comma, and one with a newline.
    with open(f"{root}/products.csv", "w") as f:
        f.write('product_id,product_name,category,Sub-Category,state,unit_price\n')
        f.write('P-1,"Desk ""XL"", oak",Furniture,Tables,Ohio,$1.00\n')
        f.write('P-2,"Two\nlines",Technology,Phones,Utah,n/a\n')
    df = read_csv_file(spark, f"{root}/products.csv", schemas.PRODUCT_ROWS).orderBy("product_id")
    rows = df.collect()
    assert rows[0].product_name == 'Desk "XL", oak' and rows[0].state == "Ohio"
    assert rows[1].product_name == "Two\nlines" and rows[1].unit_price == "n/a"


def build_workbook(path, cells, date_1904=False):
    """Write a minimal workbook with shared, inline, number, boolean and error cells (made up for the test)."""
    shared = ["Customer ID", "Name", "C-1"]
    sheet_rows = []
    for r, row in enumerate(cells, start=1):
        xml_cells = []
        for c, (kind, value) in enumerate(row, start=1):
            ref = f"{chr(64 + c)}{r}"
            if kind is None:
                continue
            if kind == "s":
                xml_cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            elif kind == "inlineStr":
                xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                xml_cells.append(f'<c r="{ref}" t="{kind}"><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(xml_cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} {rel}><workbookPr date1904="{1 if date_1904 else 0}"/>'
            f'<sheets><sheet name="Customers" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/sharedStrings.xml",
            f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")


def test_xlsx_decoded_on_executors(spark):
    root = local(scratch_dir(spark, "xlsx"))
    os.makedirs(root, exist_ok=True)
    header = [("s", "Customer ID"), ("s", "Name")] + [("inlineStr", h) for h in ["E", "P", "S", "C", "Signup", "Limit", "Active"]]
    row = [("s", "C-1"), ("inlineStr", "Ann"), ("e", "#N/A"), ("n", "5550100"), (None, None), ("str", "US"),
           ("n", "45000.5"), ("n", "12.5"), ("b", "1")]
    build_workbook(f"{root}/a.xlsx", [header, row])
    blank = (None, None)
    later = [("s", "C-1"), blank, blank, blank, blank, blank, ("n", "0"), blank, ("b", "0")]
    build_workbook(f"{root}/b.xlsx", [header, later], date_1904=True)
    cells = workbooks.read_xlsx_cells(spark, root)
    assert cells.where("row_no = 1").count() == 18
    typed = workbooks.customer_rows_from_cells(cells).orderBy("workbook_path").collect()
    a, b = typed
    assert a.customer_id == "C-1" and a.customer_name == "Ann" and a.email is None and a.phone == "5550100"
    assert a.country == "US" and a.credit_limit == 12.5 and a.active is True
    assert str(a.signup_date) == "2023-03-15 12:00:00"
    assert str(b.signup_date) == "1904-01-01 00:00:00" and b.active is False
