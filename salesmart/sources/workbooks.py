"""Spreadsheet workbooks: decoding ``.xlsx`` files to cells on the executors, and cells to typed rows.

A workbook is a zip of XML parts. :func:`read_xlsx_cells` reads the files with
the ``binaryFile`` source and decodes each one inside ``mapInPandas``, so
decoding runs in parallel across workbooks on the workers and only cells
travel on. :func:`customer_rows_from_cells` turns cells into one typed row per
sheet row with a single aggregation keyed by (workbook, row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.functions.text import sanitize_header_col
from salesmart.session import ship_package
from salesmart.sources.files import relative_path
from salesmart.sources.schemas import SHEET_CELLS

# Customer workbook columns, by position (column 1 is A).
CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "segment",
    "country",
    "signup_date",
    "credit_limit",
    "active",
]
TEXT_CELL_TYPES = ["s", "inlineStr", "str", "n"]


def workbook_headers(cells: DataFrame) -> DataFrame:
    """Every header cell (row 1) with its sanitised and lower-cased column name."""
    clean = sanitize_header_col(F.col("value"))
    return cells.where(F.col("row_no") == 1).select(
        "workbook_path",
        "col_no",
        F.col("value").alias("raw_header"),
        clean.alias("clean_name"),
        F.lower(clean).alias("lower_name"),
    )


def customer_rows_from_cells(cells: DataFrame, columns: list[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """One typed customer row per (workbook, sheet row) below the header.

    Text columns take the value text of string and number cells; the signup
    date converts day serials (1900 or 1904 system) and ISO date cells;
    ``credit_limit`` reads numbers from number and formula-text cells;
    ``active`` reads boolean cells. Error and absent cells give NULL. Repeated
    copies of a cell are identical, so any one of them is taken.
    """
    t, v = F.col("cell_type"), F.col("value")
    date_col = F.col("col_no") == columns.index("signup_date") + 1
    serial = v.try_cast("double")
    in_range = dates.is_serial(serial)
    typed = cells.where(F.col("row_no") > 1).select(
        "workbook_path",
        "row_no",
        "col_no",
        F.when(t.isin(*TEXT_CELL_TYPES), v).alias("_text"),
        F.when(date_col & (t == "n") & in_range, dates.serial_to_timestamp(serial, F.col("date_1904")))
        .when(date_col & (t == "d"), v.try_cast("timestamp_ntz"))
        .alias("_when"),
        F.when(t.isin("n", "str"), v.try_cast("double")).alias("_number"),
        F.when(t == "b", v == "1").alias("_flag"),
    )
    picks = []
    for i, name in enumerate(columns, start=1):
        here = F.col("col_no") == i
        if name == "signup_date":
            source = "_when"
        elif name == "credit_limit":
            source = "_number"
        elif name == "active":
            source = "_flag"
        else:
            source = "_text"
        picks.append(F.max(F.when(here, F.col(source))).alias(name))
    return (
        typed.groupBy("workbook_path", "row_no")
        .agg(*picks)
        .withColumnRenamed("row_no", "sheet_row")
        .select("workbook_path", F.col("sheet_row").cast("int"), *columns)
    )


# ------------------------------------------------------------------ xlsx decoding


def _decode_workbook(path: str, content: bytes):
    """Cells of the first worksheet of one workbook: (sheet, row, col, ref, type, value, format, 1904)."""
    import io
    import re
    import zipfile
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())

        def xml(part):
            return ET.fromstring(zf.read(part)) if part in names else None

        shared: list[str] = []
        sst = xml("xl/sharedStrings.xml")
        if sst is not None:
            for si in sst.findall("m:si", ns):
                shared.append(_rich_text(si, ns))
        book = xml("xl/workbook.xml")
        date_1904 = False
        sheet_name, sheet_part = "Sheet1", "xl/worksheets/sheet1.xml"
        if book is not None:
            pr = book.find("m:workbookPr", ns)
            if pr is not None and pr.get("date1904") in ("1", "true"):
                date_1904 = True
            first = book.find("m:sheets/m:sheet", ns)
            rels = xml("xl/_rels/workbook.xml.rels")
            if first is not None:
                sheet_name = first.get("name", sheet_name)
                rid = first.get(rel_ns)
                if rels is not None and rid:
                    for rel in rels:
                        if rel.get("Id") == rid:
                            target = rel.get("Target", "")
                            sheet_part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        formats = _number_formats(xml("xl/styles.xml"), ns)
        sheet = xml(sheet_part)
        if sheet is None:
            return
        ref_re = re.compile(r"([A-Z]+)([0-9]+)")
        # Full tag names are found several times faster than prefixed ones.
        cell_tag, value_tag, inline_tag = (f"{{{ns['m']}}}{tag}" for tag in ("c", "v", "is"))
        for r_index, row in enumerate(sheet.iter(f"{{{ns['m']}}}row"), start=1):
            row_no = int(row.get("r", r_index))
            for c_index, cell in enumerate(row.findall(cell_tag), start=1):
                ref = cell.get("r")
                if ref:
                    m = ref_re.fullmatch(ref)
                    col_no = _col_number(m.group(1))
                    row_no = int(m.group(2))
                else:
                    col_no = c_index
                    ref = f"{_col_letters(col_no)}{row_no}"
                kind = cell.get("t", "n")
                fmt = formats.get(int(cell.get("s", "0")), "General")
                node = cell.find(value_tag)
                if kind == "inlineStr":
                    value = "".join(_rich_text(text, ns) for text in cell.findall(inline_tag))
                elif node is None or node.text is None:
                    continue
                elif kind == "s":
                    value = shared[int(node.text)]
                else:
                    value = node.text
                yield (path, sheet_name, row_no, col_no, ref, kind, value, fmt, date_1904)


# Built-in number formats that display dates (spreadsheet format ids 14-22, 45-47).
BUILTIN_DATE_FORMATS = {
    14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM",
    20: "h:mm", 21: "h:mm:ss", 22: "m/d/yy h:mm", 45: "mm:ss", 46: "[h]:mm:ss", 47: "mmss.0",
}


def _rich_text(item, ns: dict[str, str]) -> str:
    """The text of a string item and its runs, without the phonetic guides beside them."""
    text_tag, run_tag = f"{{{ns['m']}}}t", f"{{{ns['m']}}}r"
    texts = item.findall(text_tag) + [node for run in item.findall(run_tag) for node in run.findall(text_tag)]
    return "".join(node.text or "" for node in texts)


def _number_formats(styles, ns) -> dict[int, str]:
    if styles is None:
        return {}
    custom = {}
    numfmts = styles.find("m:numFmts", ns)
    if numfmts is not None:
        for nf in numfmts.findall("m:numFmt", ns):
            custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "General")
    out = {}
    xfs = styles.find("m:cellXfs", ns)
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", ns)):
            fid = int(xf.get("numFmtId", "0"))
            out[i] = custom.get(fid) or BUILTIN_DATE_FORMATS.get(fid) or ("#,##0.00" if fid == 4 else "General")
    return out


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _col_letters(n: int) -> str:
    out = ""
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def _decode_partition(batches):
    import pandas as pd

    columns = SHEET_CELLS.fieldNames()
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame(_decode_workbook(path, content), columns=columns)


def read_xlsx_cells(spark: SparkSession, path: str, glob: str = "*.xlsx", root: str | None = None) -> DataFrame:
    """Decode every workbook under ``path`` to cells (the ``sheet_cells`` layout), on the executors.

    Cells carry their stored type: ``s`` shared text, ``inlineStr``, ``str``
    formula text, ``n`` number, ``b`` boolean, ``e`` error, ``d`` ISO date.
    Formula cells contribute their cached values. ``workbook_path`` is made
    relative to ``root`` when given.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    cells = files.mapInPandas(_decode_partition, SHEET_CELLS)
    if root:
        cells = cells.withColumn("workbook_path", relative_path(F.col("workbook_path"), root))
    return cells
