"""Workbook ingestion on small workbooks assembled in the test (made-up sales rows)."""

from __future__ import annotations

import io
import zipfile

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tablecare.sources import workbooks as W
from tablecare.sources import xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
HEADER = ["Order_ID", "Order_Date", "Customer_ID", "Customer_Name", "Age", "Gender", "City",
          "Product", "Category", "Quantity", "Unit_Price", "Total_Sales"]
LETTERS = "ABCDEFGHIJKL"


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def header_row():
    return '<row r="1">' + "".join(inline(f"{LETTERS[i]}1", h) for i, h in enumerate(HEADER)) + "</row>"


def make_book(sheets: dict[str, str], shared=(), date1904=False) -> bytes:
    """A minimal workbook; ``sheets`` maps sheet names to their <sheetData> content."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        z.writestr("xl/workbook.xml",
                   f'<workbook {NS} {RNS}><workbookPr date1904="{int(date1904)}"/><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                             for i, n in enumerate(names)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                             f'Type="x"/>' for i in range(len(names))) + "</Relationships>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet {NS}><numFmts><numFmt numFmtId="165" formatCode="dd/mm/yyyy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="2"/>'
                   '<xf numFmtId="165"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {NS}>' + "".join(
                       s if s.startswith("<si>") else f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")
    return buf.getvalue()


SHARED = ["ORD1", "CUST1", "<si><r><t>Ann </t></r><r><t>Lee</t></r><rPh><t>x</t></rPh></si>",
          "female", "N/A"]
SALES_ROWS = (
    header_row()
    # Row 2: shared, rich text, date cell (1900 system), formula with cached value.
    + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" s="1"><v>45658</v></c>'
      '<c r="C2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c><c r="E2"><v>30</v></c>'
      '<c r="F2" t="s"><v>3</v></c>' + inline("G2", " pune ")
    + inline("H2", "rice") + inline("I2", "grocery")
    + '<c r="J2"><v>2</v></c><c r="K2" s="2"><v>50.5</v></c>'
      '<c r="L2"><f>J2*K2</f><v>101</v></c></row>'
    # Row 4 (row 3 blank): text date, error cell, N/A text, omitted cells, junk number.
    + '<row r="4">' + inline("A4", "ORD2") + inline("B4", "2025-2-5")
    + '<c r="E4" t="e"><v>#VALUE!</v></c><c r="F4" t="s"><v>4</v></c>'
      '<c r="J4"><v>3.5</v></c><c r="K4"><v>np.float64(9.5)</v></c>'
    + inline("L4", "#N/A") + "</row>"
    # Row 5: a text age that is a number, a number in a text column.
    + '<row r="5">' + inline("A5", "ORD3") + inline("E5", "41") + '<c r="D5"><v>7</v></c></row>'
    # Row 6 holds no cell with content; row 7 holds an empty text and is the last data row.
    + '<row r="6"><c r="A6"/></row><row r="7">' + inline("B7", "") + "</row>"
)


@pytest.fixture(scope="module")
def files(spark):
    good = make_book({"Summary": inline("A1", "hi"), "Sales_Dataset": SALES_ROWS}, SHARED)
    book1904 = make_book({"Sales_Dataset": header_row() + '<row r="2">' + inline("A2", "ORD9")
                          + '<c r="B2" s="3"><v>0</v></c></row>'}, date1904=True)
    renamed = make_book({"Sales Data": SALES_ROWS}, SHARED)
    empty = make_book({"Sales_Dataset": header_row()})
    rows = [("in/a.xlsx", good), ("in/b.xlsx", book1904), ("in/c.xlsx", renamed),
            ("in/d.xlsx", b"PK\x03\x04 truncated"), ("in/e.xlsx", empty)]
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


def test_decode_serial_dates():
    assert xlsx.serial_to_date(45658, False).isoformat() == "2025-01-01"
    assert xlsx.serial_to_date(0, True).isoformat() == "1904-01-01"
    assert xlsx.serial_to_date(59, False).isoformat() == "1900-02-28"
    assert xlsx.serial_to_date(61, False).isoformat() == "1900-03-01"


def test_ingest_rows_and_order(files):
    raw, quarantine, decoded = W.ingest(files)
    rows = {(r["src_file"], r["src_row"]): r.asDict() for r in raw.collect()}
    assert sorted(rows) == [("in/a.xlsx", 2), ("in/a.xlsx", 3), ("in/a.xlsx", 4),
                            ("in/a.xlsx", 5), ("in/a.xlsx", 6), ("in/a.xlsx", 7), ("in/b.xlsx", 2)]
    assert [rows[k]["row_pos"] for k in sorted(rows)] == [1, 2, 3, 4, 5, 6, 7]
    r2 = rows[("in/a.xlsx", 2)]
    assert (r2["order_id"], r2["order_date"], r2["customer_name"], r2["age"], r2["city"],
            r2["quantity"], r2["unit_price"], r2["total_sales"]) == \
        ("ORD1", "2025-01-01", "Ann Lee", 30.0, " pune ", 2, 50.5, 101.0)
    blank = rows[("in/a.xlsx", 3)]
    assert all(blank[c] is None for c in W.ROW_COLUMNS)
    r4 = rows[("in/a.xlsx", 4)]
    assert (r4["order_date"], r4["age"], r4["gender"], r4["quantity"], r4["unit_price"],
            r4["total_sales"], r4["city"]) == ("2025-2-5", None, None, None, None, None, None)
    r5 = rows[("in/a.xlsx", 5)]
    assert (r5["age"], r5["customer_name"]) == (41.0, "7")
    assert rows[("in/b.xlsx", 2)]["order_date"] == "1904-01-01"
    assert sorted(map(tuple, quarantine.collect())) == [("in/c.xlsx", "no_sales_sheet"),
                                                         ("in/d.xlsx", "unreadable")]
    assert W.order_date_is_text(decoded).first()[0] is False


@pytest.mark.parametrize("text, number", [("41", 41.0), (" -2.50 ", -2.5), ("1_000", None), ("inf", None), ("nan", None),
                                          ("5 pcs", None), ("1e5", None), ("1,5", None), ("\u0663", None)])
def test_only_plain_numbers_count_in_number_columns(text, number):
    assert W._as_number(xlsx.TEXT, text, False) == number


@pytest.mark.parametrize("cell, number", [("1E3", 1000.0), (" -2.50 ", -2.5), ("1_000", None), ("inf", None)])
def test_number_cells(cell, number):
    book = make_book({"Sales_Dataset": header_row() + f'<row r="2"><c r="E2"><v>{cell}</v></c></row>'})
    assert [r.get("age") for r in W.decode_file("x", book)] == [None, number]


def test_order_date_text_when_all_text(spark):
    book = make_book({"Sales_Dataset": header_row() + '<row r="2">' + inline("B2", "N/A")
                      + "</row>"})
    files = spark.createDataFrame([("x.xlsx", bytearray(book))], "path string, content binary")
    _, _, decoded = W.ingest(files)
    assert W.order_date_is_text(decoded).first()[0] is True
    assert W.order_date_is_text(decoded.where(F.lit(False))).first()[0] is True


def test_schema(files):
    raw = W.ingest(files)[0]
    assert [f"{f.name} {f.dataType.simpleString()}" for f in raw.schema.fields] == \
        [s.strip().replace("long", "bigint") for s in W.RAW_SCHEMA.split(",")]


def test_read_a_folder_of_workbooks(spark, tmp_path):
    folder = tmp_path / "drops" / "2025"
    folder.mkdir(parents=True)
    (folder / "a.xlsx").write_bytes(make_book({"Sales_Dataset": SALES_ROWS}, SHARED))
    (folder / "b.xlsx").write_bytes(b"not a workbook")
    (folder / "notes.txt").write_text("ignored: not a workbook file name")
    files = W.read_workbook_folder(spark, str(tmp_path / "drops"))
    assert sorted(files.columns) == ["content", "length", "modified", "path"]
    raw, quarantine, _ = W.ingest(files)
    assert raw.count() == 6
    assert [r["reason"] for r in quarantine.collect()] == ["unreadable"]


def _cell(ref: str, value) -> str:
    from xml.sax.saxutils import escape
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{ref}"><v>{value!r}</v></c>'



TEXT = st.text(st.characters(blacklist_categories=("Cs", "Cc", "Cn")), min_size=1, max_size=12) \
    .filter(lambda t: t not in W._MISSING)
ROW = st.tuples(TEXT, st.one_of(st.none(), TEXT),
                st.one_of(st.none(), st.floats(-1e9, 1e9, allow_nan=False)),
                st.one_of(st.none(), st.integers(-10**6, 10**6)))


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=15))
def test_round_trip_of_written_rows(spark, rows):
    # Made-up rows for this test: order ID, city, age and quantity cells.
    body = header_row()
    for i, (oid, city, age, qty) in enumerate(rows, start=2):
        body += f'<row r="{i}">' + _cell(f"A{i}", oid) + _cell(f"E{i}", age) \
            + _cell(f"G{i}", city) + _cell(f"J{i}", None if qty is None else float(qty)) + "</row>"
    book = make_book({"Sales_Dataset": body})
    files = spark.createDataFrame([("r.xlsx", bytearray(book))], "path string, content binary")
    got = sorted((r["src_row"], r["order_id"], r["city"], r["age"], r["quantity"])
                 for r in W.ingest(files)[0].collect())
    want = [(i, oid, city, age, qty) for i, (oid, city, age, qty) in enumerate(rows, start=2)]
    assert got == want


def test_any_damaged_part_leaves_the_other_files_readable(spark):
    """Compressed bytes of one part after another are deliberately corrupted for the test."""
    import io
    import zipfile

    good = make_book({"Sales_Dataset": header_row() + '<row r="2">' + inline("A2", "ORD1") + "</row>"})
    data, files = good, [("a.xlsx", good)]
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        for part in book.infolist():
            start = part.header_offset + 30 + len(part.filename)
            bad = bytearray(data)
            bad[start:start + part.compress_size] = b"\xff" * part.compress_size
            files.append((part.filename, bytes(bad)))
    raw, quarantine, _ = W.ingest(spark.createDataFrame(files, "path string, content binary"))
    assert "a.xlsx" in {r["src_file"] for r in raw.collect()}
    bad = {r["path"]: r["reason"] for r in quarantine.collect()}
    assert "xl/workbook.xml" in bad and set(bad.values()) == {"unreadable"}
