"""Parallel ingestion of a folder of sales workbooks into one typed raw order table.

Spark has no spreadsheet source, so each task decodes its files' bytes with
:mod:`tablecare.sources.xlsx` inside ``mapInArrow`` and emits typed rows (one file per
task at most; files are spread over tasks by hashing their path). Source order is assigned
by Spark afterwards: the rank of (path, sheet row) is the number of rows in earlier files
plus the row's place in its own file, so no task sees more than its files.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.session import materialize, ship_package
from tablecare.spec import MISSING_CELL_TEXTS
from tablecare.sources import xlsx

SHEET = "Sales_Dataset"
# Header text in the sheet -> column of the raw table, with its type.
HEADER_COLUMNS = {
    "Order_ID": ("order_id", "string"),
    "Order_Date": ("order_date", "string"),
    "Customer_ID": ("customer_id", "string"),
    "Customer_Name": ("customer_name", "string"),
    "Age": ("age", "double"),
    "Gender": ("gender", "string"),
    "City": ("city", "string"),
    "Product": ("product", "string"),
    "Category": ("category", "string"),
    "Quantity": ("quantity", "long"),
    "Unit_Price": ("unit_price", "double"),
    "Total_Sales": ("total_sales", "double"),
}
DATE_HEADER = "Order_Date"
ROW_COLUMNS = [c for c, _ in HEADER_COLUMNS.values()]
DECODED_SCHEMA = (
    "path string, status string, src_row long, "
    + ", ".join(f"{c} {t}" for c, t in HEADER_COLUMNS.values())
    + ", order_date_text boolean, extra array<struct<name:string,value:string>>")
RAW_SCHEMA = "row_pos long, src_file string, src_row long, " + \
    ", ".join(f"{c} {t}" for c, t in HEADER_COLUMNS.values())
_MISSING = frozenset(MISSING_CELL_TEXTS)
_ARROW = pa.schema(
    [("path", pa.string()), ("status", pa.string()), ("src_row", pa.int64())]
    + [(c, {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}[t])
       for c, t in HEADER_COLUMNS.values()]
    + [("order_date_text", pa.bool_()),
       ("extra", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))])


def _as_text(kind: str, value):
    if kind == xlsx.TEXT:
        return None if value in _MISSING else value
    if kind in (xlsx.ERROR, xlsx.EMPTY):
        return None
    if kind == xlsx.BOOL:
        return "True" if value else "False"
    if kind == xlsx.NUMBER and isinstance(value, float):
        return str(int(value)) if value.is_integer() and abs(value) < 1e16 else repr(value)
    return None if value is None else str(value)


def _as_number(kind: str, value, integer: bool):
    if kind in (xlsx.ERROR, xlsx.EMPTY, xlsx.BOOL, xlsx.DATE):
        return None
    if kind == xlsx.TEXT:
        if value in _MISSING:
            return None
        value = value.strip()
        value = float(value) if xlsx.PLAIN_NUMBER.fullmatch(value) else None
    if not isinstance(value, float):
        return None
    if integer:
        ok = math.isfinite(value) and value.is_integer() and abs(value) < 2 ** 63
        return int(value) if ok else None
    return value


def _plain_text(kind: str, value):
    """As :func:`_as_text`, with numbers as the shortest decimal without an exponent."""
    if kind == xlsx.NUMBER and isinstance(value, float) and math.isfinite(value):
        text = format(Decimal(repr(value + 0.0)), "f")
        return text.rstrip("0").rstrip(".") if "." in text else text
    return _as_text(kind, value)


def decode_file(path: str, content: bytes, sheet: str = SHEET, all_headers: bool = False):
    """Rows of one workbook as dicts, or one status row when it cannot be used.

    With ``all_headers`` a file that lacks a known header is not used; its status names what is absent.
    """
    try:
        book = xlsx.Workbook(content)
        rows = list(book.rows(sheet))
    except xlsx.SheetMissing:
        yield {"path": path, "status": "no_sales_sheet"}
        return
    except (xlsx.UnreadableWorkbook, *xlsx.DAMAGE):
        yield {"path": path, "status": "unreadable"}
        return
    header = {}
    body = {}
    for n, cells in rows:
        if n == 1:
            header = {i: v if k == xlsx.TEXT else _plain_text(k, v) for i, (k, v) in cells.items()}
        elif n > 1 and xlsx.holds_value(cells):
            body[n] = cells
    absent = [h for h in HEADER_COLUMNS if h not in header.values()]
    if all_headers and absent:
        yield {"path": path, "status": "lacks " + ", ".join(absent)}
        return
    yield {"path": path, "status": "ok"}
    if not body:
        return
    cols = {i: HEADER_COLUMNS[h] for i, h in header.items() if h in HEADER_COLUMNS}
    unknown = {i: h for i, h in header.items() if h and h not in HEADER_COLUMNS}
    date_col = next((i for i, h in header.items() if h == DATE_HEADER), None)
    for n in range(2, max(body) + 1):
        cells = body.get(n, {})
        out = {"path": path, "status": "ok", "src_row": n}
        for i, (name, typ) in cols.items():
            kind, value = cells.get(i, (xlsx.EMPTY, None))
            out[name] = _as_text(kind, value) if typ == "string" else \
                _as_number(kind, value, typ == "long")
        date_kind = cells.get(date_col, (xlsx.EMPTY, None))[0] if date_col else xlsx.EMPTY
        out["order_date_text"] = date_kind == xlsx.TEXT
        extra = [(h, _plain_text(*cells[i])) for i, h in unknown.items() if i in cells]
        out["extra"] = [{"name": h, "value": v} for h, v in sorted(e for e in extra if e[1] is not None)]
        yield out


def _decode_batches(batches, sheet: str = SHEET, all_headers: bool = False, rows_per_batch: int = 8192):
    buf: list[dict] = []
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            for row in decode_file(path, contents[i].as_py(), sheet, all_headers):
                buf.append(row)
                if len(buf) >= rows_per_batch:
                    yield pa.RecordBatch.from_pylist(buf, schema=_ARROW)
                    buf = []
    if buf:
        yield pa.RecordBatch.from_pylist(buf, schema=_ARROW)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files under ``folder`` as (path, modified, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modified"))


def decode_workbooks(files: DataFrame, sheet: str = SHEET, all_headers: bool = False) -> DataFrame:
    """Decoded rows and per-file status rows (materialized: decoding runs once).

    When the input has fewer partitions than files and task slots (a few large row
    groups holding many files), files are hash-partitioned by path so decoding spreads
    over all slots; a folder or table already split finer is decoded where it lies,
    without shuffling the bytes.
    """
    spark = files.sparkSession
    ship_package(spark)
    spread = files.select("path", "content")
    n_files = files.select("path").count()
    parts = max(1, min(n_files, spark.sparkContext.defaultParallelism * 4))
    if spread.rdd.getNumPartitions() < parts:
        spread = spread.repartition(parts, "path")
    decoded = spread.mapInArrow(lambda it: _decode_batches(it, sheet, all_headers), DECODED_SCHEMA)
    return materialize(decoded, "decoded-workbooks")


def with_source_order(rows: DataFrame) -> DataFrame:
    """Add ``row_pos``: the rank of (path, src_row) from 1, gapless.

    Every sheet row from 2 to the file's last row is present, so a row's place in its file
    is ``src_row - 1``; the file's offset is the running total of earlier files' row counts,
    computed over one row per file.
    """
    sizes = rows.groupBy("path").agg((F.max("src_row") - 1).alias("_n"))
    # One row per file: the window runs over the file list, not over the rows.
    offsets = sizes.select("path", (F.sum("_n").over(Window.orderBy("path")) - F.col("_n"))
                           .alias("_offset"))
    return rows.join(offsets, "path") \
        .withColumn("row_pos", F.col("_offset") + F.col("src_row") - 1).drop("_offset")


def ingest(files: DataFrame, sheet: str = SHEET,
           changing_columns: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest workbook files: returns (raw rows, quarantined files, decoded rows).

    With ``changing_columns`` the raw rows also carry ``extra``: the present cells under headers that
    are not known, as (name, value) in the order of their names, whatever their order in the file. A
    file without all known headers is then quarantined, with the absent ones in the reason.

    Raw rows follow :data:`RAW_SCHEMA`; quarantined files are (path, reason) with reason
    ``unreadable`` or ``no_sales_sheet``; decoded rows keep the text-cell marker of
    Order_Date used by :func:`order_date_is_text`.
    """
    decoded = decode_workbooks(files, sheet, changing_columns)
    data = decoded.where((F.col("status") == "ok") & F.col("src_row").isNotNull())
    raw = with_source_order(data).select(
        "row_pos", F.col("path").alias("src_file"), "src_row", *ROW_COLUMNS, *["extra"] * changing_columns)
    quarantine = decoded.where(F.col("status") != "ok").select(
        "path", F.col("status").alias("reason"))
    return raw, quarantine, data


def order_date_is_text(decoded_rows: DataFrame) -> DataFrame:
    """True when every data row's Order_Date cell is a text cell (true with no rows)."""
    return decoded_rows.agg(F.coalesce(F.bool_and("order_date_text"), F.lit(True))
                            .alias("order_date_is_text"))
